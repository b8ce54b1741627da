"""Byte-level BPE encoding and decoding in batched numpy merge rounds."""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import read_text_table, text_slices, tokenizer_path

# The split pattern that byte-level vocabularies of this kind are trained with.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pieces that are one word by that pattern, told without splitting them.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
VOCABULARY = "byte_bpe_50k.json"
NO_RANK = np.iinfo(np.int32).max
# Text encoded at a time: the arrays of its words and tokens take some twenty-five times as much memory.
ENCODED_BYTES = 4 << 20


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the others take the code
    points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def take_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of consecutive ranges, one after the other."""
    ends = np.cumsum(lengths)
    places = np.repeat(starts - (ends - lengths), lengths)
    places += np.arange(len(places))
    return places


def offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


# Bytes before which a space opens a new piece: no white space of any script starts with them,
# and "<" is left out because a special token may follow.
_OPENS_WORD = np.ones(256, bool)
_OPENS_WORD[[*range(0x21), ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]] = False


def space_pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut texts before spaces that open a word; the split pattern never matches across such a cut.

    Returns the pieces of all texts, dictionary encoded, and each text's bounds in them.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    starts, total = ends - ends[0], int(ends[-1] - ends[0])
    if total == 0:
        return pa.array([], pa.binary()).dictionary_encode(), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    cut = np.zeros(total + 1, bool)
    cut[:total - 1] = (data[:-1] == 0x20) & _OPENS_WORD[data[1:]]
    cut[starts[1:] - 1] &= starts[1:] == 0  # the last byte of a text doesn't look into the next one
    cut[starts] = True
    cut[total] = True
    places = np.flatnonzero(cut).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(places) - 1,
                                   [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces.dictionary_encode(), np.searchsorted(places, starts)


def spread(owner: np.ndarray, words: np.ndarray, ids: np.ndarray, counts: np.ndarray,
           pieces: pa.DictionaryArray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of whole texts from those of their distinct words.

    ``words`` numbers the words of the distinct piece ``owner``, in order for each
    piece; word k has counts[k] tokens of ``ids``. Returns all texts' ids and each text's bounds.
    """
    words = words[np.argsort(owner, kind="stable")]
    per_word = counts[words]
    flat = ids[take_ranges(offsets(counts)[words], per_word)]
    per_piece = np.bincount(np.sort(owner), weights=per_word, minlength=len(pieces.dictionary)).astype(np.int64)
    codes = pieces.indices.to_numpy(zero_copy_only=False)
    lengths = per_piece[codes]
    return flat[take_ranges(offsets(per_piece)[codes], lengths)], offsets(lengths)[bounds]


class BytePairCoder:
    """Encoder and decoder of a byte-level BPE vocabulary in the tokenizers library's JSON form."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocab, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.of_byte = np.array([vocab[c] for _, c in sorted(byte_characters().items())], np.int32)
        byte_of = {c: b for b, c in byte_characters().items()}
        spelled = [b""] * self.size
        for token, i in vocab.items():
            spelled[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, i in self.special.items():
            spelled[i] = token.encode()
        self.lengths = np.array([len(s) for s in spelled])
        self.starts, self.spelled = offsets(self.lengths)[:-1], np.frombuffer(b"".join(spelled), np.uint8)
        self.words = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                      + ")") if self.special else None

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair by binary search over the sorted pair keys."""
        pairs = left.astype(np.int64) * self.size + right
        place = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[place] == pairs, self.ranks[place], NO_RANK)

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many words, given as flat bytes, in one flat array, and how many each word has.

        Every round merges all occurrences of the lowest-ranked pair of each
        unfinished word, then looks up the pairs that have changed.
        """
        symbols, word = self.of_byte[data], np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        inner = np.append(word[:-1] == word[1:], False)[:len(word)]
        rank = np.full(len(symbols), NO_RANK, np.int32)
        rank[inner] = self.pair_ranks(symbols[inner], symbols[1:][inner[:-1]])
        done: list[tuple[np.ndarray, np.ndarray]] = [(word[:0], symbols[:0])]
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            ended = lowest == NO_RANK
            if ended.any():
                done.append((word[ended], symbols[ended]))
                symbols, word, rank, lowest = (x[~ended] for x in (symbols, word, rank, lowest))
            places = np.flatnonzero(rank == lowest)
            if len(places) == 0:
                break
            # in a run of hits, as in "aaaa", every second pair merges
            opens = np.diff(places, prepend=-2) != 1
            places = places[(places - places[opens][np.cumsum(opens) - 1]) % 2 == 0]
            symbols[places] = self.merged[rank[places]]
            keep = np.ones(len(symbols), bool)
            keep[places + 1] = False
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            places -= np.arange(len(places))
            touched = np.zeros(len(word), bool)
            touched[places] = touched[np.maximum(places - 1, 0)] = True
            rank[touched] = NO_RANK
            changed = np.flatnonzero(touched[:-1] & (word[:-1] == word[1:]))
            rank[changed] = self.pair_ranks(symbols[changed], symbols[changed + 1])
        word, symbols = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one flat array, and each text's bounds in it."""
        pieces, bounds = space_pieces(texts)
        plain = pc.match_substring_regex(pieces.dictionary.cast(pa.string()), PLAIN_WORD)
        owners: list[int] = []
        split: list[str] = []
        others = np.flatnonzero(~plain.to_numpy(zero_copy_only=False))
        for k, piece in zip(others.tolist(), pieces.dictionary.take(others).to_pylist()):
            text = piece.decode()
            for part in self.specials.split(text) if self.specials and "<" in text else (text,):
                found = [part] if part in self.special else self.words.findall(part)
                split += found
                owners += [k] * len(found)
        words = pa.concat_arrays([pieces.dictionary.filter(plain), pa.array(split, pa.string()).cast(pa.binary())])
        owner = np.concatenate([np.flatnonzero(plain.to_numpy(zero_copy_only=False)), np.array(owners, np.int64)])
        words = words.dictionary_encode()
        spelled = words.dictionary.to_pylist()
        # the split pattern never yields a special token's string, so such a word is the token itself
        fixed = {spelled.index(t.encode()): i for t, i in self.special.items() if t.encode() in spelled}
        for k in fixed:
            spelled[k] = b""
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        ids, counts = self.merge(np.frombuffer(b"".join(spelled), np.uint8), sizes)
        ids = np.insert(ids, offsets(counts)[list(fixed)], list(fixed.values())) if fixed else ids
        counts[list(fixed)] = 1

        code = words.indices.to_numpy(zero_copy_only=False)
        return spread(owner, code, ids, counts, pieces, bounds)

    def decode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of all tokens, and where each token starts in them."""
        lengths = self.lengths[ids]
        return self.spelled[take_ranges(self.starts[ids], lengths)].tobytes(), offsets(lengths)


@functools.lru_cache(maxsize=2)
def coder(definition: str) -> BytePairCoder:
    """One BytePairCoder for each vocabulary and Python worker."""
    return BytePairCoder(definition)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every document (doc_id, text) with the vocabulary in ``tokenizer_file``.

    Returns doc_id and tokens: the ids as little-endian unsigned 32-bit
    integers. The ids are those of the tokenizers library without added special
    tokens; the string of a special token inside a text becomes that token. A
    null or empty text has no tokens. Other columns of ``docs`` are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(definition.value)
        for batch in text_slices(batches, limit=ENCODED_BYTES):
            ids, bounds = code.encode(pc.fill_null(batch.column("text"), ""))
            tokens = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), tokens], names=["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, tokens binary")


def decode_tokens(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the decoded ``text`` to rows of (doc_id, tokens); bytes that form no character become U+FFFD."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(definition.value)
        for batch in text_slices(batches, "tokens"):
            tokens = batch.column("tokens")
            sizes = pc.fill_null(pc.binary_length(tokens), 0).to_numpy(zero_copy_only=False) // 4
            data, starts = code.decode(np.frombuffer(b"".join(t or b"" for t in tokens.to_pylist()), "<u4"))
            ends = starts[offsets(sizes)]
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), tokens, pa.array(texts, pa.string())],
                                             names=["doc_id", "tokens", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id long, tokens binary, text string")


def byte_pair_round_trip(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode the documents table, decode it again, and return token counts and digests of both sides."""
    tokenizer_file = tokenizer_file or tokenizer_path(VOCABULARY)
    encoded = encode_texts(read_text_table(spark, data_dir, "documents"), tokenizer_file)
    return decode_tokens(encoded, tokenizer_file).select(
        "doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
