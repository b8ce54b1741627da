"""Token ids stored as one wavelet matrix per shard.

A shard is one row, and one file, of a Parquet table: the ids of consecutive
documents as bit-planes with a rank directory. The compressed planes answer
which token stands at a position, how often a token occurs before a position
and where its k-th occurrence is, without unpacking the ids.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.byte_pairs import byte_characters, offsets, space_pieces, spread
from marquee.llm.words import read_text_table, text_slices, tokenizer_path
from marquee.sources.workspace import fresh_folder

VOCABULARY = "word_bpe_49k.json"
SHARD_TOKENS = 4_000_000
RANK_BLOCK = 512
KNOWN_WORDS = 400_000

SHARD_SCHEMA = ("shard long, n_tokens long, doc_ids binary, doc_lengths binary, zeros array<long>, "
                "planes array<binary>, ranks array<binary>")


class WaveletMatrix:
    """Bit-planes of an id sequence, highest bit first, each plane stably parted by the one above."""

    def __init__(self, length: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.length, self.zeros, self.planes, self.ranks = length, zeros, planes, ranks

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        for level in range(bits - 1, -1, -1):
            ones = (ids >> ids.dtype.type(level)) & ids.dtype.type(1) != 0
            packed = np.packbits(ones)
            per_byte = np.append(np.bitwise_count(packed), np.zeros(-len(packed) % (RANK_BLOCK // 8), np.uint8))
            blocks = per_byte.reshape(-1, RANK_BLOCK // 8).sum(axis=1, dtype=np.uint64)
            ranks.append(offsets(blocks).astype("<u8").tobytes())
            planes.append(packed.tobytes())
            low = ids[~ones]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[ones]])
        return cls(len(ids), zeros, planes, ranks)

    def _ones_before(self, level: int, i: int) -> int:
        block = i // RANK_BLOCK
        total = int.from_bytes(self.ranks[level][8 * block:8 * block + 8], "little")
        rest = int.from_bytes(self.planes[level][block * RANK_BLOCK // 8:i // 8 + 1], "big")
        return total + (rest >> (8 - i % 8)).bit_count()

    def _bit(self, level: int, i: int) -> int:
        return self.planes[level][i // 8] >> (7 - i % 8) & 1

    def access(self, i: int) -> int:
        """The id at position i."""
        token = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, i), self._ones_before(level, i)
            token = 2 * token + bit
            i = zeros + ones if bit else i - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start, bits = 0, len(self.zeros)
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            start, end = (zeros + a, zeros + b) if token >> (bits - 1 - level) & 1 else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before position ``end``."""
        if token >> len(self.zeros):
            return 0
        start, end = self._range(token, end)
        return end - start

    def select(self, token: int, k: int) -> int:
        """The position of the k-th occurrence of ``token``, counted from zero; -1 if there are fewer."""
        if not 0 <= k < self.rank(token, self.length):
            return -1
        low, high = 0, self.length  # the smallest prefix that holds k + 1 occurrences
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle) > k else (middle + 1, high)
        return low - 1

    def decode(self) -> np.ndarray:
        """All ids, in order, by undoing the partition of every plane from the last one up."""
        ids = np.zeros(self.length, np.uint32 if len(self.zeros) > 16 else np.uint16)
        for depth, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            ones = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.length).view(bool)
            before = np.empty_like(ids)
            before[~ones] = ids[:zeros]
            before[ones] = ids[zeros:] | ids.dtype.type(1 << depth)
            ids = before
        return ids


class WordTokenizer:
    """Whole-text encoding with the tokenizers library, word by distinct word.

    For vocabularies whose pre-tokenizer drops white space: a text's ids are
    those of its words. Plain words go straight to the library's model in the
    lower-case byte-level spelling that its normalizer would give them; all
    others take the full tokenizer. The ids of recent words are remembered.
    """

    PLAIN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
    ENDED = "^([A-Za-zÀ-ÖØ-öø-ÿ]+)[.,]$"

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.full = Tokenizer.from_str(definition)
        self.model = self.full.model
        self.size = self.full.get_vocab_size()
        self.spelling = {b: c for b, c in byte_characters().items() if b >= 0x80}
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str], plain: bool) -> None:
        if plain:
            spelled = (w if w.isascii() else w.encode().decode("latin-1").translate(self.spelling) for w in words)
            found = [[t.id for t in self.model.tokenize(w)] for w in spelled]
        else:
            found = [e.ids for e in self.full.encode_batch_fast(words, add_special_tokens=False)]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(ids) for ids in found])])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one flat array, and each text's bounds in it."""
        pieces, bounds = space_pieces(texts)
        lists = pc.ascii_split_whitespace(pieces.dictionary.cast(pa.string()))
        owner, parts = pc.list_parent_indices(lists), lists.flatten()
        # a full stop or comma at the end of a word is a token sequence of its own
        stem = pc.replace_substring_regex(parts, self.ENDED, "\\1")
        marked = pc.not_equal(stem, parts)
        mark = pc.utf8_slice_codeunits(parts.filter(marked), -1)
        words = pa.concat_arrays([stem, mark]).dictionary_encode()
        owner = pa.concat_arrays([owner, owner.filter(marked)]).to_numpy(zero_copy_only=False)
        place = np.concatenate([np.arange(len(parts)), np.flatnonzero(marked.to_numpy(zero_copy_only=False))])
        order = np.argsort(place, kind="stable")
        owner, code = owner[order], words.indices.to_numpy(zero_copy_only=False)[order]

        plain = pc.match_substring_regex(words.dictionary, self.PLAIN)
        spelled = pc.if_else(plain, pc.utf8_lower(words.dictionary), words.dictionary).to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        plain = plain.to_pylist()
        for kind in (True, False):
            if new := list({w: None for w, p in zip(spelled, plain) if p is kind and w not in self.known}):
                self._learn(new, kind)
        entry = np.fromiter(map(self.known.__getitem__, spelled), np.int64, len(spelled))
        return spread(owner, entry[code], self.ids, np.diff(self.starts), pieces, bounds)


@functools.lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One WordTokenizer for each vocabulary and Python worker."""
    return WordTokenizer(definition)


def _shard(number: int, bits: int, parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    doc_ids = pa.concat_arrays([p[0] for p in parts]).to_numpy(zero_copy_only=False)
    ids = np.concatenate([p[1] for p in parts]).astype(np.uint32 if bits > 16 else np.uint16)
    matrix = WaveletMatrix.build(ids, bits)
    row = {"shard": number, "n_tokens": len(ids), "doc_ids": doc_ids.astype("<i8").tobytes(),
           "doc_lengths": np.concatenate([p[2] for p in parts]).astype("<i8").tobytes(),
           "zeros": matrix.zeros, "planes": matrix.planes, "ranks": matrix.ranks}
    return pa.RecordBatch.from_pylist([row], pa.schema([
        ("shard", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.binary()), ("doc_lengths", pa.binary()),
        ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))]))


def write_token_shards(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode documents (doc_id, text) in ascending doc_id order and write one file per shard to ``path``.

    ``end_id`` follows every document, so a null or empty text is that id alone.
    Rows with a null doc_id are left out; rows that share a doc_id are written
    in no fixed order. Shards close once they hold ``SHARD_TOKENS`` ids and
    never part a document. Other columns of ``docs`` are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        bits = (max(tokenizer.size, end_id + 1) - 1).bit_length()
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in text_slices(batches):
            ids, bounds = tokenizer.encode(pc.fill_null(batch.column("text"), ""))
            held.append((batch.column("doc_id"), np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1))
            size += len(held[-1][1])
            if size >= SHARD_TOKENS:
                yield _shard(number, bits, held)
                number, held, size = number + 1, [], 0
        if held:
            yield _shard(number, bits, held)

    (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, SHARD_SCHEMA)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            yield row, WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"])


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a shard folder: doc_id, start (ids of all documents before it) and tokens.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, the end id included.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    starts = shards.select("shard", (F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            doc_ids = np.frombuffer(row["doc_ids"], "<i8")
            bounds = offsets(np.frombuffer(row["doc_lengths"], "<i8"))
            data = matrix.decode()
            for a in range(0, len(doc_ids), 2000):
                b = min(a + 2000, len(doc_ids))
                part = data[bounds[a]:bounds[b]].astype("<u4")
                tokens = pa.Array.from_buffers(pa.binary(), b - a, [
                    None, pa.py_buffer(((bounds[a:b + 1] - bounds[a]) * 4).astype(np.int32)), pa.py_buffer(part)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(b - a, row["shard"])), pa.array(doc_ids[a:b]), pa.array(bounds[a:b]), tokens],
                    names=["shard", "doc_id", "offset", "tokens"])

    docs = shards.mapInArrow(run, "shard long, doc_id long, offset long, tokens binary")
    return docs.join(starts, "shard").select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "tokens")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every document of a shard folder that holds ``token``, with its count and first position there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            doc_ids = np.frombuffer(row["doc_ids"], "<i8")
            bounds = offsets(np.frombuffer(row["doc_lengths"], "<i8"))
            found, k, total = [], 0, matrix.rank(token, matrix.length)
            while k < total:
                at = matrix.select(token, k)
                doc = int(np.searchsorted(bounds, at, side="right")) - 1
                after = matrix.rank(token, int(bounds[doc + 1]))
                found.append({"doc_id": int(doc_ids[doc]), "occurrences": after - k, "first_at": at - int(bounds[doc])})
                k = after
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("doc_id", pa.int64()), ("occurrences", pa.int64()), ("first_at", pa.int64())]))

    return spark.read.schema(SHARD_SCHEMA).parquet(path).mapInArrow(
        run, "doc_id long, occurrences long, first_at long")


def token_shards(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Store the documents table as token shards in a new folder and return what the files hold.

    Per document: start, n_tokens (the end id included) and ids_crc32 over its ids.
    """
    path = fresh_folder(spark, "token_shards", data_dir)
    write_token_shards(read_text_table(spark, data_dir, "documents"),
                       tokenizer_file or tokenizer_path(VOCABULARY), end_id, path)
    return read_token_shards(spark, path).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
