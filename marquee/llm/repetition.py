"""Quality rules on repetition: how much of a text lies in n-grams and lines that occur more than once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import Words, mix, read_text_table, text_slices, window_hashes

#: Largest share of a text's word characters that may lie in duplicated n-grams, by n-gram length in words.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's line characters that may lie in lines equal to an earlier line.
LINE_LIMIT = 0.20
#: Length of the windows whose repeated words are counted.
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _in_repeated_windows(hashed: np.ndarray, words: Words, width: int, with_first: bool) -> np.ndarray:
    """Which words lie in a window of ``width`` words that repeats an earlier one of their text.

    ``with_first`` also marks the words of the window that is repeated.
    """
    windows = window_hashes(hashed, width)
    starts = np.flatnonzero(words.owner[:len(windows)] == words.owner[width - 1:]) if len(windows) else np.empty(0, int)
    keys = mix(windows[starts] ^ mix(words.owner[starts].astype(np.uint64)))
    # a window alone in its bucket of leading bits has no equal; only the others are sorted
    buckets = (keys >> np.uint64(42)).astype(np.int64)
    crowded = np.flatnonzero(np.bincount(buckets)[buckets] > 1) if len(keys) else buckets
    order = crowded[np.argsort(keys[crowded], kind="stable")]
    equal = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(starts), bool)
    repeated[order[1:][equal]] = True
    if with_first:
        repeated[order[:-1][equal]] = True
    opened = np.bincount(starts[repeated], minlength=len(hashed) + 1)
    closed = np.bincount(starts[repeated] + width, minlength=len(hashed) + 1)
    return np.cumsum(opened - closed)[:-1] > 0


def _symbol_counts(texts: pa.Array) -> np.ndarray:
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return _sums(_IS_SYMBOL[data], offsets - offsets[0])


def _repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: lines equal to an earlier one, the characters in them, and the characters of all lines with a word."""
    lists = pc.split_pattern(texts, "\n")
    lines, owner = lists.flatten(), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    encoded = lines.filter(full).dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    owner = owner.filter(full).to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = pc.utf8_length(encoded.dictionary).to_numpy(zero_copy_only=False)[codes]
    first = np.zeros(len(codes), bool)
    first[np.unique(owner * (len(encoded.dictionary) + 1) + codes, return_index=True)[1]] = True
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    return _sums(~first, bounds), _sums(lengths * ~first, bounds), _sums(lengths, bounds)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = pc.fill_null(batch.column("text"), "")
        words = Words(texts)
        lengths = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)[words.codes]
        hashed = mix(words.codes.astype(np.uint64) + np.uint64(1))
        word_chars = _sums(lengths, words.bounds)
        covered = [_sums(lengths * _in_repeated_windows(hashed, words, n, False), words.bounds) for n in NGRAM_LIMITS]
        dup_lines, dup_line_chars, line_chars = _repeated_lines(texts)
        shares = np.stack(covered, axis=1) / np.maximum(word_chars, 1)[:, None]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(word_chars),
            pa.array(_symbol_counts(texts)), pa.array(dup_lines),
            pa.array(_sums(_in_repeated_windows(hashed, words, REPEAT_WINDOW, True), words.bounds)),
            pa.array(list(shares), pa.list_(pa.float64())),
            pa.array(dup_line_chars / np.maximum(line_chars, 1)),
        ], names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                  "ngram_shares", "line_share"])


def repetition_coverage(docs: DataFrame) -> DataFrame:
    """Repetition measures of every document (doc_id, text), one row per input row.

    Counts words, their characters, symbols, lines equal to an earlier line of
    the text and words inside repeated 8-word windows. ``ngram_shares`` holds,
    for each length in ``NGRAM_LIMITS``, the share of word characters inside
    n-grams that repeat an earlier one; ``line_share`` is the share of line
    characters in repeated lines. A null or empty text measures zero throughout.
    Other columns of ``docs`` are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _measure, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                  "n_repeat_words long, ngram_shares array<double>, line_share double")


def passes_repetition_limits() -> Column:
    """True when no measure of ``repetition_coverage`` exceeds its limit."""
    within = F.col("line_share") <= LINE_LIMIT
    for place, limit in enumerate(NGRAM_LIMITS.values()):
        within = within & (F.col("ngram_shares")[place] <= limit)
    return within


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of the documents table and whether each document is kept.

    ``base_failed`` marks texts under 20 words or with over 30 percent of their
    words in repeated 8-word windows. The others are kept within the limits on
    duplicated n-grams and lines.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (repetition_coverage(read_text_table(spark, data_dir, "documents"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & passes_repetition_limits()))
