"""Language identification that allows for several languages in one text.

Character trigram counts of labelled texts give each word a likelihood under
each language. Expectation-maximisation fits the share of every language in a
document, and languages that don't pay for themselves in penalised likelihood
are dropped from its mixture.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import Words, mix, read_text_table, text_slices

UNKNOWN = "und"
#: Trigrams are hashed to this many buckets, so a model holds languages x buckets counts at most.
BUCKETS = 1 << 16
SMOOTHING = 0.5
ROUNDS = 12
ROUNDS_AFTER_DROP = 5
#: Cost in log-likelihood of one more language, times the logarithm of the number of words.
PENALTY = 1.5
#: Text judged at a time: the likelihoods of its words take some forty times as much memory.
TEXT_SLICE = 4 << 20


@functools.cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def word_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the letter trigrams of all words, in lower case, and the word each belongs to.

    One trigram is centred on every letter; anything else counts as a word boundary.
    """
    joined = "\n" + "\n".join(words.to_pylist()).lower() + "\n"
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    letter = _letters()[points]
    owner = np.cumsum(points == 10) - 1
    spaced = np.where(letter, points, 32).astype(np.uint64)
    centre = np.flatnonzero(letter)
    keys = spaced[centre - 1] << np.uint64(42) | spaced[centre] << np.uint64(21) | spaced[centre + 1]
    return (mix(keys) % np.uint64(BUCKETS)).astype(np.int64), owner[centre]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in text_slices(batches, limit=TEXT_SLICE):
        words = Words(batch.column("text"))
        buckets, owner = word_trigrams(words.distinct)
        langs = batch.column("lang").dictionary_encode()
        of_word = langs.indices.to_numpy(zero_copy_only=False)[words.owner]
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            uses = np.bincount(words.codes[of_word == k], minlength=len(words.distinct))
            counts = np.bincount(buckets, weights=uses[owner], minlength=BUCKETS)
            totals[lang] = totals[lang] + counts if lang in totals else counts
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen),
                                          pa.array(counts[seen].astype(np.int64))], names=["lang", "bucket", "n"])


def train_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Count the trigrams of every labelled text (text, lang) and return the languages and their log-probabilities.

    Rows with a null text or language teach nothing. The result has a row of
    ``BUCKETS`` values per language, whatever the amount of text.
    """
    counts = (labelled.where("text IS NOT NULL AND lang IS NOT NULL")
              .select(F.col("text").cast("string"), F.col("lang").cast("string"))
              .mapInArrow(_count_trigrams, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    langs = sorted(set(counts.column("lang").to_pylist()))
    table = np.full((len(langs), BUCKETS), SMOOTHING)
    rows = pc.index_in(counts.column("lang"), pa.array(langs, pa.string())).to_numpy()
    table[rows, counts.column("bucket").to_numpy()] += counts.column("n").to_numpy()
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def mixtures(words: Words, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text, shape (texts, languages), and which texts have a letter.

    Starts from all languages, then drops the smallest share again and again
    and keeps, for each text, the set with the best penalised likelihood.
    """
    buckets, owner = word_trigrams(words.distinct)
    n_texts, n_langs = len(words.counts), len(model)
    lettered = np.zeros(len(words.distinct), bool)
    lettered[owner] = True
    used = lettered[words.codes]
    codes, text = words.codes[used], words.owner[used]
    count = np.bincount(text, minlength=n_texts)
    has_text = count > 0
    shares = np.zeros((n_texts, n_langs))
    if not has_text.any() or n_langs == 0:
        return shares, has_text
    score = np.stack([np.bincount(owner, weights=row[buckets], minlength=len(words.distinct)) for row in model], axis=1)
    likelihood = np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -60)).astype(np.float32)
    first, row = np.searchsorted(text, np.flatnonzero(has_text)), np.repeat(np.arange(has_text.sum()), count[has_text])
    size, seen = count[has_text][:, None], likelihood[codes]
    current = np.full((len(first), n_langs), 1 / n_langs, np.float32)
    best, best_value = current, np.full(len(first), -np.inf)
    for kept in range(n_langs, 0, -1):
        for _ in range(ROUNDS if kept == n_langs else ROUNDS_AFTER_DROP if kept > 1 else 0):
            joint = seen * current[row]
            joint /= np.maximum(joint.sum(axis=1, keepdims=True), 1e-30)
            current = np.add.reduceat(joint, first, axis=0) / size
        mixed = np.log(np.maximum((seen * current[row]).sum(axis=1), 1e-30))
        value = np.add.reduceat(mixed, first) - PENALTY * (kept - 1) * np.log(size[:, 0] + 1)
        better = value > best_value
        best, best_value = np.where(better[:, None], current, best), np.where(better, value, best_value)
        present = np.where(current > 0, current, np.inf)
        if kept > 1:
            current = current.copy()
            several = (current > 0).sum(axis=1) >= kept
            current[np.flatnonzero(several), present.argmin(axis=1)[several]] = 0
            current /= current.sum(axis=1, keepdims=True)
    shares[has_text] = best / best.sum(axis=1, keepdims=True)
    return shares, has_text


def identify_languages(docs: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """Languages of every document (doc_id, text), from the text alone.

    Returns doc_id, lang_pred (the language with the largest share), score (that
    share) and shares (all languages of the chosen set). A text that is null or
    has no letter, or a model without languages, gives ``und``, score 0 and no
    shares. Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((langs, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        for batch in text_slices(batches, limit=TEXT_SLICE):
            shares, known = mixtures(Words(batch.column("text")), table)
            known = known & bool(names)
            top = shares.argmax(axis=1) if names else np.zeros(len(known), int)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([names[k] if ok else UNKNOWN for k, ok in zip(top, known)], pa.string()),
                pa.array(np.minimum(shares.max(axis=1), 1.0) if names else np.zeros(len(known))),
                pa.array([[(names[k], float(s[k])) for k in np.flatnonzero(s)] for s in shares],
                         pa.map_(pa.string(), pa.float64())),
            ], names=["doc_id", "lang_pred", "score", "shares"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, shares map<string, double>")


def keep_identified(docs: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """The rows of ``docs`` whose text has a letter, with the language of its largest share in the column ``lang``.

    All columns stay; ``lang`` is added if there is none. A model without
    languages can't correct anything, so it leaves ``lang`` as it is.
    """
    if "lang" not in docs.columns:
        docs = docs.withColumn("lang", F.lit(None).cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast((langs, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        for batch in text_slices(batches, limit=TEXT_SLICE):
            shares, known = mixtures(Words(batch.column("text")), table)
            if names:
                old, place = batch.column("lang"), batch.schema.get_field_index("lang")
                batch = batch.set_column(place, "lang", pa.array(names, old.type).take(pa.array(shares.argmax(axis=1))))
            yield batch.filter(pa.array(known))

    return docs.mapInArrow(run, docs.schema)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """The third of the documents whose labels the model never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the languages of the documents table with a model learned from two thirds of it."""
    docs = read_text_table(spark, data_dir, "documents")
    langs, model = train_languages(docs.where(~is_held_out()))
    return identify_languages(docs, langs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "shares")
