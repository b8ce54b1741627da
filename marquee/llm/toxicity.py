"""Toxicity by a classifier chain.

A linear model per category, in a fixed order. Each later model also sees the
probabilities of the earlier categories; in training those come from models that
had not seen the document, so that the chain learns to trust them as far as they
deserve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.byte_pairs import offsets, take_ranges
from marquee.llm.words import Words, cut_lineage, mix, read_text_table, text_slices

#: Labelled documents that the chain is fitted on at most, chosen by the hash of their ids.
TRAINING_ROWS = 20_000
#: Hashed features, and how many of them each category may bring into the chain.
BUCKETS = 1 << 18
CHOSEN = 1_000
#: A feature must be in this many documents, and its frequency in a category so many standard errors from the
#: one outside it. Otherwise rare words of single documents would explain the labels and drown the telling ones.
LEAST_DOCS, LEAST_SCORE = 5, 5.0
#: A word contributes itself and its first letters at these lengths.
STEMS = (4, 5, 6)
FOLDS = 3
STEPS = 150
RIDGE = 1e-4
TRAINING_SLICE = 2 << 20


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word, lower case and without punctuation around it, and the word they belong to."""
    bare = pc.utf8_trim(pc.utf8_lower(words), characters=".,;:!?\"'()[]{}*_-#$%&|<>")
    keys, owners = [], []
    for length in (*STEMS, None):
        part = bare if length is None else pc.utf8_slice_codeunits(bare, 0, length)
        usable = pc.greater_equal(pc.utf8_length(part), length or 1).to_numpy(zero_copy_only=False)
        encoded = part.dictionary_encode()
        hashed = np.fromiter(map(_text_key, encoded.dictionary.to_pylist()), np.uint64, len(encoded.dictionary))
        places = np.flatnonzero(usable)
        keys.append(mix(hashed[encoded.indices.to_numpy(zero_copy_only=False)[places]] + np.uint64(length or 0)))
        owners.append(places)
    return (np.concatenate(keys) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


def _text_key(text: str) -> int:
    data = text.encode()
    return (int.from_bytes(data[:8], "little") * 0x9E3779B97F4A7C15 + int.from_bytes(data[8:], "little")
            * 0xC2B2AE3D27D4EB4F + len(data)) & 0xFFFFFFFFFFFFFFFF


def document_features(texts: pa.Array, columns: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text as (text, feature) pairs; with ``columns``, only those it maps to 0 or more."""
    words = Words(texts)
    features, owner = word_features(words.distinct)
    if columns is not None:
        features = columns[features]
        features, owner = features[features >= 0], owner[features >= 0]
    order = np.argsort(owner, kind="stable")
    features, per_word = features[order], np.bincount(owner, minlength=len(words.distinct))
    lengths = per_word[words.codes]
    pairs = np.repeat(words.owner.astype(np.int64), lengths) * BUCKETS
    pairs = np.sort(pairs + features[take_ranges(offsets(per_word)[words.codes], lengths)])
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass
class Chain:
    """Weights of the categories' models: one per chosen feature, one per earlier category, and the intercept."""

    categories: list[str]
    columns: np.ndarray
    weights: list[np.ndarray]

    def predict(self, n: int, text: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """Probability of every category for ``n`` texts with the given chosen features."""
        known = np.empty((n, 0))
        for weights in self.weights:
            known = np.column_stack([known, _probability(weights, n, text, feature, known)])
        return known


def _probability(weights, n, text, feature, earlier):
    chosen = len(weights) - earlier.shape[1] - 1
    score = np.bincount(text, weights=weights[:chosen][feature], minlength=n)
    return 1 / (1 + np.exp(-np.clip(score + earlier @ weights[chosen:-1] + weights[-1], -30, 30)))


def _fit(target: np.ndarray, text: np.ndarray, feature: np.ndarray, earlier: np.ndarray, chosen: int) -> np.ndarray:
    """Ridge logistic regression by Adam over the whole sample."""
    n = len(target)
    weights = np.zeros(chosen + earlier.shape[1] + 1)
    share = np.clip(target.mean() if n else 0.0, 1e-3, 1 - 1e-3)
    weights[-1] = np.log(share / (1 - share))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        off = (_probability(weights, n, text, feature, earlier) - target) / max(n, 1)
        slope = np.concatenate([np.bincount(feature, weights=off[text], minlength=chosen), off @ earlier, [off.sum()]])
        slope[:-1] += RIDGE * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights


def _of_rows(rows: np.ndarray, text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of the texts that ``rows`` marks, renumbered."""
    used = rows[text]
    return (np.cumsum(rows) - 1)[text[used]], feature[used]


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str]) -> Chain:
    """Fit the chain on ``docs`` (doc_id, text) and ``labels`` (doc_id and a 0/1 column per category), in that order.

    Rows with a null label or id are left out. At most ``TRAINING_ROWS`` rows are
    used. Features are chosen by how far their frequency in a category departs
    from the one outside it. Without rows every probability is near zero.
    """
    complete = labels.where(" AND ".join(f"`{c}` IS NOT NULL" for c in ["doc_id", *categories]))
    chosen_labels = (complete.select("doc_id", F.array(*[F.col(c).cast("int") for c in categories]).alias("labels"))
                     .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    # the sample is bounded, so it goes to the documents and only the chosen texts are moved
    sample = cut_lineage(docs.select("doc_id", F.col("text").cast("string"))
                         .join(F.broadcast(chosen_labels), "doc_id").repartition(F.col("doc_id")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(categories) + 1, BUCKETS), np.int64)
        for batch in text_slices(batches, limit=TRAINING_SLICE):
            labels = np.array(batch.column("labels").to_pylist())
            text, feature = document_features(batch.column("text"))
            totals[0] += np.bincount(feature, minlength=BUCKETS)
            for k in range(len(categories)):
                totals[k + 1] += np.bincount(feature[labels[text, k] == 1], minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(list(totals[:, seen].T), pa.list_(pa.int64()))],
                                         names=["feature", "n"])

    sums = [F.sum(F.col("n")[k]).alias(f"n{k}") for k in range(len(categories) + 1)]
    counts = sample.mapInArrow(count, "feature long, n array<long>").groupBy("feature").agg(*sums).toArrow()
    labels = np.array([r.labels for r in sample.select("doc_id", "labels").orderBy("doc_id").collect()],
                      float).reshape(-1, len(categories))
    n_features, everywhere = counts.column("feature").to_numpy(), counts.column("n0").to_numpy()
    chosen: set[int] = set()
    for k, total in enumerate(labels.sum(axis=0)):
        inside = counts.column(f"n{k + 1}").to_numpy()
        share, rest = everywhere / max(len(labels), 1), max(len(labels) - total, 1)
        spread = np.sqrt(share * (1 - share) * (1 / max(total, 1) + 1 / rest)) + 1e-12
        score = np.abs(inside / max(total, 1) - (everywhere - inside) / rest) / spread
        usable = np.flatnonzero((score >= LEAST_SCORE) & (everywhere >= LEAST_DOCS))
        best = usable[np.lexsort((n_features[usable], -score[usable]))[:CHOSEN]]
        chosen |= set(n_features[best].tolist())
    columns = np.full(BUCKETS, -1)
    columns[sorted(chosen)] = np.arange(len(chosen))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, feature = document_features(batch.column("text"), columns)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), pa.array(feature)],
                                             names=["doc_id", "feature"])

    doc_ids = np.array([r.doc_id for r in sample.select("doc_id").orderBy("doc_id").collect()], np.int64)
    pairs = sample.select("doc_id", "text").mapInArrow(pick, "doc_id long, feature long").toArrow()
    text, feature = np.searchsorted(doc_ids, pairs.column("doc_id").to_numpy()), pairs.column("feature").to_numpy()

    fold = (mix(doc_ids.view(np.uint64)) % np.uint64(FOLDS)).astype(int)
    earlier, weights = np.empty((len(doc_ids), 0)), []
    for k in range(len(categories)):
        unseen = np.zeros(len(doc_ids))
        for f in range(FOLDS if k + 1 < len(categories) else 0):
            fitted = _fit(labels[fold != f, k], *_of_rows(fold != f, text, feature), earlier[fold != f], len(chosen))
            unseen[fold == f] = _probability(fitted, (fold == f).sum(), *_of_rows(fold == f, text, feature),
                                             earlier[fold == f])
        weights.append(_fit(labels[:, k], text, feature, earlier, len(chosen)))
        earlier = np.column_stack([earlier, unseen])
    return Chain(categories, columns, weights)


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """Probabilities of every category for every document (doc_id, text), one row per input row.

    A null or empty text gets those of a text without any known feature. Other
    columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_slices(batches):
            scores = model.predict(batch.num_rows, *document_features(batch.column("text"), model.columns))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, scores.T)],
                                             names=["doc_id", *model.categories])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, " + ", ".join(f"`{c}` double" for c in chain.categories))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the documents table with a chain learned from the labels table: low quality first, then toxic.

    Returns doc_id, both probabilities and whether the document counts as toxic.
    """
    docs, labels = (read_text_table(spark, data_dir, name) for name in ("documents", "labels"))
    categories = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scores = score_toxicity(docs, train_chain(docs, categories, ["low_quality", "toxic"]))
    return scores.select("doc_id", F.col("low_quality").alias("p_low_quality"), F.col("toxic").alias("p_toxic"),
                         (F.col("toxic") >= 0.5).alias("toxic"))
