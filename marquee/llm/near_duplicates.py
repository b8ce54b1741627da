"""Near-duplicate documents by b-bit MinHash.

Every document is reduced to the minima of 128 hash functions over its word
shingles. Bands of full minima bring candidates together; only the low bits of
the minima travel with them, packed into a few words, and a bit count corrected
for chance agreement estimates the similarity. Pairs that may pass are
confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.groups import comparison_units, connected_components, spanning_links, whole_units
from marquee.llm.words import Words, all_columns, cut_lineage, mix, read_text_table, text_slices, window_hashes
from marquee.sources.workspace import materialize

SHINGLE_WORDS = 5
MINIMA, BAND_ROWS, BANDS = 128, 5, 25
KEPT_BITS = 4
#: Standard deviations of the estimate by which a pair may fall short of the threshold and still be confirmed.
MARGIN = 5.0
UNIT_MEMBERS = 8192
UNIT_SHINGLES = 4_000_000

_MULTIPLIERS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_WEIGHTS = mix(np.arange(1000, 1000 + BAND_ROWS * BANDS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the sorted hashes of its distinct 5-word shingles, letters A-Z taken as lower case.

    A text of one to four words has its whole word sequence as the only
    shingle; one without words, or null, has none.
    """
    words = Words(pc.ascii_lower(texts))
    plain = np.fromiter((int.from_bytes(hashlib.blake2b(w, digest_size=8).digest(), "little")
                         for w in words.distinct.cast(pa.binary()).to_pylist()), np.uint64, len(words.distinct))
    values = plain[words.codes] if len(plain) else np.empty(0, np.uint64)
    windows = mix(window_hashes(values, SHINGLE_WORDS))
    for start, n in zip(words.bounds, words.counts):
        if n >= SHINGLE_WORDS:
            yield distinct(windows[start:start + n - SHINGLE_WORDS + 1])
        elif n:
            yield mix(window_hashes(values[start:start + n], n) + np.uint64(n))
        else:
            yield np.empty(0, np.uint64)


def distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty set, a few thousand shingles at a time."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        np.minimum(least, (shingles[start:start + 512, None] * _MULTIPLIERS).min(axis=0), out=least)
    return least


def pack_low_bits(least: np.ndarray) -> bytes:
    """The low ``KEPT_BITS`` bits of every minimum, one bit-plane after the other."""
    planes = (least >> np.arange(KEPT_BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    return np.packbits(planes.astype(np.uint8), axis=1).tobytes()


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard estimates from packed signatures, shape (planes, words): unequal minima agree by chance in 1 of 2^b."""
    differing = np.bitwise_or.reduce(one ^ others, axis=-2)
    agree = 1 - np.bitwise_count(differing).sum(axis=-1) / MINIMA
    chance = 0.5 ** KEPT_BITS
    return (agree - chance) / (1 - chance)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sizes, digests, packed, bands = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            least = minima(shingles) if len(shingles) else None
            packed.append(None if least is None else pack_low_bits(least))
            bands.append(None if least is None else
                         (least[:BANDS * BAND_ROWS] * _BAND_WEIGHTS).reshape(BANDS, BAND_ROWS).sum(axis=1))
        keys = [None if b is None else mix(b + np.arange(BANDS, dtype=np.uint64)).view(np.int64) for b in bands]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(packed, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "digest", "packed", "bands"])


def _signature_array(column: pa.ChunkedArray) -> np.ndarray:
    flat = np.frombuffer(b"".join(column.to_pylist()), np.uint64)
    return flat.reshape(-1, KEPT_BITS, MINIMA // 64)


def _links(table: pa.Table, links: list[tuple[int, int]]) -> pa.RecordBatch:
    ids = table.column("id").to_numpy()
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[ends[:, 0]]), pa.array(ids[ends[:, 1]])], names=["a", "b"])


def _unit_ranges(table: pa.Table) -> Iterator[tuple[int, int]]:
    units = table.column("unit").to_numpy()
    starts = np.flatnonzero(np.diff(units, prepend=units[0] - 1 if len(units) else 0))
    return zip(starts, [*starts[1:], len(units)])


def _estimated_links(least_estimate: float):
    """Kernel: join the members of each band bucket whose estimate says that they may be similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches):
            packed, links = _signature_array(table.column("packed")), []
            for start, end in _unit_ranges(table):
                own = packed[start:end]
                links += [(start + i, start + j) for i, j in spanning_links(
                    end - start, lambda i, others: estimated_similarity(own[i], own[others]) >= least_estimate)]
            yield _links(table, links)

    return run


def _confirmed_links(percent: int, least_estimate: float):
    """Kernel: join the members of each unit whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches):
            packed, links = _signature_array(table.column("packed")), []
            for start, end in _unit_ranges(table):
                sets = [s for part in text_slices(table.slice(start, end - start).to_batches())
                        for s in shingle_sets(part.column("text"))]
                links += [(start + i, start + j) for i, j in
                          spanning_links(len(sets), _exact_test(sets, packed[start:end], percent, least_estimate))]
            yield _links(table, links)

    return run


def _exact_test(sets: list[np.ndarray], packed: np.ndarray, percent: int, least_estimate: float):
    """Test of one member against others: the estimate first, then 100 * |intersection| >= percent * |union|."""
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    together = np.concatenate(sets)
    values = distinct(together)
    flat = np.searchsorted(values, together)
    marked = np.zeros(len(values), bool)

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        passed = estimated_similarity(packed[i], packed[others]) >= least_estimate
        own = flat[bounds[i]:bounds[i + 1]]
        marked[own] = True
        for k in np.flatnonzero(passed):
            j = others[k]
            shared = int(np.count_nonzero(marked[flat[bounds[j]:bounds[j + 1]]]))
            passed[k] = 100 * shared >= percent * (sizes[i] + sizes[j] - shared)
        marked[own] = False
        return passed

    return similar


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group the documents (doc_id, text) whose shingle sets are linked by a similarity of ``percent`` or more.

    Returns doc_id, n_shingles (size of the shingle set), component_id (the
    smallest doc_id that links reach, its own included) and kept (doc_id is
    component_id), one row per input row. Other columns of ``docs`` are ignored.

    Copies with equal sets are joined by a digest first, so only one of them is
    compared. Texts that are null or without words are linked with nothing. Rows
    that share a doc_id count as one document. Rows with a null doc_id take no
    part and return a null component and kept.
    """
    chance = 0.5 ** KEPT_BITS
    expected = percent / 100 + (1 - percent / 100) * chance
    least_estimate = percent / 100 - MARGIN * (expected * (1 - expected) / MINIMA) ** 0.5 / (1 - chance)

    features = cut_lineage(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _signatures, "doc_id long, n_shingles long, digest binary, packed binary, bands array<long>"))
    known = features.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    classes = known.groupBy("digest").agg(F.min("doc_id").alias("id"))
    members = known.select("doc_id", "digest").join(classes, "digest").select("doc_id", "id")
    leaders = (known.join(classes, (known.digest == classes.digest) & (known.doc_id == classes.id), "left_semi")
               .select(F.col("doc_id").alias("id"), "n_shingles", "packed", "bands"))

    buckets = leaders.select("id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    candidates = (buckets.join(shared, "band").join(leaders.select("id", "packed"), "id")
                  .withColumn("one", F.lit(1)))
    close = (comparison_units(candidates, "band", "one", UNIT_MEMBERS).select("unit", "id", "packed")
             .mapInArrow(_estimated_links(least_estimate), "a long, b long").distinct())
    clusters = connected_components(close)

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    clustered = clusters.join(leaders.select("id", "n_shingles", "packed"), "id")
    confirmed = (comparison_units(clustered, "component", "n_shingles", UNIT_SHINGLES)
                 .select("unit", "id", "packed").join(texts, "id")
                 .repartition("unit").sortWithinPartitions("unit")
                 .mapInArrow(_confirmed_links(percent, least_estimate), "a long, b long"))

    same_id = members.where("doc_id <> id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    components = connected_components(confirmed.union(same_id)).withColumnRenamed("id", "doc_id")
    return (features.select("doc_id", "n_shingles").join(components, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs``, all columns, with one row left of each group of near duplicates: the one with the smallest doc_id.

    Rows that share a doc_id are one document, so one of them stays. Rows with a null doc_id stay.
    """
    # stored as tables, so that Spark knows their sizes and leaves the texts in place while the ids are few
    dropped = materialize(near_duplicates(docs, percent).where("NOT kept").select("doc_id").distinct())
    repeated = materialize(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n"))
                           .where("n > 1").select("doc_id").join(dropped, "doc_id", "left_anti"))
    return (docs.join(dropped.union(repeated), "doc_id", "left_anti")
            .union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
            .select(all_columns(docs)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table at 85 percent similarity."""
    return near_duplicates(read_text_table(spark, data_dir, "documents"))
