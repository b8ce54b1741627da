"""Benchmark passages inside documents, found by containment of word shingles.

Only the benchmark items are sketched: an item keeps the shingles with the
smallest hashes, and the share of them that a document holds estimates how much
of the item it contains, however long the document is. Items are partitioned by
size, which sets the sketch and the hits it takes. Candidates are confirmed on
all shingles of the item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import cut_lineage, read_text_table

SHINGLE_WORDS = 5
SKETCH = 32
#: Characters of scripts that put no space between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
UNSPACED = ("[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30fa\u30fc-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f"
            "\U00020000-\U0003ffff]")
#: Punctuation of those scripts, which separates words as a space does.
WIDE_PUNCTUATION = "[\u3000-\u3003\u3008-\u3011\u3014-\u301f\u30fb\uff01-\uff0f\uff1a-\uff20\uff61-\uff65]"
PUNCTUATION = ".,;:!?\"'()[]{}*_-"
MOST_WORDS = 2**31 - 1
#: Standard deviations by which a sketch may fall short of the threshold and still be confirmed.
MARGIN = 4
#: Sketches up to this many rows (about 50 MB) are broadcast; Spark shuffles larger ones.
MOST_BROADCAST_ROWS = 2_000_000


def word_hashes(rows: DataFrame, key: str) -> DataFrame:
    """The words of ``text``, hashed, in reading order: (key, w0).

    Words stand between white space; they are compared in lower case and without
    punctuation around them. In scripts without spaces every character is a word.
    """
    apart = F.regexp_replace("text", f"({UNSPACED})|{WIDE_PUNCTUATION}", " $1 ")
    text = F.lower(F.when(F.col("text").rlike(f"[{UNSPACED}{WIDE_PUNCTUATION}]"), apart).otherwise(F.col("text")))
    for space in "\n\r\t":
        text = F.replace(text, F.lit(space), F.lit(" "))
    # each step is a column of its own: an expression inside a lambda would be computed anew for every element
    return (rows.select(key, F.split(text, " ").alias("words"))
            .select(key, F.transform(F.array_remove("words", ""), lambda w: F.xxhash64(F.btrim(w, F.lit(PUNCTUATION))))
                    .alias("w0")))


def shingles(words: DataFrame, key: str, lengths: Sequence[int] = (SHINGLE_WORDS,)) -> DataFrame:
    """All runs of so many words, five at most, in the result of ``word_hashes``; hashed, a row for each: (key, shingle)."""
    following = [F.slice("w0", k + 1, MOST_WORDS).alias(f"w{k}") for k in range(1, SHINGLE_WORDS)]
    runs = (words.select(key, F.explode(F.arrays_zip("w0", *following)).alias("run"))
            .where(F.col(f"run.w{min(lengths) - 1}").isNotNull()))
    hashes = [F.xxhash64(*[F.col(f"run.w{k}") for k in range(n)]) for n in lengths]
    if len(hashes) == 1:
        return runs.select(key, hashes[0].alias("shingle"))
    full = [F.when(F.col(f"run.w{n - 1}").isNotNull(), value) for n, value in zip(lengths, hashes)]
    return runs.select(key, F.explode(F.array(*full)).alias("shingle")).where("shingle IS NOT NULL")


def item_shingles(items: DataFrame) -> DataFrame:
    """Shingles of the benchmark items and their length in words: (item_id, shingle, n_words).

    An item under five words has its whole word sequence as the only shingle.
    """
    words = word_hashes(items, "item_id")
    whole = F.xxhash64(*[F.get("w0", F.lit(k)) for k in range(SHINGLE_WORDS - 1)])  # nulls add nothing to the hash
    short = words.where(F.size("w0").between(1, SHINGLE_WORDS - 1)).select(
        "item_id", whole.alias("shingle"), F.size("w0").alias("n_words"))
    return shingles(words, "item_id").withColumn("n_words", F.lit(SHINGLE_WORDS)).union(short)


def contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Pairs of documents (doc_id, text) and benchmark items (item_id, text) they contain.

    An item is contained if at least ``containment`` of its distinct shingles
    occur in the document. Returns doc_id, item_id, item_shingles, shared and
    containment, one row per pair. An item under five words is contained where
    its words follow each other in the document, so an everyday phrase is found
    in much ordinary prose. Rows with a null id are not searched. Rows that share
    an id are taken together. Other columns are ignored.
    """
    full = cut_lineage(item_shingles(items.where("item_id IS NOT NULL")).distinct().groupBy("item_id")
                       .agg(F.array_sort(F.collect_list("shingle")).alias("item_set"),
                            F.collect_set("n_words").alias("lengths")))
    lengths = sorted(r.n for r in full.select(F.explode("lengths").alias("n")).distinct().collect()) or [SHINGLE_WORDS]
    size = F.size("item_set")
    # the largest set of each power-of-two partition gives the widest spread of hits in a sketch
    largest = F.pow(F.lit(2), F.floor(F.log2(size)) + 1) - 1
    spread = F.sqrt(SKETCH * containment * (1 - containment) * F.greatest(F.lit(0.0), 1 - SKETCH / largest))
    least_hits = F.when(size <= SKETCH, F.ceil(size * containment - 1e-9)).otherwise(
        F.greatest(F.lit(1), F.floor(SKETCH * containment - MARGIN * spread)))
    sketch = full.select("item_id", least_hits.alias("least_hits"),
                         F.explode(F.slice("item_set", 1, SKETCH)).alias("shingle"))
    sketch = F.broadcast(sketch) if full.count() * SKETCH <= MOST_BROADCAST_ROWS else sketch

    named = docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("string"))
    found = (shingles(word_hashes(named, "doc_id"), "doc_id", lengths).join(sketch, "shingle")
             .select("doc_id", "item_id", "least_hits", "shingle").distinct()
             .groupBy("doc_id", "item_id", "least_hits").agg(F.count("*").alias("hits"))
             .where("hits >= least_hits").select("doc_id", "item_id"))
    candidates = cut_lineage(found)

    suspects = named.join(candidates.select("doc_id").distinct(), "doc_id")
    sets = shingles(word_hashes(suspects, "doc_id"), "doc_id", lengths).distinct()
    wanted = candidates.join(full, "item_id").select("doc_id", "item_id", F.size("item_set").alias("item_shingles"),
                                                     F.explode("item_set").alias("shingle"))
    return (wanted.join(sets, ["doc_id", "shingle"]).groupBy("doc_id", "item_id", "item_shingles")
            .agg(F.count("*").alias("shared"))
            .withColumn("containment", F.col("shared") / F.col("item_shingles"))
            .where(F.col("shared") >= F.col("item_shingles") * containment - 1e-9))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of a data folder that contain a passage of its benchmark table."""
    return contaminated(read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark"))
