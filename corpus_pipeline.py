"""From raw documents to training tokens, in five stages.

Every stage takes the documents that the one before it kept, stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import byte_pairs, decontamination, language, near_duplicates, secret_scan
from marquee.llm.words import all_columns, read_text_table, tokenizer_path
from marquee.sources.workspace import fresh_folder, materialize

#: Characters of the shortest benchmark item that removes documents; shorter ones, like "Yes.", stand in any text.
SHORTEST_PASSAGE = 20


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in which a language can be recognised, and store that language as ``lang``."""
    return language.keep_identified(docs, *language.train_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, linked by a similarity of 80 percent or more."""
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a passage of the benchmark table, if it is long enough to tell."""
    items = read_text_table(spark, sf_dir, "benchmark").where(F.length("text") >= SHORTEST_PASSAGE)
    found = decontamination.contaminated(docs, items)
    # as a stored table of known size, so that the texts stay in place while few are to go
    dropped = materialize(found.select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti").select(all_columns(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_pairs.encode_texts(docs, tokenizer_path(byte_pairs.VOCABULARY))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder and return the stored tokens."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, f"corpus_{name}", sf_dir)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
