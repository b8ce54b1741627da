"""URL filtering: host and path rules first, then a list of blocked URLs behind a blocked Bloom filter."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Listed URLs per filter block at the aimed size. A block has eight words of 32 bits and a URL sets one bit in each.
KEYS_PER_BLOCK = 20
#: The filter is broadcast, so it has no more blocks than this (about 20 MB). With longer lists more URLs
#: pass as possible hits; the join with the list still decides.
MOST_BLOCKS = 1 << 18
WORDS = 8


class Rule(NamedTuple):
    """Allow or block a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, closing slash, fragment or tracking parameters; null without a host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: ~p.rlike("^(utm_.*|ref=.*|)$"))), "&")
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    page = F.concat(host, F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(host != "", F.when(kept != "", F.concat(page, F.lit("?"), kept)).otherwise(page))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bit(key: Column, word: int) -> Column:
    return F.call_function("shiftleft", F.lit(1), F.pmod(F.xxhash64(key, F.lit(word)), F.lit(32)).cast("int"))


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter as a table: one row per used block with its words w0 to w7."""
    return (keys.groupBy(_block(F.col("key"), blocks).alias("block"))
            .agg(*[F.bit_or(_bit(F.col("key"), i)).alias(f"w{i}") for i in range(WORDS)]))


def filter_urls(pages: DataFrame, rules: list[Rule], listed: DataFrame) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) by ``rules`` and the blocked URLs in ``listed`` (url).

    Returns page_id, host, path, rule (host and path of the longest rule that
    fits, else null) and verdict: the rule's, or block for a listed URL and
    allow for any other. URLs are compared in canonical form. A null url, or one
    without ``://``, has an empty host and path and is allowed. Repeated pages
    stay repeated; other columns are ignored.
    """
    keys = listed.select(canonical_url(F.col("url")).alias("key")).where("key IS NOT NULL").distinct()
    blocks = min(MOST_BLOCKS, max(1, -(-keys.count() // KEYS_PER_BLOCK)))

    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = (F.when(fits, F.lit(new)).otherwise(old) for new, old in
                         ((r.host + r.path, rule), (r.verdict, verdict)))

    hit = F.lit(True)
    for i in range(WORDS):
        hit = hit & (F.col(f"w{i}").bitwiseAND(_bit(F.col("key"), i)) != 0)
    probed = (pages.select("page_id", F.col("url").cast("string"))
              .select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                      canonical_url(F.col("url")).alias("key"))
              .select("*", rule.alias("rule"), verdict.alias("verdict"), _block(F.col("key"), blocks).alias("block"))
              .join(F.broadcast(bloom_blocks(keys, blocks)), "block", "left")
              .withColumn("possible", F.col("verdict").isNull() & F.coalesce(hit, F.lit(False))))
    columns = ["page_id", "host", "path", "rule"]
    passed = probed.where("NOT possible").select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    confirmed = (probed.where("possible").join(keys.withColumn("listed", F.lit(True)).hint("shuffle_hash"), "key", "left")
                 .select(*columns, F.when(F.col("listed"), "block").otherwise("allow").alias("verdict")))
    return passed.union(confirmed)
