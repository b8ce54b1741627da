"""Source mixes, fill-in-the-middle texts and manifests against plain versions of the same rules."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from marquee.llm import manifest, middle_filling, source_mix


def shares(sizes, weights, most):
    """Targets by handing the excess on until no source is above its limit."""
    full, left = {}, sum(sizes.values())
    while len(full) < len(sizes):
        level = left / sum(w for s, w in weights.items() if s not in full)
        over = [s for s, w in weights.items() if s not in full and level * w > most * sizes[s]]
        if not over:
            return {s: full.get(s, level * w) for s, w in weights.items()}
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]
    return full


@pytest.fixture(scope="module")
def mixed_docs(spark):
    # made-up texts: source a is tiny, b has one long document, a null source, null and empty texts, extra columns
    rows = [(i, "a", "w " * 3) for i in range(20)] + [(100 + i, "b", "x\ty " * (i % 40)) for i in range(300)]
    rows += [(500, "b", "long " * 2000), (501, "b", None), (None, "c", "no id"), (502, "c", "")]
    rows += [(1000 + i, "c", "z " * (i % 90)) for i in range(400)] + [(2000 + i, None, "n " * 11) for i in range(300)]
    return spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, source string, text string, rank double")


def test_mix_meets_its_targets(mixed_docs):
    weights = source_mix.weights_in_turn(mixed_docs, (5, 2, 1))
    named = {r.source: r.weight for r in weights.collect()}
    assert named == {"a": 5.0, "b": 2.0, "c": 1.0, None: 5.0}
    rows = source_mix.mix_sources(mixed_docs, weights).collect()
    sizes = {s: sum(r.size for r in rows if r.source == s) for s in named}
    assert len(rows) == mixed_docs.count() and sizes["b"] == 2 * sum(i % 40 for i in range(300)) + 2000
    for source, target in shares(sizes, named, 3).items():
        own = [r for r in rows if r.source == source]
        assert all(r.target == pytest.approx(target) and r.source_size == sizes[source] for r in own)
        # after the fills, no document that was left out would still fit
        assert target - sum(r.taken for r in own) < 12 and sum(r.taken for r in own) <= target + 1e-6
        assert {r.copies - int(target / sizes[source]) for r in own} <= {0, 1} and max(r.copies for r in own) <= 3
    again = source_mix.mix_sources(mixed_docs.repartition(7), weights).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mix_draws_by_odds_and_repeats_documents(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "if(id < 4000, 's', 't') AS source",
                                        "repeat('w ', if(id % 2 = 0, 10, 9)) AS text")
    weights = spark.createDataFrame([("s", 1.0), ("t", 3.0), ("absent", 2.0)], "source string, weight double")
    mix = source_mix.mix_sources(docs, weights, odds=lambda size: F.when(size == 10, 4).otherwise(1)).cache()
    drawn = {r["even"]: r.n for r in mix.where("source = 's' AND copies > 0").groupBy(
        (F.col("doc_id") % 2 == 0).alias("even")).agg(F.count("*").alias("n")).collect()}
    # of 38,000 words 14,250 are drawn, with odds of four to one between the two kinds
    assert 2.0 < drawn[True] / drawn[False] < 3.2
    texts = source_mix.mixed_documents(docs, mix)
    assert texts.columns == docs.columns and texts.count() == mix.agg(F.sum("copies")).first()[0]
    left_out = source_mix.mix_sources(docs, weights.where("source = 's'")).groupBy("source").agg(F.sum("taken")).collect()
    taken = {r[0]: r[1] for r in left_out}
    assert 57000 - 9 < taken["s"] <= 57000 and taken["t"] == 0
    assert source_mix.mix_sources(docs.limit(0), weights).count() == 0


# Made up to try every kind of cut: marks, white space at both ends, several bytes per letter, words longer than a frame.
TEXTS = ["", None, " ", "one", " one two\n", "a <P> b", "é日本 🎉🎉 ß\x1c q  ", "\n\n x\t\ty \x0b z", "w" * 100 + " v " + "é" * 77,
         *("word, " * n + "end" for n in range(1, 60)), *("ab\n" * n for n in range(1, 60))]


def arranged_plainly(doc_id, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    name = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(name[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [7, 64, 32768])
def test_middle_filling_equals_plain_strings(spark, scratch, frame_bytes):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, form string")
    middle_filling.store_frames(docs, f"{scratch}/frames", frame_bytes)
    arranged = middle_filling.fill_in_middle(spark.read.parquet(f"{scratch}/frames"))
    texts = {r.doc_id: r.text for r in middle_filling.arranged_texts(arranged).collect()}
    rows = middle_filling.arranged_digests(arranged).collect()
    assert len(rows) == len(TEXTS) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        *expected, output = arranged_plainly(r.doc_id, text)
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == expected and texts[r.doc_id] == output
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_middle_filling_of_odd_tables(spark, scratch):
    docs = spark.createDataFrame([(None, "a b c"), (5, "same"), (5, "same")], "doc_id long, text string")
    for name, table in (("odd", docs), ("empty", docs.limit(0))):
        middle_filling.store_frames(table, f"{scratch}/{name}")
        rows = middle_filling.arranged_digests(middle_filling.fill_in_middle(
            spark.read.schema(middle_filling.STORED).parquet(f"{scratch}/{name}")))
        assert rows.count() == table.count()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root of a list of digests, and for each of them its siblings on the way up."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            start = at // 16 * 16
            paths[i].append((nodes[start:at], nodes[at + 1:start + 16]))
            place[i] = at // 16
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain_fold(node, path):
    for left, right in path:
        node = sha("".join(left) + node + "".join(right))
    return node


def check_manifest(rows):
    got = manifest.manifest(rows).collect()
    given = sorted(rows.select("source", "doc_id", "leaf", "found").collect(), key=lambda r: (
        r.source is not None, (r.source or "").encode(), r.doc_id is not None, r.doc_id or 0, r.leaf))
    names = list(dict.fromkeys(r.source for r in given))
    trees = [plain_tree([r.leaf for r in given if r.source == s]) for s in names]
    root, tops = plain_tree([t[0] for t in trees])
    expected = []
    for s, (subroot, paths), top in zip(names, trees, tops):
        for r, path in zip((r for r in given if r.source == s), paths):
            new = plain_fold(r.found or r.leaf, path + top)
            expected.append((r.doc_id, r.leaf, subroot, root, sha("".join("".join(a + b) for a, b in path + top)), new, new == root))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    return got


def test_manifest_of_several_blocks(spark):
    # source big needs three blocks of which the last has one leaf; many sources make a tree of several levels
    rows = spark.range(8193).selectExpr("id AS doc_id", "'big' AS source").union(
        spark.range(60).selectExpr("id", "concat('é', id div 3)")).union(spark.range(1).selectExpr("id", "cast(null AS string)"))
    rows = rows.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("source"))).withColumn(
        "found", F.when(F.col("doc_id") % 7 == 0, manifest.row_digest(F.col("doc_id"))))
    got = check_manifest(rows)
    assert [r.verified for r in got] == [r.doc_id % 7 != 0 for r in got]


def test_manifest_of_odd_rows(spark):
    schema = "doc_id long, source string, leaf string, found string, size string"
    leaf = sha("x")
    rows = spark.createDataFrame([(None, "a", leaf, None, "s"), (1, "a", leaf, leaf, "s"), (1, "a", leaf, leaf, "s"),
                                  (2, None, sha("y"), sha("z"), None)], schema)
    check_manifest(rows)
    check_manifest(rows.limit(1))
    assert manifest.manifest(rows.limit(0)).count() == 0


def test_row_digest(spark):
    row = spark.createDataFrame([(7, None, "é")], "a long, b string, c string").select(
        manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == sha("1:7-2:é")
