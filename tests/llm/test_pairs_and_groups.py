"""Near duplicates and benchmark passages against brute force on small made-up texts."""

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from marquee.llm import near_duplicates
from marquee.llm.decontamination import contaminated
from marquee.llm.groups import connected_components, spanning_links

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "r", "s")]
SCHEMA = "doc_id long, text string, source string, component long"


def varied(base, edits, rng):
    words = list(base)
    for place in rng.sample(range(len(words)), edits):
        words[place] = rng.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Families of edited copies, exact copies, short, empty, null and very long texts, all made up."""
    rng = random.Random(5)
    out = []
    for _ in range(4):
        base = [rng.choice(WORDS) for _ in range(150)]
        out += [varied(base, rng.randint(0, 5), rng) for _ in range(25)]
    out += [out[0], out[0].upper(), out[0].replace(" ", "\n\t "), "", None, "  \n", "one two", "One  two", "two one", "x"]
    return out + [" ".join(rng.choice(WORDS) for _ in range(30_000)), "ſ K", "s k"]


def brute_components(texts):
    sets, parent = [], list(range(len(texts)))
    for text in texts:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    for j, b in enumerate(sets):
        for i, a in enumerate(sets[:j]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and parent[i] != parent[j]:
                old, new = max(parent[i], parent[j]), min(parent[i], parent[j])
                parent = [new if p == old else p for p in parent]
    return [(i, len(s), parent[i], parent[i] == i) for i, s in enumerate(sets)]


@pytest.mark.parametrize("members, shingles", [(8192, 4_000_000), (7, 900)])
def test_groups_equal_those_of_all_pairs(spark, texts, monkeypatch, members, shingles):
    monkeypatch.setattr(near_duplicates, "UNIT_MEMBERS", members)
    monkeypatch.setattr(near_duplicates, "UNIT_SHINGLES", shingles)
    docs = spark.createDataFrame([(i, t, "a", 7) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs).collect())) == brute_components(texts)


def test_one_row_of_each_group_stays(spark):
    same = " ".join(WORDS[:40])
    docs = spark.createDataFrame([(3, same, "a", 1), (2, same, "b", 2), (2, same, "b", 2), (5, "other", "c", 3),
                                  (None, same, "d", 4), (6, None, None, None)], SCHEMA)
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or -1, r.source) for r in left.collect()) == [(-1, "d"), (2, "b"), (5, "c"), (6, None)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    dotted = docs.withColumnRenamed("source", "meta.source")
    assert near_duplicates.drop_near_duplicates(dotted).columns == dotted.columns


def test_training_text_keeps_one_of_two_copies_above_80_percent(spark):
    words = WORDS[:104]
    docs = [" ".join(words), " ".join(words[:94] + WORDS[120:130]), " ".join(words[:90] + WORDS[140:154])]
    left = corpus_pipeline.drop_near_duplicates(  # 90 of 110 shingles are shared, then 86 of 114
        spark, spark.createDataFrame([(i, t, "a", 7) for i, t in enumerate(docs)], SCHEMA), "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 2]
    assert (1 - 0.8 ** near_duplicates.BAND_ROWS) ** near_duplicates.BANDS < 1e-4  # chance that no band joins a pair


def test_estimate_is_close_to_the_true_similarity():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**63, 3000).astype(np.uint64)
    one, other = values[:2000], values[400:2400]
    packed = [np.frombuffer(near_duplicates.pack_low_bits(near_duplicates.minima(v)), np.uint64)
              .reshape(near_duplicates.KEPT_BITS, -1) for v in (one, other)]
    assert abs(near_duplicates.estimated_similarity(packed[0], packed[1][None])[0] - 1600 / 2400) < 0.2


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (101, 100)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_of_a_hub(spark):
    # more links than an id may have before they are spread over all tasks, some of them leading on
    links = [(i, 5) for i in range(6, 1500)] + [(i, i + 5000) for i in range(6, 50)] + [(3, 1499), (9000, 9001)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 3 for i in [3, *range(5, 1500), *range(5006, 5050)]} | {9000: 9000, 9001: 9000}


def test_spanning_links_join_what_all_pairs_join():
    at = np.array([0.0, 5.0, 1.0, 2.0, 6.5, 9.9])
    links = list(spanning_links(6, lambda i, others: abs(at[others] - at[i]) <= 1.5))
    assert sorted(map(sorted, links)) == [[0, 2], [1, 4], [2, 3]]


def test_contaminated_documents_equal_brute_force(spark):
    rng = random.Random(8)
    items = [" ".join(rng.choice(WORDS) for _ in range(n)) for n in (5, 9, 40, 90, 300)] + ["too short", "", None]
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    docs = [f"{prose(3000)} {i} {prose(2000)}" for i in items[:5]]
    docs += [f"{prose(9)},\n{items[2].upper()}. {items[3]}", " ".join(items[4].split()[:200]), prose(500), "", None]
    docs += [" ".join(items[3].split()[:80]), items[0]]

    def shingles(text):
        words = [w.strip(".,") for w in (text or "").lower().split()]
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    want = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items)
            if (s := shingles(item)) and len(s & shingles(doc)) >= 0.8 * len(s)}
    found = contaminated(spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)] + [(None, items[3], "x")],
                                               "doc_id long, text string, shingle string"),
                         spark.createDataFrame(list(enumerate(items)) + [(None, "a b c d e f")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) >= 8


def test_short_items_and_scripts_without_spaces(spark):
    # made-up items and documents
    items = ["Blue whale", "one", "who was it really", "東京は日本の首都です。", "水星", "five words are enough here", "...", ""]
    docs = ["A (blue) whale, it was.", "blue old whale", "Who was it, really? One!", "昔から東京は日本の首都ですと言う", "京東、日本", "the 水星 x",
            "so five words are enough here", None]
    rows = lambda texts, key: spark.createDataFrame(list(enumerate(texts)), f"{key} long, text string")
    found = contaminated(rows(docs, "doc_id"), rows(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (2, 1), (2, 2), (3, 3), (5, 4), (6, 5)]
    assert all(r.containment == 1 for r in found)
    assert [r.doc_id for r in contaminated(rows(docs, "doc_id"), rows(items[4:5], "item_id")).collect()] == [5]
