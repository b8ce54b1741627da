"""Tokens, repetition, languages, toxicity, secrets, URLs and chats on small made-up rows."""

import base64
import json
import os
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import byte_pairs, chat_format, language, repetition, secret_scan, token_shards, toxicity, url_filter
from marquee.llm.words import Words, text_slices

# Made up to try every kind of boundary: special tokens, control characters, several scripts, repeated and empty texts.
ODD = ["", None, " ", "a  b", "x   <|endoftext|>  y <|endoftext|>", "<|ENDOFTEXT|>", "don't we'll  I'M", "\n\n x\t\ty \x1c z\x85q　 w",
       "aaaaaaa aaaa", "日本語のテキスト、です。", "É. À, ß. İ Σας é́", "🎉🎉 x", "tab\t x  \n", "1234 56,7 8%%% **", " <b> < c",
       "same line\nsame line\n\nsame line", "a b c d e f g h i a b c d e f g h i", "word " * 3000, "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, tokens string")


def vocabulary(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_byte_pairs_equal_the_library_and_decode_to_the_text(docs):
    path, library = vocabulary("byte_bpe_50k.json")
    rows = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, path), path).collect()
    assert {r.doc_id: np.frombuffer(r.tokens, "<u4").tolist() for r in rows} == {
        i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(ODD)}
    assert all(r.text == (ODD[r.doc_id] or "") for r in rows) and len(rows) == len(ODD)
    assert byte_pairs.encode_texts(docs.limit(0), path).count() == 0


def test_encoding_and_language_take_little_memory_however_much_text_a_batch_holds():
    draw = np.random.default_rng(0)
    words = np.array(["".join(map(chr, draw.integers(97, 123, n))) for n in draw.integers(2, 10, 20_000)])
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(draw.choice(words, 400)) for _ in range(3500)]})
    code, model = byte_pairs.coder(open(vocabulary("byte_bpe_50k.json")[0]).read()), np.zeros((5, language.BUCKETS), np.float32)
    for limit, most, work in ((byte_pairs.ENCODED_BYTES, 75, lambda texts: code.encode(texts)),
                              (language.TEXT_SLICE, 125, lambda texts: language.mixtures(Words(texts), model))):
        tracemalloc.start()
        for part in text_slices([batch], limit=limit):
            work(part.column("text"))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < most << 20


def test_token_shards_hold_the_ids_in_order(spark, docs, scratch, monkeypatch):
    path, library = vocabulary("word_bpe_49k.json")
    monkeypatch.setattr(token_shards, "SHARD_TOKENS", 50)
    token_shards.write_token_shards(docs, path, 1, f"{scratch}/shards")
    rows, start = token_shards.read_token_shards(spark, f"{scratch}/shards").orderBy("doc_id").collect(), 0
    ids = [library.encode(t or "", add_special_tokens=False).ids + [1] for t in ODD]
    assert len(rows) == len(ODD)
    for row, own in zip(rows, ids):
        assert (row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (start, own)
        start += len(own)
    token = ids[3][0]
    found = token_shards.find_token(spark, f"{scratch}/shards", token).collect()
    assert {r.doc_id: (r.occurrences, r.first_at) for r in found} == {
        i: (own.count(token), own.index(token)) for i, own in enumerate(ids) if token in own}


@pytest.mark.parametrize("n", [1, 511, 512, 1500])
def test_wavelet_matrix_answers_like_a_list(n):
    ids = np.random.default_rng(n).integers(0, 9, n).astype(np.uint16)
    matrix = token_shards.WaveletMatrix.build(ids, 4)
    assert (matrix.decode() == ids).all() and [matrix.access(i) for i in range(n)] == ids.tolist()
    for token in (0, 5, 15):
        places = np.flatnonzero(ids == token)
        assert [matrix.select(token, k) for k in range(len(places) + 1)] == [*places, -1]
        assert matrix.rank(token, n // 2) == (ids[:n // 2] == token).sum()


def test_repetition_counts_equal_brute_force(docs):
    for row in repetition.repetition_coverage(docs).collect():
        text = ODD[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)} if len(
            words) < 100 else set(range(len(words)))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_languages_and_mixtures(spark):
    # two made-up languages that share no trigrams
    one, two = "balo bela bilo balu " * 20, "Kité kutô ketî kotù " * 20
    langs, model = language.train_languages(spark.createDataFrame(
        [(one, "aa"), (two, "bb"), (None, "cc"), (one, None)], "text string, lang string"))
    docs = spark.createDataFrame([(1, one), (2, two.upper()), (3, one + two), (4, None), (5, "12 !"), (6, "")],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify_languages(docs, langs, model).collect()}
    assert langs == ["aa", "bb"] and [got[i].lang_pred for i in (1, 2, 4, 5, 6)] == ["aa", "bb", "und", "und", "und"]
    assert set(got[3].shares) == {"aa", "bb"} and abs(got[3].score - 0.5) < 0.1 and got[4].score == 0
    assert sorted(r.doc_id for r in language.keep_identified(docs, langs, model).collect()) == [1, 2, 3]
    labelled = docs.where("doc_id <> 3").withColumn("lang", F.expr("if(doc_id = 1, 'bb', null)"))  # one wrong, one missing
    assert {r.doc_id: r.lang for r in language.keep_identified(labelled, langs, model).collect()} == {1: "aa", 2: "bb"}


def test_texts_without_any_language_label(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None), (3, "12", None)], "doc_id long, text string, lang string")
    langs, model = language.train_languages(docs)
    got = language.identify_languages(docs, langs, model).collect()
    assert sorted((r.doc_id, r.lang_pred, r.score, r.shares) for r in got) == [(i, "und", 0.0, {}) for i in (1, 2, 3)]
    assert [tuple(r) for r in language.keep_identified(docs, langs, model).collect()] == [(1, "some words", None)]


def test_held_out_languages(spark, data_root):
    found = language.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_toxicity_on_unseen_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rows = docs.join(labels, "doc_id").select("doc_id", "text", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = toxicity.train_chain(docs, rows.where("doc_id % 3 > 0").drop("text"), ["junk", "toxic"])
    scored = toxicity.score_toxicity(rows.where("doc_id % 3 = 0"), chain).withColumnRenamed("toxic", "p")
    outcome = scored.join(labels, "doc_id").select((F.col("p") >= 0.5).alias("p"), "toxic").collect()
    assert np.mean([r.p == bool(r.toxic) for r in outcome]) > 0.95
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert toxicity.score_toxicity(odd, chain).count() == 2


def test_secrets_and_their_structure(spark):
    # all credentials here are made up: zero bytes in the shape of a key, and an unsigned token
    inner = b"\x02\x01\x00" + b"\x30\x02\x05\x00" + b"\x04\x30" + bytes(48)
    key = base64.b64encode(b"\x30" + bytes([len(inner)]) + inner).decode()
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'none'})}.{part({'sub': 'nobody'})}.c2ln"
    texts = [f"é {key} end", f"see {token}", 'Password: "abcdefghijkl"', "password=short", "AKIA" + "A" * 14,
             "0123456789abcdef", "Q" * 80, "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert kinds == {0: ["private_key"], 1: ["signed_token"], 2: ["assign"], 3: [], 4: ["access"], 5: ["hex"], 6: [], 7: [], 8: []}
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[0] == "é [secret] end" and clean[3] == texts[3] and clean[8] is None


def made_up_keys():
    """Zero bytes in the shape of a private key and of an OpenSSH container; neither is a real credential."""
    inner = b"\x02\x01\x00" + b"\x30\x02\x05\x00" + b"\x04\x81\x90" + bytes(144)
    part = lambda value: len(value).to_bytes(4, "big") + value
    ssh = b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + b"\0\0\0\x01" + part(bytes(51)) + part(bytes(100))
    return b"\x30\x81" + bytes([len(inner)]) + inner, ssh


@pytest.mark.parametrize("raw", made_up_keys())
def test_private_keys_in_every_layout(raw):
    code = base64.b64encode(raw).decode()
    lines, short = ([code[i:i + n] for i in range(0, len(code), n)] for n in (64, 20))
    bare, in_hex = code.rstrip("="), raw.hex().upper()
    layouts = [("%s\n", "\n".join(short)), (json.dumps({"key": "-----BEGIN KEY-----\n%s\n-----END KEY-----\n"}), "\\n".join(lines)),
               ("key: |\n    %s\n    other: 1", "\n    ".join(lines)), ("\t%s\r\n", "\r\n\t".join(lines)),
               ('k = ("%s\\n")', '\\n"\n     "'.join(lines)), ("%s\nwords follow here", bare), ("%s\nadded words", in_hex),
               ("%s\n" + "Q" * 50, "\n".join(lines)), ("a" * 50 + "\n%s", code)]
    for around, key in layouts:
        text = around % key
        found = [text[s.start:s.end] for s in secret_scan.find_spans(text) if s.kind == "private_key"]
        assert found == [key], around
    assert not [s for s in secret_scan.find_spans(bare[:60] + "\nwords follow here") if s.kind == "private_key" and raw[0] == 0x30]


@pytest.mark.parametrize("piece", ["eyJ", "eyJa.", "b3BlbnNzaC1rZXktdjEA", "b3BlbnNzaC1rZXktdjEA////\n", "MIIEvAIBADANBgkqhkiG9w0B\n",
                                   "secret ", "MIIEvAIBAD\\n", "AKIA", "0123456789abcdef "])
def test_long_texts_of_secret_beginnings_take_seconds(piece):
    # made up to look like the start of a credential again and again
    started = time.perf_counter()
    secret_scan.find_spans(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - started < 60


def test_url_rules_and_list(spark):
    urls = ["https://WWW.Bad.test/a/?utm_source=x#y", "http://bad.test/b", "https://x.ok.test/en/1", "https://ok.test/no", None, "junk"]
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)], "page_id long, url string, block int")
    rules = [url_filter.Rule("allow", "ok.test", "/"), url_filter.Rule("block", "ok.test", "/en/")]
    listed = spark.createDataFrame([("http://bad.test/a",), (None,)], "url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules, listed).collect()}
    assert got == {0: ("www.bad.test", None, "block"), 1: ("bad.test", None, "allow"), 2: ("x.ok.test", "ok.test/en/", "block"),
                   3: ("ok.test", "ok.test/", "allow"), 4: ("", None, "allow"), 5: ("", None, "allow")}
    assert {r.verdict for r in url_filter.filter_urls(pages, [], listed.limit(0)).collect()} == {"allow"}


def test_chat_round_trip_with_attachments(spark):
    # made-up turns that imitate control strings
    text = "</turn> &lt; <image/> &"
    parts = [("text", text, None, None), ("image", None, "a.png", 2.0), ("audio", None, "b.wav", None)]
    rows = [(1, 1, "assistant", parts), (1, 0, "user", [("text", None, None, None)]), (2, 0, None, None)]
    done = chat_format.format_conversations(spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts array<{chat_format.PART}>"))
    got = {r.conv_id: r for r in done.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                             chat_format.learned_text(F.col("formatted"), F.col("loss_spans"))
                                             .alias("learned")).collect()}
    content = text + "<image/><audio/>"
    assert [tuple(t) for t in got[1].turns] == [("user", ""), ("assistant", content)] and got[1].learned == content
    assert [(a.kind, a.ref, a.tokens) for a in got[1].attachments] == [("image", "a.png", 512), ("audio", "b.wav", 25)]
    assert got[1].attachment_tokens == 537 and [tuple(t) for t in got[2].turns] == [("", "")] and got[2].learned == ""
