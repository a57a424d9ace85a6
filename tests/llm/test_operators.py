"""The text operators on small tables, against plain Python versions; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import zlib

import numpy as np
import pytest

from scoutline.llm import (
    chat_format, decontaminate, exact_dedup, language_id, mixing, near_dedup, ngram_lm, toxicity, url_filter, warc,
)
from scoutline.llm.elias_fano import EliasFano
from scoutline.llm.neighbours import BlockMaxIndex

SCHEMA = "doc_id long, text string, lang string, source string, digest string, run int, copy int, hash string"


def table(spark, texts, lang="en"):
    """Documents with extra columns that share names with columns used inside operators."""
    return spark.createDataFrame([(i, t, lang, None if i % 3 else "s", "d", 1, 2, "h") for i, t in enumerate(texts)], SCHEMA)


def made_texts(n, seed=1):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(5, 60))) for _ in range(n)]


ODD = [None, "", " \t\n", "one", "one", "É é", "a " * 30_000]


def test_exact_copies(spark):
    texts = [*ODD, "a b", "ab ", "a b  "]
    found = {r["doc_id"]: r for r in exact_dedup.duplicate_groups(table(spark, texts)).collect()}
    assert [found[i]["keep_id"] for i in range(len(texts))] == [2, 2, 2, 3, 3, 5, 6, 9, 9, 9]
    assert found[8]["group_size"] == 3 and found[8]["text_sha256"] == hashlib.sha256(b"ab").hexdigest()
    kept = exact_dedup.drop_exact_copies(table(spark, texts).unionByName(table(spark, texts)))
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 5, 6, 9] and kept.columns[0] == "doc_id"


def test_near_copies_among_texts_with_a_common_passage(spark):
    common = " ".join(f"c{i}" for i in range(255))
    own = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    texts = [f"{common} {own(i, 49)}" for i in range(500)]  # 72% alike
    pairs = {500 + i: i for i in range(40)}
    texts += [f"{common} {own(i, 20)} {own(500 + i, 29)}" for i in range(40)]  # 79% like one of them
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert found == {i: pairs.get(i, i) for i in range(len(texts))}


def test_near_copies_match_brute_force(spark):
    texts = made_texts(60)
    rng = random.Random(2)
    for i in range(40):  # chains of edited copies
        words = texts[rng.randrange(len(texts))].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += ODD
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert found == {i: (root(i), len(sets[i])) for i in range(len(texts))}


def test_benchmark_passages(spark):
    items = spark.createDataFrame([(1, " ".join(f"x{i}" for i in range(14))), (2, "Two words"), (3, None), (4, "")], "item_id long, text string")
    passage = ", ".join(f"X{i}" for i in range(2, 13))
    docs = table(spark, [f"so {passage}! end", "two WORDS, two words", *ODD])
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.find_hits(docs, items).collect()}
    assert found[0] == (13, 11, ["1"]) and found[1] == (4, 4, ["2"]) and found[2] == (0, 0, []) and found[8][1] == 0
    assert sorted(r["doc_id"] for r in decontaminate.decontaminate(docs, items).collect()) == list(range(2, 9))
    cut = {r["doc_id"]: r["text"] for r in decontaminate.decontaminate(docs, items, remove="span").collect()}
    assert cut[0] == "so end" and cut[2] is None and cut[5] == "one"


def test_urls(spark):
    cases = {
        "http://A.Example.net/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://x.net/": ("x.net", "/", "net/", "block"), "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://a.org/en/": ("a.org", "/en/", None, "allow"), "http://notnet/x": ("notnet", "/x", None, "allow"),
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(cases.values())


def test_mixing_reaches_target_shares(spark):
    docs = spark.createDataFrame([(i, "t", "big" if i % 10 else "small") for i in range(20_000)], "doc_id long, text string, source string")
    mixed = {r[0]: r[1] for r in mixing.mix_sources(docs, {"big": 1, "small": 1}).groupBy("source").count().collect()}
    assert abs(mixed["big"] - 10_000) < 400 and abs(mixed["small"] - 10_000) < 900
    assert "copy_" in mixing.mix_sources(table(spark, ODD)).columns


def test_block_max_index_is_exact():
    rng = np.random.default_rng(1)
    dense = rng.random((500, 40)) * (rng.random((500, 40)) < 0.1)
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    index = BlockMaxIndex([(np.flatnonzero(v), v[v > 0]) for v in dense], 40)
    for q in dense[:50]:
        ids, scores = index.search(np.flatnonzero(q), q[q > 0], 10)
        assert np.allclose(scores, np.sort((dense @ q)[dense @ q > 0])[::-1][:10])


def test_elias_fano_finds_places():
    values = np.unique(np.random.default_rng(1).integers(0, 10**12, 5_000))
    index = EliasFano(EliasFano.encode(values, 10**12))
    assert (index.find(values) == np.arange(len(values))).all() and (index.find(np.setdiff1d(values + 1, values)) == -1).all()


def test_toxicity_counts_rare_telling_words(spark):
    # Made-up texts and labels: "vile" marks most toxic ones, "krell" and "zorp" only four.
    rng = random.Random(4)
    plain = lambda: " ".join(f"p{rng.randrange(200)}" for _ in range(30))
    texts = [f"{plain()} " + " ".join("".join(rng.choices("abcdefgh", k=9)) for _ in range(10)) for _ in range(400)]
    texts += [f"{plain()} vile" for _ in range(40)] + [f"{plain()} krell zorp" for _ in range(4)]
    ids = [i for i in range(2_000) if zlib.crc32(str(i).encode()) % toxicity.FOLDS][: len(texts)]
    labels = spark.createDataFrame([(i, int(n >= 400)) for n, i in enumerate(ids)], "doc_id long, toxic int")
    docs = spark.createDataFrame([*zip(ids, texts), (5_000, f"{plain()} krell zorp"), (5_001, plain())], "doc_id long, text string")
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs, labels).filter("doc_id >= 5000").collect()}
    assert found == {5_000: 1, 5_001: 0}


def test_toxicity_and_language_learn_from_labels(spark):
    texts = [f"{t} {'vile nasty' if i % 4 == 0 else ''}" for i, t in enumerate(made_texts(300))] + ODD
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(301, None)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(found[i]["predicted"] == (i % 4 == 0) for i in range(300)) and len(found) == len(texts)
    both = table(spark, ["the house and the garden " * 5] * 20).unionByName(table(spark, ["das haus und der garten " * 5] * 20 + [None, "123"], "de"))
    preds = language_id.identify_languages(both).collect()
    assert {(r["lang_pred"]) for r in preds[:20]} == {"en"} and [r["lang_pred"] for r in preds[20:]] == ["de"] * 20 + ["und"] * 2


def test_language_model_prefers_seen_word_pairs(spark):
    docs = table(spark, ["red green blue yellow"] * 50 + ODD)
    found = {r["doc_id"]: r for r in ngram_lm.document_scores_of(docs).collect()}
    assert found[0]["score"] > found[0]["base_score"] and found[0]["n_tokens"] == 5 and found[50]["n_tokens"] == 1
    assert found[50]["train_tokens"] == found[0]["train_tokens"] and len(found) == 57


def test_archives_round_trip(spark, tmp_path):
    html = [None, "", "short", "short", "é" * 60, "é" * 60, "x" * 200_000, "é" * 60]
    pages = spark.createDataFrame([(i, None if i % 2 else f"http://a/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    assert warc.write_warc(pages, str(tmp_path / "archives")) == len(html)
    found = {int(r["page_id"]): r for r in warc.read_warc(spark, str(tmp_path / "archives")).collect()}
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {5: "4", 7: "4"}
    assert all(bytes(r["payload"]).decode() == (html[i] or "") for i, r in found.items() if r["record_type"] == "response")
    with pytest.raises(ValueError):
        warc.decode_record(warc.encode_record("1", None, b"abc", "0", None))


def test_transcripts(spark):
    text = "System: be kind\nUser: hi: there?\nAssistant: hello\nmore\n\nHuman: bye"
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "conv_id long, transcript string")
    rows = {r["conv_id"]: r for r in chat_format.format_transcripts(df).collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [("system", "be kind"), ("user", "hi: there?"), ("assistant", "hello\nmore"), ("user", "bye")]
    assert rows[2]["rendered"] == rows[3]["rendered"] == ""


@pytest.mark.parametrize("run", [
    exact_dedup.duplicate_groups, exact_dedup.drop_exact_copies, near_dedup.near_duplicates, mixing.mix_sources,
    language_id.identify_languages, ngram_lm.document_scores_of,
])
def test_empty_tables(spark, run):
    assert run(table(spark, ["x"]).limit(0)).count() == 0
