"""Text operators and the corpus pipeline against plain versions of their rules; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from scoutline.llm import decontaminate, exact_dedup, language_id, mixing, near_dedup, ngram_lm, toxicity, url_filter, warc
from scoutline.llm.common import read

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, wanted int, hash string, row int"
ODD = [None, "", " \t\n", "one", "One", "É é ½ ²", "½ ²", "a " * 20_000, "x.y!z\x7f0", "ß"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "s", 1, 2, "h", 3) for i, t in enumerate(texts)], SCHEMA)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_benchmark_windows(spark, tmp_path):
    rng = random.Random(1)
    word = lambda: rng.choice(["Red", "green", "Blue", "é", "7"])
    items = [(1, " ".join(word() for _ in range(12))), (10, "red"), (2, "Green, blue"), (3, None), (4, "!?"), (5, " ".join(word() for _ in range(10)))]
    texts = ODD + [rng.choice([", ", " "]).join(word() for _ in range(rng.randrange(1, 40))) for _ in range(60)] + [f"x {items[0][1]} y", items[5][1]]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    expected = {}
    for i, text in enumerate(texts):
        words, hit, held = split(text), set(), set()
        for item, own in items:
            own = split(own)
            width = min(10, len(own))
            for at in range(len(own) - width + 1 if own else 0):
                for start in range(len(words) - width + 1):
                    if words[start : start + width] == own[at : at + width]:
                        hit |= set(range(start, start + width))
                        held.add(str(item))
        expected[i] = (len(words), len(hit), len(held), sha(",".join(sorted(held))), bool(hit))
    found = decontaminate.contaminated_documents(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected and len(found) == len(texts)


def test_equal_texts(spark, tmp_path):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice(["a", "b", " ", "\n", "é"]) for _ in range(rng.randrange(6))) for _ in range(200)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents")
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    expected = {}
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        expected |= {i: (keep, len(ids), i == keep, sha(text)) for i in ids}
    found = exact_dedup.exact_duplicates(spark, str(tmp_path)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected and len(found) == len(texts)


def test_url_rules_in_one_and_several_cascades(spark, monkeypatch):
    rng = random.Random(3)
    hosts = ["example.net", "a.example.net", "NET", "example.com", "www.Example.com", "notexample.com", "org", "b.org", "", "x.de"]
    urls = [None, "", "no scheme", "http://"] + [
        f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/de/x', '/fr/', '/EN/', '?a=/en/', '#/de/'])}" for _ in range(200)
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    expected = {}
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", rest).groups()
        host = lower(host)
        fits = [(len(h + p), h + p, v) for h, p, v in url_filter.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        expected[i] = (host, path, *(max(fits)[1:] if fits else (None, "allow")))
    for size in (url_filter.CASCADE_KEYS, 1):
        monkeypatch.setattr(url_filter, "CASCADE_KEYS", size)
        assert {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages).collect()} == expected


def test_base_scores_of_words(spark):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choice(["Red", "red", "green", f"w{rng.randrange(30)}"]) for _ in range(rng.randrange(20))) for _ in range(60)]
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if not held(i) for w in own)
    total = sum(counts.values())
    for r in ngram_lm.document_scores_of(documents(spark, texts)).collect():
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held(r["doc_id"]), len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark, ["the house and the garden"] * 30 + ODD)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs).collect()}
    assert [found[30 + i] == "und" for i, t in enumerate(ODD)] == [not any(c.isalpha() for c in t or "") for t in ODD]


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_warc(pages, str(tmp_path / "archives")) == 0
    for result in (
        decontaminate.find_hits(none, items), decontaminate.decontaminate(none, items), exact_dedup.duplicate_groups(none),
        near_dedup.near_duplicates(none), toxicity.score_toxicity(none, labels), language_id.identify_languages(none),
        mixing.mix_sources(none), ngram_lm.document_scores_of(none), url_filter.judge_urls(pages),
    ):
        assert result.collect() == []


def test_pipeline_keeps_one_clean_document_of_each_group(spark, tmp_path):
    rng = random.Random(5)
    text = lambda: " ".join(f"w{rng.randrange(3000)}" for _ in range(60))
    clean = [text() for _ in range(60)]
    near = [c + " end" for c in clean[:5]]
    passage = " ".join(f"secret{i}" for i in range(12))
    leaked, toxic = [f"{text()} {passage} {text()}" for _ in range(3)], [f"{text()} vile nasty awful" for _ in range(30)]
    texts = clean + [c.replace(" ", "  ") for c in clean[5:10]] + near + leaked + toxic
    documents(spark, texts).write.parquet(f"{tmp_path}/documents")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark")
    labels = [(i, int(i >= len(texts) - len(toxic))) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels")
    plain = lambda rows: [r["text"].replace("  ", " ").removesuffix(" end") for r in rows.collect()]
    docs = read(spark, str(tmp_path), "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(plain(docs)) == sorted(clean)
    mixed = corpus_pipeline.run(spark, str(tmp_path))  # each of the clean documents none, one or several times
    assert mixed.columns[: len(docs.columns)] == docs.columns and set(plain(mixed)) < set(clean) and 30 < mixed.count() < 90


def test_chances_after_any_word_add_up_to_one(spark):
    """Also after words so frequent that their successors are split over several shards."""
    rng = random.Random(5)
    texts = [" ".join(["the", rng.choice("abcdefghijkl") + str(rng.randrange(9))] * rng.randrange(1, 30)) for _ in range(90)]
    texts += ["always same " * 500, "", None]
    docs = documents(spark, texts)
    for shard_pairs, split in ((4_000_000, False), (300, True)):
        model = ngram_lm.train(docs, shard_pairs)
        assert (len(model.frequent) > 0) == split and (len(model.frequent_filled) > len(model.frequent)) == split
        every = np.append(np.arange(model.size), -1)  # all known words and one unknown
        base = model.base(np.append(np.concatenate([model._shard(f"words-{s}")[1]["counts"] for s in np.flatnonzero(np.diff(model.starts))]), 0))
        for context in range(model.size):
            assert sum(10 ** model.pair_scores(np.full(len(every), context), every, base)) == pytest.approx(1, abs=2e-3)
