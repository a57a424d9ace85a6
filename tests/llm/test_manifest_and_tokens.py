"""Manifests, token counts and token alignment against plain versions; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scoutline.llm import merkle, token_alignment, token_counts
from scoutline.llm.minimal_hash import MinimalHash
from scoutline.llm.vocabulary import byte_level_tokens, piece_tokens, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree int, digest string, pair int, n_tokens int"
ODD = [
    None, "", " ", "\t\n \r", "one", "one", "É é ﬁ Å", "it's They'LL we'd", "a <|endoftext|>b<|startoftext|>", "<s> </s> <0x41> <unk>",
    "࢏ꟍ new letters \U00031350", "日本語のテキスト 👩‍👩‍👧", "\x00 \x1c \x85   x", "á ＡＢＣ ½ ²", "▁ ▁▁ x", "12345 6,789", "word " * 20_000,
]


def table(spark, texts):
    """Documents with extra columns that share names with columns used inside operators."""
    langs = [None, "en", "de", "", "EN"]
    return spark.createDataFrame(
        [(i if i % 7 else None if i % 2 else i, t, langs[min(i % 11, 4)], None if i % 3 else "s", None if i % 5 == 1 else i, 1, "d", 2, 3) for i, t in enumerate(texts)], SCHEMA
    )


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return [tokenizer_file(n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root over ``leaves`` and, for each, the digests beside its path with their side."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            beside = at[i] ^ 1
            path.append((nodes[beside] if beside < len(nodes) else "", beside < at[i]))
            at[i] //= 2
        nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("block_levels", [1, 2, 12])
@pytest.mark.parametrize("size", [0, 1, 2, 61])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, block_levels, size):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    rows = [("b" if i % 3 else None if i % 2 else "é", None if i == 5 else i // 2, sha(str(i)), i) for i in range(size)]
    found = merkle.prove_rows(spark.createDataFrame(rows, "group string, id long, digest string, extra int")).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees[name] = plain_tree([r[2] for r in groups[name]])
    expected = {}
    if names:
        root, above = plain_tree([trees[n][0] for n in names])
        expected = {
            r[3]: (trees[n][0], root, trees[n][1][i] + above[k]) for k, n in enumerate(names) for i, r in enumerate(groups[n])
        }
    assert {r["extra"]: (r["subroot"], r["root"], [(s["digest"], s["left"]) for s in r["steps"]]) for r in found} == expected


def test_log_positions_name_every_node_once():
    for size, levels in itertools.product(range(1, 40), range(7)):
        if size > 1 << levels:
            continue
        log = merkle.build_log([b"%d" % i for i in range(size)], levels)
        places = [int(merkle.position(h, np.int64(j), size)) for h in range(levels + 1) for j in range(-(-size >> h) if h == 0 else ((size - 1) >> h) + 1)]
        assert sorted(places) == list(range(len(log)))


def test_altered_rows_fail_their_proof(spark, tmp_path):
    table(spark, ODD * 3).write.parquet(str(tmp_path / "documents"))
    found = merkle.document_manifest(spark, str(tmp_path)).collect()
    docs = table(spark, ODD * 3).collect()
    assert len(found) == len(docs) and len({r["root"] for r in found}) == 1
    leaves = sorted(
        sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (d["doc_id"], d["source"], d["lang"], d["n_chars"], d["text"]))) for d in docs
    )
    assert sorted(r["leaf"] for r in found) == leaves
    counts = {d["doc_id"]: d["n_chars"] for d in docs if d["doc_id"] is not None}
    for r in found:
        if r["doc_id"] is not None:
            altered = zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0 and counts[r["doc_id"]] is not None
            assert r["verified"] == (not altered) == (r["folded_root"] == r["root"])


def test_token_counts_equal_the_library(spark, files):
    texts = [*ODD, "The " + " ".join(f"w{i}x Hello, wörld-{i}" for i in range(300))]
    library = Tokenizer.from_file(files[0])
    found = token_counts.count_tokens(table(spark, texts), files[0]).collect()
    expected = [(len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for t in texts]
    assert [(r["n_bytes"], r["n_tokens"]) for r in found] == expected
    assert token_counts.count_tokens(table(spark, []), files[0]).collect() == []
    with pytest.raises(ValueError):
        token_counts.count_tokens(table(spark, texts), files[1])


def test_words_of_one_token_are_proven(files):
    library = Tokenizer.from_file(files[0])
    whole = token_counts.whole_words(library, "</w>")
    sizes = [len(e.ids) for e in library.encode_batch([w for w in whole if w.isalpha() and w.islower() and w.isascii()], add_special_tokens=False)]
    assert len(whole) > 30_000 and set(sizes) == {1}


def plain_alignment(texts, files):
    """Token ids, groups and overlapping pairs of each text, found byte by byte."""
    a, b = Tokenizer.from_file(files[1]), SentencePieceProcessor(model_file=files[2])
    a.encode_special_tokens = True
    bytes_a, bytes_b = byte_level_tokens(a), piece_tokens(b)
    for text in texts:
        whole = b" " + (text or "").encode()
        x, y = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        if not text or b"".join(bytes_a[i] for i in x) != whole or b"".join(bytes_b[i] for i in y) != whole:
            yield [], [], [], []
            continue
        owner = [[k for k, i in enumerate(ids) for _ in known[i]] for ids, known in ((x, bytes_a), (y, bytes_b))]
        links = sorted(set(zip(*owner)))
        groups, i, j = [], 0, 0
        ends_a, ends_b = (set(itertools.accumulate(len(known[k]) for k in ids)) for ids, known in ((x, bytes_a), (y, bytes_b)))
        both, start = sorted(ends_a & ends_b), 0
        for end in both:
            ga, gb = (list(dict.fromkeys(o[start:end])) for o in owner)
            groups.append(([x[k] for k in ga], [y[k] for k in gb]))
            start = end
        yield x, y, groups, [(x[k], y[m]) for k, m in links]


@pytest.mark.parametrize("small", [False, True])
def test_alignment_matches_a_plain_version(spark, files, monkeypatch, small):
    if small:  # many shards, parts and rounds
        for name, value in {"SHARD_PAIRS": 50, "PART_ROWS": 3, "FAN_IN": 2, "PART_BYTES": 40, "PART_TOKENS": 10, "PART_PAIRS": 20}.items():
            monkeypatch.setattr(token_alignment, name, value)
    texts = [*ODD[:-1], *[f"Unbelievable tokenisation of naïve strings {i} {'xyz' * (i % 5)}" for i in range(40)]]
    plain = list(plain_alignment(texts, files))
    held = defaultdict(int)
    for *_, links in plain:
        for pair in set(links):
            held[pair] += 1
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    expected = []
    for x, y, groups, links in plain:
        text = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        expected.append((len(x), len(y), len(groups), len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), sha(text) if text else ""))
    found = token_alignment.align_documents(table(spark, texts).coalesce(2), files[1], files[2]).collect()
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(tuple(r[n] for n in names) for r in found) == sorted(expected)
    assert token_alignment.align_documents(table(spark, []), files[1], files[2]).collect() == []


def test_minimal_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 10_000))
    for some in (keys, keys[:1], keys[:0]):
        assert sorted(MinimalHash(MinimalHash.encode(some)).find(some)) == list(range(len(some)))
