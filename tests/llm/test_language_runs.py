"""Languages inside code-switched texts that are made up for the test."""

from __future__ import annotations

from itertools import product

import numpy as np

from scoutline.llm import language_crf, language_id

ENGLISH = "the house and the garden with many flowers are where we walk every morning"
GERMAN = "das haus und der garten mit vielen blumen sind dort wo wir jeden morgen gehen"


def test_runs_follow_the_switches(spark):
    mixed = f"  {ENGLISH}! 42 {GERMAN}; {ENGLISH}"
    odd = [mixed, None, "", "123 ½", mixed]
    rows = [(i, t, lang) for i, (t, lang) in enumerate([(ENGLISH, "en")] * 30 + [(GERMAN, "de")] * 30 + [(t, None) for t in odd])]
    found = language_id.language_runs(spark.createDataFrame(rows, "doc_id long, text string, lang string")).orderBy("doc_id", "run").collect()
    runs = {i: [(mixed[r["start"] : r["start"] + r["length"]], r["n_words"], r["lang"]) for r in found if r["doc_id"] == i] for i in range(60, 65)}
    expected = [(ENGLISH, 14, "en"), (GERMAN, 15, "de"), (ENGLISH, 14, "en")]
    assert runs == {60: expected, 61: [], 62: [], 63: [], 64: expected}
    assert all(0.5 < r["score"] <= 1 for r in found)


def test_no_labels_and_no_rows_give_no_runs(spark):
    for rows in ([], [(1, ENGLISH, None)]):
        assert language_id.language_runs(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect() == []


def test_word_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    lengths, k = np.array([5, 3, 3, 1]), 3
    active, at = language_crf.time_major(lengths)
    scores, turn, start = rng.random((at[-1], k)) + 0.1, rng.random((k, k)) + 0.1, rng.random(k) + 0.1
    found = language_crf.posteriors(scores, active, at, turn, start)
    for row, n in enumerate(lengths):
        own, sums = scores[at[:n] + row], np.zeros((n, k))
        for path in product(range(k), repeat=int(n)):
            chance = start[path[0]] * np.prod([own[t, y] for t, y in enumerate(path)]) * np.prod([turn[a, b] for a, b in zip(path, path[1:])])
            sums[np.arange(n), path] += chance
        assert np.allclose(found[at[:n] + row], sums / sums.sum(axis=1, keepdims=True))
