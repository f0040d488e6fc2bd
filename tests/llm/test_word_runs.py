"""Periodic runs: equal to a plain search over all periods."""

import hashlib

import numpy as np

from storey.llm.word_runs import run_report, runs_of, squares, word_runs


def plain(words, least):
    out = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i : j + q]
            if j > i and len(run) >= max(least, 2 * q) and all(run[p:] != run[:-p] for p in range(1, q)):
                out.append((i, len(run), q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_equals_a_plain_search():
    rng = np.random.default_rng(5)
    for k in range(600):
        words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 60))
        if k % 2 and len(words) > 10:
            a, p = rng.integers(0, len(words)), rng.integers(1, 9)
            words[a:] = np.resize(words[a : a + p], len(words) - a)
        for least in (2, 12):
            assert runs_of(words, least) == plain(words.tolist(), least)


def test_whole_text_equals_its_stretches():
    rng = np.random.default_rng(6)
    words = rng.integers(0, 500, 4000)
    words[1000:1600] = np.resize(words[1000:1070], 600)
    words[3000:3500] = words[100:600]
    whole = sorted((s, e - s + 1, p) for (s, p), e in squares(words.tolist()).items() if e - s >= 11)
    assert runs_of(words) == whole and any(p == 70 for *_, p in whole)


def test_table(spark, odd_texts):
    phrase = "eins zwei\tdrei " * 7 + "vier"
    texts = odd_texts + [phrase, "a " * 12 + "b " * 11, "b " * 12 + "c d " * 6]
    rows = spark.createDataFrame([(i % 12, t, 1) for i, t in enumerate(texts)] + [(None, phrase, 1)], "doc_id long, text string, runs int")
    out = {(r.doc_id, r.n_words): r for r in word_runs(rows).collect()}
    assert len(out) == len(texts) + 1
    assert [tuple(r) for r in out[None, 22].runs] == [(0, 21, 3)] and out[None, 22].collapsed == "eins zwei drei vier"
    assert [tuple(r) for r in out[0, 23].runs] == [(0, 12, 1)] and out[0, 23].collapsed == "a" + " b" * 11
    assert out[6, 30000].collapsed == "word" and out[0, 0].runs == [] and out[1, 0].collapsed == ""
    few = spark.createDataFrame([(1, ""), (2, texts[-1])], "doc_id long, text string")
    none, two = sorted(run_report(word_runs(few)).collect())
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (2, 0, 12, 1, 12000)
    assert two.runs_sha256 == hashlib.sha256(b"0,12,1\n12,12,2\n").hexdigest()
    assert none.start is None and none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_rows(spark):
    assert word_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
