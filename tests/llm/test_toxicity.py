"""Toxicity: model against a plain computation, held-out accuracy on made-up texts, odd rows."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from storey.llm.toxicity import DISCOUNT, ToxicityModel, calibrate, letter_strings, toxicity


def quads(text):
    read = " " + "".join(c if c.isalpha() else " " for c in text.lower()) + " "
    while "  " in read:
        read = read.replace("  ", " ")
    return [read[i : i + 4] for i in range(len(read) - 3)]


def number(string):
    return sum((ord(c) & 0xFFFF) << 16 * (len(string) - 1 - k) for k, c in enumerate(string))


def test_strings_of_letters(odd_texts):
    texts = odd_texts + ["Ab, c3D!", "ÉTÉ \U0001d400x", "!!", "dog"]
    strings, text = letter_strings(pa.array(texts))
    for k, t in enumerate(texts):
        assert strings[text == k].tolist() == [number(q) for q in quads(t or "")]


def plain_probability(string, counts, seen):
    """Kneser-Ney probability of the last letter, by definition."""
    def level(s, own):
        k = len(s)
        ways = (own if k >= 3 else seen) if k < 4 else None
        count = own if k == 4 else Counter(e for e in {q[3 - k :] for q in ways} for e in [e[1:]])
        if k == 1:
            return count[s] / count.total()
        total = sum(n for e, n in count.items() if e[:-1] == s[:-1])
        kinds = sum(e[:-1] == s[:-1] for e in count)
        shorter = level(s[1:], own)
        return (max(count[s] - DISCOUNT, 0) + DISCOUNT * kinds * shorter) / total if total else shorter

    return level(string, counts)


def test_model_equals_a_plain_computation():
    classes = [Counter(q for t in texts for q in quads(t)) for texts in (["the cat sat on the mat", "a hat and a cat"], ["that rat, that rotten rat", "the cat"])]
    both = classes[0] + classes[1]
    strings = sorted(both, key=number)
    model = ToxicityModel.fit(np.array([number(s) for s in strings], np.uint64), *(np.array([c[s] for s in strings]) for c in classes))
    got = model.ratios(model.four)
    want = [math.log(plain_probability(s, classes[1], both) / plain_probability(s, classes[0], both)) for s in strings]
    assert np.allclose(got, want)
    ends = np.array([number("xhat"), number("zzzz")], np.uint64)
    assert model.ratios(ends)[0] == model.three_ratio[model.three == number("hat")][0] and model.ratios(ends)[1] == 0


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of nonsense words; toxic ones hold a made-up insult now and then."""
    rng = np.random.default_rng(3)
    parts = ["ba", "ne", "ti", "lor", "sa", "mi", "ku", "den"]
    word = lambda: "".join(rng.choice(parts, rng.integers(1, 4)))
    out = []
    for i in range(900):
        toxic = i % 6 == 0
        out.append((i, " ".join(rng.choice(["grobzik", "Fumpf!"]) if toxic and k % 20 == 7 else word() for k in range(rng.integers(20, 200))), int(toxic)))
    return out


def test_held_out_texts(spark, rows, odd_texts):
    docs = [(i, t, "x") for i, t, _ in rows] + [(None if k == 3 else 5000, t, "x") for k, t in enumerate(odd_texts)]
    labels = [(i, x) for i, _, x in rows if i % 5] + [(1, None), (2, 0), (None, 1), (99999, 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, toxic string").repartition(3)
    found = toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(found) == len(rows) + len(odd_texts) and all(0 <= r.score <= 1 for r in found)
    score = {r.doc_id: r.score for r in found}
    held = [(score[i] >= 0.5) == bool(x) for i, _, x in rows if i % 5 == 0]
    assert np.mean(held) > 0.97


def test_labels_of_one_kind_and_no_rows(spark, rows):
    docs = spark.createDataFrame([r[:2] for r in rows[:50]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(50)], "doc_id long, toxic int")
    for some in (labels, labels.where("false")):
        assert toxicity(docs, some).select("score").distinct().count() == 1
    assert toxicity(docs.where("false"), labels).count() == 0


def test_curve_allows_for_wrong_labels():
    ratio = np.array([-0.1, 0.0, 0.1, 0.2])
    slope, shift, low, high = calibrate(ratio, np.array([5000, 4000, 5, 5]), np.array([100, 80, 400, 400]))
    p = low + (high - low) / (1 + np.exp(-slope * ratio - shift))
    assert p[1] < 0.1 and p[2] > 0.9
