"""Importance resampling: the draw equals a plain sort, on odd rows too."""

import hashlib
import math
import re
import zlib
from collections import Counter

from storey.llm.resampling import cutoff, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(docs, target, *, buckets, percent, least=20, longest=1):
    def grams(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i : i + k]).encode()) % buckets for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    found = [(i, *grams(t)) for i, t in docs]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for x in target for b in grams(x)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for i, n, f in found:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        w = sum(gain[b] for b in f)
        rows.append([i, len(f), w, w + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, r in enumerate(able[: percent * len(able) // 100]):
        r[4] = rank + 1
    return sorted((r[:5] for r in rows), key=str)


def test_equals_a_plain_sort(spark, odd_texts):
    texts = odd_texts + [f"Word{i % 7} and {'more ' * (i % 40)} of number {i % 13}, ÉTÉ was_here" for i in range(300)]
    docs = [(None if i == 20 else i % 290, t) for i, t in enumerate(texts)]
    target = ["more of number 3", None, "", "word1 word1"]
    data = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(5)
    for options in ({"buckets": 50, "percent": 10}, {"buckets": 1000, "percent": 37, "least": 1, "longest": 3}):
        given = {"least_words": options.get("least", 20), **{k: v for k, v in options.items() if k != "least"}}
        got = resample(data, spark.createDataFrame([(t,) for t in target], "text string"), **given)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted((list(r) for r in got.collect()), key=str) == plain(docs, target, **options)


def test_cutoff_of_many_equal_scores(spark):
    keys = spark.range(2000).selectExpr("id % 3 as score", "id div 4 as doc_id", "id as row").repartition(7)
    order = sorted((-(i % 3), i // 4, i) for i in range(2000))
    for n in (1, 2, 666, 667, 1000, 2000):
        assert cutoff(keys, n) == order[n - 1]
    assert cutoff(keys, 0) is None


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
