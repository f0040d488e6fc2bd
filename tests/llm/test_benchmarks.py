import hashlib
import random
import re

from storey.llm import benchmarks
from storey.llm.benchmarks import drop_contaminated, hit_report

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))


def brute_force(docs, items, width=10):
    windows = {}
    for i, text in items:
        ws = split(text)
        for k in range(max(len(ws) - width + 1, 1) if ws else 0):
            windows.setdefault(tuple(ws[k : k + width]), set()).add(str(i))
    out = {}
    for i, text in docs:
        ws, hit, found = split(text), set(), set()
        for w, ids in windows.items():
            for k in range(len(ws) - len(w) + 1):
                if tuple(ws[k : k + len(w)]) == w:
                    hit.update(range(k, k + len(w)))
                    found |= ids
        out[i] = (len(ws), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def made_up(odd_texts):
    """Made-up items and documents that quote some of them, whole, in part or in other case."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeéÉ") for _ in range(rng.randrange(1, 5)))
    items = [(k, " ".join(word() for _ in range(rng.choice([1, 4, 10, 25])))) for k in range(12)]
    items += [(20, items[0][1]), (21, None), (22, "..."), (None, "a b"), (23, "same same same same same same same same same same same same")]
    texts = list(odd_texts) + ["same, " * 15]
    for k in range(60):
        body = [word() for _ in range(rng.randrange(60))]
        quote = (rng.choice(items)[1] or "").split(" ")[rng.randrange(3) :]
        at = rng.randrange(len(body) + 1)
        texts.append(rng.choice([" ", "; ", "\n"]).join(body[:at] + [q.upper() if k % 3 else q for q in quote] + body[at:]))
    return list(enumerate(texts)), items


def test_equals_brute_force(spark, odd_texts, monkeypatch):
    docs, items = made_up(odd_texts)
    frames = [spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")]
    want = brute_force(docs, [i for i in items if i[0] is not None])
    assert {r[0]: tuple(r[1:]) for r in hit_report(*frames).collect()} == want
    monkeypatch.setattr(benchmarks, "BITS", 64)  # nearly every run passes the first test
    assert {r[0]: tuple(r[1:]) for r in hit_report(*frames).collect()} == want
    kept = drop_contaminated(*frames)
    assert {r.doc_id for r in kept.collect()} == {i for i, r in want.items() if not r[4]}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", 5)], "doc_id long, text string, row int"), spark.createDataFrame([], "item_id long, text string")
    assert [r.n_words for r in hit_report(docs, items).collect()] == [2]
    assert hit_report(docs.limit(0), items).count() == 0
