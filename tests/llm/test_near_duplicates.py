import random
import re

from storey.llm import near_duplicates as nd

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        spans = [tuple(words[k : k + width]) for k in range(len(words) - width + 1)]
        sets[i] = set(spans) or ({tuple(words)} if words else set())
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def made_up_rows(odd_texts, copies=60):
    """Made-up texts: chains of edited copies, unrelated texts that share a passage, and odd ones."""
    rng = random.Random(5)
    texts = list(odd_texts)
    for _ in range(25):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([8, 40, 200]))]
        texts += [" ".join(base), *(edited(rng, base, rng.randrange(1, 6)) for _ in range(4)), "shared opening line of many texts " + edited(rng, base, 60)]
    hot = [f"h{k}" for k in range(150)]
    texts += [edited(rng, hot, rng.randrange(0, 6)) for _ in range(copies)]
    rng.shuffle(texts)
    return list(enumerate(texts, 3))


def check(spark, rows, **how):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r[0]: tuple(r[1:]) for r in nd.near_duplicate_groups(docs, **how).collect()}
    assert got == brute_force(rows, how["width"], how["percent"])


def test_equals_brute_force(spark, odd_texts):
    check(spark, made_up_rows(odd_texts), width=3, percent=85)


def test_large_nodes_branch_and_split_into_blocks(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(nd, "SMALL_NODE", 8)
    monkeypatch.setattr(nd, "BLOCK_SETS", 10)
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 3000)
    check(spark, made_up_rows(odd_texts, 90), width=3, percent=80)


def test_empty_table_and_extra_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_groups(empty).count() == 0
    text = " ".join(f"t{k}" for k in range(50))
    docs = spark.createDataFrame([(1, text, "x", 1), (2, text + " end", "y", 2), (3, "other", "z", 3)], "doc_id long, text string, component long, node int".replace("component long", "component string"))
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3}
