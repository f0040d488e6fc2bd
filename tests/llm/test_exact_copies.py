import hashlib
from collections import defaultdict

from storey.llm.exact_copies import copy_groups, drop_copies


def brute_force(rows):
    normal = {i: "".join(c for c in t or "" if c not in " \t\n\x0b\f\r") for i, t in rows}
    texts, groups = dict(rows), defaultdict(list)
    for i, n in normal.items():
        groups[n].append(i)
    best = {n: min(ids, key=lambda i: (-len(texts[i] or ""), i)) for n, ids in groups.items()}
    return {i: (best[n], len(groups[n]), i == best[n], hashlib.sha256(n.encode()).hexdigest()) for i, n in normal.items()}


def test_equals_brute_force(spark, odd_texts):
    # Made-up texts; one group of copies is larger than all partitions but one.
    texts = odd_texts + ["one copy  " + " " * (k % 3) for k in range(200)] + [f"text {k}" for k in range(40)]
    rows = [(k * 7 % 1009, t) for k, t in enumerate(texts)]
    got = copy_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == brute_force(rows)


def test_odd_tables(spark):
    assert copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a", 1), (2, "a", 2), (2, "a", 2), (3, None, 3)], "doc_id long, text string, run_size int")
    got = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in copy_groups(docs).collect())
    assert got == [(0, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True), (3, 3, 1, True)]
    assert drop_copies(docs.where("doc_id is not null")).count() == 3
