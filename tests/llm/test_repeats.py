import hashlib
import random

import pytest

from storey.llm import repeats
from storey.llm.repeats import remove_repeats


def brute_force(rows, length):
    seen, out = {}, {}
    texts = {i: (t or "").encode() for i, t in rows}
    for i in sorted(texts):
        for k in range(len(texts[i]) - length + 1):
            seen.setdefault(texts[i][k : k + length], i)
    for i, t in texts.items():
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] < i:
                gone[k : k + length] = [True] * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("bucket_bytes,piece,crowd", [(32_000_000, 8_000_000, 10_000), (3_000, 900, 10_000), (3_000, 900, 0), (32_000_000, 8_000_000, 3)])
def test_equals_brute_force(spark, odd_texts, monkeypatch, bucket_bytes, piece, crowd):
    # Made-up texts that share passages of all lengths around the limit, overlap, and repeat themselves.
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(repeats, "PIECE", piece)
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    shared = [noise(n) for n in (49, 50, 51, 60, 120, 400)]
    texts = [t for t in odd_texts if len(t or "") < 10_000] + ["word " * 200, "word " * 30]
    for _ in range(80):
        parts = [rng.choice([noise(rng.randrange(60)), rng.choice(shared)[rng.randrange(4) :], "x" * rng.randrange(80)]) for _ in range(rng.randrange(6))]
        texts.append("".join(parts))
    rows = [(k * 31 % 997, t) for k, t in enumerate(texts)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), length=50, crowd=crowd)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == brute_force(rows, 50)


def test_odd_tables(spark):
    schema = "doc_id long, text string, bucket int"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "y" * 70, 1), (5, "y" * 60, 1), (6, None, 1)]
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in remove_repeats(spark.createDataFrame(rows, schema), texts=True).collect()}
    assert got == {None: (70, b""), 5: (0, b"y" * 60), 6: (0, b"")}
