"""Importance resampling: draws documents that look like a target corpus.

Word runs are hashed to a fixed number of buckets.  A bucket that is more
frequent in the target than in the documents adds to a document's weight, one
that is less frequent takes away.  With Gumbel noise on the weights, the
highest scores are a draw without replacement in proportion to the weights.

The lowest score drawn is found without sorting all of them.  Each partition
names the median of the scores still in question; the median of these, each
counting as much as its partition has scores left, has at least a quarter of
them on either side, so every round settles a quarter or more.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storey.llm.tables import materialize

#: Lower case for A-Z; ASCII characters other than letters and digits separate words.
_WORD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
#: A null id comes last.
_LAST = np.iinfo(np.int64).max


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD).split()


def features(words: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """Bucket of every run of 1 to ``longest`` words, joined by blanks."""
    sums = list(map(zlib.crc32, words))
    found = [np.array(sums, np.int64)]
    for k in range(1, longest):
        sums = [zlib.crc32(word, zlib.crc32(b" ", before)) for before, word in zip(sums, words[k:])]
        found.append(np.array(sums, np.int64))
    return np.concatenate(found) % buckets


def _totals(longest: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                counts += np.bincount(features(words_of(text.as_py()), longest, buckets), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts)), pa.array(counts[counts > 0])], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features of all texts per bucket."""
    rows = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(_totals(longest, buckets), "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        out[bucket] = n
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is more frequent in the target, smoothed by one per bucket."""
    s, t, n = float(documents.sum()), float(target.sum()), len(target)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(documents.tolist(), target.tolist())], np.int64)


def _weigh(gain: np.ndarray, longest: int, seed: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def row(doc_id, text):
        words = words_of(text)
        found = features(words, longest, len(gain))
        weight = int(gain[found].sum())
        chance = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((chance + 0.5) / 4294967296)))

    def run(batches):
        for batch in batches:
            rows = [row(i, text.as_py()) for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))]
            columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight", "score"])

    return run


def _medians(low: tuple | None, high: tuple | None, pivot: tuple | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number and median of a partition's keys between ``low`` and ``high``, for those before and those after ``pivot``."""

    def before(keys, bound):
        a, b, c = keys
        x, y, z = bound
        return (a < x) | (a == x) & ((b < y) | (b == y) & (c < z))

    def run(batches):
        parts = [[-batch.column("score").to_numpy(), batch.column("doc_id").to_numpy(), batch.column("row").to_numpy()] for batch in batches]
        if not parts:
            return
        keys = np.array([np.concatenate(k) for k in zip(*parts)])
        if low:
            keys = keys[:, ~before(keys, low) & (keys != np.array(low)[:, None]).any(axis=0)]
        if high:
            keys = keys[:, before(keys, high)]
        first = before(keys, pivot) if pivot else np.ones(keys.shape[1], bool)
        rest = ~first & (keys != np.array(pivot)[:, None]).any(axis=0) if pivot else ~first
        for side, some in enumerate((keys[:, first], keys[:, rest])):
            if some.shape[1]:
                middle = some[:, np.lexsort(some[::-1])[(some.shape[1] - 1) // 2]].tolist()
                yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in (side, some.shape[1], *middle)], ["side", "size", "a", "b", "c"])

    return run


def cutoff(keys: DataFrame, drawn: int) -> tuple[int, int, int] | None:
    """Key ``(-score, doc_id, row)`` of the last of the ``drawn`` first rows of ``keys(score, doc_id, row)``; ``None`` for none.

    The driver sees one or two medians of each partition a round.
    """
    low = high = pivot = None
    wanted = drawn
    while wanted > 0:
        left = keys
        if low:
            left = left.where(F.col("score") <= -low[0])
        if high:
            left = left.where(F.col("score") >= -high[0])
        rows = left.mapInArrow(_medians(low, high, pivot), "side long, size long, a long, b long, c long").collect()
        if pivot:
            ahead = sum(r["size"] for r in rows if r.side == 0)
            if ahead + 1 == wanted:
                return pivot
            side = 0 if ahead >= wanted else 1
            if side:
                low, wanted = pivot, wanted - ahead - 1
            else:
                high = pivot
            rows = [r for r in rows if r.side == side]
        if not rows:
            raise ValueError("fewer rows than are to be drawn")
        rows.sort(key=lambda r: (r.a, r.b, r.c))
        half = np.cumsum([r["size"] for r in rows])
        middle = rows[int(np.searchsorted(half, half[-1] / 2))]
        pivot = (middle.a, middle.b, middle.c)
    return None


def _ranked(rows: DataFrame) -> DataFrame:
    """``row, rank`` of rows in the order of the draw: sorted in parts, each counted on from the parts before it."""
    placed = materialize(rows.orderBy(F.desc("score"), "doc_id", "row").select("row", F.monotonically_increasing_id().alias("place")), "drawn")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).count()
    ahead = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))  # one row per part
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("part", part).join(sizes.select("part", ahead.alias("ahead")), "part").select("row", (within + F.col("ahead") + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, *, longest: int = 1, buckets: int = 10_000, least_words: int = 20, percent: int = 10, seed: str = "2024") -> DataFrame:
    """Draws ``percent`` of the rows of ``docs(doc_id, text)`` that look most like ``target(text)``.

    Features are runs of 1 to ``longest`` words, ASCII letters in lower case.
    A row's ``weight`` is the sum of its features' gains in thousandths, its
    ``score`` the weight with noise that depends on ``seed`` and its id.  Only
    rows of at least ``least_words`` words are counted and drawn.

    Returns ``doc_id, n_features, weight, score, rank``, one row per input
    row; ``rank`` counts the drawn ones from the highest score down, equal
    scores by id, and is null for the others.  Null texts have no words.
    Repeated ids are rows of their own; a null id counts as the largest.  An
    empty target favours words that are rare in ``docs``.  Other columns are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    gain = gains(bucket_counts(rows, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = rows.mapInArrow(_weigh(gain, longest, seed), "doc_id long, n_words long, n_features long, weight long, score long")
    scored = materialize(weighed.withColumn("row", F.monotonically_increasing_id()).sortWithinPartitions("score"), "scores")
    eligible = scored.where(F.col("n_words") >= least_words).select("score", F.coalesce("doc_id", F.lit(_LAST)).alias("doc_id"), "row")
    last = cutoff(eligible, percent * eligible.count() // 100)
    if last is None:
        return scored.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    score, doc_id, row = -last[0], last[1], last[2]
    same = F.col("score") == score
    drawn = eligible.where((F.col("score") > score) | same & (F.col("doc_id") < doc_id) | same & (F.col("doc_id") == doc_id) & (F.col("row") <= row))
    return scored.join(_ranked(drawn), "row", "left").select("doc_id", "n_features", "weight", "score", "rank")
