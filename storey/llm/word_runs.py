"""Periodic runs of words, such as a phrase that a text repeats over and over.

A suffix automaton of the words gives a tree of all their strings.  Its nodes
know where their strings ended last; a link-cut tree keeps nodes with the same
last end together as one path.  Appending a word recolours the way from its
node to the root, a path segment at a time.  A segment whose strings ended
``d`` words ago and reach up to length ``m >= d`` shows a square of period
``d``, and ``m`` tells how far left it goes.  Later words move its end, until
the run is whole.

Most words of ordinary text cannot lie in a run, because none of the strings
around them comes again soon enough.  They are set aside before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shortest run, in words.
LEAST = 12
_OUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("collapsed", pa.string())])


def suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix automaton: each state's link and longest length, and the state of every prefix."""
    link, length, after = [-1], [0], [{}]
    ends, last = [], 0
    for word in words:
        state = len(length)
        length.append(length[last] + 1)
        after.append({})
        p = last
        while p != -1 and word not in after[p]:
            after[p][word] = state
            p = link[p]
        if p == -1:
            link.append(0)
        else:
            q = after[p][word]
            if length[p] + 1 == length[q]:
                link.append(q)
            else:
                link += [state + 1, link[q]]
                length.append(length[p] + 1)
                after.append(after[q].copy())
                link[q] = state + 1
                while p != -1 and after[p].get(word) == q:
                    after[p][word] = state + 1
                    p = link[p]
        ends.append(state)
        last = state
    return link, length, ends


def squares(words: list[int]) -> dict[tuple[int, int], int]:
    """Last word of each maximal run of at least two periods, by first word and smallest period."""
    up, length, ends = suffix_tree(words)
    size = len(up)
    # splay trees, one per path: shallower nodes left, deeper ones right; a path's colour is kept at its tree's root
    left, right, colour = [-1] * size, [-1] * size, [-1] * size
    found: dict[tuple[int, int], int] = {}
    for i, node in enumerate(ends):
        below, x = -1, node
        while x != -1:
            p = up[x]
            while p != -1 and (left[p] == x or right[p] == x):
                g = up[p]
                inner = g != -1 and (left[g] == p or right[g] == p)
                if inner and (left[g] == p) == (left[p] == x):
                    top = up[g]
                    if left[p] == x:  # both turns the same way: the parent first
                        b, c = right[p], right[x]
                        left[g], right[p], left[p], right[x] = b, g, c, p
                    else:
                        b, c = left[p], left[x]
                        right[g], left[p], right[p], left[x] = b, g, c, p
                    if b != -1:
                        up[b] = g
                    if c != -1:
                        up[c] = p
                    up[g], up[p], head = p, x, g
                elif inner:
                    top = up[g]
                    if left[p] == x:
                        b, c = right[x], left[x]
                        left[p], right[g], right[x], left[x] = b, c, p, g
                    else:
                        b, c = left[x], right[x]
                        right[p], left[g], left[x], right[x] = b, c, p, g
                    if b != -1:
                        up[b] = p
                    if c != -1:
                        up[c] = g
                    up[g] = up[p] = x
                    head = g
                else:
                    top = g
                    if left[p] == x:
                        b = right[x]
                        left[p], right[x] = b, p
                    else:
                        b = left[x]
                        right[p], left[x] = b, p
                    if b != -1:
                        up[b] = p
                    up[p], head = x, p
                up[x] = top
                if top != -1 and left[top] == head:
                    left[top] = x
                elif top != -1 and right[top] == head:
                    right[top] = x
                else:
                    colour[x] = colour[head]
                p = top
            before = colour[x]
            if right[x] != -1:
                colour[right[x]] = before
            right[x] = below
            if before >= 0:
                period, reach = i - before, length[x]
                if reach >= period:
                    found[i - reach - period + 1, period] = i
            below, x = x, up[x]
        colour[below] = i
    return found


def stretches(words: np.ndarray, least: int = LEAST) -> list[tuple[int, int]]:
    """Ranges of words outside which no run of ``least`` words can lie.

    In a run of period q, at least ``least / 2`` words in a row equal those q
    before them.  So strings of that length come again within q words, in an
    unbroken row that is nearly q long or longer.
    """
    width = least // 2
    n = len(words) - width + 1
    if n < 2:
        return []
    grams = np.zeros(n, np.uint64)
    for k in range(width):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n].astype(np.uint64) + np.uint64(1)
    order = np.argsort(grams, kind="stable")
    again = np.flatnonzero(grams[order][1:] == grams[order][:-1])
    at = order[again + 1]
    distance = at - order[again]
    by_place = np.argsort(at)
    at, distance = at[by_place], distance[by_place]
    while len(at):
        heads = np.flatnonzero(np.append(True, np.diff(at) != 1))
        rows = np.diff(np.append(heads, len(at)))
        possible = distance < np.repeat(rows, rows) + width
        if possible.all():
            break
        at, distance = at[possible], distance[possible]
    if not len(at):
        return []
    out: list[tuple[int, int]] = []
    for first, row in zip(at[heads].tolist(), rows.tolist()):
        a, b = max(first - row - width, 0), first + row + width - 1
        while out and out[-1][1] >= a:
            a = min(a, out.pop()[0])
        out.append((a, min(b, len(words))))
    return out


def runs_of(words: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``least`` words, by start, then period."""
    out = []
    for a, b in stretches(words, least):
        for (start, period), end in squares(words[a:b].tolist()).items():
            if end - start + 1 >= least:
                out.append((a + start, end - start + 1, period))
    return sorted(out, key=lambda r: (r[0], r[2]))


def _rows(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, size = [], 0
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            words = (text.as_py() or "").encode().split()
            numbers: dict[bytes, int] = {}
            found = runs_of(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), least) if len(words) >= least else []
            if found:
                gone = np.zeros(len(words) + 1, np.int64)
                for start, length, period in found:
                    gone[start + period] += 1
                    gone[start + length] -= 1
                kept = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
            else:
                kept = words
            collapsed = b" ".join(kept).decode()
            rows.append((doc_id, len(words), [dict(zip(("start", "length", "period"), r)) for r in found], collapsed))
            size += len(collapsed)
            if size > 8_000_000:
                yield _batch(rows)
                rows, size = [], 0
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t.type) for k, t in enumerate(_OUT)], schema=_OUT)


def word_runs(docs: DataFrame, *, least: int = LEAST) -> DataFrame:
    """Periodic runs of each row of ``docs(doc_id, text)`` and its text without their repeats.

    Words are separated by ASCII white space.  A run is a stretch of at least
    ``least`` words (even, 2 or more) and two periods in which words one
    period apart are equal, and which no neighbouring word extends.  Its
    period is the smallest one.  ``collapsed`` holds the words that lie in no
    run past its first period, joined by blanks.

    Returns ``doc_id, n_words, runs, collapsed``, one row per input row, also
    for repeated and null ids.  A null or blank text has no words and no runs.
    Other columns are left out.  A task holds one text at a time.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(lambda batches: _rows(batches, least), schema)


def run_report(found: DataFrame) -> DataFrame:
    """Number of runs and the longest one (ties: first start, then period) of each row of ``word_runs``, with digests of all runs and of the text left."""
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct((-r.length).alias("size"), r.start.alias("start"), r.period.alias("period")))), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    named = found.withColumn("top", F.when(F.size("runs") > 0, longest))
    return named.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        (-F.col("top.size")).alias("length"),
        F.col("top.period").alias("period"),
        F.floor(-F.col("top.size") * 1000 / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
