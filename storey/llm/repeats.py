"""Repeated passages: bytes covered by a string that also starts in an earlier document.

Sorting every suffix of a large corpus moves many times its size.  Instead a
sample of positions is sorted first, chosen so that equal strings are sampled
at equal places: each string of ``length`` bytes is filed under its smallest
hashed gram.  Neighbouring strings under one gram form a run.  Sorting the runs
tells apart those that are repeated whole, those that occur once, and the few
at the ends of a match.  The bytes of these are then sent once per run, and
compared string by string where all runs of their gram meet.

Rows travel as packed arrays, one row per task and bucket, so that Spark deals
and sorts buckets while the bytes stay in numpy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storey.llm.shingles import mix, span_hashes
from storey.llm.tables import groups, materialize, packed, slices

#: Bytes of text that one bucket stands for.
BUCKET_BYTES = 10_000_000
#: Longest piece of a text that is sampled at once.
PIECE = 8_000_000

#: One run or string: hash, content hash with its number of strings, first byte, document.
_RECORD = [("key", np.uint64), ("content", np.uint32), ("size", np.uint8), ("at", np.uint32), ("doc", np.int64)]
#: Removed strings: first one, how many, document.
_SPAN = [("at", np.uint32), ("size", np.uint32), ("doc", np.int64)]
#: Disputed runs: as above, and their gram.
_RUN = [*_SPAN, ("gram", np.uint64)]
#: One string of a crowded gram: hash, part of the gram's hash, first byte, document.
_STRING = [("key", np.uint64), ("gram", np.uint32), ("at", np.uint32), ("doc", np.int64)]
#: A gram with more disputed runs is crowded: its strings are dealt one by one, since equal ones meet that way too.
CROWD = 10_000
_CROWDED = np.uint64(1 << 63)
_NO_ID = np.iinfo(np.int64).max


def _pack(columns: list[np.ndarray]) -> bytes:
    """Arrays as bytes, sorted by significance, which compresses well."""
    return b"".join(np.ascontiguousarray(c.view(np.uint8).reshape(len(c), -1).T).tobytes() for c in columns)


def _unpack(parts: list[bytes], kinds: list) -> list[np.ndarray]:
    width = sum(np.dtype(kind).itemsize for _, kind in kinds)
    columns: list[list[np.ndarray]] = [[np.zeros(0, kind)] for _, kind in kinds]
    for part in parts:
        n, at = len(part) // width, 0
        for column, (_, kind) in zip(columns, kinds):
            size = np.dtype(kind).itemsize
            column.append(np.ascontiguousarray(np.frombuffer(part, np.uint8, n * size, at).reshape(size, n).T).view(kind).ravel())
            at += n * size
    return [np.concatenate(c) for c in columns]


_PARCEL = "bucket int, kind int, data binary"


def _parcel(bucket: np.ndarray, kind: int, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row per bucket with its part of ``columns``."""
    order = np.argsort(bucket, kind="stable")
    bucket, columns = bucket[order], [c[order] for c in columns]
    heads = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else []
    data = [_pack([c[a:b] for c in columns]) for a, b in zip(heads, [*heads[1:], len(bucket)])]
    if data:
        yield pa.RecordBatch.from_arrays([pa.array(bucket[heads].astype(np.int32)), pa.array(np.full(len(data), kind, np.int32)), pa.array(data, pa.binary())], ["bucket", "kind", "data"])


def _home(doc: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(doc.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings under one gram: text, first byte, strings, gram hash and content hash."""
    span = length * 7 // 10  # grams in a string
    gram, n = length - span + 1, len(data)
    none = np.zeros(0, np.int64)
    if n < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    every = np.arange(n - gram + 1)
    least = span_hashes(data, every, every + gram) & ~np.uint64(0xFFFFFF) | every.view(np.uint64)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    text = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - length + 1, 0))
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    valid = np.arange(len(text)) + np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    anchor = least[valid]
    if not len(anchor):
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    heads = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    strings = np.diff(np.append(heads, len(anchor)))
    starts = valid[heads]
    return text[heads], starts - offsets[text[heads]], strings, anchor[heads] >> np.uint64(24), span_hashes(data, starts, starts + strings + length - 1)


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts by ``keys``, the first counting most, and where groups equal in all but the last start."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    if len(order):
        new[0] = True
        for k in keys[:-1]:
            new[1:] |= k[order][1:] != k[order][:-1]
    return order, new


def _first(new: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The first value of each item's group."""
    return values[np.flatnonzero(new)][np.cumsum(new) - 1] if len(new) else values


def _sample(length: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Runs of each batch by gram; those that an earlier document of the batch repeats are settled at once."""

    def pieces(data, offsets, ids):
        for a, b in slices(offsets, 2_000_000):
            base, size = offsets[a], offsets[b] - offsets[a]
            for first in range(0, max(size - length + 1, 1), PIECE):  # only a very long text has several
                some = data[base + first : base + min(first + PIECE + length - 1, size)]
                at = np.clip(offsets[a : b + 1] - base - first, 0, len(some))
                text, start, strings, gram, content = _runs(some, at, length)
                yield ids[a:b][text], start + at[text] + first - (offsets[a:b][text] - base), strings, gram, content

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            for doc, start, strings, gram, content in pieces(*packed(batch.column("text")), ids):
                order, new = _groups(gram, content, doc)
                doc, start, strings, gram, content = (x[order] for x in (doc, start, strings, gram, content))
                known = doc > _first(new, doc)
                yield from _settled(doc[known], start[known], strings[known], buckets)
                doc, start, strings, gram, content = (x[~known] for x in (doc, start, strings, gram, content))
                key = gram << np.uint64(24) | content >> np.uint64(40)
                bucket = (gram % np.uint64(buckets)).astype(np.int64)
                yield from _parcel(bucket, 0, [key, (content >> np.uint64(8)).astype(np.uint32), strings.astype(np.uint8), start.astype(np.uint32), doc])

    return run


def _settled(doc: np.ndarray, start: np.ndarray, strings: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Repeated strings, neighbours joined, on their way to their document."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + strings)[order]
    if len(doc):
        heads = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != end[:-1])))
        doc, start, end = doc[heads], start[heads], end[np.append(heads[1:], len(end)) - 1]
    yield from _parcel(_home(doc, buckets), 1, [start.astype(np.uint32), (end - start).astype(np.uint32), doc])


def _compare_runs(buckets: int, crowd: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Settles runs that an earlier document repeats whole; asks for the strings of those that it may repeat in part."""

    def run(batches):
        for _, rows, _ in groups(batches, "bucket"):
            key, content, strings, start, doc = _unpack(rows.column("data").to_pylist(), _RECORD)
            order, new = _groups(key, content, doc)
            key, strings, start, doc = (x[order] for x in (key, strings, start, doc))
            known = doc > _first(new, doc)
            yield from _settled(doc[known], start[known].astype(np.int64), strings[known], buckets)
            gram = key >> np.uint64(24)
            same = np.zeros(len(gram), bool)
            same[1:] = gram[1:] == gram[:-1]
            heads = np.flatnonzero(~same)
            mixed = np.repeat(np.add.reduceat(new.astype(np.int64), heads) > 1, np.diff(np.append(heads, len(gram)))) if len(heads) else same
            ask = np.flatnonzero(mixed & ~known)
            _, at, runs = np.unique(gram[ask], return_inverse=True, return_counts=True)
            asked = np.where(runs[at] > crowd, gram[ask] | _CROWDED, gram[ask])
            yield from _parcel(_home(doc[ask], buckets), 2, [start[ask], strings[ask].astype(np.uint32), doc[ask], asked])

    return run


def _texts(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts on their way to their bucket, compressed together."""

    def run(batches):
        for batch in batches:
            data, offsets = packed(batch.column("text"))
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            for a, b in slices(offsets, 8_000_000):
                home = _home(ids[a:b], buckets)
                for bucket in np.unique(home).tolist():
                    rows = np.flatnonzero(home == bucket) + a
                    joined = np.concatenate([data[offsets[k] : offsets[k + 1]] for k in rows]).tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([bucket], pa.int32()), pa.array([ids[rows]]), pa.array([np.diff(offsets)[rows]]), pa.array([pa.compress(joined, "zstd", asbytes=True)], pa.binary())],
                        ["bucket", "ids", "sizes", "texts"],
                    )

    return run


def _open(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets and bytes of a bucket's texts, by id."""
    ids = np.concatenate([np.zeros(0, np.int64), *(np.array(x, np.int64) for x in table.column("ids").to_pylist())])
    lengths = [np.array(x, np.int64) for x in table.column("sizes").to_pylist()]
    texts = [pa.decompress(t, int(n.sum()), "zstd", asbytes=True) if n.sum() else b"" for t, n in zip(table.column("texts").to_pylist(), lengths)]
    return ids, np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *lengths]))]), np.frombuffer(b"".join(texts), np.uint8)


def _spans(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start, strings, doc = _unpack(table.column("data").to_pylist(), _SPAN)
    return start.astype(np.int64), strings.astype(np.int64), doc


def _expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many as its size."""
    return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())


def _strings(length: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The bytes of each disputed run, by its gram; for crowded grams the hash of every string, by its value."""

    def run(texts, asked):
        start, strings, doc, gram = (x.view(np.int64) if x.dtype == np.uint64 else x.astype(np.int64) for x in _unpack(asked.column("data").to_pylist(), _RUN))
        out = []
        if len(doc) and texts.num_rows:
            ids, offsets, data = _open(texts)
            order = np.argsort(ids, kind="stable")
            base = offsets[order[np.searchsorted(ids[order], doc)]]
            few, crowded = gram >= 0, np.flatnonzero(gram < 0)
            bucket = (gram.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
            for one in np.unique(bucket[few]).tolist():
                own = np.flatnonzero(few & (bucket == one))
                windows = data[_expand(base[own] + start[own], strings[own] + length - 1)]
                head = _pack([start[own].astype(np.uint32), strings[own].astype(np.uint32), doc[own], gram[own]])
                blob = np.array([len(own), len(head) + len(windows)]).tobytes() + pa.compress(head + windows.tobytes(), "zstd", asbytes=True)
                out.append(pa.RecordBatch.from_arrays([pa.array([one], pa.int32()), pa.array([4], pa.int32()), pa.array([blob], pa.binary())], ["bucket", "kind", "data"]))
            at = _expand(base[crowded] + start[crowded], strings[crowded])
            which = np.repeat(crowded, strings[crowded])
            for first in range(0, len(data) if len(at) else 0, PIECE):
                own = (at >= first) & (at < first + PIECE)
                if own.any():
                    key = span_hashes(data[first : first + PIECE + length], at[own] - first, at[own] - first + length)
                    out += _parcel((key % np.uint64(buckets)).astype(np.int64), 3, [key, gram[which[own]].astype(np.uint32), (at[own] - base[which[own]]).astype(np.uint32), doc[which[own]]])
        return pa.Table.from_batches(out) if out else pa.table({"bucket": pa.array([], pa.int32()), "kind": pa.array([], pa.int32()), "data": pa.array([], pa.binary())})

    return run


def _compare_strings(length: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Settles strings that an earlier document has too."""

    def settle(keys, start, doc, same=None):
        order, new = _groups(*keys, doc)
        start, doc = start[order].astype(np.int64), doc[order]
        known = doc > _first(new, doc)
        if same is not None:
            at = np.flatnonzero(known)
            known[at] = same(order[at], _first(new, order)[at])
        yield from _settled(doc[known], start[known], np.ones(int(known.sum()), np.int64), buckets)

    def run(batches):
        for _, rows, _ in groups(batches, "bucket"):
            kind, data = rows.column("kind").to_pylist(), rows.column("data").to_pylist()
            key, gram, start, doc = _unpack([d for k, d in zip(kind, data) if k == 3], _STRING)
            yield from settle([key, gram], start, doc)
            heads, windows = [], []
            for d in (d for k, d in zip(kind, data) if k == 4):
                n, size = np.frombuffer(d, np.int64, 2).tolist()
                d = pa.decompress(d[16:], size, "zstd", asbytes=True)
                heads.append(d[: n * 24])
                windows.append(d[n * 24 :])
            start, strings, doc, gram = _unpack(heads, _RUN)
            strings = strings.astype(np.int64)
            text = np.frombuffer(b"".join(windows), np.uint8)
            begin = np.concatenate([[0], np.cumsum(strings + length - 1)])[:-1].astype(np.int64)
            by_gram = np.argsort(gram, kind="stable")
            # whole grams at a time, so that the hashes of a bucket's strings are never held at once
            cuts = np.flatnonzero(np.append(True, gram[by_gram][1:] != gram[by_gram][:-1])) if len(gram) else np.zeros(0, np.int64)
            load = np.add.reduceat(strings[by_gram], cuts) if len(cuts) else cuts
            for a, b in slices(np.concatenate([[0], np.cumsum(load)]), 500_000):
                own = by_gram[cuts[a] : cuts[b] if b < len(cuts) else len(gram)]
                sizes = strings[own] + length - 1
                some = text[_expand(begin[own], sizes)]
                at = _expand(np.concatenate([[0], np.cumsum(sizes)[:-1]]), strings[own])

                def same(x, y):
                    equal = np.ones(len(x), bool)
                    for k in range(length):
                        equal &= some[at[x] + k] == some[at[y] + k]
                    return equal

                which = np.repeat(own, strings[own])
                yield from settle([gram[which], span_hashes(some, at, at + length)], _expand(start[own].astype(np.int64), strings[own]), doc[which], same)

    return run


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])


def _remove(length: int, texts_too: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(texts, found):
        rows = []
        if texts.num_rows:
            ids, offsets, data = _open(texts)
            start, strings, doc = _spans(found)
            order = np.argsort(ids, kind="stable")
            where = order[np.searchsorted(ids[order], doc)]
            edges = np.zeros(len(data) + 1, np.int32)
            first = offsets[where] + start
            np.add.at(edges, np.minimum(first, offsets[where + 1]), 1)
            np.add.at(edges, np.minimum(first + strings + length - 1, offsets[where + 1]), -1)
            gone = np.cumsum(edges[:-1]) > 0
            for i, a, b in zip(ids.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                cut = gone[a:b]
                kept = data[a:b][~cut].tobytes() if cut.any() else data[a:b].tobytes()
                spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
                rows.append((None if i == _NO_ID else i, b - a, int(cut.sum()), spans, hashlib.sha256(kept).hexdigest(), kept if texts_too else None))
        return pa.Table.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), _RESULT)] if rows else [pa.array([], t.type) for t in _RESULT], schema=_RESULT)

    return run


def remove_repeats(docs: DataFrame, *, length: int = 50, texts: bool = False, crowd: int = CROWD) -> DataFrame:
    """Removes from ``docs(doc_id, text)`` what an earlier document already says.

    A byte of a text's UTF-8 form goes when it lies in a string of ``length``
    bytes (20 to 250) that also starts in a document with a smaller
    ``doc_id``.  Strings never cross documents and are judged on the input.
    ``crowd`` only sets how the work is dealt (see :data:`CROWD`).

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, with
    ``texts`` also the bytes left as ``kept``.  Ids are unique; a null id
    counts as the largest, a null text as empty.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-total // BUCKET_BYTES) + 1
    dealt = lambda df: df.repartition(buckets, "bucket").sortWithinPartitions("bucket")
    sampled = rows.mapInArrow(_sample(length, buckets), _PARCEL)
    first = materialize(dealt(sampled).mapInArrow(_pass_or(_compare_runs(buckets, crowd)), _PARCEL), "runs")
    stored = rows.mapInArrow(_texts(buckets), "bucket int, ids array<long>, sizes array<long>, texts binary").groupBy("bucket")
    strings = stored.cogroup(first.where("kind = 2").groupBy("bucket")).applyInArrow(_strings(length, buckets), _PARCEL)
    second = dealt(strings).mapInArrow(_compare_strings(length, buckets), _PARCEL)
    settled = first.where("kind = 1").unionByName(second).groupBy("bucket")
    found = stored.cogroup(settled).applyInArrow(_remove(length, texts), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return found if texts else found.drop("kept")


def _pass_or(compare: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Applies ``compare`` to sampled runs and passes settled strings on."""

    def run(batches):
        passed: list[pa.RecordBatch] = []

        def sampled():
            for batch in batches:
                kind = batch.column("kind").to_numpy()
                passed.append(batch.filter(pa.array(kind == 1)))
                yield batch.filter(pa.array(kind == 0))

        for out in compare(sampled()):
            while passed:
                yield passed.pop()
            yield out
        yield from passed

    return run
