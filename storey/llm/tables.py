"""Intermediate tables and Arrow helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storey.session import materialize


def drop_rows(docs: DataFrame, unwanted: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``unwanted`` names, given ``doc_id, text`` with ids that each stand for one text.

    Rows with a null or repeated ``doc_id`` go by a key of their own, made from
    id and text and larger than usual ids.  So a row never takes another text
    of the same id with it.  Rows alike in both are kept or dropped together.
    """
    repeated = materialize(docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("__repeated")).count().where("count > 1").drop("count"), "repeated-ids")
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(2**62)
    keyed = docs.join(repeated, F.col("doc_id") == F.col("__repeated"), "left")
    keyed = keyed.withColumn("__key", F.when(F.col("doc_id").isNull() | F.col("__repeated").isNotNull(), own).otherwise(F.col("doc_id"))).drop("__repeated")
    dropped = unwanted(keyed.select(F.col("__key").alias("doc_id"), "text")).select(F.col("doc_id").alias("__dropped"))
    return keyed.join(dropped, F.col("__key") == F.col("__dropped"), "left_anti").drop("__key")


def packed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and each row's offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    _, ends, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most`` bytes each; a longer row stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def groups(batches: Iterator[pa.RecordBatch], key: str, most: int | None = None) -> Iterator[tuple[int, pa.Table, bool]]:
    """Rows of equal ``key`` from batches sorted by it, as ``(key, rows, over)``.

    A group of more than ``most`` rows comes in several parts, each marked
    ``over``, so that no task has to hold it whole.
    """
    held: list[pa.RecordBatch] = []
    at, size, over = None, 0, False
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if keys[a] != at:
                if held:
                    yield at, pa.Table.from_batches(held), over
                held, at, size, over = [], keys[a], 0, False
            held.append(batch.slice(a, b - a))
            size += b - a
            if most is not None and size > most:
                over = True
                yield at, pa.Table.from_batches(held), True
                held = []
    if held:
        yield at, pa.Table.from_batches(held), over
