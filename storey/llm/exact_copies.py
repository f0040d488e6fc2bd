"""Exact duplicates by a distributed content sort.

Rows are range-partitioned by content between sampled splitters and sorted, so
that equal texts are adjacent.  Neighbours are compared in full.  A run of
equal texts may span several partitions, so no group of copies has to fit one
task; the few runs at partition edges are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storey.llm.tables import drop_rows, materialize

WHITE_SPACE = " \t\n\x0b\f\r"

_RUNS = "doc_id long, text_sha256 string, best_chars long, best_id long, run_size long, edge boolean, part int"


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with the best row and the size of its run of equal texts in this partition.

    Only ids are kept while a run goes on, and one text to compare with.
    """
    part, last, edge = TaskContext.get().partitionId(), None, True
    run: dict = {}

    def close(at_edge: bool) -> pa.RecordBatch:
        ids = pa.concat_arrays(run["ids"])
        n = len(ids)
        same = lambda value, kind: pa.array([value], kind).take(pa.array(np.zeros(n, np.int64)))
        columns = [same(run["sha"], pa.string()), same(run["chars"], pa.int64()), same(run["best"], pa.int64()), same(n, pa.int64()), same(at_edge, pa.bool_()), same(part, pa.int32())]
        return pa.RecordBatch.from_arrays([ids, *columns], [f.split()[0] for f in _RUNS.split(", ")])

    closed: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        text, ids = batch.column("normal"), batch.column("doc_id")
        chars, shas = batch.column("chars"), batch.column("sha")
        equal = np.zeros(batch.num_rows, bool)
        equal[0] = last is not None and text[0].as_py() == last
        if batch.num_rows > 1:
            equal[1:] = pc.equal(text.slice(1), text.slice(0, batch.num_rows - 1)).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(~equal[1:]) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if equal[a]:
                run["ids"].append(ids.slice(a, b - a))
                continue
            if run:
                closed.append(close(edge))
                edge = False
            # sorted so that a run's best row comes first
            run = {"ids": [ids.slice(a, b - a)], "sha": shas[a].as_py(), "chars": chars[a].as_py(), "best": ids[a].as_py()}
        last = text[batch.num_rows - 1].as_py()
        if closed:
            yield from pa.Table.from_batches(closed).combine_chunks().to_batches()
            closed = []
    if run:
        yield close(True)


def copy_groups(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every row of ``docs(doc_id, text)``.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty.  Of each group the row with the most code points stays,
    then the one with the smallest ``doc_id``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row.  Rows that repeat an id and its text all count as kept if that
    id stays; a null id is never preferred to another of the same length.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    normal = F.translate(text, WHITE_SPACE, "")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.length(text).cast("long").alias("chars"), normal.alias("normal"))
    rows = rows.withColumn("sha", F.sha2(F.col("normal").cast("binary"), 256))
    # Splitters hold a short prefix, the digest and the preference order: small to sample, and they split groups of copies.
    order = [F.substring("normal", 1, 16), F.col("sha"), F.col("chars").desc(), F.col("doc_id").asc_nulls_last()]
    runs = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare_neighbours, _RUNS), "copies")
    # At most two runs per partition touch its edges, so this table is bounded by the number of partitions.
    edges = runs.where("edge").groupBy("text_sha256", "part").agg(F.min(F.struct((-F.col("best_chars")).alias("c"), F.col("best_id").isNull().alias("n"), F.col("best_id").alias("i"))).alias("best"), F.first("run_size").alias("n"))
    edges = edges.groupBy(F.col("text_sha256")).agg(F.min("best")["i"].alias("edge_id"), F.sum("n").alias("edge_size"))
    joined = runs.join(F.broadcast(edges), "text_sha256", "left")
    keep = F.when(F.col("edge_size").isNotNull(), F.col("edge_id")).otherwise(F.col("best_id"))
    return joined.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("edge_size", "run_size").alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text equals that of a preferred row; null and repeated ids as in :func:`drop_rows`."""
    return drop_rows(docs, lambda rows: copy_groups(rows).where("not kept"))
