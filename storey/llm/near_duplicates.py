"""Near-duplicate groups by a chosen-path set similarity join.

Texts are sets of word shingles.  Independent trees branch them by selected
minwise tokens: equal tokens lead to the same child, so similar sets travel
together.  Small nodes are compared exhaustively on sketches, large ones
branch again.  The loose groups this yields are then compared on full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storey.llm.components import connected_components
from storey.llm.shingles import mix, shingle_sets
from storey.llm.tables import drop_rows, groups, materialize, packed, slices

#: Minwise tokens per set; their low bytes are the sketch.
TOKENS = 64
_FACTORS = np.random.default_rng(22).integers(1, 2**31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
#: Sets in a node that are compared in one go; larger nodes branch again.
SMALL_NODE = 512
DEPTH = 3
#: Sets and shingles that a task compares at once in groups that no branching splits.
BLOCK_SETS = 4096
BLOCK_SHINGLES = 1_500_000


def _sketch(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            data, offsets = packed(batch.column("text"))
            for a, b in slices(offsets, 1_000_000):
                hashes, at = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], width)
                sizes = np.diff(at)
                tokens = np.zeros((b - a, TOKENS), np.uint32)
                prints = np.zeros((2, b - a), np.uint64)
                filled = np.flatnonzero(sizes)
                if len(filled):
                    heads, short = at[filled], (hashes >> np.uint64(32)).astype(np.uint32)
                    for k in range(TOKENS):
                        tokens[filled, k] = np.minimum.reduceat(short * _FACTORS[k], heads)
                    prints[0, filled] = np.add.reduceat(hashes, heads)
                    prints[1, filled] = np.add.reduceat(mix(hashes ^ np.uint64(0xABCDEF)), heads)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(sizes), *map(pa.array, prints.view(np.int64)), pa.array([t.tobytes() for t in tokens], pa.binary())],
                    ["doc_id", "n_shingles", "print1", "print2", "tokens"],
                )

    return run


def _branch(level: int, trees: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Child nodes of each set: one per tree at the root, one below a given parent node."""

    def run(batches):
        for batch in batches:
            data, _ = packed(batch.column("tokens"))
            tokens = data.view(np.uint32).reshape(-1, TOKENS)
            sketch = pa.array([t.tobytes() for t in tokens.astype(np.uint8)], pa.binary())
            parents = batch.column("node").to_numpy() if level else None
            for tree in range(1 if level else trees):
                if level:  # the parent decides which token its sets branch by
                    path = parents.view(np.uint64)
                    pick = (mix(path + np.uint64(level)) % np.uint64(TOKENS)).astype(np.int64)
                else:
                    path, pick = np.full(len(tokens), tree + 1, np.uint64), np.full(len(tokens), tree)
                node = mix(mix(path) + tokens[np.arange(len(tokens)), pick])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node.view(np.int64)), batch.column("rep"), batch.column("n_shingles"), sketch], ["node", "rep", "n_shingles", "sketch"]
                )

    return run


def _forest(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Root of each of ``n`` items when every near pair is linked; searched breadth-first over the items left."""
    roots, rest = np.arange(n), np.arange(1, n)
    at = 0
    while True:
        queue = [at]
        while queue and len(rest):
            hit = near(queue.pop(), rest)
            if hit.any():
                found = rest[hit]
                roots[found] = at
                queue.extend(found.tolist())
                rest = rest[~hit]
        if not len(rest):
            return roots
        at, rest = int(rest[0]), rest[1:]


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("node", pa.int64())])


def _links(a: np.ndarray, b: np.ndarray | None, node: int = 0) -> pa.RecordBatch:
    other = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)
    return pa.RecordBatch.from_arrays([pa.array(a), other, pa.array(np.full(len(a), node, np.int64))], schema=_LINKS)


def _compare_sketches(least: int, percent: int, most: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Loose links within each node; the sets of a node over ``most`` come back with ``b`` null, to branch again."""

    def run(batches):
        for node, rows, over in groups(batches, "node", most):
            ids = rows.column("rep").to_numpy()
            if over:
                yield _links(ids, None, node)
                continue
            if len(ids) < 2:
                continue
            sizes = rows.column("n_shingles").to_numpy()
            sketch = packed(rows.column("sketch"))[0].reshape(-1, TOKENS)

            def near(i, rest):
                small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
                return ((sketch[rest] == sketch[i]).sum(axis=1) >= least) & (100 * small >= percent * large)

            roots = _forest(len(ids), near)
            linked = np.flatnonzero(roots != np.arange(len(ids)))
            if len(linked):
                yield _links(ids[linked], ids[roots[linked]])

    return run


def _full_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            data, offsets = packed(batch.column("text"))
            for a, b in slices(offsets, 1_000_000):
                hashes, at = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], width)
                sets = pa.array([hashes[x:y].tobytes() for x, y in zip(at[:-1].tolist(), at[1:].tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(a, b - a) for c in ("rep", "cluster", "blocks")), sets], ["rep", "cluster", "blocks", "hashes"])

    return run


def _compare_sets(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links confirmed on full sets, as stars around the smallest id of each linked group."""

    def run(batches):
        for _, rows, _ in groups(batches, "block"):
            ids = rows.column("rep").to_numpy()
            order = np.argsort(ids)
            data, offsets = packed(rows.column("hashes").combine_chunks().take(pa.array(order)))
            ids, sizes = ids[order], np.diff(offsets) // 8
            _, local = np.unique(np.frombuffer(data.tobytes(), np.uint64), return_inverse=True)
            state = {"items": np.arange(len(ids)), "local": local, "heads": offsets[:-1] // 8}
            mark = np.zeros(local.max() + 1, np.int32)
            heads = offsets // 8

            def near(i, rest):
                if len(rest) < 0.7 * len(state["items"]):  # drop the sets already linked
                    state.update(items=rest, local=np.concatenate([local[heads[k] : heads[k + 1]] for k in rest]), heads=np.concatenate([[0], np.cumsum(sizes[rest])[:-1]]))
                own = local[heads[i] : heads[i + 1]]
                mark[own] = 1
                shared = np.add.reduceat(mark[state["local"]], state["heads"])
                mark[own] = 0
                shared = shared if len(rest) == len(shared) else shared[np.searchsorted(state["items"], rest)]
                return 100 * shared >= percent * (sizes[rest] + sizes[i] - shared)

            roots = _forest(len(ids), near)
            linked = np.flatnonzero(roots != np.arange(len(ids)))
            if len(linked):
                yield _links(ids[linked], ids[roots[linked]])

    return run


def near_duplicate_groups(docs: DataFrame, *, width: int = 5, percent: int = 80, trees: int = 10) -> DataFrame:
    """Group id of every document of ``docs(doc_id, text)``.

    Two documents are linked when their sets of ``width``-word shingles share
    at least ``percent`` hundredths of their union.  A pair right at the limit
    is missed by all trees with a chance below ``(1 - s**3) ** trees`` for
    ``s = percent / 100``, and its group is mostly joined by other links.

    Returns ``doc_id, n_shingles, component_id, kept``: ``component_id`` is
    the smallest id reachable over links.  Null, empty and blank texts have no
    shingles and stand alone.  Copies share one set and are compared once.
    Rows with a null ``doc_id`` stand alone with a null ``component_id``.
    """
    share = percent / 100
    least = int(TOKENS * share - 5 * sqrt(TOKENS * share * (1 - share)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = materialize(
        texts.mapInArrow(_sketch(width), "doc_id long, n_shingles long, print1 long, print2 long, tokens binary"), "sketches"
    )
    same_set = ["n_shingles", "print1", "print2"]
    sets = materialize(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("tokens").alias("tokens")),
        "sets",
    )

    node_rows = "node long, rep long, n_shingles long, sketch binary"
    links, waiting = None, sets.select("rep", "n_shingles", "tokens")
    for level in range(DEPTH + 1):
        children = waiting.mapInArrow(_branch(level, trees), node_rows)
        most = SMALL_NODE
        if level == DEPTH:  # what still travels together is compared block by block
            sizes = waiting.groupBy("node").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
            children = _block_pairs(waiting.join(sizes, "node").mapInArrow(_with_sketch, node_rows + ", blocks int"), "node").withColumnRenamed("block", "node")
            most = None
        found = materialize(
            children.repartition("node").sortWithinPartitions("node").mapInArrow(_compare_sketches(least, percent, most), "a long, b long, node long"), "links"
        )
        linked = found.where("b is not null").select("a", "b")
        links = linked if links is None else links.unionByName(linked)
        large = found.where("b is null").select(F.col("a").alias("rep"), "node")
        if large.isEmpty():
            break
        waiting = large.join(sets.select("rep", "n_shingles", "tokens"), "rep")

    loose = connected_components(links).withColumnsRenamed({"node": "rep", "component": "cluster"})
    loose = materialize(loose.join(sets.select("rep", "n_shingles"), "rep"), "clusters")
    sizes = loose.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    # grows with the corpus, so it is never broadcast
    members = texts.join(loose.join(sizes, "cluster").select("rep", "cluster", "blocks").hint("merge"), F.col("doc_id") == F.col("rep"))
    full = members.select("rep", "cluster", "blocks", "text").mapInArrow(_full_sets(width), "rep long, cluster long, blocks int, hashes binary")
    exact = materialize(
        _block_pairs(full, "cluster").repartition("block").sortWithinPartitions("block").mapInArrow(_compare_sets(percent), "a long, b long, node long"), "links"
    )
    if sizes.where("blocks > 1").isEmpty():  # each group was seen whole, so its star is its component
        found = exact.select(F.col("a").alias("rep"), F.col("b").alias("component"))
    else:
        found = connected_components(exact.select("a", "b")).withColumnsRenamed({"node": "rep"})
    moved = sets.join(found, "rep", "left").where("copies > 1 or component is not null").select(*same_set, F.coalesce("component", "rep").alias("component"))
    joined = sketches.select("doc_id", *same_set).join(moved, same_set, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _with_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = packed(batch.column("tokens"))[0].view(np.uint32).reshape(-1, TOKENS)
        sketch = pa.array([t.tobytes() for t in tokens.astype(np.uint8)], pa.binary())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "rep", "n_shingles")), sketch, batch.column("blocks")], ["node", "rep", "n_shingles", "sketch", "blocks"])


def _block_pairs(rows: DataFrame, key: str) -> DataFrame:
    """Deals each group's rows into ``blocks`` parts and pairs every part with every other, as column ``block``.

    A group that fits one part is one block.  Work per task stays bounded
    however large the group.
    """
    part = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1))
    dealt = rows.withColumn("part", part).withColumn("other", other)
    block = F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other"))
    return dealt.withColumn("block", block).drop(key, "part", "other", "blocks")


def drop_near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: the one with the smallest ``doc_id``.

    Null and repeated ids as in :func:`drop_rows`.
    """
    return drop_rows(docs, lambda rows: near_duplicate_groups(rows, width=width, percent=percent).where("not kept"))
