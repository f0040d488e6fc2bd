"""Change files: compaction, application to the element store, and change tracking.

The element store keeps every element's newest version together with delete
markers, so applying a replayed or late (older) change does nothing: the
newest version always wins, and rows equal in ``(type, id, version)`` are the
same change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storey.functions import ids as I
from storey.model import ELEMENT_COLUMNS


def compact_changes(changes: DataFrame) -> DataFrame:
    """Newest change per element: greatest version, then greatest ``seq`` among replays."""
    w = Window.partitionBy("type", "id").orderBy(F.col("version").desc(), F.col("seq").desc())
    return changes.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def store_with_changes(elements: DataFrame, changes: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Newest state of every element over the store and the changes, delete markers kept.

    Columns: the element columns plus ``op`` (NULL for store rows), ``seq`` and
    ``changed`` (the winning row came from a change).  On equal versions the
    stored row wins, since it is the same change.

    Only elements named by the changes are re-resolved: the store is split by
    a semi- and an anti-join on the (small) set of changed keys, so applying a
    batch does not shuffle the whole store.  ``deduplicated`` says the store
    already holds one row per element; otherwise its untouched part is
    deduplicated too.
    """
    keys = changes.select("type", "id").distinct()
    untouched = elements.join(keys, ["type", "id"], "left_anti")
    if not deduplicated:
        from storey.operators.elements import latest_elements

        untouched = latest_elements(untouched)
    untouched = untouched.select(
        *ELEMENT_COLUMNS, F.lit(None).cast("string").alias("op"), F.lit(None).cast("long").alias("seq"), F.lit(False).alias("changed")
    )
    touched = elements.join(keys, ["type", "id"], "left_semi").select(
        *ELEMENT_COLUMNS, F.lit(None).cast("string").alias("op"), F.lit(None).cast("long").alias("seq"), F.lit(False).alias("changed")
    )
    ch = changes.select(*ELEMENT_COLUMNS, "op", "seq", F.lit(True).alias("changed"))
    w = Window.partitionBy("type", "id").orderBy(
        F.col("version").desc(), F.col("changed").asc(), F.col("seq").desc_nulls_last()
    )
    resolved = touched.unionByName(ch).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    return untouched.unionByName(resolved)


def live_elements(store: DataFrame) -> DataFrame:
    """Elements whose newest state is not a delete, in element columns."""
    return store.filter(F.coalesce(F.col("op"), F.lit("")) != "delete").select(*ELEMENT_COLUMNS)


def affected_elements(store: DataFrame) -> DataFrame:
    """``(type, id, version, affected)`` for live elements.

    An element is affected when a change won for itself, for a node or way it
    refers to, or for a node of a way it refers to; deletes count too.  Found
    by two semi-join hops: changed nodes to ways, then changed and hit ways to
    relations.
    """
    live = store.filter(F.coalesce(F.col("op"), F.lit("")) != "delete")
    won = store.filter("changed")
    nodes = won.filter(F.col("type") == "node").select(F.col("id").alias("ref"))
    way_refs = live.filter(F.col("type") == "way").select("id", F.explode("refs").alias("ref"))
    ways_hit = way_refs.join(nodes, "ref", "left_semi").select("id").distinct()
    parts = nodes.select(F.lit("node").alias("part"), "ref").unionByName(
        won.filter(F.col("type") == "way").select("id").unionByName(ways_hit).select(F.lit("way").alias("part"), F.col("id").alias("ref"))
    )
    members = live.filter(F.col("type") == "relation").select("id", F.explode("members").alias("m"))
    relations_hit = members.select("id", F.col("m.type").alias("part"), F.col("m.ref").alias("ref")).join(parts, ["part", "ref"], "left_semi").select("id").distinct()
    hits = ways_hit.select(F.lit("way").alias("type"), "id").unionByName(
        relations_hit.select(F.lit("relation").alias("type"), "id")
    ).withColumn("_hit", F.lit(True))
    return live.select("type", "id", "version", "changed").join(hits, ["type", "id"], "left").select(
        "type", "id", "version", (F.col("changed") | F.coalesce(F.col("_hit"), F.lit(False))).alias("affected")
    )


def replication_status(changes: DataFrame) -> DataFrame:
    """Last applied sequence number and time, file count and distinct changes."""
    return changes.agg(
        F.max("seq").alias("last_seq"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("seq").alias("files"),
        F.count_distinct("type", "id", "version").alias("changes"),
    )


def row_fingerprint(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """``key_cols`` plus ``_hash``, a 64-bit hash of all other columns (maps as sorted entries)."""
    others = []
    for f in df.schema.fields:
        if f.name in key_cols:
            continue
        c = F.col(f.name)
        if f.dataType.typeName() == "map":
            c = F.array_sort(F.map_entries(c))
        others.append(c)
    return df.select(*key_cols, F.xxhash64(*others).alias("_hash"))


def diff_rows(before: DataFrame, after: DataFrame, key_cols: list[str]) -> DataFrame:
    """``key_cols`` plus ``change``: created, deleted or modified; equal rows give nothing."""
    b = row_fingerprint(before, key_cols).withColumnRenamed("_hash", "_b")
    a = row_fingerprint(after, key_cols).withColumnRenamed("_hash", "_a")
    j = b.join(a, key_cols, "full_outer")
    change = (
        F.when(F.col("_b").isNull(), F.lit("created"))
        .when(F.col("_a").isNull(), F.lit("deleted"))
        .when(F.col("_a") != F.col("_b"), F.lit("modified"))
    )
    return j.select(*key_cols, change.alias("change")).filter(F.col("change").isNotNull())


def signed_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("osm_id", I.signed_id(F.col("type"), F.col("id")))


def review_of_changesets(diff: DataFrame, before: DataFrame, store: DataFrame) -> DataFrame:
    """One row per changeset that won a change: how many elements it changed and what this did to the features.

    ``diff`` has ``table_name, osm_id, change``; ``before`` is the old store
    with one row per element, ``store`` comes from :func:`store_with_changes`.
    A changeset is behind a changed feature when it changed the feature's own
    element, a way or node that this refers to before or after, or a node of
    such a way.  So several changesets can be behind one feature.
    """
    won = store.where("changed").select("type", "id", "changeset", "ts")
    state = before.select("type", "id", "refs", "members").unionByName(store.where("op is null or op <> 'delete'").select("type", "id", "refs", "members"))
    nodes = F.transform(F.coalesce("refs", F.array().cast("array<bigint>")), lambda r: F.struct(F.lit("node").alias("type"), r.alias("id")))
    ways = F.transform(F.coalesce("members", F.array().cast("array<struct<type:string,ref:bigint,role:string>>")), lambda m: F.struct(m["type"].alias("type"), m["ref"].alias("id")))
    parts = state.where("type <> 'node'").select("type", "id", F.explode(F.concat(nodes, ways)).alias("part"))

    feature = ["table_name", "osm_id", "change"]
    own = diff.select(*feature, I.element_type_of(F.col("osm_id")).alias("type"), I.element_id_of(F.col("osm_id")).alias("id"))
    below = lambda rows: rows.join(parts, ["type", "id"]).select(*feature, "part.type", "part.id").where("type <> 'relation'").distinct()
    direct = below(own)
    touched = own.unionByName(direct).unionByName(below(direct.where("type = 'way'")))
    behind = touched.join(won, ["type", "id"]).select("changeset", *feature).distinct()
    kinds = ["created", "modified", "deleted"]
    effects = behind.groupBy("changeset").agg(*(F.count_if(F.col("change") == kind).alias(kind) for kind in kinds))
    edits = won.groupBy("changeset").agg(F.count("*").alias("changes"), F.max("ts").alias("last_ts"))
    return edits.join(effects, "changeset", "left").na.fill(0, kinds).select("changeset", "changes", *kinds, "last_ts")
