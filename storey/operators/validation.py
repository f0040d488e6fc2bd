"""Import validation: why elements with accepted tags enter no feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storey.functions.levels import valid_level
from storey.operators import mapping as M
from storey.operators.elements import node_coordinates, way_shapes

REASONS = ["no_level", "bad_level", "missing_member", "open_ring", "too_few_refs", "area_no", "bad_relation", "other"]


def reject_report(latest: DataFrame, features: DataFrame) -> DataFrame:
    """``(type, id, reason)`` for candidates that no table accepted.

    Candidates carry an accepted (key, value) pair of any table.  The first
    applicable reason wins, in the order of :data:`REASONS`.
    """
    cand = M._with_matches(latest.filter(F.size("tags") > 0)).filter(M._any_match())
    entered = features.select("type", "id").distinct()
    rejected = cand.join(entered, ["type", "id"], "left_anti")

    nodes_xy = node_coordinates(latest)
    # ways with all nodes present
    rej_ways = rejected.filter(F.col("type") == "way").select("id", "refs")
    complete_ways = way_shapes(rej_ways, nodes_xy).select(F.col("id").alias("cw"))

    # relations: every member node present, every member way present and complete
    all_members = rejected.filter(F.col("type") == "relation").select(F.col("id").alias("rel_id"), F.explode("members").alias("m"))
    rel_members = all_members.filter(F.col("m.type") == "way").select("rel_id", F.col("m.ref").alias("way_id"))
    node_members = all_members.filter(F.col("m.type") == "node").select("rel_id", F.col("m.ref").alias("id"))
    present_nodes = latest.filter(F.col("type") == "node").select("id", F.lit(True).alias("ok"))
    all_ways = latest.filter(F.col("type") == "way").select(F.col("id").alias("way_id"), "refs")
    member_ways = all_ways.join(rel_members.select("way_id").distinct(), "way_id", "left_semi")
    complete_members = way_shapes(member_ways.withColumnRenamed("way_id", "id"), nodes_xy).select(
        F.col("id").alias("way_id")
    ).withColumn("ok", F.lit(True))
    rel_status = (
        rel_members.join(complete_members, "way_id", "left").select("rel_id", "ok")
        .unionByName(node_members.join(present_nodes, "id", "left").select("rel_id", "ok"))
        .groupBy("rel_id")
        .agg(F.min(F.coalesce(F.col("ok"), F.lit(False))).alias("members_ok"))
    )

    df = (
        rejected.join(complete_ways, rejected["id"] == complete_ways["cw"], "left")
        .join(rel_status, rejected["id"] == rel_status["rel_id"], "left")
    )
    t = F.col("type")
    lvl = F.col("tags")["level"]
    closed = F.col("refs")[0] == F.element_at("refs", -1)
    n_refs = F.size("refs")
    only_polygon = F.col("_m_il").isNull() & F.col("_m_tl").isNull()
    is_mp = F.col("tags")["type"] == "multipolygon"
    missing = ((t == "way") & F.col("cw").isNull()) | (
        (t == "relation") & ~F.coalesce(F.col("members_ok"), F.lit(True))
    )
    reason = (
        F.when(lvl.isNull(), F.lit("no_level"))
        .when(~valid_level(lvl), F.lit("bad_level"))
        .when(missing, F.lit("missing_member"))
        .when((t == "way") & only_polygon & ~closed, F.lit("open_ring"))
        .when((t == "way") & closed & (n_refs < 4), F.lit("too_few_refs"))
        .when((t == "way") & closed & (F.col("tags")["area"] == "no") & only_polygon, F.lit("area_no"))
        .when((t == "relation") & is_mp, F.lit("bad_relation"))
        .otherwise(F.lit("other"))
    )
    return df.select("type", "id", reason.alias("reason"))
