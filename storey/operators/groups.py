"""Groups of rows: how they are dealt to tasks, and which things are linked to each other, directly or by a chain."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storey.session import materialize


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` together, in as many partitions as the session's shuffles have.

    For groups whose shapes are much work and few bytes: by their bytes alone,
    Spark would merge them into a handful of tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def computed_where(df: DataFrame, name: str, value: Column, keep: Callable[[Column], Column]) -> DataFrame:
    """``df`` with the column ``name``, without the rows whose new value fails ``keep``.

    For values that are much work: a plain filter on such a column makes Spark
    compute it, and all costly columns it is made from, once more for the filter.
    """
    return df.withColumn(name, F.explode(F.filter(F.array(value), keep)))


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, group)`` for every node of ``links(a, b)``; ``group`` is the smallest node reachable from it.

    In each round every node takes the smallest label among itself and its
    neighbours, then the label of that label.  So labels travel along chains
    in leaps, and the number of rounds grows with the logarithm of a chain's
    length on usual maps.  A group is never collected in one place.

    Each round's labels are stored as a table, whose size Spark knows from its
    files.  For a checkpoint, it multiplies up the sizes of all joins so far to
    a number whose digits alone fill the driver's memory after some rounds.
    Labels are joined by shuffles, since a broadcast passes through the driver.
    """
    both = links.where("a <> b").select("a", "b").unionByName(links.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = materialize(both, "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("group")), "labels")
    while True:
        heard = both.join(labels.select(F.col("node").alias("b"), "group").hint("merge"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("heard"))
        nearer = labels.join(heard.hint("merge"), "node").select("node", F.col("group").alias("old"), F.least("group", "heard").alias("group"))
        leaps = labels.select(F.col("node").alias("group"), F.col("group").alias("leap"))
        moved = materialize(nearer.join(leaps.hint("merge"), "group").select("node", "old", F.least("group", "leap").alias("group")), "labels")
        labels = moved.select("node", "group")
        if moved.where("group <> old").isEmpty():
            return labels
