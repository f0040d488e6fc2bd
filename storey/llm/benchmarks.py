"""Benchmark decontamination: finds the words of documents that repeat a benchmark item.

Every run of words in a document that is as long as a benchmark window is
hashed and looked up in a set of bits made from the windows' hashes.  The few
runs that pass are compared with the windows themselves.  All steps are
DataFrame functions.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storey.llm.tables import drop_rows, materialize

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bits of the set that documents are looked up in.  More windows let more runs through to the comparison.
BITS = 1 << 20


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Words of ASCII letters, digits and all other characters beyond ASCII."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), _SEPARATORS), "")


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Distinct windows of ``width`` words of ``benchmark(item_id, text)``, with their hash and items.

    A shorter item is one window; one without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(_lower(F.col("text"))).alias("words")).where("item_id is not null and size(words) > 0")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1))))
    windows = items.select("item_id", "words", starts.alias("at")).select("item_id", F.slice("words", F.col("at"), F.lit(width)).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("items")).withColumn("hash", F.xxhash64("window"))


def _bit(hashed: Column) -> tuple[Column, Column]:
    """Where a hash lies in the set: number of the 64-bit word, and the bit in it."""
    return F.pmod(F.shiftright(hashed, 6), F.lit(BITS // 64)).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(63).cast("int"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, *, width: int = 10) -> DataFrame:
    """Words of ``docs(doc_id, text)`` that lie in a window of ``width`` words of a benchmark item.

    Returns ``doc_id, n_words, n_hit, items, contaminated``, one row per
    input row; ``items`` holds the ids of the items with a window in the text,
    as sorted strings.  Null and empty texts have no words.
    """
    windows = materialize(benchmark_windows(benchmark, width), "windows")
    place, bit = _bit(F.col("hash"))
    filled = dict(windows.groupBy(place.alias("place")).agg(F.bit_or(bit)).collect())  # at most BITS / 64 rows
    known = F.from_json(F.lit(json.dumps([filled.get(k, 0) for k in range(BITS // 64)])), "array<bigint>")
    sizes = sorted(r[0] for r in windows.select(F.size("window")).distinct().collect())  # at most ``width`` rows

    def runs(ws):
        def at(size):
            def passes(i):
                place, bit = _bit(F.xxhash64(F.slice(ws, i + 1, F.lit(size))))
                return F.get(known, place).bitwiseAND(bit) != 0

            found = F.filter(F.transform(ws, lambda w, i: F.when(passes(i), i)), lambda i: i.isNotNull())
            return F.transform(found, lambda i: F.struct(i.alias("at"), F.slice(ws, i + 1, F.lit(size)).alias("window")))

        return F.concat(*map(at, sizes)) if sizes else F.array().cast("array<struct<at:int,window:array<string>>>")

    # the array around the words makes them a variable, so that they are split once per text
    scanned = F.transform(F.array(words(_lower(F.col("text").cast("string")))), lambda ws: F.struct(F.size(ws).alias("n_words"), runs(ws).alias("runs")))[0]
    counted = materialize(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), scanned.alias("s")).select("doc_id", "row", "s.*"), "scan")
    passed = counted.where(F.size("runs") > 0).select("row", F.explode("runs").alias("r")).select("row", "r.*", F.xxhash64("r.window").alias("hash"))
    hits = passed.join(windows.withColumnRenamed("window", "known"), "hash").where("window = known")
    covered = F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.size("window") - 1)))))
    per_row = hits.groupBy("row").agg(covered.cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(per_row, "row", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), (n_hit > 0).alias("contaminated")
    )


def hit_report(docs: DataFrame, benchmark: DataFrame, *, width: int = 10) -> DataFrame:
    """``benchmark_hits`` with the number of items and a digest of their ids in place of the list."""
    hits = benchmark_hits(docs, benchmark, width=width)
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, width: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; null and repeated ids as in :func:`drop_rows`."""
    return drop_rows(docs, lambda rows: benchmark_hits(rows, benchmark, width=width).where("contaminated"))
