"""Deal records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a shard are numbered in this many independent buckets.
BUCKETS = 4096


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard that scores highest for a key.

    A shard's score depends on the key, its number and its weight alone, so a new
    shard takes rows only for itself and a shard's share follows its weight.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")

    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(float(weight)) / -F.ln(uniform)).alias("score"), F.lit(-shard).alias("shard"))

    return -F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def numbered_in_shard(rows: DataFrame, key: str) -> DataFrame:
    """Add ``slot``: 0, 1, ... without gaps in each ``shard``.

    Rows are numbered in hash buckets of each shard; the counts of the buckets before,
    a table of shards times ``BUCKETS`` rows at most, are added.  No task holds a shard.
    """
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int"))
    counts = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("shard", "bucket").orderBy(*[F.col(c) for c in rows.columns if c not in ("shard", "bucket")])
    return rows.withColumn("place", F.row_number().over(inside)).join(F.broadcast(counts), ["shard", "bucket"]).withColumn(
        "slot", F.col("before") + F.col("place") - 1).drop("bucket", "place", "before")


def assign_shards(documents: DataFrame, weights: list[float], added: float | None = None) -> DataFrame:
    """Shard and place in the shard of every document.

    ``weights`` holds one positive weight per shard.  Returns one row per input row:
    ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1, a null text has none),
    ``text_crc32``, ``shard``, ``slot`` and, with ``added``, ``grown_shard``: the shard
    after one more of that weight joins.  Rows with equal doc_id share a shard and have
    slots of their own; null is a key like any other.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    grown = F.lit(None).cast("int") if added is None else rendezvous_shard(key, [*weights, added])
    rows = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"), grown.alias("grown_shard"),
    )
    return numbered_in_shard(rows, "doc_id")


def write_shards(documents: DataFrame, weights: list[float], path: str) -> None:
    """Write the documents below ``path`` in one folder for each shard."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    documents.withColumn("shard", rendezvous_shard(key, weights)).write.partitionBy("shard").parquet(path)
