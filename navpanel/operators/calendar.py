"""Calendar tables: dates to quarters, the quarter span, marks and bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navpanel.constants import HOLDINGS_FLOOR, PROSPECTUS_START_YEAR
from navpanel.functions.dates import quarter_end, quarter_ends_between, quarter_label, seed_date


def dates_dimension(spark: SparkSession, dates: list[DataFrame],
                    start_year: int = PROSPECTUS_START_YEAR) -> DataFrame:
    """Every distinct date of ``dates`` (one date column each) with its quarter end.

    A seed row, 31 December before the start year, is always present.
    """
    seed = spark.range(1).select(seed_date(start_year).alias("date"))
    out = seed
    for d in dates:
        out = out.unionByName(d.select(F.col(d.columns[0]).cast("date").alias("date")))
    return out.where(F.col("date").isNotNull()).distinct().select(
        "date", quarter_end(F.col("date")).alias("quarter_end_date")
    )


def effective_date_bounds(prospectus: DataFrame) -> DataFrame:
    """One row: least and greatest effective date (both null when empty)."""
    return prospectus.agg(
        F.min("effective_date").alias("earliest_effective_date"),
        F.max("effective_date").alias("latest_effective_date"),
    )


def quarters_dimension(prospectus: DataFrame, drop_partial_quarter: bool = False) -> DataFrame:
    """Every quarter end from the earliest to the latest effective date.

    The quarter holding the latest date is included; with
    ``drop_partial_quarter`` it is kept only when that date lies in the
    quarter's third month.  An empty table gives no rows.  The table has at
    most four rows per calendar year, so it is safe to broadcast.
    """
    bounds = effective_date_bounds(prospectus)
    hi = F.col("latest_effective_date")
    top = hi
    if drop_partial_quarter:
        top = F.when(F.month(hi) % 3 == 0, hi).otherwise(F.add_months(F.trunc(hi, "quarter"), -1))
    return bounds.select(
        F.explode(quarter_ends_between(F.col("earliest_effective_date"), top)).alias("quarter")
    )


def quarter_labels(quarters: DataFrame) -> DataFrame:
    return quarters.select("quarter", quarter_label(F.col("quarter")).alias("label"))


def high_water_marks(holdings_current: DataFrame, prospectus_current: DataFrame,
                     start_year: int = PROSPECTUS_START_YEAR) -> DataFrame:
    """One row: latest filing date of each current table, with the empty-table defaults."""
    dates = holdings_current.select(F.col("filing_date").alias("d"), F.lit(True).alias("h")).unionByName(
        prospectus_current.select(F.col("filing_date").alias("d"), F.lit(False).alias("h"))
    )
    return dates.agg(
        F.coalesce(F.max(F.when(F.col("h"), F.col("d"))),
                   F.lit(dt.date.fromisoformat(HOLDINGS_FLOOR))).alias("holdings_mark"),
        F.coalesce(F.max(F.when(~F.col("h"), F.col("d"))),
                   F.lit(dt.date(start_year, 1, 1))).alias("prospectus_mark"),
    )


def latest_quarter(dates: DataFrame) -> DataFrame:
    return dates.agg(F.max("quarter_end_date").alias("latest_quarter_end"))
