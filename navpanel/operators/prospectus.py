"""Prospectus facts: join to submissions, pivot to one row per filing and class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpanel.constants import PIVOT_MEASURES, PROSPECTUS_MEASURES, PROSPECTUS_TAGS

PIVOT_KEYS = ("source_quarter", "adsh", "class", "series", "cik", "name", "effdate", "filed", "form")


def num_sub_join(num_kept: DataFrame, sub_kept: DataFrame) -> DataFrame:
    """Each kept fact with its submission from the same archive (inner equi-join)."""
    subs = sub_kept.select("source_quarter", "adsh", "cik", "name", "effdate", "filed", "form")
    return num_kept.join(subs, ["source_quarter", "adsh"], "inner").select(
        "adsh", "tag", "series", "class", "value", "source_quarter",
        "cik", "name", "effdate", "filed", "form",
    )


def prospectus_pivot(joined: DataFrame, tags=PROSPECTUS_TAGS) -> DataFrame:
    """Long facts to one row per filing, class and fund, with the mean of each tag.

    Rows with a null key are dropped first; repeated facts each count.  Groups
    whose measures are all null are dropped.  The tag list is fixed, so the
    output layout never depends on which tags the data holds.  Conditional means
    aggregate partially before the shuffle, like a pivot with known values.
    """
    kept = joined.dropna(subset=[k for k in PIVOT_KEYS if k != "source_quarter"])
    measures = [
        F.avg(F.when(F.col("tag") == tag, F.col("value"))).alias(name)
        for tag, name in zip(tags, PIVOT_MEASURES)
    ]
    pivot = kept.groupBy(*PIVOT_KEYS).agg(*measures)
    any_value = F.lit(False)
    for name in PIVOT_MEASURES:
        any_value = any_value | F.col(name).isNotNull()
    return pivot.where(any_value)


def prospectus_rows(pivot: DataFrame) -> DataFrame:
    """Pivot rows in the stored prospectus layout, with series and archive kept for ordering."""
    return pivot.select(
        "adsh",
        F.col("form").alias("filing_type"),
        F.col("filed").alias("filing_date"),
        F.col("effdate").alias("effective_date"),
        F.col("class").alias("class_id"),
        *[F.col(p).alias(m) for p, m in zip(PIVOT_MEASURES, PROSPECTUS_MEASURES)],
        F.col("series").alias("series_id"),
        "source_quarter",
    )


def entity_rows(pivot: DataFrame) -> DataFrame:
    """Share class, fund, company id and company name of each pivot row."""
    return pivot.select(
        F.col("class").alias("class_id"),
        F.col("series").alias("series_id"),
        "cik",
        F.col("name").alias("company"),
        "source_quarter",
        "adsh",
    )
