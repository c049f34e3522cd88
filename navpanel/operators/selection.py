"""Watchlists, form and company filters, the filing manifest and incremental file choice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpanel.constants import FILING_BASE_URL, HOLDINGS_FORMS, PROSPECTUS_TAGS
from navpanel.functions.dates import archive_date, index_file_quarter
from navpanel.functions.text import strip_leading_zeros
from navpanel.operators.ordinal import number_within


def watched_ciks(watch_ciks: DataFrame) -> DataFrame:
    """Distinct watched CIK texts without leading zeros (no other change)."""
    return watch_ciks.select(strip_leading_zeros(F.col("cik")).alias("cik")).distinct()


def cik_filter(index_rows: DataFrame, watch_ciks: DataFrame, all_companies: bool = False) -> DataFrame:
    """Index rows whose CIK, leading zeros removed, is watched; repeats kept."""
    if all_companies:
        return index_rows
    watched = watched_ciks(watch_ciks).withColumnRenamed("cik", "_watched_cik")
    return index_rows.join(
        watched, strip_leading_zeros(F.col("cik")) == F.col("_watched_cik"), "left_semi"
    )


def form_filter(index_rows: DataFrame, forms=HOLDINGS_FORMS) -> DataFrame:
    """Index rows of the configured report forms, compared exactly."""
    return index_rows.where(F.col("filing_type").isin(*forms))


def selected_lines(index_rows: DataFrame, watch_ciks: DataFrame, forms=HOLDINGS_FORMS,
                   all_companies: bool = False) -> DataFrame:
    """Index rows that pass both the form and the company filter."""
    return cik_filter(form_filter(index_rows, forms), watch_ciks, all_companies)


def filing_manifest(selected: DataFrame, base: str = FILING_BASE_URL) -> DataFrame:
    """Distinct selected filings per index quarter, with fetch URL and replay rank.

    The rank orders a quarter's filings by filing date, then form (code points, so
    'N-Q' precedes 'N-Q/A' on the same day), then path, nulls first: the order
    in which replacement replays them.
    """
    lines = selected.select("source_quarter", "txt_endpoint", "filing_type", "filing_date").distinct()
    ranked = number_within(
        lines, ["source_quarter"], ["filing_date", "filing_type", "txt_endpoint"], "replay_rank"
    )
    return ranked.select(
        "source_quarter", "replay_rank", "filing_type", "filing_date", "txt_endpoint",
        F.concat(F.lit(base), F.col("txt_endpoint")).alias("url"),
    )


def index_incremental(filing_index: DataFrame, holdings_mark, full_refresh: bool = False) -> DataFrame:
    """Index files a rerun reads: quarter end on or after the holdings mark."""
    files = filing_index.select(
        "source_file", index_file_quarter(F.col("source_file")).alias("source_quarter")
    ).distinct()
    if full_refresh:
        return files
    return files.where(F.col("source_quarter") >= F.lit(holdings_mark))


def archive_incremental(submissions: DataFrame, num_facts: DataFrame, prospectus_mark,
                        full_refresh: bool = False) -> DataFrame:
    """Archives a rerun reads: named date on or after the prospectus mark."""
    names = (
        submissions.select("archive").union(num_facts.select("archive")).distinct()
        .withColumn("source_quarter", archive_date(F.col("archive")))
    )
    if full_refresh:
        return names
    return names.where(F.col("source_quarter") >= F.lit(prospectus_mark))


def watched_series_ids(watch_series: DataFrame) -> DataFrame:
    return watch_series.select(F.col("series_id").alias("_watched_series")).distinct()


def series_filter(series_rows: DataFrame, watch_series: DataFrame, all_series: bool = False,
                  column: str = "series_id") -> DataFrame:
    """Rows whose series id is watched, compared exactly; repeats of the list are ignored."""
    if all_series:
        return series_rows.where(F.col(column).isNotNull())
    return series_rows.join(
        watched_series_ids(watch_series), F.col(column) == F.col("_watched_series"), "left_semi"
    )


def sub_filter(sub_rows: DataFrame) -> DataFrame:
    """Submissions with an effective date."""
    return sub_rows.where(F.col("effdate").isNotNull())


def measure_facts(num_facts: DataFrame, tags=PROSPECTUS_TAGS) -> DataFrame:
    """Landed fact rows that :func:`num_filter` can keep, tested on the raw columns.

    The same tag and class conditions, stated before the missing-token clean-up
    so that the Parquet scan receives them as pushed filters and skips the many
    fee and return tags no job reads.  No measure tag is a missing token, so the
    exact filter after the clean-up keeps the same rows.
    """
    return num_facts.where(F.col("tag").isin(*tags) & F.col("class").isNotNull())


def num_filter(num_rows: DataFrame, watch_series: DataFrame, tags=PROSPECTUS_TAGS,
               all_series: bool = False) -> DataFrame:
    """Facts of watched funds and of the measure tags that name a share class.

    A null value still passes; the company watchlist does not apply here.
    """
    kept = num_rows.where(F.col("tag").isin(*tags) & F.col("class").isNotNull())
    return series_filter(kept, watch_series, all_series, column="series")
