"""The fund-by-quarter panel: quarterly holdings beside filled prospectus metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navpanel.constants import PANEL_COLUMNS, PANEL_MEASURES, PROSPECTUS_MEASURES
from navpanel.functions.dates import quarter_end, quarter_ends_between


def holdings_by_date(holdings: DataFrame) -> DataFrame:
    """Holdings rows with the calendar quarter end of their period end.

    The quarter is computed from the date itself: every period end is in the
    dates table with exactly this quarter, so no join is needed.
    """
    return holdings.withColumn("quarter_end_date", quarter_end(F.col("period_end_date")))


def quarterly_net_assets(by_date: DataFrame) -> DataFrame:
    """Mean net assets per fund and quarter, with the form of the latest report."""
    return by_date.groupBy("series_id", "quarter_end_date").agg(
        F.avg("net_assets").alias("average_net_assets"),
        F.max_by("filing_type", "period_end_date").alias("holdings_filing_type"),
    )


def prospectus_by_series(prospectus: DataFrame, entities: DataFrame) -> DataFrame:
    """Prospectus rows lifted to the class's latest fund and company, with quarter."""
    return prospectus.join(entities, "class_id", "inner").select(
        "class_id", "series_id", "cik", "company", "adsh", "filing_type", "effective_date",
        quarter_end(F.col("effective_date")).alias("quarter_end_date"),
        *PROSPECTUS_MEASURES,
    )


def quarterly_fund_metrics(by_series: DataFrame) -> DataFrame:
    """Unweighted mean of each measure over a fund's class rows in a quarter.

    Form, CIK and company come from the row greatest by (effective date,
    accession number, class).
    """
    latest = F.max_by(
        F.struct(F.col("filing_type").alias("prospectus_filing_type"), "cik", "company"),
        F.struct("effective_date", "adsh", "class_id"),
    )
    return by_series.groupBy("series_id", "quarter_end_date").agg(
        latest.alias("_l"),
        *[F.avg(m).alias(p) for m, p in zip(PROSPECTUS_MEASURES, PANEL_MEASURES)],
    ).select("series_id", "quarter_end_date", "_l.*", *PANEL_MEASURES)


def series_span(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("series_id").agg(
        F.min("quarter_end_date").alias("first_quarter"),
        F.max("quarter_end_date").alias("last_quarter"),
    )


def series_quarter_spine(span: DataFrame, quarters: DataFrame) -> DataFrame:
    """Every calendar quarter inside each fund's span, both ends included.

    The span is expanded in place and matched to the calendar by equality, so no
    range join is needed; the calendar is at most four rows a year.
    """
    expanded = span.select(
        "series_id",
        F.explode(quarter_ends_between(F.col("first_quarter"), F.col("last_quarter"))).alias("quarter_end_date"),
    )
    calendar = quarters.select(F.col("quarter").alias("quarter_end_date"))
    return expanded.join(F.broadcast(calendar), "quarter_end_date", "left_semi").select(
        "series_id", "quarter_end_date"
    )


def spine_with_gaps(spine: DataFrame, metrics: DataFrame) -> DataFrame:
    """Spine rows with their reported metrics; gap quarters have nulls."""
    reported = metrics.withColumn("reported", F.lit(True))
    return spine.join(reported, ["series_id", "quarter_end_date"], "left").select(
        "series_id", "quarter_end_date",
        F.coalesce(F.col("reported"), F.lit(False)).alias("reported"),
        "prospectus_filing_type", "cik", "company", *PANEL_MEASURES,
    )


def asof_impute(with_gaps: DataFrame) -> DataFrame:
    """Fill ratio, net ratio, CIK and company from the latest earlier reported quarter.

    The carried value is the reported row's own value, even when null, so filled
    values never chain.  The window runs per fund over at most all quarters.
    """
    carried = F.when(
        F.col("reported"),
        F.struct("average_expense_ratio", "average_net_expense_ratio", "cik", "company"),
    )
    earlier = (
        Window.partitionBy("series_id").orderBy("quarter_end_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev = F.last(carried, ignorenulls=True).over(earlier)
    return with_gaps.withColumn("_prev", prev).select(
        "series_id", "quarter_end_date", "prospectus_filing_type",
        F.coalesce("cik", F.col("_prev.cik")).alias("cik_impute"),
        F.coalesce("company", F.col("_prev.company")).alias("company_impute"),
        "average_expense_ratio",
        F.coalesce("average_expense_ratio", F.col("_prev.average_expense_ratio")).alias(
            "average_expense_ratio_impute"),
        "average_net_expense_ratio",
        F.coalesce("average_net_expense_ratio", F.col("_prev.average_net_expense_ratio")).alias(
            "average_net_expense_ratio_impute"),
        *PANEL_MEASURES[2:],
    )


def fund_panel(net_assets: DataFrame, imputed: DataFrame, how: str = "inner",
               ordered: bool = True) -> DataFrame:
    """Quarterly net assets joined to the filled metrics, in panel column order."""
    panel = net_assets.join(imputed, ["series_id", "quarter_end_date"], how).select(*PANEL_COLUMNS)
    return panel.orderBy("series_id", "quarter_end_date") if ordered else panel
