"""Holdings facts from selected filings, and the rejects that cannot give any."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpanel.constants import NPORT_FORMS, NQ_FORMS
from navpanel.functions.dates import quarter_end
from navpanel.functions.filing_text import nport_positions
from navpanel.operators.filings import listed_documents, parse_documents
from navpanel.operators.upsert import latest_per_key

HOLDINGS_ROW_COLUMNS = (
    "txt_endpoint", "adsh", "filing_type", "filing_date", "period_end_date",
    "series_id", "net_assets", "source_quarter",
)


@dataclass
class HoldingsExtract:
    rows: DataFrame        # holdings_rows layout
    rejects: DataFrame     # txt_endpoint, filing_type, reason
    candidates: DataFrame  # per index line and watched series, with its reason or null


def _reason() -> F.Column:
    form = F.col("filing_type")
    return (
        F.when(F.col("adsh").isNull() | (F.col("adsh") == ""), F.lit("no_accession"))
        .when(F.col("filing_date").isNull(), F.lit("no_filing_date"))
        .when(F.col("period_end_date").isNull(), F.lit("no_period"))
        .when(form.isin(*NQ_FORMS) & F.col("name_missing"), F.lit("no_series_name"))
        .when(form.isin(*NPORT_FORMS) & F.col("nport_net_assets").isNull(), F.lit("no_net_assets"))
    )


def holdings_candidates(selected: DataFrame, filings: DataFrame, watch_series: DataFrame,
                        all_series: bool = False, text_partitions: int | None = None,
                        only_series: DataFrame | None = None, **also: F.Column) -> DataFrame:
    """One row per distinct selected index line and watched series its text declares.

    Each row carries the text's header fields, both net-assets readings and the
    reject ``reason`` of its (text, form), null when it gives holdings.  The
    filing texts are parsed once.  ``only_series`` keeps some of the watched funds, and
    ``also`` names further columns to read from the texts.
    """
    lines = selected.select("txt_endpoint", "filing_type", "source_quarter").distinct()
    parsed = parse_documents(
        listed_documents(selected, filings, text_partitions), watch_series, all_series, only_series, **also)
    return lines.join(parsed, "txt_endpoint").withColumn("reason", _reason()).select(
        "txt_endpoint", "filing_type", "source_quarter", "adsh", "filing_date", "period_end_date",
        "series_id", "nport_net_assets", "nq_net_assets", "raw_cell", "label", "reason", *also,
    )


def split_candidates(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of holdings candidates; the index's form picks the net assets."""
    rejects = candidates.where(F.col("reason").isNotNull()).select(
        "txt_endpoint", "filing_type", "reason"
    ).distinct()
    rows = candidates.where(F.col("reason").isNull()).select(
        "txt_endpoint", "adsh", "filing_type", "filing_date", "period_end_date", "series_id",
        F.when(F.col("filing_type").isin(*NPORT_FORMS), F.col("nport_net_assets"))
        .otherwise(F.col("nq_net_assets")).alias("net_assets"),
        "source_quarter",
    )
    return rows, rejects


def extract_holdings(selected: DataFrame, filings: DataFrame, watch_series: DataFrame,
                     all_series: bool = False, text_partitions: int | None = None) -> HoldingsExtract:
    """Holdings rows and rejects for ``selected`` index lines (form and company filtered).

    A candidate is a (text, form) whose text landed and declares a watched
    series.  It is rejected with the first reason that applies: no accession
    number, no filing date, no report period, an N-Q watched series without a
    header name, an NPORT-P text without net assets.  Every other candidate gives
    one row per index quarter and watched series; the index's form picks the
    NPORT-P value or the N-Q search.  A job that writes both rows and rejects
    should stage ``candidates`` once and split the staged copy.
    """
    candidates = holdings_candidates(selected, filings, watch_series, all_series, text_partitions)
    rows, rejects = split_candidates(candidates)
    return HoldingsExtract(rows=rows, rejects=rejects, candidates=candidates)


def holdings_in_dollars(candidates: DataFrame) -> DataFrame:
    """Every holdings fact with its net assets in dollars.

    The amount of an N-Q cell is its first run of digits and commas that holds a comma
    followed by three digits, with decimals that follow directly.  It counts in thousands
    if the label it was found for says so.  NPORT-P amounts are in dollars already.
    """
    nport = F.col("filing_type").isin(*NPORT_FORMS)
    stated = F.regexp_replace(F.regexp_extract("raw_cell", r"[0-9,]*,[0-9]{3}[0-9,]*(?:\.[0-9]+)?", 0), ",", "").try_cast("double")
    unit = F.when(nport, 1).when(F.col("raw_cell").isNotNull(), F.when(F.lower("label").contains("in thousands"), 1000).otherwise(1))
    rows = candidates.where(F.col("reason").isNull())
    return rows.select(
        "txt_endpoint", "filing_type", "source_quarter", "series_id", "period_end_date",
        F.when(nport, F.col("nport_net_assets")).otherwise(F.col("nq_net_assets")).alias("net_assets"), unit.cast("int").alias("unit"),
        F.when(nport, F.col("nport_net_assets")).otherwise(stated * unit).alias("net_assets_dollars"))


def nport_reports(selected: DataFrame, filings: DataFrame, watch_series: DataFrame) -> DataFrame:
    """The positions of one NPORT-P report per watched fund and quarter.

    It is the latest by report period, then in the order in which amendments replace
    originals.  Texts are read once.
    """
    lines = selected.where(F.col("filing_type").isin(*NPORT_FORMS))
    reports = holdings_candidates(lines, filings, watch_series, positions=nport_positions(F.col("content"))).where("reason is null")
    return latest_per_key(
        reports.withColumn("quarter_end_date", quarter_end(F.col("period_end_date"))), ["series_id", "quarter_end_date"],
        ["period_end_date", "source_quarter", "filing_date", "filing_type", "adsh", "nport_net_assets", "txt_endpoint"],
        ["series_id", "quarter_end_date", "positions"])


def security_exposure(reports: DataFrame) -> DataFrame:
    """What the watched funds hold of each security per quarter, from :func:`nport_reports`.

    ``funds`` and ``positions`` count what lists the security; ``value_usd`` is null where
    no position states a value.
    """
    held = reports.select("quarter_end_date", "series_id", F.inline("positions")).where("security != ''")
    by_fund = held.groupBy("quarter_end_date", "security", "series_id").agg(F.count("*").alias("n"), F.sum("value_usd").alias("value"))
    return by_fund.groupBy("quarter_end_date", "security").agg(
        F.count("*").alias("funds"), F.sum("n").alias("positions"), F.sum("value").alias("value_usd"))
