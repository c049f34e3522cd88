"""Per-filing extraction: header fields, declared series and their names, net assets.

Each job maps filing texts to fact rows with column expressions evaluated on the
row holding the text (see :mod:`navpanel.functions.filing_text`), so texts are
never grouped or joined by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpanel.constants import NPORT_FORMS, NQ_FORMS
from navpanel.functions import filing_text as ft
from navpanel.operators.selection import watched_series_ids
from navpanel.session import broadcast_if_small
from navpanel.sources.filing_texts import texts_listed
from navpanel.sources.filings import holdings_lines


def filing_header(filings: DataFrame) -> DataFrame:
    """Accession number, filing date and report period of each filing."""
    header = ft.header_text(F.col("content"))
    return filings.select(
        "txt_endpoint",
        ft.accession_number(header).alias("adsh"),
        ft.header_date(header, "FILED AS OF DATE:").alias("filing_date"),
        ft.header_date(header, "PERIOD OF REPORT:").alias("period_end_date"),
    )


def series_names(filings: DataFrame) -> DataFrame:
    """Each series id a filing declares, with its header name (null if none follows)."""
    return filings.select(
        "txt_endpoint", F.explode(ft.declared_series(F.col("content"))).alias("s")
    ).select("txt_endpoint", "s.series_id", "s.series_name")


def filing_series(filings: DataFrame) -> DataFrame:
    """Distinct (filing, series id) pairs declared by ``<SERIES-ID>`` tags."""
    return series_names(filings).select("txt_endpoint", "series_id")


def nport_net_assets(index_rows: DataFrame, filings: DataFrame) -> DataFrame:
    """Net assets of each NPORT-P text, by the index's form.

    The number is read where the text lies, so the join moves paths and numbers only.
    """
    lines = index_rows.where(F.col("filing_type").isin(*NPORT_FORMS)).select("txt_endpoint", "filing_type").distinct()
    read = filings.select("txt_endpoint", ft.nport_net_assets(F.col("content")).alias("net_assets"))
    return lines.join(read, "txt_endpoint").select("txt_endpoint", "filing_type", "net_assets")


def listed_documents(lines: DataFrame, filings: DataFrame, text_partitions: int | None = None) -> DataFrame:
    """One row per landed text that ``lines`` list, flagged by the forms listing it.

    Only the small table of listed paths is shuffled or broadcast; the texts
    stay where they are read, and of a table split by filed quarter only the quarters
    that hold listed texts are read.  ``text_partitions`` deals the listed texts to that
    many tasks first, which pays when they lie in fewer files than there are cores.
    """
    flags = lines.groupBy("txt_endpoint").agg(
        F.max(F.col("filing_type").isin(*NQ_FORMS)).alias("listed_nq"),
        F.max(F.col("filing_type").isin(*NPORT_FORMS)).alias("listed_nport"),
    )
    docs = texts_listed(flags, filings).select("txt_endpoint", "content").join(broadcast_if_small(flags), "txt_endpoint")
    return docs.repartition(text_partitions, "txt_endpoint") if text_partitions else docs


def _ids(series: DataFrame) -> F.Column:
    """The distinct fund ids of a watchlist as one array."""
    return watched_series_ids(series).agg(F.collect_set("_watched_series")).scalar()


def parse_documents(docs: DataFrame, watch_series: DataFrame, all_series: bool = False,
                    only_series: DataFrame | None = None, **also: F.Column) -> DataFrame:
    """One row per listed text and watched series it declares, with everything the loads need.

    Columns: txt_endpoint, adsh, filing_date, period_end_date, nport_net_assets,
    name_missing, series_id, series_name, nq_net_assets, raw_cell, label.  The watchlist is applied to
    the declared ids before any search of the body: texts without a watched fund are
    not searched, the others only for watched funds.  The list is configuration, at
    most the ids of all registered funds, and reaches every task as one array.  The
    N-Q search runs only for texts an N-Q line lists, the NPORT-P read only for
    texts an NPORT-P line lists.  ``name_missing`` tells whether any watched series of
    the text lacks a name.  ``only_series`` limits the rows and the search to some of
    the watched funds.  ``also`` names further columns to read from the text in the same pass.
    """
    content = F.col("content")
    declared = ft.declared_series(content)
    if not all_series:
        docs = docs.withColumn("_watched", _ids(watch_series))
        declared = F.filter(declared, lambda s: F.array_contains(F.col("_watched"), s["series_id"]))
    if only_series is not None:
        docs = docs.withColumn("_only", _ids(only_series))
    header = ft.header_text(content)

    def wanted(series: F.Column) -> F.Column:
        unnamed = F.exists(series, lambda s: F.coalesce(s["series_name"], F.lit("")) == "")
        if only_series is not None:
            series = F.filter(series, lambda s: F.array_contains(F.col("_only"), s["series_id"]))
        return ft.let(series, lambda kept: per_series(kept, unnamed))

    def per_series(series: F.Column, unnamed: F.Column) -> F.Column:
        no_search = F.transform(
            series,
            lambda s: F.struct(
                s["series_id"].alias("series_id"),
                F.lit(None).cast("double").alias("net_assets"),
                F.lit(None).cast("string").alias("raw_cell"),
                F.lit(None).cast("string").alias("label"),
            ),
        )
        found = F.when(F.col("listed_nq") & (F.size(series) > 0), ft.nq_net_assets(content, series)).otherwise(no_search)
        return ft.let(
            found,
            lambda found: F.transform(
                series,
                lambda s, i: F.struct(
                    unnamed.alias("name_missing"),
                    s["series_id"].alias("series_id"),
                    s["series_name"].alias("series_name"),
                    F.element_at(found, i + 1)["net_assets"].alias("nq_net_assets"),
                    F.element_at(found, i + 1)["raw_cell"].alias("raw_cell"),
                    F.element_at(found, i + 1)["label"].alias("label"),
                ),
            ),
        )

    merged = ft.let(declared, wanted)
    return docs.select(
        "txt_endpoint",
        ft.accession_number(header).alias("adsh"),
        ft.header_date(header, "FILED AS OF DATE:").alias("filing_date"),
        ft.header_date(header, "PERIOD OF REPORT:").alias("period_end_date"),
        F.when(F.col("listed_nport"), ft.nport_net_assets(content)).alias("nport_net_assets"),
        *[column.alias(name) for name, column in also.items()],
        F.explode(merged).alias("s"),
    ).select(
        "txt_endpoint", "adsh", "filing_date", "period_end_date", "nport_net_assets",
        "s.name_missing", "s.series_id", "s.series_name", "s.nq_net_assets", "s.raw_cell", "s.label", *also,
    )


def nq_net_assets(index_rows: DataFrame, filings: DataFrame, watch_series: DataFrame,
                  all_series: bool = False, text_partitions: int | None = None) -> DataFrame:
    """Net assets of each watched series in the HTML of each N-Q index line's text."""
    lines = holdings_lines(index_rows, NQ_FORMS)
    parsed = parse_documents(listed_documents(lines, filings, text_partitions), watch_series, all_series)
    keys = lines.select("txt_endpoint", "filing_type").distinct()
    return keys.join(parsed, "txt_endpoint").select(
        "txt_endpoint", "filing_type", "series_id",
        F.col("nq_net_assets").alias("net_assets"), "raw_cell",
    )
