"""The loads: holdings, prospectus, the full run and the incremental refresh.

Each load reads only the files at or past its high-water mark, appends the new
rows to its log under a new load id, publishes the latest-per-key tables and
commits.  Reads of earlier files are skipped, which is what makes a rerun cheap;
``full_refresh`` reads everything again (for backfills and retried rejects).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navpanel.constants import (
    HOLDINGS_COLUMNS,
    HOLDINGS_FLOOR,
    PANEL_COLUMNS,
    PROSPECTUS_COLUMNS,
    PROSPECTUS_START_YEAR,
)
from navpanel.functions.dates import archive_date, index_file_quarter
from navpanel.operators import calendar, history, prospectus, upsert
from navpanel.operators.holdings import extract_holdings, holdings_candidates, split_candidates
from navpanel.operators.selection import archive_incremental, index_incremental, series_filter
from navpanel.plans.panel_plan import PanelPlan, build_panel
from navpanel.plans.warehouse import Warehouse
from navpanel.sources import archives, filing_texts
from navpanel.sources.filings import missing_filings
from navpanel.sources.tables import FundInputs

# One filing as an index file of one quarter lists it.
FILING_KEY = ("txt_endpoint", "filing_type", "source_quarter")

PANEL_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c == "cik_impute" else T.DateType() if c == "quarter_end_date"
                      else T.StringType() if c in ("holdings_filing_type", "prospectus_filing_type",
                                                    "company_impute", "series_id")
                      else T.DoubleType())
        for c in PANEL_COLUMNS
    ]
)


def warehouse_for(inputs: FundInputs, root: str) -> Warehouse:
    """A warehouse whose logs start from the inputs' stored load logs."""
    return Warehouse(
        inputs.filing_index.sparkSession,
        root,
        {"holdings": inputs.stored_holdings, "prospectus": inputs.stored_prospectus},
    )


@dataclass
class Marks:
    holdings: dt.date
    prospectus: dt.date


def marks(wh: Warehouse, start_year: int = PROSPECTUS_START_YEAR) -> Marks:
    """The two high-water dates of the current tables, collected (one small row)."""
    empty = wh.spark.createDataFrame([], "filing_date date")
    h = wh.holdings_current()
    p = wh.prospectus_current()
    row = calendar.high_water_marks(h if h is not None else empty, p if p is not None else empty,
                                    start_year).first()
    return Marks(row["holdings_mark"], row["prospectus_mark"])


def _dates(wh: Warehouse, start_year: int) -> DataFrame:
    parts = []
    h, p = wh.log("holdings"), wh.log("prospectus")
    if h is not None:
        parts.append(h.select("period_end_date"))
    if p is not None:
        parts.append(p.select("effective_date"))
    return calendar.dates_dimension(wh.spark, parts, start_year)


def filing_outcomes(lines: DataFrame, rejects: DataFrame, missing: DataFrame) -> DataFrame:
    """What became of each selected filing: a reject reason, 'missing_text', or null once read."""
    columns = [*FILING_KEY, "filing_date", "reason"]
    no_reason, no_date = F.lit(None).cast("string"), F.lit(None).cast("date")
    every = (
        lines.withColumn("reason", no_reason).select(*columns)
        .unionByName(missing.withColumn("reason", F.lit("missing_text")).select(*columns))
        .unionByName(rejects.withColumn("filing_date", no_date).select(*columns))
    )
    return every.groupBy(*FILING_KEY).agg(F.min("filing_date").alias("filing_date"), F.max("reason").alias("reason"))


def open_rejects(log: DataFrame) -> DataFrame:
    """Filings whose latest outcome is a reject or a missing text."""
    columns = [*FILING_KEY, "filing_date", "reason", "load_id"]
    return upsert.latest_per_key(log, list(FILING_KEY), ["load_id", "reason"], columns).where("reason is not null")


def load_candidates(wh: Warehouse, load_id: int, candidates: DataFrame, lines: DataFrame,
                    missing: DataFrame, start_year: int = PROSPECTUS_START_YEAR) -> DataFrame:
    """Append the candidates' holdings and every filing's outcome, publish the tables, commit."""
    staged = wh.stage("holdings_candidates", candidates, load_id)
    rejected = staged.where(F.col("reason").isNotNull()).select(*FILING_KEY, "reason")
    wh.append("rejects", filing_outcomes(lines, rejected, missing), load_id)
    wh.append("holdings", split_candidates(staged)[0].select(*HOLDINGS_COLUMNS), load_id)
    wh.commit("log", ["holdings", "rejects"], load_id)
    wh.publish("holdings", upsert.stored_holdings_current(wh.log("holdings")).select(*HOLDINGS_COLUMNS),
               load_id)
    wh.publish("rejects", open_rejects(wh.log("rejects")), load_id)
    wh.publish("dates", _dates(wh, start_year), load_id)
    wh.commit("table", ["holdings", "rejects", "dates"], load_id)
    return wh.table("holdings")


def _names(files: DataFrame, column: str) -> list[str]:
    """Names of the chosen quarterly files, four a year, so that scans can skip the others."""
    return [row[0] for row in files.select(column).collect()]


def holdings_load(inputs: FundInputs, wh: Warehouse, load_id: int | None = None,
                  mark: dt.date | None = None, full_refresh: bool = False,
                  start_year: int = PROSPECTUS_START_YEAR, **options) -> DataFrame:
    """Load holdings from index files at or past the mark; return the published table."""
    load_id = load_id or wh.next_load_id()
    if mark is None:
        mark = marks(wh, start_year).holdings
    index = inputs.filing_index
    if not full_refresh:
        index = index.where(F.col("source_file").isin(_names(index_incremental(index, mark), "source_file")))
    plan = PanelPlan(inputs.replace(filing_index=index), start_year=start_year, **options)
    lines = wh.stage("selected_lines", plan.selected, load_id)  # few of the index, and used several times
    extract = extract_holdings(lines, inputs.filings, inputs.watch_series, plan.all_series, plan.text_partitions)
    return load_candidates(wh, load_id, extract.candidates, lines, missing_filings(lines, inputs.filings), start_year)


def rejects_retry(wh: Warehouse, late_filings: DataFrame, watch_series: DataFrame,
                  start_year: int = PROSPECTUS_START_YEAR, all_series: bool = False) -> DataFrame:
    """Load the filings that earlier loads rejected or missed and whose texts have landed since.

    Only texts of such filings are read.  Loaded filings leave the rejects table; those
    that fail again stay with their new reason.  Returns the published holdings table.
    """
    load_id = wh.next_load_id()
    lines = open_rejects(wh.log("rejects")).select(*FILING_KEY, "filing_date").join(
        late_filings.select("txt_endpoint"), "txt_endpoint", "left_semi")
    candidates = holdings_candidates(lines, late_filings, watch_series, all_series)
    return load_candidates(wh, load_id, candidates, lines, lines.limit(0), start_year)


def holdings_backfill(inputs: FundInputs, wh: Warehouse, start_year: int = PROSPECTUS_START_YEAR,
                      **options) -> DataFrame:
    """Load the whole history of watched funds that the holdings log does not know yet.

    Incremental loads never read the index files before the mark, so a fund put on the
    watchlist lacks its past.  Every index file is read, but texts are searched for the
    new funds only.  Returns the published holdings table.
    """
    load_id = wh.next_load_id()
    known = wh.log("holdings").select("series_id").distinct()
    new_funds = inputs.watch_series.join(known, "series_id", "left_anti")
    plan = PanelPlan(inputs, start_year=start_year, **options)
    candidates = holdings_candidates(plan.selected, inputs.filings, inputs.watch_series, plan.all_series,
                                     plan.text_partitions, only_series=new_funds)
    missing = missing_filings(plan.selected, inputs.filings)
    return load_candidates(wh, load_id, candidates, missing, missing, start_year)


def prospectus_load(inputs: FundInputs, wh: Warehouse, load_id: int | None = None,
                    mark: dt.date | None = None, full_refresh: bool = False,
                    start_year: int = PROSPECTUS_START_YEAR, drop_partial_quarter: bool = False,
                    **options) -> DataFrame:
    """Load prospectus rows from archives at or past the mark; return the published table.

    The new archives are pivoted once, for all funds.  The watched ones go to the
    prospectus log; all go to an entities log.  The entities table is the latest row
    per class of that log for the funds watched now, so it also names the classes of a
    fund that joined the watchlist after its last archive was read.  Only the first
    load into a warehouse without an entities log pivots every archive for it, and takes
    the new archives' rows from that pivot.
    """
    load_id = load_id or wh.next_load_id()
    if mark is None:
        mark = marks(wh, start_year).prospectus
    subs, nums = inputs.submissions, inputs.num_facts
    every_archive = full_refresh or not wh.committed("log", "entities")
    since_mark = archive_incremental(subs, nums, mark, full_refresh)
    if not every_archive:
        names = _names(since_mark, "archive")
        subs, nums = subs.where(F.col("archive").isin(names)), nums.where(F.col("archive").isin(names))
    every_fund = options | {"all_series": True}
    all_series = options.get("all_series", False)
    plan = PanelPlan(inputs.replace(submissions=subs, num_facts=nums), start_year=start_year, **every_fund)
    pivot = wh.stage("prospectus_pivot", plan.pivot, load_id)
    new = pivot
    if every_archive and not full_refresh:
        new = pivot.join(since_mark.select("source_quarter"), "source_quarter", "left_semi")
    watched = series_filter(new, inputs.watch_series, all_series, column="series")
    wh.append("prospectus", prospectus.prospectus_rows(watched).select(*PROSPECTUS_COLUMNS, "series_id"), load_id)
    wh.append("entities", prospectus.entity_rows(pivot), load_id)
    wh.commit("log", ["prospectus", "entities"], load_id)
    table = wh.prospectus_current().select(*PROSPECTUS_COLUMNS)
    wh.publish("prospectus", table, load_id)
    wh.publish("entities", upsert.entities_upsert(
        series_filter(wh.log("entities"), inputs.watch_series, all_series)), load_id)
    wh.publish("dates", _dates(wh, start_year), load_id)
    wh.commit("table", ["prospectus", "entities", "dates"], load_id)
    wh.publish("quarters", calendar.quarters_dimension(wh.table("prospectus"), drop_partial_quarter), load_id)
    wh.commit("table", ["quarters"], load_id)
    return wh.table("prospectus")


def filing_text_load(wh: Warehouse, path: str, landed_after: dt.datetime | None = None) -> DataFrame:
    """Load the texts landed as files below ``path`` into the texts table, and return it.

    The table is split by filed quarter, so that later holdings loads read only the
    quarters they need.  A text that it has already is not loaded again.
    """
    load_id = wh.next_load_id()
    landed = filing_texts.read_text_files(wh.spark, path, landed_after, wh.texts())
    split = filing_texts.with_filed_quarter(landed).hint("rebalance", "filed_quarter")
    wh.append("texts", split, load_id, split_by="filed_quarter")
    wh.commit("log", ["texts"], load_id)
    return wh.texts()


def archive_landing_load(inputs: FundInputs, wh: Warehouse, path: str, full_refresh: bool = False, **options) -> DataFrame:
    """Load the zips landed below ``path`` from the mark on; return what became of each zip.

    Zips before the mark are skipped unopened.  A damaged one is rejected with a reason and
    adds nothing, and the others load as :func:`prospectus_load` does.  The outcomes are
    appended to the ``archives`` log and published: ``archive``, ``status`` ('loaded',
    'rejected' or 'skipped'), ``reason``, ``sub_rows`` and ``num_rows``.
    """
    load_id = wh.next_load_id()
    mark = marks(wh, options.get("start_year", PROSPECTUS_START_YEAR)).prospectus
    landed = archives.land_archives(wh.spark, path, None if full_refresh else mark)
    status = F.when(F.col("read").isNull(), "skipped").when(F.col("reason").isNotNull(), "rejected").otherwise("loaded")
    outcomes = archives.archive_files(wh.spark, path).select("archive").distinct().join(
        landed.outcomes.withColumn("read", F.lit(True)), "archive", "left").withColumn("status", status)
    wh.append("archives", outcomes.select("archive", "status", "reason", "sub_rows", "num_rows"), load_id)
    prospectus_load(inputs.replace(submissions=landed.submissions, num_facts=landed.num_facts), wh, load_id, mark, full_refresh, **options)
    wh.commit("log", ["archives"], load_id)
    wh.publish("archives", wh.log("archives").where(F.col("load_id") == load_id).drop("load_id"), load_id)
    wh.commit("table", ["archives"], load_id)
    return wh.table("archives")


def write_panel_csv(panel: DataFrame, path: str) -> None:
    """The panel as CSV files: header line, no row number, ISO dates, empty nulls, outer blanks kept."""
    (
        panel.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_panel_csv(spark, path: str) -> DataFrame:
    """Read a written panel back, typed as the panel."""
    return (
        spark.read.schema(PANEL_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def full_run(inputs: FundInputs, wh: Warehouse, full_refresh: bool = False,
             start_year: int = PROSPECTUS_START_YEAR, drop_partial_quarter: bool = False,
             **options) -> DataFrame:
    """Marks first, then holdings, then prospectus, then the panel and its CSV.

    Returns the panel built from the tables this run published.
    """
    m = marks(wh, start_year)
    load_id = wh.next_load_id()
    holdings_load(inputs, wh, load_id, m.holdings, full_refresh, start_year, **options)
    prospectus_load(inputs, wh, load_id, m.prospectus, full_refresh, start_year, drop_partial_quarter,
                    **options)
    panel = build_panel(wh.table("holdings"), wh.table("prospectus"), wh.table("entities"),
                        drop_partial_quarter, ordered=False)
    wh.publish("panel", panel, load_id)
    written = wh.table_version("panel", load_id).orderBy("series_id", "quarter_end_date")
    write_panel_csv(written, wh.path("tables", "panel_csv", load_id))
    wh.commit("table", ["panel", "panel_csv"], load_id)
    return wh.table("panel").orderBy("series_id", "quarter_end_date")


def through_quarter(inputs: FundInputs, split: dt.date) -> FundInputs:
    """Inputs restricted to index files and archives of quarters up to ``split``."""
    q = F.lit(split)
    return inputs.replace(
        filing_index=inputs.filing_index.where(index_file_quarter(F.col("source_file")) <= q),
        submissions=inputs.submissions.where(archive_date(F.col("archive")) <= q),
        num_facts=inputs.num_facts.where(archive_date(F.col("archive")) <= q),
    )


def incremental_refresh(inputs: FundInputs, wh: Warehouse, split: dt.date = dt.date(2018, 12, 31),
                        **options) -> DataFrame:
    """Two runs split at a quarter; the second reads from the marks the first left."""
    full_run(through_quarter(inputs, split), wh, **options)
    return full_run(inputs, wh, **options)


def panel_changes(wh: Warehouse) -> DataFrame:
    """What the last run changed in the published panel; the changes are published beside it.

    After the first run, every row is an added one.
    """
    versions = wh.committed("table", "panel")
    after = wh.table_version("panel", versions[-1])
    before = wh.table_version("panel", versions[-2]) if len(versions) > 1 else after.limit(0)
    wh.publish("panel_changes", history.panel_changes(before, after), versions[-1])
    wh.commit("table", ["panel_changes"], versions[-1])
    return wh.table("panel_changes")


def entities_history(pivot: DataFrame, wh: Warehouse) -> DataFrame:
    """Publish the periods in which share classes belonged to funds and companies."""
    load_id = wh.next_load_id()
    wh.publish("entities_history", history.entities_history(pivot), load_id)
    wh.commit("table", ["entities_history"], load_id)
    return wh.table("entities_history")


__all__ = [
    "HOLDINGS_FLOOR", "Marks", "archive_landing_load", "entities_history", "filing_outcomes", "filing_text_load", "full_run", "holdings_backfill", "holdings_load",
    "incremental_refresh", "load_candidates", "marks",
    "open_rejects", "panel_changes", "prospectus_load", "read_panel_csv", "rejects_retry", "through_quarter", "warehouse_for", "write_panel_csv",
]
