"""Named reports: each takes a session and a folder of input tables, returns a DataFrame.

These are the entry points a scheduler or notebook calls.  The folder holds one
Parquet table per input (see :mod:`navpanel.sources.tables`); nothing here
collects data to the driver except the two high-water dates of a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navpanel.operators import calendar, filings as filing_ops, fund_groups, history, holdings, holdings_audit, portfolios, upsert
from navpanel.operators.selection import (
    archive_incremental as choose_archives,
    cik_filter as keep_watched_companies,
    filing_manifest as manifest,
    form_filter as keep_forms,
    index_incremental as choose_index_files,
    measure_facts,
    num_filter as keep_facts,
    series_filter as keep_watched_series,
    sub_filter as keep_dated_submissions,
    watched_ciks as normalize_ciks,
)
from navpanel.plans.panel_plan import PanelPlan, build_panel, panel_stages
from navpanel.sources import archives, filings as filing_sources, index
from navpanel.sources.tables import FundInputs, read_table


def _plan(spark: SparkSession, folder: str, **options) -> PanelPlan:
    return PanelPlan(FundInputs.from_folder(spark, folder), **options)


def _stages(spark: SparkSession, folder: str, drop_partial_quarter: bool = False) -> dict[str, DataFrame]:
    p = _plan(spark, folder, drop_partial_quarter=drop_partial_quarter)
    return panel_stages(p.holdings, p.prospectus, p.entities, drop_partial_quarter)


# Scans -----------------------------------------------------------------------

def index_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).index_rows


def source_quarter(spark: SparkSession, folder: str) -> DataFrame:
    i = FundInputs.from_folder(spark, folder)
    return index.source_quarters(i.filing_index, i.submissions, i.num_facts)


def filing_scan(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return filing_sources.filing_scan(p.index_rows, p.inputs.filings)


def missing_filings(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return filing_sources.missing_filings(p.selected, p.inputs.filings)


def sub_scan(spark: SparkSession, folder: str) -> DataFrame:
    return archives.sub_scan(FundInputs.from_folder(spark, folder).submissions)


def num_scan(spark: SparkSession, folder: str) -> DataFrame:
    return archives.num_scan(FundInputs.from_folder(spark, folder).num_facts)


# Selection -------------------------------------------------------------------

def watched_ciks(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_ciks(FundInputs.from_folder(spark, folder).watch_ciks)


def cik_filter(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return keep_watched_companies(p.index_rows, p.inputs.watch_ciks)


def form_filter(spark: SparkSession, folder: str) -> DataFrame:
    return keep_forms(_plan(spark, folder).index_rows)


def filing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return manifest(_plan(spark, folder).selected)


def sub_filter(spark: SparkSession, folder: str) -> DataFrame:
    return keep_dated_submissions(archives.sub_scan(FundInputs.from_folder(spark, folder).submissions))


def num_filter(spark: SparkSession, folder: str) -> DataFrame:
    i = FundInputs.from_folder(spark, folder)
    return keep_facts(archives.num_scan(measure_facts(i.num_facts)), i.watch_series)


def high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    i = FundInputs.from_folder(spark, folder)
    return calendar.high_water_marks(
        upsert.stored_holdings_current(i.stored_holdings), upsert.stored_prospectus_current(i.stored_prospectus)
    )


def _marks(spark: SparkSession, folder: str):
    """The two high-water dates, collected: one row of two dates."""
    return high_water_marks(spark, folder).first()


def index_incremental(spark: SparkSession, folder: str) -> DataFrame:
    i = FundInputs.from_folder(spark, folder)
    return choose_index_files(i.filing_index, _marks(spark, folder)["holdings_mark"])


def archive_incremental(spark: SparkSession, folder: str) -> DataFrame:
    i = FundInputs.from_folder(spark, folder)
    return choose_archives(i.submissions, i.num_facts, _marks(spark, folder)["prospectus_mark"])


# Filing extraction ---------------------------------------------------------------

def filing_header(spark: SparkSession, folder: str) -> DataFrame:
    return filing_ops.filing_header(FundInputs.from_folder(spark, folder).filings)


def filing_series(spark: SparkSession, folder: str) -> DataFrame:
    return filing_ops.filing_series(FundInputs.from_folder(spark, folder).filings)


def series_names(spark: SparkSession, folder: str) -> DataFrame:
    return filing_ops.series_names(FundInputs.from_folder(spark, folder).filings)


def series_filter(spark: SparkSession, folder: str) -> DataFrame:
    i = FundInputs.from_folder(spark, folder)
    return keep_watched_series(filing_ops.filing_series(i.filings), i.watch_series)


def nport_net_assets(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return filing_ops.nport_net_assets(p.index_rows, p.inputs.filings)


def nq_net_assets(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return filing_ops.nq_net_assets(p.index_rows, p.inputs.filings, p.inputs.watch_series)


def holdings_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).holdings_rows


def filing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).filing_rejects


def holdings_in_dollars(spark: SparkSession, folder: str) -> DataFrame:
    return holdings.holdings_in_dollars(_plan(spark, folder).holdings_extract.candidates)


def security_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return holdings.security_exposure(_nport_reports(spark, folder))


def _nport_reports(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return holdings.nport_reports(p.selected, p.inputs.filings, p.inputs.watch_series)


def position_changes(spark: SparkSession, folder: str) -> DataFrame:
    return portfolios.position_changes(_nport_reports(spark, folder))


# Prospectus ------------------------------------------------------------------------

def num_sub_join(spark: SparkSession, folder: str) -> DataFrame:
    from navpanel.operators.prospectus import num_sub_join as join_facts

    p = _plan(spark, folder)
    return join_facts(p.num_rows, p.sub_rows)


def prospectus_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).pivot


def prospectus_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).prospectus_rows


def entity_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).entity_rows


# Stored tables -----------------------------------------------------------------------

def stored_holdings_current(spark: SparkSession, folder: str) -> DataFrame:
    return upsert.stored_holdings_current(FundInputs.from_folder(spark, folder).stored_holdings)


def stored_prospectus_current(spark: SparkSession, folder: str) -> DataFrame:
    return upsert.stored_prospectus_current(FundInputs.from_folder(spark, folder).stored_prospectus)


def holdings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).holdings


def prospectus_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).prospectus


def entities_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).entities


# Calendar ------------------------------------------------------------------------------

def dates_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).dates


def quarters_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).quarters


def quarter_labels(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.quarter_labels(_plan(spark, folder).quarters)


def effective_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.effective_date_bounds(_plan(spark, folder).prospectus)


def latest_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.latest_quarter(_plan(spark, folder).dates)


# Panel stages --------------------------------------------------------------------------

def holdings_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder)["holdings_by_date"]


def quarterly_net_assets(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder)["quarterly_net_assets"]


def prospectus_by_series(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder)["prospectus_by_series"]


def quarterly_fund_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder)["quarterly_fund_metrics"]


def series_span(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder)["series_span"]


def series_quarter_spine(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder)["series_quarter_spine"]


def spine_with_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder)["spine_with_gaps"]


def asof_impute(spark: SparkSession, folder: str) -> DataFrame:
    return _stages(spark, folder)["asof_impute"]


def fund_panel(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).panel()


def fund_panel_left(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).panel(how="left")


def fund_panel_drop_partial_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder, drop_partial_quarter=True).panel()


# Loads ----------------------------------------------------------------------------------

def _warehouse(spark: SparkSession, folder: str, label: str):
    from navpanel.plans.jobs import warehouse_for
    from navpanel.session import fresh_folder

    inputs = FundInputs.from_folder(spark, folder)
    return inputs, warehouse_for(inputs, fresh_folder(spark, label))


def holdings_load(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings table after loading index files at or past the holdings mark."""
    from navpanel.plans import jobs

    inputs, wh = _warehouse(spark, folder, "holdings-load")
    return jobs.holdings_load(inputs, wh)


def prospectus_load(spark: SparkSession, folder: str) -> DataFrame:
    """Prospectus table after loading archives at or past the prospectus mark."""
    from navpanel.plans import jobs

    inputs, wh = _warehouse(spark, folder, "prospectus-load")
    return jobs.prospectus_load(inputs, wh)


def full_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole program: both loads since their marks, tables published, panel written."""
    from navpanel.plans import jobs

    inputs, wh = _warehouse(spark, folder, "full-run")
    return jobs.full_run(inputs, wh)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Two runs split at the end of 2018; equal to one full run."""
    from navpanel.plans import jobs

    inputs, wh = _warehouse(spark, folder, "incremental-refresh")
    return jobs.incremental_refresh(inputs, wh)


def panel_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fund panel as CSV and return the files read back."""
    from navpanel.plans import jobs
    from navpanel.session import fresh_folder

    path = fresh_folder(spark, "panel-csv")
    jobs.write_panel_csv(fund_panel(spark, folder), path)
    return jobs.read_panel_csv(spark, path).orderBy("series_id", "quarter_end_date")


def panel_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the second of two runs, split at the end of 2018, changed in the panel."""
    from navpanel.plans import jobs

    inputs, wh = _warehouse(spark, folder, "panel-changes")
    jobs.incremental_refresh(inputs, wh)
    return jobs.panel_changes(wh)


def entities_history(spark: SparkSession, folder: str) -> DataFrame:
    """The published table of which fund and company each share class belonged to, and when."""
    from navpanel.plans import jobs

    _, wh = _warehouse(spark, folder, "entities-history")
    return jobs.entities_history(prospectus_pivot(spark, folder), wh)


def rejects_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings table after reloading rejected and missing filings whose texts landed late."""
    from navpanel.plans import jobs
    from navpanel.plans.warehouse import Warehouse
    from navpanel.session import fresh_folder

    logs = {"holdings": read_table(spark, folder, "stored_holdings"), "rejects": read_table(spark, folder, "stored_rejects")}
    return jobs.rejects_retry(Warehouse(spark, fresh_folder(spark, "rejects-retry"), logs),
                              read_table(spark, folder, "late_filings"), read_table(spark, folder, "watch_series"))


# Comparisons and checks -------------------------------------------------------------------

def index_group_panel(spark: SparkSession, folder: str) -> DataFrame:
    return fund_groups.index_group_panel(fund_panel(spark, folder), read_table(spark, folder, "watch_series"))


def index_fee_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return fund_groups.index_fee_ranking(fund_panel(spark, folder), read_table(spark, folder, "watch_series"))


def fee_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    return fund_groups.fee_elasticity(fund_panel(spark, folder))


def active_share(spark: SparkSession, folder: str) -> DataFrame:
    from navpanel.session import shared_root

    shared_root(spark)
    values = portfolios.security_values(_nport_reports(spark, folder)).checkpoint()  # so that texts are read once
    return portfolios.active_share(values, fund_groups.index_members(read_table(spark, folder, "watch_series")))


def fund_flows(spark: SparkSession, folder: str) -> DataFrame:
    stages = _stages(spark, folder)
    return history.fund_flows(stages["quarterly_net_assets"], stages["quarterly_fund_metrics"])


def net_assets_audit(spark: SparkSession, folder: str) -> DataFrame:
    return holdings_audit.net_assets_audit(holdings_upsert(spark, folder))


def holdings_versions(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return holdings_audit.holdings_versions(p.inputs.stored_holdings, p.holdings_rows)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    p = _plan(spark, folder)
    return holdings_audit.load_reconciliation(p.selected, p.inputs.filings, p.holdings_extract.candidates)


def holdings_class_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return holdings_audit.holdings_class_rollup(
        holdings_rows(spark, folder), read_table(spark, folder, "class_net_assets"))
