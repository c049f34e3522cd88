"""The whole panel as one lazy plan over the landed inputs (every file read).

:class:`PanelPlan` wires the operators together; each property is a DataFrame
that Spark optimizes as a whole when an action runs.  The same wiring serves
the loads, which feed it the published tables instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from navpanel.constants import HOLDINGS_FORMS, PROSPECTUS_START_YEAR, PROSPECTUS_TAGS
from navpanel.operators import calendar, panel, prospectus, upsert
from navpanel.operators.holdings import HoldingsExtract, extract_holdings
from navpanel.operators.selection import measure_facts, num_filter, selected_lines, sub_filter
from navpanel.sources.archives import num_scan, sub_scan
from navpanel.sources.index import index_scan
from navpanel.session import shared_root
from navpanel.sources.tables import FundInputs


@dataclass
class PanelPlan:
    inputs: FundInputs
    forms: tuple[str, ...] = HOLDINGS_FORMS
    tags: tuple[str, ...] = PROSPECTUS_TAGS
    all_companies: bool = False
    all_series: bool = False
    start_year: int = PROSPECTUS_START_YEAR
    drop_partial_quarter: bool = False
    text_partitions: int | None = None  # deal listed texts to so many tasks before parsing

    # Holdings side -----------------------------------------------------------
    @cached_property
    def index_rows(self) -> DataFrame:
        return index_scan(self.inputs.filing_index)

    @cached_property
    def selected(self) -> DataFrame:
        return selected_lines(self.index_rows, self.inputs.watch_ciks, self.forms, self.all_companies)

    @cached_property
    def holdings_extract(self) -> HoldingsExtract:
        return extract_holdings(self.selected, self.inputs.filings, self.inputs.watch_series,
                                self.all_series, self.text_partitions)

    @property
    def holdings_rows(self) -> DataFrame:
        return self.holdings_extract.rows

    @property
    def filing_rejects(self) -> DataFrame:
        return self.holdings_extract.rejects

    @cached_property
    def holdings(self) -> DataFrame:
        return upsert.holdings_upsert(self.inputs.stored_holdings, self.holdings_rows)

    # Prospectus side ---------------------------------------------------------
    @cached_property
    def sub_rows(self) -> DataFrame:
        return sub_filter(sub_scan(self.inputs.submissions))

    @cached_property
    def num_rows(self) -> DataFrame:
        facts = measure_facts(self.inputs.num_facts, self.tags)
        return num_filter(num_scan(facts), self.inputs.watch_series, self.tags, self.all_series)

    @cached_property
    def pivot(self) -> DataFrame:
        return prospectus.prospectus_pivot(prospectus.num_sub_join(self.num_rows, self.sub_rows), self.tags)

    @cached_property
    def pivot_checkpoint(self) -> DataFrame:
        """The pivot computed once and checkpointed to the shared folder.

        The prospectus table, its calendar bounds and the entities all derive
        from the pivot; reading a checkpoint of it (one row per filing and class)
        avoids aggregating the fact table three times, and cuts the lineage.
        """
        shared_root(self.inputs.num_facts.sparkSession)
        return self.pivot.checkpoint()

    @cached_property
    def prospectus_rows(self) -> DataFrame:
        return prospectus.prospectus_rows(self.pivot_checkpoint)

    @cached_property
    def entity_rows(self) -> DataFrame:
        return prospectus.entity_rows(self.pivot_checkpoint)

    @cached_property
    def prospectus(self) -> DataFrame:
        return upsert.prospectus_upsert(self.inputs.stored_prospectus, self.prospectus_rows)

    @cached_property
    def entities(self) -> DataFrame:
        return upsert.entities_upsert(self.entity_rows)

    # Calendar ----------------------------------------------------------------
    @cached_property
    def dates(self) -> DataFrame:
        spark = self.inputs.filing_index.sparkSession
        return calendar.dates_dimension(
            spark,
            [
                self.holdings_rows.select("period_end_date"),
                self.inputs.stored_holdings.select("period_end_date"),
                self.prospectus_rows.select("effective_date"),
                self.inputs.stored_prospectus.select("effective_date"),
            ],
            self.start_year,
        )

    @cached_property
    def quarters(self) -> DataFrame:
        return calendar.quarters_dimension(self.prospectus, self.drop_partial_quarter)

    # Panel -------------------------------------------------------------------
    def panel(self, how: str = "inner", ordered: bool = True) -> DataFrame:
        return build_panel(self.holdings, self.prospectus, self.entities,
                           self.drop_partial_quarter, how, ordered)


def panel_stages(holdings: DataFrame, prospectus_table: DataFrame, entities: DataFrame,
                 drop_partial_quarter: bool = False) -> dict[str, DataFrame]:
    """Every intermediate table of the panel, by name, from the three stored tables."""
    by_date = panel.holdings_by_date(holdings)
    net_assets = panel.quarterly_net_assets(by_date)
    by_series = panel.prospectus_by_series(prospectus_table, entities)
    metrics = panel.quarterly_fund_metrics(by_series)
    span = panel.series_span(metrics)
    quarters = calendar.quarters_dimension(prospectus_table, drop_partial_quarter)
    spine = panel.series_quarter_spine(span, quarters)
    gaps = panel.spine_with_gaps(spine, metrics)
    imputed = panel.asof_impute(gaps)
    return {
        "holdings_by_date": by_date,
        "quarterly_net_assets": net_assets,
        "prospectus_by_series": by_series,
        "quarterly_fund_metrics": metrics,
        "series_span": span,
        "quarters_dimension": quarters,
        "series_quarter_spine": spine,
        "spine_with_gaps": gaps,
        "asof_impute": imputed,
    }


def build_panel(holdings: DataFrame, prospectus_table: DataFrame, entities: DataFrame,
                drop_partial_quarter: bool = False, how: str = "inner", ordered: bool = True) -> DataFrame:
    stages = panel_stages(holdings, prospectus_table, entities, drop_partial_quarter)
    return panel.fund_panel(stages["quarterly_net_assets"], stages["asof_impute"], how, ordered)
