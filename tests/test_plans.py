"""Plan shape: scans read only the needed columns, no product joins, no Python in the panel."""

import os

from navpanel import reports
from navpanel.operators.filings import nport_net_assets
from navpanel.plans.panel_plan import PanelPlan
from navpanel.sources.filings import filing_scan
from navpanel.sources.tables import FundInputs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plan_has_no_product_join_or_python(spark, data_root):
    text = plan_text(reports.fund_panel(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_index_scan_prunes_columns(spark, data_root):
    text = plan_text(reports.form_filter(spark, os.path.join(data_root, "sf0.001")))
    assert "company" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters" in text


def formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchanges_carrying(df, column):
    """Exchange nodes of the formatted plan whose input includes ``column``."""
    sections = formatted(df).split("\n(")[1:]
    found = []
    for section in sections:
        head, _, body = section.partition("\n")
        if "Exchange" in head:
            inputs = [line for line in body.split("\n") if line.startswith("Input [")]
            if any(f"{column}#" in line for line in inputs):
                found.append(head)
    return found


def test_texts_move_only_when_asked_to(spark, data_root):
    inputs = FundInputs.from_folder(spark, os.path.join(data_root, "sf0.001"))
    assert exchanges_carrying(PanelPlan(inputs).holdings_rows, "content") == []
    assert len(exchanges_carrying(PanelPlan(inputs, text_partitions=3).holdings_rows, "content")) == 1
    plan = PanelPlan(inputs)
    assert exchanges_carrying(nport_net_assets(plan.index_rows, inputs.filings), "content") == []
    assert exchanges_carrying(filing_scan(plan.index_rows, inputs.filings), "content") == []


def test_fact_scan_receives_the_tag_filter(spark, data_root):
    text = formatted(reports.num_filter(spark, os.path.join(data_root, "sf0.001")))
    scan = text.split("num_facts.parquet")[1].split("ReadSchema")[0]
    assert "In(tag, [" in scan and "IsNotNull(class)" in scan


def test_panel_reads_the_checkpointed_pivot_not_the_facts(spark, data_root):
    text = formatted(reports.fund_panel(spark, os.path.join(data_root, "sf0.001")))
    assert "num_facts.parquet" not in text
