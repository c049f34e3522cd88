"""Filings whose lines and texts land in any order, and retries between runs of a stream."""

import os

import pytest
from pyspark.sql import functions as F
from navpanel.plans import jobs
from navpanel.plans.panel_plan import PanelPlan
from navpanel.sources.index import index_scan
from navpanel.sources.tables import FundInputs
from navpanel.streaming import loads
from tests.test_loads import counting, same


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return FundInputs.from_folder(spark, os.path.join(data_root, "sf0.001"))


def test_a_retry_between_two_runs_of_a_stream(spark, inputs, tmp_path):
    late = F.crc32("txt_endpoint") % 2 == 0
    early = inputs.replace(filings=inputs.filings.where(~late))
    half, landing, progress = F.crc32("source_file") % 2 == 0, str(tmp_path / "lines"), str(tmp_path / "progress")
    wh = jobs.warehouse_for(inputs, str(tmp_path / "wh"))
    inputs.filing_index.where(half).write.parquet(landing)
    loads.holdings_stream_load(early, landing, wh, progress)
    jobs.rejects_retry(wh, inputs.filings.where(late), inputs.watch_series)
    inputs.filing_index.where(~half).write.mode("append").parquet(landing)
    assert same(loads.holdings_stream_load(inputs, landing, wh, progress), PanelPlan(inputs).holdings)


def test_a_stream_reads_landed_index_lines_once(spark, inputs, tmp_path, monkeypatch):
    landing, read = str(tmp_path / "lines"), spark.sparkContext.accumulator(0)
    monkeypatch.setattr(loads, "index_scan", lambda lines: counting(index_scan(lines), read))
    inputs.filing_index.write.parquet(landing)
    loads.holdings_stream_load(inputs, landing, jobs.warehouse_for(inputs, str(tmp_path / "wh")), str(tmp_path / "progress"))
    assert read.value == inputs.filing_index.count()
