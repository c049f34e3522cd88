"""Load laws: reruns change nothing, restarts after a stop, split loads, the panel CSV."""

import datetime as dt
import os

import pytest

from navpanel.plans import jobs
from navpanel.plans.panel_plan import PanelPlan
from navpanel.sources.tables import FundInputs
from tests.compare import rows_of


def same(a, b):
    pa, pb = a.toPandas(), b.toPandas()
    cols = list(pa.columns)
    return rows_of(pa, cols) == rows_of(pb, cols)


def counting(table, read):
    """``table``, adding to ``read`` every row that a scan of it gives."""
    def rows(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return table.mapInArrow(rows, table.schema)


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return FundInputs.from_folder(spark, os.path.join(data_root, "sf0.001"))


def test_second_holdings_load_changes_nothing(spark, inputs, tmp_path):
    wh = jobs.warehouse_for(inputs, str(tmp_path / "wh"))
    first = jobs.holdings_load(inputs, wh).collect()
    second = jobs.holdings_load(inputs, wh).collect()
    assert sorted(first) == sorted(second)


def test_full_refresh_equals_upsert(spark, inputs, tmp_path):
    wh = jobs.warehouse_for(inputs, str(tmp_path / "wh"))
    loaded = jobs.holdings_load(inputs, wh, full_refresh=True)
    assert same(loaded, PanelPlan(inputs).holdings)
    pros = jobs.prospectus_load(inputs, wh, full_refresh=True)
    assert same(pros, PanelPlan(inputs).prospectus)


def test_rejects_do_not_grow_on_a_rerun(spark, inputs, tmp_path):
    wh = jobs.warehouse_for(inputs, str(tmp_path / "wh"))
    jobs.holdings_load(inputs, wh, full_refresh=True)
    first = wh.table("rejects").drop("load_id")
    jobs.holdings_load(inputs, wh, full_refresh=True)
    assert first.count() > 0 and same(wh.table("rejects").drop("load_id"), first)


def test_late_texts_are_loaded_by_a_retry(spark, inputs, tmp_path):
    late = inputs.filings.where("crc32(txt_endpoint) % 2 = 0")
    early = inputs.replace(filings=inputs.filings.where("crc32(txt_endpoint) % 2 = 1"))
    wh = jobs.warehouse_for(inputs, str(tmp_path / "wh"))
    jobs.holdings_load(early, wh, full_refresh=True)
    retried = jobs.rejects_retry(wh, late, inputs.watch_series)
    full = jobs.warehouse_for(inputs, str(tmp_path / "full"))
    assert same(retried, jobs.holdings_load(inputs, full, full_refresh=True))
    assert same(wh.table("rejects").drop("load_id"), full.table("rejects").drop("load_id"))


def test_funds_that_join_the_watchlist(spark, inputs, tmp_path):
    """Their history is backfilled and all their classes are named, as if always watched."""
    before = inputs.replace(watch_series=inputs.watch_series.where("series_id not like '%1'"),
                            stored_holdings=inputs.stored_holdings.limit(0))
    wh = jobs.warehouse_for(before, str(tmp_path / "wh"))
    jobs.holdings_load(before, wh, full_refresh=True)
    jobs.prospectus_load(before, wh)
    after = before.replace(watch_series=inputs.watch_series)
    assert same(jobs.holdings_backfill(after, wh), PanelPlan(after).holdings)
    jobs.prospectus_load(after, wh)
    assert same(wh.table("entities"), PanelPlan(after).entities)


def test_restart_after_stop_gives_same_panel(spark, inputs, tmp_path):
    clean = jobs.full_run(inputs, jobs.warehouse_for(inputs, str(tmp_path / "clean")))
    wh = jobs.warehouse_for(inputs, str(tmp_path / "stopped"))
    load_id = wh.next_load_id()
    # A run that stopped after publishing holdings, before any prospectus work.
    jobs.holdings_load(inputs, wh, load_id)
    resumed = jobs.full_run(inputs, wh)
    assert same(resumed, clean)
    again = jobs.full_run(inputs, wh)
    assert same(again, clean)


def test_split_runs_equal_one_run(spark, inputs, tmp_path):
    one = jobs.full_run(inputs, jobs.warehouse_for(inputs, str(tmp_path / "one")))
    for split in (dt.date(2014, 6, 30), dt.date(2020, 12, 31)):
        wh = jobs.warehouse_for(inputs, str(tmp_path / f"two{split}"))
        two = jobs.incremental_refresh(inputs, wh, split)
        assert same(two, one)
        assert same(wh.table("entities"), PanelPlan(inputs).entities)


def test_a_first_run_reads_its_inputs_to_choose_files_and_once_more(spark, inputs, tmp_path):
    read = {name: spark.sparkContext.accumulator(0) for name in ("filing_index", "num_facts")}
    counted = inputs.replace(**{name: counting(getattr(inputs, name), n) for name, n in read.items()})
    jobs.full_run(counted, jobs.warehouse_for(inputs, str(tmp_path / "wh")))
    assert all(0 < n.value <= 2 * getattr(inputs, name).count() for name, n in read.items())


def test_panel_csv_round_trip(spark, tmp_path):
    # A made-up panel row whose company holds a comma, a quote and a line break.
    row = ("N-Q", None, 7, 'Acme, "Growth"\nTrust', "S1", dt.date(2021, 3, 31), 1234.5, 4.0e-4, 4.0e-4,
           None, None, 0.1, None, None, -0.25)
    panel = spark.createDataFrame([row], jobs.PANEL_SCHEMA)
    path = str(tmp_path / "csv")
    jobs.write_panel_csv(panel, path)
    back = jobs.read_panel_csv(spark, path).collect()
    assert back == panel.collect()
    header = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, header[0])) as fh:
        assert fh.readline().strip() == ",".join(jobs.PANEL_SCHEMA.fieldNames())
