"""Properties: keys are unique, partitioning and row order do not matter, and
latest-wins replacement agrees with a brute-force version on random logs."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from navpanel.constants import HOLDINGS_COLUMNS
from navpanel.operators import upsert
from navpanel.plans.panel_plan import PanelPlan
from navpanel.sources.tables import TABLE_NAMES, FundInputs
from tests.compare import rows_of


def _rows(df):
    pdf = df.toPandas()
    return rows_of(pdf, list(pdf.columns))


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return FundInputs.from_folder(spark, os.path.join(data_root, "odd"))


@pytest.mark.parametrize("table, key", [
    ("holdings", ["series_id", "period_end_date"]),
    ("prospectus", ["class_id", "effective_date"]),
    ("entities", ["class_id"]),
])
def test_table_keys_are_unique(inputs, table, key):
    df = getattr(PanelPlan(inputs), table)
    assert df.count() == df.select(*key).distinct().count()


def test_panel_key_is_unique(inputs):
    panel = PanelPlan(inputs).panel(how="left")
    assert panel.count() == panel.select("series_id", "quarter_end_date").distinct().count()


def test_partitioning_and_row_order_do_not_matter(spark, inputs, tmp_path):
    # Every input rewritten as seven files in a random row order.
    moved = {}
    for name in TABLE_NAMES:
        path = str(tmp_path / name)
        getattr(inputs, name).orderBy(F.rand(7)).repartition(7).write.parquet(path)
        moved[name] = spark.read.parquet(path)
    shuffled = FundInputs(**moved)
    assert _rows(PanelPlan(shuffled).panel()) == _rows(PanelPlan(inputs).panel())
    assert _rows(PanelPlan(shuffled).holdings_rows) == _rows(PanelPlan(inputs).holdings_rows)


ORDER = ("source_quarter", "filing_date", "filing_type", "adsh", "load_id", "net_assets")


def _brute_force(rows):
    """The greatest row per (series_id, period_end_date) by ORDER, nulls lowest."""
    def rank(row):
        return tuple((row[c] is not None, row[c] if row[c] is not None else 0) for c in ORDER)

    best = {}
    for row in rows:
        key = (row["series_id"], row["period_end_date"])
        if key[0] is None or key[1] is None:
            continue
        if key not in best or rank(row) > rank(best[key]):
            best[key] = row
    return sorted((tuple(r[c] for c in (*HOLDINGS_COLUMNS, "load_id")) for r in best.values()), key=repr)


_day = st.sampled_from([dt.date(2014, 3, 31), dt.date(2014, 6, 30), None])
_row = st.fixed_dictionaries({
    "adsh": st.sampled_from(["0001-14-000001", "0001-14-000002", None]),
    "filing_type": st.sampled_from(["N-Q", "N-Q/A", "NPORT-P", None]),
    "filing_date": _day,
    "period_end_date": _day,
    "series_id": st.sampled_from(["S000000001", "S000000002", None]),
    "net_assets": st.one_of(st.none(), st.floats(0, 1e9, allow_nan=False)),
    "source_quarter": _day,
    "load_id": st.integers(1, 4),
})


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_row, max_size=12, unique_by=lambda r: (r["adsh"], r["series_id"], r["load_id"])))
def test_latest_per_key_matches_brute_force(spark, rows):
    schema = ("adsh string, filing_type string, filing_date date, period_end_date date, series_id string, "
              "net_assets double, source_quarter date, load_id bigint")
    log = spark.createDataFrame([tuple(r[c] for c in (*HOLDINGS_COLUMNS, "load_id")) for r in rows], schema)
    got = sorted((tuple(r) for r in upsert.stored_holdings_current(log).collect()), key=repr)
    assert got == _brute_force(rows)
