"""Panel rules: quarterly averages, spans, gap filling and the two join variants."""

import datetime as dt

import pytest

from navpanel.constants import HOLDINGS_COLUMNS, PROSPECTUS_COLUMNS
from navpanel.plans.panel_plan import build_panel

D = dt.date.fromisoformat


def tables(spark, classes, holdings):
    """classes: {(series, class): [(ratio, effective)]}; holdings: {series: [(assets, period_end)]}."""
    pros, ents = [], []
    n = 0
    for (series, cls), facts in classes.items():
        ents.append((cls, series, 1000, f"Company {series}"))
        for ratio, eff in facts:
            n += 1
            pros.append((f"a{n:04d}", "485BPOS", D(eff), D(eff), cls, ratio, None, None, None, None, None, D(eff)))
    hold = []
    for series, rows in holdings.items():
        for assets, end in rows:
            n += 1
            hold.append((f"h{n:04d}", "N-Q", D(end), D(end), series, float(assets), D(end)))
    p = spark.createDataFrame(pros, "adsh string, filing_type string, filing_date date, effective_date date, "
                              "class_id string, expense_ratio double, net_expense_ratio double, "
                              "avg_ann_1yr_return double, avg_ann_5yr_return double, avg_ann_10yr_return double, "
                              "avg_ann_return_since_inception double, source_quarter date").select(*PROSPECTUS_COLUMNS)
    e = spark.createDataFrame(ents, "class_id string, series_id string, cik bigint, company string")
    h = spark.createDataFrame(hold, "adsh string, filing_type string, filing_date date, period_end_date date, "
                              "series_id string, net_assets double, source_quarter date").select(*HOLDINGS_COLUMNS)
    return h, p, e


# Two funds recovered from the original program's own test numbers.
GOLDEN_CLASSES = {
    ("X", "X1"): [(0.01, "2021-03-30"), (0.01, "2021-06-30")],
    ("X", "X2"): [(0.02, "2020-01-01"), (0.07, "2021-01-01")],
    ("Y", "Y1"): [(0.015, "2020-12-30"), (0.08, "2021-03-30"), (0.02, "2021-04-01")],
    ("Y", "Y2"): [(0.07, "2021-04-01"), (0.03, "2021-04-04"), (0.01, "2021-08-01")],
}
GOLDEN_HOLDINGS = {
    "X": [(50, "2020-01-15"), (57, "2020-04-15"), (60, "2020-07-15"), (65, "2020-10-15"), (62, "2021-01-15")],
    "Y": [(100, "2020-12-31"), (120, "2021-04-01"), (123, "2021-04-05"), (120, "2021-06-30"), (127, "2021-08-01")],
}
GOLDEN = [
    ("X", "2020-03-31", 0.02, 50), ("X", "2020-06-30", 0.02, 57), ("X", "2020-09-30", 0.02, 60),
    ("X", "2020-12-31", 0.02, 65), ("X", "2021-03-31", 0.04, 62), ("Y", "2020-12-31", 0.015, 100),
    ("Y", "2021-06-30", 0.04, 121), ("Y", "2021-09-30", 0.01, 127),
]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_golden_panel(spark, how):
    panel = build_panel(*tables(spark, GOLDEN_CLASSES, GOLDEN_HOLDINGS), how=how).collect()
    got = [(r.series_id, r.quarter_end_date.isoformat(), round(r.average_expense_ratio_impute, 9),
            round(r.average_net_assets, 9)) for r in panel]
    assert got == [(s, q, pytest.approx(e), a) for s, q, e, a in GOLDEN]


def test_imputation_carries_reported_nulls_and_does_not_chain(spark):
    classes = {("F", "F1"): [(0.01, "2020-03-15"), (None, "2020-09-15"), (None, "2021-03-15"),
                             (0.03, "2021-06-15")]}
    quarters = ["2019-12-31", "2020-03-31", "2020-06-30", "2020-09-30", "2020-12-31", "2021-03-31",
                "2021-06-30", "2021-09-30"]
    holdings = {"F": [(1, q) for q in quarters]}
    rows = build_panel(*tables(spark, classes, holdings)).collect()
    got = [(r.quarter_end_date.isoformat(), r.average_expense_ratio_impute) for r in rows]
    assert got == [("2020-03-31", 0.01), ("2020-06-30", 0.01), ("2020-09-30", 0.01), ("2020-12-31", None),
                   ("2021-03-31", None), ("2021-06-30", 0.03)]
    left = build_panel(*tables(spark, classes, holdings), how="left").collect()
    assert len(left) == 8 and left[0].average_expense_ratio_impute is None


def test_imputed_never_replaces_reported(spark):
    rows = build_panel(*tables(spark, GOLDEN_CLASSES, GOLDEN_HOLDINGS)).collect()
    for r in rows:
        if r.average_expense_ratio is not None:
            assert r.average_expense_ratio_impute == r.average_expense_ratio


def test_drop_partial_quarter(spark):
    classes = {("F", "F1"): [(0.01, "2021-01-10"), (0.02, "2021-05-01")]}
    holdings = {"F": [(1, "2021-02-01"), (2, "2021-05-15")]}
    full = build_panel(*tables(spark, classes, holdings)).collect()
    dropped = build_panel(*tables(spark, classes, holdings), drop_partial_quarter=True).collect()
    assert [r.quarter_end_date for r in full] == [D("2021-03-31"), D("2021-06-30")]
    assert [r.quarter_end_date for r in dropped] == [D("2021-03-31")]


def test_class_moved_to_new_company_restates_history(spark):
    h, p, e = tables(spark, {("F", "F1"): [(0.01, "2020-02-01"), (0.02, "2020-05-01")]},
                     {"F": [(1, "2020-02-01"), (2, "2020-05-01")]})
    e = spark.createDataFrame([("F1", "F", 7, "New Name")], e.schema)
    rows = build_panel(h, p, e).collect()
    assert {r.company_impute for r in rows} == {"New Name"}
