"""Replacement rules of the stored tables and the prospectus pivot."""

import datetime as dt

from navpanel.constants import HOLDINGS_COLUMNS, PROSPECTUS_TAGS
from navpanel.operators import prospectus as pros
from navpanel.operators import upsert
from navpanel.sources.archives import num_scan

D = dt.date.fromisoformat
HSCHEMA = ("adsh string, filing_type string, filing_date date, period_end_date date, series_id string, "
           "net_assets double, source_quarter date")


def holdings(spark, rows):
    return spark.createDataFrame(rows, HSCHEMA)


def empty_log(spark):
    return spark.createDataFrame([], HSCHEMA + ", load_id bigint")


def winner(spark, rows):
    out = upsert.holdings_upsert(empty_log(spark), holdings(spark, rows)).collect()
    assert len(out) == 1
    return out[0].net_assets


def test_amendment_same_day_wins(spark):
    q = D("2014-12-31")
    assert winner(spark, [("a1", "N-Q", D("2014-11-13"), D("2014-09-30"), "S1", 100.0, q),
                          ("a2", "N-Q/A", D("2014-11-13"), D("2014-09-30"), "S1", 110.0, q)]) == 110.0


def test_later_original_beats_earlier_amendment(spark):
    q = D("2014-12-31")
    assert winner(spark, [("a2", "N-Q/A", D("2014-11-13"), D("2014-09-30"), "S1", 110.0, q),
                          ("a3", "N-Q", D("2014-11-14"), D("2014-09-30"), "S1", 120.0, q)]) == 120.0


def test_replacement_is_whole_row(spark):
    q = D("2014-12-31")
    assert winner(spark, [("a1", "N-Q", D("2014-11-13"), D("2014-09-30"), "S1", 100.0, q),
                          ("a2", "N-Q/A", D("2014-11-20"), D("2014-09-30"), "S1", None, q)]) is None


def test_current_rows_rank_after_stored_and_order_does_not_matter(spark):
    q = D("2014-12-31")
    row = ("a1", "N-Q", D("2014-11-13"), D("2014-09-30"), "S1", 100.0, q)
    stored = spark.createDataFrame([row[:5] + (90.0, q, 3)], HSCHEMA + ", load_id bigint")
    out = upsert.holdings_upsert(stored, holdings(spark, [row])).collect()
    assert [r.net_assets for r in out] == [100.0]
    shuffled = holdings(spark, [row]).repartition(3)
    again = upsert.holdings_upsert(stored, shuffled).collect()
    assert again == out


def test_batches_equal_one_load(spark):
    rows = [("a%d" % i, "N-Q", D("2014-01-10") + dt.timedelta(days=40 * i), D("2013-12-31"), "S1",
             float(i), D("2014-03-31") + dt.timedelta(days=92 * (i // 2))) for i in range(6)]
    once = upsert.holdings_upsert(empty_log(spark), holdings(spark, rows)).collect()
    first = upsert.holdings_upsert(empty_log(spark), holdings(spark, rows[:3]))
    log = spark.createDataFrame([tuple(r) + (1,) for r in first.collect()], HSCHEMA + ", load_id bigint")
    twice = upsert.holdings_upsert(log, holdings(spark, rows[3:])).collect()
    assert sorted(once) == sorted(twice)


PSCHEMA = ("source_quarter date, adsh string, class string, series string, cik bigint, name string, "
           "effdate date, filed date, form string, tag string, value double")


def pivot(spark, facts):
    df = spark.createDataFrame(facts, PSCHEMA)
    return pros.prospectus_pivot(df.select("adsh", "tag", "series", "class", "value", "source_quarter",
                                           "cik", "name", "effdate", "filed", "form"))


def fact(adsh="a1", cls="C1", series="S1", name="Co", value=0.01, tag=PROSPECTUS_TAGS[0],
         quarter="2014-03-31", eff="2014-02-01", filed="2014-01-15"):
    return (D(quarter), adsh, cls, series, 1, name, D(eff), D(filed), "485BPOS", tag, value)


def test_greater_accession_wins_within_archive(spark):
    rows = pros.prospectus_rows(pivot(spark, [fact("a2", filed="2014-01-01", value=0.02),
                                              fact("a1", filed="2014-01-20", value=0.01)]))
    empty = spark.createDataFrame([], "adsh string, filing_type string, filing_date date, effective_date date, "
                                  "class_id string, expense_ratio double, net_expense_ratio double, "
                                  "avg_ann_1yr_return double, avg_ann_5yr_return double, avg_ann_10yr_return double,"
                                  " avg_ann_return_since_inception double, source_quarter date, load_id bigint")
    out = upsert.prospectus_upsert(empty, rows).collect()
    assert [(r.adsh, r.expense_ratio) for r in out] == [("a2", 0.02)]
    later = pros.prospectus_rows(pivot(spark, [fact("a2", value=0.02),
                                               fact("a1", value=0.05, quarter="2014-06-30")]))
    assert [r.adsh for r in upsert.prospectus_upsert(empty, later).collect()] == ["a1"]


def test_repeated_facts_each_count_and_classes_average(spark):
    p = pivot(spark, [fact(value=0.01), fact(value=0.03), fact(cls="C2", value=0.05)]).collect()
    assert sorted(r.expenses_over_assets for r in p) == [0.02, 0.05]


def test_pivot_drops_null_keys_and_all_null_groups(spark):
    p = pivot(spark, [fact(name=None, value=0.01), fact(cls="C2", value=None)]).collect()
    assert p == []


def test_missing_tokens_never_make_nan(spark):
    raw = spark.createDataFrame(
        [("a1", PROSPECTUS_TAGS[0], "v", "S1", "C1", v, None, "2014-03-31.zip") for v in ("0.02", "NaN", "N/A")],
        "adsh string, tag string, version string, series string, class string, value string, footnote string, "
        "archive string",
    )
    scanned = num_scan(raw).collect()
    assert [r.value for r in scanned] == [0.02, None, None]


def test_entities_keep_latest(spark):
    rows = spark.createDataFrame(
        [("C1", "S1", 1, "Old", D("2014-03-31"), "a1"), ("C1", "S2", 1, "New", D("2014-06-30"), "a0")],
        "class_id string, series_id string, cik bigint, company string, source_quarter date, adsh string")
    assert [(r.series_id, r.company) for r in upsert.entities_upsert(rows).collect()] == [("S2", "New")]
