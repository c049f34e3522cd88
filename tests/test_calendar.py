"""Dates, quarter ends, file-name quarters, labels and the quarter calendar."""

import datetime as dt

from pyspark.sql import functions as F

from navpanel.functions.dates import archive_date, flexible_date, index_file_quarter, quarter_end, quarter_label
from navpanel.operators.calendar import quarters_dimension

D = dt.date.fromisoformat


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


def test_quarter_end(spark):
    for d, q in [("2020-01-14", "2020-03-31"), ("2021-06-30", "2021-06-30"), ("2011-10-01", "2011-12-31"),
                 ("2016-07-15", "2016-09-30")]:
        assert one(spark, quarter_end, D(d), "v date") == D(q)


def test_file_name_quarters(spark):
    assert one(spark, index_file_quarter, "2021-QTR2.tsv") == D("2021-06-30")
    assert one(spark, index_file_quarter, "idx/2012-QTR4.tsv") == D("2012-12-31")
    assert one(spark, index_file_quarter, "2021-QTR5.tsv") is None
    assert one(spark, index_file_quarter, "2021-qtr2.tsv") is None
    assert one(spark, archive_date, "2021-06-30.zip") == D("2021-06-30")
    assert one(spark, archive_date, "2021-02-30.zip") is None


def test_flexible_dates(spark):
    assert one(spark, flexible_date, "20140102") == D("2014-01-02")
    assert one(spark, flexible_date, "2014-01-02") == D("2014-01-02")
    assert one(spark, flexible_date, "2014-1-2") is None
    assert one(spark, flexible_date, "20140231") is None


def test_labels_and_span(spark):
    p = spark.createDataFrame([(D("2020-01-01"),), (D("2021-09-30"),)], "effective_date date")
    qs = quarters_dimension(p).select("quarter", quarter_label(F.col("quarter")).alias("label")).collect()
    assert [r.label for r in qs] == ["2020q1", "2020q2", "2020q3", "2020q4", "2021q1", "2021q2", "2021q3"]
    assert [r.label for r in qs] == sorted(r.label for r in qs)


def test_calendar_steps_over_quarter_starts(spark):
    p = spark.createDataFrame([(D("2020-06-30"),), (D("2021-12-31"),)], "effective_date date")
    qs = [r.quarter for r in quarters_dimension(p).collect()]
    assert qs[-1] == D("2021-12-31") and all(q.month in (3, 6, 9, 12) for q in qs) and len(qs) == 7


def test_empty_table_gives_no_quarters(spark):
    p = spark.createDataFrame([], "effective_date date")
    assert quarters_dimension(p).collect() == []
