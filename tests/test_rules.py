"""Single rules: literal fund-name match, CIK zeros, the inclusive mark, the quarter's form."""

import datetime as dt

from navpanel.operators import panel
from navpanel.operators.filings import parse_documents
from navpanel.operators.selection import cik_filter, index_incremental
from tests.filings_fixture import HEADER, row

D = dt.date.fromisoformat


def _nq(spark, header, body):
    return {
        r.series_id: r.nq_net_assets
        for r in parse_documents(spark.createDataFrame(
            [("f.txt", header + body, True, False)],
            "txt_endpoint string, content string, listed_nq boolean, listed_nport boolean",
        ), None, all_series=True).collect()
    }


def test_fund_name_is_a_literal_case_sensitive_key(spark):
    # Made-up fund names holding regular-expression characters.
    header = HEADER.replace("Acme Growth Fund", "Acme Growth (Plus) Fund+")
    body = ("<p>Acme Growth (Plus) Fund+</p>" + row("Net Assets", "1,000")
            + "<p>acme s&amp;p fund</p>" + row("Net Assets", "2,000"))
    assert _nq(spark, header, body) == {"S000000001": 1000.0, "S000000002": None}


def test_leading_zeros_are_ignored_on_both_sides(spark):
    index = spark.createDataFrame(
        [("0000012345", "a"), ("12345", "b"), ("678", "c"), ("999", "d")], "cik string, txt_endpoint string")
    watch = spark.createDataFrame([("12345",), ("0000000678",), ("0000000678",)], "cik string")
    kept = sorted(r.txt_endpoint for r in cik_filter(index, watch).collect())
    assert kept == ["a", "b", "c"]


def test_mark_is_inclusive(spark):
    files = spark.createDataFrame(
        [("2014-QTR2.tsv",), ("2014-QTR3.tsv",), ("2014-QTR4.tsv",)], "source_file string")
    chosen = sorted(r.source_file for r in index_incremental(files, D("2014-09-30")).collect())
    assert chosen == ["2014-QTR3.tsv", "2014-QTR4.tsv"]


def test_quarter_form_comes_from_its_latest_report(spark):
    rows = [
        ("NPORT-P/A", D("2020-03-31"), "S1", 30.0),
        ("NPORT-P", D("2020-01-31"), "S1", 10.0),
        ("NPORT-P", D("2020-02-29"), "S1", 20.0),
    ]
    holdings = spark.createDataFrame(rows, "filing_type string, period_end_date date, series_id string, "
                                           "net_assets double")
    out = panel.quarterly_net_assets(panel.holdings_by_date(holdings)).collect()
    assert [(r.quarter_end_date, r.holdings_filing_type, r.average_net_assets) for r in out] == [
        (D("2020-03-31"), "NPORT-P/A", 20.0)]


def test_upper_case_table_tags_close_cells(spark):
    body = ("<P>Acme Growth Fund</P><TABLE><TR><TD>Net Assets</TD><TD>$</TD><TD>2,000</TD></TR>"
            "<TR><TD>Total</TD><THEAD>9,999</THEAD></TR></TABLE>")
    assert _nq(spark, HEADER, body) == {"S000000001": 2000.0, "S000000002": None}
