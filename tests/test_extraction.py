"""Filing text extraction: header fields, series names, NPORT-P and N-Q net assets, rejects."""

import datetime as dt

import pytest

from navpanel.operators.filings import filing_header, parse_documents, series_names
from navpanel.operators.holdings import extract_holdings
from tests.filings_fixture import HEADER, NQ_CASES


def variants(text):
    """The same text with LF, with CRLF, and with tabs after the colons."""
    return {
        "lf": text,
        "crlf": text.replace("\n", "\r\n"),
        "tabs": text.replace(":  ", ":\t"),
    }


def docs(spark, content, nq=True, nport=False):
    return spark.createDataFrame(
        [("f.txt", content, nq, nport)],
        "txt_endpoint string, content string, listed_nq boolean, listed_nport boolean",
    )


@pytest.mark.parametrize("kind", ["lf", "crlf", "tabs"])
def test_header_fields(spark, kind):
    text = variants(HEADER)[kind]
    row = filing_header(docs(spark, text)).first()
    assert row.adsh == "0000001000-14-000001"
    assert row.filing_date == dt.date(2014, 11, 13)
    assert row.period_end_date == dt.date(2014, 9, 30)


def test_header_without_acceptance_tag_is_null(spark):
    row = filing_header(docs(spark, HEADER.replace("<ACCEPTANCE-DATETIME>", "<OTHER>"))).first()
    assert (row.adsh, row.filing_date, row.period_end_date) == (None, None, None)


def test_invalid_date_is_null(spark):
    row = filing_header(docs(spark, HEADER.replace("20140930", "20140931"))).first()
    assert row.period_end_date is None and row.filing_date == dt.date(2014, 11, 13)


@pytest.mark.parametrize("kind", ["lf", "crlf"])
def test_series_names(spark, kind):
    rows = {r.series_id: r.series_name for r in series_names(docs(spark, variants(HEADER)[kind])).collect()}
    assert rows == {"S000000001": "Acme Growth Fund", "S000000002": "Acme S&P Fund"}


def test_series_without_name_takes_next_name_tag(spark):
    text = HEADER.replace("<SERIES-NAME>Acme Growth Fund\n", "")
    rows = {r.series_id: r.series_name for r in series_names(docs(spark, text)).collect()}
    assert rows["S000000001"] == "Acme S&P Fund"


def test_repeated_series_id_keeps_first(spark):
    text = HEADER + "<SERIES-ID>S000000001\n<SERIES-NAME>Other Name\n"
    rows = series_names(docs(spark, text)).collect()
    assert sorted((r.series_id, r.series_name) for r in rows) == [
        ("S000000001", "Acme Growth Fund"), ("S000000002", "Acme S&P Fund")]


@pytest.mark.parametrize("name,body,first,second", NQ_CASES, ids=[c[0] for c in NQ_CASES])
@pytest.mark.parametrize("kind", ["lf", "crlf"])
def test_nq_net_assets(spark, name, body, first, second, kind):
    text = variants(HEADER)[kind] + "<DOCUMENT>\n<TEXT>\n<html><body>" + body + "</body></html>\n"
    got = {r.series_id: r.nq_net_assets for r in parse_documents(docs(spark, text), None, all_series=True).collect()}
    assert got == {"S000000001": first, "S000000002": second}


def test_nq_raw_cell_kept(spark):
    text = HEADER + "<p>Acme Growth Fund</p><table><tr><td>Net Assets</td><td>$1,234.56</td></tr></table>"
    row = [r for r in parse_documents(docs(spark, text), None, all_series=True).collect() if r.series_id == "S000000001"][0]
    assert row.raw_cell == "$1,234.56" and row.nq_net_assets == 123456.0


NPORT_BODY = "<fundInfo><totAssets>20.00</totAssets><netAssets>12.50</netAssets></fundInfo>"


@pytest.mark.parametrize(
    "body,expected",
    [
        (NPORT_BODY, 12.5),
        (NPORT_BODY.replace("netAssets", "NETASSETS"), 12.5),
        ('<netAssets unit="USD"> 7.25 </netAssets>', 7.25),
        ("<fundInfo><totAssets>20.00</totAssets></fundInfo>", None),
        ("<netAssets>n/a</netAssets>", None),
    ],
)
def test_nport_net_assets(spark, body, expected):
    row = parse_documents(docs(spark, HEADER + body, nq=False, nport=True), None, all_series=True).first()
    assert row.nport_net_assets == expected


def _extract(spark, texts, forms):
    filings = spark.createDataFrame(list(texts.items()), "txt_endpoint string, content string")
    lines = spark.createDataFrame(
        [(path, form, dt.date(2014, 12, 31)) for path, form in forms],
        "txt_endpoint string, filing_type string, source_quarter date",
    )
    watch = spark.createDataFrame([("S000000001",), ("S000000002",)], "series_id string")
    return extract_holdings(lines, filings, watch)


def test_rejects_with_reasons(spark):
    nport_header = HEADER.replace("<SERIES-ID>S000000002\n", "<SERIES-ID>S000000009\n")
    texts = {
        "ok.txt": HEADER + "<p>Acme Growth Fund</p><table><tr><td>Net Assets</td><td>1,000</td></tr></table>",
        "noadsh.txt": HEADER.replace("ACCESSION NUMBER:", "ACCESSION NO:"),
        "nodate.txt": HEADER.replace("FILED AS OF DATE:", "FILED:"),
        "noperiod.txt": HEADER.replace("PERIOD OF REPORT:", "PERIOD:"),
        "noname.txt": HEADER.replace("<SERIES-NAME>Acme S&P Fund", "<SERIES-NAME>"),
        "nport.txt": nport_header + NPORT_BODY,
        "nport_missing.txt": nport_header + "<fundInfo></fundInfo>",
    }
    forms = [("ok.txt", "N-Q"), ("noadsh.txt", "N-Q"), ("nodate.txt", "N-Q"), ("noperiod.txt", "N-Q"),
             ("noname.txt", "N-Q/A"), ("nport.txt", "NPORT-P"), ("nport_missing.txt", "NPORT-P")]
    ex = _extract(spark, texts, forms)
    rejects = {(r.txt_endpoint, r.reason) for r in ex.rejects.collect()}
    assert rejects == {
        ("noadsh.txt", "no_accession"), ("nodate.txt", "no_filing_date"), ("noperiod.txt", "no_period"),
        ("noname.txt", "no_series_name"), ("nport_missing.txt", "no_net_assets"),
    }
    rows = {(r.txt_endpoint, r.series_id): r.net_assets for r in ex.rows.collect()}
    assert rows == {("ok.txt", "S000000001"): 1000.0, ("ok.txt", "S000000002"): None,
                    ("nport.txt", "S000000001"): 12.5}
    rejected = {t for t, _ in rejects}
    assert not rejected & {t for t, _ in rows}
