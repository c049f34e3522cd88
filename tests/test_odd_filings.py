"""Filing texts, numbers and archives in the odd forms that real ones take."""

import datetime as dt
import zipfile

import pytest
from pyspark.sql import functions as F

from navpanel.functions.filing_text import declared_series, header_date, nport_net_assets, nq_net_assets
from navpanel.functions.text import decimal_value, decode_entities, whole_number
from navpanel.operators.holdings import holdings_candidates, holdings_in_dollars, nport_reports, security_exposure
from navpanel.sources.archives import land_archives


def value(spark, text, read):
    return spark.createDataFrame([(text,)], "c string").select(read(F.col("c"))).first()[0]


@pytest.mark.parametrize("text, expected", [
    ("Women&#39;s &#x27;A&#X27; &amp;lt; &reg;", "Women's 'A' &lt; ®"), ("Net&#32;Assets&nbsp;&Eacute;&#8364;&#128512;", "Net Assets É€😀"),
    ("A&B; AT&T &unknown; &#0; &#55296; &#146;", "A&B; AT&T &unknown; &#0; &#55296; ’"), ("plain", "plain"), (None, None), ("1&comma;000&NotEqualTilde;", "1,000≂̸"),
])
def test_character_references(spark, text, expected):
    assert value(spark, text, decode_entities) == expected


def test_numbers_end_with_the_text(spark):
    assert value(spark, "123\n", whole_number) is None and value(spark, "123\n", decimal_value) is None
    assert value(spark, "0123", whole_number) == 123 and value(spark, "-1.5e2", decimal_value) == -150.0


def test_date_after_many_blanks(spark):
    text = "FILED AS OF DATE:" + " " * 3000 + "20140930"
    assert value(spark, text, lambda c: header_date(c, "FILED AS OF DATE:")) == dt.date(2014, 9, 30)


@pytest.mark.parametrize("text, expected", [
    ("<netAssets/><x><netAssets>5</netAssets>", None), ('<netAssets a="b" />7', None), ('<netAssets a="b/c">7</netAssets>', 7.0), ("<NETASSETS> 8 <", 8.0), ("none", None),
    ("<!-- <netAssets>5</netAssets> --><netAssets>7</netAssets>", 7.0), ('<netAssets note="a > b">7</netAssets>', 7.0), ('<netAssets note="a>b" />7', None),
])
def test_first_net_assets_element(spark, text, expected):
    assert value(spark, text, nport_net_assets) == expected


def test_series_id_reaches_into_the_next_tag(spark):
    found = value(spark, "<SERIES-ID>S1<series-id>S000000002\n<SERIES-NAME>Two", declared_series)
    assert [(s["series_id"], s["series_name"]) for s in found] == [("S1<series-", "Two"), ("S000000002", "Two")]


def test_commented_cells_and_references_in_fund_names(spark):
    body = ("Acme Women's Fund<p>Acme Women&#39;s Fund</p><table><tr><td>Net&#32;Assets</td>"
            "<!-- <td>9,999</td> --><td>1,000</td></tr></table>")
    series = F.array(F.struct(F.lit("S1").alias("series_id"), F.lit("Acme Women's Fund").alias("series_name")))
    assert value(spark, body, lambda c: nq_net_assets(c, series))[0]["net_assets"] == 1000.0


def test_damaged_archives_are_reported_and_others_read(spark, tmp_path):
    for name in ("2014-03-31.zip", "2014-06-30.zip"):
        with zipfile.ZipFile(tmp_path / name, "w", zipfile.ZIP_DEFLATED) as file:
            file.writestr("num.tsv", "adsh\ttag\n")
            file.writestr("sub.tsv", "adsh\tcik\n" + "\n".join(f"a{i}\t{i * 7919}" for i in range(500)))
    damaged = bytearray((tmp_path / "2014-06-30.zip").read_bytes())
    damaged[120:150] = b"\xff" * 30
    (tmp_path / "2014-06-30.zip").write_bytes(damaged)
    (tmp_path / "2014-09-30.zip").write_bytes(b"not a zip")
    landed = land_archives(spark, str(tmp_path))
    assert landed.submissions.groupBy("archive").count().collect() == [("2014-03-31.zip", 500)]
    assert {r["archive"]: r["reason"] for r in landed.outcomes.collect()} == {
        "2014-03-31.zip": None, "2014-06-30.zip": "corrupt", "2014-09-30.zip": "not_a_zip"}


@pytest.mark.parametrize("cells, expected", [
    ("<td><table><tr><td>note</td></tr></table>2,000</td>", 2000.0),
    ("<td>x<table><tr><td>1</td><td>2</td></tr><tr><th>3</th></tr></table></td><td>4,000</td>", 4000.0),
    ("<td><table><tr><td><table><tr><td>1</td></tr></table></td></tr></table>5,000<td>6</td>", 15000.0),
    ("<td><table><tr><td>note</table><td>7,000", 7000.0),
    ('<td title="5 > 4">1,000</td>', 1000.0), ("<td a=b title='<td>9,999</td>' c>1,000</td>", 1000.0), ("<td>1&comma;000</td><td>2,000</td>", 1000.0),
    ('<td title="5 > 4>1,000</td>', 41000.0),  # the quote never ends, so it is no quote
])
def test_cells_with_odd_markup(spark, cells, expected):
    body = f"Acme Fund<p>Acme Fund</p><table><tr><td>Net Assets</td>{cells}</tr></table>"
    series = F.array(F.struct(F.lit("S1").alias("series_id"), F.lit("Acme Fund").alias("series_name")))
    assert value(spark, body, lambda c: nq_net_assets(c, series))[0]["net_assets"] == expected


#: Made-up filing texts, as the two below.
HEADER = """<ACCEPTANCE-DATETIME>1
ACCESSION NUMBER: {adsh}
CONFORMED PERIOD OF REPORT: {period}
FILED AS OF DATE: 20210105
<SERIES-ID>{series}
<SERIES-NAME>Acme Fund
"""


def _lines(spark, rows):
    return spark.createDataFrame(rows, "txt_endpoint string, filing_type string, filing_date date, source_quarter date")


@pytest.mark.parametrize("label, cell, unit, dollars", [
    ("Net Assets", "$1,234.56", 1, 1234.56), ("Net Assets (In Thousands)", "93,161", 1000, 93_161_000.0), ("Net assets", "(12) 1,234,567.8.9", 1, 1_234_567.8),
    ("Net assets", "1,5 2,345", 1, 2345.0), ("Net assets", "none", None, None),
])
def test_amounts_in_dollars(spark, label, cell, unit, dollars):
    text = HEADER.format(adsh="1", period="20201231", series="S000000001") + f"<p>Fund<p>Fund<table><tr><td>{label}</td><td>{cell}</td></tr></table>"
    day = dt.date(2021, 3, 31)
    candidates = holdings_candidates(_lines(spark, [("a", "N-Q", day, day)]), spark.createDataFrame([("a", text)], "txt_endpoint string, content string"),
                                     spark.createDataFrame([("S000000001",)], "series_id string"))
    assert [(r["unit"], r["net_assets_dollars"]) for r in holdings_in_dollars(candidates).collect()] == [(unit, dollars)]


def test_exposure_counts_the_last_report_of_a_quarter(spark):
    def text(adsh, period, series, *positions):
        return HEADER.format(adsh=adsh, period=period, series=series) + "<netAssets>1</netAssets>" + "".join(positions)

    bond = "<invstOrSec><name>Acme&amp;Co\n bond</name><valUSD>{}</valUSD></invstOrSec>"
    filings = [
        ("old", text("1", "20201231", "S000000001", bond.format(5), "<invstOrSec><name>Gone</name></invstOrSec>")),
        ("new", text("2", "20201231", "S000000001", bond.format(7), bond.format("x"), "<INVSTORSEC a='>'><NAME> ACME&#38;CO  BOND</NAME><valUSD>1.5</valUSD></INVSTORSEC>",
                     "<invstOrSec><name/><valUSD>9</valUSD></invstOrSec>", "<invstOrSec><name>Note</name><valUSD/></invstOrSec>")),
        ("early", text("3", "20201130", "S000000001", "<invstOrSec><name>Early</name></invstOrSec>")),
        ("other", text("4", "20201031", "S000000002", bond.format(2))), ("unwatched", text("5", "20201031", "S000000003", bond.format(2))),
    ]
    day = dt.date(2021, 3, 31)
    lines = [(name, "NPORT-P/A" if name == "new" else "NPORT-P", day, day) for name, _ in filings]
    reports = nport_reports(_lines(spark, lines), spark.createDataFrame(filings, "txt_endpoint string, content string"),
                            spark.createDataFrame([("S000000001",), ("S000000002",)], "series_id string"))
    found = security_exposure(reports)
    assert {tuple(r)[1:] for r in found.collect()} == {("ACME&CO BOND", 2, 4, 10.5), ("NOTE", 1, 1, None)}
