"""Filing texts landed as files: read unchanged, split by quarter, and only the needed quarters read again."""

import datetime as dt
import os

from navpanel.plans import jobs
from navpanel.plans.warehouse import Warehouse
from navpanel.sources import filing_texts
from navpanel.sources.filing_texts import texts_listed
from navpanel.sources.tables import FundInputs

HEADER = "<ACCEPTANCE-DATETIME>\r\n\tFILED AS OF DATE:\t{}\r\n"


def _land(folder, texts):
    for name, text in texts.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def test_files_load_unchanged_and_once(spark, tmp_path):
    landing = tmp_path / "landed texts"
    # Made-up texts with outer blanks, both kinds of line ends, letters beyond ASCII and a name that needs escapes.
    texts = {"edgar/1/a.txt": " \n" + HEADER.format("20210105") + "é\t \n", "edgar/1/b%2B c%25.txt": HEADER.format("20201231"), "edgar/2/a+b.txt": "", "c": "no date"}
    _land(landing, texts)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    expected = {
        ("edgar/1/a.txt", texts["edgar/1/a.txt"], dt.date(2021, 3, 31)), ("edgar/1/b+ c%.txt", HEADER.format("20201231"), dt.date(2020, 12, 31)),
        ("edgar/2/a+b.txt", "", None), ("c", "no date", None)}
    assert {tuple(r) for r in jobs.filing_text_load(wh, str(landing)).collect()} == expected
    _land(landing, {"d": "new"})
    again = jobs.filing_text_load(wh, str(landing))
    assert {tuple(r) for r in again.collect()} == expected | {("d", "new", None)} and again.count() == 5
    later = dt.datetime.now() + dt.timedelta(days=2)
    assert jobs.filing_text_load(wh, str(landing), landed_after=later).count() == 5


def test_names_of_files_stay_in_tasks(spark, tmp_path):
    """What tasks send to the driver does not grow with the number of files."""
    _land(tmp_path / "in", {f"edgar/{i % 40}/{i}": "" if i % 2 else "text" for i in range(400)} | {"_hidden/a": "x", "edgar/.b": "x"})
    scans = filing_texts.read_text_files(spark, str(tmp_path / "in"))
    assert {tuple(r) for r in scans.collect()} == {(f"edgar/{i % 40}/{i}", "" if i % 2 else "text") for i in range(400)}
    assert not [f for f in scans.inputFiles() if "/in/" in f]  # no plan on the driver lists them


def test_stores_that_only_spark_opens(spark, tmp_path):
    _land(tmp_path / "in", {"a/b c": "text", "a/empty": "", "known": "old"})
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.texts.link./landed", f"file://{tmp_path}/in")
    known = spark.createDataFrame([("known",)], "txt_endpoint string")
    for path in (str(tmp_path / "in"), "viewfs://texts/landed"):
        found = filing_texts.read_text_files(spark, path, known=known).collect()
        assert sorted(tuple(r) for r in found) == [("a/b c", "text"), ("a/empty", "")]


def test_only_quarters_with_listed_texts_are_read(spark, tmp_path):
    _land(tmp_path / "in", {f"{year}": HEADER.format(f"{year}0105") for year in range(2010, 2022)})
    texts = jobs.filing_text_load(Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "in"))
    lines = spark.createDataFrame([("2012",), ("2020",), ("unknown",)], "txt_endpoint string")
    chosen = texts_listed(lines, texts)
    assert {r["txt_endpoint"] for r in chosen.collect()} == {"2012", "2020"}
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "filed_quarter" in plan.split("PartitionFilters", 1)[1].split("PushedFilters")[0]
    assert texts_listed(lines.limit(0), texts).count() == 0


def test_holdings_load_from_the_texts_table(spark, data_root, tmp_path):
    inputs = FundInputs.from_folder(spark, os.path.join(data_root, "sf0.001"))
    _land(tmp_path / "in", {r["txt_endpoint"]: r["content"] for r in inputs.filings.collect()})
    texts = jobs.filing_text_load(Warehouse(spark, str(tmp_path / "texts")), str(tmp_path / "in"))
    loads = [jobs.holdings_load(i, jobs.warehouse_for(i, str(tmp_path / name))) for name, i in (("a", inputs), ("b", inputs.replace(filings=texts)))]
    assert sorted(loads[0].collect(), key=repr) == sorted(loads[1].collect(), key=repr)
