"""Landed-file readers: positional index files and zipped archive members."""

import datetime as dt
import io
import zipfile

from navpanel.sources.archives import land_archives, num_scan, read_archives, sub_scan
from navpanel.sources.index import index_scan, read_index_files


def test_index_files_bind_by_position(spark, tmp_path):
    folder = tmp_path / "index"
    folder.mkdir()
    # Made-up index lines; the second file repeats a line.
    (folder / "2021-QTR2.tsv").write_text(
        "0000123|Acme Funds Trust|N-Q|2021-05-03|edgar/data/123/a.txt|edgar/data/123/a.html\n"
        "123|ACME FUNDS TRUST |NPORT-P|2021-06-31|edgar/data/123/b.txt|\n")
    (folder / "2021-QTR3.tsv").write_text("9|Other|4|2021-07-01|edgar/data/9/c.txt|x\n" * 2)
    (folder / "notes.txt").write_text("not an index file\n")
    rows = index_scan(read_index_files(spark, str(folder))).orderBy("txt_endpoint").collect()
    assert [(r.cik, r.filing_type, str(r.filing_date), r.source_quarter.isoformat()) for r in rows] == [
        ("0000123", "N-Q", "2021-05-03", "2021-06-30"),
        ("123", "NPORT-P", "None", "2021-06-30"),
        ("9", "4", "2021-07-01", "2021-09-30"),
        ("9", "4", "2021-07-01", "2021-09-30"),
    ]


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_archives_bind_by_header_and_skip_broken(spark, tmp_path):
    folder = tmp_path / "zips"
    folder.mkdir()
    # Made-up archive members; the second archive lists its columns in another order.
    (folder / "2021-03-31.zip").write_bytes(_zip({
        "sub.tsv": "adsh\tcik\tname\tform\tfiled\teffdate\tprevrpt\tinstance\n"
                   "0001-21-1\t00042\tAcme \"Funds\"\t485BPOS\t20210105\t2021-01-20\t0\tx.xml\n",
        "num.tsv": "adsh\ttag\tversion\tseries\tclass\tvalue\tfootnote\n"
                   "0001-21-1\tExpensesOverAssets\tv\tS1\tC1\t0.0100\t\n"
                   "0001-21-1\tExpensesOverAssets\tv\tS1\tC2\tNaN\t\n",
    }))
    (folder / "2021-06-30.zip").write_bytes(_zip({
        "num.tsv": "value\tclass\tseries\tadsh\ttag\n0.02\tC1\tS1\t0002-21-1\tNetExpensesOverAssets\n",
        "sub.tsv": "form\tadsh\tcik\tname\tfiled\teffdate\n497\t0002-21-1\t42\tAcme\t2021-04-01\t\n",
    }))
    (folder / "2021-09-30.zip").write_bytes(b"broken: not a zip")
    sub, num = read_archives(spark, str(folder))
    subs = sorted(tuple(r) for r in sub_scan(sub).collect())
    assert [(r[0], r[1], r[2], r[5]) for r in subs] == [
        ("0001-21-1", 42, 'Acme "Funds"', __import__("datetime").date(2021, 1, 20)),
        ("0002-21-1", 42, "Acme", None),
    ]
    nums = sorted((r.adsh, r["class"], r.value, r.source_quarter.isoformat()) for r in num_scan(num).collect())
    assert nums == [("0001-21-1", "C1", 0.01, "2021-03-31"), ("0001-21-1", "C2", None, "2021-03-31"),
                    ("0002-21-1", "C1", 0.02, "2021-06-30")]


def test_landed_archives_each_have_an_outcome(spark, tmp_path):
    # Made-up archives: an old one, a sound one with a very long footnote, and three damaged ones.
    members = {"sub.tsv": "adsh\tcik\r\n1\t2\r\n", "num.tsv": "adsh\ttag\tfootnote\n1\tt\t" + "x" * 140_000 + "\n\n2\tt\n"}
    torn = bytearray(_zip(members))
    torn[torn.index(b"xxxx")] ^= 1
    files = {"2020-12-31": b"never opened", "2021-03-31": _zip(members), "2021-06-30": _zip({"sub.tsv": "adsh\n"}), "2021-09-30": b"no zip",
             "2021-12-31": bytes(torn), "other": _zip(members)}
    for name, data in files.items():
        (tmp_path / f"{name}.zip").write_bytes(data)
    landed = land_archives(spark, str(tmp_path), dt.date(2021, 1, 1))
    assert {tuple(r) for r in landed.outcomes.collect()} == {
        ("2021-03-31.zip", None, 1, 2), ("2021-06-30.zip", "missing_member", None, None), ("2021-09-30.zip", "not_a_zip", None, None),
        ("2021-12-31.zip", "corrupt", None, None)}
    assert [tuple(r) for r in landed.submissions.select("archive", "adsh", "cik", "name").collect()] == [("2021-03-31.zip", "1", "2", None)]
    assert sorted((r["adsh"], len(r["footnote"] or "")) for r in landed.num_facts.collect()) == [("1", 140_000), ("2", 0)]
    assert land_archives(spark, str(tmp_path), dt.date(2030, 1, 1)).num_facts.count() == 0
