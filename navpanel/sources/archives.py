"""Prospectus archive members: the sub (submissions) and num (numeric facts) tables.

Landed archives are zips named by quarter end, each holding ``sub.tsv`` and
``num.tsv``.  :func:`land_archives` turns many zips into rows with columns bound by
header name and tells what became of each zip; :func:`sub_scan` and :func:`num_scan`
type rows whose columns are still text, whether they came from zips or a Parquet copy.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navpanel.functions.dates import archive_date, flexible_date
from navpanel.functions.text import decimal_value, null_if_missing, whole_number
from navpanel.session import fresh_folder

SUB_MEMBER_COLUMNS = ("adsh", "cik", "name", "form", "filed", "effdate", "prevrpt", "instance")
NUM_MEMBER_COLUMNS = ("adsh", "tag", "version", "series", "class", "value", "footnote")
MEMBERS = {"sub": SUB_MEMBER_COLUMNS, "num": NUM_MEMBER_COLUMNS}
# Rows of both members in one layout, then one row per archive with its outcome.
_TEXTS = tuple(dict.fromkeys(("archive", "member", *SUB_MEMBER_COLUMNS, *NUM_MEMBER_COLUMNS, "reason")))
_COUNTS = ("sub_rows", "num_rows")
_LAYOUT = ", ".join([f"`{c}` string" for c in _TEXTS] + [f"{c} long" for c in _COUNTS])
_BATCH_ROWS = 50_000


@dataclass
class LandedArchives:
    submissions: DataFrame  # rows of sub.tsv, all columns as text, with their archive
    num_facts: DataFrame    # rows of num.tsv likewise
    outcomes: DataFrame     # archive, reason (null once read), sub_rows, num_rows


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``archive`` (file name) and ``source_quarter`` of every zip below ``path``; none is opened."""
    files = _zips(spark, path).select("path", F.regexp_extract("path", "[^/]*$", 0).alias("archive"))
    return files.withColumn("source_quarter", archive_date(F.col("archive")))


def _zips(spark: SparkSession, path: str | list[str]) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
    return files.option("recursiveFileLookup", "true").load(path)


def _table(texts: dict[str, list], counts: dict[str, list] | None = None) -> pa.RecordBatch:
    n = len(next(iter(texts.values())))
    columns = [pa.array(texts.get(c, [None] * n), pa.string()) for c in _TEXTS]
    columns += [pa.array((counts or {}).get(c, [None] * n), pa.int64()) for c in _COUNTS]
    return pa.RecordBatch.from_arrays(columns, [*_TEXTS, *_COUNTS])


def _member_rows(archive: str, member: str, lines: Iterator[str]) -> Iterator[pa.RecordBatch]:
    """A member's rows in bounded batches; columns that its header lacks are null."""
    columns = MEMBERS[member]
    header = next(lines, "").rstrip("\r\n").split("\t")
    where = [header.index(c) if c in header else len(header) for c in columns]
    rows: list[list[str | None]] = [[] for _ in columns]

    def batch() -> pa.RecordBatch:
        n = len(rows[0])
        return _table({"archive": [archive] * n, "member": [member] * n} | dict(zip(columns, rows)))

    for line in lines:
        if not (line := line.rstrip("\r\n")):
            continue
        fields = line.split("\t")
        for values, at in zip(rows, where):
            values.append(fields[at] if at < len(fields) else None)
        if len(rows[0]) == _BATCH_ROWS:
            yield batch()
            rows = [[] for _ in columns]
    if rows[0]:
        yield batch()


def _archive_rows(archive: str, blob: bytes) -> Iterator[pa.RecordBatch]:
    """Rows of both members of one zip, then its outcome.

    Checksums are tested while the members are read, so a zip is unpacked only once;
    rows that were passed on before damage showed are dropped by the outcome.
    """
    reason, counts = None, dict.fromkeys(_COUNTS, 0)
    try:
        with zipfile.ZipFile(io.BytesIO(blob)) as zipped:
            names = {name.rsplit("/", 1)[-1]: name for name in zipped.namelist()}
            if any(f"{member}.tsv" not in names for member in MEMBERS):
                reason = "missing_member"
            else:
                for member in MEMBERS:
                    with zipped.open(names[f"{member}.tsv"]) as file:
                        for batch in _member_rows(archive, member, io.TextIOWrapper(file, "utf-8", "replace", newline="\n")):
                            counts[f"{member}_rows"] += len(batch)
                            yield batch
    except (zipfile.BadZipFile, zlib.error, OSError, EOFError, RuntimeError, NotImplementedError):
        reason = "corrupt" if zipfile.is_zipfile(io.BytesIO(blob)) else "not_a_zip"
    yield _table({"archive": [archive], "member": ["outcome"], "reason": [reason]}, {c: [None if reason else n] for c, n in counts.items()})


def land_archives(spark: SparkSession, path: str, since: dt.date | None = None) -> LandedArchives:
    """Read both members of every zip below ``path`` in one pass; damaged zips give no rows.

    With ``since``, only zips named by that date or a later one are opened.  An outcome's
    reason is 'not_a_zip', 'missing_member' or 'corrupt' (a wrong checksum or damaged data).
    Columns are bound by the member's header, so their order may differ between archives;
    fields may be of any length.  A zip does not split, so one task reads it and passes its
    rows on in bounded batches, which are written once to the shared folder.
    """
    if since is not None:
        chosen = archive_files(spark, path).where(F.col("source_quarter") >= F.lit(since)).select("path")
        path = [row[0] for row in chosen.collect()]  # four archives a year

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, blob in zip(batch["path"], batch["content"]):
                yield from _archive_rows(file.as_py().rsplit("/", 1)[-1], blob.as_py())

    stage = fresh_folder(spark, "archives")
    rows = _zips(spark, path).select("path", "content").mapInArrow(read, _LAYOUT) if path else spark.createDataFrame([], _LAYOUT)
    rows.write.partitionBy("member").parquet(stage)
    rows = spark.read.schema(_LAYOUT).parquet(stage)
    outcomes = rows.where("member = 'outcome'").select("archive", "reason", *_COUNTS)
    damaged = outcomes.where("reason is not null").select("archive")
    sub, num = (
        rows.where(F.col("member") == member).select(*columns, "archive").join(damaged, "archive", "left_anti").select("archive", *columns)
        for member, columns in MEMBERS.items())
    return LandedArchives(sub, num, outcomes)


def read_archives(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The (submissions, num_facts) members of all undamaged archives below ``path``."""
    landed = land_archives(spark, path)
    return landed.submissions, landed.num_facts


def _text(name: str):
    return null_if_missing(F.col(name))


def sub_scan(submissions: DataFrame) -> DataFrame:
    """Typed submission rows: missing tokens as null, CIK as a number, two dates."""
    return submissions.select(
        _text("adsh").alias("adsh"),
        whole_number(_text("cik")).alias("cik"),
        _text("name").alias("name"),
        _text("form").alias("form"),
        flexible_date(_text("filed")).alias("filed"),
        flexible_date(_text("effdate")).alias("effdate"),
        archive_date(F.col("archive")).alias("source_quarter"),
    )


def num_scan(num_facts: DataFrame) -> DataFrame:
    """Typed numeric facts: missing tokens as null and values never NaN."""
    return num_facts.select(
        _text("adsh").alias("adsh"),
        _text("tag").alias("tag"),
        _text("series").alias("series"),
        _text("class").alias("class"),
        decimal_value(F.col("value")).alias("value"),
        archive_date(F.col("archive")).alias("source_quarter"),
    )
