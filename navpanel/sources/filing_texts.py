"""Filing texts landed as single files, and the texts table that the holdings loads read.

A text lies at its path on the filing site below a landing folder; characters that a
file system does not take are written as ``%XX``.  Texts never change once filed, so the
table keeps the first text of each path.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navpanel.functions.dates import quarter_end
from navpanel.functions.filing_text import header_date, header_text
from navpanel.session import broadcast_if_small, fresh_folder

LISTED = "name string, folder boolean, size long, changed timestamp"
#: Names of files and folders that are not data, or not yet.
HIDDEN = re.compile(r"^\.|^_(?!metadata|common_metadata)[^=]*$|\._COPYING_$")
#: Bytes of text that a task reads, with so many added for each file, and hands on at a time.
TASK, OPENING, BATCH = 64 << 20, 32 << 10, 4 << 20


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a full path, and the path in it."""
    scheme, host, rest = re.fullmatch(r"([^:/]+):(?://([^/]*))?(/.*)", path).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    store, top = fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{host or ''}/")
    return store, top.rstrip("/") + rest


def _listed(spark: SparkSession, path: str) -> DataFrame:
    """``name`` below ``path``, ``size`` and time of change of every file.

    Tasks list the folders, one level after the other, so the names never meet on the
    driver.  Hidden files and folders are passed over, as in Spark's own scans.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _opened(path)
        for batch in batches:
            for folder in batch["name"].to_pylist():
                found = [f for f in store.get_file_info(fs.FileSelector(f"{root}/{folder}")) if not HIDDEN.search(f.base_name)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}{f.base_name}" for f in found], pa.string()), pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_()),
                     pa.array([f.size or 0 for f in found], pa.int64()), pa.array([f.mtime for f in found], pa.timestamp("us", "UTC"))],
                    ["name", "folder", "size", "changed"])

    folders, files = spark.createDataFrame([("",)], "name string"), []
    while True:
        level = fresh_folder(spark, "listed-files")
        folders.repartition("name").mapInArrow(entries, LISTED).write.parquet(level)
        found = spark.read.schema(LISTED).parquet(level)
        files.append(found.where("not folder").drop("folder"))
        folders = found.where("folder").select(F.concat("name", F.lit("/")).alias("name"))
        if folders.isEmpty():
            return reduce(DataFrame.unionByName, files)


def _endpoint(name: Column) -> Column:
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("txt_endpoint")


def read_text_files(spark: SparkSession, path: str, landed_after: dt.datetime | None = None, known: DataFrame | None = None) -> DataFrame:
    """``txt_endpoint`` and ``content`` of every file below ``path``, unchanged byte for byte.

    With ``landed_after``, older files are left out before any is opened, and so are texts
    whose ``txt_endpoint`` is in ``known``.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    path = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString().rstrip("/")
    try:
        _opened(path)
    except (OSError, ValueError, NotImplementedError):  # a store that only Spark can open
        return _read_by_spark(spark, path, landed_after, known)
    files = _listed(spark, path).withColumn("txt_endpoint", _endpoint(F.col("name")))
    if landed_after is not None:
        files = files.where(F.col("changed") > F.lit(landed_after.strftime("%Y-%m-%dT%H:%M:%S")).cast("timestamp"))
    if known is not None:
        files = files.join(known.select("txt_endpoint"), "txt_endpoint", "left_anti")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _opened(path)
        for batch in batches:
            names, texts, size = [], [], 0
            for endpoint, name in zip(batch["txt_endpoint"].to_pylist(), batch["name"].to_pylist()):
                with store.open_input_stream(f"{root}/{name}", compression=None) as file:
                    texts.append(file.read())
                names.append(endpoint)
                size += len(texts[-1])
                if size > BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(texts, pa.binary())], ["txt_endpoint", "content"])
                    names, texts, size = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(texts, pa.binary())], ["txt_endpoint", "content"])

    total = files.agg(F.sum(F.col("size") + OPENING)).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, total // TASK)
    texts = files.select("txt_endpoint", "name").repartition(tasks, "name").mapInArrow(read, "txt_endpoint string, content binary")
    return texts.withColumn("content", F.col("content").cast("string"))


def _read_by_spark(spark: SparkSession, path: str, landed_after: dt.datetime | None, known: DataFrame | None) -> DataFrame:
    """The same through Spark's own file source, which lists all files on the driver."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if landed_after is not None:
        files = files.option("modifiedAfter", landed_after.strftime("%Y-%m-%dT%H:%M:%S"))
    files = files.load(path)
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path) + "/"  # without scheme and host

    def endpoint(file: Column) -> Column:
        return _endpoint(F.substr(file, F.locate(root, file) + len(root)))

    texts = files.select(endpoint(F.col("path")), F.col("content").cast("string").alias("content"))
    # Spark's scans pass over empty files, but its listing names them.
    listed = spark.createDataFrame([(unquote(name),) for name in files.inputFiles()], "path string").select(endpoint(F.col("path")))
    empty = listed.join(files.select(endpoint(F.col("path"))), "txt_endpoint", "left_anti")
    texts = texts.unionByName(empty.withColumn("content", F.lit("")))
    if known is None:
        return texts
    again = texts.select("txt_endpoint").join(known.select("txt_endpoint"), "txt_endpoint", "left_semi")
    return texts.join(broadcast_if_small(again), "txt_endpoint", "left_anti")


def with_filed_quarter(texts: DataFrame) -> DataFrame:
    """The texts with the last day of the quarter that their header says they were filed in."""
    return texts.withColumn("filed_quarter", quarter_end(header_date(header_text(F.col("content")), "FILED AS OF DATE:")))


def texts_listed(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """The partitions of ``texts`` that hold any text of ``lines``.

    The quarters are found from the path column alone, so a text whose header and index
    line disagree on the date is not lost, and the texts of other quarters are never read.
    Tables that are not split by quarter are returned as they are.
    """
    if "filed_quarter" not in texts.columns:
        return texts
    found = texts.select("txt_endpoint", "filed_quarter").join(lines.select("txt_endpoint"), "txt_endpoint", "left_semi")
    quarters = [row[0] for row in found.select("filed_quarter").distinct().collect()]  # four a year
    wanted = F.col("filed_quarter").isin([q for q in quarters if q is not None])
    return texts.where(wanted | F.col("filed_quarter").isNull() if None in quarters else wanted)
