"""Filing index lines: positional reads of landed index files and typed index rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navpanel.functions.dates import archive_date, index_file_quarter, iso_date

# Index files are headerless and pipe-delimited; columns bind by position.
INDEX_FILE_SCHEMA = T.StructType(
    [
        T.StructField("cik", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("filing_type", T.StringType()),
        T.StructField("filing_date", T.StringType()),
        T.StructField("txt_endpoint", T.StringType()),
        T.StructField("html_endpoint", T.StringType()),
    ]
)

INDEX_ROW_COLUMNS = ("cik", "filing_type", "filing_date", "txt_endpoint", "source_quarter")


def read_index_files(spark: SparkSession, path: str, pattern: str = "*.tsv") -> DataFrame:
    """Raw index lines of every landed index file below ``path``.

    The schema is fixed by position, so a file never binds columns by guesswork;
    ``source_file`` is the file's own name, which says the quarter it covers.
    """
    return (
        spark.read.schema(INDEX_FILE_SCHEMA)
        .options(sep="|", header=False, quote="", escape="", mode="PERMISSIVE")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .csv(path)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )


def index_scan(filing_index: DataFrame) -> DataFrame:
    """Typed index rows tagged with the quarter end their index file covers.

    cik, form and path stay exactly as landed; the filing date is parsed strictly
    as ``yyyy-MM-dd``.  ``company`` and ``html_endpoint`` are dropped here, at the
    scan, so the Parquet reader never loads them.
    """
    return filing_index.select(
        "cik",
        "filing_type",
        iso_date(F.col("filing_date")).alias("filing_date"),
        "txt_endpoint",
        index_file_quarter(F.col("source_file")).alias("source_quarter"),
    )


def source_quarters(filing_index: DataFrame, submissions: DataFrame, num_facts: DataFrame) -> DataFrame:
    """Each index file and archive name with the quarter end it stands for."""
    index_names = filing_index.select(
        F.lit("index").alias("source_kind"), F.col("source_file").alias("source_name")
    ).distinct()
    archive_names = (
        submissions.select(F.col("archive").alias("source_name"))
        .union(num_facts.select(F.col("archive").alias("source_name")))
        .distinct()
        .select(F.lit("archive").alias("source_kind"), "source_name")
    )
    return index_names.unionByName(archive_names).withColumn(
        "source_quarter",
        F.when(F.col("source_kind") == "index", index_file_quarter(F.col("source_name"))).otherwise(
            archive_date(F.col("source_name"))
        ),
    )
