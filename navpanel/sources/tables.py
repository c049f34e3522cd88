"""The eight input tables of a load, read from one folder of Parquet files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "filing_index", "filings", "submissions", "num_facts",
    "watch_ciks", "watch_series", "stored_holdings", "stored_prospectus",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class FundInputs:
    """The landed inputs and earlier load logs, as DataFrames.

    Each table is read when a job first uses it, so a report that needs two
    tables does not list and open the other six.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        missing = set(TABLE_NAMES) - set(tables)
        if missing:
            raise TypeError(f"missing input tables: {sorted(missing)}")
        self._sources = {name: tables[name] for name in TABLE_NAMES}
        self._read: dict[str, DataFrame] = {}

    def _table(self, name: str) -> DataFrame:
        if name not in self._read:
            source = self._sources[name]
            self._read[name] = source if isinstance(source, DataFrame) else source()
        return self._read[name]

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "FundInputs":
        return cls(**{name: (lambda n=name: read_table(spark, folder, n)) for name in TABLE_NAMES})

    def replace(self, **tables: DataFrame) -> "FundInputs":
        values = {name: self._read.get(name, self._sources[name]) for name in TABLE_NAMES}
        values.update(tables)
        return FundInputs(**values)

    filing_index = property(lambda self: self._table("filing_index"))
    filings = property(lambda self: self._table("filings"))
    submissions = property(lambda self: self._table("submissions"))
    num_facts = property(lambda self: self._table("num_facts"))
    watch_ciks = property(lambda self: self._table("watch_ciks"))
    watch_series = property(lambda self: self._table("watch_series"))
    stored_holdings = property(lambda self: self._table("stored_holdings"))
    stored_prospectus = property(lambda self: self._table("stored_prospectus"))
