"""Append-only load logs and published tables below one shared folder.

Layout below ``root``::

    logs/<name>/load_id=<n>/      rows a load appended (holdings, prospectus, rejects, archives, texts, lines, arrivals)
    staging/<name>/load_id=<n>/   intermediate results a load reuses (parsed candidates)
    tables/<name>/load_id=<n>/    a table version published by load n
    commits/                      one small row per (kind, name, load_id) made visible

A load writes its files first and commits them after, so a reader never sees a
half-written load.  A rerun after a stop reuses the first uncommitted load id and
overwrites that load's folders, so a stop before or after any commit neither
duplicates nor loses rows.  Earlier load logs handed over as DataFrames (the
stored logs) form the base of each log; they are read, never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from navpanel.operators import upsert


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base_logs: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_logs = dict(base_logs or {})
        self._known: list[tuple[str, str, int]] | None = None

    # Commit records ---------------------------------------------------------
    def _commits(self) -> list[tuple[str, str, int]]:
        """Commit records, read once per warehouse object and kept current by :meth:`commit`.

        One job writes to a warehouse at a time, so the records a run adds are
        the only change after the first read.
        """
        if self._known is None:
            try:
                rows = self.spark.read.parquet(f"{self.root}/commits").collect()
            except AnalysisException:
                rows = []
            self._known = [(r["kind"], r["name"], r["load_id"]) for r in rows]
        return list(self._known)

    def committed(self, kind: str, name: str) -> list[int]:
        return sorted({n for k, t, n in self._commits() if k == kind and t == name})

    def commit(self, kind: str, names: list[str], load_id: int) -> None:
        known = self._commits()
        records = F.inline(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("name"),
                     F.lit(int(load_id)).cast("bigint").alias("load_id"))
            for name in names
        ]))
        self.spark.range(1).select(records).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        self._known = known + [(kind, name, int(load_id)) for name in names]

    def next_load_id(self) -> int:
        """One past every committed load and every load id of the base logs."""
        ids = [n for _, _, n in self._commits()]
        for df in self.base_logs.values():
            top = df.agg(F.max("load_id")).first()[0]
            if top is not None:
                ids.append(int(top))
        return max(ids, default=0) + 1

    # Logs -------------------------------------------------------------------
    def log(self, name: str) -> DataFrame | None:
        """The base log plus every committed append, with a ``load_id`` column; None if there is neither."""
        parts = []
        ids = self.committed("log", name)
        if ids:
            try:
                appended = self.spark.read.option("basePath", f"{self.root}/logs/{name}").parquet(
                    f"{self.root}/logs/{name}"
                )
                parts.append(appended.where(F.col("load_id").isin(ids)))
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a split log without any rows has no files
                    raise
        if name in self.base_logs:
            parts.append(self.base_logs[name])
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def append(self, name: str, df: DataFrame, load_id: int, split_by: str | None = None) -> None:
        write = df.write.partitionBy(split_by) if split_by else df.write
        write.mode("overwrite").parquet(f"{self.root}/logs/{name}/load_id={load_id}")

    def stage(self, name: str, df: DataFrame, load_id: int) -> DataFrame:
        """Write an intermediate result of a load once and read it back.

        Cuts the lineage where two outputs of a load share costly work, so the
        work runs once and a lost executor recomputes from the staged files.
        """
        df.write.mode("overwrite").parquet(self.path("staging", name, load_id))
        return self.staged(name, load_id)

    def staged(self, name: str, load_id: int) -> DataFrame:
        return self.spark.read.parquet(self.path("staging", name, load_id))

    # Tables -----------------------------------------------------------------
    def publish(self, name: str, df: DataFrame, load_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/tables/{name}/load_id={load_id}")

    def table(self, name: str) -> DataFrame | None:
        ids = self.committed("table", name)
        if not ids:
            return None
        return self.spark.read.parquet(f"{self.root}/tables/{name}/load_id={ids[-1]}")

    def table_version(self, name: str, load_id: int) -> DataFrame:
        """The version of a table that load ``load_id`` wrote, committed or not."""
        return self.spark.read.parquet(self.path("tables", name, load_id))

    def path(self, kind: str, name: str, load_id: int) -> str:
        return f"{self.root}/{kind}/{name}/load_id={load_id}"

    # Current tables of the logs ------------------------------------------------
    def holdings_current(self) -> DataFrame | None:
        log = self.log("holdings")
        return None if log is None else upsert.stored_holdings_current(log)

    def texts(self) -> DataFrame | None:
        """All loaded filing texts, split by the quarter they were filed in."""
        log = self.log("texts")
        return None if log is None else log.select("txt_endpoint", "content", F.col("filed_quarter").cast("date").alias("filed_quarter"))

    def prospectus_current(self) -> DataFrame | None:
        log = self.log("prospectus")
        if log is None:
            return None
        if "series_id" not in log.columns:
            log = log.withColumn("series_id", F.lit(None).cast("string"))
        return upsert.latest_per_key(
            log.where(F.col("class_id").isNotNull() & F.col("effective_date").isNotNull()),
            ["class_id", "effective_date"],
            ["source_quarter", "adsh", "load_id", "series_id"],
            [c for c in log.columns if c != "series_id"],
        )
