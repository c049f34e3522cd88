"""Structured Streaming versions of the holdings and prospectus loads.

Index files, filing texts or archive members are read as file streams.  Each
micro-batch is merged into the warehouse with ``foreachBatch``: its rows are appended
to the log under a load id of its own, and the published table is rebuilt as the
latest row per key.  Because the winner is chosen by source quarter and filing fields,
not by arrival, files that arrive out of order or twice give the same final table.
The stream's checkpoint records progress; a batch replayed after a stop rewrites its
own load id, so nothing is lost or doubled.  Batch jobs such as a retry of rejected
filings may run on the same warehouse between two runs of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navpanel.constants import ENTITY_COLUMNS, HOLDINGS_COLUMNS, PROSPECTUS_COLUMNS
from navpanel.operators import prospectus as pros
from navpanel.operators import upsert
from navpanel.operators.holdings import holdings_candidates
from navpanel.operators.selection import measure_facts, num_filter, selected_lines, sub_filter
from navpanel.plans.jobs import load_candidates
from navpanel.plans.warehouse import Warehouse
from navpanel.sources.archives import num_scan, sub_scan
from navpanel.sources.filing_texts import with_filed_quarter
from navpanel.sources.filings import missing_filings
from navpanel.sources.index import index_scan
from navpanel.sources.tables import FundInputs


def _batch_load_id(wh: Warehouse, stream: str, batch_id: int) -> int:
    """The load id of a stream's batch: a new one, or its former one if the batch is replayed."""
    name = f"{stream}-{batch_id}"
    taken = wh.committed("batch", name)
    if taken:
        return taken[0]
    load_id = wh.next_load_id()
    wh.commit("batch", [name], load_id)
    return load_id


def _holdings_merge(inputs: FundInputs, wh: Warehouse, options: dict):
    def merge(batch: DataFrame, batch_id: int) -> None:
        load_id = _batch_load_id(wh, "holdings", batch_id)
        lines = wh.stage("selected_lines", batch, load_id)  # each use of a batch reads its files anew
        candidates = holdings_candidates(lines, inputs.filings, inputs.watch_series,
                                         options.get("all_series", False), options.get("text_partitions"))
        load_candidates(wh, load_id, candidates, lines, missing_filings(lines, inputs.filings))

    return merge


def holdings_stream_load(inputs: FundInputs, landing: str, wh: Warehouse, checkpoint: str,
                         max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Process every index file landed below ``landing``; return the holdings table.

    Runs the stream until the files present are processed (``availableNow``);
    call it again after more files land and it resumes from ``checkpoint``.
    """
    spark = wh.spark
    reader = spark.readStream.schema(inputs.filing_index.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = selected_lines(index_scan(reader.parquet(landing)), inputs.watch_ciks,
                           all_companies=options.get("all_companies", False))
    query = (
        lines.writeStream.foreachBatch(_holdings_merge(inputs, wh, options))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table = wh.table("holdings")
    if table is None:
        table = upsert.stored_holdings_current(inputs.stored_holdings)
    return table.select(*HOLDINGS_COLUMNS)


FILING = ["txt_endpoint", "filing_type"]
LINE = [*FILING, "source_quarter", "filing_date"]


def _arrivals_merge(inputs: FundInputs, wh: Warehouse, options: dict):
    """Load what a batch completes: its lines whose text is there, and waiting lines of its texts."""

    def before(name: str, load_id: int) -> DataFrame | None:
        log = wh.log(name)
        return None if log is None else log.where(F.col("load_id") < load_id)

    def merge(batch: DataFrame, batch_id: int) -> None:
        load_id = _batch_load_id(wh, "arrivals", batch_id)
        landed = batch.where("text is not null").select("text.*").dropDuplicates(["txt_endpoint"])
        known, waiting = before("texts", load_id), before("lines", load_id)
        if known is not None:
            landed = landed.join(known.select("txt_endpoint"), "txt_endpoint", "left_anti")
        wh.append("texts", with_filed_quarter(landed), load_id, split_by="filed_quarter")
        lines = selected_lines(index_scan(batch.where("line is not null").select("line.*")), inputs.watch_ciks,
                               all_companies=options.get("all_companies", False))
        wh.append("lines", lines.select(*LINE).distinct(), load_id)
        wh.commit("log", ["texts", "lines"], load_id)

        texts = wh.texts()
        lines = wh.log("lines").where(F.col("load_id") == load_id).select(*LINE)
        if texts is None:
            texts = inputs.filings.limit(0)
        elif waiting is not None:
            new_texts = wh.log("texts").where(F.col("load_id") == load_id).select("txt_endpoint")
            lines = lines.unionByName(waiting.select(*LINE).join(new_texts, "txt_endpoint", "left_semi"))
        lines = wh.stage("arrived_lines", lines.distinct(), load_id)
        missing = missing_filings(lines, texts)
        load_candidates(wh, load_id, holdings_candidates(lines, texts, inputs.watch_series, options.get("all_series", False)),
                        lines, missing)

        read = wh.staged("holdings_candidates", load_id).groupBy(*FILING).agg(
            F.max("reason").alias("reason"), F.count_distinct("series_id").alias("watched"))
        absent = missing.select(*FILING).distinct().withColumn("absent", F.lit(True))
        outcome = (F.when(F.col("absent"), "missing").when(F.col("watched").isNull(), "no_watched_fund")
                   .when(F.col("reason").isNotNull(), "rejected").otherwise("loaded"))
        account = lines.select(*FILING).distinct().join(read, FILING, "left").join(absent, FILING, "left").withColumn("outcome", outcome)
        funds = F.when(F.col("outcome") == "loaded", F.col("watched")).otherwise(F.lit(0)).cast("long").alias("funds")
        wh.append("arrivals", account.select(*FILING, "outcome", "reason", funds), load_id)
        wh.commit("log", ["arrivals"], load_id)

    return merge


def filing_arrival_stream(inputs: FundInputs, lines_landing: str, texts_landing: str, wh: Warehouse, checkpoint: str,
                          max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Load each filing once its index line and its text have both landed, in either order.

    Lines and texts that wait for each other are kept in the warehouse, without a time
    limit, so a restart goes on from them.  Holdings and rejects are published as the
    other loads do.  Returns the account of all selected filings so far: ``txt_endpoint``,
    ``filing_type``, ``outcome`` ('missing', 'no_watched_fund', 'rejected' or 'loaded'),
    the reject ``reason`` and the number of ``funds`` loaded.
    """
    def landing(schema: T.StructType, path: str) -> DataFrame:
        reader = wh.spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(path)

    index, filings = inputs.filing_index.schema, inputs.filings.select("txt_endpoint", "content").schema
    lines = landing(index, lines_landing).select(F.struct("*").alias("line"), F.lit(None).cast(filings).alias("text"))
    texts = landing(filings, texts_landing).select(F.lit(None).cast(index).alias("line"), F.struct("*").alias("text"))
    lines.union(texts).writeStream.foreachBatch(_arrivals_merge(inputs, wh, options)).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    columns = [*FILING, "outcome", "reason", "funds"]
    log = wh.log("arrivals")
    if log is None:
        return wh.spark.createDataFrame([], "txt_endpoint string, filing_type string, outcome string, reason string, funds bigint")
    return upsert.latest_per_key(log, FILING, ["load_id"], columns)


def _prospectus_merge(inputs: FundInputs, sub_landing: str, wh: Warehouse, options: dict):
    def merge(batch: DataFrame, batch_id: int) -> None:
        load_id = _batch_load_id(wh, "prospectus", batch_id)
        spark = wh.spark
        archives = batch.select("archive").distinct()
        subs = spark.read.schema(inputs.submissions.schema).parquet(sub_landing).join(
            archives, "archive", "left_semi")
        pivot = wh.stage("prospectus_pivot", pros.prospectus_pivot(pros.num_sub_join(
            num_filter(num_scan(measure_facts(batch)), inputs.watch_series,
                       all_series=options.get("all_series", False)),
            sub_filter(sub_scan(subs)),
        )), load_id)
        rows = pros.prospectus_rows(pivot)
        wh.append("prospectus", rows.select(*PROSPECTUS_COLUMNS, "series_id"), load_id)
        wh.append("entity_rows", pros.entity_rows(pivot), load_id)
        wh.commit("log", ["prospectus", "entity_rows"], load_id)

        previous = wh.table("prospectus_stream")
        if previous is None:
            previous = inputs.stored_prospectus.select(
                *PROSPECTUS_COLUMNS, "load_id", F.lit(None).cast("string").alias("series_id"))
        added = spark.read.parquet(wh.path("logs", "prospectus", load_id)).withColumn(
            "load_id", F.lit(load_id).cast("bigint"))
        both = previous.unionByName(added)
        merged = upsert.latest_per_key(
            both, ["class_id", "effective_date"], ["source_quarter", "adsh", "load_id", "series_id"],
            [*PROSPECTUS_COLUMNS, "load_id", "series_id"],
        )
        wh.publish("prospectus_stream", merged, load_id)

        previous_entities = wh.table("entities_stream")
        new_entities = spark.read.parquet(wh.path("logs", "entity_rows", load_id))
        if previous_entities is not None:
            new_entities = previous_entities.unionByName(new_entities)
        entities = upsert.latest_per_key(
            new_entities.where(F.col("class_id").isNotNull()), ["class_id"],
            ["source_quarter", "adsh", "series_id", "cik", "company"],
            [*ENTITY_COLUMNS, "source_quarter", "adsh"],
        )
        wh.publish("entities_stream", entities, load_id)
        wh.commit("table", ["prospectus_stream", "entities_stream"], load_id)

    return merge


def prospectus_stream_load(inputs: FundInputs, num_landing: str, sub_landing: str, wh: Warehouse,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           **options) -> tuple[DataFrame, DataFrame]:
    """Process every num member landed so far; return (prospectus, entities) tables.

    The sub member of an archive lands before or with its num member, so each
    batch joins its facts to the submissions of the same archives.
    """
    spark = wh.spark
    reader = spark.readStream.schema(inputs.num_facts.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    facts = reader.parquet(num_landing)
    query = (
        facts.writeStream.foreachBatch(_prospectus_merge(inputs, sub_landing, wh, options))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    table = wh.table("prospectus_stream")
    entities = wh.table("entities_stream")
    if table is None:
        table = upsert.stored_prospectus_current(inputs.stored_prospectus)
    if entities is None:
        entities = spark.createDataFrame([], "class_id string, series_id string, cik bigint, company string")
    return table.select(*PROSPECTUS_COLUMNS), entities.select(*ENTITY_COLUMNS)
