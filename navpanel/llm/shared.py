"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from navpanel.session import fresh_folder

#: Most bytes that a task hands to its Python worker at once within :func:`scratch` blocks.
#: Spark's own limit is far higher, and both sides hold a batch in several copies.
BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

#: Folders written within each open :func:`scratch` block, the innermost block last.
_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("blocks", default=())


def stored(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so a lost executor repeats only their
    reading, and a result with several readers is computed once.  ``keep`` lets the
    table outlive the :func:`scratch` block that it is written in.
    """
    path = fresh_folder(df.sparkSession, label)
    blocks = _blocks.get()[:-1] if keep else _blocks.get()
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`stored` wrote in this block once it ends; in it, Python workers get small batches.

    Only kept tables may be read afterwards, and by no plan that still needs the others.
    """
    made: list[str] = []
    token = _blocks.set((*_blocks.get(), made))
    before = spark.conf.get(BATCH)
    spark.conf.set(BATCH, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH, before)
        _blocks.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
