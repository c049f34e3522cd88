"""Token totals of a corpus for every context limit, from one exact length histogram."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How the vocabulary's tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_lengths(documents: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text (null and empty texts have 0)."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            lengths = [len(encoding.encode_ordinary(text.as_py() or "")) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(count, "doc_id long, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Totals for every document length that occurs.

    For each ``n_tokens``: ``documents`` of that length, ``documents_longer``,
    ``tokens_up_to`` (tokens of documents no longer than it), ``tokens_kept`` (tokens left
    when every document is cut at this length), ``tokens_cut`` and ``quantile`` (share of
    documents no longer than it).  Between two lengths, each more token of context keeps
    ``documents_longer`` more tokens, so the table answers every limit exactly.

    The running sums work on one row per distinct length, not per document.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
    up_to = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    longer = Window.orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    zero = F.lit(0).cast("long")
    sums = counts.select(
        "n_tokens", "documents",
        F.coalesce(F.sum("documents").over(longer), zero).alias("documents_longer"),
        F.sum(F.col("documents") * F.col("n_tokens")).over(up_to).alias("tokens_up_to"),
        F.coalesce(F.sum(F.col("documents") * F.col("n_tokens")).over(longer), zero).alias("tokens_longer"),
        F.sum("documents").over(up_to).alias("documents_up_to"),
    )
    kept = F.col("tokens_up_to") + F.col("n_tokens") * F.col("documents_longer")
    return sums.select(
        "n_tokens", "documents", "documents_longer", "tokens_up_to", kept.alias("tokens_kept"),
        (F.col("tokens_up_to") + F.col("tokens_longer") - kept).alias("tokens_cut"),
        (F.col("documents_up_to") / (F.col("documents_up_to") + F.col("documents_longer"))).alias("quantile"),
    )
