"""The training-data jobs over a folder of tables, each as one query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navpanel.llm import contamination as decontamination
from navpanel.llm import html_text, jaccard, language, neighbours, passages, sharding, token_counts, token_store, tokens, toxicity, whitening
from navpanel.session import fresh_folder
from navpanel.sources.tables import read_table


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.page_texts(read_table(spark, folder, "pages"), html_text.train())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of each vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = read_table(spark, folder, "documents")
    learned = language.in_training_fold(F.col("doc_id"))
    found = language.predict_languages(documents, language.train(documents.where(learned)))
    return found.select("doc_id", (~learned).alias("held_out"), "lang_pred", "score")


def token_length_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens kept and cut at every context limit."""
    lengths = token_counts.token_lengths(read_table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.tiktoken"))
    return token_counts.length_histogram(lengths)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85 % equal runs of four words."""
    return jaccard.jaccard_groups(read_table(spark, folder, "documents"), words=4, percent=85)


def labelled_for_training(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and labels of the two thirds of all ids that models may learn from."""
    labels = labels.where(toxicity.in_training_fold(F.col("doc_id"))).select("doc_id", "toxic")
    return documents.select("doc_id", "text").join(labels, "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train(labelled_for_training(documents, read_table(spark, folder, "labels")))
    held_out = ~toxicity.in_training_fold(F.col("doc_id"))
    return toxicity.toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return tokens.encoding_digests(read_table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.json"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, in windows of 13 words."""
    found = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A place in one of eight equal shards for every document, and its shard among nine."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), [1.0] * 8, added=1.0)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in a token store, read back from it."""
    path = fresh_folder(spark, "token-store")
    token_store.write_tokens(read_table(spark, folder, "documents"), _tokenizer_file("word_bpe_49k.json"), 2, path)
    return token_store.stored_documents(spark, path)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the eight leading components, scaled to unit variance."""
    vectors = read_table(spark, folder, "embeddings")
    fitted = whitening.fit_whitening(vectors)
    rows = whitening.whiten(vectors, fitted)
    error = whitening.identity_error(rows, fitted)
    explained = F.array(*[F.lit(float(share)) for share in fitted.explained])
    return rows.select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(error).alias("identity_error"))
