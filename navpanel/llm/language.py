"""Predict the language of whole texts with naive Bayes over hashed letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash buckets of the n-grams: the model has this many rows, whatever it learns from.
BUCKETS = 1 << 17
ORDERS = (1, 2, 3)
#: Texts are scored in pieces of this many characters.
PIECE = 1 << 16

_LETTER = regex.compile(r"\p{L}")


def in_training_fold(key: Column) -> Column:
    """Two thirds of all ids, chosen by the CRC-32 of the id as text."""
    return F.crc32(key.cast("string")) % 3 != 1


def _features(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of a text, piece by piece; each n-gram comes once.

    A-Z count as a-z, and digits, blanks and ASCII signs all count as one blank.
    """
    for begin in range(0, len(text), PIECE):
        lead = min(begin, max(ORDERS) - 1)
        codes = np.frombuffer(text[begin - lead : begin + PIECE].encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        ascii_letter = ((codes | 32) >= 97) & ((codes | 32) <= 122)
        codes[ascii_letter] |= 32
        codes[(codes < 128) & ~ascii_letter] = 32
        for order in ORDERS:
            first = max(lead - order + 1, 0)
            n = len(codes) - order + 1 - first
            if n > 0:
                grams = np.full(n, order, np.uint32)
                for i in range(order):
                    grams = grams * np.uint32(0x01000193) ^ codes[first + i : first + i + n]
                yield (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - 17)


@dataclass
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # one row per bucket, one column per language
    log_priors: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters."""
        if not text or not self.languages or not _LETTER.search(text):
            return "und", 0.0
        scores = self.log_priors.copy()
        for buckets in _features(text):
            scores += self.log_probabilities[buckets].sum(axis=0, dtype=np.float64)
        best = int(np.argmax(scores))
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def train(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learn from up to ``per_language`` texts of each language, chosen by a hash of the text.

    ``labelled`` has ``text`` and ``lang``; rows without either are left out.  Texts count
    whole.  Of every language at least one text is drawn, even if it has few in many copies.
    Without any row the model predicts ``und``.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    found = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min(draw).alias("least")).collect()
    sizes = {r["lang"]: r["n"] for r in found}
    limit = F.lit(0.0)
    for lang, n, least in found:
        limit = F.when(F.col("lang") == lang, F.lit(max(min(1.0, 2.0 * per_language / n) * (1 << 20), least + 1.0))).otherwise(limit)
    drawn = rows.where(draw < limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets in _features(text.as_py()):
                    total += np.bincount(buckets, minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])], ["lang", "bucket", "n"])

    found = drawn.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), 0.05)
    for i, lang in enumerate(languages):
        of = found[found["lang"] == lang]
        counts[of["bucket"], i] += of["n"]
    priors = np.array([float(sizes[lang]) for lang in languages])
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), np.log(priors / max(priors.sum(), 1)))


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its whole text alone.

    Texts that are null or have no letters get ``und`` and 0.  Repeated rows get equal
    results, other columns are ignored, and an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")
