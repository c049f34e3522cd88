"""Find benchmark passages in training texts by joining word runs.

Only DataFrame functions are used.  A window of length ``n`` holds a piece of half its
length that starts at a multiple of that half, wherever the window lies in a text.
So a text lists only every such piece, as a hash, and meets all pieces of the
benchmark's windows, which are broadcast when they are few enough.  This is done
twice: with pieces of bytes to choose the few texts worth a closer look, then with
runs of words in those texts.  The windows around a hit are compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navpanel.llm.shared import stored
from navpanel.session import broadcast_if_small

#: A benchmark with more distinct runs or windows than this is joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Texts are cut into stretches of this many words before their runs are listed.
STRETCH = 2048

_CAPITALS = "".join(map(chr, range(65, 91)))
_SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_FOUND = "array<struct<first:int,span:int>>"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    plain = F.translate(F.coalesce(text, F.lit("")), _CAPITALS + _SEPARATORS, _CAPITALS.lower() + " " * len(_SEPARATORS))
    return F.filter(F.split(plain, " "), lambda w: w != "")


def _runs(words: Column, length: int | Column) -> Column:
    """Every run of ``length`` words, from the first word on."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - length + 1), lambda i: F.slice(words, i, length))


def _unpacked(words: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` on a copy of a row's array of which slices are cheap.

    A slice of an array in Spark's binary row format decodes the whole array first.
    """
    return F.transform(F.array(F.transform(words, lambda w: w)), use)[0]


def _listed_runs(texts: DataFrame, span: int, half: int) -> DataFrame:
    """``run`` (hash of ``half`` words), the words around it and the first one's place."""
    before = span - half
    start = F.sequence(F.lit(0), F.size("w") - 1, F.lit(STRETCH))
    pieces = texts.where(F.size("w") >= span).select("doc_id", "text_key", F.explode(F.transform(start, lambda at: F.struct(
        F.greatest(at - before, F.lit(0)).alias("first"), F.least(at, F.lit(before)).alias("lead"),
        F.slice("w", F.greatest(at - before, F.lit(0)) + 1, STRETCH + before + span).alias("w")))).alias("piece"))
    lead = F.col("piece.lead")
    last = F.least(lead + STRETCH - 1, F.size("piece.w") - half)

    def runs(words: Column) -> Column:
        return F.transform(F.sequence(lead, last, F.lit(half)), lambda i: F.struct(
            F.xxhash64(F.slice(words, i + 1, half)).alias("run"), (F.col("piece.first") + F.greatest(i - before, F.lit(0))).alias("first"),
            F.slice(words, F.greatest(i - before, F.lit(0)) + 1, F.least(i, F.lit(before)) + span).alias("around")))

    return pieces.where(last >= lead).select("doc_id", "text_key", F.inline(_unpacked(F.col("piece.w"), runs)))


def _worth_reading(documents: DataFrame, known: DataFrame, shortest: int) -> DataFrame:
    """The documents that share a piece of bytes with a benchmark window."""
    size = (shortest + 3) // 2  # with a blank on either side, the shortest window still holds one whole piece

    def pieces(words: Column, stride: int) -> Column:
        plain = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")).cast("binary")
        return F.explode(F.transform(F.array(plain), lambda text: F.transform(
            F.sequence(F.lit(1), F.greatest(F.octet_length(text) - size + 1, F.lit(1)), F.lit(stride)),
            lambda i: F.xxhash64(F.substring(text, i, F.lit(size)))))[0]).alias("piece")

    wanted = broadcast_if_small(known.select(pieces(F.col("window"), 1)).distinct(), BROADCAST_ROWS)
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = keyed.select("text_key", pieces(words_of(F.col("text")), size)).join(wanted, "piece", "left_semi")
    found = stored(found.select("text_key").distinct(), "texts-to-read")
    return keyed.join(broadcast_if_small(found), "text_key", "left_semi")


def _found_windows(texts: DataFrame, known: DataFrame, span: int) -> DataFrame:
    """Windows of ``span`` words that stand both in a text and in an item."""
    half = (span + 1) // 2
    known = known.where(F.size("window") == span)
    runs = known.select(F.explode(F.transform(_runs(F.col("window"), half), lambda run: F.xxhash64(run))).alias("run")).distinct()
    hits = _listed_runs(texts, span, half).join(broadcast_if_small(runs, BROADCAST_ROWS), "run", "left_semi")
    windows = hits.where(F.size("around") >= span).select(
        "doc_id", "text_key", "first", F.posexplode(_runs(F.col("around"), span)).alias("i", "window"))
    return windows.join(broadcast_if_small(known, BROADCAST_ROWS), "window").select(
        "doc_id", "text_key", F.struct((F.col("first") + F.col("i")).alias("first"), F.lit(span).alias("span")).alias("found"), "items")


def contamination(documents: DataFrame, benchmark: DataFrame, words: int = 13) -> DataFrame:
    """Count the words of each document that stand in a window of a benchmark item.

    A window is a run of ``words`` words of an item; an item with fewer words is one
    window, an item without words (or null text) has none.  Returns one row per
    document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any window found),
    ``items`` (sorted ids of the items found, as strings) and ``spans`` (start word from
    0 and length of each window found).

    Null and empty texts have no words and no hits.  Rows with equal doc_id and text
    are copies with equal results.  Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text").cast("string")).alias("w"))
    items = items.where(F.size("w") > 0).select("item_id", F.explode(_runs(F.col("w"), F.least(F.size("w"), F.lit(words)))).alias("window"))
    known = items.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    known = stored(known, "benchmark-windows")
    length = F.octet_length(F.array_join("window", " "))
    spans = {r["span"]: r["shortest"] for r in known.groupBy(F.size("window").alias("span")).agg(F.min(length).alias("shortest")).collect()}

    documents = documents.select("doc_id", F.col("text").cast("string"))
    counted = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    nothing = {"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>"), "spans": F.array().cast(_FOUND)}
    if not spans:
        return counted.drop("text_key").withColumns(nothing)
    texts = _worth_reading(documents, known, min(spans.values()))
    texts = stored(texts.select("doc_id", "text_key", words_of(F.col("text")).alias("w")), "texts-with-hits")
    hits = reduce(DataFrame.unionByName, [_found_windows(texts, known, span) for span in sorted(spans)])
    merged = hits.groupBy(F.col("doc_id").alias("hit_doc"), F.col("text_key").alias("hit_text")).agg(
        F.sort_array(F.collect_set("found")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda done, s: F.struct(
            (done["hit"] + F.greatest(F.lit(0), s["first"] + s["span"] - F.greatest(s["first"], done["end"]))).alias("hit"),
            F.greatest(done["end"], s["first"] + s["span"]).alias("end")),
        lambda done: done["hit"].cast("long"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_doc")) & (F.col("text_key") == F.col("hit_text"))
    return counted.join(merged.withColumn("n_hit", covered), same, "left").select(
        "doc_id", "n_words", *[F.coalesce(name, empty).alias(name) for name, empty in nothing.items()])


def is_contaminated() -> Column:
    """At least one word in twenty stands in a benchmark window."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, words: int = 13) -> DataFrame:
    """Remove the documents of which benchmark passages make up a twentieth or more."""
    bad = stored(contamination(documents, benchmark, words).where(is_contaminated()).select("doc_id"), "contaminated")
    return documents.join(broadcast_if_small(bad), "doc_id", "left_anti")
