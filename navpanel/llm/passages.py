"""Find passages that texts share, word for word or nearly so, and cut the later ones.

Word runs chosen by their hashes (*seeds*) are joined to the first text that has them.
The seeds that two texts share in the same order form chains, scored by the words they
cover less a cost for gaps; a Fenwick tree over the places in the source finds the best
chain that a seed can go on from.  Each chain's ends are then aligned word by word.

Short seeds may lead to earlier texts that have mere fragments of a passage, so longer
seeds lead to their own first texts as well.  Runs of the full length that no chain covers
are looked up as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navpanel.llm.marks import mark, marked
from navpanel.llm.shared import scratch, stored
from navpanel.llm.words import ALPHANUMERIC, scan, sequence_hashes, slices, text_bytes
from navpanel.session import broadcast_if_small

#: Words of a seed, and of how many neighbouring runs at least one is a seed.  Any run of
#: SEED + NEAR - 1 equal words has a seed in common.
SEED, NEAR = 6, 12
#: The same for the longer seeds.
LONG_SEED, LONG_NEAR = 16, 24
#: Chain score lost for each word that a chain goes on by, in either text.
GAP_COST = 0.05
#: A chain ends where the next seed lies further off than this many words.
LONGEST_GAP = 60
#: Bytes of text that a worker hashes at a time; its arrays take many times as much.
SLICE = 1 << 20
#: Words beyond a chain's ends that are read to align them, and bytes at least.
MARGIN_WORDS, MARGIN = 60, 400


#: Stands for runs that would reach beyond their text.
NO_RUN = np.uint64((1 << 64) - 1)


def _over_neighbours(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest (``pick``) of each ``width`` neighbouring values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values, size = pick(values[:-step], values[step:]), size + step
    return values


def _least_of_neighbours(runs: np.ndarray, near: int) -> np.ndarray:
    """Which runs are the least of any ``near`` neighbouring ones."""
    least = _over_neighbours(np.minimum, np.concatenate((runs, np.full(near - 1, NO_RUN))), near)
    return _over_neighbours(np.maximum, np.concatenate((np.zeros(near - 1, np.uint64), least)), near) == runs


def _seeds(documents: DataFrame, shared: Broadcast | None = None) -> DataFrame:
    """Hash and text of all seeds of every whole text.

    With the table of ``shared`` seeds only those, with their places (in words) and byte
    ranges: most seeds stand in one text alone and would take more room than the texts.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, size=SLICE) for b in batches):
            data, offsets = text_bytes(batch["text"])
            starts, ends, (words,), firsts = scan(data, offsets, ALPHANUMERIC)
            text = np.repeat(np.arange(len(batch)), np.diff(firsts))
            for length, near in ((SEED, NEAR), (LONG_SEED, LONG_NEAR)):
                runs = sequence_hashes(words, length)
                runs[text[: len(runs)] != text[len(text) - len(runs) :]] = NO_RUN  # reaches into the next text
                place = np.flatnonzero(_least_of_neighbours(runs, near) & (runs != NO_RUN))
                if shared is None:
                    yield pa.RecordBatch.from_arrays([pa.array(runs[place].view(np.int64)), batch["doc_id"].take(pa.array(text[place]))], ["seed", "doc_id"])
                    continue
                place = place[marked(shared.value, runs[place])]
                of = text[place]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs[place].view(np.int64)), batch["doc_id"].take(pa.array(of)), pa.array((place - firsts[of]).astype(np.int32)),
                     pa.array((starts[place] - offsets[of]).astype(np.int32)), pa.array((ends[place + length - 1] - offsets[of]).astype(np.int32)),
                     pa.array(np.full(len(of), length == LONG_SEED))],
                    ["seed", "doc_id", "word", "start", "end", "long"])

    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(choose, "seed long, doc_id long" + ("" if shared is None else ", word int, start int, end int, long boolean"))


def _inside(spans: pa.ListArray, base: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text of each span in a column of span lists, and its two ends counted from ``base`` of that text on."""
    of = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    low, high = (part.to_numpy(zero_copy_only=False).astype(np.int64) for part in spans.flatten().flatten())
    return of, low + base[of], high + base[of]


def _whole_runs(documents: DataFrame, seeds: Broadcast, stretches: DataFrame, found: DataFrame, words: int) -> DataFrame:
    """Stretches whose runs of ``words`` words all stand in one earlier text, outside ``found``.

    Each run leads to the first text that has all of it.  A run can only stand in an earlier
    text if the least seed of every NEAR neighbours in it does: such seeds lie in one of the
    ``stretches``, so only these are read, and most texts not at all.
    """
    context, windows = documents.sparkSession.sparkContext, words - SEED - NEAR + 2
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def runs_of(batch: pa.RecordBatch, wanted: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Hashes of all runs and which of them several texts may share; texts, starts and ends of the words."""
        data, offsets = text_bytes(batch["text"])
        starts, ends, (hashes,), firsts = scan(data, offsets, ALPHANUMERIC)
        runs, text = sequence_hashes(hashes, words), np.repeat(np.arange(len(batch)), np.diff(firsts))
        open_ = text[: len(runs)] == text[len(text) - len(runs) :]
        if wanted is not None:
            open_ &= marked(wanted, runs)
        if windows > 0 and open_.any():
            least = _over_neighbours(np.minimum, sequence_hashes(hashes, SEED), NEAR)
            missing = np.concatenate(([0], np.cumsum(~marked(seeds.value, least))))
            open_ &= missing[windows:][: len(runs)] == missing[: len(runs)]
        return runs, open_, text, starts, ends, offsets, firsts

    def outside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, size=SLICE) for b in batches):
            runs, open_, text, starts, ends, offsets, firsts = runs_of(batch)
            if windows > 0:
                of, first, last = _inside(batch["stretches"], firsts[:-1])
                first, last = np.maximum(first - NEAR + 1, firsts[of]), np.minimum(last + SEED + NEAR - 1, firsts[of + 1]) - words + 1
                first, last = first[first < last], last[first < last]
                change = np.bincount(first, minlength=len(runs) + 1) - np.bincount(last, minlength=len(runs) + 1)
                open_ &= np.cumsum(change)[: len(runs)] > 0
            place = np.flatnonzero(open_)
            of, start, end = _inside(batch["found"], offsets[:-1])
            end = np.minimum(end, offsets[of + 1])  # it may lie in a longer text of the same doc_id
            order = np.argsort(start, kind="stable")
            reach = np.concatenate(([0], np.maximum.accumulate(end[order])))
            place = place[ends[place + words - 1] > reach[np.searchsorted(start[order], starts[place], side="right")]]
            of = text[place]
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs[place].view(np.int64)), batch["doc_id"].take(pa.array(of)), pa.array((place - firsts[of]).astype(np.int32)),
                 pa.array(starts[place] - offsets[of]), pa.array(ends[place + words - 1] - offsets[of])],
                ["run", "doc_id", "word", "start", "end"])

    def holders_of(wanted: Broadcast) -> DataFrame:
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in chain.from_iterable(slices(b, size=SLICE) for b in batches):
                runs, open_, text, *_ = runs_of(batch, wanted.value)
                place = np.flatnonzero(open_)
                yield pa.RecordBatch.from_arrays([pa.array(runs[place].view(np.int64)), batch["doc_id"].take(pa.array(text[place]))], ["run", "doc_id"])

        return texts.mapInArrow(choose, "run long, doc_id long")

    spans = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "last_word")).alias("stretches"))
    covered = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    some = texts.join(broadcast_if_small(stretches.select("doc_id").distinct()), "doc_id", "left_semi") if windows > 0 else texts
    missed = some.join(spans, "doc_id", "left").join(covered, "doc_id", "left").mapInArrow(outside, "run long, doc_id long, word int, start long, end long")
    missed = stored(missed, "runs-outside-chains")
    holders = holders_of(context.broadcast(mark(missed.select("run")))).groupBy("run").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"))
    holders = stored(holders.where("source_id < last").drop("last"), "first-holders")  # a plain table, so that a common run's join can be split
    shared = missed.join(holders, "run").where("source_id < doc_id")
    order = Window.partitionBy("doc_id", "source_id").orderBy("word")
    stretch = F.sum(F.when(F.col("word") - F.lag("word").over(order) <= 1, 0).otherwise(1)).over(order)
    return shared.withColumn("stretch", stretch).groupBy("doc_id", "source_id", "stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("word") - F.min("word") + words).cast("long").alias("n_words")).drop("stretch")


class _BestBetween:
    """A Fenwick tree of (value, match) pairs by place, for the greatest between two places."""

    NONE = (float("-inf"), -1)

    def __init__(self, places: int):
        self.own = [self.NONE] * (places + 1)
        self.tree = [self.NONE] * (places + 1)

    def put(self, place: int, item: tuple[float, int]) -> None:
        """Set what stands at a place (from 1); an item that is no longer wanted gives way to ``NONE``."""
        own, tree = self.own, self.tree
        before, own[place] = own[place], item
        while place < len(tree):
            if item > tree[place]:
                tree[place] = item
            elif tree[place] == before:  # it was the greatest here, so look anew
                best, child, end = own[place], place - 1, place & (place - 1)
                while child > end:
                    best = max(best, tree[child])
                    child &= child - 1
                tree[place] = best
            else:
                break
            place += place & -place

    def best(self, low: int, high: int) -> tuple[float, int]:
        found = self.NONE
        while high >= low:
            if high & (high - 1) >= low - 1:
                found = max(found, self.tree[high])
                high &= high - 1
            else:
                found = max(found, self.own[high])
                high -= 1
        return found


def best_chains(here: np.ndarray, there: np.ndarray, least: float) -> list[list[int]]:
    """Chains of matches that move forward in both texts, best first, each match in one.

    ``here`` (ascending) and ``there`` are word places.  The match before lies at most
    LONGEST_GAP words back in both texts: the tree is asked for that stretch of the source
    alone, and matches further back in this text are taken out of it.  So a long chain
    further back never hides a nearer one.

    Neighbouring matches that are equally far apart in both texts count as one stretch,
    so an exact copy of any length is a single step.
    """
    on = np.diff(here)
    first = np.flatnonzero(np.concatenate(([True], (on != np.diff(there)) | (on > LONGEST_GAP))))
    last = np.concatenate((first[1:], [len(here)])) - 1
    inside = np.concatenate(([0.0], np.cumsum(np.minimum(on, SEED) - 2 * GAP_COST * on)))
    inside = (inside[last] - inside[first]).tolist()
    x, y, end_x, end_y = here[first].tolist(), there[first].tolist(), here[last].tolist(), there[last].tolist()
    places = np.unique(there[last])
    lows, highs = (np.searchsorted(places, there[first] - LONGEST_GAP) + 1).tolist(), np.searchsorted(places, there[first]).tolist()
    ranks, by_end = (np.searchsorted(places, there[last]) + 1).tolist(), np.argsort(here[last], kind="stable").tolist()
    score, before = [0.0] * len(x), [-1] * len(x)
    recent = _BestBetween(len(places))
    oldest = entered = 0
    for i in range(len(x)):
        while end_x[j := by_end[entered]] < x[i]:
            recent.put(ranks[j], (score[j] + GAP_COST * (end_x[j] + end_y[j]), j))
            entered += 1
        while x[i] - end_x[j := by_end[oldest]] > LONGEST_GAP:
            if recent.own[ranks[j]][1] == j:
                recent.put(ranks[j], recent.NONE)
            oldest += 1
        value, j = recent.best(lows[i], highs[i])
        start = float(SEED)
        if j >= 0:
            linked = value - GAP_COST * (x[i] + y[i]) + min(SEED, x[i] - end_x[j], y[i] - end_y[j])
            if linked > start:
                start, before[i] = linked, j
        score[i] = start + inside[i]
    used, chains = [False] * len(x), []
    for i in sorted(range(len(x)), key=score.__getitem__, reverse=True):
        if score[i] < least:
            break
        if used[i]:
            continue
        found = []
        while i >= 0 and not used[i]:
            used[i] = True
            found.append(range(first[i], last[i] + 1))
            i = before[i]
        chains.append(list(chain.from_iterable(found[::-1])))
    return chains


def _chained(matches: DataFrame, least_words: int) -> DataFrame:
    """Chains of the matches between each text and each text that had the seeds first.

    Rows without a ``source_id`` are stretches of a text, from ``first_word`` to the seed at
    ``last_word``, whose seeds all stand in earlier texts, whichever these are.
    """
    names = ["doc_id", "source_id", "word", "source_word", "start", "end", "source_start", "source_end", "long"]

    schema = pa.schema([("doc_id", pa.int64()), ("source_id", pa.int64()), *((c, pa.int32()) for c in (
        "start", "end", "source_start", "source_end", "margin", "first_word", "last_word"))])

    def rows(**columns: np.ndarray) -> pa.RecordBatch:
        n = len(columns["doc_id"])
        return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    def stretches(table: pa.Table) -> pa.RecordBatch:
        doc, word, long = (table[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "word", "long"))
        doc, word = doc[~long], word[~long]
        order = np.lexsort((word, doc))
        doc, word = doc[order], word[order]
        edges = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (word[1:] - word[:-1] > NEAR), [True]))) if len(doc) else np.zeros(1, int)
        first, last = edges[:-1], edges[1:] - 1
        enough = word[last] - word[first] + SEED >= least_words
        return rows(doc_id=doc[first][enough], first_word=word[first][enough], last_word=word[last][enough])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chains(table: pa.Table) -> pa.RecordBatch:
            columns = {name: table[name].to_numpy(zero_copy_only=False) for name in names}
            doc, source, word, long = (columns[c] for c in ("doc_id", "source_id", "word", "long"))
            apart = (doc[1:] != doc[:-1]) | (source[1:] != source[:-1]) | (word[1:] - word[:-1] > LONGEST_GAP)
            edges = np.flatnonzero(np.concatenate(([True], apart, [True])))
            worth = np.logical_or.reduceat(long, edges[:-1]) | (word[edges[1:] - 1] - word[edges[:-1]] + SEED >= least_words)
            ends = []
            for a, b in zip(edges[:-1][worth], edges[1:][worth]):
                kept: list[tuple[int, int]] = []  # repeated lines match in many ways; one that lies within a better one adds nothing
                for found in best_chains(word[a:b], columns["source_word"][a:b], SEED):
                    i, j = a + found[0], a + found[-1]
                    near = 0 if word[j] - word[i] + SEED >= least_words else LONGEST_GAP  # a lone seed beside it is reached by aligning
                    if any(start - near <= word[i] and word[j] <= end + near for start, end in kept):
                        continue
                    if word[j] - word[i] + SEED >= least_words or long[[a + f for f in found]].any():
                        ends.append((i, j, word[j] - word[i] + SEED))
                        kept.append((word[i], word[j]))
            first, last, n_words = np.array(ends, np.int64).reshape(-1, 3).T
            return rows(
                doc_id=doc[first], source_id=source[first], start=columns["start"][first], end=columns["end"][last],
                source_start=columns["source_start"][first], source_end=columns["source_end"][last],
                margin=np.maximum((columns["end"][last] - columns["start"][first]) // n_words * MARGIN_WORDS, MARGIN).astype(np.int32))

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
            doc = table["doc_id"].to_numpy()
            full = int(np.argmax(doc == doc[-1])) if len(doc) else 0
            rest = table.slice(full)
            if full:
                yield from (chains(table.slice(0, full)), stretches(table.slice(0, full)))
        if rest is not None and len(rest):
            yield from (chains(rest), stretches(rest))

    ordered = matches.select(*names).repartition("doc_id").sortWithinPartitions("doc_id", "source_id", "word")
    return ordered.mapInArrow(link, "doc_id long, source_id long, start int, end int, source_start int, source_end int, margin int, first_word int, last_word int")


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray, list[int]]:
    starts, ends, (hashes,), _ = scan(np.frombuffer(text, np.uint8), np.array([0, len(text)]), ALPHANUMERIC)
    return starts, ends, hashes.tolist()


def _common_words(here: list[int], there: list[int]) -> int:
    """How many words from the first on belong to the passage in both texts.

    Words are compared in pairs; a word changed, left out or added costs two equal ones,
    and the passage ends where its score was highest.
    """
    i = j = best = score = reached = 0
    while i < len(here) and j < len(there) and score > best - 6:
        if here[i] == there[j]:
            i, j, score = i + 1, j + 1, score + 1
            if score > best:
                best, reached = score, i
            continue
        score -= 2
        if i + 1 < len(here) and here[i + 1] == there[j]:
            i += 1
        elif j + 1 < len(there) and here[i] == there[j + 1]:
            j += 1
        else:
            i, j = i + 1, j + 1
    return reached


def _aligned(chains: DataFrame, documents: DataFrame, words: int) -> DataFrame:
    """Passages of at least ``words`` words, with exact ends in bytes."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                begin, end = row["start"] - row["lead"], row["end"] - row["lead"]
                starts, ends, here = _words(row["here"])
                a, b = int(np.searchsorted(starts, begin)), int(np.searchsorted(ends, end)) + 1
                other_starts, other_ends, there = _words(row["there"])
                c = int(np.searchsorted(other_starts, row["source_start"] - row["source_lead"]))
                d = int(np.searchsorted(other_ends, row["source_end"] - row["source_lead"])) + 1
                first = row["lead"] > 0  # a cut may go through the word at either edge
                last = len(here) - (len(row["here"]) == row["end"] - row["lead"] + row["margin"])
                a -= _common_words(here[first:a][::-1], there[:c][::-1])
                b += _common_words(here[b:last], there[d:])
                rows.append((b - a, row["lead"] + int(starts[a]), row["lead"] + int(ends[b - 1])))
            n, start, end = zip(*rows) if rows else ((), (), ())
            found = pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source_id"], pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(n, pa.int64())],
                ["doc_id", "source_id", "start", "end", "n_words"])
            yield found.filter(pa.array([x >= words for x in n], pa.bool_()))

    involved = stored(chains.select(F.explode(F.array("doc_id", "source_id")).alias("doc_id")).distinct(), "texts-with-passages")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    texts = texts.where("text is not null").join(broadcast_if_small(involved), "doc_id", "left_semi")

    def cut(rows: DataFrame, key: str, start: str, end: str, lead: str, name: str) -> DataFrame:
        first = F.greatest(F.col(start) - F.col("margin"), F.lit(0))
        return rows.join(texts.select(F.col("doc_id").alias(key), "text"), key).select(
            *rows.columns, first.alias(lead), F.substring("text", first + 1, F.col(end) - first + F.col("margin")).alias(name))

    rows = cut(cut(chains, "source_id", "source_start", "source_end", "source_lead", "there"), "doc_id", "start", "end", "lead", "here")
    return rows.mapInArrow(align, "doc_id long, source_id long, start long, end long, n_words long")


def repeated_passages(documents: DataFrame, words: int = 50) -> DataFrame:
    """Passages of at least ``words`` words that a text shares with one of lower doc_id.

    Words are runs of letters and digits, with A-Z in lower case; single words may differ.
    Returns one row per passage: ``doc_id``, ``source_id`` (the first document that has
    it), ``start`` and ``end`` (UTF-8 byte offsets in the text of ``doc_id``) and ``n_words``.

    Each seed leads to its first document only, so a passage in n documents gives about
    n - 1 rows.  Where fragments of a passage stand in several earlier documents, rows may
    overlap; every run of ``words`` equal words is within a row.  Null, empty and shorter texts have none; a passage repeated in one document
    alone does not count.  Rows with a null doc_id are left out, and rows with equal
    doc_id are one document.  Other columns are ignored.
    """
    ids = _seeds(documents).groupBy("seed").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = documents.sparkSession.sparkContext.broadcast(mark(ids.where("first < last").select("seed")))
    with scratch(documents.sparkSession):
        seeds = stored(_seeds(documents, shared), "seeds")
        place = F.struct("doc_id", "word", "start", "end")
        first = seeds.groupBy("seed").agg(F.min(place).alias("first"), F.max("doc_id").alias("last"))
        first = stored(first.where("first.doc_id < last").select("seed", "first"), "shared-seeds")
        matches = seeds.join(first, "seed").where("doc_id > first.doc_id").select(
            "doc_id", "word", "start", "end", "long", F.col("first.doc_id").alias("source_id"), F.col("first.word").alias("source_word"),
            F.col("first.start").alias("source_start"), F.col("first.end").alias("source_end"))
        linked = stored(_chained(matches, words - 2 * NEAR), "chains", keep=True)
    stretches = linked.where("source_id is null").select("doc_id", "first_word", "last_word")
    found = stored(_aligned(linked.where("source_id is not null").drop("first_word", "last_word"), documents, words).distinct(), "passages")
    return found.unionByName(_whole_runs(documents, shared, stretches, found, words))


def without_repeated_passages(documents: DataFrame, words: int = 50) -> DataFrame:
    """Cut each passage that an earlier document has; all documents and columns stay, whatever their names."""
    with scratch(documents.sparkSession):
        cuts = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts")
        found = stored(repeated_passages(documents, words).groupBy("doc_id").agg(cuts), "cuts", keep=True)
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("row"))  # so that no column can clash
    text = F.col("row.text").cast("binary")
    kept = F.aggregate(
        "cuts", F.struct(F.lit("").cast("binary").alias("text"), F.lit(0).cast("long").alias("at")),
        lambda done, cut: F.struct(
            F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.greatest(cut["start"] - done["at"], F.lit(0)).cast("int"))).alias("text"),
            F.greatest(done["at"], cut["end"]).alias("at")),
        lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.octet_length(text))).cast("string"))
    joined = rows.join(found.withColumnRenamed("doc_id", "id"), "id", "left")
    changed = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(*[(changed if c == "text" else F.col("row").getField(c)).alias(c) for c in documents.columns])
