"""Join near-duplicate texts by the Jaccard similarity of their word shingles.

Every text becomes a sorted array of shingle hashes and a parity bitmap.  Two sets
that reach the threshold must share one of their few rarest shingles, so texts meet
in tiles of one such shingle and one band of set sizes.  In a tile the differing
bits of two bitmaps bound the overlap from above; only pairs that could still reach
the threshold have their sorted arrays intersected.

Copies meet as one set, and a first round joins each set to one leader per tile: the
set that meets most others, as the original of many near copies does.  What that round
connects needs no further comparison, so a large group of near copies costs about one
comparison per member instead of one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpanel.llm.components import components
from navpanel.llm.marks import mark, marked
from navpanel.llm.shared import scratch, stored
from navpanel.llm.words import BLANK_SEPARATED, scan, sequence_hashes, slices, text_bytes
from navpanel.session import broadcast_if_small

#: Shingle frequencies are kept for this many hash buckets, whatever the corpus size.
BUCKETS = 1 << 18
#: Sets of one tile are compared in blocks of about this many.
BLOCK = 2000
#: Bytes of text that a worker turns into sets at a time.
SLICE = 1 << 20

SETS = "doc_id long, n_shingles long, set_key long, bits binary, shingles binary"


def _pack(hashes: np.ndarray) -> bytes:
    """Sorted 64-bit hashes as their upper five bytes each, which keep the order."""
    return np.ascontiguousarray(hashes[:, None].view(np.uint8).reshape(-1, 8)[:, 3:]).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    hashes = np.zeros((len(packed) // 5, 8), np.uint8)
    hashes[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return hashes.view(np.uint64).ravel()


def _bitmap(hashes: np.ndarray) -> bytes:
    """Parity of the hashes that fall on each bit, with at least two bits per hash.

    Sets that differ in d elements differ in at most d bits.
    """
    width = max(256, 1 << int(2 * len(hashes) - 1).bit_length())
    return np.packbits(np.bincount(hashes & np.uint64(width - 1), minlength=width) & 1).tobytes()


def shingle_sets(documents: DataFrame, words: int, then: Callable | None = None, schema: str = SETS) -> DataFrame:
    """``n_shingles``, set key, bitmap and packed shingles of each text (schema ``SETS``).

    ``then`` goes on with these batches in the same worker and gives rows of ``schema``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(batch, size=SLICE) for batch in batches):
            data, offsets = text_bytes(batch["text"])
            _, _, (hashes,), firsts = scan(data, offsets, BLANK_SEPARATED)
            sizes, keys, bits, shingles = [], [], [], []
            for a, b in zip(firsts[:-1], firsts[1:]):
                found = np.unique(sequence_hashes(hashes[a:b], min(words, int(b - a)))) if b > a else hashes[:0]
                sizes.append(len(found))
                keys.append(int((found * (found | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)))
                bits.append(_bitmap(found) if len(found) else b"")
                shingles.append(_pack(found))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(bits, pa.binary()), pa.array(shingles, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "bits", "shingles"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow((lambda batches: then(read(batches))) if then else read, schema)


def _bucket_counts(documents: DataFrame, words: int) -> np.ndarray:
    """Number of shingles of all sets in each hash bucket: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount(_unpack(b"".join(batch["shingles"].to_pylist())) >> np.uint64(22), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = shingle_sets(documents, words, count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.uint64)
    counts[found["bucket"]] = np.minimum(found["n"], (1 << 24) - 1)
    return counts


def _rare_shingles(documents: DataFrame, words: int, percent: int, counts: Broadcast, wanted: Broadcast | None = None) -> DataFrame:
    """The shingles of each set of which two similar sets must share at least one.

    With all shingles in one order, rarest first, a set of n can miss at most
    n - ceil(n * percent / 100) of its own shingles in a similar set.  ``wanted`` is a
    table of marks that leaves out most other shingles.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = counts.value << np.uint64(40)
        for batch in batches:
            chosen, sizes = [np.zeros(0, np.uint64)], []
            for packed in batch["shingles"]:
                hashes = _unpack(packed.as_py())
                needed = len(hashes) + (-percent * len(hashes)) // 100 + 1
                ordered = hashes | frequency[hashes >> np.uint64(22)]
                chosen.append(np.partition(ordered, needed - 1)[:needed] if needed < len(hashes) else ordered)
                sizes.append(len(chosen[-1]))
            shingle = np.concatenate(chosen) & np.uint64((1 << 40) - 1)
            found = pa.RecordBatch.from_arrays(
                [pa.array(shingle.view(np.int64))] + [pa.array(np.repeat(batch[c].to_numpy(), sizes)) for c in ("set_key", "n_shingles")],
                ["shingle", "set_key", "n_shingles"],
            )
            yield found if wanted is None else found.filter(pa.array(marked(wanted.value, shingle)))

    return shingle_sets(documents, words, choose, "shingle long, set_key long, n_shingles long")


@dataclass
class _Sets:
    """The sets of all texts: keys and bitmaps are stored, shingles are read anew where needed.

    Storing all shingles would take more room than the texts.
    """

    documents: DataFrame
    words: int
    keys: DataFrame  # doc_id, n_shingles, set_key, bits

    def bitmaps(self, wanted: DataFrame) -> DataFrame:
        """``n_shingles`` and ``bits`` of each set key in ``wanted``."""
        found = self.keys.join(broadcast_if_small(wanted), "set_key", "left_semi")
        return found.groupBy("set_key").agg(F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"))

    def shingles(self, wanted: DataFrame) -> DataFrame:
        """``shingles`` of each set key in ``wanted``, read from one text that has the set."""
        wanted = broadcast_if_small(wanted)
        holders = self.keys.join(wanted, "set_key", "left_semi").groupBy("set_key").agg(F.min("doc_id").alias("holder"))
        holders = broadcast_if_small(holders.select("holder").distinct())
        texts = self.documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        texts = texts.join(holders, F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
        found = shingle_sets(texts, self.words).select("set_key", "shingles").join(wanted, "set_key", "left_semi")
        return found.groupBy("set_key").agg(F.first("shingles").alias("shingles"))


def _tiles(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Sets by rare shingle, for shingles that different sets share.

    Most rare shingles of near copies stand in exactly the same sets.  Any one of them
    brings these sets together, so of shingles with equal members only the least stays.
    """
    context = documents.sparkSession.sparkContext
    counts = context.broadcast(_bucket_counts(documents, words))
    members = [F.count(F.lit(1)).alias("members"), F.min("set_key").alias("x"), F.max("set_key").alias("y"),
               F.sum(F.hash("set_key").cast("long")).alias("p"), F.sum(F.hash("set_key", F.lit(1)).cast("long")).alias("q")]
    met = _rare_shingles(documents, words, percent, counts).groupBy("shingle").agg(*members).where("x < y")
    kept = met.groupBy("members", "x", "y", "p", "q").agg(F.min("shingle").alias("shingle")).select("shingle", "members")
    kept = stored(kept, "kept-shingles")
    rare = _rare_shingles(documents, words, percent, counts, context.broadcast(mark(kept.select("shingle"))))
    return rare.join(kept, "shingle").distinct()


def _possible(pairs: DataFrame, sets: _Sets, percent: int) -> DataFrame:
    """Of the pairs (a, b) of set keys, those whose bitmaps leave the threshold possible."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.stack([batch[c].to_numpy() for c in ("a_size", "b_size")], axis=1).ravel()
            bits = list(chain.from_iterable(zip(batch["a_bits"].to_pylist(), batch["b_bits"].to_pylist())))
            row = np.arange(len(bits))
            first, _ = _tile_pairs([row // 2, size, row, row >= 0], bits, percent)  # each pair is a tile of its own
            yield batch.select(["a", "b"]).take(pa.array(first // 2))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    bitmaps = stored(sets.bitmaps(wanted), "compared-bitmaps")
    for key in ("a", "b"):
        pairs = pairs.join(bitmaps.select(F.col("set_key").alias(key), F.col("n_shingles").alias(f"{key}_size"), F.col("bits").alias(f"{key}_bits")), key)
    return pairs.select("a", "b", "a_size", "b_size", "a_bits", "b_bits").mapInArrow(bound, "a long, b long")


def _similar(pairs: DataFrame, sets: _Sets, percent: int) -> DataFrame:
    """Of the pairs (a, b) of set keys, those that reach the threshold exactly."""

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch["left"], batch["right"]):
                x, y = x.as_py(), y.as_py()
                total = (len(x) + len(y)) // 5
                both = np.concatenate((_unpack(x), _unpack(y)))
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                kept.append(100 * common >= percent * (total - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    arrays = stored(sets.shingles(wanted), "compared-sets")
    left = arrays.select(F.col("set_key").alias("a"), F.col("shingles").alias("left"))
    right = arrays.select(F.col("set_key").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(intersect, "a long, b long")


def _tile_pairs(rows: list[np.ndarray], bits: list[bytes], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs in each tile whose bitmaps leave the threshold possible.

    Row i is compared with row i + 1, then i + 2, and so on to the end of its tile,
    for all tiles at once.  A wider bitmap is folded to the width of the other.
    """
    tile, size, label, home = rows
    last = np.searchsorted(tile, tile, side="right")
    widths = np.array([len(b) for b in bits])
    folded: dict[int, np.ndarray] = {}
    for width in np.unique(widths):
        table = np.zeros((len(bits), width // 8), np.uint64)
        for i in np.flatnonzero(widths >= width):
            table[i] = np.bitwise_xor.reduce(np.frombuffer(bits[i], np.uint64).reshape(-1, width // 8), axis=0)
        folded[int(width)] = table
    active, step, found = np.arange(len(tile)), 0, []
    while len(active := active[active + step + 1 < last[active]]):
        step += 1
        other = active + step
        total = size[active] + size[other]
        close = (label[active] != label[other]) & (home[active] | home[other])
        close &= 100 * np.minimum(size[active], size[other]) >= percent * np.maximum(size[active], size[other])
        x, y, total = active[close], other[close], total[close]
        width = np.minimum(widths[x], widths[y])
        for w in np.unique(width):
            of = width == w
            differ = np.bitwise_count(folded[int(w)][x[of]] ^ folded[int(w)][y[of]]).sum(axis=1, dtype=np.int64)
            possible = (100 + percent) * (total[of] - differ) >= 2 * percent * total[of]
            found.append((x[of][possible], y[of][possible]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _unconnected_pairs(shared: DataFrame, labels: DataFrame, sets: _Sets, percent: int) -> DataFrame:
    """Pairs that meet in a tile, carry different labels and pass the bitmap bound."""
    labelled = shared.join(labels, shared["set_key"] == labels["node"], "left").select(
        "shingle", "set_key", "n_shingles", F.coalesce("component", "set_key").alias("label")
    )
    mixed = labelled.groupBy("shingle").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    mixed = mixed.where("x < y").select("shingle", blocks.alias("blocks"))
    band = F.floor(F.log("n_shingles") / np.log(100 / percent)).cast("int")
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    cell = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(
        F.least(i, "block").alias("i"), F.greatest(i, "block").alias("j"))))
    near = F.explode(F.array(F.struct(F.col("band").alias("tile_band"), F.lit(True).alias("home")),
                             F.struct((F.col("band") + 1).alias("tile_band"), F.lit(False).alias("home"))))
    tiles = (
        labelled.join(mixed, "shingle")
        .withColumns({"band": band, "block": block})
        .select("*", cell.alias("cell")).select("*", near.alias("near"))
        .select(F.xxhash64("shingle", "near.tile_band", "cell").alias("tile"), "near.home", "set_key", "n_shingles", "label")
    )
    fields = ["tile", "n_shingles", "label", "home", "set_key", "bits"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(table: pa.Table) -> pa.RecordBatch:
            x, y = _tile_pairs([table[c].to_numpy() for c in fields[:4]], table["bits"].to_pylist(), percent)
            key = table["set_key"].to_numpy()
            both = np.unique(np.sort(np.stack((key[x], key[y]), axis=1), axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
            tile = table["tile"].to_numpy()
            full = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
            rest = table.slice(full)
            if full:
                yield pairs(table.slice(0, full))
        if rest is not None and len(rest):
            yield pairs(rest)

    single = tiles.groupBy("tile").agg(F.count("*").alias("rows"), F.max("home").alias("any")).where("rows > 1 and any")
    tiles = stored(tiles.join(single, "tile", "left_semi"), "mixed-tiles")
    tiles = tiles.join(sets.bitmaps(tiles.select("set_key").distinct()).drop("n_shingles"), "set_key").select(*fields)
    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a long, b long").distinct()


def jaccard_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked by shingle sets with at least ``percent`` % similarity.

    Words stand between white space, with A-Z in lower case.  A text's set holds its
    distinct runs of ``words`` words; a text with fewer words is one run, and a text
    without words (or null) has an empty set and no links.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size) and
    ``component_id``, the least doc_id that links reach, its own included.  Equal
    texts get equal components; rows that share a doc_id are treated as separate
    texts.  Other columns are ignored.  An empty table gives an empty result.
    """
    keys = stored(shingle_sets(documents, words).select("doc_id", "n_shingles", "set_key", "bits"), "set-keys")
    sets = _Sets(documents, words, keys)
    shared = stored(_tiles(documents, words, percent), "shared-shingles")

    band = F.floor(F.log("n_shingles") / np.log(100 / percent)).alias("band")
    central = shared.groupBy("set_key").agg(F.sum("members").alias("met"))
    banded = shared.join(central, "set_key").select("shingle", band, "met", F.col("set_key").alias("a"))
    leaders = banded.groupBy("shingle", "band").agg(F.max_by("a", F.struct("met", "a")).alias("b"))
    pair = F.struct(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).alias("pair")
    first = banded.join(leaders, ["shingle", "band"]).where("a != b").select(pair).select("pair.*").distinct()
    first = stored(_possible(stored(first, "leader-pairs"), sets, percent), "possible-pairs")
    links = stored(_similar(first, sets, percent), "leader-links")
    labels = stored(components(links, "a", "b"), "leader-groups")

    pairs = stored(_unconnected_pairs(shared, labels, sets, percent), "tile-pairs")
    links = stored(links.unionByName(_similar(pairs, sets, percent)), "links")
    labels = components(links, "a", "b").withColumnRenamed("node", "set_key")

    named = keys.drop("bits").join(labels, "set_key", "left")
    named = stored(named.withColumn("component", F.coalesce("component", "set_key")), "grouped-sets")
    least = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return named.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")
    )


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least doc_id."""
    with scratch(documents.sparkSession):
        groups = jaccard_groups(documents, words, percent)
        extra = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "extra-copies", keep=True)
    return documents.join(broadcast_if_small(extra), "doc_id", "left_anti")
