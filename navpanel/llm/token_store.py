"""Keep the token ids of a corpus as bit planes, compressed and indexed by block.

A store is a folder with the Parquet tables ``blocks`` and ``segments``.  The ids of all
documents follow each other in ascending order of doc_id, cut into blocks of fixed size.
In each block the ids are transposed: plane b holds bit (or byte) b of every id.  High
planes are nearly constant, so each plane is compressed on its own with zstandard.

``blocks`` is also the chunk index: next to its planes a block has its segment, place,
number of ids and the documents that start in it.  One task writes a segment, in order;
``segments`` adds how many ids come before each, so any stretch of ids can be found by
reading only the small columns.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navpanel.llm.words import BLANK_SEPARATED, scan, slices, text_bytes

#: Token ids of a block.
BLOCK = 1 << 16
#: Texts are encoded in pieces of about this many bytes.
PIECE = 1 << 21
#: Words whose ids are remembered, at most, but for those of one piece.
REMEMBERED = 2_000_000
#: Bits that a plane takes from each id: 1 for bit planes, 8 for byte planes.
PLANE_BITS = 8

_KINDS = {"long": pa.int64(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary()}

#: 1 for letters and digits, 2 for punctuation but the apostrophe, 3 for the first byte of a
#: Latin letter with a mark, and 0 for all others.
_KINDS_OF_BYTES = np.array(
    [1 if chr(b).isalnum() and b < 128 else 2 if 32 < b < 127 and b != 39 else 3 if 0xC3 <= b <= 0xC8 else 0 for b in range(256)], np.uint8)

BLOCKS = "segment int, block int, n_ids int, doc_ids array<long>, starts array<int>, plane_bits int, planes array<binary>"


def to_planes(ids: np.ndarray, plane_bits: int = PLANE_BITS) -> list[bytes]:
    """The planes of unsigned 32-bit ids, lowest first, without the highest empty ones."""
    rows = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(rows, axis=1, bitorder="little").T, axis=1)
    else:
        planes = rows.T
    used = -(-int(ids.max(initial=0)).bit_length() // plane_bits)
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(np.ascontiguousarray(plane).data) for plane in planes[:used]]


def from_planes(planes: Iterable[bytes], n: int, plane_bits: int = PLANE_BITS) -> np.ndarray:
    """The ids whose planes :func:`to_planes` gave."""
    expand, rows = zstandard.ZstdDecompressor().decompress, np.zeros((32 // plane_bits, n), np.uint8)
    for i, plane in enumerate(planes):
        data = np.frombuffer(expand(plane), np.uint8)
        rows[i] = np.unpackbits(data, count=n) if plane_bits == 1 else data
    if plane_bits == 1:
        rows = np.packbits(rows, axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class _WordEncoder:
    """Encodes texts word by word, and each distinct word once.

    Tokens of a vocabulary that drops white space never reach beyond a word, nor from
    letters or digits to the punctuation beside them, so the ids of a text are those of its
    parts.  The parts are found and looked up as whole arrays; only new ones, in lower
    case, go to the tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [word.ids for word in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        places = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32)))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.places, self.sizes = (
            np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.places, places), (self.sizes, sizes)))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Offsets of the texts and of all places between a letter or digit and a punctuation mark."""
        raw = data.tobytes()
        if any(token in raw for token in self.special):
            return offsets
        kind = _KINDS_OF_BYTES[data]
        lead = np.flatnonzero(kind == 3)
        other = (data[lead] == 0xC3) & (data[lead + 1] & 0xDF == 0x97)  # times and divided by are no letters
        other |= (data[lead] == 0xC4) & (data[lead + 1] == 0xB0)  # a dotted capital I gives a mark of its own
        kind[lead] = kind[lead + 1] = ~other
        return np.union1d(offsets, np.flatnonzero(kind[1:] + kind[:-1] == 3) + 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's begin and end."""
        data, offsets = text_bytes(texts)
        starts, ends, (hashes,), _ = scan(data, self._cuts(data, offsets), BLANK_SEPARATED)
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        known = np.isin(distinct, self.hashes, assume_unique=True)
        if len(self.hashes) + len(distinct) > REMEMBERED:
            self._forget()
            known[:] = False
        new = first[~known]
        raw = data.tobytes()
        self._learn(distinct[~known], [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
        at = np.searchsorted(self.hashes, distinct)
        places, sizes = self.places[at][word], self.sizes[at][word]
        before = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(before[-1]) + np.repeat(places - before[:-1], sizes)]
        return ids, before[np.searchsorted(starts, offsets)]


_encoders: dict[str, _WordEncoder] = {}


def _encoder(definition: str) -> _WordEncoder:
    """The encoder of this worker process, with the words that its earlier tasks met."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = _WordEncoder(definition)
    return _encoders[definition]


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[int | None]]]:
    """Texts of a bounded size with the ids of the documents that begin there.

    A longer text comes alone, in parts that end with whole words.
    """
    for some in slices(batch, size=PIECE):
        text, doc_ids = some["text"], some["doc_id"].to_pylist()
        if len(some) > 1 or not text[0].is_valid or len(text[0].as_py()) <= PIECE:
            yield text, doc_ids
            continue
        text, at = text[0].as_py(), 0
        while at < len(text):
            cut = text.find(" ", at + PIECE)
            cut = len(text) if cut < 0 else cut
            yield pa.array([text[at:cut]]), [] if at else doc_ids
            at = cut


class _Segment:
    """Gathers the ids of one task and gives them out in full blocks."""

    def __init__(self, number: int, plane_bits: int):
        self.number, self.plane_bits, self.blocks = number, plane_bits, 0
        self.held, self.n, self.docs = [], 0, []

    def start(self, doc_id: int | None) -> None:
        self.docs.append((doc_id, self.n))

    def add(self, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append(ids)
        self.n += len(ids)
        while self.n >= BLOCK:
            yield self.block(BLOCK)

    def block(self, size: int) -> pa.RecordBatch:
        ids = np.concatenate(self.held)
        ids, self.held = ids[:size], [ids[size:]]
        here = [d for d in self.docs if d[1] < size]
        self.docs = [(doc, at - size) for doc, at in self.docs[len(here) :]]
        self.n -= size
        self.blocks += 1
        values = [self.number, self.blocks - 1, size, [d[0] for d in here], [d[1] for d in here], self.plane_bits, to_planes(ids, self.plane_bits)]
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], [c.split()[0] for c in BLOCKS.split(", ")])


def write_tokens(documents: DataFrame, tokenizer_file: str, end_id: int, path: str, plane_bits: int = PLANE_BITS) -> None:
    """Encode every whole text, each followed by ``end_id``, and store the ids below ``path``.

    The tokenizer must drop white space, so that long texts can be encoded in pieces.  Null
    and empty texts have the end id alone.  Rows with a null doc_id come first; rows that
    share a doc_id are documents of their own, in order of their texts.  Other columns are
    ignored, and an empty table gives a store without blocks.

    Ranges of doc_id are dealt to tasks, so nothing but the texts is shuffled, once, and a
    lost task is repeated alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the other cores have tasks of their own
        encoder, end = _encoder(definition.value), np.array([end_id], np.uint32)
        segment, open_ = _Segment(TaskContext.get().partitionId(), plane_bits), False
        for texts, doc_ids in chain.from_iterable(map(_pieces, batches)):
            ids, edges = encoder.encode(texts)
            if not doc_ids:  # the last document goes on
                yield from segment.add(ids)
            for doc_id, a, b in zip(doc_ids, edges, edges[1:]):
                if open_:
                    yield from segment.add(end)
                segment.start(doc_id)
                open_ = True
                yield from segment.add(ids[a:b])
        if open_:
            yield from segment.add(end)
        if segment.n:
            yield segment.block(segment.n)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCKS).write.option("compression", "uncompressed").parquet(f"{path}/blocks")
    blocks = documents.sparkSession.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.groupBy("segment").agg(F.sum(F.col("n_ids").cast("long")).alias("n_ids"))
    before = F.sum("n_ids").over(Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1))  # one row for each task
    sizes.select("segment", "n_ids", F.coalesce(before, F.lit(0).cast("long")).alias("first")).coalesce(1).write.parquet(f"{path}/segments")


def read_tokens(spark: SparkSession, path: str, use, schema: str) -> DataFrame:
    """Rows ``use(doc_id, start, parts)`` of every document of a store.

    ``start`` counts the ids of all documents before, and ``parts`` gives the document's
    ids as one array for each block it reaches into, so a document of any length is read
    with the memory of a block.  ``use`` must read all parts.  ``schema`` names its columns,
    each a long, double, string or binary.  Only compressed blocks are
    shuffled, to have those of a segment in order.
    """
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    segments = spark.read.schema("segment int, n_ids long, first long").parquet(f"{path}/segments").select("segment", "first")
    ordered = blocks.join(F.broadcast(segments), "segment").repartition("segment").sortWithinPartitions("segment", "block")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple | None, np.ndarray]]:
        """The ids in order; a document's first stretch comes with its (doc_id, start)."""
        segment, place = None, 0
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["segment"] != segment:
                    segment, place = row["segment"], row["first"]
                ids = from_planes(row["planes"], row["n_ids"], row["plane_bits"])
                edges = [*row["starts"], len(ids)]
                if edges[0]:
                    yield None, ids[: edges[0]]
                for doc_id, a, b in zip(row["doc_ids"], edges, edges[1:]):
                    yield (doc_id, place + a), ids[a:b]
                place += len(ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following, rows = stretches(batches), []
        head = next(following, None)

        def parts() -> Iterator[np.ndarray]:
            nonlocal head
            yield head[1]
            while (head := next(following, None)) is not None and head[0] is None:
                yield head[1]

        while head is not None:
            rows.append(use(*head[0], parts()))
            if len(rows) == 10_000 or head is None:
                yield pa.RecordBatch.from_arrays([pa.array(c, _KINDS[kind]) for c, kind in zip(zip(*rows), kinds)], names)
                rows = []

    return ordered.mapInArrow(read, schema)


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in a store.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """

    def digest(doc_id: int | None, start: int, parts: Iterator[np.ndarray]) -> tuple[int | None, int, int, int]:
        n = crc = 0
        for ids in parts:
            n, crc = n + len(ids), zlib.crc32(ids.astype("<u4").data, crc)
        return doc_id, start, n, crc

    return read_tokens(spark, path, digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
