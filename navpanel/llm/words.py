"""Hash the words of whole Arrow text columns with numpy, piece by piece.

Texts are scanned as UTF-8 bytes, so a word is a run of bytes of an *alphabet*
(256 codes, 0 for bytes between words).  The hash of any stretch of bytes comes
from running sums, so whole words and their prefixes cost the same few array
operations.  Only ``PIECE`` bytes are expanded at a time, however long a text is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

PIECE = 1 << 18

_GOLDEN = 0x9E3779B97F4A7C15
_BASE = 0x5851F42D4C957F2D  # odd, so that it has an inverse modulo 2**64


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def alphabet(is_word: Callable[[int], bool]) -> np.ndarray:
    """Random codes of the word bytes; capital A-Z get the codes of a-z."""
    codes = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_GOLDEN)) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[[not is_word(b) for b in range(256)]] = 0
    return codes


#: Words are what stands between blanks, tabs and line ends.
BLANK_SEPARATED = alphabet(lambda b: not (b == 32 or 9 <= b <= 13))
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = alphabet(lambda b: b >= 128 or chr(b).isalnum())


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _tables_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; longer tables only for words beyond a piece."""
    size = max(PIECE + 1, n + 1)
    if size not in _tables:
        _tables.clear()
        _tables[size] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _tables[size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


Span = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def whole(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return starts, ends


def prefix(length: int) -> Span:
    return lambda starts, ends: (starts, np.minimum(starts + length, ends))


def suffix(length: int) -> Span:
    return lambda starts, ends: (np.maximum(ends - length, starts), ends)


def scan(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, spans: tuple[Span, ...] = (whole,)):
    """Start, end and span hashes of every word, in text order.

    Returns ``(starts, ends, hashes, firsts)``: byte positions, one hash array for
    each span, and the index of each text's first word (one more entry than texts).
    A word never runs on from one text into the next.
    """
    found: list[tuple[np.ndarray, ...]] = []
    begin, total = 0, len(data)
    breaks = np.zeros(total + 1, bool)
    breaks[offsets] = True
    while begin < total:
        end = min(begin + PIECE, total)
        while end < total and codes[data[end]] and codes[data[end - 1]] and not breaks[end]:
            tail = np.flatnonzero((codes[data[max(begin, end - 4096) : end]] == 0) | breaks[max(begin, end - 4096) : end])
            if len(tail) and max(begin, end - 4096) + tail[-1] > begin:
                end = max(begin, end - 4096) + int(tail[-1])
                break
            end = min(end + PIECE, total)
        values = codes[data[begin:end]]
        inside = values != 0
        cut = breaks[begin : end + 1]
        starts = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate(([False], inside[:-1]))))
        ends = np.flatnonzero(inside & (cut[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        powers, inverses = _tables_for(end - begin)
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(values * powers[: end - begin], out=sums[1:])
        hashes = []
        for span in spans:
            a, b = span(starts, ends)
            hashes.append(mix((sums[b] - sums[a]) * inverses[a] + (b - a).astype(np.uint64)))
        found.append((starts + begin, ends + begin, *hashes))
        begin = end
    if not found:
        empty = np.zeros(0, np.int64)
        return empty, empty, [np.zeros(0, np.uint64) for _ in spans], np.zeros(len(offsets), np.int64)
    columns = [np.concatenate(x) for x in zip(*found)]
    return columns[0], columns[1], columns[2:], np.searchsorted(columns[0], offsets)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; the last ``length - 1`` have none."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    sums, size = words, 1
    for bit in f"{length:b}"[1:]:  # sums of twice as many words come from two neighbouring ones
        sums, size = sums[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + sums[size:], 2 * size
        if bit == "1":
            sums, size = sums[:-1] * np.uint64(_BASE) + words[size:], size + 1
    return mix(sums + np.uint64(length))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 4 << 20):
    """Cut a batch into slices of about ``size`` bytes of text; a longer text comes alone."""
    offsets = text_bytes(batch[column])[1]
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last
