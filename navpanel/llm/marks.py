"""Bit tables of a fixed size that rule out most hashes that are not in a large set."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The tables have two to the power of this many bits (16 MB).
MARKS = 27


def mark(hashes: DataFrame) -> np.ndarray:
    """A table of 2**MARKS bits with one set for each hash: bounded, however many there are."""
    place = F.col(hashes.columns[0]).bitwiseAND((1 << MARKS) - 1)
    bits = hashes.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast({hashes.columns[0]} & 63 as int))")).alias("bits"))
    found, marks = bits.toArrow(), np.zeros(1 << MARKS - 6, np.int64)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy()
    return marks.view(np.uint64)


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those marked; never false for one that is."""
    place = hashes & np.uint64((1 << MARKS) - 1)
    return (marks[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
