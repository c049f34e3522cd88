"""Calendar expressions: quarter ends, labels and the dates written in file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_COMPACT = r"^[0-9]{8}$"
_INDEX_NAME = r"(?:^|/)([0-9]{4})-QTR([1-4])\.tsv$"
_ARCHIVE_NAME = r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$"


def quarter_end(d: Column) -> Column:
    """Last day of the calendar quarter holding date ``d``."""
    return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))


def iso_date(s: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; anything else, or an invalid day, is null."""
    return F.when(s.rlike(_ISO), F.try_to_date(s, "yyyy-MM-dd"))


def compact_date(s: Column) -> Column:
    """``yyyyMMdd`` text as a date; anything else is null."""
    return F.when(s.rlike(_COMPACT), F.try_to_date(s, "yyyyMMdd"))


def flexible_date(s: Column) -> Column:
    """A date written either as ``yyyyMMdd`` or ``yyyy-MM-dd``."""
    return F.coalesce(compact_date(s), iso_date(s))


def index_file_quarter(name: Column) -> Column:
    """Quarter end named by an index file ``YYYY-QTRn.tsv``; null for other names."""
    year = F.regexp_extract(name, _INDEX_NAME, 1)
    qtr = F.regexp_extract(name, _INDEX_NAME, 2)
    return F.when(
        name.rlike(_INDEX_NAME),
        F.last_day(F.make_date(year.cast("int"), qtr.cast("int") * 3, F.lit(1))),
    )


def archive_date(name: Column) -> Column:
    """Date named by a prospectus archive ``YYYY-MM-DD.zip``; null if absent or invalid."""
    return F.when(
        name.rlike(_ARCHIVE_NAME),
        F.try_to_date(F.regexp_extract(name, _ARCHIVE_NAME, 1), "yyyy-MM-dd"),
    )


def quarter_label(q: Column) -> Column:
    """``2021q3`` style label of the quarter holding ``q``."""
    return F.concat(F.date_format(q, "yyyy"), F.lit("q"), F.quarter(q).cast("string"))


def year_start(year: int) -> Column:
    return F.make_date(F.lit(year), F.lit(1), F.lit(1))


def seed_date(start_year: int) -> Column:
    """31 December of the year before ``start_year``: the dates table's first row."""
    return F.make_date(F.lit(start_year - 1), F.lit(12), F.lit(31))


def quarter_ends_between(lo: Column, hi: Column) -> Column:
    """Array of quarter ends from the quarter of ``lo`` to that of ``hi``, both included.

    Steps run over quarter starts, since three-month steps from a month end drift
    (30 June plus six months is 30 December).  Empty when ``lo`` is after ``hi``.
    """
    lo_start = F.trunc(lo, "quarter")
    hi_start = F.trunc(hi, "quarter")
    starts = F.when(
        lo_start <= hi_start,
        F.sequence(lo_start, hi_start, F.expr("interval 3 months")),
    ).otherwise(F.array().cast("array<date>"))
    return F.transform(starts, lambda s: F.last_day(F.add_months(s, 2)))
