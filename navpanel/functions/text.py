"""Text clean-up expressions: missing tokens, numbers, identifiers, entities."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from navpanel.constants import MISSING_TOKENS

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_REFERENCE = r"^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"
# All named characters, those that filings use most first, and numbers 128 to 159 as the Windows characters they stand for on web pages.
_FREQUENT = ("nbsp", "amp", "reg", "quot", "apos", "lt", "gt", "mdash", "ndash", "rsquo", "trade", "copy")
_NAMED = {name[:-1]: characters for name, characters in html5.items() if name.endswith(";")}
_CHARACTERS = {name: _NAMED[name] for name in _FREQUENT} | _NAMED | {
    f"#{code}": bytes([code]).decode("cp1252") for code in range(128, 160) if code not in (129, 141, 143, 144, 157)
}


def null_if_missing(c: Column) -> Column:
    """Null when the text is exactly one of the missing-value tokens."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def decimal_value(c: Column) -> Column:
    """A plain decimal number (sign, digits, point, exponent) as a double.

    Missing tokens, NaN or infinity in any spelling and other text give null, so
    a later mean is never NaN.
    """
    v = F.when(c.rlike(_DECIMAL), c.try_cast("double"))
    return F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def strip_blanks(c: Column) -> Column:
    """Remove white space (blanks, tabs, line breaks) from both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def strip_leading_zeros(c: Column) -> Column:
    return F.regexp_replace(c, r"^0+", "")


def whole_number(c: Column) -> Column:
    """All-digit text as a bigint, leading zeros ignored; null otherwise."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def digits_number(c: Column) -> Column:
    """Every digit of the text joined into one number: '$1,234.56' gives 123456."""
    return F.regexp_replace(c, r"[^0-9]", "").try_cast("double")


def _character(reference: Column) -> Column:
    """The character that a reference such as 'amp', '#39' or '#x27' stands for; null if none."""
    known = F.from_json(F.lit(json.dumps(_CHARACTERS)), "map<string,string>")  # one constant in the plan
    code = F.when(reference.rlike("^#[xX]"), F.conv(reference.substr(3, 6), 16, 10)).when(
        reference.startswith("#"), reference.substr(2, 7)).cast("int")
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    return F.coalesce(
        F.try_element_at(known, reference), F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")))


def decode_entities(c: Column) -> Column:
    """Decode named and numeric character references, each once: '&amp;lt;' gives '&lt;'."""

    def decoded(piece: Column) -> Column:
        reference = F.regexp_extract(piece, _REFERENCE, 1)
        character = F.when(reference != "", _character(reference))
        return F.when(character.isNull(), F.concat(F.lit("&"), piece)).otherwise(
            F.concat(character, piece.substr(F.length(reference) + 2, F.length(piece))))

    pieces = F.transform(F.split(c, "&"), lambda piece, i: F.when(i == 0, piece).otherwise(decoded(piece)))
    return F.when(F.instr(c, "&") > 0, F.array_join(pieces, "")).otherwise(c)
