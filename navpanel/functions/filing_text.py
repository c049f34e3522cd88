"""Expressions that read one landed filing text: its SGML header and its body.

Every function here maps the ``content`` column of a row to values of the same
row, so extraction never shuffles filing texts: a filing is read where it lands.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from navpanel.functions.text import (
    decimal_value,
    decode_entities,
    digits_number,
    strip_blanks,
)

ACCEPTANCE_TAG = "<ACCEPTANCE-DATETIME>"
_ACCESSION = r"(?s)ACCESSION NUMBER:(.*?)CONFORMED"
_LINE_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"
# A table cell opens at '<td' followed by a blank, '>' or '/'.
_CELL_OPEN = r"(?i)<td(?=[\s>/])"
# Tags that end the text of an open cell, unless they belong to a table inside it; in any
# letter case, and no longer name.
_BOUNDARY_TOKEN = "(?i)^(?:/td|/?tr|/?th|/?table)(?![A-Za-z0-9])"
# Text in quotes may hold '<' and '>', which then end no tag.
_QUOTED_BRACKET = r"""=\s*(?:"[^"<>]*[<>]|'[^'<>]*[<>])"""
_ANY_TAG = r"""<(/?[A-Za-z][^\s/>]*+)(?:[^>=/]++|/(?!>)|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+(/?)>"""
_POSITION = r"(?is)<invstorsec(?:\s[^>]*)?>(.*?)</invstorsec\s*>"
_SKIPPED_LABELS = ("percentage of net assets", "percentages shown are based on net assets")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    A computed array referenced inside a higher-order function's lambda would be
    evaluated again for every element; binding it first keeps each step linear.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def header_text(content: Column) -> Column:
    """Text after the first ``<ACCEPTANCE-DATETIME>`` tag; null without the tag."""
    pos = F.instr(content, ACCEPTANCE_TAG)
    return F.when(pos > 0, content.substr(pos + len(ACCEPTANCE_TAG), F.length(content)))


def accession_number(header: Column) -> Column:
    """Text between the first 'ACCESSION NUMBER:' and the next 'CONFORMED', trimmed."""
    return F.when(
        header.rlike(_ACCESSION),
        F.regexp_replace(F.regexp_extract(header, _ACCESSION, 1), _LINE_BLANKS, ""),
    )


def header_date(header: Column, marker: str) -> Column:
    """The ``yyyyMMdd`` date written after the first ``marker``, past any white space."""
    digits = F.regexp_extract(header, rf"(?s)\A(?>.*?{re.escape(marker)})\s*+([0-9]{{8}})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def plain_markup(content: Column) -> Column:
    """The text without comments, in which the first '>' after a '<' ends the tag.

    Attributes are dropped where one of them holds '<' or '>' in quotes.
    """
    shown = F.when(F.instr(content, "<!--") > 0, F.regexp_replace(content, r"(?s)<!--.*?-->", "")).otherwise(content)
    return let(shown, lambda text: F.when(text.rlike(_QUOTED_BRACKET), F.regexp_replace(text, _ANY_TAG, "<$1$2>")).otherwise(text))


def declared_series(content: Column) -> Column:
    """``array<struct<series_id, series_name>>``: each series id the text declares.

    An id is the 10 characters after a ``<SERIES-ID>`` tag (any letter case).  Its
    name is the text after the first ``<SERIES-NAME>`` tag that follows the id's
    tag, up to a line break or '<', trimmed; null when no name tag follows.  An id
    declared twice keeps its first occurrence; order is that of the text.
    """
    pieces = F.split(content, r"(?i)<series-id>")

    def from_tags(after_tags: Column) -> Column:
        names = F.transform(
            after_tags,
            lambda p: F.when(
                p.rlike(r"(?i)<series-name>"),
                strip_blanks(F.regexp_extract(p, r"(?i)<series-name>([^<\r\n]*)", 1)),
            ),
        )
        return let(names, lambda names: _occurrences(content, pieces, after_tags, names))

    return let(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), from_tags)


def _occurrences(content: Column, pieces: Column, after_tags: Column, names: Column) -> Column:
    n = F.size(after_tags)
    tag = "<SERIES-ID>"

    def id_after(piece: Column, i: Column) -> Column:
        """The 10 characters after the tag, which may reach into the next tag."""
        start = F.length(F.array_join(F.slice(pieces, 1, i + 1), tag)) + len(tag) + 1
        short = content.substr(start, F.lit(10))
        return F.when(F.length(piece) >= 10, piece.substr(1, 10)).when(F.length(short) == 10, short)

    occurrences = F.transform(
        after_tags,
        lambda p, i: F.struct(
            id_after(p, i).alias("series_id"),
            F.try_element_at(
                F.filter(F.slice(names, i + 1, n), lambda x: x.isNotNull()), F.lit(1)
            ).alias("series_name"),
        ),
    )

    def first_only(occ: Column) -> Column:
        ids = F.transform(occ, lambda o: o["series_id"])
        return let(
            ids,
            lambda ids: F.filter(
                occ,
                lambda o, i: o["series_id"].isNotNull()
                & (F.array_position(ids, o["series_id"]) == i + 1),
            ),
        )

    return let(occurrences, first_only)


def nport_net_assets(content: Column) -> Column:
    """Number in the first ``netAssets`` element (any case, attributes allowed)."""
    return decimal_value(strip_blanks(_first_element(plain_markup(content), "netassets")))


def _first_element(text: Column, name: str) -> Column:
    """Text of the first element of that name, in any letter case; empty if it has none or there is none."""
    return F.regexp_extract(text, rf"(?i)<{name}(?:\s[^>]*?)?(?:/>|>([^<]*))", 1)


def nport_positions(content: Column) -> Column:
    """``array<struct<security, balance, value_usd>>``: every position that an NPORT-P text lists.

    The security is the position's first name, with references decoded, white space
    made single blanks and letters in upper case.
    """

    def position(element: Column) -> Column:
        name = F.regexp_replace(strip_blanks(decode_entities(_first_element(element, "name"))), r"\s+", " ")
        balance, value = (decimal_value(strip_blanks(_first_element(element, tag))) for tag in ("balance", "valusd"))
        return F.struct(F.upper(name).alias("security"), balance.alias("balance"), value.alias("value_usd"))

    return F.transform(F.regexp_extract_all(plain_markup(content), F.lit(_POSITION), 1), position)


def _token_text(token: Column, first_of_cell: bool | Column) -> Column:
    """Text carried by one '<'-split token: what follows its tag."""
    after_tag = F.when(
        F.instr(token, ">") > 0, token.substr(F.instr(token, ">") + 1, F.length(token))
    ).otherwise(F.lit(""))
    is_tag = token.rlike(r"^[A-Za-z/!?]")
    return F.when(first_of_cell, after_tag).when(is_tag, after_tag).otherwise(
        F.concat(F.lit("<"), token)
    )


def _segment_tokens(segment: Column, k: Column) -> Column:
    """Tokens of one cell segment, as ``struct<cell, text, opens, nesting>`` in order.

    ``text`` is the decoded text the token carries and ``opens`` marks the cell's own
    tag.  ``nesting`` is 1 for a tag that opens a table, -1 for one that closes a table,
    0 for other tags that end a cell and null for all other tokens.
    """
    tokens = F.split(segment, "<")
    return F.transform(
        tokens,
        lambda t, j: F.struct(
            k.alias("cell"),
            decode_entities(
                F.when((k == 0) & (j == 0), t).otherwise(_token_text(t, (k > 0) & (j == 0)))
            ).alias("text"),
            ((k > 0) & (j == 0)).alias("opens"),
            F.when(
                (j > 0) & t.rlike(_BOUNDARY_TOKEN),
                F.when(t.rlike("(?i)^table"), 1).when(t.rlike("(?i)^/table"), -1).otherwise(0),
            ).alias("nesting"),
        ),
    )


def _up_to(tokens: Column, stop: Column) -> Column:
    """Joined text of the tokens before position ``stop``; of all of them when it is 0."""
    kept = F.when(stop > 0, F.slice(tokens, 1, F.greatest(stop - 1, F.lit(0)))).otherwise(tokens)
    return F.array_join(F.transform(kept, lambda x: x["text"]), "")


def _text_around_tables(tokens: Column) -> Column:
    """Text of the cell that ``tokens`` open, tables inside it included."""

    def step(state: Column, token: Column) -> Column:
        ends = (state["depth"] == 0) & (
            (token["opens"] & (state["at"] > 0)) | F.coalesce(token["nesting"] < 1, F.lit(False)))
        return F.struct(
            (state["depth"] + F.coalesce(token["nesting"], F.lit(0))).alias("depth"),
            (state["at"] + 1).alias("at"),
            F.when((state["stop"] == 0) & ends, state["at"] + 1).otherwise(state["stop"]).alias("stop"),
        )

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("at"), F.lit(0).alias("stop"))
    return _up_to(tokens, F.aggregate(tokens, start, step)["stop"])


def _cell_text(segments: Column, tokens: Column, k: Column) -> Column:
    """Joined text of the cell that segment ``k`` opens, up to the tag that ends the cell.

    Most cells end within their segment.  Only a cell that holds a table reads on.
    """
    stop = F.array_position(F.transform(tokens, lambda x: x["nesting"].isNotNull()), True).cast("int")
    holds_table = F.coalesce(F.try_element_at(tokens, F.greatest(stop, F.lit(1)))["nesting"] == 1, F.lit(False))
    onwards = F.flatten(F.slice(segments, k + 1, F.size(segments)))
    return F.when(holds_table, let(onwards, _text_around_tables)).otherwise(_up_to(tokens, stop))


def nq_net_assets(content: Column, series: Column) -> Column:
    """Net assets of each series found in the free-form HTML of an N-Q text.

    ``series`` is ``array<struct<series_id, series_name>>``; the result is
    ``array<struct<series_id, net_assets, raw_cell, label>>`` in the same order.

    The text is read as its ordered text nodes (header included, entities decoded, comments left out)
    and its table cells.  It is split at every cell opening, so segment ``k`` holds
    the nodes that follow the k-th opened cell: the cells opening after a node of
    segment ``k`` are cells ``k+1, k+2, ...``.  For each series:

    * key: the series name without its first blank-separated word (a one-word name
      is kept whole);
    * anchor: the 2nd node containing the key, or the 3rd when any node contains
      'Name of Fund';
    * labels: the first 10 later nodes containing 'net assets' in any case; labels
      about percentages of net assets are skipped but still count;
    * for each label in order, the first of the next 10 cells whose text holds a
      comma and three digits wins; its digits joined are the value, and ``label`` is
      the text of the first label that led to it.
    """
    def per_series(nodes: Column, labels: Column, amounts: Column, rank: Column, s: Column) -> Column:
        name = decode_entities(s["series_name"])
        key = F.when(F.instr(name, " ") > 0, F.regexp_replace(name, r"^[^ ]* ", "")).otherwise(name)

        def from_anchor(anchor: Column) -> Column:
            first_ten = F.slice(F.filter(labels, lambda n: n["pos"] > anchor["pos"]), 1, 10)
            wanted = F.filter(first_ten, lambda n: ~n["skipped"])
            found = F.transform(
                wanted,
                lambda n: F.struct(
                    F.try_element_at(
                        F.filter(F.slice(amounts, n["cell"] + 2, 10), lambda c: c.isNotNull()), F.lit(1)
                    ).alias("cell"),
                    n["text"].alias("label"),
                ),
            )
            winner = F.when(
                anchor.isNotNull(), F.try_element_at(F.filter(found, lambda f: f["cell"].isNotNull()), F.lit(1))
            )
            return let(
                winner,
                lambda w: F.struct(
                    s["series_id"].alias("series_id"),
                    digits_number(w["cell"]).alias("net_assets"),
                    w["cell"].alias("raw_cell"),
                    w["label"].alias("label"),
                ),
            )

        def from_key(key: Column) -> Column:
            anchor = F.when(
                key.isNotNull(),
                F.try_element_at(F.filter(nodes, lambda n: n["text"].contains(key)), rank),
            )
            return let(anchor, from_anchor)

        return let(key, from_key)

    def per_document(tokens: Column) -> Column:
        nodes = F.filter(
            F.transform(
                F.flatten(tokens),
                lambda n, i: F.struct(i.alias("pos"), n["cell"].alias("cell"), n["text"].alias("text")),
            ),
            lambda n: n["text"] != "",
        )
        # Joined text of each cell by cell number; null before the first cell.
        cells = F.transform(tokens, lambda toks, k: F.when(k > 0, _cell_text(tokens, toks, k)))

        def with_nodes(nodes: Column) -> Column:
            rank = F.when(
                F.exists(nodes, lambda n: n["text"].contains("Name of Fund")), F.lit(3)
            ).otherwise(F.lit(2))
            # Every node mentioning net assets, in order, flagged when it is about a percentage.
            labels = F.transform(
                F.filter(nodes, lambda n: F.lower(n["text"]).contains("net assets")),
                lambda n: F.struct(
                    n["pos"].alias("pos"),
                    n["cell"].alias("cell"),
                    n["text"].alias("text"),
                    (F.lower(n["text"]).contains(_SKIPPED_LABELS[0])
                     | F.lower(n["text"]).contains(_SKIPPED_LABELS[1])).alias("skipped"),
                ),
            )
            # The cells holding an amount (a comma and three digits); null for the others.
            return let(
                F.transform(cells, lambda c: F.when(c.rlike(r",[0-9]{3}"), c)),
                lambda amounts: let(
                    labels,
                    lambda labels: let(
                        rank,
                        lambda rank: F.transform(
                            series, lambda s: per_series(nodes, labels, amounts, rank, s)
                        ),
                    ),
                ),
            )

        return let(nodes, with_nodes)

    segments = F.split(plain_markup(content), _CELL_OPEN)
    return let(F.transform(segments, lambda seg, k: _segment_tokens(seg, k)), per_document)
