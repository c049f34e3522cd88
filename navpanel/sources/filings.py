"""Landed filing texts attached to the index lines that list them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpanel.constants import HOLDINGS_FORMS
from navpanel.session import broadcast_if_small

LINE_KEY = ("txt_endpoint", "filing_type", "filing_date", "source_quarter")


def holdings_lines(index_rows: DataFrame, forms=HOLDINGS_FORMS) -> DataFrame:
    """Distinct index lines of the holdings forms; exact repeated lines count once."""
    return index_rows.where(F.col("filing_type").isin(*forms)).select(*LINE_KEY).distinct()


def filing_scan(index_rows: DataFrame, filings: DataFrame, forms=HOLDINGS_FORMS) -> DataFrame:
    """Each holdings-form index line with the text landed at its path.

    The lines are broadcast while their count is small, so the texts stay in place.
    """
    lines = broadcast_if_small(holdings_lines(index_rows, forms))
    return lines.join(filings.select("txt_endpoint", "content"), "txt_endpoint", "inner").select(
        *LINE_KEY, "content"
    )


def missing_filings(selected_rows: DataFrame, filings: DataFrame, forms=HOLDINGS_FORMS) -> DataFrame:
    """Selected index lines whose text never landed, to fetch or retry.

    Only the path column of the filing texts is read for this anti-join.
    """
    lines = holdings_lines(selected_rows, forms)
    return lines.join(filings.select("txt_endpoint"), "txt_endpoint", "left_anti").select(*LINE_KEY)
