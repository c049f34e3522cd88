"""Latest-per-key views of append-only logs: how amendments replace originals.

A stored table is never updated in place.  Each load appends its rows with a
load id; the table is the greatest row per key under a fixed order.  The winner
is chosen with ``max_by`` over an ordering struct, an aggregate that combines
partially before the shuffle, so a key that holds many versions is reduced on
the map side.  Replacement is whole-row: the winner's nulls stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpanel.constants import ENTITY_COLUMNS, HOLDINGS_COLUMNS, PROSPECTUS_COLUMNS

# Rank of rows of the running load: after every stored load.
CURRENT_LOAD = 2**62


def latest_per_key(df: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` (nulls lowest)."""
    winner = F.max_by(F.struct(*columns), F.struct(*order))
    return df.groupBy(*key).agg(winner.alias("_w")).select("_w.*")


def holdings_order(load: str) -> list[str]:
    return ["source_quarter", "filing_date", "filing_type", "adsh", load, "net_assets"]


def stored_holdings_current(stored: DataFrame) -> DataFrame:
    """Current holdings table of the stored log, with the winning load id."""
    cols = [*HOLDINGS_COLUMNS, "load_id"]
    kept = stored.where(F.col("series_id").isNotNull() & F.col("period_end_date").isNotNull())
    return latest_per_key(kept, ["series_id", "period_end_date"], holdings_order("load_id"), cols)


def holdings_upsert(stored: DataFrame, current: DataFrame, current_load: int = CURRENT_LOAD) -> DataFrame:
    """Stored log plus this run's rows, one row per (series_id, period_end_date).

    Order: index quarter, filing date, form ('N-Q/A' beats 'N-Q' filed the same
    day; a later original beats an earlier amendment), accession number, load.
    """
    both = stored.select(*HOLDINGS_COLUMNS, F.col("load_id").alias("_load")).unionByName(
        current.select(*HOLDINGS_COLUMNS, F.lit(current_load).cast("bigint").alias("_load"))
    )
    kept = both.where(F.col("series_id").isNotNull() & F.col("period_end_date").isNotNull())
    return latest_per_key(kept, ["series_id", "period_end_date"], holdings_order("_load"),
                          list(HOLDINGS_COLUMNS))


def stored_prospectus_current(stored: DataFrame) -> DataFrame:
    """Current prospectus table of the stored log, with the winning load id."""
    cols = [*PROSPECTUS_COLUMNS, "load_id"]
    kept = stored.where(F.col("class_id").isNotNull() & F.col("effective_date").isNotNull())
    return latest_per_key(kept, ["class_id", "effective_date"],
                          ["source_quarter", "adsh", "load_id"], cols)


def prospectus_upsert(stored: DataFrame, current: DataFrame, current_load: int = CURRENT_LOAD) -> DataFrame:
    """Stored log plus this run's rows, one row per (class_id, effective_date).

    Order: archive quarter, accession number, load, fund (stored rows carry no
    fund and lose).  The filing date plays no part.
    """
    both = stored.select(
        *PROSPECTUS_COLUMNS, F.col("load_id").alias("_load"), F.lit(None).cast("string").alias("_series")
    ).unionByName(
        current.select(
            *PROSPECTUS_COLUMNS, F.lit(current_load).cast("bigint").alias("_load"),
            F.col("series_id").alias("_series"),
        )
    )
    kept = both.where(F.col("class_id").isNotNull() & F.col("effective_date").isNotNull())
    return latest_per_key(kept, ["class_id", "effective_date"],
                          ["source_quarter", "adsh", "_load", "_series"], list(PROSPECTUS_COLUMNS))


def entities_upsert(entities: DataFrame) -> DataFrame:
    """Each share class's latest fund and company, by archive, accession, fund."""
    kept = entities.where(F.col("class_id").isNotNull())
    return latest_per_key(kept, ["class_id"], ["source_quarter", "adsh", "series_id", "cik", "company"],
                          list(ENTITY_COLUMNS))
