"""Broadcasting a join side only after its size has been checked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even when
    the side turns out to be large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it fits, otherwise unchanged.

    An unmarked side is left to the planner, which joins with a shuffle (and,
    under adaptive execution, may still broadcast it once real sizes are known).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def fits_dimension(df: DataFrame, config) -> bool:
    """Like :func:`fits_broadcast` for a side derived from the small inputs.

    When the inputs' sizes already prove every such side fits
    (``config.dimensions_fit``), no rows are counted.
    """
    return bool(config.dimensions_fit) or fits_broadcast(df, config.broadcast_row_limit)


def broadcast_dimension(df: DataFrame, config) -> DataFrame:
    """Like :func:`broadcast_if_small` for a side derived from the small inputs."""
    return F.broadcast(df) if fits_dimension(df, config) else df


def capped_row_counts(tables: dict[str, DataFrame], cap: int) -> dict[str, int]:
    """Row counts of several tables, each counted up to ``cap + 1``, in one job."""
    parts = [
        df.limit(cap + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table"), "n")
        for name, df in tables.items()
    ]
    return {r["table"]: r["n"] for r in reduce(DataFrame.unionByName, parts).collect()}
