"""Delivery quality: quarantine, repeats, release merging and restatements.

Trade rows may arrive more than once, in several releases and months late.
The newest version of a flow is chosen by a deterministic rule, so merging
is order-independent and applying the same rows twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions import flow_code, has_code
from flowlens.operators.broadcast import broadcast_if_small

TRADE_COLUMNS = ["t", "i", "j", "k", "v", "q", "release", "loaded_at"]
FLOW_KEY = ["t", "i", "j", "k"]


def curated_flows(trade: DataFrame) -> DataFrame:
    """Every row with a usable code, ``k`` replaced by the six-digit flow code."""
    return trade.filter(has_code("k")).withColumn("k", flow_code("k")).select(*TRADE_COLUMNS)


def quarantined_rows(trade: DataFrame) -> DataFrame:
    """Rows whose code yields no digits, as delivered, with ``reason``."""
    return trade.filter(~has_code("k")).select(
        *TRADE_COLUMNS, F.lit("no_code").alias("reason")
    )


def duplicate_rows(trade: DataFrame) -> DataFrame:
    """Groups of rows equal in all columns (nulls equal) with two or more copies."""
    return (
        trade.groupBy(*TRADE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def _version_order(*leading: str) -> F.Column:
    # Larger wins; a null value or weight counts as smallest.
    return F.struct(
        *[F.col(c) for c in leading],
        F.col("v").isNotNull(), F.col("v"),
        F.col("q").isNotNull(), F.col("q"),
    )


def newest_versions(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (t, i, j, k): highest release, then latest load, larger v, q.

    A hash aggregate with partial aggregation, so exact repeats and older
    versions collapse before the shuffle. ``carry`` names further columns that
    are kept; each must be fixed by the flow key (as the parties' ISO3 codes
    are) or be part of a finer key (as a matching watchlist entry is).
    """
    return (
        rows.groupBy(*FLOW_KEY, *carry)
        .agg(F.max_by(F.struct("v", "q", "release", "loaded_at"),
                      _version_order("release", "loaded_at")).alias("w"))
        .select(*FLOW_KEY, *carry, "w.v", "w.q", "w.release", "w.loaded_at")
    )


def flow_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Flows whose newest version comes from ``incoming``, with the ``old`` one that it replaces.

    ``old`` is a struct of ``v``, ``q``, ``release`` and ``loaded_at``, null for
    a flow that is not stored yet. Flows that stay as they are have no row.
    """
    order, version = _version_order("release", "loaded_at"), F.struct("v", "q", "release", "loaded_at")
    rows = stored.withColumn("_stored", F.lit(True)).unionByName(incoming.withColumn("_stored", F.lit(False)))
    return (
        rows.groupBy(*FLOW_KEY)
        .agg(F.max_by(version, order).alias("w"), F.max_by(version, F.when(F.col("_stored"), order)).alias("old"))
        .filter(~F.col("w").eqNullSafe(F.col("old")))
        .select(*FLOW_KEY, "w.v", "w.q", "w.release", "w.loaded_at", "old")
    )


def newest_by_year(rows: DataFrame, years: list[int], carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (i, j, k) with its newest ``v`` and ``q`` of each year.

    They are in a struct column ``y<year>``, null where the year has no flow.
    ``carry`` and the choice of version are as in :func:`newest_versions`.
    """
    order = _version_order("release", "loaded_at")
    return rows.groupBy(*FLOW_KEY[1:], *carry).agg(
        *[
            F.max_by(F.struct("v", "q"), F.when(F.col("t") == year, order)).alias(f"y{year}")
            for year in years
        ]
    )


def newest_per_release(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (t, i, j, k, release): latest load, then larger v, then larger q.

    ``carry`` works as in :func:`newest_versions`.
    """
    return (
        rows.groupBy(*FLOW_KEY, "release", *carry)
        .agg(F.max_by(F.struct("v", "q", "loaded_at"), _version_order("loaded_at")).alias("w"))
        .select(*FLOW_KEY, "release", *carry, "w.v", "w.q", "w.loaded_at")
    )


def release_restatements(curated: DataFrame) -> DataFrame:
    """Flows whose value or weight differ between their two newest releases."""
    per_release = (
        curated.groupBy(*FLOW_KEY, "release")
        .agg(F.max_by(F.struct("v", "q"), _version_order("loaded_at")).alias("w"))
    )
    newest_two = per_release.withColumn(
        "rn", F.row_number().over(Window.partitionBy(*FLOW_KEY).orderBy(F.desc("release")))
    ).filter(F.col("rn") <= 2)
    pairs = newest_two.groupBy(*FLOW_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct("release", "w"), "rn").alias("new"),
        F.max_by(F.struct("release", "w"), "rn").alias("old"),
    )
    return pairs.filter(
        (F.col("n") >= 2)
        & (~F.col("old.w.v").eqNullSafe(F.col("new.w.v")) | ~F.col("old.w.q").eqNullSafe(F.col("new.w.q")))
    ).select(
        *FLOW_KEY,
        F.col("old.release").alias("old_release"),
        F.col("new.release").alias("new_release"),
        F.col("old.w.v").alias("old_v"),
        F.col("new.w.v").alias("new_v"),
        F.col("old.w.q").alias("old_q"),
        F.col("new.w.q").alias("new_q"),
    )


QUALITY_CHECKS = [
    "rows",
    "no_code",
    "short_code",
    "unknown_exporter",
    "unknown_importer",
    "null_value",
    "null_weight",
    "repeated_row",
]


def quality_report(trade: DataFrame, countries: DataFrame, max_rows: int) -> DataFrame:
    """Per release, the number of rows with each kind of defect (zeros included)."""
    codes = broadcast_if_small(countries.select("country_code").distinct(), max_rows)
    known_i = codes.select(F.col("country_code").alias("i"), F.lit(True).alias("_ki"))
    known_j = codes.select(F.col("country_code").alias("j"), F.lit(True).alias("_kj"))
    # Rows are first grouped by all eight columns: repeats collapse with their
    # count, and every defect is a property of the group.
    groups = trade.groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    flagged = groups.join(known_i, "i", "left").join(known_j, "j", "left")

    def count_if(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    per_release = flagged.groupBy("release").agg(
        count_if(F.lit(True)).alias("rows"),
        count_if(~has_code("k")).alias("no_code"),
        count_if(F.trim("k").rlike(r"^[0-9]{1,5}\z")).alias("short_code"),
        count_if(F.col("_ki").isNull()).alias("unknown_exporter"),
        count_if(F.col("_kj").isNull()).alias("unknown_importer"),
        count_if(F.col("v").isNull()).alias("null_value"),
        count_if(F.col("q").isNull()).alias("null_weight"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated_row"),
    )
    return per_release.unpivot("release", QUALITY_CHECKS, "check", "count").withColumnRenamed(
        "count", "rows"
    )
