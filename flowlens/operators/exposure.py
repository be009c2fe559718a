"""Exposure aggregations, rankings and bloc roll-ups.

All sums run as partial (map-side) plus final hash aggregates, so a hot key,
such as one (origin, good) pair that carries most of the value, costs one
row per task before the shuffle. Every aggregate after the first works on
the already aggregated exposure table, whose size is bounded by importers x
origins x listed prefixes, not by trade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.config import DEFAULT, ExposureConfig
from flowlens.functions import as_measure, total, usd, whole_units
from flowlens.operators.broadcast import broadcast_dimension

VALUE = "value_usd"
WEIGHT = "weight_metric_tons"


def aggregate_exposure(
    matches: DataFrame, efta: DataFrame, config: ExposureConfig = DEFAULT, by: tuple[str, ...] = ()
) -> DataFrame:
    """Sum prefix matches per (importer, exporter, good, hs_code), and per ``by`` before them.

    ``efta`` lists EFTA member ISO3 codes (column ``iso3``); the result flags
    exporters found there. Ordered by importer, value desc, weight desc, good,
    exporter, hs_code.
    """
    sums = matches.groupBy(*by, "importer_iso3", "exporter_iso3", "good", "hs_code").agg(
        total(usd("v")).alias(VALUE), total("q").alias(WEIGHT)
    )
    members = broadcast_dimension(
        efta.select(F.col("iso3").alias("exporter_iso3"), F.lit(True).alias("_efta")).distinct(),
        config,
    )
    return (
        sums.join(members, "exporter_iso3", "left")
        .select(
            *by,
            "importer_iso3",
            "exporter_iso3",
            "good",
            "hs_code",
            VALUE,
            WEIGHT,
            F.coalesce(F.col("_efta"), F.lit(False)).alias("exporter_is_efta"),
        )
        .orderBy(
            *by, "importer_iso3", F.desc(VALUE), F.desc(WEIGHT), "good", "exporter_iso3", "hs_code"
        )
    )


def sum_by(df: DataFrame, *keys: str) -> DataFrame:
    """Value and weight summed per ``keys`` (no keys: one total row)."""
    return df.groupBy(*keys).agg(total(VALUE).alias(VALUE), total(WEIGHT).alias(WEIGHT))


def _top_key() -> F.Column:
    # Highest value, then highest weight, then smallest name in code-point
    # order (string comparison in Spark is by UTF-8 bytes, which is the same).
    return F.struct(-F.col(VALUE), -F.col(WEIGHT), F.col("good"))


def top_good_per_importer(good_totals: DataFrame) -> DataFrame:
    """Per importer, the good with the most value (ties: weight, then name)."""
    return good_totals.groupBy("importer_iso3").agg(
        F.min_by(F.struct("good", VALUE), _top_key()).alias("top")
    ).select(
        "importer_iso3",
        F.col("top.good").alias("top_good"),
        F.col(f"top.{VALUE}").alias("top_value_usd"),
    )


def ranked(df: DataFrame, group: str, order: list, n: int) -> DataFrame:
    """Rows ranked 1..n within ``group`` by ``order`` (ranks are distinct).

    Spark plans the filter on ``row_number`` as a per-group limit before the
    shuffle, so each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def importer_summary(exposure: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per importer, and per ``by`` before it: total value and weight, top good and its value.

    Totals and the top good come out of one aggregation over the per-good
    sums, so the exposure table is computed once and no join is needed.
    """
    goods = sum_by(exposure, *by, "importer_iso3", "good")
    return (
        goods.groupBy(*by, "importer_iso3")
        .agg(
            total(VALUE).alias("total_value_usd"),
            total(WEIGHT).alias("total_weight_metric_tons"),
            F.min_by(F.struct("good", VALUE), _top_key()).alias("top"),
        )
        .select(
            *by,
            "importer_iso3",
            "total_value_usd",
            "total_weight_metric_tons",
            F.col("top.good").alias("top_good"),
            F.col(f"top.{VALUE}").alias("top_value_usd"),
        )
        .orderBy(*by, "importer_iso3")
    )


def bloc_exposure(exposure: DataFrame, members: DataFrame | None, label: str,
                  config: ExposureConfig = DEFAULT) -> DataFrame:
    """Exposure of a group of importers taken together.

    ``members`` (column ``iso3``) selects the importers; ``None`` takes every
    importer of ``exposure``. Rows are per (exporter, good, hs_code), with
    ``importer_iso3`` set to ``label``.
    """
    rows = exposure
    if members is not None:
        keep = broadcast_dimension(
            members.select(F.col("iso3").alias("importer_iso3")).distinct(), config
        )
        rows = rows.join(keep, "importer_iso3", "left_semi")
    return (
        sum_by(rows, "exporter_iso3", "good", "hs_code")
        .select(F.lit(label).alias("importer_iso3"), "exporter_iso3", "good", "hs_code", VALUE, WEIGHT)
        .orderBy(F.desc(VALUE), F.desc(WEIGHT), "good", "exporter_iso3", "hs_code")
    )


def by_bloc(exposure: DataFrame, labels: DataFrame, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Exposure rows repeated once per bloc of their importer, in column ``bloc``.

    ``labels`` has ``importer_iso3, bloc``. Reports over several blocs then
    aggregate once by ``bloc`` instead of computing each bloc on its own.
    """
    return exposure.join(broadcast_dimension(labels, config), "importer_iso3")


def bloc_summary(bloc_rows: DataFrame, label: str) -> DataFrame:
    """Always one row: truncated total value, total weight and the top good.

    Goods are summed over exporters and codes first. Empty input gives
    ``(label, 0, 0, '', 0, 0)``.
    """
    goods = sum_by(bloc_rows, "good")
    one = goods.agg(
        total(VALUE).alias("v"),
        total(WEIGHT).alias("w"),
        F.min_by(F.struct("good", VALUE, WEIGHT), _top_key()).alias("top"),
    )
    return one.select(
        F.lit(label).alias("importer_iso3"),
        whole_units("v").alias("total_value_usd"),
        F.col("w").alias("total_weight_metric_tons"),
        F.coalesce(F.col("top.good"), F.lit("")).alias("top_good"),
        F.coalesce(whole_units(f"top.{VALUE}"), F.lit(0).cast("bigint")).alias("top_value_usd"),
        F.coalesce(F.col(f"top.{WEIGHT}"), as_measure(F.lit(0))).alias("top_weight_metric_tons"),
    )


def top_products(bloc_rows: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` goods with the most value (ties: weight desc, name asc)."""
    return (
        sum_by(bloc_rows, "good")
        .orderBy(F.desc(VALUE), F.desc(WEIGHT), "good")
        .limit(n)
        .select("good", VALUE, WEIGHT)
    )
