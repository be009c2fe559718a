"""Flow cells: trade pre-aggregated to (importer, exporter, product code).

Whether a flow matches the watchlist, and how many entries match it, depends
only on its exporter and product code. Reports that count each flow once
(rather than once per matching entry) therefore aggregate the flows to cells
first, in one scan with map-side combining, and match the far smaller set of
distinct (exporter, code) keys afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.config import DEFAULT, ExposureConfig
from flowlens.functions import total, usd
from flowlens.operators.broadcast import broadcast_if_small, fits_dimension
from flowlens.operators.matching import entries_per_code

VALUE = "value_usd"
WEIGHT = "weight_metric_tons"


def flow_cells(flows: DataFrame) -> DataFrame:
    """Sums of value (USD), weight and row count per (importer, exporter, k)."""
    return flows.groupBy("importer_iso3", "exporter_iso3", "k").agg(
        total(usd("v")).alias(VALUE),
        total("q").alias(WEIGHT),
        F.count(F.lit(1)).alias("flow_rows"),
    )


def cells_with_entries(
    cells: DataFrame, entries: DataFrame, config: ExposureConfig = DEFAULT
) -> DataFrame:
    """Cells with ``entries``, the number of distinct entries matching them.

    Cells that no entry matches get 0. With a broadcastable entry list each
    cell is outer-joined to the entries of its exporter (prefix test as the
    residual condition) and the matches are counted per cell. That second
    aggregation has the cells' own grouping keys, so it needs no shuffle and
    the trade table is read once. Otherwise the distinct (exporter, code)
    keys are matched with the shuffle form of the prefix join and the counts
    joined back.
    """
    side = entries.distinct().select(
        F.col("origin_iso3").alias("_origin"), F.col("hs_code").alias("_prefix")
    )
    if fits_dimension(side, config):
        cond = (F.col("exporter_iso3") == F.col("_origin")) & F.col("k").startswith(F.col("_prefix"))
        return (
            cells.join(F.broadcast(side), cond, "left")
            .groupBy("importer_iso3", "exporter_iso3", "k")
            .agg(
                F.first(VALUE).alias(VALUE),
                F.first(WEIGHT).alias(WEIGHT),
                F.first("flow_rows").alias("flow_rows"),
                F.count("_prefix").alias("entries"),
            )
        )
    counts = broadcast_if_small(entries_per_code(cells, entries, config), config.broadcast_row_limit)
    return cells.join(counts, ["exporter_iso3", "k"], "left").select(
        "importer_iso3", "exporter_iso3", "k", VALUE, WEIGHT, "flow_rows",
        F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
    )


def matched_cells(
    cells: DataFrame, entries: DataFrame, config: ExposureConfig = DEFAULT
) -> DataFrame:
    """Cells matched by at least one entry."""
    return cells_with_entries(cells, entries, config).filter(F.col("entries") > 0)
