"""What a new list of flagged goods changes: imports that stay flagged, drop out or are added."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions import total
from flowlens.operators import dimensions as D
from flowlens.operators.cells import VALUE
from flowlens.operators.matching import entries_per_code
from flowlens.plans.analysis import ExposureAnalysis
from flowlens.sources import write_table


def _covered(cells: DataFrame, a: ExposureAnalysis, name: str) -> DataFrame:
    return entries_per_code(cells, a.watchlist, a.config).select("exporter_iso3", "k", F.lit(True).alias(name))


def list_change(a: ExposureAnalysis, successor: ExposureAnalysis) -> DataFrame:
    """Per importer and exporter, flagged imports that both lists cover, only the one in force, or only its successor.

    Each flow counts once, however many entries match it.
    """
    cells = a.scoped_cells.checkpoint()
    both = cells.join(_covered(cells, a, "old"), ["exporter_iso3", "k"], "left").join(_covered(cells, successor, "new"), ["exporter_iso3", "k"], "left")
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.filter(old | new).groupBy("importer_iso3", "exporter_iso3").agg(
        total(F.when(old & new, F.col(VALUE))).alias("kept_usd"),
        total(F.when(old & ~new, F.col(VALUE))).alias("dropped_usd"),
        total(F.when(~old & new, F.col(VALUE))).alias("added_usd"),
    )


def change_list(spark: SparkSession, a: ExposureAnalysis, listings: DataFrame, folder: str) -> DataFrame:
    """Judge ``listings``, the successor of the list in force, and write three reports to ``folder``.

    ``list_change`` is returned; ``unresolved_countries`` and ``unmapped_goods``
    name the listings that need an alias or a code before the list takes effect.
    A list of which nothing can match is an error.
    """
    successor = ExposureAnalysis(replace(a.tables, listings=listings), a.config)
    if successor.resolved.filter("country_iso3 is not null").isEmpty():
        raise ValueError("no listing of the new list resolves to a country")
    if successor.entries.isEmpty():
        raise ValueError("no good of the new list has a product code")
    write_table(successor.unresolved, f"{folder}/unresolved_countries")
    write_table(D.unmapped_flagged_goods(successor.resolved, successor.clean_map), f"{folder}/unmapped_goods")
    report = list_change(a, successor)
    write_table(report, f"{folder}/list_change")
    return spark.read.schema(report.schema).parquet(f"{folder}/list_change")
