"""Loading delivered trade: curation, quarantine, release merging, quality.

The curated flows table is written partitioned by year, so year-bounded
reports read only the partitions they need. The newest-version table is
maintained by an idempotent merge: applying the same rows again, or rows in
another order, leaves it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.config import DEFAULT, ExposureConfig
from flowlens.functions import total, usd
from flowlens.operators import quality as Q
from flowlens.operators.matching import attach_parties, prefix_join, scope_importers
from flowlens.plans.analysis import ExposureAnalysis
from flowlens.plans.flow_table import merge_releases
from flowlens.plans.reports import analysis
from flowlens.sources import read_input, run_folder, work_folder, write_table
from flowlens.sources.schemas import TRADE_FLOWS


def _trade(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trade_flows")


def ingest(trade: DataFrame, curated_path: str, quarantine_path: str) -> None:
    """Write curated rows partitioned by year and rejected rows to quarantine."""
    write_table(Q.curated_flows(trade), curated_path, partition_by=["t"])
    write_table(Q.quarantined_rows(trade), quarantine_path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The curated flows table, in the input column order."""
    return spark.read.schema(TRADE_FLOWS).parquet(path).select(*Q.TRADE_COLUMNS)


def ingest_trade_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered flows into the curated table and the quarantine; return the curated rows.

    Both tables are written to a new run folder below the session's shared
    folder.
    """
    root = run_folder(spark, data_dir, "ingest")
    ingest(_trade(spark, data_dir), f"{root}/curated_flows", f"{root}/quarantine")
    return read_curated(spark, f"{root}/curated_flows")


def trade_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows whose product code yields no digits, with the reason, as written to a new quarantine table."""
    rejected = Q.quarantined_rows(_trade(spark, data_dir))
    path = f"{run_folder(spark, data_dir, 'quarantine')}/quarantine"
    write_table(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def duplicate_trade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows that arrived more than once, with their number of copies."""
    return Q.duplicate_rows(_trade(spark, data_dir))


def trade_quality_report(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Per release, counts of delivered rows with each kind of defect."""
    countries = read_input(spark, data_dir, "country_codes")
    return Q.quality_report(_trade(spark, data_dir), countries, config.broadcast_row_limit)


def release_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows whose value or weight changed between their two newest releases."""
    return Q.release_restatements(Q.curated_flows(_trade(spark, data_dir)))


def merge_trade_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each (year, exporter, importer, product) flow, as merged.

    The delivered rows are merged into one lasting table below the session's
    shared folder. Calls for the same input folder share it, and rows that it
    has taken in before leave it as it is.
    """
    path = work_folder(spark, data_dir, "latest_flows")
    return merge_releases(spark, _trade(spark, data_dir), path)


def newest_matches(a: ExposureAnalysis, curated: DataFrame) -> DataFrame:
    """Newest version of each in-scope flow of ``curated``, paired with each matching entry.

    All rows of one flow share exporter, importer and code, so they match the
    same entries. Matching first (a broadcast join, no shuffle) means only
    matched rows are shuffled to pick the newest version, per flow and entry,
    instead of every delivered row.
    """
    rows = scope_importers(attach_parties(curated, a.tables.countries, a.config), a.scope, a.config)
    pairs = prefix_join(rows, a.watchlist, a.config)
    return Q.newest_versions(pairs, carry=("exporter_iso3", "importer_iso3", "good", "hs_code"))


def _exposure_by_year(spark: SparkSession, data_dir: str, config: ExposureConfig) -> DataFrame:
    a = analysis(spark, data_dir, config)
    latest = newest_matches(a, Q.curated_flows(a.tables.trade))
    return latest.groupBy("t", "importer_iso3").agg(
        total(usd("v")).alias("value_usd"), total("q").alias("weight_metric_tons")
    )


def exposure_by_year(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Flagged exposure per year and in-scope importer, newest flow versions."""
    return _exposure_by_year(spark, data_dir, config)


def exposure_year_change(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT,
                         from_year: int = 2023, to_year: int = 2024) -> DataFrame:
    """Change in flagged exposure value between two years per importer."""
    by_year = _exposure_by_year(spark, data_dir, config).filter(F.col("t").isin(from_year, to_year))
    old = total(F.when(F.col("t") == from_year, F.col("value_usd")))
    new = total(F.when(F.col("t") == to_year, F.col("value_usd")))
    return by_year.groupBy("importer_iso3").agg(
        old.alias(f"value_{from_year}_usd"), new.alias(f"value_{to_year}_usd")
    ).withColumn(
        "change_usd", (F.col(f"value_{to_year}_usd") - F.col(f"value_{from_year}_usd")).cast("decimal(38,3)")
    )


def exposure_by_release(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Flagged exposure per release, year and in-scope importer, each release on its own.

    Within a release the newest load of each flow counts. Comparing a year's
    rows across releases shows how restated values move the exposure totals.
    As in :func:`exposure_by_year`, flows are matched before versions are
    picked, so only matched rows are shuffled.
    """
    a = analysis(spark, data_dir, config)
    rows = scope_importers(
        attach_parties(Q.curated_flows(a.tables.trade), a.tables.countries, a.config), a.scope, a.config
    )
    pairs = prefix_join(rows, a.watchlist, a.config)
    latest = Q.newest_per_release(pairs, carry=("importer_iso3", "good", "hs_code"))
    return latest.groupBy("release", "t", "importer_iso3").agg(
        total(usd("v")).alias("value_usd"), total("q").alias("weight_metric_tons")
    )
