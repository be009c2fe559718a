"""Exposure kept up to date from changed flows alone, with a record of what moved it.

Each delivery is merged into a lasting flows table. A flow that it adds counts
with its value, one that it restates with the difference, so the stored
exposure equals a full recomputation without reading the flows that stayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.config import DEFAULT, ExposureConfig
from flowlens.functions import total, usd
from flowlens.operators.matching import attach_parties, prefix_join, scope_importers
from flowlens.plans.analysis import ExposureAnalysis
from flowlens.plans.flow_table import changed_rows, compacted, write_changes
from flowlens.sources import TradeTables, work_folder
from flowlens.sources.versions import commit, current_version, write_part

REVISIONS = "revisions"
COLUMNS = "release int, t int, importer_iso3 string, exposure_usd decimal(38,3), new_usd decimal(38,3), restated_usd decimal(38,3)"
KEY = ["t", "importer_iso3"]


def exposure_changes(a: ExposureAnalysis, changes: DataFrame) -> DataFrame:
    """Per year and importer, flagged value from new flows and from restated ones."""
    known = scope_importers(attach_parties(changes, a.tables.countries, a.config), a.scope, a.config)
    new, old = F.coalesce(usd("v"), F.lit(0)), F.coalesce(usd("old.v"), F.lit(0))
    return prefix_join(known, a.watchlist, a.config).groupBy(*KEY).agg(
        total(F.when(F.col("old").isNull(), new)).alias("new_usd"),
        total(F.when(F.col("old").isNotNull(), new - old)).alias("restated_usd"),
    )


def stored_exposure(spark: SparkSession, home: str) -> DataFrame:
    """The exposure per year and importer after the last delivery."""
    return _exposure(spark, current_version(spark, home)).select(*KEY, "exposure_usd")


def _exposure(spark: SparkSession, version) -> DataFrame:
    newest = version.paths(REVISIONS)[-1:]
    return spark.read.schema(COLUMNS).parquet(*newest) if newest else spark.createDataFrame([], COLUMNS)


def take_in_delivery(spark: SparkSession, delivery: DataFrame, release: int, a: ExposureAnalysis, home: str) -> None:
    """Merge the ``delivery`` of a release into the flows in ``home`` and bring the exposure up to date.

    Flows and exposure change together for readers. A delivery that is taken
    in again changes nothing; a corrected one is recorded as a further revision.
    """
    version = current_version(spark, home)
    part = write_changes(spark, version, delivery)
    if not part and str(release) in {p.label for p in version.of(REVISIONS)}:
        return
    rows = _exposure(spark, version).select(*KEY, "exposure_usd", *(F.lit(0).alias(c) for c in ("new_usd", "restated_usd")))
    if part:
        rows = rows.unionByName(exposure_changes(a, changed_rows(spark, version, part)), allowMissingColumns=True)
    new, restated = total("new_usd"), total("restated_usd")
    after = rows.groupBy(*KEY).agg(
        (total("exposure_usd") + new + restated).cast("decimal(38,3)").alias("exposure_usd"),
        new.alias("new_usd"), restated.alias("restated_usd"),
    ).select(F.lit(release).alias("release"), *KEY, "exposure_usd", "new_usd", "restated_usd")
    revision = write_part(version, REVISIONS, after, str(release))
    if part:
        version = compacted(spark, version.adding(part))
    commit(spark, version.adding(revision))


def recorded_revisions(spark: SparkSession, home: str) -> DataFrame:
    """Per release, year and importer: the exposure after its last delivery, and what its deliveries changed."""
    paths = current_version(spark, home).paths(REVISIONS)
    rows = spark.read.schema(COLUMNS).parquet(*paths).withColumn("part", F.input_file_name())
    return rows.groupBy("release", *KEY).agg(
        F.max_by("exposure_usd", "part").alias("exposure_usd"), total("new_usd").alias("new_usd"), total("restated_usd").alias("restated_usd")
    )


def exposure_revision_run(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT) -> DataFrame:
    """Take in the delivered releases, lowest first; return how each moved the exposure published before."""
    home = work_folder(spark, data_dir, "exposure_revisions")
    a = ExposureAnalysis(TradeTables.load(spark, data_dir), config)
    trade = a.tables.trade
    releases = sorted(r[0] for r in trade.select("release").distinct().collect())
    if not releases:
        raise ValueError("no release was delivered")
    for release in releases:
        take_in_delivery(spark, trade.filter(F.col("release") == release), release, a, home)
    return recorded_revisions(spark, home)
