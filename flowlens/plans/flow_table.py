"""The lasting table of flows: the newest version of each flow, taken in release by release.

A delivery adds a part with the flows that it changes, so one that is taken in
again adds nothing. When too many stored rows are out of date, the table is
written anew as a single part.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.operators import quality as Q
from flowlens.sources.schemas import TRADE_FLOWS
from flowlens.sources.versions import Part, Version, commit, current_version, write_part

FLOWS = "flows"
CHANGES = T.StructType([*TRADE_FLOWS, T.StructField("old", T.StructType([TRADE_FLOWS[c] for c in ("v", "q", "release", "loaded_at")]))])
#: The table is written anew when it has more parts than this, or more than one row in four is out of date.
MOST_PARTS, STALE_SHARE = 16, 0.25


def stored_rows(spark: SparkSession, version: Version) -> DataFrame:
    """All stored rows, those that are out of date included."""
    parts = [spark.read.schema(TRADE_FLOWS).parquet(path).select(*Q.TRADE_COLUMNS) for path in version.paths(FLOWS)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], TRADE_FLOWS)


def newest_flows(spark: SparkSession, version: Version) -> DataFrame:
    """The newest version of each flow. A table of one part is read as it is, without a shuffle."""
    rows = stored_rows(spark, version)
    return rows if len(version.of(FLOWS)) < 2 else Q.newest_versions(rows)


def write_changes(spark: SparkSession, version: Version, delivery: DataFrame) -> Part | None:
    """Write the flows of ``delivery`` that are new or newer than the stored ones, or nothing if there are none.

    Each has the version that it replaces in ``old`` (null for a new flow).
    Only the stored flows of the years delivered are read.
    """
    incoming = Q.curated_flows(delivery)
    years = [r["t"] for r in incoming.select("t").distinct().collect()]
    changes = Q.flow_changes(stored_rows(spark, version).filter(F.col("t").isin(years)), incoming)
    if not years:
        return None
    part = write_part(version, FLOWS, changes, partition_by=["t"])
    rows, stale = changed_rows(spark, version, part).agg(F.count(F.lit(1)), F.count("old")).first()
    return replace(part, rows=rows, stale=stale) if rows else None


def changed_rows(spark: SparkSession, version: Version, part: Part) -> DataFrame:
    """The changes that :func:`write_changes` wrote."""
    return spark.read.schema(CHANGES).parquet(f"{version.home}/{part.part}")


def compacted(spark: SparkSession, version: Version) -> Version:
    """``version``, with the flows in a new single part if it is time for that."""
    parts = version.of(FLOWS)
    rows, stale = sum(p.rows for p in parts), sum(p.stale for p in parts)
    if len(parts) <= MOST_PARTS and stale <= STALE_SHARE * rows:
        return version
    part = write_part(version, FLOWS, newest_flows(spark, version), partition_by=["t"])
    return version.replacing(FLOWS, replace(part, rows=rows - stale))


def merge_releases(spark: SparkSession, rows: DataFrame, home: str) -> DataFrame:
    """Merge ``rows`` into the flows table in ``home`` and return its flows.

    A merge that dies changes nothing, and one that is repeated, as a stream
    does after a failure, adds nothing.
    """
    version = current_version(spark, home)
    part = write_changes(spark, version, rows)
    if part:
        version = commit(spark, compacted(spark, version.adding(part)))
    return newest_flows(spark, version)


def read_latest(spark: SparkSession, home: str) -> DataFrame:
    """The newest version of each flow in a table written by :func:`merge_releases`."""
    return newest_flows(spark, current_version(spark, home))
