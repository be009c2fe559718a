"""Lasting tables in numbered versions.

The rows of a table lie in parts, folders that are written once and never
changed. An entry per version names the parts of every table in a home folder.
It is one small file written last, so readers see all tables as they were
before a job or as they are after it. One job at a time may write to a home.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.sources.writers import write_table

ENTRY = "version long, finished long, name string, part string, label string, rows long, stale long"


@dataclass(frozen=True)
class Part:
    """A folder of rows of table ``name``; ``stale`` of all rows before it went out of date with it."""

    name: str
    part: str
    label: str = ""
    rows: int = 0
    stale: int = 0


@dataclass(frozen=True)
class Version:
    """The parts that make up the tables in ``home``, oldest first."""

    home: str
    number: int = 0
    parts: tuple[Part, ...] = field(default=())

    def of(self, name: str) -> list[Part]:
        return [p for p in self.parts if p.name == name]

    def paths(self, name: str) -> list[str]:
        return [f"{self.home}/{p.part}" for p in self.of(name)]

    def adding(self, *parts: Part) -> "Version":
        return replace(self, parts=(*self.parts, *parts))

    def replacing(self, name: str, part: Part) -> "Version":
        return replace(self, parts=(*(p for p in self.parts if p.name != name), part))


def current_version(spark: SparkSession, home: str) -> Version:
    """The newest finished version of the tables in ``home``; version 0 has no parts."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{home}/versions")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return Version(home)
    entries = spark.read.schema(ENTRY).parquet(f"{home}/versions")
    newest = entries.agg(F.max("version")).first()[0]
    if newest is None:  # the first version is still being written
        return Version(home)
    rows = entries.filter(F.col("version") == newest).collect()
    # Parts are numbered by the order in which they were added.
    rows.sort(key=lambda r: r["part"])
    return Version(home, newest, tuple(Part(r["name"], r["part"], r["label"], r["rows"], r["stale"]) for r in rows))


def commit(spark: SparkSession, version: Version) -> Version:
    """Make ``version``, built from the current one, the new current version."""
    after = replace(version, number=version.number + 1)
    rows = [(after.number, time.time_ns(), p.name, p.part, p.label, p.rows, p.stale) for p in after.parts]
    spark.createDataFrame(rows, ENTRY).coalesce(1).write.mode("append").parquet(f"{after.home}/versions")
    return after


def write_part(version: Version, name: str, df: DataFrame, label: str = "", partition_by: list[str] | None = None) -> Part:
    """Write ``df`` as a new part; no reader sees it before a version with it is committed."""
    part = f"part-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write_table(df, f"{version.home}/{part}", partition_by)
    return Part(name, part, label)
