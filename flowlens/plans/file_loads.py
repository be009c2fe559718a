"""Loading of trade files that may be delivered again under their old names.

A ledger keeps the size, time and content digest of every file taken in. A
file that looks as before is not read again; one whose rows are the same in
any order is left alone; other content replaces the file's earlier rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions import total, usd
from flowlens.operators.quality import TRADE_COLUMNS
from flowlens.sources.schemas import TRADE_FLOWS
from flowlens.sources.versions import Version, commit, current_version, write_part

ROWS, LEDGER = "rows", "ledger"
ENTRY = (
    "file string, bytes long, modified timestamp, rows long, digest array<decimal(38,0)>, part string, delivery long, outcome string"
)


def _name(path: str, folder: str) -> F.Column:
    # A file is what lies directly in the delivery's folder; it may be a folder of part files itself.
    at = F.instr(path, folder.rstrip("/").rpartition("/")[2] + "/")
    rest = F.substr(F.col(path), at + F.lit(len(folder.rstrip("/").rpartition("/")[2]) + 1))
    return F.url_decode(F.split_part(rest, F.lit("/"), F.lit(1)))


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Name, size and newest change of each file in ``folder``; no file is opened."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return found.groupBy(_name("path", folder).alias("file")).agg(
        F.sum("length").alias("bytes"), F.max("modificationTime").alias("modified")
    )


def _ledger(spark: SparkSession, version: Version) -> DataFrame:
    paths = version.paths(LEDGER)
    return spark.read.schema(ENTRY).parquet(*paths) if paths else spark.createDataFrame([], ENTRY)


def _read(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """The rows of the files ``names`` of a delivery, with the ``path`` that each was read from."""
    if not names:
        return spark.createDataFrame([], TRADE_FLOWS).withColumn("path", F.lit(""))
    read = spark.read.schema(TRADE_FLOWS).option("recursiveFileLookup", "true")
    return read.parquet(*(f"{folder.rstrip('/')}/{name}" for name in names)).select(*TRADE_COLUMNS, F.col("_metadata.file_path").alias("path"))


def _paths(rows: DataFrame, folder: str) -> DataFrame:
    """Per path of ``rows``: the ``file`` that it belongs to, its number of rows ``n`` and their ``sums``.

    These are sums of two hashes over all rows. Each is summed up in two halves,
    which fit long integers as long as a path holds fewer than 2^31 rows.
    """
    hashes = [F.xxhash64(F.lit(seed), *TRADE_COLUMNS) for seed in (1, 2)]
    halves = [F.sum(half).cast("decimal(20,0)") for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    whole = [(high * F.lit(1 << 32) + low).cast("decimal(38,0)") for high, low in zip(halves[::2], halves[1::2])]
    sums = rows.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.array(*whole).alias("sums"))
    return sums.withColumn("file", _name("path", folder))


def take_in_files(spark: SparkSession, folder: str, home: str) -> None:
    """Take in the files of a delivery in ``folder``; the table and its ledger in ``home`` change together.

    A job that dies leaves both as they were, and can be repeated.
    """
    version = current_version(spark, home)
    ledger = _ledger(spark, version)
    known = ledger.select("file", F.struct("bytes", "modified").alias("_seen"), "rows", "digest", "part")
    files = delivered_files(spark, folder).join(known, "file", "left").withColumn("_same", F.struct("bytes", "modified").eqNullSafe(F.col("_seen")))
    # Names come from Spark's own listing of the folder, which the driver holds anyway.
    looked_at = [r["file"] for r in files.filter(~F.col("_same")).select("file").collect()]
    paths = _paths(_read(spark, folder, looked_at), folder).checkpoint()
    # A file without rows has a digest too.
    digests = paths.groupBy("file").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in (0, 1))).alias("found"))
    nothing = F.array(F.lit(0).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    judged = files.join(digests, "file", "left").withColumn("found", F.when(F.col("_same"), F.col("digest")).otherwise(F.coalesce("found", nothing)))
    judged = judged.withColumn("n", F.when(F.col("_same"), F.col("rows")).otherwise(F.coalesce("n", F.lit(0))))
    same = (F.col("n") == F.col("rows")) & (F.col("found") == F.col("digest"))
    outcome = F.when(F.col("digest").isNull(), "new").when(same, "unchanged").otherwise("replaced")
    judged = judged.select("file", "bytes", "modified", F.col("n").alias("rows"), F.col("found").alias("digest"), "part", outcome.alias("outcome")).checkpoint()
    changed = [r["file"] for r in judged.filter("outcome != 'unchanged'").select("file").collect()]
    # A short row per path tells each row's file, so the rows are written where they are read.
    rows = _read(spark, folder, changed).join(F.broadcast(paths.select("path", "file")), "path").drop("path")
    written = write_part(version, ROWS, rows)
    entries = judged.select(
        "file", "bytes", "modified", "rows", "digest", F.when(F.col("outcome") == "unchanged", F.col("part")).otherwise(F.lit(written.part)).alias("part"),
        F.lit(version.number + 1).cast("long").alias("delivery"), "outcome",
    )
    others = ledger.join(judged.select("file"), "file", "left_anti").select(*entries.columns)
    if changed:
        version = version.adding(written)
    commit(spark, version.replacing(LEDGER, write_part(version, LEDGER, entries.unionByName(others))))


def loaded_rows(spark: SparkSession, home: str) -> DataFrame:
    """The latest rows of every file taken in, with the ``file`` they came from."""
    version = current_version(spark, home)
    parts = [
        spark.read.schema(T.StructType([*TRADE_FLOWS, T.StructField("file", T.StringType())]))
        .parquet(path).withColumn("part", F.lit(part.part))
        for path, part in zip(version.paths(ROWS), version.of(ROWS))
    ]
    empty = spark.createDataFrame([], TRADE_FLOWS).withColumn("file", F.lit("")).withColumn("part", F.lit(""))
    current = _ledger(spark, version).select("file", "part")
    return reduce(DataFrame.unionByName, parts, empty).join(current, ["file", "part"], "left_semi").drop("part")


def last_delivery(spark: SparkSession, home: str) -> DataFrame:
    """Per file of the last delivery: what became of it, and its rows and value in the table."""
    version = current_version(spark, home)
    files = _ledger(spark, version).filter(F.col("delivery") == version.number).select("file", "outcome")
    sums = loaded_rows(spark, home).groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.sum(usd("v")).alias("v"))
    return files.join(sums, "file", "left").groupBy("file", "outcome").agg(
        F.coalesce(F.max("rows"), F.lit(0)).alias("rows"), total("v").alias("value_usd")
    )
