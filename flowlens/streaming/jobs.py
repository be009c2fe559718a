"""Structured Streaming jobs over arriving trade files.

Each job reads new Parquet files of trade rows from a landing folder and
keeps one output current. Progress and state live in a checkpoint folder, so
a job that is stopped (or loses executors, or its driver) resumes where it
left off: every input row is counted once.

* :func:`start_trade_ingest` appends curated rows (partitioned by year) and
  rejected rows to two file sinks, whose commit logs make appends exactly-once.
* :func:`start_matched_flows` appends matches of 2024 flows to the watchlist.
  It is stateless: joins with the fixed tables are broadcast stream-static joins.
* :func:`start_importer_exposure` and :func:`start_bloc_summary` keep running
  sums per (importer, good) or per good in the state store. The state is
  bounded by the dimension tables, not by trade, so the whole result is
  written each batch, into a folder per batch; :func:`read_published` reads
  the newest one.
* :func:`start_release_upsert` merges each batch into the newest-version
  table. The merge rule is deterministic, so replaying a batch after a
  failure, or receiving a row twice, leaves the table unchanged.

No watermark is set: late rows are always counted, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.config import DEFAULT, ExposureConfig
from flowlens.functions import total, usd
from flowlens.operators import exposure as X
from flowlens.operators import matching as M
from flowlens.operators import quality as Q
from flowlens.operators.broadcast import broadcast_dimension
from flowlens.plans.analysis import ExposureAnalysis
from flowlens.plans.flow_table import merge_releases
from flowlens.sources import TradeTables, read_input
from flowlens.sources.schemas import TRADE_FLOWS


def trade_stream(
    spark: SparkSession,
    landing_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New trade files of ``landing_dir`` as a stream, with the declared schema.

    Files are taken oldest first, so rows arrive in load order when files are
    delivered in load order.
    """
    reader = spark.readStream.schema(TRADE_FLOWS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).select(*Q.TRADE_COLUMNS)


def _fixed_tables(spark: SparkSession, tables_dir: str, stream: DataFrame) -> TradeTables:
    return TradeTables(
        trade=stream,
        countries=read_input(spark, tables_dir, "country_codes"),
        listings=read_input(spark, tables_dir, "goods_list"),
        code_map=read_input(spark, tables_dir, "goods_codes"),
        blocs=read_input(spark, tables_dir, "bloc_members"),
        overrides=read_input(spark, tables_dir, "alias_overrides"),
    )


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_trade_ingest(
    stream: DataFrame,
    curated_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Append curated rows (partitioned by year) and quarantined rows."""
    curated = _trigger(
        Q.curated_flows(stream).writeStream.format("parquet").partitionBy("t")
        .option("checkpointLocation", f"{checkpoint_root}/curated"),
        available_now, interval,
    ).start(curated_path)
    quarantine = _trigger(
        Q.quarantined_rows(stream).writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/quarantine"),
        available_now, interval,
    ).start(quarantine_path)
    return [curated, quarantine]


def start_matched_flows(
    analysis: ExposureAnalysis,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append every match of an arriving flow of the year to ``output_path``."""
    matches = M.matched_rows(M.prefix_join(analysis.flows, analysis.entries, analysis.config))
    writer = matches.writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, interval).start(output_path)


def _running_good_totals(analysis: ExposureAnalysis, keys: list[str]) -> DataFrame:
    return analysis.prefix_matches.groupBy(*keys).agg(
        total(usd("v")).alias(X.VALUE), total("q").alias(X.WEIGHT)
    )


def _publish(df: DataFrame, path: str, batch_id: int) -> None:
    # Each batch writes the whole current result to a folder of its own; a
    # batch replayed after a failure rewrites only the folder of that batch.
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result written by a running-total job at ``path``."""
    batches = spark.read.parquet(path)
    newest = batches.agg(F.max("batch_id")).first()[0]
    return batches.filter(F.col("batch_id") == newest).drop("batch_id")


def start_importer_exposure(
    analysis: ExposureAnalysis,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the importer summary (totals and top good) current at ``output_path``."""
    sums = _running_good_totals(analysis, ["importer_iso3", "good"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = X.sum_by(batch, "importer_iso3").select(
            "importer_iso3",
            F.col(X.VALUE).alias("total_value_usd"),
            F.col(X.WEIGHT).alias("total_weight_metric_tons"),
        )
        top = X.top_good_per_importer(batch)
        _publish(totals.join(top, "importer_iso3", "left"), output_path, batch_id)

    writer = (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now, interval).start()


def start_bloc_summary(
    analysis: ExposureAnalysis,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the one-row EU bloc summary current at ``output_path``."""
    config = analysis.config
    members = None if config.parity else analysis.eu_members
    rows = analysis.prefix_matches
    if members is not None:
        keep = broadcast_dimension(members.select(F.col("iso3").alias("importer_iso3")), config)
        rows = rows.join(keep, "importer_iso3", "left_semi")
    sums = rows.groupBy("good").agg(total(usd("v")).alias(X.VALUE), total("q").alias(X.WEIGHT))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish(X.bloc_summary(batch, config.eu_label), output_path, batch_id)

    writer = (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now, interval).start()


def start_release_upsert(
    stream: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Merge each batch of arriving rows into the newest-version table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_releases(batch.sparkSession, batch, table_path)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(merge)
    return _trigger(writer, available_now, interval).start()


def streaming_analysis(
    spark: SparkSession,
    tables_dir: str,
    landing_dir: str,
    file_glob: str = "*.parquet",
    config: ExposureConfig = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> ExposureAnalysis:
    """An exposure analysis whose trade table is the stream of arriving files."""
    stream = trade_stream(spark, landing_dir, file_glob, max_files_per_trigger)
    return ExposureAnalysis(_fixed_tables(spark, tables_dir, stream), config)
