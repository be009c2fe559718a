"""Shards that each hold the same mixture of sources.

The rows of every source are shuffled by a seeded hash and ranked; a row's rank
divided by the size of its source places it on a common scale from 0 to 1.
Rows sorted by this fraction mix all sources in proportion at every point, so
equal cuts of the order are shards with the corpus's own mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.tables import saved

#: Slices that a ranking is split into; no task sorts more than one slice of a source.
SLICES = 512


def _ranked(rows: DataFrame, group: list[str], order: list[Column], rank: str) -> DataFrame:
    """Number rows from 1 within ``group``, by ``_slice`` and then ``order``.

    Each slice is numbered on its own and shifted by the rows of the slices
    before it, so a group of any size is spread over all tasks.
    """
    keys = [*group, "_slice"]
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*group)
    shifts = rows.groupBy(*keys).agg(F.count("*").alias("_rows")).select(
        *keys,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
        F.sum("_rows").over(everything).alias("_of"),
    )
    here = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_here", here).join(shifts, keys).withColumn(rank, F.col("_before") + F.col("_here"))


def interleaved_shards(
    rows: DataFrame, source: str = "source", key: str = "doc_id", shards: int = 8, seed: int = 17
) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, its place there, gapless from 0.

    Shard sizes differ by one row at most, and so does each source's share of
    them, up to rounding. The order depends on ``seed`` and ``key`` only. Rows
    without a source form one source of their own; repeated rows each get a
    place. Columns of ``rows`` named ``shard`` or ``slot`` are replaced. Pass
    narrow rows: all columns given are shuffled twice.
    """
    shuffled = F.xxhash64(F.lit(seed), F.col(key))
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = rows.select(
        F.struct(*kept).alias("_row"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_source"),
        shuffled.alias("_hash"),
        F.col(key).alias("_key"),
    ).withColumn("_slice", F.shiftrightunsigned("_hash", 32) % SLICES)
    # The slices must follow the order they cut, so the slice comes first in it.
    ranked = _ranked(placed, ["_source"], [F.col("_hash"), F.col("_key")], "_rank")
    fraction = (F.col("_rank") - 0.5) / F.col("_of")
    mixed = saved(ranked.select("_row", "_source", "_hash", "_key", fraction.alias("_at")), "mixed")
    mixed = mixed.withColumn("_slice", F.floor(F.col("_at") * SLICES)).withColumn("_all", F.lit(0))
    order = [F.col(c) for c in ("_at", "_hash", "_source", "_key")]
    place = F.col("_place") - 1
    shard = F.expr(f"(_place - 1) * {shards} div _of")
    # The first place of shard s is the least p with p * shards >= s * rows.
    first = F.expr(f"(_shard * _of + {shards - 1}) div {shards}")
    return (
        _ranked(mixed, ["_all"], order, "_place")
        .withColumn("_shard", shard)
        .select("_row.*", F.col("_shard").cast("int").alias("shard"), (place - first).alias("slot"))
    )
