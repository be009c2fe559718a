"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.tables import saved


def _starred(links: DataFrame, large: bool) -> DataFrame:
    """Point neighbours of each node at the least of them: the larger ones, or the others and itself.

    The least neighbour is found by an aggregation and joined back, so a node
    with very many links is summed up before the shuffle and split in the join.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.unionByName(turned) if large else links  # a > b in every link
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = around.join(least, "a")
    if large:
        joined = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        others = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        joined = others.unionByName(least.select("a", F.col("least").alias("b")))
    return joined.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``a`` and ``b``, the least node of its component, for each node but the least ones.

    Alternates large and small stars (Kiveris et al., 2014) until links stay as
    they are. Each step is written to the shared folder.
    """
    up = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = saved(links.where("a != b").select(*up).distinct(), "links")
    state = None
    while True:
        links = saved(_starred(_starred(links, large=True), large=False), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return links
        state = now
