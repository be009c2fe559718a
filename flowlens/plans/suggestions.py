"""Suggestions for manual work on names: aliases, codes and spellings.

None of them changes a report. They show what an unresolved country name
probably means, which goods of the code map are worded like a flagged one, and
how names that were decoded with the wrong character set should read.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.config import DEFAULT, ExposureConfig
from flowlens.functions import norm_text
from flowlens.functions.text import repaired_encoding
from flowlens.plans.reports import analysis
from flowlens.sources import read_input

#: Shortest name that is compared, and largest number of wrong characters.
SHORTEST, MISTAKES = 5, 2


def _pieces(size: F.Column, shifts: range) -> F.Column:
    """Number and place of the pieces that a text of length ``size`` is cut into, moved by each of ``shifts``."""
    n = MISTAKES + 1
    width = F.floor(size / n).cast("int")
    return F.array(*(
        F.struct(F.lit(i).alias("piece"), (i * width + 1 + shift).cast("int").alias("start"),
                 (width if i < n - 1 else size - i * width).cast("int").alias("length"))
        for i in range(n) for shift in shifts
    ))


def similar_aliases(spellings: DataFrame, lookup: DataFrame) -> DataFrame:
    """For each ``spelling``, the countries with an alias at most two characters away.

    An alias is cut into three pieces. Two mistakes leave one of them whole and
    move it by two places at most, so a spelling is compared only with aliases
    that share a piece with it, never with all.
    """
    kept = spellings.select("spelling").distinct().filter(F.length("spelling") >= SHORTEST)
    kept = kept.join(lookup.select(F.col("alias").alias("spelling")), "spelling", "left_anti")
    aliases = lookup.filter(F.length("alias") >= SHORTEST).select("alias", "country_iso3", F.length("alias").alias("size"))
    text = F.col("at.piece").alias("piece")
    indexed = aliases.withColumn("at", F.explode(_pieces(F.col("size"), range(1)))).select(
        "alias", "country_iso3", "size", text, F.substr("alias", F.col("at.start"), F.col("at.length")).alias("text")
    )
    sizes = F.sequence(F.greatest(F.length("spelling") - MISTAKES, F.lit(SHORTEST)), F.length("spelling") + MISTAKES)
    wanted = (
        kept.withColumn("size", F.explode(sizes))
        .withColumn("at", F.explode(_pieces(F.col("size"), range(-MISTAKES, MISTAKES + 1))))
        .filter("at.start > 0")
        .select("spelling", "size", text, F.substr("spelling", F.col("at.start"), F.col("at.length")).alias("text"))
        .distinct()
    )
    near = wanted.join(indexed, ["size", "piece", "text"]).select("spelling", "alias", "country_iso3").distinct()
    distance = F.levenshtein("spelling", "alias", MISTAKES)
    return (
        near.withColumn("distance", distance).filter(F.col("distance") > 0)
        .groupBy("spelling", "country_iso3").agg(F.min(F.struct("distance", "alias")).alias("best"))
        .select("spelling", "country_iso3", "best.alias", "best.distance")
    )


def suggested_good_codes(spark: SparkSession, data_dir: str, config: ExposureConfig = DEFAULT, top: int = 3) -> DataFrame:
    """For each flagged good, the goods of the code map worded most like it, with their codes.

    Words count by their rarity. ``mapped`` tells whether the good has codes of
    its own; the suggestions then serve to check them.
    """
    a = analysis(spark, data_dir, config)
    goods = a.flagged.select(norm_text("Good").alias("text")).distinct()
    mapped = a.codes_per_good.select(F.col("good_norm").alias("text"), "hs_codes")
    texts = goods.union(mapped.select("text")).distinct()
    number = texts.count()
    words = texts.select("text", F.explode(F.array_distinct(F.filter(F.split("text", " "), lambda w: w != ""))).alias("word"))
    weights = words.groupBy("word").agg(F.log1p(F.lit(number) / F.count(F.lit(1))).alias("weight"))
    weighed = words.join(weights, "word")
    whole = weighed.groupBy("text").agg(F.sum("weight").alias("whole"))
    mine = weighed.join(goods, "text", "left_semi").select(F.col("text").alias("good_norm"), "word", "weight")
    theirs = weighed.join(mapped.select("text"), "text", "left_semi").select(F.col("text").alias("candidate"), "word")
    shared = mine.join(theirs, "word").filter("good_norm != candidate").groupBy("good_norm", "candidate").agg(F.sum("weight").alias("shared"))
    similar = (
        shared.join(whole.select(F.col("text").alias("good_norm"), F.col("whole").alias("x")), "good_norm")
        .join(whole.select(F.col("text").alias("candidate"), F.col("whole").alias("y")), "candidate")
        .withColumn("similarity", F.round(F.col("shared") / (F.col("x") + F.col("y") - F.col("shared")), 6))
    )
    rank = F.row_number().over(Window.partitionBy("good_norm").orderBy(F.desc("similarity"), "candidate"))
    best = similar.withColumn("suggestion_rank", rank).filter(F.col("suggestion_rank") <= top)
    own = mapped.select(F.col("text").alias("good_norm"), F.lit(True).alias("_mapped"))
    return best.join(mapped.withColumnRenamed("text", "candidate"), "candidate").join(own, "good_norm", "left").select(
        "good_norm", "suggestion_rank", "candidate", "similarity", "hs_codes", F.coalesce("_mapped", F.lit(False)).alias("mapped")
    )


def misencoded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and good names that were decoded with the wrong character set, with their repaired spelling.

    For display only: the join keys treat both spellings alike already.
    """
    columns = [("country_codes", "country_name"), ("goods_list", "Country"), ("goods_list", "Good"), ("goods_codes", "Good")]
    names = [
        read_input(spark, data_dir, table).select(F.lit(f"{table}.{column}").alias("source"), F.col(column).alias("name"))
        for table, column in columns
    ]

    @F.pandas_udf("string")
    def repaired(texts: pd.Series) -> pd.Series:
        return texts.map(repaired_encoding)

    odd = reduce(DataFrame.union, names).filter(F.col("name").rlike(r"[^\x00-\x7F]"))
    return odd.groupBy("source", "name").agg(F.count(F.lit(1)).alias("rows")).select(
        "source", "name", repaired("name").alias("repaired"), "rows"
    ).filter("repaired is not null")
