"""Column functions and the two physical forms of the prefix join, on small built rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import norm_rows, sort_key
from flowlens.config import ExposureConfig
from flowlens.functions import (
    code_prefix, flow_code, format_measure, has_code, norm_text, strip_leading_zeros, total,
)
from flowlens.operators import matching as M


def one_column(spark, values, dtype=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("c", dtype)]))


def apply(spark, fn, values, dtype=T.StringType()):
    df = one_column(spark, values, dtype)
    return [r[0] for r in df.select(fn("c")).collect()]


def test_norm_text(spark):
    values = [None, "", "  Côte d'Ivoire ", "CÃ´te d'Ivoire", "Korea,  Rep.", "BOLIVIA-", "x__y--z", "A1 b2"]
    assert apply(spark, norm_text, values) == [
        "", "", "c te d ivoire", "c te d ivoire", "korea rep", "bolivia", "x y z", "a1 b2",
    ]


def test_code_prefix_keeps_zeros_and_cuts(spark):
    values = [None, "85", "0813", "4823.53", "4823.53.7369", "50-63", "tbd", "n/a", " 0101.10 "]
    assert apply(spark, code_prefix, values) == [
        "", "85", "0813", "482353", "482353", "5063", "", "", "010110",
    ]


def test_flow_code_restores_lost_zeros(spark):
    values = ["71080", " 71080", "071080", "0101.10", "TOTAL", "9999AA", "", None, "1234567", "85"]
    assert apply(spark, flow_code, values) == [
        "071080", "071080", "071080", "010110", "", "9999", "", "", "123456", "000085",
    ]


def test_has_code_agrees_with_flow_code(spark):
    values = ["71080", " 71080", "0101.10", "TOTAL", "9999AA", "", None, " ", ".", "a1"]
    df = one_column(spark, values)
    rows = df.select(has_code("c").alias("h"), (flow_code("c") != "").alias("f")).collect()
    assert [r.h for r in rows] == [bool(r.f) for r in rows]
    assert [r.h for r in rows] == [True, True, True, False, True, False, False, False, False, True]


def test_strip_leading_zeros(spark):
    assert apply(spark, strip_leading_zeros, ["071080", "000085", "850000", ""]) == [
        "71080", "85", "850000", "",
    ]


def test_format_measure_rounds_half_to_even(spark):
    values = ["0.5", "1.5", "2.5", "1234.4", "-1234567.5", None, "abc", "1e3"]
    assert apply(spark, format_measure, values) == [
        "0", "2", "2", "1,234", "-1,234,568", "", "", "1,000",
    ]


def test_total_of_nulls_is_zero(spark):
    schema = T.StructType([T.StructField("g", T.StringType()), T.StructField("x", T.DecimalType(18, 3))])
    df = spark.createDataFrame([("a", None), ("a", None), ("b", Decimal("1.5")), ("b", None)], schema)
    got = {r.g: r.s for r in df.groupBy("g").agg(total("x").alias("s")).collect()}
    assert got == {"a": Decimal("0.000"), "b": Decimal("1.500")}


@pytest.fixture()
def small_match_input(spark):
    # Made-up flows and entries: overlapping prefixes, a repeated entry, a
    # repeated flow, codes of other exporters and a prefix longer than the code.
    flows = spark.createDataFrame(
        [
            ("CHN", "850110", 1), ("CHN", "850110", 1), ("CHN", "853922", 2), ("CHN", "610910", 3),
            ("BRA", "090111", 4), ("BRA", "090211", 5), ("IND", "850110", 6), ("CHN", "85", 7),
        ],
        "exporter_iso3 string, k string, row int",
    )
    entries = spark.createDataFrame(
        [
            ("CHN", "Electronics", "85"), ("CHN", "Lamps", "853922"), ("CHN", "Lamps", "853922"),
            ("BRA", "Coffee", "0901"), ("IND", "Garments", "61"), ("CHN", "Motors", "8501101"),
        ],
        "origin_iso3 string, good string, hs_code string",
    )
    return flows, entries


def rows(df, cols):
    return sorted(norm_rows([tuple(r) for r in df.select(*cols).collect()]), key=sort_key)


def test_prefix_join_forms_agree(spark, small_match_input):
    flows, entries = small_match_input
    cols = ["exporter_iso3", "k", "row", "good", "hs_code"]
    broadcast_form = M.prefix_join(flows, entries, ExposureConfig())
    shuffle_form = M.prefix_join(flows, entries, ExposureConfig(broadcast_row_limit=0))
    expected = sorted(
        [
            ("CHN", "850110", 1, "Electronics", "85"), ("CHN", "850110", 1, "Electronics", "85"),
            ("CHN", "853922", 2, "Electronics", "85"), ("CHN", "853922", 2, "Lamps", "853922"),
            ("CHN", "853922", 2, "Lamps", "853922"), ("BRA", "090111", 4, "Coffee", "0901"),
            ("CHN", "85", 7, "Electronics", "85"),
        ],
        key=sort_key,
    )
    assert rows(broadcast_form, cols) == expected
    assert rows(shuffle_form, cols) == expected


def test_prefix_semi_join_forms_agree(spark, small_match_input):
    flows, entries = small_match_input
    cols = ["exporter_iso3", "k", "row"]
    a = M.prefix_semi_join(flows, entries, ExposureConfig())
    b = M.prefix_semi_join(flows, entries, ExposureConfig(broadcast_row_limit=0))
    expected = sorted(
        [("CHN", "850110", 1), ("CHN", "850110", 1), ("CHN", "853922", 2), ("BRA", "090111", 4),
         ("CHN", "85", 7)],
        key=sort_key,
    )
    assert rows(a, cols) == expected
    assert rows(b, cols) == expected


def test_entries_per_code_counts_distinct_entries(spark, small_match_input):
    flows, entries = small_match_input
    got = M.entries_per_code(flows, entries, ExposureConfig(broadcast_row_limit=0))
    assert rows(got, ["exporter_iso3", "k", "entries"]) == sorted(
        [("CHN", "850110", 1), ("CHN", "853922", 2), ("BRA", "090111", 1), ("CHN", "85", 1)],
        key=sort_key,
    )
    assert got.filter(F.col("entries") < 1).count() == 0
