"""Declared schemas of the input tables.

Every read binds columns by name and casts them to these types; nothing is
inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRADE_FLOWS = T.StructType(
    [
        T.StructField("t", T.IntegerType()),  # year
        T.StructField("i", T.LongType()),  # exporter country code
        T.StructField("j", T.LongType()),  # importer country code
        T.StructField("k", T.StringType()),  # product code as delivered
        T.StructField("v", T.DecimalType(18, 3)),  # value, thousand USD
        T.StructField("q", T.DecimalType(18, 3)),  # quantity, metric tons
        T.StructField("release", T.IntegerType()),  # data release, yyyymm
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

COUNTRY_CODES = T.StructType(
    [
        T.StructField("country_code", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("country_iso2", T.StringType()),
        T.StructField("country_iso3", T.StringType()),
    ]
)

GOODS_LIST = T.StructType(
    [
        T.StructField("Country", T.StringType()),
        T.StructField("Good", T.StringType()),
        T.StructField("Child_Labor", T.StringType()),
        T.StructField("Forced_Labor", T.StringType()),
        T.StructField("Forced_Child_Labor", T.StringType()),
    ]
)

GOODS_CODES = T.StructType(
    [
        T.StructField("Good", T.StringType()),
        T.StructField("HTS_code_US", T.StringType()),
    ]
)

BLOC_MEMBERS = T.StructType(
    [
        T.StructField("bloc", T.StringType()),
        T.StructField("iso3", T.StringType()),
    ]
)

ALIAS_OVERRIDES = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("iso3", T.StringType()),
    ]
)

RELEASE_DATES = T.StructType(
    [
        T.StructField("release", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "trade_flows": TRADE_FLOWS,
    "country_codes": COUNTRY_CODES,
    "goods_list": GOODS_LIST,
    "goods_codes": GOODS_CODES,
    "bloc_members": BLOC_MEMBERS,
    "alias_overrides": ALIAS_OVERRIDES,
    "release_dates": RELEASE_DATES,
}
