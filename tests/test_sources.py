"""CSV round trips through the report writer and the declared-schema readers."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from flowlens.sources import read_table, write_csv_report, write_table
from flowlens.sources.schemas import INPUT_SCHEMAS


def test_csv_report_round_trip(spark):
    # Made-up rows with a quoted comma, an accent, a leading zero, a trailing
    # blank, an empty string and a null weight.
    schema = T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("weight", T.DecimalType(18, 3)),
    ])
    rows = [
        ("Korea, Rep.", "0901", Decimal("1.500")),
        ("Côte d'Ivoire", "071080", None),
        ("Lamps ", "853922", Decimal("0.000")),
        ('Say "hi"', "85", Decimal("12.250")),
    ]
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/report"
    write_csv_report(spark.createDataFrame(rows, schema), path, single_file=True)
    back = read_table(spark, path, schema, fmt="csv")
    assert sorted((tuple(r) for r in back.collect()), key=lambda r: r[0]) == sorted(rows, key=lambda r: r[0])


def test_writers_never_replace_output(spark):
    path = tempfile.mkdtemp(prefix="out-", dir="/tmp") + "/table"
    df = spark.createDataFrame([(1,)], "x int")
    write_table(df, path)
    with pytest.raises(Exception):
        write_table(df, path)
    assert [r.x for r in spark.read.parquet(path).collect()] == [1]


def test_csv_reader_binds_columns_by_name(spark):
    # A made-up country file whose columns come in another order, with a
    # non-numeric code that must become null rather than fail the read.
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(f"{folder}/country_codes.csv", "w", encoding="utf-8", newline="") as f:
        f.write("country_iso3,country_name,country_code,country_iso2\r\n")
        f.write('UNA,"Union, Alpha",1,UA\r\n')
        f.write("XXX,Nowhere,n/a,\r\n")
    df = read_table(spark, f"{folder}/country_codes.csv", INPUT_SCHEMAS["country_codes"], fmt="csv")
    assert df.columns == ["country_code", "country_name", "country_iso2", "country_iso3"]
    assert sorted((tuple(r) for r in df.collect()), key=lambda r: r[1]) == sorted(
        [(1, "Union, Alpha", "UA", "UNA"), (None, "Nowhere", None, "XXX")], key=lambda r: r[1]
    )
