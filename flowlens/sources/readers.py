"""Readers for the six input tables, Parquet or CSV, with declared schemas.

Columns are always bound by name. For Parquet the declared schema is handed
to the reader, so only the needed columns are decoded and filters on them
reach the scan. For CSV the header names the columns: the file is read as
text and each declared column is picked by name and converted with
``try_cast``, so a bad value becomes null instead of failing the job and a
file with its columns in another order still reads correctly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.sources.schemas import INPUT_SCHEMAS

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read one table at ``path`` with ``schema``, columns bound by name."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if fmt == "csv":
        raw = spark.read.options(**CSV_OPTIONS).csv(path)
        present = set(raw.columns)
        missing = [f.name for f in schema.fields if f.name not in present]
        if missing:
            raise ValueError(f"{path}: columns {missing} are missing from the header")
        return raw.select(
            *[
                (F.col(f.name) if isinstance(f.dataType, T.StringType)
                 else F.col(f.name).try_cast(f.dataType)).alias(f.name)
                for f in schema.fields
            ]
        )
    raise ValueError(f"unsupported format {fmt!r}")


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_input(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read input table ``name`` from ``folder`` (``<folder>/<name>.<fmt>``)."""
    return read_table(spark, table_path(folder, name, fmt), INPUT_SCHEMAS[name], fmt)


@dataclass(frozen=True)
class TradeTables:
    """The six inputs of an exposure analysis, as lazily read DataFrames."""

    trade: DataFrame
    countries: DataFrame
    listings: DataFrame
    code_map: DataFrame
    blocs: DataFrame
    overrides: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "TradeTables":
        return cls(
            trade=read_input(spark, folder, "trade_flows", fmt),
            countries=read_input(spark, folder, "country_codes", fmt),
            listings=read_input(spark, folder, "goods_list", fmt),
            code_map=read_input(spark, folder, "goods_codes", fmt),
            blocs=read_input(spark, folder, "bloc_members", fmt),
            overrides=read_input(spark, folder, "alias_overrides", fmt),
        )
