"""A hand-built fixture with exact expected reports, in default and parity mode.

All countries, goods and flows below are made up for the test. Each row
exercises one rule: accents that fold to the same key, overlapping prefixes,
code ranges that do not expand, a second flag column, alias overrides, codes
that lost their leading zero, null weights, and importers out of scope.
The same tables are also written as CSV files (quoted commas, CRLF line
ends, codes with leading zeros) and read back through the CSV readers.
"""

from __future__ import annotations

import csv
import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from flowlens.config import DEFAULT, PARITY
from flowlens.plans.analysis import ExposureAnalysis
from flowlens.sources import TradeTables
from flowlens.sources.schemas import INPUT_SCHEMAS

LOADED = dt.datetime(2025, 1, 15, 12, 0, 0)

COUNTRIES = [
    (1, "Union Alpha", "UA", "UNA"),
    (2, "Union Alpha (old)", "UA", "UNA"),
    (3, "Union Beta", "UB", "UNB"),
    (4, "Associate", "AS", "ASC"),
    (5, "Outside, the", None, "OUT"),
    (6, "CÃ´te Origin", "CO", "ORA"),
    (7, "Origin Beta", "OB", "ORB"),
]

LISTINGS = [
    ("Côte Origin", "Devices", "X", "X", "X"),
    ("Côte Origin", "Lamps", None, "X", None),
    ("Côte Origin", "Cloth", None, "X", None),
    ("Côte Origin", "Toys", "X", "x", None),
    ("Old Beta", "Gold", None, None, "X"),
    ("ORB", "Gold", None, "X", None),
    ("Old Beta", "Coffee", None, "X", None),
    ("as", "Gold", None, "X", None),
    ("Atlantis", "Gold", None, "X", None),
    ("Nowhere", "Gold", None, "X", None),
    ("Origin Beta", "Unmapped", None, "X", None),
]

CODE_MAP = [
    ("Devices", "85"),
    ("LAMPS ", "8539.22.4000"),
    ("Lamps", "8539.22.8000"),
    ("Cloth", "50-63"),
    ("Toys", "9503"),
    ("Gold", "7108"),
    ("Coffee", "0901"),
    ("Gold", "tbd"),
    (None, "1001"),
]

BLOCS = [("EU", "UNA"), ("EU", "UNB"), ("EFTA", "ASC")]
OVERRIDES = [("old beta", "ORB"), ("nowhere", "NWH")]


def _flow(t, i, j, k, v, q):
    return (t, i, j, k, Decimal(v), None if q is None else Decimal(q), 202601, LOADED)


TRADE = [
    _flow(2024, 6, 1, "851713", "100", "2.5"),
    _flow(2024, 6, 2, "851713", "50", "1"),
    _flow(2024, 6, 1, "853922", "10", "0.5"),
    _flow(2024, 6, 3, "520100", "7", "3"),
    _flow(2024, 6, 3, "950300", "9", "1"),
    _flow(2024, 7, 4, "710812", "200", None),
    _flow(2024, 7, 3, "071080", "4", "8"),
    _flow(2024, 7, 3, "090111", "30", "0.5"),
    _flow(2024, 4, 3, "710812", "30", "6.5"),
    _flow(2024, 6, 5, "851713", "70", "1"),
    _flow(2023, 6, 1, "851713", "999", "9"),
    _flow(2024, 6, 99, "851713", "5", "1"),
    _flow(2024, 1, 6, "851713", "3", "1"),
]

TABLES = {
    "trade_flows": TRADE,
    "country_codes": COUNTRIES,
    "goods_list": LISTINGS,
    "goods_codes": CODE_MAP,
    "bloc_members": BLOCS,
    "alias_overrides": OVERRIDES,
}


def memory_tables(spark) -> TradeTables:
    frames = {name: spark.createDataFrame(rows, INPUT_SCHEMAS[name]) for name, rows in TABLES.items()}
    return TradeTables(
        frames["trade_flows"], frames["country_codes"], frames["goods_list"],
        frames["goods_codes"], frames["bloc_members"], frames["alias_overrides"],
    )


def csv_folder(**changed: list) -> str:
    """A new folder with the tables as CSV files, some with other rows."""
    folder = tempfile.mkdtemp(prefix="fixture-csv-", dir="/tmp")
    for name, rows in (TABLES | changed).items():
        with open(f"{folder}/{name}.csv", "w", newline="", encoding="utf-8") as f:
            writer = csv.writer(f, lineterminator="\r\n")
            writer.writerow(INPUT_SCHEMAS[name].fieldNames())
            for row in rows:
                writer.writerow(
                    ["" if x is None else x.strftime("%Y-%m-%d %H:%M:%S") if isinstance(x, dt.datetime) else x
                     for x in row]
                )
    return folder


def csv_tables(spark) -> TradeTables:
    return TradeTables.load(spark, csv_folder(), fmt="csv")


@pytest.fixture(params=["memory", "csv"])
def tables(request, spark):
    return memory_tables(spark) if request.param == "memory" else csv_tables(spark)


def values(df):
    return [tuple(r) for r in df.collect()]


D = Decimal


def test_dimension_counts(spark, tables):
    a = ExposureAnalysis(tables, DEFAULT)
    assert a.alias_lookup.count() == 20
    assert a.flagged.count() == 10
    assert a.clean_map.select("good_norm", "hs6").distinct().count() == 6
    assert a.entries.count() == 8
    assert a.watchlist.count() == 7
    assert a.year_flows.count() == 12
    assert a.flows.count() == 11
    assert [r.Country for r in a.unresolved.collect()] == ["Atlantis"]


def test_default_reports(spark, tables):
    a = ExposureAnalysis(tables, DEFAULT)
    assert a.matched_flows.count() == 9
    assert values(a.exposure) == [
        ("ASC", "ORB", "Gold", "7108", D("200000.000"), D("0.000"), False),
        ("UNA", "ORA", "Devices", "85", D("160000.000"), D("4.000"), False),
        ("UNA", "ORA", "Lamps", "853922", D("10000.000"), D("0.500"), False),
        ("UNB", "ASC", "Gold", "7108", D("30000.000"), D("6.500"), True),
        ("UNB", "ORB", "Coffee", "0901", D("30000.000"), D("0.500"), False),
    ]
    assert values(a.importer_summary) == [
        ("ASC", D("200000.000"), D("0.000"), "Gold", D("200000.000")),
        ("UNA", D("170000.000"), D("4.500"), "Devices", D("160000.000")),
        ("UNB", D("60000.000"), D("7.000"), "Gold", D("30000.000")),
    ]
    assert values(a.eu_summary) == [("EU", 230000, D("11.500"), "Devices", 160000, D("4.000"))]
    assert values(a.wide_summary) == [("EEA", 430000, D("11.500"), "Gold", 230000, D("6.500"))]
    assert [r.good for r in a.eu_top_products.collect()] == ["Devices", "Gold", "Coffee", "Lamps"]
    assert [r.good for r in a.wide_top_products.collect()] == ["Gold", "Devices", "Coffee", "Lamps"]


def test_parity_reports(spark, tables):
    a = ExposureAnalysis(tables, PARITY)
    assert a.matched_flows.count() == 10
    rows = values(a.exposure)
    assert ("UNB", "ORB", "Coffee", "0901", D("30000.000"), D("0.500"), False) not in rows
    assert rows[-1] == ("UNB", "ORB", "Gold", "7108", D("4000.000"), D("8.000"), False)
    summary = {r[0]: r for r in values(a.importer_summary)}
    assert summary["UNB"] == ("UNB", D("34000.000"), D("14.500"), "Gold", D("34000.000"))
    assert summary["ASC"] == ("ASC", D("200000.000"), D("0.000"), "Gold", D("200000.000"))
    assert values(a.eu_summary) == [("EU", 404000, D("19.000"), "Gold", 234000, D("14.500"))]
    assert values(a.wide_summary) == [("EEA", 404000, D("19.000"), "Gold", 234000, D("14.500"))]
    assert [r.good for r in a.eu_top_products.collect()] == ["Gold", "Devices", "Lamps"]
    assert [r.good for r in a.wide_top_products.collect()] == ["Gold", "Devices", "Lamps"]


def test_totals_agree_across_reports(spark, tables):
    a = ExposureAnalysis(tables, DEFAULT)

    def total(df, col):
        return sum((r[0] for r in df.select(col).collect()), D(0))

    by_origin = total(a.exposure, "value_usd")
    assert total(a.importer_summary, "total_value_usd") == by_origin
    assert total(a.wide_bloc, "value_usd") == by_origin
    assert a.wide_summary.first().total_value_usd == int(by_origin)
    assert a.eu_summary.first().total_value_usd <= a.wide_summary.first().total_value_usd
