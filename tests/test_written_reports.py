"""The report files as a reader finds them on disk, and the guards that stop the job."""

from __future__ import annotations

import csv
from decimal import ROUND_HALF_EVEN, Decimal
from pathlib import Path

import pytest

from flowlens.plans.analysis import ExposureAnalysis
from flowlens.plans.jobs import MEASURE_COLUMNS, run_exposure_reports
from test_hand_fixture import BLOCS, LISTINGS, TRADE, csv_folder, memory_tables


def _written(folder: Path) -> list[list[str]]:
    """Header and rows of a report, its part files read in order."""
    header, rows = None, []
    for part in sorted(folder.glob("part-*.csv")):
        with open(part, newline="", encoding="utf-8") as f:
            lines = list(csv.reader(f))
        if lines:
            assert header in (None, lines[0])
            header = lines[0]
            rows += lines[1:]
    return [header, *rows]


def _text(column: str, value) -> str:
    if value is None:
        return ""
    if column in MEASURE_COLUMNS:
        return f"{int(Decimal(value).quantize(Decimal(1), ROUND_HALF_EVEN)):,}"
    return str(value).lower() if isinstance(value, bool) else str(value)


def test_nine_reports_are_written_as_text(spark, tmp_path):
    counts = run_exposure_reports(spark, csv_folder(), str(tmp_path / "reports"), fmt="csv")
    reports = ExposureAnalysis(memory_tables(spark)).reports()
    assert {r.report: r.rows for r in counts.collect()} == {name: df.count() for name, df in reports.items()}
    for name, df in reports.items():
        expected = [[_text(c, v) for c, v in zip(df.columns, row)] for row in df.collect()]
        assert _written(tmp_path / "reports" / name) == [df.columns, *expected], name
    # Worked out by hand: 4.5 tons round to the even 4, thousands have commas.
    assert _written(tmp_path / "reports" / "importer_summary")[1:] == [
        ["ASC", "200,000", "0", "Gold", "200,000"],
        ["UNA", "170,000", "4", "Devices", "160,000"],
        ["UNB", "60,000", "7", "Gold", "30,000"],
    ]
    assert _written(tmp_path / "reports" / "unresolved_countries")[1:] == [["Atlantis"]]


@pytest.mark.parametrize(
    ("changed", "message"),
    [
        ({"goods_list": [r for r in LISTINGS if r[0] == "Atlantis"], "trade_flows": []}, "resolves to a country"),
        ({"trade_flows": [r for r in TRADE if r[0] == 2023]}, "no trade flow matches"),
        # Without codes nothing can match, which is noticed first.
        ({"goods_codes": [("Gold", "tbd")]}, "no trade flow matches"),
        ({"bloc_members": [(bloc, "OUT2") for bloc, _ in BLOCS]}, "no in-scope trade flow"),
    ],
)
def test_the_first_failed_guard_stops_the_job(spark, tmp_path, changed, message):
    with pytest.raises(ValueError, match=message):
        run_exposure_reports(spark, csv_folder(**changed), str(tmp_path / "reports"), fmt="csv")
