"""Suggested aliases and repaired spellings; the misspelled and misencoded names are made up."""

from __future__ import annotations

import random

import pytest

from flowlens.functions.text import repaired_encoding
from flowlens.plans import list_change, suggestions
from flowlens.plans.reports import analysis


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_similar_alias_is_missed(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices("ab ", k=rng.randint(3, 11))) for _ in range(300)]
    lookup = {name: f"C{i % 40}" for i, name in enumerate(names[:150])}
    found = suggestions.similar_aliases(
        spark.createDataFrame([(n,) for n in names], "spelling string"),
        spark.createDataFrame(list(lookup.items()), "alias string, country_iso3 string"),
    )
    expected = {}
    for spelling in set(names) - lookup.keys():
        for alias, country in lookup.items():
            if min(len(spelling), len(alias)) >= 5 and (d := _distance(spelling, alias)) <= 2:
                expected[spelling, country] = min(expected.get((spelling, country), (9, "")), (d, alias))
    assert {(r.spelling, r.country_iso3): (r.distance, r.alias) for r in found.collect()} == expected


@pytest.mark.parametrize("text, repaired", [
    ("CÃ´te", "Côte"), ("Côte", None), ("Cote", None), ("", None), ("CÃƒÂ´te", "Côte"), ("â‚¬", "€"), ("Ã\x81land", "Áland"), ("Ã´ 木", None),
])
def test_wrong_character_sets_are_repaired(text, repaired):
    assert repaired_encoding(text) == repaired
    assert repaired is None or repaired_encoding(repaired) is None


def test_names_are_counted_as_delivered(spark, odd_dir):
    rows = suggestions.misencoded_names(spark, odd_dir).collect()
    given = [r[0] for r in spark.read.parquet(f"{odd_dir}/country_codes.parquet").select("country_name").collect()]
    found = {r.name: (r.repaired, r.rows) for r in rows if r.source == "country_codes.country_name"}
    assert found == {n: (repaired_encoding(n), given.count(n)) for n in given if n and repaired_encoding(n)} != {}


def test_a_new_list_that_matches_nothing_fails(spark, sf0001, tmp_path):
    a = analysis(spark, sf0001)
    nowhere = a.tables.listings.selectExpr("'Nowhere at all' as Country", "Good", "Child_Labor", "'X' as Forced_Labor", "Forced_Child_Labor")
    with pytest.raises(ValueError, match="resolves to a country"):
        list_change.change_list(spark, a, nowhere, str(tmp_path / "a"))
    nothing = a.tables.listings.selectExpr("Country", "'no such good' as Good", "Child_Labor", "'X' as Forced_Labor", "Forced_Child_Labor")
    with pytest.raises(ValueError, match="has a product code"):
        list_change.change_list(spark, a, nothing, str(tmp_path / "b"))
