"""Country JSON reading and reports."""

from __future__ import annotations

import glob
import json

import pytest

from lakeloom.plans import countries, countries_sql
from tests.conftest import assert_matches_sql, write_tables

COUNTRIES = [
    ({"common": "Aland", "official": "Republic of Aland"}, "ALA", ["Ala City"], "Africa", "West", 2.9),
    ({"common": "Bora", "official": "Bora State"}, "BOR", [], "Africa", "West", 500.0),
    ({"common": "Cara", "official": "Cara Union"}, "CAR", None, "Africa", "East", 500.0),
    ({"common": "Dena", "official": None}, "DEN", ["D1", "D2"], "Africa", "East", None),
    ({"common": "Emi", "official": "Émirat d'Emi"}, "EMI", ["Emi"], "Africa", "North", -1.0),
    ({"common": "Fro", "official": "Fro Kingdom"}, "FRO", ["F"], "Europe", "North", 42.5),
    ({"common": "Gel", "official": "Gel Realm"}, "GEL", ["G"], "Antarctic", None, None),
]
SCHEMA = "name STRUCT<common: STRING, official: STRING>, cca3 STRING, capital ARRAY<STRING>, region STRING, subregion STRING, area DOUBLE"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("countries"), {"countries": (COUNTRIES, SCHEMA)})


@pytest.fixture(scope="module")
def document(tmp_path_factory):
    """The same countries as one JSON array document, with an extra field."""
    path = tmp_path_factory.mktemp("countries_json") / "countries.json"
    records = [
        {"name": n, "cca3": c, "capital": cap, "region": r, "subregion": s, "area": a, "population": 1}
        for n, c, cap, r, s, a in COUNTRIES
    ]
    path.write_text(json.dumps(records, ensure_ascii=False, indent=1), encoding="utf-8")
    return path.parent


def test_flatten(spark, folder, document):
    assert_matches_sql(countries.countries_flatten(spark, str(document)), folder, countries_sql.COUNTRIES_FLATTEN_SQL)
    row = countries.countries_flatten(spark, str(document)).where("cca3 = 'ALA'").first()
    assert row["area_km2"] == 2 and row["capital"] == "Ala City" and row["capital_count"] == 1


def test_largest_json_ranks_and_writes_pretty_array(spark, folder, document, tmp_path):
    out = tmp_path / "largest"
    result = countries.countries_largest_json(spark, str(document), output_path=str(out))
    assert_matches_sql(result, folder, countries_sql.LARGEST_AFRICAN_COUNTRIES_SQL)
    files = glob.glob(str(out / "part-*"))
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert "\n" in text.strip()
    parsed = json.loads(text)
    # Equal areas go to the smaller name; unknown area sorts last.
    assert [p["name"] for p in parsed] == ["Bora State", "Cara Union", "Republic of Aland", "Émirat d'Emi", None]
    assert parsed[1]["capital"] is None and parsed[0]["capital"] is None
    assert [p["area"] for p in parsed] == [500, 500, 2, -1, None]
    assert list(parsed[0]) == ["name", "capital", "area"]


def test_malformed_json_fails(spark, tmp_path):
    bad = tmp_path / "bad.json"
    bad.write_text('[{"cca3": "X", "area": 1.0}, {"cca3": ', encoding="utf-8")
    with pytest.raises(Exception):
        countries.read_countries(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "query,sql",
    [
        (countries.top_countries_per_region, countries_sql.TOP_COUNTRIES_PER_REGION_SQL),
        (countries.countries_region_summary, countries_sql.COUNTRIES_REGION_SUMMARY_SQL),
        (countries.countries_missing_capital, countries_sql.COUNTRIES_MISSING_CAPITAL_SQL),
        (countries.top_countries, countries_sql.LARGEST_AFRICAN_COUNTRIES_SQL),
    ],
)
def test_reports_match_sql(spark, folder, data_root, query, sql):
    assert_matches_sql(query(spark, str(folder)), folder, sql)
    assert_matches_sql(query(spark, str(data_root / "odd")), data_root / "odd", sql)


def test_region_without_countries_writes_an_empty_array(spark, document, tmp_path):
    out = tmp_path / "none"
    result = countries.countries_largest_json(spark, str(document), region="Atlantis", output_path=str(out))
    assert result.count() == 0
    files = glob.glob(str(out / "part-*"))
    assert len(files) == 1 and json.loads(open(files[0], encoding="utf-8").read()) == []
    # Region names match exactly: the lower-case spelling is another region.
    assert countries.countries_largest_json(spark, str(document), region="africa", output_path=str(out)).count() == 0
