"""Flight reports and the SQL catalog against DuckDB SQL."""

from __future__ import annotations

import numpy as np
import pytest

from lakeloom.plans import flights, flights_sql
from tests.conftest import assert_matches_sql, write_tables

FLIGHTS = [
    (1, 1, "AA", 10, 20, 5, 7, 100),
    (1, 1, "AA", 10, 20, 5, 7, 100),
    (2, 1, " aa", 10, 30, None, None, 101),
    (3, 2, "BB", 11, 10, 30, None, None),
    (4, 2, "BB", 11, 21, -3, -5, 103),
    (5, 3, "CC", 30, 10, 1500, 1490, 104),
    (6, 3, "CC", 17000, 10, 1, 1, 105),
    (7, 4, "CC", 10, 17001, 2, 2, 106),
    (8, 5, "DD", 21, 21, None, 4, 107),
    (9, 5, "DD", 12, 10, 9, 9, 108),
]
FLIGHT_SCHEMA = flights.FLIGHTS_DDL

AIRPORTS = [
    (10, "Port Calder", "TX", "Calder Intl"),
    (11, "Port Calder", "TX", "Calder Field"),
    (12, "Port Calder/Fort Ames", "TX", "Ames Municipal"),
    (20, "Lakeview", "OK", "Shared Name"),
    (21, "Hillside", "OK", "Shared Name"),
    (30, "Riverton", "TX", "Riverton Regional  "),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("flights"),
        {"flights": (FLIGHTS, FLIGHT_SCHEMA), "airports": (AIRPORTS, flights.AIRPORTS_DDL)},
    )


CASES = [
    (flights.max_depdelay_airports, flights_sql.MAX_DEPDELAY_SQL),
    (flights.worst_delay_airport, flights_sql.WORST_DELAY_AIRPORT_SQL),
    (flights.popular_airports, flights_sql.POPULAR_AIRPORTS_SQL),
    (flights.popular_days_from, flights_sql.POPULAR_DAYS_FROM_SQL),
    (flights.avg_delay, flights_sql.AVG_DELAY_SQL),
    (flights.avg_delay_worst_first, flights_sql.AVG_DELAY_WORST_FIRST_SQL),
    (flights.intra_state_flights, flights_sql.INTRA_STATE_FLIGHTS_SQL),
    (flights.flight_routes, flights_sql.FLIGHT_ROUTES_SQL),
    (flights.carrier_delay_stats, flights_sql.CARRIER_DELAY_STATS_SQL),
    (flights.state_departures, flights_sql.STATE_DEPARTURES_SQL),
    (flights.busiest_weekday_per_airport, flights_sql.BUSIEST_WEEKDAY_SQL),
    (flights.flights_dedup, flights_sql.FLIGHTS_DEDUP_SQL),
    (flights.carrier_route_delays, flights_sql.CARRIER_ROUTE_DELAYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, folder, query, sql):
    assert_matches_sql(query(spark, str(folder)), folder, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_table_folder(spark, data_root, query, sql):
    folder = data_root / "odd"
    assert_matches_sql(query(spark, str(folder)), folder, sql)


def test_airports_group_by_name_and_city_matches_exactly(spark, folder):
    popular = {r["airport_name"]: r["num_pickups"] for r in flights.popular_airports(spark, str(folder)).collect()}
    assert popular["Shared Name"] == 1
    assert popular["Riverton Regional  "] == 1
    assert popular["Calder Intl"] == 4
    days = {r["dayofweek"]: r["cnt_at_day"] for r in flights.popular_days_from(spark, str(folder)).collect()}
    # Airport 12 is in 'Port Calder/Fort Ames', a different city.
    assert days == {1: 3, 2: 1, 4: 1}
    assert flights.popular_days_from(spark, str(folder), city="Nowhere").count() == 0


def test_carrier_codes_are_normalised(spark, folder):
    rows = {r["carrier"]: (r["flights"], r["cancelled"]) for r in flights.carrier_delay_stats(spark, str(folder)).collect()}
    assert rows["AA"] == (3, 1)


def test_quarantine_splits_every_row(spark, folder, tmp_path):
    out = tmp_path / "q"
    bad = flights.flights_quarantine(spark, str(folder), str(out))
    assert_matches_sql(bad, folder, flights_sql.FLIGHTS_QUARANTINE_SQL)
    clean = spark.read.parquet(str(out / "outcome=clean"))
    assert bad.count() + clean.count() == len(FLIGHTS)


def test_preview_returns_unchanged_rows(spark, folder):
    rows = flights.flights_preview(spark, str(folder)).collect()
    assert len(rows) == 10
    assert all(tuple(r) in FLIGHTS for r in rows)
    assert len(flights.flights_preview(spark, str(folder), n=3).collect()) == 3


def test_catalog_tables_and_views(spark, folder, tmp_path):
    paths = {}
    for name in ("flights", "airports"):
        paths[name] = str(tmp_path / name)
        (
            spark.read.parquet(str(folder / f"{name}.parquet"))
            .write.option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(paths[name])
        )
    for _ in range(2):
        objects = flights.setup_catalog(spark, paths["flights"], paths["airports"], database="flights_test")
    counts = {r["object_name"]: (r["object_kind"], r["row_count"]) for r in objects.collect()}
    assert counts["flights"] == ("table", len(FLIGHTS))
    assert counts["airports"] == ("table", len(AIRPORTS))
    view = spark.table("flights_test.max_depdelay_airports")
    assert_matches_sql(view, folder, flights_sql.MAX_DEPDELAY_SQL)
    assert_matches_sql(spark.table("flights_test.avg_delay"), folder, flights_sql.AVG_DELAY_SQL)
    assert_matches_sql(spark.table("flights_test.intra_state_flights"), folder, flights_sql.INTRA_STATE_FLIGHTS_SQL)
    names = {r["airport_name"] for r in spark.table("flights_test.popular_airports").collect()}
    assert "Riverton Regional  " in names


def test_catalog_follows_a_new_folder(spark, folder, tmp_path):
    paths = []
    for name, rows in (("first", FLIGHTS[:4]), ("second", FLIGHTS)):
        path = str(tmp_path / name)
        spark.createDataFrame(rows, FLIGHT_SCHEMA).write.option("header", "true").csv(path)
        paths.append(path)
    airports = str(tmp_path / "airports")
    spark.createDataFrame(AIRPORTS, flights.AIRPORTS_DDL).write.option("header", "true").csv(airports)
    first = dict((r[0], r[2]) for r in flights.setup_catalog(spark, paths[0], airports, database="moving").collect())
    second = dict((r[0], r[2]) for r in flights.setup_catalog(spark, paths[1], airports, database="moving").collect())
    assert (first["flights"], second["flights"]) == (4, len(FLIGHTS))
    # The earlier folder is left as it was.
    assert spark.read.option("header", "true").csv(paths[0]).count() == 4


def test_quarantine_of_clean_flights_is_empty(spark, tmp_path):
    flights_table = ([(1, 1, "AA", 1, 1, 0, 0, 5)], ", ".join(f"{c} {'STRING' if c == 'Carrier' else 'BIGINT' if c == 'FlightId' else 'INT'}" for c in flights.FLIGHT_COLUMNS))
    airports = ([(1, "A", "CA", "A")], "airport_id INT, city STRING, state STRING, name STRING")
    folder = write_tables(spark, tmp_path, {"flights": flights_table, "airports": airports})
    out = str(tmp_path / "out")
    for _ in range(2):
        assert flights.flights_quarantine(spark, str(folder), out).count() == 0
        assert spark.read.parquet(out).count() == 1


def test_importance_matches_an_exact_solution(spark):
    """A small network with a dead end, a loop, an unused airport and flights to unknown places."""
    ids = [1, 2, 3, 4, 5, 6]
    links = [(1, 2)] * 3 + [(1, 3), (2, 3), (3, 1), (3, 3), (2, 4), (5, 1), (1, 99), (99, 1)]
    airports_table = spark.createDataFrame([(i, "same name" if i < 3 else f"n{i}") for i in ids], "airport_id INT, name STRING")
    found = flights.importance_frame(spark.createDataFrame(links, "OriginAirportID INT, DestAirportID INT"), airports_table)
    rows = {r["airport_id"]: r["importance"] for r in found.collect()}
    size, own = len(ids), [(a, b) for a, b in links if a in ids and b in ids]
    matrix = np.zeros((size, size))
    for a in ids:
        departures = [b for x, b in own if x == a]
        for b in departures or ids:
            matrix[b - 1, a - 1] += 1 / len(departures or ids)
    exact = np.linalg.solve(np.eye(size) - 0.85 * matrix, np.full(size, 0.15 / size))
    assert sum(rows.values()) == pytest.approx(1, rel=1e-12)
    assert [rows[i] for i in ids] == pytest.approx(exact.tolist(), rel=1e-6)
    none = flights.importance_frame(spark.createDataFrame([], "OriginAirportID INT, DestAirportID INT"), airports_table)
    assert {round(r["importance"], 12) for r in none.collect()} == {round(1 / 6, 12)}
    assert flights.importance_frame(spark.createDataFrame(links, "OriginAirportID INT, DestAirportID INT"), airports_table.limit(0)).count() == 0
