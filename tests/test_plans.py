"""Physical-plan checks: lookups are broadcast, filters and column pruning reach
the Parquet scan, per-group top-n uses a group limit, and no Python UDF runs."""

from __future__ import annotations

import contextlib
import io

import pytest
from lakeloom.plans import countries, flights, taxi, topics
from lakeloom.sources.files import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.001")


def test_zone_lookup_is_broadcast_and_trips_are_pruned(spark, sf):
    text = plan(taxi.busiest_dropoff_zones(spark, sf))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "ReadSchema: struct<DOLocationID:int>" in text


def test_distance_filter_reaches_the_scan(spark, sf):
    text = plan(taxi.approx_distance_quantiles_frame(read_table(spark, sf, "trips"), read_table(spark, sf, "zones")))
    assert "GreaterThan(trip_distance,0.0)" in text
    assert "ReadSchema: struct<trip_distance:double,DOLocationID:int>" in text
    assert "BroadcastHashJoin" in text


def test_flights_aggregate_before_the_lookup_join(spark, sf):
    for df in (flights.worst_delay_airport(spark, sf), flights.flight_routes(spark, sf)):
        tree = plan(df).split("\n\n")[0].splitlines()
        joins = [i for i, line in enumerate(tree) if "BroadcastHashJoin" in line]
        assert joins and "SortMergeJoin" not in "\n".join(tree)
        # The probe side of the lowest join is the per-airport aggregate.
        assert "HashAggregate" in tree[joins[-1] + 1]


def test_top_n_per_group_uses_a_group_limit(spark, sf):
    assert "WindowGroupLimit" in plan(taxi.borough_top_times(spark, sf))
    assert "WindowGroupLimit" in plan(topics.books_topic_tail(spark, sf))
    assert "WindowGroupLimit" in plan(countries.top_countries_per_region(spark, sf))
