"""Sessions, last touches and active users, compared with SQL and with small cases."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeloom.plans import user_events, user_events_sql
from tests.conftest import assert_matches_sql, duck_rows, spark_rows, write_tables

SCHEMA = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING"
START = dt.datetime(2026, 1, 31, 23, 40)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


ROWS = [
    (1, at(0), 1, "view"), (2, at(30), 1, "click"), (3, at(60.0001), 1, "purchase"), (3, at(60.0001), 1, "purchase"),
    (4, at(61), 1, None), (2, at(62), 1, "error"), (5, at(1500), 1, "purchase"), (6, at(1500), 1, "view"),
    (7, at(5), 2, "purchase"), (8, at(6), 2, "click"), (8, at(6), 2, "view"), (9, at(6), 2, "Purchase"), (10, at(7), 2, "purchase"),
    (11, None, 2, "view"), (12, at(8), None, "purchase"), (13, at(9000), 2, "purchase"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("events"), {"events": (ROWS, SCHEMA)})


@pytest.mark.parametrize("job,sql", [
    (user_events.user_sessions, user_events_sql.USER_SESSIONS_SQL),
    (user_events.purchase_last_touch, user_events_sql.PURCHASE_LAST_TOUCH_SQL),
], ids=["sessions", "last_touch"])
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    for path in (folder, data_root / "sf0.01", data_root / "odd"):
        assert_matches_sql(job(spark, str(path)), path, sql)


def test_sessions_end_after_more_than_half_an_hour(spark, folder):
    first = [tuple(r)[1:] for r in user_events.user_sessions(spark, str(folder)).where("user_id = 1").orderBy("session_start").collect()]
    assert first == [(at(0), at(30), 2), (at(60.0001), at(62), 3), (at(1500), at(1500), 2)]


def test_active_users_stay_within_five_percent(spark, data_root, folder, tmp_path):
    for path in (folder, data_root / "sf0.1", data_root / "odd"):
        got = spark_rows(user_events.active_users(spark, str(path), str(tmp_path / "days")))
        want = duck_rows(path, user_events_sql.ACTIVE_USERS_EXACT_SQL)
        assert [r[0] for r in got] == [r[0] for r in want]
        for own, exact in zip(got, want):
            for a, b in zip(own[1:], exact[1:]):
                assert abs(a - b) <= max(1, 0.05 * b) and (b or not a)
    stored = spark.read.parquet(str(tmp_path / "days"))
    assert user_events.active_between(stored, "2000-01-01", "2000-12-31") == 0
    assert user_events.active_between(stored, "2024-01-01", "2024-12-31") > 0
