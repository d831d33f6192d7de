"""Jobs over the odd-rows table folder (nulls, repeated rows and keys) compared
with the SQL stating their expected results."""

from __future__ import annotations

import pytest
from lakeloom.plans import taxi, taxi_sql
from tests.conftest import assert_matches_sql


@pytest.fixture(scope="module")
def odd(data_root):
    return data_root / "odd"


def test_partitioned_write_counts(spark, odd, tmp_path):
    result = taxi.trips_partitioned_write(spark, str(odd), str(tmp_path / "by_date"))
    assert_matches_sql(result, odd, taxi_sql.TRIPS_PER_PICKUP_DATE_SQL)
