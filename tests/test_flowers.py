"""Flower classifier: LIBSVM reading, split, model, validity and formatting."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lakeloom.functions.text import shortest_double_text
from tests.conftest import write_tables


def rule_label(petal_length: float, petal_width: float) -> float:
    """A two-split labelling rule a depth-5 tree can learn exactly."""
    if petal_length < 2.5:
        return 0.0
    return 1.0 if petal_width < 1.75 else 2.0


def libsvm_rows(n: int):
    rows = []
    for i in range(n):
        sl, sw = (8 + i % 8) / 2, (4 + (i // 3) % 5) / 2
        pl, pw = (2 + i % 11) / 2, (1 + (i // 5) % 7) / 2
        label = rule_label(pl, pw)
        # Odd spellings: a "1.0" label, doubled and trailing spaces.
        text = f"{label:.1f}" if i % 5 == 0 else f"{int(label)}"
        sep = "  " if i % 7 == 0 else " "
        rows.append((i, f"{text}{sep}1:{sl} 2:{sw}{sep}3:{pl} 4:{pw}" + (" " if i % 4 == 0 else "")))
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("flowers"), {"flower_libsvm": (libsvm_rows(1200), "sample_id BIGINT, line STRING")}
    )


# Made-up measurement messages covering each malformed shape.
MESSAGES = [
    ("5.1,3.5,1.4,0.2", True, True),
    ('"5.1,3.5,1.4,0.2"', False, True),
    ('"5.1",3.5,1.4,0.2', True, True),
    ("5.1, 3.5, 1.4 ,0.2", True, True),
    ("-1.5,.5,3.,4", True, True),
    ("5.1,3.5,1.4", False, False),
    ("5.1,3.5,1.4,0.2,9", False, False),
    ("5.1,3.5,1.4,0.2,", False, False),
    ("5.1,x,1.4,0.2", False, False),
    ("5.1,,1.4,0.2", False, False),
    ("", False, False),
    (None, False, False),
]


def test_small_and_large_numbers_keep_their_digits(spark):
    values = [1.2345678901234568e-5, 1e-25, -2.5e-10, 1.5e20, 1e7, 123456789.5, 0.25, 5.0, 0.0]
    table = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    texts = [r[0] for r in table.select(shortest_double_text(F.col("x"))).collect()]
    assert [float(t) for t in texts] == values
    assert texts[:5] == ["0.000012345678901234568", "0." + "0" * 24 + "1", "-0.00000000025", "150000000000000000000.0", "10000000.0"]
