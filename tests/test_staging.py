"""Staging selection, inventory and compaction over a built staging tree."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from lakeloom.plans import staging, staging_sql
from tests.conftest import assert_matches_sql, write_tables

T = dt.datetime(2026, 2, 14, tzinfo=dt.timezone.utc)
FILES = [
    ("2026-02-14", "b.csv", "c\n", T),
    ("2026-02-14", "a.csv", "a\nb", T),
    ("2026-02-14", "_hidden.csv", "h1\r\nh2\r\n", T),
    ("2026-02-14", ".dot.csv", "", T),
    ("2026-02-14", "p2.inprogress.csv", "x\n", T),
    ("2026-02-14", "p3.csv.inprogress", "y\n", T),
    ("2026-02-15", "only.csv", "id,note\n1,\"a, b\"\n1,\"a, b\"\nlone\rcr\n", T),
    ("2026-02-16", "wip.csv.inprogress", "z\n", T),
    ("2026-02-17", "empty.csv", "", T),
    ("", "root.csv", "r\n", T),
    ("2026-02-15/retry", "nested.csv", "n\n", T),
]
SCHEMA = "dir STRING, file_name STRING, content STRING, modified_ts TIMESTAMP"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("staging"), {"staged_files": (FILES, SCHEMA)})


def test_selection_and_inventory(spark, folder):
    selection = staging.staged_file_selection(spark, str(folder))
    assert_matches_sql(selection, folder, staging_sql.STAGED_FILE_SELECTION_SQL)
    lines = {r["file_name"]: r["lines"] for r in selection.collect()}
    assert lines == {"b.csv": 1, "a.csv": 2, "_hidden.csv": 2, ".dot.csv": 0, "only.csv": 4, "empty.csv": 0}
    inventory = staging.staged_inventory(spark, str(folder))
    assert_matches_sql(inventory, folder, staging_sql.STAGED_INVENTORY_SQL)
    rows = {r["dir"]: tuple(r)[1:] for r in inventory.collect()}
    assert rows == {"2026-02-14": (6, 2, 4, 5), "2026-02-15": (1, 0, 1, 4), "2026-02-16": (1, 1, 0, 0), "2026-02-17": (1, 0, 1, 0)}


def test_compaction_merges_in_name_order_and_reruns_identically(spark, folder, tmp_path):
    out = tmp_path / "target"
    first = staging.staging_compaction(spark, str(folder), str(out))
    assert_matches_sql(first, folder, staging_sql.STAGING_COMPACTION_SQL)
    snapshot = {}
    for _ in range(2):
        staging.staging_compaction(spark, str(folder), str(out))
        dirs = sorted(glob.glob(str(out / "*")))
        assert [d.rsplit("/", 1)[1] for d in dirs] == ["2026-02-14", "2026-02-15", "2026-02-17"]
        for d in dirs:
            files = glob.glob(f"{d}/part-*")
            assert len(files) == 1
            content = open(files[0], encoding="utf-8", newline="").read()
            snapshot.setdefault(d, content)
            assert snapshot[d] == content
    merged = open(glob.glob(str(out / "2026-02-14" / "part-*"))[0], encoding="utf-8").read().splitlines()
    # Byte order puts '.' and '_' names first: ".dot.csv" is empty, then "_hidden.csv".
    assert merged == ["h1", "h2", "a", "b", "c"]
    # The source rows are never changed.
    assert sorted(r["file_name"] for r in spark.read.parquet(str(folder / "staged_files.parquet")).collect()) == sorted(
        f[1] for f in FILES
    )


def test_reads_a_real_tree_with_hidden_names(spark, tmp_path):
    layout = (
        ("2026-01-01", "a.csv", "1\n2"),
        ("2026-01-01", "_hidden.csv", "h\n"),
        ("2026-01-01", ".dot.csv", ""),
        ("2026-01-01", "p.csv.inprogress", "x\n"),
        ("", "top.csv", "t\n"),
        ("x/y", "deep.csv", "d\n"),
    )
    for d, name, content in layout:
        target = tmp_path / d if d else tmp_path
        target.mkdir(parents=True, exist_ok=True)
        (target / name).write_bytes(content.encode("utf-8"))
    tree = staging.read_staging_tree(spark, str(tmp_path), num_partitions=3)
    rows = sorted((r["dir"], r["file_name"], r["content"]) for r in tree.collect())
    assert rows == sorted(layout)
    selected = sorted(r["file_name"] for r in staging.selection_frame(tree).collect())
    assert selected == [".dot.csv", "_hidden.csv", "a.csv"]
    merged = [r["line"] for r in staging.merged_lines_frame(tree).orderBy("line_no").collect()]
    assert merged == ["h", "1", "2"]


def test_one_run_writes_any_number_of_directories(spark, tmp_path):
    def jobs_of(count: int) -> int:
        rows = [(f"day {i}%=ü", f"{name}.csv", f"{i}{name}") for i in range(count) for name in "ba"]
        files = spark.createDataFrame(rows, "dir STRING, file_name STRING, content STRING")
        spark.sparkContext.setJobGroup(f"compact {count}", "")
        written = staging.compact(files, str(tmp_path / str(count))).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert sorted(r["dir"] for r in written) == sorted({r[0] for r in rows})
        for i in range(count):
            assert (tmp_path / str(count) / f"day {i}%=ü" / staging.MERGED_FILE).read_text() == f"{i}a\n{i}b\n"
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"compact {count}"))

    assert jobs_of(2) == jobs_of(1000) > 0
