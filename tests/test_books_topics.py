"""Bestseller CSV parsing, book messages and topic inspection."""

from __future__ import annotations

import collections
import csv
import datetime as dt
import io
import json

import duckdb
import pytest

from lakeloom.plans import books, topics

FILES = {
    "a.csv": 'Name,Author,User Rating,Reviews,Price,Year,Genre\n'
    '"a, ""b"" c",Ann,4.5,"100",,2019,Fiction\n'
    'Plain,Bob,4.0,5,8,2020,\n'
    'Plain,Bob,4.0,5,8,2020,\n',
    "b.csv": 'Genre,Year,Edition,Price,Reviews,User Rating,Author,Name\n'
    'Non Fiction,2011,2nd,12,77,3.9,Célie,Ünïcode, long\n',
}


@pytest.fixture(scope="module")
def csv_root(tmp_path_factory):
    root = tmp_path_factory.mktemp("books")
    for name, text in FILES.items():
        (root / name).write_text(text, encoding="utf-8")
    return root


def test_parse_finds_columns_by_header(spark, csv_root):
    rows = sorted(tuple(r) for r in books.parse_books(spark, str(csv_root)).collect())
    assert rows == sorted(
        [
            ('a, "b" c', "Ann", "4.5", "100", "", "2019", "Fiction"),
            ("Plain", "Bob", "4.0", "5", "8", "2020", ""),
            ("Plain", "Bob", "4.0", "5", "8", "2020", ""),
            # Unquoted comma: the extra field is outside the header and ignored.
            ("Ünïcode", "Célie", "3.9", "77", "12", "2011", "Non Fiction"),
        ]
    )


def test_parse_finds_late_columns_and_splits_large_files(spark, tmp_path):
    names = [f"Extra {i}" for i in range(40)]
    header = ",".join([*names[:39], "Name", "Author", names[39]])
    row = ",".join([*["x"] * 39, "Late, but found".join('""'), "Ann", "y"])
    odd_name = tmp_path / "b [1] 100%.csv"
    odd_name.write_text("\n".join([header, *[row] * 4000]) + "\n", encoding="utf-8")
    (tmp_path / "empty.csv").write_text("")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        parsed = books.parse_books(spark, str(tmp_path))
        assert parsed.rdd.getNumPartitions() > 3
        assert [tuple(r) for r in parsed.distinct().collect()] == [("Late, but found", "Ann", "", "", "", "", "")]
        assert parsed.count() == 4000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_publish_writes_compact_json_with_equal_key(spark, csv_root, tmp_path):
    published = books.publish_books(spark, str(csv_root), topic_path=str(tmp_path / "topics")).collect()
    assert len(published) == 4
    for key, value in published:
        assert key == value
        assert list(json.loads(value)) == list(books.MESSAGE_FIELDS)
        assert ": " not in value and ", \"" not in value
    values = {v for _, v in published}
    assert '{"name":"a, \\"b\\" c","author":"Ann","userRating":"4.5","reviews":"100","price":"","year":"2019","genre":"Fiction"}' in values
    assert any("Ünïcode" in v for v in values)


T = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
RECORDS = (
    [("books", 0, o, None, f"m{o}", T + dt.timedelta(seconds=o)) for o in range(10)]
    + [("books", 1, o, None, f"n{o}", T) for o in (3, 4, 7)]
    + [("input", 0, 0, None, "1,2,3,4", T)]
    + [("books", 2, 0, "k", '{"name":"x","year":2014,"genre":null}', T), ("books", 2, 1, None, "[1,2]", T)]
)


def test_parse_matches_python_csv_on_the_book_table(spark, data_root, tmp_path):
    table = data_root / "odd" / "book_csv.parquet"
    rows = duckdb.execute(f"SELECT file_name, line FROM '{table}' ORDER BY file_name, line_no").fetchall()
    files = collections.defaultdict(list)
    for name, line in rows:
        files[name].append(line)
    want = collections.Counter()
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
        records = list(csv.reader(io.StringIO("\n".join(lines) + "\n")))
        header = records[0]
        for record in records[1:]:
            want[
                tuple(
                    record[header.index(h)] if h in header and header.index(h) < len(record) else ""
                    for _, h in books.BOOK_COLUMNS
                )
            ] += 1
    got = collections.Counter(tuple(r) for r in books.parse_books(spark, str(tmp_path)).collect())
    assert got == want


def test_author_ratings_match_python(spark, csv_root):
    rows = {r["author"]: tuple(r)[1:] for r in books.author_ratings(spark, str(csv_root)).collect()}
    assert rows == {"Ann": (1, 4.5, 100, 0), "Bob": (2, 4.0, 10, 0), "Célie": (1, 3.9, 77, 0)}
    odd = spark.createDataFrame(
        [("x", "Zed", "n/a", " 12", "", "", ""), ("y", "Zed", "4.0", "", "", "", "")],
        "name STRING, author STRING, user_rating STRING, reviews STRING, price STRING, year STRING, genre STRING",
    )
    assert tuple(books.author_ratings_frame(odd).first()) == ("Zed", 2, 4.0, 12, 2)
