"""Tests for ingesting and exporting landed files. The corrupt records are synthetic."""

import csv
import itertools
from pathlib import Path

import pytest

from postlens.plans.landing import (
    read_csv_exports,
    read_json_statuses,
    score_csv_exports,
)
from postlens.sources.landed import read_csv_records
from postlens.sources.published import Table
from tests.awkward_tables import JSON_BODIES
from tests.support import at, collect_in_file_order, sorted_rows, write_tables

RECORDS = [
    ",str_id,created_at,full_text,favorite_count,retweet_count",
    '0,id_1,2/9/2024 7:05,"two\r\n\n""lines"", more\nand more",1,2',
    '1,id_2,2/9/2024 7:05,"cut off in the midd',
    "2,id_3,2/9/2024 7:05,plain,1,2",
    '3,id_4,2/9/2024 7:05,"quoted, on one line",1,2',
    '4,id_5,2/9/2024 7:05,"cut off again',
    '5,id_6,2/9/2024 7:05,"\n9,id_9,2/9/2024 7:05,text that looks like a record,0,0\n",1,2',
    '6,id_7,2/9/2024 7:05,"one field\ntoo many",1,2,3',
    '7,id_8,2/9/2024 7:05,"cut off at the end',
]


@pytest.fixture
def tiny_splits(spark):
    """Make input splits smaller than one record to simulate a large file with many splits."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_records_are_parsed_across_split_boundaries(
    spark, tmp_path, tiny_splits, line_end
):
    file_names = ["a b+c%41.csv", "older/a b+c%41.csv"]
    (tmp_path / "older").mkdir()
    for name in [*file_names, "ignored.txt"]:
        (tmp_path / name).write_bytes(line_end.join([*RECORDS, ""]).encode())
    actual = [row[1:] for row in sorted_rows(read_csv_records(spark, str(tmp_path)))]
    assert actual == [(name, record) for name in file_names for record in RECORDS]


def test_rejected_records_are_quarantined_unchanged(
    spark, tmp_path, empty_tables, output
):
    (tmp_path / "a.csv").write_bytes(
        "\n".join([*RECORDS, "8,id_9,########,x,0,0"]).encode()
    )
    read_csv_exports(spark, empty_tables, output, files=str(tmp_path))
    malformed_reason = "not a well-formed record of six fields"
    assert [
        row[1:] for row in sorted_rows(Table(spark, f"{output}/quarantine").read())
    ] == [
        *[("a.csv", RECORDS[index], malformed_reason) for index in (2, 5, 7, 8)],
        ("a.csv", "8,id_9,########,x,0,0", "bad created_at"),
    ]
    assert sorted_rows(Table(spark, f"{output}/posts").read().select("row_index")) == [
        (0,),
        (2,),
        (3,),
        (5,),
    ]


def test_jsonl_directory_matches_landed_records_table(spark, tmp_path, awkward_tables):
    (tmp_path / "c.jsonl").write_text(
        "".join(f"{body or ''}\n" for body in JSON_BODIES)
    )
    file_rows = sorted_rows(
        read_json_statuses(spark, awkward_tables, files=str(tmp_path))
    )
    assert [row[1:] for row in file_rows] == [
        row[1:] for row in sorted_rows(read_json_statuses(spark, awkward_tables))
    ]


def test_duplicate_keys_in_nested_json_do_not_affect_parsing(spark, tmp_path):
    cases = {
        '"retweeted_status":{"a":1,"a":2}': ("ok", None, True),
        '"retweeted_status":{"b":{"a":1,"a":2},"id":"x"}': ("ok", None, True),
        '"user":{"screen_name":"a","x":1,"x":2}': ("ok", "a", False),
        '"user":{"screen_name":{"x":1,"x":2}}': ("ok", None, False),
        r'"user":"{\"screen_name\":\"a\"}"': ("ok", None, False),
        '"full_text":{"a":1,"a":2}': ("rejected", None, None),
        '"full_text":{"b":{"a":1,"a":2},"full_text":"x"}': ("rejected", None, None),
        '"favorite_count":{"a":1,"a":2}': ("rejected", None, None),
    }
    bodies = [
        f'{{"id":1,{fields},"created_at":"2024-02-09T07:05:00Z"}}' for fields in cases
    ]
    tables_dir = write_tables(
        tmp_path,
        landed_records=[
            (record_id, "a.jsonl", body) for record_id, body in enumerate(bodies)
        ],
    )
    actual = sorted_rows(
        read_json_statuses(spark, tables_dir).select(
            "record_id", "status", "screen_name", "is_retweet"
        )
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_scored_exports_are_written_in_row_order(spark, small_tables):
    sort_keys = [
        (row["file_name"], row["row_order"])
        for row in collect_in_file_order(score_csv_exports(spark, small_tables))
    ]
    assert sort_keys == sorted(sort_keys)
