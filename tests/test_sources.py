"""Tests for file formats and malformed-line handling. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import json

import pytest
from footfall.sources.index import (
    INDEX_SCHEMA,
    export_key_values,
    read_index,
    write_index,
)
from footfall.sources.lines import read_lines, validation_report
from footfall.sources.ratings import parse_ratings, read_ratings
from tests.comparing import assert_same_rows, read_output_lines, collect_sorted

EDGE_SCHEMA = "src string, dst string, weight bigint"


@pytest.fixture
def text_file(tmp_path):
    def write(text: str) -> str:
        (tmp_path / "input.txt").write_bytes(text.encode())
        return str(tmp_path / "input.txt")

    return write


def test_writer_refuses_to_overwrite_unrelated_files(frame, text_file, tmp_path):
    for path in (text_file("keep me"), str(tmp_path)):
        with pytest.raises(FileExistsError):
            write_index(frame(INDEX_SCHEMA, []), path)
    assert (tmp_path / "input.txt").read_text() == "keep me"


def test_writer_refuses_to_overwrite_its_input(spark, frame, tmp_path):
    index_dir = str(tmp_path / "the index")
    write_index(frame(INDEX_SCHEMA, [("a", ["b"])]), index_dir)
    with pytest.raises(FileExistsError, match="is an input"):
        export_key_values(read_index(spark, index_dir), index_dir)
    assert collect_sorted(read_index(spark, index_dir)) == [("a", ["b"])]


def test_malformed_lines_are_quarantined_verbatim_or_raise(spark, text_file, tmp_path):
    path = text_file("007::8::5::9\r\n oops\r\n\n1::2::x::4")
    assert collect_sorted(
        read_ratings(spark, path, quarantine=str(tmp_path / "bad"))
    ) == [("007", "8", 5, 9)]
    assert read_output_lines(tmp_path / "bad") == ["", " oops\r", "1::2::x::4"]
    with pytest.raises(Exception, match=r"malformed line \(field_count\)"):
        read_ratings(spark, path).filter("rating > 4").count()
    with pytest.raises(
        ValueError, match="1 x field_count from line 2; 1 x blank from line 3"
    ):
        validation_report(
            parse_ratings(read_lines(spark, path, numbered=True)), strict=True
        )


def test_read_ratings_with_custom_separator(spark, text_file):
    assert collect_sorted(read_ratings(spark, text_file("1|2|3|4\n"), sep="|")) == [
        ("1", "2", 3, 4)
    ]


def test_read_index_accepts_json_object_keyed_by_item(spark, text_file):
    recs_by_item = {"10": ["20", None], "iid": ["items"], "items": []}
    mixed_json = f'{json.dumps(recs_by_item)}\n\n{{"items": ["1"], "iid": "9"}}\n'
    assert_same_rows(
        read_index(spark, text_file(mixed_json)), [*recs_by_item.items(), ("9", ["1"])]
    )
    assert_same_rows(
        read_index(
            spark, text_file(json.dumps(recs_by_item, indent=2)), multiline=True
        ),
        recs_by_item.items(),
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_index(spark, text_file('{"iid": "9", "items": ["1"')).collect()


def test_export_key_values_writes_one_command_per_line(frame, tmp_path):
    index_df = frame(
        INDEX_SCHEMA,
        [("a b", ['"', None, "\\", "\r\n"]), ("empty", []), ("nulls", [None])],
    )
    export_key_values(index_df, str(tmp_path / "out"), key_prefix="item:")
    assert read_output_lines(tmp_path / "out") == [r'RPUSH "item:a b" "\"" "\\" "\r\n"']
