"""Tests that data round-trips losslessly through CSV and JSON files."""

from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from starloom.sources.tables import Table
from starloom.sources.text_files import CsvFolder, JsonLinesFolder
from tests.support import make_df, listed, collect_sorted

NOTES_TABLE = Table("test", "notes", "", "head STRING, id BIGINT, tail STRING")
TYPED_TABLE = Table(
    "test", "typed", "", "id INT, at TIMESTAMP, day DATE, x DECIMAL(18,6), ok BOOLEAN"
)

# Synthetic strings that a misconfigured reader or writer would corrupt.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " pad ",
    "NA",
    "None",
    "null",
    "\\N",
    '"',
    '""',
    'a,"b"',
    "end\\",
    '\\"',
]
EDGE_CASE_STRINGS += [
    "a\nb",
    "a\r\nb",
    "\r",
    "\n",
    "\t",
    '"\x00',
    "#text",
    "﻿É€😀",
    "x" * 100_000,
]


@pytest.mark.parametrize("folder_type", [CsvFolder, JsonLinesFolder])
@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.text() | st.text(' ,"\\\n\r\t#a\x00'), min_size=60, max_size=80)
)
@example(texts=EDGE_CASE_STRINGS)
def test_arbitrary_strings_round_trip(spark, tmp_path_factory, folder_type, texts):
    folder = folder_type(spark, str(tmp_path_factory.mktemp("texts")))
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)]
    folder.write(NOTES_TABLE, make_df(NOTES_TABLE, rows))
    assert listed(folder.read(NOTES_TABLE).orderBy("id")) == rows


@pytest.mark.parametrize("folder_type", [CsvFolder, JsonLinesFolder])
def test_typed_values_round_trip_and_second_write_overwrites(
    spark, tmp_path, configure, folder_type
):
    configure("spark.sql.session.timeZone", "Europe/Amsterdam")
    folder = folder_type(spark, str(tmp_path))
    df = make_df(
        TYPED_TABLE,
        [
            (1, "2024-10-27 00:30:00.000001Z", "0001-01-01", "0.000001", True),
            (2, "1900-01-01 00:00:00Z", "9999-12-31", "-999999999999.999999", False),
            (3,),
        ],
    )
    folder.write(TYPED_TABLE, df)
    folder.write(TYPED_TABLE, df)
    assert collect_sorted(folder.read(TYPED_TABLE)) == collect_sorted(df)


@pytest.mark.parametrize(
    "content", ["tail,id,head\na,1,b\n", "head,id,tail\na,one,b\n"]
)
def test_csv_read_fails_on_mismatched_header_or_malformed_field(
    spark, tmp_path, content
):
    folder = CsvFolder(spark, str(tmp_path))
    Path(folder.location(NOTES_TABLE)).write_text(content)
    with pytest.raises(Py4JJavaError):
        folder.read(NOTES_TABLE).collect()
