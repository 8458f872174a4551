"""Tests for streaming JSON array files element by element. The malformed documents are synthetic."""

import json
import re
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.plans.weather import payloads
from starloom.plans.weather.response_files import ResponseFiles
from starloom.plans.weather.tables import WEATHER_PAYLOADS
from starloom.sources import json_arrays
from tests.support import collect_sorted
from tests.weather.rows import make_response_body

SPECIAL_CHAR_TEXT = st.text('{}[],"\\ a\n', max_size=6)
JSON_VALUES = st.recursive(
    st.none() | st.integers() | SPECIAL_CHAR_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(SPECIAL_CHAR_TEXT, children, max_size=3),
    max_leaves=8,
)


def split(text):
    """Split a JSON array into elements, using the smallest possible chunks and no read-ahead."""
    with patch.object(json_arrays, "_READ_AHEAD", 0):
        return list(json_arrays.split_array(re.split(r"(?=\{)", text)))


@settings(deadline=None, max_examples=300)
@given(st.lists(JSON_VALUES, max_size=5), st.sampled_from([None, 1]))
def test_extracts_every_element_of_well_formed_array(values, indent):
    assert (
        list(map(json.loads, split(f" {json.dumps(values, indent=indent)}\n")))
        == values
    )


@pytest.mark.parametrize(
    "broken",
    [
        '{"a": [1, 2',
        '{"a": "cut',
        '{"a": {"b": 1}',
        "<html>",
        '{"a": 1} junk',
        '{"a": 1}}',
    ],
)
def test_malformed_element_does_not_affect_adjacent_elements(broken):
    elements = ['{"n": 1}', broken, '{"n": [{}, {}]}', '{"n": 3}']
    assert split(f"[{','.join(elements)}]") == elements
    assert split(f"[{','.join(elements[:2])}]") == elements[:2]


def test_loads_150_mib_file_and_rejects_only_malformed_document(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "16m")
    body = make_response_body(top={"padding": "x" * 110_000})
    json_path = tmp_path / WEATHER_PAYLOADS.name / "all.json"
    json_path.parent.mkdir()
    json_path.write_text(
        "[" + ",\n".join([body] * 700 + [body[:40]] + [body] * 750) + "]"
    )
    assert json_path.stat().st_size > 150 * 2**20

    validated_df = payloads.validate_weather_payloads(
        ResponseFiles(spark, str(tmp_path)).read(WEATHER_PAYLOADS)
    )
    expected = [
        (payload_id, "malformed" if payload_id == 701 else None)
        for payload_id in range(1, 1_452)
    ]
    assert collect_sorted(validated_df, "payload_id", "reason") == expected
