"""Tests for parsing and validating the hyperparameter strings in a parameter file."""

import json
import math
import re
from dataclasses import asdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from curbcast.operators.tree_params import PARAM_NAMES, TreeParams, read_params

NAMES = st.sampled_from(
    [*PARAM_NAMES, "max_depth", "max_\\u0064epth", "g\\u0061mma", "Gamma"]
)
VALID_VALUES = st.sampled_from(["1", "1", "0.5", "3"])
EDGE_CASE_VALUES = st.sampled_from(
    "0 -0 -1 4.0 1e2 1E-2 1e999 2147483647 2147483648 01 null true NaN '3' [1] {}".split()
)


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def parse_params_reference(text: str) -> dict | None:
    try:
        json_text = text.replace("'", '"').replace("NaN", "?")
        parsed = json.loads(
            json_text, parse_int=RawJsonNumber, parse_float=RawJsonNumber
        )
    except ValueError:
        return None
    for name, value in parsed.items():
        if name not in PARAM_NAMES or not isinstance(value, RawJsonNumber):
            return None
        if name in ("n_estimators", "max_depth"):
            is_valid = re.fullmatch("[0-9]+", value) and 1 <= int(value) <= 2147483647
        elif name in ("subsample", "colsample_bytree"):
            is_valid = 0 < float(value) <= 1
        else:
            is_valid = math.isfinite(float(value)) and float(value) >= 0
        if not is_valid:
            return None
    return asdict(TreeParams()) | {name: float(value) for name, value in parsed.items()}


@given(
    st.lists(st.tuples(NAMES, VALID_VALUES | EDGE_CASE_VALUES), max_size=4),
    st.sampled_from(["", " ", "\n\t"]),
)
def test_read_params_matches_reference_parser(entries, whitespace):
    text = (
        "{"
        + ",".join(
            f"{whitespace}'{name}':{whitespace}{value}" for name, value in entries
        )
        + "}"
        + whitespace
    )
    params = read_params(text)
    assert (params and asdict(params)) == parse_params_reference(text)


@pytest.mark.parametrize(
    "text", ["{'max_depth': null, 'max_depth': 4}", '{"max_\\u0064epth": 4}']
)
def test_read_params_unescapes_keys_and_validates_last_duplicate(text):
    assert read_params(text) == TreeParams(max_depth=4)


@pytest.mark.parametrize(
    "text",
    [None, "", "[]", "{} x", "[" * 99_999, "{'gamma': 1" + "0" * 400 + "}"],
    ids=range(6),
)
def test_read_params_returns_none_for_invalid_input(text):
    assert read_params(text) is None
