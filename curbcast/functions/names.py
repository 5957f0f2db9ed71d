"""Naming conventions for saving, registering and tracking regional models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbcast.functions.clock import as_column
from curbcast.functions.text import extract_or_null

SEASONAL = "seasonal"
TREES = "trees"
MODEL_KINDS = (SEASONAL, TREES)

_MODEL_NAME_PATTERN = r"\A(seasonal|trees)_region_([0-9]{1,18})\z"
_MODEL_FILE_PATTERN = r"\A((?:seasonal|trees)_region_(?:0|[1-9][0-9]{0,17}))\.bin\z"


def model_name(kind: Column, region: Column | str) -> Column:
    """Build a model name from its kind and region, e.g. ``trees_region_7``."""
    return F.concat(kind, F.lit("_region_"), as_column(region).cast("string"))


def extract_model_kind(name: Column | str) -> Column:
    """Extract the kind from a model name, or return null if the name is invalid."""
    return extract_or_null(name, _MODEL_NAME_PATTERN, 1)


def extract_region(name: Column | str) -> Column:
    """Extract the region from a model name, or return null if the name is invalid."""
    return extract_or_null(name, _MODEL_NAME_PATTERN, 2).cast("long")


def extract_model_name(file_name: Column | str) -> Column:
    """Extract the model name from a file name; null for temporary, copied and unrelated files."""
    return extract_or_null(file_name, _MODEL_FILE_PATTERN, 1)


def stable_id(*parts: Column | str) -> Column:
    """Hash ``parts`` into a deterministic 128-bit id, so retries produce the same id."""
    key = F.concat_ws("/", *[as_column(part).cast("string") for part in parts])
    return F.substring(F.sha2(key, 256), 1, 32)
