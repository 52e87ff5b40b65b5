"""Small constant lookup tables as column expressions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup(mapping: dict, key: Column | str) -> Column:
    """Look up a key in a flat mapping, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )
