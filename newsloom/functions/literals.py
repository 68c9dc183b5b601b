"""Build literal columns from small Python lists and mappings."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: object, data_type: str) -> Column:
    """Build a typed literal that is sent to the JVM in one call and constant-folded. Empty lists keep their type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lookup(key: Column | str, mapping: Mapping, value_type: str = "string") -> Column:
    """Look up a string or integer key in `mapping`, returning null if it is missing."""
    key = F.col(key) if isinstance(key, str) else key
    return F.try_element_at(
        literal(dict(mapping), f"map<string, {value_type}>"), key.cast("string")
    )
