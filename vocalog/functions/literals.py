"""Small nested literals for use in column expressions."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal. It is sent to the JVM as one JSON string and constant-folded by Catalyst."""
    return from_json(lit(json.dumps(value)), data_type)
