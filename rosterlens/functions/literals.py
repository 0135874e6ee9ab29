"""Embed arrays and maps of fitted values in a query plan as literals."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def constant(value: list | dict, ddl: str) -> Column:
    """Build a nested literal of type ``ddl``, sent to the JVM as one string and parsed once."""
    return from_json(lit(json.dumps(value)), ddl)
