"""Small lookup tables embedded in the query plan as literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: list, data_type: str) -> Column:
    """Convert a list to a single literal of SQL type `data_type`. `F.lit` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
