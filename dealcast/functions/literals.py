"""Helpers for literals that ``lit`` handles incorrectly or inefficiently."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType


def typed_literal(value: Any, data_type: DataType) -> Column:
    """Convert a collected value to a literal of the given data type.

    ``lit`` alone would interpret a naive datetime in the local time zone and could shift it.
    """
    if isinstance(value, datetime) and isinstance(data_type, TimestampNTZType):
        value = value.isoformat()
    return F.lit(value).cast(data_type)


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build an array literal in one JVM call, whereas ``lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
