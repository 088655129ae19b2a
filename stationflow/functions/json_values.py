"""JSON value kinds of parsed variant values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def variant_kind(v: Column) -> Column:
    """'string', 'number', 'boolean', 'null', 'object' or 'array'; NULL for an absent value."""
    t = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t == "VOID", "null")
            .when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .otherwise("number"))
