"""Dotted-path lookup into nested issue rows.

Paths are resolved once against the DataFrame schema on the Spark driver, so
an absent field costs nothing per row.  A null parent gives null (or the
default); a null leaf stays null even when a default is given.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType


def _child(dtype: DataType, name: str) -> DataType | None:
    if isinstance(dtype, StructType):
        for f in dtype.fields:
            if f.name == name:
                return f.dataType
        return None
    if isinstance(dtype, ArrayType):
        inner = _child(dtype.elementType, name)
        return ArrayType(inner) if inner is not None else None
    return None


def path_type(schema: StructType, path: str) -> DataType | None:
    """Type at ``path`` in ``schema``, or None when a step is absent."""
    dtype: DataType | None = schema
    for step in path.split("."):
        dtype = _child(dtype, step) if dtype is not None else None
        if dtype is None:
            return None
    return dtype


def get_path(schema: StructType, path: str, default: Any = None) -> Column:
    """Column for the value at ``path``.

    * an absent step (not in the schema) gives ``default`` (null without one);
    * a null parent object gives ``default``;
    * a null leaf stays null.
    """
    steps = path.split(".")
    dtype = path_type(schema, path)
    if dtype is None:
        return F.lit(default).cast(StringType()) if default is not None else F.lit(None).cast(StringType())
    value = F.col(steps[0])
    parents: list[Column] = []
    for step in steps[1:]:
        parents.append(value)
        value = value.getField(step)
    if default is None or not parents:
        return value
    all_present = parents[0].isNotNull()
    for p in parents[1:]:
        all_present = all_present & p.isNotNull()
    return F.when(all_present, value).otherwise(F.lit(default).cast(dtype))
