"""Named column transforms and the rule that binds them to output columns.

A transform is a function from Column to Column, so the built-in ones stay
inside whole-stage code generation.  Callers may register their own, either
as Column functions or as plain Python functions on single values (run as a
vectorised pandas UDF, with a failure giving null).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType, StringType

from .dates import date_fix

Transform = Callable[[Column], Column]


def name_concat(items: Column) -> Column:
    """Join the ``name`` of each element with ``,``, keeping order and repeats.

    Elements without a name are skipped with no separator; an empty list gives
    ``''`` and a null list null.
    """
    return F.array_join(F.transform(items, lambda e: e["name"]), ",")


def comment_line(comment: Column) -> Column:
    """``[author, date] body`` for one comment, null when any part is missing."""
    return F.concat(
        F.lit("["),
        comment["author"]["displayName"],
        F.lit(", "),
        date_fix(comment["updated"]),
        F.lit("] "),
        comment["body"],
    )


def latest_comment(comments: Column) -> Column:
    """Render the last stored comment (not the newest) as ``[author, date] body``.

    ``''`` when the list is empty or that comment lacks its author, author
    name, update time or body; null for a null list.
    """
    last = F.try_element_at(comments, F.lit(-1))
    return F.when(comments.isNotNull(), F.coalesce(comment_line(last), F.lit("")))


def sprint_name(sprints: Column) -> Column:
    """Sprint name from the first serialised sprint record.

    The name runs from just after the first ``name=`` to the next ``,``; with
    no later comma it stops before the record's last character (normally the
    closing ``]``).  A record without ``name=`` (or a null record) gives null.
    """
    first = F.try_element_at(sprints, F.lit(1))
    at = F.instr(first, "name=")
    rest = first.substr(at + F.lit(5), F.length(first))
    comma = F.instr(rest, ",")
    name = F.when(comma > 0, rest.substr(F.lit(1), comma - F.lit(1))).otherwise(
        rest.substr(F.lit(1), F.length(rest) - F.lit(1))
    )
    return F.when(at > 0, name)


# The built-in transform names and what they do.
BUILTIN_TRANSFORMS: dict[str, Transform] = {
    "date fix": date_fix,
    "name concat": name_concat,
    "latest comment": latest_comment,
    "sprint name": sprint_name,
}


class TransformRegistry:
    """Name -> transform lookup; starts with the built-in transforms."""

    def __init__(self, transforms: Mapping[str, Transform] | None = None):
        self._fns: dict[str, Transform] = dict(BUILTIN_TRANSFORMS)
        self._fns.update(transforms or {})

    def register(self, name: str, fn: Transform) -> "TransformRegistry":
        self._fns[name] = fn
        return self

    def register_python(self, name: str, fn: Callable[[object], object]) -> "TransformRegistry":
        """Register a Python function of one value, returning text.

        It runs as a pandas UDF over Arrow batches; a value on which the
        function raises becomes null rather than failing the job.
        """
        self._fns[name] = python_transform(fn)
        return self

    def __contains__(self, name: str) -> bool:
        return name in self._fns

    def __getitem__(self, name: str) -> Transform:
        return self._fns[name]

    def names(self) -> list[str]:
        return sorted(self._fns)

    def check(self, names: list[str] | set[str]) -> None:
        """Fail before any data is read when a name is not registered."""
        unknown = sorted({n for n in names if n is not None and n not in self._fns})
        if unknown:
            raise ValueError(f"unknown transform name(s): {unknown}; known: {self.names()}")


def python_transform(fn: Callable[[object], object]) -> Transform:
    """Wrap a per-value Python function as a vectorised string transform."""

    def run(values: pd.Series) -> pd.Series:
        out = []
        for v in values:
            try:
                r = fn(v)
                out.append(None if r is None else str(r))
            except Exception:  # a failing value gives null, the job goes on
                out.append(None)
        return pd.Series(out, dtype=object)

    udf = F.pandas_udf(run, StringType())
    return lambda c: udf(c)


def is_truthy(value: Column, dtype: DataType) -> Column:
    """True when a value is not null, not ``''``, not an empty list, not 0 or false."""
    if isinstance(dtype, ArrayType):
        return value.isNotNull() & (F.size(value) > 0)
    if isinstance(dtype, StringType):
        return value.isNotNull() & (value != F.lit(""))
    if isinstance(dtype, NumericType):
        return value.isNotNull() & (value != F.lit(0))
    if isinstance(dtype, BooleanType):
        return F.coalesce(value, F.lit(False))
    return value.isNotNull()


def as_text(value: Column, dtype: DataType) -> Column:
    """A value as stored text: strings unchanged, other scalars cast, nested as JSON."""
    if isinstance(dtype, StringType):
        return value
    if isinstance(dtype, ArrayType) or dtype.typeName() in ("struct", "map"):
        return F.to_json(value)
    return value.cast("string")


def apply_when_truthy(value: Column, dtype: DataType, fn: Transform) -> Column:
    """Apply ``fn`` only to truthy values.

    A skipped value passes through: null stays null, ``''`` stays ``''`` and an
    empty list becomes ``''`` (a report cell holds text).
    """
    skipped = F.when(value.isNull(), F.lit(None).cast("string"))
    if isinstance(dtype, ArrayType):
        skipped = skipped.when(F.size(value) == 0, F.lit(""))
    else:
        skipped = skipped.when(~is_truthy(value, dtype), as_text(value, dtype))
    return skipped.otherwise(fn(value).cast("string"))
