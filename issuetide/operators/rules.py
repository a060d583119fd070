"""Rule-based flags over report cells.

A condition is a function from a cell Column to a Boolean Column.  Conditions
are native expressions that never raise (``try_*`` forms); a condition that
cannot be evaluated for a cell counts as no match.  Python predicates can be
wrapped with :func:`python_condition`, which catches their errors per value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

Condition = Callable[[Column], Column]

WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"


def equals(value: str) -> Condition:
    """The cell equals ``value`` exactly."""
    return lambda c: c == F.lit(value)


def number_greater_than(limit: int) -> Condition:
    """The cell, read as a whole number, is greater than ``limit``."""
    return lambda c: F.when(c.rlike(WHOLE_NUMBER), F.trim(c).try_cast("decimal(38,0)") > F.lit(limit))


def python_condition(fn: Callable[[object], bool]) -> Condition:
    """Run a Python predicate per value (vectorised); an error counts as false."""

    def run(values: pd.Series) -> pd.Series:
        out = []
        for v in values:
            try:
                out.append(bool(fn(v)))
            except Exception:  # an unevaluable cell is no match
                out.append(False)
        return pd.Series(out, dtype=bool)

    udf = F.pandas_udf(run, BooleanType())
    return lambda c: udf(c)


def holds(cond: Condition, cell: Column) -> Column:
    """Condition result, with null (not evaluable) as false."""
    return F.coalesce(cond(cell), F.lit(False))


def flag_cells(
    rows: DataFrame,
    columns: Sequence[str],
    conditions: Sequence[Condition],
    keys: Sequence[str] = ("project", "batch", "seq"),
) -> DataFrame:
    """Per row, ``flag_<column>``: true when any condition holds for that cell."""
    flags = []
    for col in columns:
        any_hit = F.lit(False)
        for cond in conditions:
            any_hit = any_hit | holds(cond, F.col(col))
        flags.append(any_hit.alias(f"flag_{col}"))
    return rows.select(*keys, *flags)


def count_matches(rows: DataFrame, columns: Sequence[str], conditions: Sequence[Condition]) -> DataFrame:
    """Per condition (1-based, in order): cells of the tested columns it holds for.

    One aggregate pass; a cell matching two conditions counts for each.
    """
    totals = []
    for i, cond in enumerate(conditions):
        total = None
        for col in columns:
            n = F.count_if(holds(cond, F.col(col)))
            total = n if total is None else total + n
        totals.append(total.alias(f"c{i + 1}"))
    one = rows.agg(*totals)
    entries = F.array(
        *[
            F.struct(F.lit(i + 1).cast("int").alias("condition_index"), F.col(f"c{i + 1}").cast("long").alias("matches"))
            for i in range(len(conditions))
        ]
    )
    return one.select(F.inline(entries))
