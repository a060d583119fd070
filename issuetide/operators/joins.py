"""Joins on keys of which a few may be very common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is common when it holds more than this part of all rows, so at most as many keys are.
COMMON_PART = 1000


def look_up(rows: DataFrame, table: DataFrame, on: str, often: str) -> DataFrame:
    """``rows`` joined with their line of ``table``, which has one for each value of ``on``.

    ``often`` is the column of ``table`` that says how many rows hold the
    value.  The common ones, never more than ``COMMON_PART``, go to where the
    rows are; all others have few rows each and are joined by a shuffle.  Both
    inputs are read twice and should be saved tables.
    """
    total = table.agg(F.sum(often)).first()[0] or 0
    common = F.broadcast(table.where(F.col(often) * COMMON_PART > total))
    rare = rows.join(common.select(on), on, "left_anti").join(table.where(F.col(often) * COMMON_PART <= total), on)
    return rows.join(common, on).unionByName(rare)
