"""Readers for the landed tables.

Every table is read with its declared schema so that Parquet column and nested
field pruning apply and export files with drifting physical types still line
up.  Paths are arguments; nothing here knows where data lives.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..schema import TABLE_SCHEMAS, prune_issue_schema


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in folder ``base`` (``<base>/<name>.parquet``)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, base: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read one table with its declared schema (or ``schema`` when given)."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


@dataclass
class IssueTables:
    """Lazily opened tables of one data folder.

    ``issues`` holds raw search pages; ``page_log`` the request log;
    ``comment_refresh`` comments fetched again by key; ``projects``,
    ``open_statuses`` and ``field_map`` are the small settings tables.
    """

    spark: SparkSession
    base: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    @property
    def issues(self) -> DataFrame:
        return self.table("issues")

    @property
    def issues_as_stored(self) -> DataFrame:
        """Issue rows with every field that any of the files holds, declared or not."""
        return self.spark.read.option("mergeSchema", True).parquet(table_path(self.base, "issues"))

    @property
    def page_log(self) -> DataFrame:
        return self.table("page_log")

    @property
    def comment_refresh(self) -> DataFrame:
        return self.table("comment_refresh")

    @property
    def projects(self) -> DataFrame:
        return self.table("projects")

    @property
    def open_statuses(self) -> DataFrame:
        return self.table("open_statuses")

    @property
    def field_map(self) -> DataFrame:
        return self.table("field_map")


def read_issues(spark: SparkSession, base: str, source_fields: list[str] | None = None) -> DataFrame:
    """Issue rows; with ``source_fields`` the field bag holds only those fields.

    This is the list a search would request (see ``select_source_fields``):
    Parquet then reads nothing else.
    """
    schema = prune_issue_schema(source_fields) if source_fields else None
    return read_table(spark, base, "issues", schema)
