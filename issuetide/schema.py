"""Declared schemas of the raw tables.

Reading with a declared schema keeps types stable across export files and lets
Parquet prune nested fields the plan never touches.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _named(leaf: str) -> StructType:
    return StructType([StructField(leaf, StringType())])


COMMENT_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("author", _named("displayName")),
        StructField("body", StringType()),
        StructField("created", StringType()),
        StructField("updated", StringType()),
    ]
)

COMMENT_FIELD_SCHEMA = StructType([StructField("comments", ArrayType(COMMENT_SCHEMA))])

ISSUE_FIELDS_SCHEMA = StructType(
    [
        StructField("summary", StringType()),
        StructField("description", StringType()),
        StructField("created", StringType()),
        StructField("updated", StringType()),
        StructField("issuetype", _named("name")),
        StructField("status", _named("name")),
        StructField("priority", _named("name")),
        StructField("resolution", _named("name")),
        StructField("assignee", _named("displayName")),
        StructField("reporter", _named("displayName")),
        StructField("components", ArrayType(_named("name"))),
        StructField("customfield_10003", ArrayType(StringType())),
        StructField("customfield_11100", _named("value")),
        StructField("customfield_10101", _named("value")),
        StructField("customfield_10405", _named("value")),
        StructField("comment", COMMENT_FIELD_SCHEMA),
    ]
)

ISSUE_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("project", StringType()),
        StructField("batch", LongType()),
        StructField("seq", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("fields", ISSUE_FIELDS_SCHEMA),
    ]
)

PAGE_LOG_SCHEMA = StructType(
    [
        StructField("batch", LongType()),
        StructField("project", StringType()),
        StructField("start_at", LongType()),
        StructField("max_results", IntegerType()),
        StructField("returned", IntegerType()),
        StructField("total", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("error", StringType()),
    ]
)

COMMENT_REFRESH_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("comment", COMMENT_FIELD_SCHEMA),
    ]
)

PROJECTS_SCHEMA = StructType(
    [StructField("project", StringType()), StructField("project_name", StringType())]
)

OPEN_STATUSES_SCHEMA = StructType(
    [StructField("project", StringType()), StructField("status", StringType())]
)

FIELD_MAP_SCHEMA = StructType(
    [
        StructField("position", IntegerType()),
        StructField("title", StringType()),
        StructField("field", StringType()),
        StructField("path", StringType()),
        StructField("transform", StringType()),
    ]
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "issues": ISSUE_SCHEMA,
    "page_log": PAGE_LOG_SCHEMA,
    "comment_refresh": COMMENT_REFRESH_SCHEMA,
    "projects": PROJECTS_SCHEMA,
    "open_statuses": OPEN_STATUSES_SCHEMA,
    "field_map": FIELD_MAP_SCHEMA,
}

# Columns that identify one delivered issue position.
POSITION_KEYS: tuple[str, ...] = ("batch", "project", "seq")

BOOLEAN = BooleanType()


def prune_issue_schema(source_fields: list[str] | tuple[str, ...]) -> StructType:
    """Issue schema restricted to the named top-level source fields.

    ``key`` is a top-level column and is always kept, as are the position
    columns.  Unknown names are ignored, as a search ignores fields it does
    not have.
    """
    wanted = set(source_fields)
    kept = StructType([f for f in ISSUE_FIELDS_SCHEMA.fields if f.name in wanted])
    return StructType(
        [f if f.name != "fields" else StructField("fields", kept) for f in ISSUE_SCHEMA.fields]
    )
