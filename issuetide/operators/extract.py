"""Flattening issues through a declared field mapping.

The mapping (``field_map``: position, title, source field, dotted path,
optional transform name) compiles to a single ``select``: one native column
expression per title.  Positions delivered twice (a page landed twice) are
deduplicated after the projection, so the shuffle carries only flat columns.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from ..functions.paths import get_path, path_type
from ..functions.transforms import TransformRegistry, apply_when_truthy, as_text

OUTPUT_KEYS = ("project", "batch", "seq")
UNWRITABLE = "<ERROR WRITING VALUE>"


@dataclass(frozen=True)
class FieldSpec:
    """One output column: its title, the source field to request and its path."""

    position: int
    title: str
    field: str
    path: str
    transform: str | None = None

    @property
    def column(self) -> str:
        return column_name(self.title)


def column_name(title: str) -> str:
    """Output column name of a title: each space becomes ``_``."""
    return title.replace(" ", "_")


def field_specs(field_map: DataFrame) -> list[FieldSpec]:
    """Read the mapping table into specs ordered by position.

    The mapping is configuration, one row per output column; titles must be
    unique ignoring case, as Spark column names are.
    """
    rows = field_map.orderBy("position").collect()
    specs = [FieldSpec(r["position"], r["title"], r["field"], r["path"], r["transform"]) for r in rows]
    seen: set[str] = set()
    for s in specs:
        low = s.column.lower()
        if low in seen:
            raise ValueError(f"duplicate output title {s.title!r} in field mapping")
        seen.add(low)
    return specs


def distinct_positions(df: DataFrame, keys: tuple[str, ...] = ("batch", "project", "seq")) -> DataFrame:
    """One row per delivered position.

    Rows delivered at one position (a page landed twice) are identical
    copies, and so are their projections, so any one of them will do.  Callers
    project first: only the columns they use are read and shuffled, once.
    """
    return df.dropDuplicates(list(keys))


def flat_columns(
    schema: StructType,
    specs: list[FieldSpec],
    registry: TransformRegistry | None = None,
    bindings: dict[str, str] | None = None,
    transforms: bool = True,
) -> list[Column]:
    """Column expressions for the mapping, named by title.

    ``bindings`` (title -> transform name) replaces the mapping's own transform
    names; bindings for titles not in the mapping are ignored.  Names are
    checked before any data is read.
    """
    registry = registry or TransformRegistry()
    if bindings is None:
        bindings = {s.title: s.transform for s in specs if s.transform}
    registry.check(set(bindings.values()))
    cols = []
    for s in specs:
        raw = get_path(schema, s.path)
        dtype = path_type(schema, s.path)
        name = bindings.get(s.title) if transforms else None
        if dtype is None:
            expr = raw
        elif name:
            expr = apply_when_truthy(raw, dtype, registry[name])
        else:
            expr = as_text(raw, dtype)
        cols.append(expr.cast("string").alias(s.column))
    return cols


# Column expressions of the standard mapping, kept per (Spark context,
# schema, mapping): building them takes thousands of calls into the JVM, and
# every job of a session uses the same ones.
_DEFAULT_COLUMNS: dict[tuple, list[Column]] = {}


def default_flat_columns(schema: StructType, specs: list[FieldSpec]) -> list[Column]:
    """:func:`flat_columns` with the built-in transforms, reused within a session."""
    from pyspark import SparkContext

    key = (id(SparkContext._active_spark_context), schema.json(), tuple(specs))
    if key not in _DEFAULT_COLUMNS:
        _DEFAULT_COLUMNS[key] = flat_columns(schema, specs)
    return _DEFAULT_COLUMNS[key]


def flatten(
    issues: DataFrame,
    specs: list[FieldSpec],
    registry: TransformRegistry | None = None,
    bindings: dict[str, str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Flat report rows: project, batch, seq, then one text column per title."""
    if registry is None and bindings is None:
        cols = default_flat_columns(issues.schema, specs)
    else:
        cols = flat_columns(issues.schema, specs, registry, bindings)
    flat = issues.select(*[F.col(k) for k in OUTPUT_KEYS], *cols)
    return distinct_positions(flat) if dedupe else flat


def source_field_list(field_map: DataFrame) -> DataFrame:
    """One row: the mapping's source fields in position order joined by ``,``."""
    ordered = F.sort_array(F.collect_list(F.struct("position", "field")))
    return field_map.agg(
        F.count(F.lit(1)).cast("int").alias("n_fields"),
        F.array_join(F.transform(ordered, lambda e: e["field"]), ",").alias("field_list"),
    )


def heading_columns(headings: list[str], specs: list[FieldSpec]) -> list[Column]:
    """The report columns that headings name, in their order (titles match exactly).

    An unknown heading gives a column of ``''`` and a warning; an empty
    heading list selects every mapped title in position order.  Headings that
    repeat, or differ only by case, are refused.
    """
    names = [column_name(h).lower() for h in headings]
    repeated = [h for h, n in zip(headings, names, strict=True) if names.count(n) > 1]
    if repeated:
        raise ValueError(f"headings ask for the same column twice: {repeated}")
    titles = {s.title: s.column for s in specs}
    if not headings:
        headings = [s.title for s in specs]
    cols = []
    for h in headings:
        if h in titles:
            cols.append(F.col(titles[h]).alias(column_name(h)))
        else:
            warnings.warn(f"heading {h!r} is not a mapped title; its column is blank", stacklevel=3)
            cols.append(F.lit("").alias(column_name(h)))
    return cols


def select_headings(rows: DataFrame, headings: list[str], specs: list[FieldSpec]) -> DataFrame:
    """Position keys and the columns of :func:`heading_columns`."""
    return rows.select(*[F.col(k) for k in OUTPUT_KEYS], *heading_columns(headings, specs))


def render_value(value: Column, dtype) -> Column:
    """Printable text of a raw value: null and lists blank, nested values a marker."""
    if dtype is None:
        return F.lit("")
    if isinstance(dtype, ArrayType):
        return F.lit("")
    if isinstance(dtype, (StructType, MapType)):
        return F.when(value.isNull(), F.lit("")).otherwise(F.lit(UNWRITABLE))
    return F.coalesce(value.cast("string"), F.lit(""))


def render_cells(issues: DataFrame, specs: list[FieldSpec]) -> DataFrame:
    """Untransformed flat rows made printable; no column is null."""
    schema = issues.schema
    cols = [
        render_value(get_path(schema, s.path), path_type(schema, s.path)).alias(s.column) for s in specs
    ]
    return distinct_positions(issues.select(*[F.col(k) for k in OUTPUT_KEYS], *cols))


def inspect_fields(rows: DataFrame, key_col: str = "key", fields_col: str = "fields") -> DataFrame:
    """Every top-level field of each row's field bag as (key, field, is_null, value).

    ``value`` is the field's JSON text with nulls inside it kept; null when the
    field itself is null.  Field names come from the schema, so a custom field
    is listed whether or not it is filled.
    """
    bag = rows.schema[fields_col].dataType
    entries = []
    for f in bag.fields:
        v = F.col(fields_col)[f.name]
        wrapped = F.to_json(F.struct(v.alias("v")), {"ignoreNullFields": "false"})
        json_value = wrapped.substr(F.lit(6), F.length(wrapped) - F.lit(6))
        entries.append(
            F.struct(
                F.lit(f.name).alias("field"),
                v.isNull().alias("is_null"),
                F.when(v.isNotNull(), json_value).alias("value"),
            )
        )
    return rows.select(F.col(key_col).alias("key"), F.inline(F.array(*entries)))
