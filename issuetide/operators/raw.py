"""Read issue documents whose fields are not known beforehand.

A declared schema turns an absent field into a null one.  Here documents stay
variants, so the two are told apart in each row, and fields that no mapping
names can still be found.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_at(document: Column, path: str, default: str | None = None) -> Column:
    """Text at a dotted path of a variant; ``default`` where a step is absent or leads through null.

    A null at the path itself stays null.
    """
    found = F.try_variant_get(document, f"$.{path}", "variant")
    text = F.when(~F.is_variant_null(found), F.try_variant_get(document, f"$.{path}", "string"))
    return F.when(found.isNull(), F.lit(default)).otherwise(text)


def read_documents(documents: DataFrame, mapped: Sequence[str], values: dict[str, tuple[str, str | None]], text: str = "document") -> DataFrame:
    """Flatten issue documents (JSON ``text``): their position, ``values`` and how their fields fit a mapping.

    ``values`` maps each output column to a path and its default.  ``absent``
    lists the ``mapped`` source fields that a document lacks, ``unmapped`` its
    other fields, both sorted.  A document without fields lacks them all; text
    that is not JSON gives defaults and a null position.
    """
    known = F.array(*(F.lit(name) for name in sorted(set(mapped) - {"key"}))).cast("array<string>")
    rows = documents.select(F.try_parse_json(text).alias("_document"))
    names = F.coalesce(F.map_keys(F.try_variant_get("_document", "$.fields", "map<string,variant>")), F.array().cast("array<string>"))
    position = [F.try_variant_get("_document", f"$.{name}", kind).alias(name) for name, kind in (("project", "string"), ("batch", "long"), ("seq", "long"))]
    rows = rows.select(*position, *(value_at(F.col("_document"), path, default).alias(title) for title, (path, default) in values.items()), names.alias("_names"))
    return rows.select(*(c for c in rows.columns if c != "_names"), F.array_except(known, "_names").alias("absent"), F.array_sort(F.array_except("_names", known)).alias("unmapped"))
