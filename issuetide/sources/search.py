"""A Spark data source that reads issues through a paged search client.

``spark.read.format("issue_search")`` pages through each requested project's
issues by offset.  Planning asks each project for a single issue to learn the
total; ranges of offsets are then spread over input partitions, so executors
fetch pages in parallel.  A server may return shorter pages than asked for:
a task goes on from what it got until its range is read.  A failed request
raises, which fails the task and lets Spark retry it; nothing is silently cut
short.

The client is any object with two methods, built on each executor from the
``client`` option (``"module:factory"``) and ``client_options`` (JSON):

* ``projects() -> list[tuple[str, str]]``: visible (code, name) pairs;
* ``search(project, start_at, max_results, fields) -> (issues, total)``:
  one page of issue dicts (``{"key": ..., "fields": {...}}``) in server order
  and the total the server reports.

Options: ``entity`` (``issues`` or ``projects``), ``projects`` (comma
separated codes; default every visible project), ``page_size`` (default
1000), ``fields`` (comma separated source fields; the schema is pruned to
them), ``partitions`` (default 8), ``start_at`` (resume a scan at an offset)
and ``batch`` (fetch run number stamped on the rows).

Offset paging over changing data can skip or repeat issues; land each scan
once (``operators.landing``) and reconcile it with its request log.
"""

from __future__ import annotations

import importlib
import json
import os
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from ..schema import ISSUE_FIELDS_SCHEMA, prune_issue_schema

PROJECTS_SCHEMA = StructType([StructField("project", StringType()), StructField("project_name", StringType())])


def make_client(options: dict):
    """Build the client named by ``client`` (``module:factory``) with ``client_options``."""
    target = options.get("client")
    if not target or ":" not in target:
        raise ValueError("option 'client' must name a factory as 'module:callable'")
    module, attr = target.split(":", 1)
    factory = getattr(importlib.import_module(module), attr)
    return factory(**json.loads(options.get("client_options", "{}")))


def issue_schema(fields: list[str] | None) -> StructType:
    """Row schema of the source: key, project, batch, seq and the (pruned) field bag."""
    bag = prune_issue_schema(fields)["fields"].dataType if fields else ISSUE_FIELDS_SCHEMA
    return StructType(
        [
            StructField("key", StringType()),
            StructField("project", StringType()),
            StructField("batch", LongType()),
            StructField("seq", LongType()),
            StructField("fields", bag),
        ]
    )


@dataclass
class RangePartition(InputPartition):
    """The offsets one task fetches: (project, first, end) ranges."""

    ranges: list[tuple[str, int, int]]


def row_converter(dtype: DataType) -> Callable:
    """A function that brings JSON-like values into the tuple layout Spark expects for ``dtype``."""
    name = dtype.typeName()
    if name == "struct":
        parts = [(f.name, row_converter(f.dataType)) for f in dtype.fields]
        return lambda value: tuple([convert(value.get(part)) for part, convert in parts]) if isinstance(value, dict) else None
    if name == "array":
        element = row_converter(dtype.elementType)
        return lambda value: None if value is None else [element(v) for v in value]
    if name == "string":
        return lambda value: value if value is None or isinstance(value, str) else json.dumps(value)
    return lambda value: value


class IssueSearchReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.options = options
        self.schema = schema
        self.entity = options.get("entity", "issues")
        self.page_size = int(options.get("page_size", "1000"))
        self.n_parts = max(1, int(options.get("partitions", "8")))
        self.fields = [f for f in options.get("fields", "").split(",") if f] or None
        self.batch = int(options["batch"]) if options.get("batch") else None
        self.start_at = int(options.get("start_at", "0"))

    def partitions(self):
        if self.entity == "projects":
            return [InputPartition(0)]
        client = make_client(self.options)
        wanted = [p for p in self.options.get("projects", "").split(",") if p]
        visible = {code for code, _ in client.projects()}
        if not wanted:
            wanted = sorted(visible)
        totals: list[tuple[str, int]] = []
        for project in wanted:
            if project not in visible:
                warnings.warn(f"project {project!r} is not visible to the search client", stacklevel=2)
                continue
            totals.append((project, client.search(project, self.start_at, 1, self.fields)[1]))
        # Tasks get about the same number of whole pages.
        pages = sum(-(-max(total - self.start_at, 0) // self.page_size) for _, total in totals)
        span = max(1, -(-pages // self.n_parts)) * self.page_size
        ranges = [(p, first, min(first + span, total)) for p, total in totals for first in range(self.start_at, total, span)]
        return [RangePartition(ranges[i :: self.n_parts]) for i in range(min(self.n_parts, max(1, len(ranges))))]

    def read(self, partition) -> Iterator[tuple]:
        client = make_client(self.options)
        if self.entity == "projects":
            for code, name in client.projects():
                yield (code, name)
            return
        to_bag = row_converter(self.schema["fields"].dataType)
        for project, start, end in partition.ranges:
            while start < end:
                issues, total = client.search(project, start, min(self.page_size, end - start), self.fields)
                for i, issue in enumerate(issues):
                    yield (issue.get("key"), project, self.batch, start + i, to_bag(issue.get("fields")))
                start += len(issues)
                if not issues or start >= total:
                    break


class IssueSearchDataSource(DataSource):
    """``format("issue_search")``: issues (or the project catalog) from a search client."""

    @classmethod
    def name(cls) -> str:
        return "issue_search"

    def schema(self):
        if self.options.get("entity", "issues") == "projects":
            return PROJECTS_SCHEMA
        fields = [f for f in self.options.get("fields", "").split(",") if f] or None
        return issue_schema(fields)

    def reader(self, schema: StructType) -> DataSourceReader:
        return IssueSearchReader(self.options, schema)


def register(spark) -> None:
    """Make ``format("issue_search")`` available in this session."""
    spark.dataSource.register(IssueSearchDataSource)


class ExportFolderClient:
    """A search client over a folder of exported issues, one JSON-lines file per project.

    ``<folder>/<project>.jsonl`` holds the project's issues in server order;
    ``<folder>/projects.json`` maps codes to names.  ``page_cap`` models a
    server that returns at most that many issues per request.
    """

    def __init__(self, folder: str, page_cap: int | None = None):
        self.folder = folder
        self.page_cap = page_cap

    def projects(self) -> list[tuple[str, str]]:
        with open(os.path.join(self.folder, "projects.json"), encoding="utf-8") as fh:
            return sorted(json.load(fh).items())

    def search(self, project: str, start_at: int, max_results: int, fields=None):
        size = min(max_results, self.page_cap) if self.page_cap else max_results
        page, total = [], 0
        with open(os.path.join(self.folder, f"{project}.jsonl"), encoding="utf-8") as fh:
            for line in filter(str.strip, fh):
                if start_at <= total < start_at + size:
                    page.append(json.loads(line))
                total += 1
        if fields:
            keep = set(fields)
            page = [{"key": i.get("key"), "fields": {k: v for k, v in (i.get("fields") or {}).items() if k in keep}} for i in page]
        return page, total
