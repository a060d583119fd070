"""A streaming source of issue versions: ``spark.readStream.format("issue_updates")``.

It follows a search client that lists issues by update time, oldest first:
``updates(since, start_at, max_results) -> (issues, total)`` gives those
updated at or after ``since`` (ISO text in UTC) and how many there are.

The stream's offset is the latest update time seen and how many versions
have it.  Update times repeat, and another version with the latest one may
appear later or push others to the next page.  So each micro-batch starts at
that time again, with versions that were already read; ``land_versions`` skips
those.  Together they land every version once, whatever is repeated.

Options are those of the search source (``client``, ``client_options``,
``page_size``, ``partitions``); the schema names the parts of an issue to keep.
"""

from __future__ import annotations

import bisect
import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from ..functions.dates import parse_instant
from ..operators.landing import read_if_exists
from ..schema import ISSUE_SCHEMA
from .search import make_client, row_converter

START = "0001-01-01T00:00:00+00:00"


def _instant(issue: dict) -> str:
    """An issue's update time as ISO text in UTC, which sorts like the time itself."""
    time = dt.datetime.strptime(issue["fields"]["updated"], "%Y-%m-%dT%H:%M:%S.%f%z")
    return time.astimezone(dt.UTC).isoformat(timespec="milliseconds")


@dataclass
class UpdatePartition(InputPartition):
    """Places ``first`` to ``end`` among the issues updated from ``since`` on, without those after ``until``."""

    since: str
    until: str
    first: int
    end: int


class UpdateReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.options, self.schema = options, schema
        self.page_size, self.n_parts = int(options.get("page_size", "1000")), int(options.get("partitions", "8"))
        self.latest = self.initialOffset()

    def initialOffset(self) -> dict:
        return {"since": START, "held": 0}

    def latestOffset(self) -> dict:
        client = make_client(self.options)
        total = client.updates(self.latest["since"], 0, 1)[1]
        newest = client.updates(self.latest["since"], total - 1, 1)[0] if total else []
        if newest:
            since = _instant(newest[0])
            self.latest = {"since": since, "held": client.updates(since, 0, 1)[1]}
        return self.latest

    def partitions(self, start: dict, end: dict) -> list[UpdatePartition]:
        total = make_client(self.options).updates(start["since"], 0, 1)[1]
        pages = -(-total // self.page_size)
        span = max(1, -(-pages // self.n_parts)) * self.page_size
        return [UpdatePartition(start["since"], end["since"], first, min(first + span, total)) for first in range(0, total, span)]

    def read(self, partition: UpdatePartition) -> Iterator[tuple]:
        client, first, to_row = make_client(self.options), partition.first, row_converter(self.schema)
        while first < partition.end:
            issues, _ = client.updates(partition.since, first, min(self.page_size, partition.end - first))
            # Answers are ordered by update time, so a few times tell where those up to ``until`` end.
            wanted = bisect.bisect_right(issues, partition.until, key=_instant)
            yield from map(to_row, issues[:wanted])
            if wanted < len(issues) or not issues:
                break
            first += len(issues)


class UpdateDataSource(DataSource):
    """``format("issue_updates")``: issue versions as a search client lists them."""

    @classmethod
    def name(cls) -> str:
        return "issue_updates"

    def schema(self) -> StructType:
        return StructType([f for f in ISSUE_SCHEMA if f.name in ("key", "project", "fields")])

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return UpdateReader(self.options, schema)


def update_stream(spark: SparkSession, options: dict[str, str], schema: StructType | str | None = None) -> DataFrame:
    """Issue versions with ``updated_at``, from the client that ``options`` name."""
    spark.dataSource.register(UpdateDataSource)
    reader = spark.readStream.format("issue_updates").options(**options)
    return (reader.schema(schema) if schema else reader).load().withColumn("updated_at", parse_instant(F.col("fields.updated")))


def land_versions(versions: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each version (key, updated_at) of the stream to ``path`` once; ``checkpoint`` keeps how far it was read.

    A micro-batch is only compared with landed versions from its own oldest
    update time on, not with all that ever landed.
    """
    schema = StructType([f for f in versions.schema if f.name != "updated_at"]).add("updated_at", TimestampType())

    def land(batch: DataFrame, number: int) -> None:
        batch = batch.dropDuplicates(["key", "updated_at"]).persist()
        oldest = batch.agg(F.min("updated_at")).first()[0]
        landed = read_if_exists(batch.sparkSession, path, schema)
        new = batch
        if landed is not None and oldest is not None:
            new = batch.join(landed.where(F.col("updated_at") >= F.lit(oldest)).select("key", "updated_at"), ["key", "updated_at"], "left_anti")
        new.select(*schema.names).write.mode("append").parquet(path)
        batch.unpersist()

    writer = versions.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer).start()
