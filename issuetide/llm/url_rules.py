"""Judge URLs by a list of allow and block rules for hosts and paths.

The rules are kept as a sorted array of 64-bit digests with their full
strings beside it, in one file that Spark ships to every executor once and
tasks map into memory.  A URL is looked up under each of its host's suffixes
and each path length that any rule has, all with one binary search per
batch; the stored string confirms a hit, so equal digests of different
strings do no harm.

A rule ``host/path`` fits the host and its subdomains when the URL's path
starts with the rule's path.  The longest fitting rule decides; without one
the URL is allowed.  A null URL, or one without ``://``, has an empty host
and path and fits no rule.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def write_rules(path: str, rules: Iterable[tuple[str, str]]) -> list[int]:
    """Save (``host/path``, verdict) pairs as a digest file; returns the lengths of their paths.

    Layout: count, digests in ascending order, end of each string, verdicts
    (1: block) as int64, then the strings.  Of a repeated rule the last verdict holds.
    """
    pairs = {rule.encode(): int(verdict == "block") for rule, verdict in rules}
    order = sorted((xxhash.xxh64_intdigest(rule), rule) for rule in pairs)
    with open(path, "wb") as out:
        np.array([len(order)], np.uint64).tofile(out)
        np.array([digest for digest, _ in order], np.uint64).tofile(out)
        np.cumsum([len(rule) for _, rule in order], dtype=np.uint64).tofile(out)
        np.array([pairs[rule] for _, rule in order], np.uint64).tofile(out)
        out.write(b"".join(rule for _, rule in order))
    return sorted({len(rule.decode().partition("/")[2]) + 1 for rule in pairs}, reverse=True)


class DigestFile:
    """A file of ``write_rules``, mapped into memory."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.uint8, "r")
        n = int(data[:8].view(np.uint64)[0])
        self.digests, self.ends, self.blocks = data[8 : 8 + 24 * n].view(np.uint64).reshape(3, n)
        self.strings = data[8 + 24 * n :]

    def find(self, keys: list[bytes], digests: np.ndarray) -> np.ndarray:
        """Number of each key's rule, -1 where there is none."""
        at = np.searchsorted(self.digests, digests)
        found = np.full(len(keys), -1)
        for i in np.flatnonzero((at < len(self.digests)) & (self.digests[np.minimum(at, len(self.digests) - 1)] == digests)):
            rule = int(at[i])
            while rule < len(self.digests) and self.digests[rule] == digests[i]:
                if self.string(rule) == keys[i]:
                    found[i] = rule
                    break
                rule += 1
        return found

    def string(self, rule: int) -> bytes:
        return self.strings[int(self.ends[rule - 1]) if rule else 0 : int(self.ends[rule])].tobytes()


def _judge(name: str, lengths: list[int]):
    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file = DigestFile(SparkFiles.get(name))
        for frame in frames:
            keys, rows = [], []
            for row, (host, path) in enumerate(zip(frame["host"], frame["path"], strict=True)):
                labels = host.split(".")
                for i in range(len(labels)):
                    suffix = ".".join(labels[i:])
                    keys += [(suffix + path[:n]).encode() for n in lengths if n <= len(path)]
                rows += [row] * (len(keys) - len(rows))
            frame["rule"], frame["verdict"] = None, "allow"
            if keys and len(file.digests):
                found = file.find(keys, np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64))
                best: dict[int, int] = {}
                for i in np.flatnonzero(found >= 0).tolist():
                    if rows[i] not in best or len(keys[i]) > len(keys[best[rows[i]]]):
                        best[rows[i]] = i
                rule, verdict = [None] * len(frame), ["allow"] * len(frame)
                for row, i in best.items():
                    rule[row] = keys[i].decode()
                    verdict[row] = "block" if file.blocks[found[i]] else "allow"
                frame["rule"], frame["verdict"] = pd.Series(rule, frame.index, object), verdict
            yield frame

    return judge


def judge_urls(urls: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", ident: str = "page_id") -> DataFrame:
    """Each row's id, ``host``, ``path``, deciding ``rule`` (or null) and ``verdict``."""
    name = f"url-rules-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(), name)
    lengths = write_rules(path, rules)
    urls.sparkSession.sparkContext.addFile(path)
    whole = F.coalesce(F.col(url).cast("string"), F.lit(""))
    parts = urls.select(
        F.col(ident).cast("string").alias("id"),
        F.translate(F.regexp_extract(whole, _URL, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(whole, _URL, 2).alias("path"),
    )
    judged = parts.mapInPandas(_judge(name, lengths), "id string, host string, path string, rule string, verdict string")
    return judged.withColumn("id", F.col("id").cast(urls.schema[ident].dataType)).withColumnRenamed("id", ident)
