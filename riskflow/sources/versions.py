"""Folders that are replaced while others read them.

A store keeps every version in a folder of its own.  A version counts only once an
empty marker with its name stands in ``published``, and the marker is created last.
Readers use the newest one: a write that is cut off leaves the version before in use,
and a reader that has begun keeps its files.  Versions are numbered from 1.  Old ones
stay until somebody removes their folders.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from riskflow.sources.tables import list_names


class Version(NamedTuple):
    number: int
    folder: str


def _published(spark: SparkSession, store: str) -> list[Version]:
    names = list_names(spark, os.path.join(store, "published"))
    return sorted(Version(int(name.split("-")[0]), os.path.join(store, "versions", name)) for name in names)


def newest_version(spark: SparkSession, store: str) -> Version | None:
    """The version in use, or None before the first."""
    versions = _published(spark, store)
    return versions[-1] if versions else None


def version(spark: SparkSession, store: str, number: int) -> Version:
    """The version with a number."""
    return next(v for v in reversed(_published(spark, store)) if v.number == number)


def publish(spark: SparkSession, store: str, write: Callable[[str], None]) -> Version:
    """Let ``write`` fill a new folder, then put it into use."""
    before = newest_version(spark, store)
    number = before.number + 1 if before else 1
    name = f"{number:09d}-{uuid.uuid4().hex[:8]}"
    folder = os.path.join(store, "versions", name)
    write(folder)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(store, "published", name))
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(marker)
    return Version(number, folder)
