"""Folders that change in one step: a new version is written in full, then readers are switched to it.

A version lies in a folder of its own below ``path``. It counts once an empty file
named after it stands among the published ones, which a file system creates in one
step. Readers take the last published version, so a job that stops while it writes
leaves them with the version before, and earlier versions stay readable by their number.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

_PUBLISHED = "published"


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def new_version(path: str) -> str:
    """A fresh folder for the next version, which no reader sees yet."""
    return os.path.join(path, f"version-{uuid.uuid4().hex}")


def published_versions(spark: SparkSession, path: str) -> list[str]:
    """The folders of all published versions, in the order of their numbers from 1 on."""
    files, folder = _file_system(spark, os.path.join(path, _PUBLISHED))
    names = sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []
    return [os.path.join(path, name.split(".", 1)[1]) for name in names]


def publish_version(spark: SparkSession, path: str, version: str) -> int:
    """Switches readers of ``path`` to a version that has been written, and returns its number."""
    number = len(published_versions(spark, path)) + 1
    files, marker = _file_system(spark, os.path.join(path, _PUBLISHED, f"{number:09d}.{os.path.basename(version)}"))
    files.create(marker, False).close()
    return number


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder that readers of ``path`` use; None before the first version."""
    return (published_versions(spark, path) or [None])[-1]
