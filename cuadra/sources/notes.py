"""Scanning a folder of Markdown notes into ``(path, text, modified)`` rows.

Spark's file sources skip names starting with '_' or '.', which would drop
every ``_index.md``. The folder is therefore listed with ``pyarrow.fs`` (which
handles local paths, HDFS and object stores alike). Spark tasks list the
folders, one level after the other, and then open the files, so neither names
nor texts of notes pass through the driver.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.corpus.documents import IGNORED_SEGMENTS
from cuadra.session import checkpoint

NOTE_SUFFIXES = (".md",)

# Tasks run this module's reader without importing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _filesystem(root: str):
    import pyarrow.fs as pafs
    return pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)


def _list_batches(batches, root: str, ignored: list[str]):
    """What lies directly in each folder: note files, and folders that are not ignored."""
    import pyarrow.fs as pafs
    fs, base = _filesystem(root)
    base = base.rstrip("/")
    for pdf in batches:
        infos = [i for folder in pdf["path"] for i in fs.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/")))]
        found = [(i.path[len(base) + 1:], i.type == pafs.FileType.Directory) for i in infos if i.base_name not in ignored
                 and (i.type == pafs.FileType.Directory or i.path.endswith(NOTE_SUFFIXES))]
        yield pd.DataFrame(found, columns=["path", "is_folder"])


def list_notes(spark: SparkSession, root: str, ignored: list[str] = IGNORED_SEGMENTS) -> DataFrame:
    """Relative ``path`` of every note file under ``root``, outside ignored folders. Each level is listed in parallel."""
    level = spark.createDataFrame([("",)], "path string")
    notes = level.limit(0)
    while not level.isEmpty():
        found = checkpoint(level.repartition("path").mapInPandas(
            lambda batches: _list_batches(batches, root, ignored), "path string, is_folder boolean"))
        notes = notes.unionByName(found.filter("NOT is_folder").select("path"))
        level = found.filter("is_folder").select("path")
    return notes


def _read_batches(batches, root: str):
    fs, base = _filesystem(root)
    base = base.rstrip("/")
    for pdf in batches:
        texts, stamps = [], []
        for rel in pdf["path"]:
            full = f"{base}/{rel}"
            with fs.open_input_stream(full) as fh:
                texts.append(fh.read().decode("utf-8"))
            stamps.append(pd.Timestamp(fs.get_file_info(full).mtime_ns // 1000, unit="us", tz="UTC"))
        yield pd.DataFrame({"path": pdf["path"], "text": texts, "modified": stamps})


def scan_notes(spark: SparkSession, root: str, ignored: list[str] = IGNORED_SEGMENTS,
               files_per_task: int = 256) -> DataFrame:
    """Notes under ``root`` as ``(path, text, modified)``, skipping ignored folders."""
    paths = list_notes(spark, root, ignored)
    parts = 1 + paths.count() // files_per_task
    return (paths.repartition(parts, "path")
            .mapInPandas(lambda it: _read_batches(it, root), "path string, text string, modified timestamp"))
