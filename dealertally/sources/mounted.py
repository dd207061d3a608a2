"""Bulk operations on small files in a folder that is mounted on every node.

Hadoop adds milliseconds of overhead per local file, so tasks open and rename the files directly. The task functions
are nested so that this library does not have to be installed on the executors.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame

_FILES_PER_BATCH = 256


def list_files(folder: str) -> Iterator[tuple[str, int, int]]:
    """Yield each file's name, modification time in milliseconds and size, skipping Hadoop checksum files."""
    if not os.path.isdir(folder):
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            if entry.is_file() and not (
                entry.name.startswith(".") and entry.name.endswith(".crc")
            ):
                # A concurrent run may archive the file between the listing and the stat call.
                with suppress(FileNotFoundError):
                    file_stat = entry.stat()
                    yield entry.name, file_stat.st_mtime_ns // 10**6, file_stat.st_size


def read_files(folder: str, names_df: DataFrame) -> DataFrame:
    """Read the files listed in the single-column ``names_df`` as rows of ``name``, ``modified`` and ``content``."""
    row_type = pa.struct(
        {
            "name": pa.string(),
            "modified": pa.timestamp("us", "UTC"),
            "content": pa.binary(),
        }
    )

    def read_file(name: str) -> tuple[str, int, bytes]:
        with open(f"{folder}/{name}", "rb") as file:
            return (
                name,
                os.fstat(file.fileno()).st_mtime_ns // 10**6 * 1000,
                file.read(),
            )

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                records = map(
                    read_file, batch[0][start : start + _FILES_PER_BATCH].to_pylist()
                )
                yield pa.RecordBatch.from_struct_array(
                    pa.array(list(records), row_type)
                )

    files_df = names_df.mapInArrow(
        read_batches, "name string, modified timestamp, content binary"
    )
    return files_df.withColumn("content", files_df.content.cast("string"))


def move_files(source: str, target: str, moves_df: DataFrame) -> None:
    """For each (subfolder, name) row of ``moves_df``, move the file from ``source`` to that subfolder of ``target``.

    Existing files are never overwritten, and a retried task skips the files it has already moved.
    """

    def move_partition(rows: Iterable[tuple[object, str]]) -> None:
        for subfolder, name in rows:
            folder = f"{target}/{subfolder}"
            if os.path.exists(f"{folder}/{name}"):
                if os.path.exists(f"{source}/{name}"):
                    raise OSError(f"cannot move {source}/{name} to {folder}/{name}")
                continue
            os.makedirs(folder, exist_ok=True)
            os.rename(f"{source}/{name}", f"{folder}/{name}")
            if os.path.exists(f"{source}/.{name}.crc"):
                os.rename(f"{source}/.{name}.crc", f"{folder}/.{name}.crc")

    moves_df.foreachPartition(move_partition)
