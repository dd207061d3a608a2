"""Named text files for downstream systems, written by the executors."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealertally.session import run_concurrently
from dealertally.sources.scratch import ScratchFolder
from dealertally.sources.warehouse import Warehouse

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def escaped_record(fields: Sequence[Column], separator: str) -> Column:
    """Concatenate fields without quoting, backslash-escaping separators, backslashes and line breaks."""

    def escape_field(field: Column) -> Column:
        text = F.coalesce(field.cast("string"), F.lit(""))
        for special_char in ("\\", separator, "\r", "\n"):
            text = F.replace(text, F.lit(special_char), F.lit(f"\\{special_char}"))
        return text

    return F.concat_ws(separator, *map(escape_field, fields))


def _part_sort_key(name: str) -> tuple[int, ...]:
    """Parse the task's partition ID and file counter from a part file name."""
    return tuple(map(int, re.match(r"part-(\d+)-.*\.c(\d+)\.", name).groups()))


class Outbox:
    """A folder of outbound files, with one file of sorted rows per ``file_name`` value.

    Each output is a single plain file regardless of size: tasks write sorted part files in parallel, which are
    then concatenated after a single header. Files are published atomically and never overwritten.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        self._storage = warehouse.storage
        self.folder = f"{warehouse.root}/outbox/{name}"

    def delivered(self) -> list[str]:
        return self._storage.names(self.folder)

    def write_csv(self, df: DataFrame, headers: Mapping[str, str]) -> None:
        """Write the columns listed in ``headers`` as CSV, using their display names in the header row."""
        columns = [F.col(column).alias(header) for column, header in headers.items()]
        header = io.StringIO()
        csv.writer(header, lineterminator="\n").writerow(headers.values())
        self._deliver(
            df.select("file_name", *columns),
            "csv",
            {**CSV_OPTIONS, "header": "false"},
            header.getvalue(),
        )

    def write_records(self, df: DataFrame) -> None:
        """Write the ``record`` column as text, one line per row, without a header."""
        self._deliver(df.select("file_name", "record"), "text", {})

    def count_records(self) -> DataFrame:
        """Read the delivered files back and count the ``escaped_record`` records in each."""
        paths = [f"{self.folder}/{name}" for name in self.delivered()]
        lines_df = self._spark.read.text(paths, lineSep="\n")
        trailing_backslashes = F.length("value") - F.length(
            F.rtrim("value", F.lit("\\"))
        )
        return (
            lines_df.select("_metadata.file_name", "value")
            .groupBy("file_name")
            .agg(F.count_if(trailing_backslashes % 2 == 0).alias("file_records"))
        )

    def _deliver(
        self,
        df: DataFrame,
        file_format: str,
        options: Mapping[str, str],
        header: str = "",
    ) -> None:
        pending_df = df.where(~F.col("file_name").isin(self.delivered()))
        sorted_df = pending_df.orderBy(*[f"`{name}`" for name in df.columns])
        with ScratchFolder(self._spark, self.folder) as scratch:
            staging_dir = f"{scratch.folder}/drafts"
            sorted_df.write.save(
                staging_dir,
                file_format,
                partitionBy="file_name",
                lineSep="\n",
                **options,
            )
            run_concurrently(
                self._spark,
                [
                    partial(self._finish, staging_dir, partition, header)
                    for partition in scratch.names(staging_dir)
                ],
            )

    def _finish(self, staging_dir: str, partition: str, header: str) -> None:
        partition_dir = f"{staging_dir}/{partition}"
        parts = [
            f"{partition_dir}/{name}"
            for name in sorted(self._storage.names(partition_dir), key=_part_sort_key)
        ]
        self._storage.concatenate(
            header.encode(),
            parts,
            f"{self.folder}/{unquote(partition.removeprefix('file_name='))}",
        )
