"""Ingest files from a landing folder as rows of ``source_file``, ``landed_ts`` and ``content``.

A landed file is identified by its name and modification time. Spark's file stream source tracks only paths and
ignores old and hidden files, so this module compares the folder listing with a journal of ingested files instead.
Files are therefore ingested regardless of age or name, and a new file that reuses a name is ingested too.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealertally.operators.joins import lookup_join
from dealertally.run import Run
from dealertally.sources.exports import read_file_stream
from dealertally.sources.ledger import Journal
from dealertally.sources.mounted import move_files, read_files
from dealertally.sources.schemas import SCHEMAS
from dealertally.sources.scratch import ScratchFolder
from dealertally.sources.storage import Storage
from dealertally.sources.warehouse import Table

FILE_KEY = ["source_file", "landed_ts"]
LANDINGS = Table(
    "inbox/landings", f"{SCHEMAS['approval_emails']}, receipt bigint", "receipt"
)

# Maximum number of file names held in driver memory at a time.
PAGE_FILES = 100_000

_LISTING_TYPE = pa.struct(
    {
        "source_file": pa.string(),
        "landed_ts": pa.timestamp("ms", "UTC"),
        "size": pa.int64(),
    }
)
# File names that Spark's readers would skip, treat as a glob or fail to parse.
_UNSAFE_NAME_PATTERN = re.compile(r"^[_.]|[][{}*?\\:]")
# Files that Spark's readers decompress automatically.
_COMPRESSED_NAME_PATTERN = re.compile(
    r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\Z", re.IGNORECASE
)
_LINKS_PER_MOUNT = 200
_MOUNT_OPTIONS = {
    "fs.viewfs.impl.disable.cache": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


class Inbox:
    """A run's inbox folder. The journal retains every ingested file, even after it is overwritten or archived."""

    def __init__(self, run: Run):
        self._spark = run.spark
        self._warehouse = run.warehouse
        self._folder = run.settings.inbox.rstrip("/")
        self._archive = run.settings.archive or f"{self._folder}/archive"
        self._storage = Storage(run.spark, self._folder)
        self._journal = Journal(run.warehouse, LANDINGS, FILE_KEY)

    def receive(self) -> None:
        """Ingest files that are not yet in the journal. Only new files are opened, and only on the executors."""
        with ScratchFolder(self._spark) as scratch:
            new_df = scratch.keep(self._journal.unknown(self._listing(scratch)))
            if new_df.isEmpty():
                return
            empty_files_df = new_df.where("size = 0").select(
                *FILE_KEY, F.lit(None).cast("string").alias("content")
            )
            names_to_read = (
                name
                for (name,) in new_df.where("size > 0")
                .select("source_file")
                .toLocalIterator()
            )
            scratch.make_folder(staging_dir := f"{scratch.folder}/opened")
            for names in batched(names_to_read, PAGE_FILES):
                self._with_files(empty_files_df.limit(0), names).write.parquet(
                    staging_dir, mode="append"
                )
            self._journal.add_unknown(
                empty_files_df.union(
                    self._spark.read.schema(empty_files_df.schema).parquet(staging_dir)
                )
            )

    def landings(self) -> DataFrame:
        """Return all files ingested so far. Empty files have a null ``content``."""
        return self._journal.read().drop("receipt")

    def stream(self) -> DataFrame:
        """Return ``landings`` as a streaming DataFrame."""
        self._warehouse.storage.make_folder(self._warehouse.path(LANDINGS))
        return read_file_stream(
            self._spark, self._warehouse.path(LANDINGS), SCHEMAS["approval_emails"]
        )

    def archive(self, landings_df: DataFrame) -> None:
        """Move files that still match ``landings_df`` to ``<archive>/<receipt>/``, so their names can be reused."""
        ingested_df = lookup_join(
            self._journal.read().drop("content"), landings_df, FILE_KEY, "left_semi"
        )
        with ScratchFolder(self._spark) as scratch:
            moves_df = ingested_df.join(
                self._listing(scratch), FILE_KEY, "left_semi"
            ).select("receipt", "source_file")
            moves_df = moves_df.distinct()
            if mounted_dir := self._storage.mounted(self._folder):
                move_files(mounted_dir, self._storage.mounted(self._archive), moves_df)
                return
            for (receipt,) in moves_df.select("receipt").distinct().collect():
                self._storage.make_folder(f"{self._archive}/{receipt}")
            for receipt, name in moves_df.toLocalIterator():
                self._storage.move(
                    f"{self._folder}/{name}", f"{self._archive}/{receipt}/{name}"
                )

    def _listing(self, scratch: ScratchFolder) -> DataFrame:
        """List the inbox, staging the result page by page. Files that Hadoop is still copying are skipped."""
        landed_files = (
            file
            for file in self._storage.files(self._folder)
            if not file.name.endswith("._COPYING_")
        )
        scratch.make_folder(listing_dir := f"{scratch.folder}/listing")
        for page in batched(landed_files, PAGE_FILES):
            page_df = self._spark.createDataFrame(
                pa.Table.from_struct_array(pa.array(page, _LISTING_TYPE))
            )
            page_df.write.parquet(listing_dir, mode="append")
        return self._spark.read.schema(
            "source_file string, landed_ts timestamp, size bigint"
        ).parquet(listing_dir)

    def _with_files(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Union the named files onto ``df``. Spark reads files with unsafe names via hex-encoded ViewFs links."""

        def read_text(paths: list[str], name_col: Column, **options: str) -> DataFrame:
            text_df = self._spark.read.options(**options).text(paths, wholetext=True)
            return text_df.select(name_col, "_metadata.file_modification_time", "value")

        if mounted_dir := self._storage.mounted(self._folder):
            uncompressed = pa.array(
                [name for name in names if not _COMPRESSED_NAME_PATTERN.search(name)],
                pa.string(),
            )
            df = df.union(
                read_files(
                    mounted_dir,
                    self._spark.createDataFrame(pa.table({"name": uncompressed})),
                )
            )
            names = list(filter(_COMPRESSED_NAME_PATTERN.search, names))
        basename = F.substring_index("_metadata.file_path", "/", -1)
        if safe_paths := [
            f"{self._folder}/{name}"
            for name in names
            if not _UNSAFE_NAME_PATTERN.search(name)
        ]:
            df = df.union(
                read_text(
                    safe_paths,
                    F.url_decode(F.replace(basename, F.lit("+"), F.lit("%2B"))),
                )
            )
        for unsafe_names in batched(
            filter(_UNSAFE_NAME_PATTERN.search, names), _LINKS_PER_MOUNT
        ):
            targets = {
                name.encode().hex(): self._storage.uri(f"{self._folder}/{name}")
                for name in unsafe_names
            }
            links = {
                f"fs.viewfs.mounttable.inbox.link./{alias}": target
                for alias, target in targets.items()
            }
            alias_paths = [f"viewfs://inbox/{alias}" for alias in targets]
            df = df.union(
                read_text(
                    alias_paths,
                    F.unhex(basename).cast("string"),
                    **links,
                    **_MOUNT_OPTIONS,
                )
            )
        return df


def read_approval_emails(run: Run) -> DataFrame:
    """Ingest new approval e-mails and return the full history, or read the export if no inbox is configured."""
    if not run.settings.inbox:
        return run.exports["approval_emails"]
    inbox = Inbox(run)
    inbox.receive()
    return inbox.landings()
