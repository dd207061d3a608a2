"""Write and read web pages as dictionary-compressed WARC archives.

Payloads are deduplicated by digest alone. Each task then archives the pages that it reads, and trains each
archive's dictionary on that archive's first records, so files are self-contained and no page passes through
the driver. File I/O uses Spark's own writer and reader, so it works on any file system that Spark supports, and
failed or retried tasks leave no partial output.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealertally.llm.corpus import configure_corpus_session, text_or_empty, workspace
from dealertally.llm.warc_format import (
    BLANK_LINE,
    EMPTY_FRAME,
    CorruptArchiveError,
    Record,
    labelled_digest,
    serialize_record,
    iter_records,
    init_archive,
)
from dealertally.operators.joins import lookup_join
from dealertally.sources.scratch import ScratchFolder

RESPONSE, REVISIT = "response", "revisit"
SUFFIX = ".warc.zst"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    + BLANK_LINE
)
_WARCINFO_BODY = b"software: dealertally\r\nformat: WARC File Format 1.1\r\n"
_FALLBACK_URL = "about:blank"
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")

_RECORD_SCHEMA = """archive string, offset long, length long, record_type string, record_id string, refers_to string,
    page_id long, url string, captured string, payload binary"""
_BATCH_BYTES = 2**23


@dataclass(frozen=True)
class ArchiveConfig:
    """Configuration for writing WARC archives.

    Attributes:
        captured: Capture timestamp written to every record.
        min_revisit_bytes: Minimum payload size for deduplication. Smaller payloads are always stored.
        archive_bytes: File size at which to roll over to a new archive. A task holds one file in memory.
        sample_bytes: Number of bytes from a file's first records used to train its dictionary.
        dictionary_bytes: Target dictionary size, given enough training data.
        level: Zstandard compression level.
    """

    captured: datetime = datetime(1970, 1, 1, tzinfo=UTC)
    min_revisit_bytes: int = 1000
    archive_bytes: int = 32 * 2**20
    sample_bytes: int = 4 * 2**20
    dictionary_bytes: int = 110 * 2**10
    level: int = 6

    @property
    def date(self) -> str:
        return f"{self.captured.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


def _make_record_id(identity_hash: bytes) -> str:
    return f"<{UUID(bytes=identity_hash[:16], version=5).urn}>"


def _encode_uri(url: str | None) -> str:
    return _INVALID_URI_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), url or _FALLBACK_URL
    )


def _build_page_record(row: dict, date: str) -> bytes:
    """Serialize a row as a response record, or as a headers-only revisit record if it has an ``original``."""
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(page["identity"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original["identity"])
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    return serialize_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def _iter_archives(
    records: Iterator[bytes], config: ArchiveConfig
) -> Iterator[bytearray]:
    """Pack records into archives, each with its own dictionary and a leading ``warcinfo`` record."""
    for first_record in records:
        info_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _make_record_id(hashlib.sha1(first_record).digest()),
        }
        info_fields |= {
            "WARC-Date": config.date,
            "Content-Type": "application/warc-fields",
        }
        buffered_records, size = [
            serialize_record(info_fields, _WARCINFO_BODY),
            first_record,
        ], len(first_record)
        while size < min(config.sample_bytes, config.archive_bytes) and (
            record := next(records, None)
        ):
            buffered_records.append(record)
            size += len(record)
        samples = [record[: config.sample_bytes] for record in buffered_records]
        archive, compressor = init_archive(
            samples, config.dictionary_bytes, config.level
        )
        for record in buffered_records:
            archive += compressor.compress(record)
        while len(archive) < config.archive_bytes and (record := next(records, None)):
            archive += compressor.compress(record)
        yield archive


def _deduplicate_payloads(
    pages: DataFrame, min_bytes: int, scratch: ScratchFolder
) -> DataFrame:
    """Return each row's ``page`` and ``payload`` and, for duplicates, the ``original`` page that stores the payload."""
    payload = text_or_empty("html").cast("binary")
    keys = F.col("page_id").cast("long").alias("page_id"), F.make_valid_utf8(
        F.col("url").cast("string")
    ).alias("url")
    df = pages.select(
        *keys, payload.alias("payload"), F.unhex(F.sha2(payload, 256)).alias("digest")
    )
    identity_hash = F.unhex(
        F.sha1(F.to_json(F.struct("page_id", "url", "digest")))
    ).alias("identity")
    df = df.select(
        "digest", "payload", F.struct("page_id", "url", identity_hash).alias("page")
    )

    by_digest = df.where(F.length("payload") >= min_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    joined = lookup_join(df, scratch.keep(duplicates.drop("copies")), "digest")
    is_duplicate = F.col("original.identity") != F.col("page.identity")
    return joined.select(
        "page", "payload", F.when(is_duplicate, F.col("original")).alias("original")
    )


def write_archives(
    pages: DataFrame, folder: str, config: ArchiveConfig | None = None
) -> None:
    """Atomically write a new folder of archives, with one record per row (``page_id``, ``url``, ``html``).

    Among pages with an identical payload of at least ``min_revisit_bytes``, the one with the largest id becomes a
    response record and the rest become revisits. Null ids sort lowest, and ties are broken by the larger URL.
    Duplicate rows produce duplicate records. Other columns are not archived.

    Null HTML becomes an empty payload, and long payloads are never truncated. A null or empty URL becomes
    ``about:blank``; spaces and control characters in URLs are percent-encoded to prevent header injection. An
    empty DataFrame produces a folder with no archives.
    """
    config = config or ArchiveConfig()
    date = config.date

    def pack_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(row, date)
            for batch in batches
            for row in batch.to_pylist()
        )
        return (
            pa.record_batch({"file": pa.array([file], pa.binary())})
            for file in _iter_archives(records, config)
        )

    spark = pages.sparkSession
    folder = folder.rstrip("/")
    with workspace(spark) as scratch, ScratchFolder(spark, f"{folder}/..") as staging:
        if staging.exists(folder):
            raise FileExistsError(f"{folder} exists already")
        files = _deduplicate_payloads(
            pages, config.min_revisit_bytes, scratch
        ).mapInArrow(pack_pages, "file binary")
        parts_dir = f"{staging.folder}/drafts"
        archives_dir = f"{staging.folder}/finished"
        # The text writer passes bytes through unchanged. The line separator is a skippable frame that readers ignore.
        writer = files.select(F.col("file").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(parts_dir, compression="none", lineSep=EMPTY_FRAME.decode())
        staging.make_folder(archives_dir)
        for index, name in enumerate(
            name
            for name in staging.names(parts_dir)
            if staging.size(f"{parts_dir}/{name}")
        ):
            staging.move(
                f"{parts_dir}/{name}", f"{archives_dir}/pages-{index:06}{SUFFIX}"
            )
        staging.move(archives_dir, folder)


def _record_to_row(record: Record, archive_path: str) -> tuple:
    fields = record.fields
    payload = None
    if fields.get("warc-type") == RESPONSE:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = record.block.partition(BLANK_LINE)[2] if is_http else record.block
    for field, content in (
        ("warc-block-digest", record.block),
        ("warc-payload-digest", payload),
    ):
        expected = fields.get(field, "")
        if (
            content is not None
            and re.fullmatch("sha1:[A-Z2-7]{32}", expected)
            and expected != labelled_digest(content)
        ):
            raise CorruptArchiveError(
                f"{archive_path} has a wrong {field} at byte {record.offset}"
            )
    type_and_ids = (
        fields.get(name) for name in ("warc-type", "warc-record-id", "warc-refers-to")
    )
    page_id = int(fields["page-id"]) if "page-id" in fields else None
    url_and_date = fields.get("warc-target-uri"), fields.get("warc-date")
    return (
        archive_path,
        record.offset,
        record.length,
        *type_and_ids,
        page_id,
        *url_and_date,
        payload,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from a folder's ``.warc.zst`` files; a corrupt file fails the job with its name and offset.

    The columns are ``archive``, the record's ``offset`` and ``length`` within it, ``record_type``,
    ``record_id``, ``refers_to`` (the id that a revisit references), ``page_id``, ``url``, ``captured`` and
    ``payload`` (responses only). A task holds one compressed file in memory at a time.
    """
    configure_corpus_session(spark)
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA)))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path, content in (
            file for batch in batches for file in zip(*batch.columns, strict=True)
        ):
            archive_path = path.as_py()
            for record in iter_records(memoryview(content.as_buffer()), archive_path):
                rows.append(_record_to_row(record, archive_path))
                if (size := size + len(record.block) + record.length) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    files = spark.read.load(folder, "binaryFile", pathGlobFilter=f"*{SUFFIX}").select(
        "path", "content"
    )
    return files.mapInArrow(parse, _RECORD_SCHEMA).withColumn(
        "captured", F.col("captured").try_cast("timestamp")
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Return the response and revisit records, filling each revisit's ``columns`` from the response it references.

    That response's page id is added as ``original_id``. Both it and ``columns`` are null if the response is
    missing. ``records`` is scanned three times, so it should be materialized first.
    """
    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    originals = responses.select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original_id"),
        *columns,
    )
    resolved = lookup_join(revisits.drop(*columns), originals.distinct(), "refers_to")
    return responses.unionByName(resolved, allowMissingColumns=True)
