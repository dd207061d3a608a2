"""Parsing of JSON email files and extraction of message text from their HTML bodies."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealertally.functions.html import text_lines
from dealertally.functions.text import null_to_empty
from dealertally.run import Run
from dealertally.settings import DEFAULTS, Settings
from dealertally.sources.inbox import FILE_KEY, read_approval_emails
from dealertally.sources.ledger import Journal
from dealertally.sources.schemas import SCHEMAS
from dealertally.sources.warehouse import Table

CORRUPT_FILES = Table(
    "quarantine/approval_files",
    f"{SCHEMAS['approval_emails']}, intake bigint",
    "intake",
)

_JSON_FIELDS = "mail_from string, mail_subject string, mail_body string, mail_received string, _end string"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit UTC offset; return null for anything else."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )


def parse_emails(files: DataFrame) -> DataFrame:
    """Add the email fields and ``status``, which is ``corrupt`` unless the file is exactly one JSON object."""
    # from_json stops after the first value it finds. To detect trailing content, parse the file as the
    # first element of an array that must end in a sentinel. The sentinel is the file's own hash, so it
    # cannot appear in the content.
    sentinel = F.sha2("content", 256)
    wrapped_json = F.concat(
        F.lit("["), "content", F.lit(',{"_end":"'), sentinel, F.lit('"}]')
    )
    values = F.from_json(
        wrapped_json, f"array<struct<{_JSON_FIELDS}>>", _STRICT_JSON_OPTIONS
    )
    is_single_object = (F.size("_values") == 2) & (
        F.get("_values", 1)["_end"] == sentinel
    )
    return (
        # Wrap in a generator (explode) so the JSON is parsed once, not again for each pushed-down filter.
        files.withColumn(
            "_values",
            F.explode(F.array(F.when(F.col("content").rlike(r"^\s*\{"), values))),
        )
        .withColumn("_mail", F.when(is_single_object, F.get("_values", 0)))
        .select(
            *files.columns,
            F.when(F.col("_mail").isNull(), "corrupt").otherwise("ok").alias("status"),
            "_mail.mail_from",
            "_mail.mail_subject",
            "_mail.mail_body",
            _parse_iso_timestamp(F.col("_mail.mail_received")).alias(
                "mail_received_time"
            ),
        )
    )


def repartition_and_parse(files: DataFrame) -> DataFrame:
    """Rebalance, then apply ``parse_emails``. Emails compress so well that a scan yields too few partitions."""
    return parse_emails(files.hint("rebalance", *FILE_KEY))


def read_emails(run: Run) -> DataFrame:
    """Read and parse all emails for the run."""
    return repartition_and_parse(read_approval_emails(run))


def _build_alternation_pattern(phrases: Sequence[str]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"


def extract_message_text(body: Column | str, settings: Settings) -> Column:
    """Extract an HTML body's text up to the sign-off. Banners are removed first, so they never match as one."""
    banner_pattern = f"(?iU){_build_alternation_pattern(settings.banners)}"
    sign_off_pattern = (
        rf"(?isU)(?:^|\n)(?:{_build_alternation_pattern(settings.sign_offs)})\b.*"
    )
    lines = F.filter(
        text_lines(null_to_empty(body)), lambda line: ~line.rlike(banner_pattern)
    )
    return F.regexp_replace(F.array_join(lines, "\n"), sign_off_pattern, "")


def quarantine_corrupt(run: Run, emails: DataFrame) -> None:
    """Quarantine corrupt files with their raw content for manual review, skipping those already recorded."""
    Journal(run.warehouse, CORRUPT_FILES, FILE_KEY).add_unknown(
        emails.where(F.col("status") == "corrupt")
    )


def approval_inbox_read(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read every email file in the inbox and quarantine the corrupt ones."""
    run = Run.open(spark, source_dir, settings)
    emails = read_emails(run)
    quarantine_corrupt(run, emails)
    return emails.drop("content")


def clean_email_bodies(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the body of each valid email with markup, banners, signature and footer removed."""
    emails = read_emails(Run.open(spark, source_dir, settings))
    return (
        emails.where(F.col("status") == "ok")
        .select(
            "source_file",
            "landed_ts",
            extract_message_text("mail_body", settings).alias("clean_body"),
        )
        .withColumn("line_count", F.regexp_count("clean_body", F.lit(r"[^\n]+")))
    )
