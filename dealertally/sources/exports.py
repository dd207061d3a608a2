"""Read the source tables using their declared schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealertally.sources.profile import (
    Period,
    SliceProfile,
    fingerprints,
    largest_transactions,
    profile_slices,
)
from dealertally.sources.schemas import (
    BUSINESS_NAMES,
    FACT_AMOUNTS,
    FEEDS,
    SCHEMAS,
    check_schema,
)

Loader = Callable[[str], DataFrame]

# By default, Spark skips files more than a week older than the latest file it has seen.
_UNLIMITED_FILE_AGE = f"{2**63 - 1}ms"


class Exports:
    """Storage-independent access to the commission system's tables.

    ``exports["credits"]`` renames the numbered columns to business names; ``raw`` keeps the source names.

    Args:
        load: Loads a table by name.
        load_undeclared: Loads a table with its stored schema, if ``load`` applies a declared one.
    """

    def __init__(self, load: Loader, load_undeclared: Loader | None = None):
        self._load = load
        self._load_undeclared = load_undeclared or load
        self._loaded: dict[str, DataFrame] = {}
        self._measured: dict[
            str, list[tuple[set[Period] | None, list[SliceProfile]]]
        ] = defaultdict(list)
        self._measuring: dict[str, Lock] = defaultdict(Lock)

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, source_format: str = "parquet"
    ) -> Exports:
        """Read tables stored as ``<folder>/<name>.<format>``, each a single file or a directory."""
        options = {
            "header": "true",
            "multiLine": "true",
            "escape": '"',
            "enforceSchema": "false",
        }
        options = options if source_format == "csv" else {}

        def read_table(name: str, schema: str | None = None) -> DataFrame:
            return spark.read.load(
                f"{folder}/{name}.{source_format}", source_format, schema, **options
            )

        has_embedded_schema = source_format not in ("csv", "json")
        return cls(
            lambda name: read_table(name, SCHEMAS.get(name)),
            read_table if has_embedded_schema else None,
        )

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> Exports:
        """Read tables named ``<database>.<name>``. Fact tables may be split by feed, e.g. ``credits_paym``."""

        def read_table(name: str) -> DataFrame:
            table = f"{database}.{name}"
            if name not in FACT_AMOUNTS or spark.catalog.tableExists(table):
                return spark.table(table)
            feed_dfs = [
                spark.table(f"{table}_{feed.lower()}").withColumn("feed", F.lit(feed))
                for feed in FEEDS
            ]
            return reduce(DataFrame.unionByName, feed_dfs)

        return cls(lambda name: _apply_schema(name, read_table(name)))

    def raw(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self._loaded[name] = self._load(name)
        return self._loaded[name]

    def checked(self, name: str) -> DataFrame:
        """Return the declared columns with their source names; raise ``SchemaMismatchError`` if validation fails."""
        return _apply_schema(name, self._load_undeclared(name))

    def __getitem__(self, name: str) -> DataFrame:
        return with_business_names(name, self.raw(name))

    def by_transaction(
        self, name: str, periods: Collection[Period] | None = None
    ) -> DataFrame:
        """Return credits or sales for the given periods, in the best available layout for a transaction key join."""
        return filter_periods(self[name], periods)

    def largest_transaction(
        self, name: str, periods: Collection[Period] | None = None
    ) -> int:
        """Return an upper bound on rows per transaction key. Requires a scan if the exports were not ingested."""
        return max(
            largest_transactions(filter_periods(self[name], periods)).values(),
            default=0,
        )

    def fingerprints(
        self, name: str, periods: Collection[Period] | None = None
    ) -> dict[Period, tuple[int, int]]:
        """Return the fingerprint of each requested period that has rows. Profiles are cached to avoid rescans."""
        with self._measuring[name]:
            for cached_periods, profiles in self._measured[name]:
                if cached_periods is None or (
                    periods is not None and cached_periods.issuperset(periods)
                ):
                    return fingerprints(
                        profile
                        for profile in profiles
                        if periods is None or profile.period in periods
                    )
            profiles = profile_slices(filter_periods(self.raw(name), periods))
            self._measured[name].append(
                (None if periods is None else set(periods), profiles)
            )
            return fingerprints(profiles)


def filter_periods(df: DataFrame, periods: Collection[Period] | None) -> DataFrame:
    """Filter to the given periods, which may include null. Return all rows if ``periods`` is ``None``."""
    if periods is None:
        return df
    in_periods = F.col("period").isin(
        [period for period in periods if period is not None]
    )
    return df.where(
        in_periods | F.col("period").isNull() if None in periods else in_periods
    )


def read_file_stream(
    spark: SparkSession, folder: str, schema: str, batch_bytes: int = 8 * 2**30
) -> DataFrame:
    """Stream the Parquet files that arrive under a folder, regardless of file age.

    Any backlog is processed in micro-batches of about ``batch_bytes``.
    """
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def _apply_schema(name: str, df: DataFrame) -> DataFrame:
    if name not in SCHEMAS:
        return df
    check_schema(name, df.schema)
    return df.to(StructType.fromDDL(SCHEMAS[name]))


def with_business_names(table: str, df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(BUSINESS_NAMES.get(table, {}))


def once_across_feeds(facts: DataFrame) -> DataFrame:
    """Drop ``feed`` and deduplicate, since some rows appear in both exports."""
    return facts.drop("feed").distinct()
