"""Sequence numbers for files and documents, with one counter per extract name and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealertally.functions.money import or_zero
from dealertally.functions.text import zero_pad
from dealertally.operators.merge import upsert
from dealertally.sources.ledger import Ledger
from dealertally.sources.warehouse import Table, Warehouse

COUNTER_KEY = ["extract_name", "extract_month"]
REQUEST_KEY = ["request_id", *COUNTER_KEY]

COUNTERS = Table(
    "control/counters", "extract_name string, extract_month string, seq_num int"
)
ISSUED_NUMBERS = Table("control/issued_numbers", f"request_id string, {COUNTERS.ddl}")
LATEST_SEQUENCES = Table(
    "control/latest_sequences", f"{COUNTERS.ddl}, source_file string"
)


def file_sequence() -> Column:
    """Zero-pad ``seq_num`` for use in file names."""
    return zero_pad(F.col("seq_num"), 4)


def numbered_file_name() -> Column:
    """Return ``extract_name`` with the ``MMYYYY`` and ``<SEQ>`` placeholders filled in."""
    dated_name = F.replace("extract_name", F.lit("MMYYYY"), "extract_month")
    return F.replace(dated_name, F.lit("<SEQ>"), file_sequence())


class SequenceAllocator:
    """Allocates gapless sequence numbers and records them per request so that retries are idempotent."""

    def __init__(self, warehouse: Warehouse):
        self._counters = Ledger(warehouse, COUNTERS)
        self._issued = Ledger(warehouse, ISSUED_NUMBERS)

    def draw(self, requests: DataFrame, order_by: Sequence[Column]) -> DataFrame:
        """Add ``seq_num``, numbering new requests by ``order_by``. Requests must be unique on ``REQUEST_KEY``."""
        offset = F.row_number().over(
            Window.partitionBy(*COUNTER_KEY).orderBy(*order_by)
        )

        def append_allocations(issued: DataFrame) -> DataFrame:
            return issued.unionByName(
                requests.join(issued, REQUEST_KEY, "left_anti")
                .join(
                    _reconcile_counters(self._counters.read(), issued),
                    COUNTER_KEY,
                    "left",
                )
                .select(*REQUEST_KEY, (or_zero("seq_num") + offset).alias("seq_num"))
            )

        issued = self._issued.update(append_allocations)
        self._counters.update(lambda counters: _reconcile_counters(counters, issued))
        return requests.join(issued, REQUEST_KEY)


def _reconcile_counters(counters: DataFrame, issued: DataFrame) -> DataFrame:
    """Advance counters to the highest issued number; they lag if a run stopped between the two writes."""
    numbers = counters.unionByName(issued.drop("request_id"))
    return numbers.groupBy(*COUNTER_KEY).agg(F.max("seq_num").alias("seq_num"))


def record_latest_sequences(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert the current sequence number per invoice type and month, even if it is lower than the stored one."""
    ledger = Ledger(warehouse, LATEST_SEQUENCES)
    return ledger.update(
        lambda existing: upsert(
            existing, LATEST_SEQUENCES.conform(updates), COUNTER_KEY
        )
    )
