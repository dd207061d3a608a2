"""Corrupted and empty variants of the source tables. The corruption is synthetic and for testing only."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from dealertally.sources.schemas import SCHEMAS, VERSIONED_DIMENSIONS

# Columns that the source system always populates, or that identify a version.
_PROTECTED_COLUMNS = {
    "feed",
    "id",
    "payeeseq",
    "periodseq",
    "classifierseq",
    "categoryclassifiersseq",
    "createdate",
    "removedate",
    "effectivestartdate",
    "effectiveenddate",
    "source_file",
    "landed_ts",
    "run_id",
    "calendar_date",
}


def _corrupt_value(value, arrow_type, column_values, rng):
    candidates = [None, rng.choice(column_values), rng.choice(column_values)]
    if value is not None and pa.types.is_string(arrow_type):
        candidates += [value.lower(), f" {value} ", "", f'{value}~\\"é,\r\n']
    if value is not None and pa.types.is_decimal(arrow_type):
        candidates += [
            -value,
            Decimal(0),
            Decimal("0.005"),
            Decimal("-0.0049"),
            Decimal(-1),
        ]
    if value is not None and pa.types.is_date(arrow_type):
        candidates += [value.replace(day=1), value.replace(day=1) - timedelta(days=1)]
    return rng.choice(candidates)


def _corrupt_rows(name, table, share, rng):
    protected_columns = _PROTECTED_COLUMNS | (
        {"order_id"} if name == "sales_activity" else set()
    )
    columns = {
        column: table[column].to_pylist()
        for column in table.column_names
        if column not in protected_columns
    }

    def corrupt_field(row, column):
        row[column] = _corrupt_value(
            row[column], table.schema.field(column).type, columns[column], rng
        )

    rows = table.to_pylist()
    for row in rows:
        for column in columns:
            if rng.random() < share:
                corrupt_field(row, column)
    for original in rng.sample(
        rows, 0 if name == "approval_emails" else len(rows) // 10
    ):
        rows.append(dict(original))
        if name not in VERSIONED_DIMENSIONS and rng.random() < 0.5:
            corrupt_field(rows[-1], rng.choice(list(columns)))
    rng.shuffle(rows)
    if name not in VERSIONED_DIMENSIONS:
        return rows

    # The source system never exports two different rows for one version.
    version_key = (VERSIONED_DIMENSIONS[name][0], "effectivestartdate", "removedate")
    rows_by_version = {}
    return [
        rows_by_version.setdefault(tuple(map(row.get, version_key)), row)
        for row in rows
    ]


def write_damaged(source, target, seed=0, share=0.03):
    """Corrupt a fraction (``share``) of the values, then duplicate 10% of the rows and corrupt about half of those."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        corrupted_table = pa.Table.from_pylist(
            _corrupt_rows(name, table, share, rng), table.schema
        )
        pq.write_table(corrupted_table, target / f"{name}.parquet")
    return target


def write_empty(source, target):
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
    return target


def variant_folder(variant, data_dir, tmp_path_factory):
    writers = {"damaged": write_damaged, "empty": write_empty}
    if variant in writers:
        return writers[variant](data_dir / "sf0.001", tmp_path_factory.mktemp(variant))
    return data_dir / variant


def start_selected_jobs(request, spark, jobs, folder):
    """Run the jobs for the module's selected tests in a thread pool, and yield the folder and their futures."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and hasattr(item, "callspec")
        and item.callspec.params.get(request.fixturename) == request.param
    ]

    def run_job(name):
        result_df = jobs[name](spark, str(folder))
        return result_df, result_df.toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield folder, {
            name: pool.submit(run_job, name) for name in dict.fromkeys(job_names)
        }
        pool.shutdown(cancel_futures=True)
