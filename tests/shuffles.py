"""Helpers for capturing the DataFrames a job writes to Parquet and inspecting their shuffles."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def written_rows():
    """Yield a dict mapping each Parquet path written within the context to its DataFrame."""

    def capture_write(writer, path, *args, original=DataFrameWriter.parquet, **kwargs):
        dfs_by_path[path] = writer._df
        original(writer, path, *args, **kwargs)

    dfs_by_path = {}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_write)
        yield dfs_by_path


def find_shuffles(plan):
    """Return the text of each Exchange node in a formatted plan, including its columns and partitioning."""
    return [
        block for block in plan.split("\n\n") if re.match(r"\s*\(\d+\) Exchange", block)
    ]
