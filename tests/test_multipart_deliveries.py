from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dealertally.sources import storage
from dealertally.sources.outbox import Outbox


class Uploader:
    """Hadoop multipart uploader wrapper that calls ``before_part(part_number, is_last, size)`` for each part."""

    def __init__(self, uploader, before_part):
        self._uploader = uploader
        self._before_part = before_part

    def __getattr__(self, name):
        return getattr(self._uploader, name)

    def build(self):
        return self

    def putPart(self, upload, part_number, is_last, path, content, size):
        self._before_part(part_number, is_last, size)
        return self._uploader.putPart(upload, part_number, is_last, path, content, size)


class ObjectStore:
    """Fake object store backed by local disk that supports multipart uploads but not concat or rename."""

    def __init__(self, spark, filesystem):
        self._files = filesystem.getRawFileSystem()
        self._hadoop = spark._jvm.org.apache.hadoop
        self.parts = []

    def __getattr__(self, name):
        assert name not in ("concat", "rename")
        return getattr(self._files, name)

    def before_part(self, *part):
        self.parts.append(part)

    def hasPathCapability(self, path, capability):
        return (
            capability == self._hadoop.fs.CommonPathCapabilities.FS_MULTIPART_UPLOADER
        )

    def createMultipartUploader(self, folder):
        builder = self._hadoop.fs.impl.FileSystemMultipartUploaderBuilder(
            self._files, folder
        )
        return Uploader(builder.build(), self.before_part)


@pytest.fixture
def store(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "UPLOAD_PART_BYTES", 1_000)
    monkeypatch.setattr(
        warehouse.storage, "_files", ObjectStore(spark, warehouse.storage._files)
    )
    return warehouse.storage._files


@pytest.fixture
def drafts(tmp_path):
    paths = [tmp_path / f"draft{i}" for i in range(4)]
    for path, num_lines in zip(paths, (700, 0, 3, 300), strict=True):
        path.write_text("".join(f"{path.name}:{line}\n" for line in range(num_lines)))
    return paths


@given(st.lists(st.binary(max_size=40), max_size=6))
def test_planned_parts_are_equal_sized_within_count_limit_and_preserve_content(
    contents,
):
    files = {f"file{i}": content for i, content in enumerate(contents)}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "UPLOAD_PART_BYTES", 8)
        patch.setattr(storage, "MAX_UPLOAD_PARTS", 5)
        plan = storage.plan_upload_parts(
            {name: len(content) for name, content in files.items()}
        )
    *full_parts, last_part = [
        b"".join(files[path][start : start + size] for path, start, size in part)
        for part in plan
    ]
    assert b"".join([*full_parts, last_part]) == b"".join(contents) and len(plan) <= 5
    assert all(
        len(part) == len(full_parts[0]) >= max(8, len(last_part)) and last_part
        for part in full_parts
    )


def test_parts_span_staged_file_boundaries(warehouse, store, drafts, tmp_path):
    warehouse.storage.concatenate(
        b"head\n", list(map(str, drafts)), f"{tmp_path}/out/file.csv"
    )
    content = b"head\n" + b"".join(path.read_bytes() for path in drafts)
    assert {file.name: file.read_bytes() for file in (tmp_path / "out").iterdir()} == {
        "file.csv": content
    }
    num_full, remainder = divmod(len(content), 1_000)
    assert sorted(store.parts) == [
        *((i + 1, False, 1_000) for i in range(num_full)),
        (num_full + 1, True, remainder),
    ]


def test_target_created_during_upload_is_not_overwritten(
    warehouse, store, drafts, tmp_path
):
    target = tmp_path / "out" / "file.csv"
    store.before_part = lambda *part: target.write_text("theirs")
    with pytest.raises(OSError, match="exists already"):
        warehouse.storage.concatenate(b"", list(map(str, drafts)), str(target))
    assert [file.read_text() for file in target.parent.iterdir()] == ["theirs"]


def test_failed_part_leaves_no_partial_output_and_retry_succeeds(
    spark, warehouse, store
):
    def fail_second_part(part_number, is_last, size):
        if part_number == 2:
            raise ConnectionError

    df = spark.range(1_000).selectExpr(
        "'April 2026.csv' AS file_name", "string(id) AS record"
    )
    outbox, store.before_part = Outbox(warehouse, "tables"), fail_second_part
    with pytest.raises(ConnectionError):
        outbox.write_csv(df, {"record": "The Record"})
    assert list(Path(outbox.folder).iterdir()) == []

    del store.before_part
    outbox.write_csv(df, {"record": "The Record"})
    lines = Path(outbox.folder, "April 2026.csv").read_text().splitlines()
    assert (
        lines == ["The Record", *sorted(map(str, range(1_000)))]
        and len(store.parts) == 4
    )
