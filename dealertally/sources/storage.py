"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, suppress
from functools import cache, partial, reduce
from typing import Any, NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

from dealertally.session import run_concurrently
from dealertally.sources.mounted import list_files

# Excludes hidden files and markers such as ``_SUCCESS``.
_VISIBLE_FILES_GLOB = "[!_.]*"

# Object stores limit the number of parts per upload, and every part except the last must be at least 5 MiB.
MAX_UPLOAD_PARTS = 10_000
UPLOAD_PART_BYTES = 64 * 2**20


@cache
def _get_jvm_member(jvm: Any, name: str, package: str) -> Any:
    """Resolve a JVM class or static method. Cached because each lookup takes several JVM calls."""
    return reduce(getattr, f"{package}.{name}".split("."), jvm)


class ListedFile(NamedTuple):
    name: str
    modified_millis: int
    size: int


class ByteRange(NamedTuple):
    path: str
    start: int
    size: int


def plan_upload_parts(file_sizes: Mapping[str, int]) -> list[list[ByteRange]]:
    """Split the files, in order, into byte ranges grouped into equal-sized parts. The last part may be smaller."""
    part_bytes = max(
        UPLOAD_PART_BYTES, -(-sum(file_sizes.values()) // MAX_UPLOAD_PARTS)
    )
    parts, remaining = [[]], part_bytes
    for path, size in file_sizes.items():
        offset = 0
        while offset < size:
            if not remaining:
                parts.append([])
                remaining = part_bytes
            parts[-1].append(
                byte_range := ByteRange(path, offset, min(remaining, size - offset))
            )
            offset = offset + byte_range.size
            remaining = remaining - byte_range.size
    return parts


class Storage:
    """Wrapper for the Hadoop file system at ``location``. Only small metadata files are read into Python."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = self._hadoop("fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _hadoop(self, name: str) -> Any:
        return _get_jvm_member(self._spark._jvm, name, "org.apache.hadoop")

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so every reader resolves it the same way."""
        return self._files.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a URI with special characters escaped."""
        return self._files.makeQualified(self._path(path)).toUri().toString()

    def mounted(self, path: str) -> str | None:
        """Return the local file system path, or None if the path is accessible only through Hadoop."""
        uri = self._files.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List entry names, excluding hidden files such as ``_SUCCESS``. A missing directory is treated as empty."""
        if not self.exists(directory):
            return []
        statuses = self._files.listStatus(
            self._path(directory), self._hadoop("fs.GlobFilter")(_VISIBLE_FILES_GLOB)
        )
        return sorted(self._names_of(statuses, "getPath"))

    def names_in(
        self, directories: Collection[str], pattern: str = _VISIBLE_FILES_GLOB
    ) -> dict[str, list[str]]:
        """List entries matching ``pattern`` per directory. The directories must exist and have distinct base names."""
        names_by_dir = {directory.rpartition("/")[2]: [] for directory in directories}
        if names_by_dir:
            separator = uuid.uuid4().hex
            splitter = _get_jvm_member(
                self._spark._jvm, "Pattern.compile", "java.util.regex"
            )(separator)
            paths = self._hadoop("util.StringUtils.stringToPath")(
                splitter.split(separator.join(directories))
            )
            statuses = self._files.listStatus(
                paths, self._hadoop("fs.GlobFilter")(pattern)
            )
            parents = self._names_of(statuses, "getPath", "getParent")
            names = self._names_of(statuses, "getPath")
            for parent, name in sorted(zip(parents, names, strict=True)):
                names_by_dir[parent].append(name)
        return dict(zip(directories, names_by_dir.values(), strict=True))

    def _names_of(self, statuses: Any, *getters: str) -> list[str]:
        """Chain ``getters`` on each status and return the resulting path names, avoiding a JVM call per status."""
        commons = partial(
            _get_jvm_member, self._spark._jvm, package="org.apache.commons.collections4"
        )
        *path_getters, name_getter = map(
            commons("TransformerUtils.invokerTransformer"), (*getters, "getName")
        )
        status_iterator = commons("IteratorUtils.arrayIterator")(statuses)
        paths = reduce(
            commons("IteratorUtils.transformedIterator"), path_getters, status_iterator
        )
        return [
            name
            for name in commons("IteratorUtils.toString")(
                paths, name_getter, "/", "", ""
            ).split("/")
            if name
        ]

    def files(self, directory: str) -> Iterator[ListedFile]:
        """Yield all files in a directory, including hidden ones, using paginated listing where supported."""
        if local_path := self.mounted(directory):
            yield from map(ListedFile._make, list_files(local_path))
            return
        statuses = (
            self._files.listStatusIterator(self._path(directory))
            if self.exists(directory)
            else None
        )
        while statuses is not None and statuses.hasNext():
            if (status := statuses.next()).isFile():
                yield ListedFile(
                    status.getPath().getName(),
                    status.getModificationTime(),
                    status.getLen(),
                )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move ``source`` with a single rename. An existing target is never overwritten."""
        # Hadoop cannot build the checksum path for a local file whose name contains a colon.
        skip_checksum = (
            ":" in source.rpartition("/")[2] and self._files.getScheme() == "file"
        )
        fs = self._files.getRawFileSystem() if skip_checksum else self._files
        if self.exists(target) or not fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def claim(self, temp_dir: str, target: str) -> bool:
        """Commit a fully written directory as ``target``. Return False if another writer committed first."""
        if self.exists(target):
            return False
        # If the target is created concurrently, Hadoop moves the directory inside it. This name hides it from readers.
        name = f"_claim-{uuid.uuid4().hex}"
        hidden_path = f"{temp_dir.rpartition('/')[0]}/{name}"
        self.move(temp_dir, hidden_path)
        moved = self._files.rename(self._path(hidden_path), self._path(target))
        if moved and self.exists(f"{target}/{name}"):
            self.move(f"{target}/{name}", temp_dir)
            return False
        if not moved and not self.exists(target):
            raise OSError(f"cannot move {temp_dir} to {target}")
        return moved

    def write_note(self, path: str, metadata: Any) -> None:
        """Write a small JSON metadata file."""
        with closing(self._files.create(self._path(path))) as output:
            output.write(json.dumps(metadata).encode())

    def read_note(self, path: str) -> Any:
        with closing(self._files.open(self._path(path))) as stream:
            return json.loads(self._hadoop("io.IOUtils.readFullyToByteArray")(stream))

    def concatenate(
        self, header: bytes, part_files: Sequence[str], target: str
    ) -> None:
        """Atomically create ``target`` by concatenating ``header`` and ``part_files``.

        The part files must share one scratch directory and may be deleted in the process. Uses a metadata-only
        concat on HDFS, a multipart upload on object stores, and a streaming copy elsewhere.
        """
        scratch_dir = part_files[0].rpartition("/")[0]
        if header:
            with closing(
                self._files.create(self._path(f"{scratch_dir}/head"))
            ) as output:
                output.write(header)
            part_files = [f"{scratch_dir}/head", *part_files]
        self._files.mkdirs(self._path(target).getParent())
        has_capability = partial(self._files.hasPathCapability, self._path(target))
        supports_concat = has_capability("fs.capability.paths.concat")
        if not supports_concat and has_capability("fs.capability.multipart.uploader"):
            self._upload(part_files, target)
        else:
            (self._relink if supports_concat else self.copy)(
                part_files, f"{scratch_dir}/whole"
            )
            self.move(f"{scratch_dir}/whole", target)

    def _relink(self, part_files: Sequence[str], target: str) -> None:
        sources = self._spark.sparkContext._gateway.new_array(
            self._path, len(part_files)
        )
        sources[:] = [self._path(file) for file in part_files]
        self.copy([], target)
        # HDFS rejects concat inside an encryption zone, so fall back to copying.
        with suppress(IllegalArgumentException):
            self._files.concat(self._path(target), sources)
            return
        self.copy(part_files, target)

    def _upload(self, part_files: Sequence[str], target: str) -> None:
        """Upload parts concurrently and commit directly to ``target``, since a rename would copy the data again."""
        path = self._files.makeQualified(self._path(target))
        get_java_class = partial(_get_jvm_member, self._spark._jvm)
        parts = plan_upload_parts(
            {
                file: self._files.getFileStatus(self._path(file)).getLen()
                for file in part_files
            }
        )

        def upload_part(
            part_number: int, ranges: Sequence[ByteRange]
        ) -> tuple[int, Any]:
            with ExitStack() as stack:
                streams = get_java_class("Vector", "java.util")()
                for byte_range in ranges:
                    stream = stack.enter_context(
                        closing(self._files.open(self._path(byte_range.path)))
                    )
                    stream.seek(byte_range.start)
                    streams.add(
                        get_java_class(
                            "BoundedInputStream", "org.apache.commons.io.input"
                        )(stream, byte_range.size)
                    )
                body = get_java_class("SequenceInputStream", "java.io")(
                    streams.elements()
                )
                size = sum(r.size for r in ranges)
                return (
                    part_number,
                    uploader.putPart(
                        upload, part_number, part_number == len(parts), path, body, size
                    ).get(),
                )

        with closing(
            self._files.createMultipartUploader(path.getParent()).build()
        ) as uploader:
            upload = uploader.startUpload(path).get()
            try:
                tasks = [
                    partial(upload_part, part_number, ranges)
                    for part_number, ranges in enumerate(parts, start=1)
                ]
                handles = dict(run_concurrently(self._spark, tasks, with_jobs=False))
                if self.exists(target):
                    raise OSError(f"{target} exists already")
                uploader.complete(upload, path, handles).get()
            except Exception:
                uploader.abort(upload, path).get()
                raise

    def copy(self, sources: Sequence[str], target: str) -> None:
        """Stream the source files, in order, into a single target file."""
        with closing(self._files.create(self._path(target))) as output:
            for source in sources:
                with closing(self._files.open(self._path(source))) as stream:
                    self._hadoop("io.IOUtils.copyBytes")(stream, output, 2**20)
