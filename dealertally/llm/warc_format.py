"""The ``.warc.zst`` file format: WARC 1.1 records following the IIPC's Zstandard Compression for WARC Files.

A file starts with a skippable frame that holds its dictionary. Each record is then a separate Zstandard frame,
so it can be read given only its offset and the dictionary, while content shared across records still compresses well.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

# Magic numbers for the first of the sixteen skippable frame types, and for the dictionary frame.
_SKIPPABLE, _DICTIONARY = 0x184D2A50, 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
EMPTY_FRAME = struct.pack(_FRAME_HEADER_FORMAT, _SKIPPABLE, 0)

BLANK_LINE = b"\r\n\r\n"
# The trainer rejects fewer samples, and a smaller dictionary has no room for content after its entropy tables.
_FEWEST_SAMPLES, _SMALLEST_DICTIONARY = 8, 1024
_CHUNK_BYTES = 2**13


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, or a record does not match its declared length or digest."""


class Record(NamedTuple):
    """A WARC record: header ``fields`` keyed by lower-case name, content ``block``, and byte range in the file."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int


def labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``fields`` that are ``None`` and adding the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join((b"WARC/1.1", header.encode(), BLANK_LINE, block, BLANK_LINE))


def init_archive(
    samples: Sequence[bytes], max_bytes: int, level: int
) -> tuple[bytearray, zstandard.ZstdCompressor]:
    """Train a dictionary on sample records; return the dictionary frame and a compressor that uses it."""
    dict_size = max(min(max_bytes, sum(map(len, samples)) // 16), _SMALLEST_DICTIONARY)
    padded_samples = list(samples) * -(-_FEWEST_SAMPLES // len(samples))
    dictionary = zstandard.train_dictionary(
        dict_size, padded_samples, k=512, d=8, split_point=1.0, level=level
    )
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    return (
        bytearray(
            struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY, len(compressed_dict))
            + compressed_dict
        ),
        compressor,
    )


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the start offset, end offset and decompressed content of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    end = 0
    while (start := end) < len(archive):
        magic, size = struct.unpack_from(_FRAME_HEADER_FORMAT, archive, start)
        if magic & ~0xF == _SKIPPABLE:
            end += struct.calcsize(_FRAME_HEADER_FORMAT) + size
            if magic == _DICTIONARY:
                content = bytes(archive[end - size : end])
                if content.startswith(zstandard.FRAME_HEADER):
                    content = (
                        zstandard.ZstdDecompressor().decompressobj().decompress(content)
                    )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
            continue
        stream, chunks = decompressor.decompressobj(), []
        while not stream.eof and (chunk := archive[end : end + _CHUNK_BYTES]):
            chunks.append(stream.decompress(chunk))
            end += len(chunk)
        if not stream.eof:
            raise ValueError("the last frame is cut off")
        end -= len(stream.unused_data)
        yield start, end, b"".join(chunks)
    if end > len(archive):
        raise ValueError("the last frame is cut off")


def iter_records(archive: memoryview, archive_name: str) -> Iterator[Record]:
    """Yield each record of an archive, with or without a dictionary. A record may span multiple frames."""
    frames = _iter_frames(archive)
    last_valid_offset = 0
    try:
        for start, end, content in frames:
            content = bytearray(content)
            while (header_end := content.find(BLANK_LINE)) < 0:
                _, end, next_content = next(frames)
                content += next_content
            version, *lines = content[:header_end].decode().split("\r\n")
            fields = {
                key.lower(): value.strip(" \t")
                for key, _, value in (line.partition(":") for line in lines)
            }
            block_start = header_end + len(BLANK_LINE)
            block_end = block_start + int(fields["content-length"])
            while len(content) < block_end + len(BLANK_LINE):
                _, end, next_content = next(frames)
                content += next_content
            if not version.startswith("WARC/") or content[block_end:] != BLANK_LINE:
                raise ValueError("a record does not end where its length says")
            yield Record(
                fields, bytes(content[block_start:block_end]), start, end - start
            )
            last_valid_offset = end
    except (
        ValueError,
        KeyError,
        StopIteration,
        struct.error,
        zstandard.ZstdError,
    ) as error:
        raise CorruptArchiveError(
            f"{archive_name} is damaged after byte {last_valid_offset}: {error!r}"
        ) from error
