"""Tests for scanning compressed and line-wrapped payloads. All credentials and corrupt data are synthetic."""

import base64
import bz2
import gzip
import json
import lzma
import random
import tracemalloc
import zlib

import pytest
import zstandard

from dealertally.llm import secret_scan
from dealertally.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.rows import TextGenerator, documents

SECRET = b"password=made.up.value"
LONG_PAYLOAD = TextGenerator(3).text(3_000).encode() + b" " + SECRET


def embed_base64(data):
    return f"see {base64.b64encode(data).decode()} here"


def detected_secrets(text):
    return [(kind, encoding) for kind, _, _, encoding in find_secrets(text)]


@pytest.mark.parametrize("plain", [SECRET, LONG_PAYLOAD], ids=["short", "long"])
def test_detects_secret_at_end_of_zstd_stream(plain):
    assert ("assign", "base64/zstd") in detected_secrets(
        embed_base64(zstandard.compress(b"filler " * 50 + plain))
    )


@pytest.mark.parametrize(
    ("kind", "packer"),
    [
        ("gzip", lambda: zlib.compressobj(wbits=31)),
        ("zstd", lambda: zstandard.ZstdCompressor().compressobj()),
    ],
)
def test_detects_secrets_at_both_ends_of_200_mb_stream_with_bounded_memory(
    kind, packer
):
    compressor = packer()
    chunks = [SECRET, *[b"." * 2**20] * 200, b" AKIA" + b"MADEUP0123456789"]
    text = embed_base64(b"".join(map(compressor.compress, chunks)) + compressor.flush())
    tracemalloc.start()
    try:
        secrets = detected_secrets(text)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        secrets == [("assign", f"base64/{kind}"), ("access", f"base64/{kind}")]
        and peak_bytes < 60 * 2**20
    )


@pytest.fixture
def small_windows(monkeypatch):
    monkeypatch.setattr(secret_scan, "WINDOW_BYTES", 1024)
    monkeypatch.setattr(secret_scan, "OVERLAP_BYTES", 128)


@pytest.mark.parametrize("compress", [gzip.compress, bz2.compress, lzma.compress])
def test_detects_secret_across_window_boundary(small_windows, compress):
    for length in range(990, 1030):
        assert {
            kind
            for kind, _ in detected_secrets(
                embed_base64(compress(b" " * length + SECRET + b" " * 3_000))
            )
        } == {"assign"}


@pytest.mark.parametrize("wrap", [bytes, base64.encodebytes], ids=["bare", "base64"])
def test_scans_nested_stream_spanning_multiple_windows(small_windows, wrap):
    outer_payload = (
        b"log line\n" * 300 + wrap(gzip.compress(LONG_PAYLOAD)) + b" log line\n" * 300
    )
    assert {
        kind for kind, _ in detected_secrets(embed_base64(zlib.compress(outer_payload)))
    } == {"assign"}


def test_scans_short_zlib_stream_with_invalid_checksum():
    assert ("assign", "base64/zlib") in detected_secrets(
        embed_base64(zlib.compress(SECRET)[:-4] + b"\0" * 4)
    )


@pytest.mark.parametrize("plain", [SECRET, LONG_PAYLOAD], ids=["short", "long"])
@pytest.mark.parametrize(
    "kind, compress",
    [("gzip", gzip.compress), ("bzip2", bz2.compress), ("xz", lzma.compress)],
)
def test_detects_secret_in_stream_with_corrupt_trailer(kind, compress, plain):
    corrupted = compress(b"filler " * 50 + plain)[:-5] + b"\xff" * 5
    assert ("assign", f"base64/{kind}") in detected_secrets(embed_base64(corrupted))


def test_stream_span_excludes_trailing_bytes():
    stream = gzip.compress(LONG_PAYLOAD)
    [(_, start, end, _)] = find_secrets(embed_base64(stream + b"trailing bytes " * 200))
    assert (start, end) == (4, 4 + len(base64.b64encode(stream).rstrip(b"=")))


def test_decodes_line_wrapped_base64_in_json_string():
    wrapped = base64.encodebytes(b"." * 45 + SECRET).decode()
    text = json.dumps({"attachment": wrapped})
    [(kind, start, end, encoding)] = find_secrets(text)
    assert (kind, encoding) == ("assign", "unicode/base64")
    assert start < text.index("\\n") < end


def test_random_bytes_produce_no_false_positives():
    assert detected_secrets(embed_base64(random.Random(3).randbytes(300_000))) == []


def test_spark_tasks_decompress_zstd(spark):
    docs = documents(
        spark, [(1, embed_base64(zstandard.compress(LONG_PAYLOAD)).replace("=", ""))]
    )
    assert redact_secrets(scan_secrets(docs)).first().text == "see [SECRET] here"
