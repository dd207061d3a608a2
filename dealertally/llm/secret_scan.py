"""Detect credentials in text, including under arbitrarily nested URL, Unicode, base64 and compression encodings.

A worklist is seeded with the original text. Each layer is scanned and passed to every decoder, and the
decoded layers are added to the worklist until no new ones appear. Each layer tracks its source offsets,
so a finding at any depth is reported as a span of the original text. Texts are scanned independently,
so no shuffle is needed.

Traversal is depth-first and compressed data is read through a sliding window, so memory usage does not
grow with the decompressed size. Escape sequences are decoded only within a span of the surrounding words.
"""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealertally.llm.corpus import (
    configure_corpus_session,
    text_or_empty,
    with_struct_fields,
)

# Maps each secret kind to a regex that captures the secret and the minimum secret length.
RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = tuple(RULES)

# Sliding window size for scanning decompressed data, and the overlap between consecutive windows.
WINDOW_BYTES, OVERLAP_BYTES = 2**22, 2**16

_SCANNERS = [
    (kind, re.compile(pattern), min_length)
    for kind, (pattern, min_length) in RULES.items()
]
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "encoding": pa.string(),
    }
)

# Layers store decoded bytes as Latin-1 characters, so each code point equals its byte value.
_URL_ESCAPE_PATTERN = re.compile(r"%[0-9A-Fa-f]{2}|\+(?:(?=%3[ADad])|(?<=%3[ADad]\+))")
_UNICODE_FORM_PATTERN = re.compile(
    r"(?=[\\&%]|[^\x01-\x7f])(?:"
    r"(?P<escape>\\x[0-9A-Fa-f]{2}|[\\%]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\u\{[0-9A-Fa-f]{1,5}\})"
    r"|(?P<quoted>\\[\\\"'/])"
    r"|(?P<spacing>\\[nrt])"
    r"|(?P<entity>&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[a-z]{2,8});)"
    r"|(?P<utf8>[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3})"
    r"|(?P<invisible>[\x00\xad\u200b-\u200f\u2060\ufeff]+)"
    r"|(?P<variant>[\xa0\u3000\uff01-\uff5e\U0001d400-\U0001d7ff]))"
)
# Matches the rest of a word plus two more. A secret spans at most three: a key, a separator and a value.
_CONTEXT_PATTERN = re.compile(r"([^ ]*)(?: +[^ ]+){0,2}")
_BASE64_RUN_PATTERN = re.compile(
    r"[A-Za-z0-9+/_-]{16,}(?:(?<=[A-Za-z0-9+/_-]{60})\r?\n[A-Za-z0-9+/_-]+)*"
)
_PLAIN_WORD_PATTERN = re.compile(r"[A-Z]?[a-z_/-]+")
_LINE_BREAK_PATTERN = re.compile(r"\r?\n")
_COMPRESSION_HEADER_PATTERN = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>x[\x01\x5e\x9c\xda])|(?P<bzip2>BZh\d1AY)|(?P<xz>\xfd7zXZ)|(?P<zstd>\(\xb5/\xfd)"
)
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
# Input bytes per decompressor call. zstd accepts no output limit, but a chunk this size expands to at most 8 MB.
_INPUT_CHUNK_BYTES = 256

# Maps the index of a decoded character to its source span.
OffsetMapper = Callable[[int], tuple[int, int]]


@dataclass
class _WindowOffsetMapper:
    """Map a window of decompressed data to its stream's span. The next window starts at ``keep_from``."""

    span: tuple[int, int]
    size: int
    keep_from: int

    def __call__(self, index: int) -> tuple[int, int]:
        return self.span


class DecodedLayer(NamedTuple):
    """Decoded text with the encodings and offset mappers of its decoding steps, outermost first."""

    text: str
    encodings: tuple[str, ...] = ()
    origins: tuple[OffsetMapper, ...] = ()

    def decoded(self, encoding: str, text: str, *mappers: OffsetMapper) -> DecodedLayer:
        return DecodedLayer(text, (*self.encodings, encoding), self.origins + mappers)

    def original_span(self, start: int, end: int) -> tuple[int, int]:
        for mapper in reversed(self.origins):
            start, end = mapper(start)[0], mapper(end - 1)[1]
        return start, end

    def ask_for_more(self, start: int, end: int) -> None:
        """Carry a span over to the next window if the current window boundary truncates it."""
        for mapper in reversed(self.origins):
            if isinstance(mapper, _WindowOffsetMapper):
                if end > mapper.size - OVERLAP_BYTES:
                    mapper.keep_from = min(
                        mapper.keep_from, max(start - OVERLAP_BYTES, 0)
                    )
                return
            start, end = mapper(start)[0], mapper(end - 1)[1]


def _substitute(
    text: str, pattern: re.Pattern, decode: Callable[[re.Match], str]
) -> tuple[str, OffsetMapper]:
    """Decode matches in place to recover partially encoded secrets. Return the text and its offset mapper."""
    starts, edits = [0], [(0, 0, 0)]

    def replace(match: re.Match) -> str:
        decoded = decode(match)
        end, _, source_end = edits[-1]
        starts.append(end + match.start() - source_end)
        edits.append((starts[-1] + len(decoded), *match.span()))
        return decoded

    def map_offset(index: int) -> tuple[int, int]:
        end, source_start, source_end = edits[bisect_right(starts, index) - 1]
        return (
            (source_start, source_end)
            if index < end
            else (source_end + index - end, source_end + index - end + 1)
        )

    return pattern.sub(replace, text), map_offset


def _decode_url_escape(match: re.Match) -> str:
    return " " if match[0] == "+" else chr(int(match[0][1:], 16))


def _decode_unicode_form(match: re.Match) -> str:
    match match.lastgroup:
        case "escape":
            return chr(int(match[0][2:].strip("{}"), 16))
        case "quoted":
            return match[0][1]
        case "spacing":
            return match[0].encode().decode("unicode_escape")
        case "entity":
            return html.unescape(match[0])
        case "utf8":
            return match[0].encode("latin-1").decode(errors="replace")
        case "variant":
            return unicodedata.normalize("NFKC", match[0])
    return ""


def _find_escaped_spans(text: str) -> list[list[int]]:
    """Return merged ``[start, end]`` spans covering each escape sequence and its surrounding words."""
    spans = []
    for pattern in (
        (_UNICODE_FORM_PATTERN, _URL_ESCAPE_PATTERN)
        if "%" in text
        else (_UNICODE_FORM_PATTERN,)
    ):
        cursor = 0
        while escape := pattern.search(text, cursor):
            before = _CONTEXT_PATTERN.match(text[cursor : escape.start()][::-1])
            after = _CONTEXT_PATTERN.match(text, escape.start())
            spans.append([escape.start() - before.end(), after.end()])
            cursor = after.end(1)
    merged_spans = []
    for start, end in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end])
    return merged_spans


def _make_offset_mapper(offset: int) -> OffsetMapper:
    return lambda index: (offset + index, offset + index + 1)


def _iter_unescaped_layers(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    decoders = ("url", _URL_ESCAPE_PATTERN, _decode_url_escape), (
        "unicode",
        _UNICODE_FORM_PATTERN,
        _decode_unicode_form,
    )
    for start, end in _find_escaped_spans(layer.text):
        segment = layer.text[start:end]
        for encoding, pattern, decode in decoders:
            decoded, mapper = _substitute(segment, pattern, decode)
            if decoded != segment:
                yield layer.decoded(
                    encoding, decoded, _make_offset_mapper(start), mapper
                )


def _iter_base64_layers(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decode each base64 run at all four alignments, since a path or name may directly precede the payload."""
    for match in _BASE64_RUN_PATTERN.finditer(layer.text):
        if _PLAIN_WORD_PATTERN.fullmatch(match[0]):
            continue
        run, line_break_mapper = _substitute(
            match[0].replace("-", "+").replace("_", "/"),
            _LINE_BREAK_PATTERN,
            lambda _: "",
        )
        for alignment in range(4):
            payload = (
                run[alignment:-1]
                if (len(run) - alignment) % 4 == 1
                else run[alignment:]
            )
            yield layer.decoded(
                "base64",
                binascii.a2b_base64(payload + "==").decode("latin-1"),
                _make_offset_mapper(match.start()),
                line_break_mapper,
                lambda index, offset=alignment: (
                    offset + index * 4 // 3,
                    offset + index * 4 // 3 + 2,
                ),
            )


class _CompressedStream:
    """A compressed stream at the start of ``data``, read once on creation to find its end or first corruption."""

    def __init__(self, kind: str, data: memoryview):
        self._kind = kind
        self._data = data
        self._sound = len(data)
        self.length, self.is_cut_off = len(data), True
        deque(self.plain_pieces(), maxlen=0)

    def plain_pieces(self) -> Iterator[bytes]:
        """Yield decompressed chunks up to the first corruption.

        A failed call loses its output, so input near a known error is fed one byte at a time.
        """
        decompressor = _DECOMPRESSORS[self._kind]()
        consumed = 0
        try:
            while consumed < len(self._data) and not decompressor.eof:
                chunk = self._data[
                    consumed : consumed
                    + (_INPUT_CHUNK_BYTES if consumed < self._sound else 1)
                ]
                if self._kind in ("bzip2", "xz"):
                    yield decompressor.decompress(chunk, WINDOW_BYTES)
                    while not (decompressor.needs_input or decompressor.eof):
                        yield decompressor.decompress(b"", WINDOW_BYTES)
                else:
                    yield decompressor.decompress(chunk)
                consumed += len(chunk)
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            self._sound, self.is_cut_off = min(self._sound, consumed), False
        else:
            if decompressor.eof:
                self.length, self.is_cut_off = (
                    consumed - len(decompressor.unused_data),
                    False,
                )


def _iter_decompressed_layers(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decompress each stream and yield one layer per window. A window grows only to fit a nested stream."""
    data = memoryview(layer.text.encode("latin-1", "replace"))
    for match in _COMPRESSION_HEADER_PATTERN.finditer(layer.text):
        stream = _CompressedStream(match.lastgroup, data[match.start() :])
        span = match.start(), match.start() + stream.length
        if stream.is_cut_off:
            layer.ask_for_more(*span)
        buffer, window_size = bytearray(), WINDOW_BYTES
        for chunk in stream.plain_pieces():
            buffer += chunk
            while len(buffer) > window_size:
                window = _WindowOffsetMapper(
                    span, window_size, window_size - OVERLAP_BYTES
                )
                yield layer.decoded(
                    match.lastgroup, buffer[:window_size].decode("latin-1"), window
                )
                del buffer[: window.keep_from]
                window_size = max(WINDOW_BYTES, 2 * (window_size - window.keep_from))
        yield layer.decoded(
            match.lastgroup,
            buffer.decode("latin-1"),
            _WindowOffsetMapper(span, len(buffer), 0),
        )


def _inner_layers(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    yield from _iter_unescaped_layers(layer)
    yield from _iter_base64_layers(layer)
    if layer.encodings:
        yield from _iter_decompressed_layers(layer)


def _iter_all_layers(text: str) -> Iterator[DecodedLayer]:
    """Yield the original text and every layer that can be decoded from it, depth-first."""
    yield DecodedLayer(text)
    seen: dict[tuple, None] = {}
    worklist = [(_inner_layers(DecodedLayer(text)), None)]
    while worklist:
        inner_layers, prev_seen_count = worklist[-1]
        if (layer := next(inner_layers, None)) is None:
            worklist.pop()
            # Evict the entries of a fully scanned window, since they can no longer form a cycle.
            while prev_seen_count is not None and len(seen) > prev_seen_count:
                seen.popitem()
        elif layer.text:
            # Deduplicate by text and source span. Duplicates come from cycles or a different decoding order.
            digest = xxhash.xxh3_128_digest(layer.text.encode(errors="surrogatepass"))
            if (
                dedup_key := (digest, layer.original_span(0, len(layer.text)))
            ) not in seen:
                seen[dedup_key] = None
                yield layer
                worklist.append(
                    (
                        _inner_layers(layer),
                        (
                            len(seen)
                            if isinstance(layer.origins[-1], _WindowOffsetMapper)
                            else None
                        ),
                    )
                )


def find_secrets(
    text: str, with_names: bool = False
) -> list[tuple[str, int, int, str]]:
    """Return ``(kind, start, end, encoding)`` for each secret in ``text``, sorted by start, kind and end."""
    findings: dict[tuple[str, int, int], tuple[str, ...]] = {}
    for layer in _iter_all_layers(text):
        for kind, pattern, min_length in _SCANNERS:
            for match in pattern.finditer(layer.text):
                if len(match[1]) >= min_length:
                    finding = kind, *layer.original_span(
                        *match.span(0 if with_names else 1)
                    )
                    findings[finding] = min(
                        findings.get(finding, layer.encodings), layer.encodings, key=len
                    )

    secrets = []
    max_end_by_kind = dict.fromkeys(KINDS, 0)
    for kind, start, end in sorted(
        findings, key=lambda finding: (finding[1], -finding[2])
    ):
        if end > max_end_by_kind[kind] or not findings[kind, start, end]:
            secrets.append((kind, start, end, "/".join(findings[kind, start, end])))
            max_end_by_kind[kind] = max(max_end_by_kind[kind], end)
    return sorted(
        secrets, key=lambda secret: (secret[1], KINDS.index(secret[0]), secret[2])
    )


def scan_secrets(docs: DataFrame, with_names: bool = False) -> DataFrame:
    """Add ``secrets``, an array of ``kind``, ``start``, ``end`` and ``encoding`` ordered by start and kind.

    Spans are end-exclusive code point offsets into the original text. ``encoding`` lists a secret's encoding
    layers, such as ``url/base64/gzip``, and is empty for plaintext. A decoded secret contained in another of
    the same kind is omitted, and a secret in compressed data gets the span of the whole stream. An ``assign``
    span covers only the value, or the whole assignment including the key if ``with_names`` is set.

    There is no depth or size limit: every text and its decoded content are scanned in full, so a decompression
    bomb costs time but not memory. Corrupt or truncated streams are read up to the point of failure. Null and
    empty texts have no secrets. All rows are preserved, including duplicates.
    """
    configure_corpus_session(docs.sparkSession)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, encoding: string>>")
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text, with_names) for text in texts.to_pylist()],
            pa.list_(_FINDING_TYPE),
        )

    return with_struct_fields(
        docs, F.struct(find_secrets_udf(text_or_empty()).alias("secrets"))
    )


def redact_secrets(scanned_df: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace spans found by ``scan_secrets`` with ``mask``, merging overlapping spans. Null text stays null."""

    def mask_secret(acc: Column, secret: Column) -> Column:
        preceding_text = F.substring("text", acc.end + 1, secret.start - acc.end)
        text = F.when(
            secret.start >= acc.end, F.concat(acc.text, preceding_text, F.lit(mask))
        ).otherwise(acc.text)
        return F.struct(
            text.alias("text"), F.greatest(acc.end, secret.end).alias("end")
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    masked = F.aggregate(
        "secrets",
        initial,
        mask_secret,
        lambda acc: F.concat(acc.text, F.substr("text", acc.end + 1)),
    )
    return scanned_df.withColumn("text", masked)
