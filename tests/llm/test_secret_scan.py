"""Tests for secret scanning. All passwords, tokens and keys are fake test data."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from urllib.parse import quote, quote_plus

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dealertally.llm import secret_scan
from dealertally.llm.queries import secret_spans
from dealertally.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.rows import documents, collect_tuples

KEY = "AKIA" + "MADEUP0123456789"
HEX = "0123456789abcdef" * 2


def _base64(data):
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "entities": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "full width": lambda text: "".join(
        chr(ord(char) + 0xFEE0) if "!" <= char <= "~" else char for char in text
    ),
    "base64": lambda text: _base64(text.encode()),
    "base64 for urls": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "wrapped base64": lambda text: base64.encodebytes(text.encode()).decode().strip(),
    "gzip": lambda text: _base64(gzip.compress(text.encode(), mtime=0)),
    "zlib": lambda text: _base64(zlib.compress(text.encode())),
    "bzip2": lambda text: _base64(bz2.compress(text.encode())),
    "xz": lambda text: quote(lzma.compress(text.encode())),
}


def plain_spans(text):
    """Return the spans matched by the three detection rules, without decoding the text."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (*match.span(2), "assign")
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        (*match.span(), "access")
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        (*match.span(), "hex")
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return [
        (kind, start, end)
        for start, end, kind in sorted(spans, key=lambda span: span[0])
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                "token",
                "API_key",
                "\u017fecret",
                "=",
                ":",
                " ",
                '"',
                "abc",
                "é",
                "%41",
                KEY,
                HEX,
            ]
        )
    )
)
def test_plaintext_spans_match_reference_rules(fragments):
    text = "".join(fragments)
    assert [
        finding[:3] for finding in find_secrets(text) if not finding[3]
    ] == plain_spans(text)


@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=4))
def test_detects_key_in_nested_encodings_with_span_inside_payload(encodings):
    payload = f"id {KEY} end"
    for encoding in encodings:
        payload = ENCODERS[encoding](payload)
    spans = [
        finding[1:3]
        for finding in find_secrets(f"Zoë 😀 sent: {payload} today")
        if finding[0] == "access"
    ]
    assert spans and all(12 <= start < end <= 12 + len(payload) for start, end in spans)


@pytest.mark.parametrize(
    ("text", "secret", "encoding"),
    [
        ("x?q=p%61ssword%3Dhunter%322&y", "hunter%322", "url"),
        (quote_plus('token = "made-up"'), "made-up", "url"),
        ("pass\u200bword: ｍade_up", "ｍade_up", "unicode"),
        ('{\\"secret\\": \\"made.up\\"}', "made.up", "unicode"),
        ("token%" + "25" * 300 + "3Dmadeup", "madeup", "/".join(["url"] * 301)),
        ("see data/" + _base64(b"token=madeup and more"), _base64(b"madeup"), "base64"),
        (
            _base64("token=madeup".encode("utf-16-be")),
            _base64("madeup".encode("utf-16-be"))[1:],
            "base64/unicode",
        ),
    ],
)
def test_spans_map_to_encoded_secret_in_source_text(text, secret, encoding):
    actual = [
        (text[start:end], detected_encoding)
        for kind, start, end, detected_encoding in find_secrets(text)
        if kind == "assign"
    ]
    assert actual == [(secret, encoding)]


def naive_spans(text, source_spans, seen):
    """Find secrets by recursively decoding whole layers, tracking the source span of each character."""
    if not text or (text, tuple(source_spans)) in seen:
        return set()
    seen.add((text, tuple(source_spans)))
    findings = {
        (kind, source_spans[start][0], source_spans[end - 1][1])
        for kind, start, end in plain_spans(text)
    }
    url_decoder = (secret_scan._URL_ESCAPE_PATTERN, secret_scan._decode_url_escape)
    for pattern, decode in (
        url_decoder,
        (secret_scan._UNICODE_FORM_PATTERN, secret_scan._decode_unicode_form),
    ):
        inner_spans = list(source_spans)
        for match in reversed(list(pattern.finditer(text))):
            inner_spans[slice(*match.span())] = [
                (source_spans[match.start()][0], source_spans[match.end() - 1][1])
            ] * len(decode(match))
        findings |= naive_spans(pattern.sub(decode, text), inner_spans, seen)
    for match in secret_scan._BASE64_RUN_PATTERN.finditer(text):
        for alignment in range(4):
            offsets = [i for i in range(*match.span()) if not text[i].isspace()][
                alignment:
            ]
            encoded = "".join(
                text[i] for i in offsets[: len(offsets) - (len(offsets) % 4 == 1)]
            )
            decoded = base64.urlsafe_b64decode(encoded + "==").decode("latin-1")
            inner_spans = [
                (
                    source_spans[offsets[i * 4 // 3]][0],
                    source_spans[offsets[i * 4 // 3 + 1]][1],
                )
                for i in range(len(decoded))
            ]
            findings |= naive_spans(decoded, inner_spans, seen)
    for match in secret_scan._COMPRESSION_HEADER_PATTERN.finditer(text):
        decompressor = secret_scan._DECOMPRESSORS[match.lastgroup]()
        decoded, end = b"", match.start()
        try:
            while end < len(text) and not decompressor.eof:
                decoded, end = (
                    decoded
                    + decompressor.decompress(text[end].encode("latin-1", "replace")),
                    end + 1,
                )
        except (zlib.error, lzma.LZMAError, OSError):
            end = len(text)
        stream_span = source_spans[match.start()][0], source_spans[end - 1][1]
        findings |= naive_spans(
            decoded.decode("latin-1"), [stream_span] * len(decoded), seen
        )
    return findings


@given(
    st.recursive(
        st.sampled_from(
            [
                "token",
                "=",
                " ",
                " = ",
                " a few words in between ",
                "madeup",
                KEY,
                HEX,
                "token=madeup",
            ]
        ),
        lambda children: st.lists(children, max_size=5).map("".join)
        | st.tuples(st.sampled_from(sorted(ENCODERS)), children).map(
            lambda pair: ENCODERS[pair[0]](pair[1])
        ),
        max_leaves=8,
    )
)
def test_spans_match_naive_recursive_decoder(text):
    spans = naive_spans(text, [(i, i + 1) for i in range(len(text))], set())
    outermost = {
        (kind, start, end)
        for kind, start, end in spans
        if sum(
            other[0] == kind and other[1] <= start and end <= other[2]
            for other in spans
        )
        == 1
    }
    assert {finding[:3] for finding in find_secrets(text)} == outermost | set(
        plain_spans(text)
    )


def test_reports_deeply_nested_secret_once_in_long_text():
    text = "word " * 20_000 + "token%" + "25" * 300 + "3Dmadeup"
    assert [
        (kind, text[start:end][-6:]) for kind, start, end, _ in find_secrets(text)
    ] == [("hex", "525253"), ("assign", "madeup")]


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def reverse_layer(layer):
        yield layer.decoded(
            "mirror",
            layer.text[::-1],
            lambda i: (len(layer.text) - i - 1, len(layer.text) - i),
        )

    monkeypatch.setattr(secret_scan, "_inner_layers", reverse_layer)
    assert find_secrets("nothing to see") == []


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = "word " * 200_000
    texts = [
        None,
        "",
        "clean",
        f'😀 token="{HEX}" {KEY}',
        f"{long_text}passwd%3Dmadeup",
    ]
    scanned = scan_secrets(
        documents(spark, [*enumerate(texts), (None, KEY), (None, KEY)])
    )
    actual = collect_tuples(redact_secrets(scanned, "#"), "doc_id", "text", "`a.b`")
    expected = [
        *enumerate([None, "", "clean", '😀 token="#" #', f"{long_text}passwd%3D#"]),
        (None, "#"),
        (None, "#"),
    ]
    assert actual == [(*row, "theirs") for row in expected]
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_job_assignment_span_starts_at_key_name(spark, tmp_path):
    documents(spark, [(1, f'😀 API_key": "{KEY}" token=short')]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    plaintext_spans = "assign:2:33,access:13:33"
    digest = hashlib.sha256(plaintext_spans.encode()).hexdigest()
    assert collect_tuples(secret_spans(spark, str(tmp_path)), "*") == [
        (1, 1, 1, 0, digest, plaintext_spans)
    ]


def test_job_counts_plaintext_secrets_and_lists_all_spans(spark, tmp_path):
    documents(spark, [(1, f"token={HEX} secret%3Amadeup"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    plaintext_spans = "assign:0:38,hex:6:38"
    assert collect_tuples(secret_spans(spark, str(tmp_path)), "*") == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(plaintext_spans.encode()).hexdigest(),
            f"{plaintext_spans},assign:39:54",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
