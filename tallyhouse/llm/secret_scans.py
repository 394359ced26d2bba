"""Detect and redact credentials in text."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyhouse.llm.key_formats import (
    PEM_START,
    max_key_length,
    from_base64,
    detect_private_key,
    detect_web_token,
)
from tallyhouse.llm.workers import apply_text_udf

# Secret kinds detected by regex alone, as (pattern, minimum length of the ``secret`` group).
PATTERN_KINDS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<secret>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(?P<secret>AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"(?P<secret>[0-9a-f]{24,})", 24),
}
# Base64 prefixes of a DER sequence, an OpenSSH key and a PEM file; hex prefixes of the first two.
_BASE64_START = r"(?:M[A-I]|b3BlbnNzaC1r|LS0tLS1CRUdJ)[A-Za-z0-9+/_-]{30}"
_HEX_START = r"(?:30|6[fF])(?::?[0-9A-Fa-f]{2}){14}"
# Base64 prefix of a JSON object.
_TOKEN_START = r"e[wy][A-Za-z0-9_-]{14,}"
# Prefilter applied once per batch, so that most texts skip the full scan.
_ANY_SIGN = "|".join(
    [pattern.replace("?P<secret>", "") for pattern, _ in PATTERN_KINDS.values()]
    + [rf"(?:^|[^A-Za-z0-9]|\\n)(?:{_BASE64_START}|{_HEX_START}|{_TOKEN_START}\.)"]
)

_AT_WORD_START = r"(?:(?<![A-Za-z0-9])|(?<=\\n))"
# Encoded keys are line-wrapped, and in JSON or source code their line breaks are escaped.
_WRAP = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_LONGEST_WRAP = 256
_BASE64_RUN = re.compile(rf"(?:{_WRAP})?([A-Za-z0-9+/_-]+)")
_HEX_RUN = re.compile(rf":?(?:{_WRAP})?((?:[0-9A-Fa-f]{{2}})+)")
_TOKEN = re.compile(rf"{_AT_WORD_START}{_TOKEN_START}(?:\.[\w-]*){{0,4}}", re.ASCII)
_PADDING = re.compile("={0,2}")
_SPANS = "array<struct<kind: string, start: int, end: int, secret_start: int>>"


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    secret_start: int


def _pattern_spans(text: str) -> Iterator[_Span]:
    for kind, (pattern, min_length) in PATTERN_KINDS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match["secret"]) >= min_length:
                yield _Span(kind, *match.span(), match.start("secret"))


def _token_spans(text: str) -> Iterator[_Span]:
    pos = 0
    while match := _TOKEN.search(text, pos):
        segments = match[0].split(".")
        kind, n_segments = detect_web_token(segments) or (None, 1)
        pos = match.start() + len(".".join(segments[:n_segments]))
        if kind:
            yield _Span(kind, match.start(), pos, match.start())


@dataclass(frozen=True)
class _Encoding:
    start: str
    run: re.Pattern
    decode: Callable[[str], bytes]
    digit_bits: int

    def read(self, text: str, at: int, size: int) -> tuple[bytes, int]:
        """Decode up to ``size`` bytes from offset ``at``, skipping line breaks.

        Return the bytes and the offset in ``text`` where their encoding ends.
        """
        lines = []
        remaining = -(-size * 8 // self.digit_bits)
        while remaining and (
            match := self.run.match(text, at, at + remaining + _LONGEST_WRAP)
        ):
            lines.append(match[1][:remaining])
            remaining -= len(lines[-1])
            at = match.start(1) + len(lines[-1])
        return self.decode("".join(lines)), at


_ENCODINGS = (
    _Encoding(_BASE64_START, _BASE64_RUN, from_base64, 6),
    _Encoding(_HEX_START, _HEX_RUN, bytes.fromhex, 4),
)


class _EmbeddedFileDecoder:
    """Decodes files embedded in a text from left to right, each to the end of its encoded run.

    A file that starts inside an already decoded run is skipped, unless it has a different alignment
    to the four-character groups. Each character is therefore decoded at most four times.
    """

    def __init__(self, text: str, encoding: _Encoding):
        self._text, self._encoding = text, encoding
        self._run_end = self._counted_to = self._digits = 0
        self._shifts = set()

    def read(self, start: re.Match) -> bytes:
        """Decode the data from ``start`` on, or return empty bytes if it was already decoded."""
        if start.start() < self._run_end:
            lines = self._encoding.run.findall(
                self._text, self._counted_to, start.end()
            )
            self._digits += sum(map(len, lines))
        else:
            self._shifts.clear()
        self._counted_to = start.end()
        if self._digits % 4 in self._shifts:
            return b""
        self._shifts.add(self._digits % 4)
        data, self._run_end = self._encoding.read(
            self._text, start.start(), len(self._text)
        )
        return data


def _key_spans(text: str) -> Iterator[_Span]:
    for encoding in _ENCODINGS:
        start_pattern = re.compile(_AT_WORD_START + encoding.start)
        pos = 0
        decoder = _EmbeddedFileDecoder(text, encoding)
        while match := start_pattern.search(text, pos):
            start, pos = match.span()
            header, _ = encoding.read(text, start, 15)
            if header.startswith(PEM_START):
                key = _encoded_key_file(decoder.read(match))
            else:
                key = detect_private_key(
                    encoding.read(text, start, max_key_length(header))[0]
                )
            if key:
                kind, length = key
                _, pos = encoding.read(text, start, length)
                yield _Span(kind, start, _PADDING.match(text, pos).end(), start)


def _encoded_key_file(data: bytes) -> tuple[str, int] | None:
    """Detect a key in a PEM file that was itself encoded, as is common in configuration files."""
    pem_match = re.match(PEM_START + rb".*-----\r?\n?", data, re.DOTALL)
    key_span = pem_match and next(_key_spans(pem_match[0].decode("latin-1")), None)
    return (key_span.kind, pem_match.end()) if key_span else None


def _scan(texts: pa.Array) -> pa.Array:
    findings = [[]] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _ANY_SIGN)
    ).to_pylist():
        text = texts[row].as_py()
        spans = [*_pattern_spans(text), *_key_spans(text), *_token_spans(text)]
        findings[row] = sorted(spans, key=lambda span: span.start)
    fields = [
        ("kind", pa.string()),
        *((name, pa.int32()) for name in _Span._fields[1:]),
    ]
    return pa.array(findings, pa.list_(pa.struct(fields)))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end`` and ``secret_start`` of each finding.

    Kinds in ``PATTERN_KINDS`` are reported as leftmost matches, non-overlapping within a kind.
    Other base64 or hex is decoded, and reported only if it parses as a private key
    (``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``encrypted_key``, ``openssh_key``) or as
    a signed or encrypted token (``jwt``, ``jwe``).

    Offsets are in code points, and ``end`` is exclusive. ``secret_start`` skips the variable name
    in an assignment. Findings are sorted by start; ties put pattern kinds first, in listed order.
    Null and empty texts have no findings. Each row is scanned in full and independently, without a
    shuffle. Other columns pass through, except that an existing ``secrets`` is replaced.
    """
    return docs.withColumn(
        "secrets", apply_text_udf(docs.sparkSession, _scan, text, _SPANS)
    )


def redact_secrets(
    docs: DataFrame, text: str = "text", mask: str = "<SECRET>"
) -> DataFrame:
    """Replace the secrets detected by ``find_secrets`` with ``mask``, merging overlapping spans.

    Variable names in assignments are preserved, as are all rows, other columns and null texts.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        findings = _scan(texts)
        redacted = [None] * len(texts)
        for row in pc.indices_nonzero(findings.value_lengths()).to_pylist():
            spans = sorted(
                (span["secret_start"], span["end"]) for span in findings[row].as_py()
            )
            redacted[row] = mask.join(_around(texts[row].as_py(), spans))
        return pa.array(redacted, pa.string())

    # Only the few redacted texts are serialized back from the Python worker; the rest are null.
    redacted = apply_text_udf(docs.sparkSession, redact_batch, text, "string")
    return docs.withColumn(text, coalesce(redacted, text))


def _around(text: str, spans: list[tuple[int, int]]) -> list[str]:
    segments, pos = [], 0
    for start, end in spans:
        if start >= pos:
            segments.append(text[pos:start])
        pos = max(pos, end)
    return [*segments, text[pos:]]
