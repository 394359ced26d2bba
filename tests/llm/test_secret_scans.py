"""All credentials here are synthetic test data: keys contain filler bytes and grant no access."""

import base64
import json
import random
import re
import textwrap
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries, secret_scans
from tallyhouse.llm.key_formats import detect_private_key
from tallyhouse.llm.secret_scans import PATTERN_KINDS, find_secrets, redact_secrets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    documents,
    generate_text,
    read_sample_table,
)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_ssh_fields(*fields):
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def encode_base64(data):
    return base64.b64encode(data).decode()


def encode_pem(label, data):
    return f"-----BEGIN {label}-----\n{encode_base64(data)}\n-----END {label}-----\n".encode()


def segment(data):
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


ZERO = encode_der(2, b"\0")
ONE = encode_der(2, b"\1")
LARGE = encode_der(2, bytes(range(1, 130)))
CURVE = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
CIPHER = encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")))
KEYS = {
    "rsa_key": encode_der(0x30, ZERO, *[LARGE] * 8),
    "dsa_key": encode_der(0x30, ZERO, *[LARGE] * 5),
    "ec_key": encode_der(0x30, ONE, encode_der(4, bytes(range(32)))),
    "pkcs8_key": encode_der(
        0x30, ZERO, CURVE, encode_der(4, encode_der(4, bytes(range(32))))
    ),
    "encrypted_key": encode_der(0x30, CIPHER, encode_der(4, bytes(range(64)))),
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_fields(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_fields(
        encode_ssh_fields(b"ssh-ed25519", bytes(32)), bytes(range(136))
    ),
}
PUBLIC_KEY = encode_der(0x30, CURVE, encode_der(3, bytes(33)))


def reference_pattern_matches(text):
    assignment_pattern = (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    assignment_pattern += r"([A-Za-z0-9+/_.=-]+)"
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        spans += [
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def collect_confirmed_findings(spark, texts):
    """Return the (kind, matched text) findings for each text, excluding ``PATTERN_KINDS``."""
    return [
        [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["secrets"]
            if span["kind"] not in PATTERN_KINDS
        ]
        for row in collect_sorted_by_doc_id(find_secrets(documents(spark, texts)))
    ]


def test_pattern_findings_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        "Token",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "abc",
        "AKIA",
        "\n",
    ]
    parts += ["0123456789ab", "ABCD1234", "passwd='"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=25)) for _ in range(2000)),
    ]
    texts += [generate_text(0, 100_000) + " secret=abcdef"]
    texts += [
        f"secret=abcdef {prefix * 100_000}"
        for prefix in ("30", "MIIE", "eyJa.", "eyJa-")
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_doc_id(find_secrets(documents(spark, texts))),
        strict=True,
    ):
        assert [
            tuple(span.values())[:3] for span in row["secrets"]
        ] == reference_pattern_matches(text or "")


def test_detects_exact_key_spans_in_common_encodings(spark):
    cases = [
        (kind, encoded_key)
        for kind, key in KEYS.items()
        for encoded_key in (
            encode_base64(key),
            segment(key),
            key.hex().upper(),
            key.hex(":"),
            *(
                separator.join(textwrap.wrap(encode_base64(key), 64))
                for separator in ("\n", "\r\n    ", "\\n")
            ),
        )
    ]
    texts = [
        f"😀 -----BEGIN KEY-----\n{encoded_key}\nand more" for _, encoded_key in cases
    ]
    assert collect_confirmed_findings(spark, texts) == [[case] for case in cases]

    key_file = f"-----BEGIN KEY-----\n{encode_base64(KEYS['ec_key'])}\n-----END KEY-----\n".encode()
    assert collect_confirmed_findings(
        spark, [f"data: {encode_base64(key_file)}\nnext: 1"]
    ) == [[("ec_key", encode_base64(key_file))]]


def test_redacts_entire_encoded_bundle_regardless_of_key_position(spark):
    public_pem = encode_pem("PUBLIC KEY", PUBLIC_KEY) * 2000
    private_pem = encode_pem("KEY", KEYS["ec_key"])
    bundles = [
        encode_base64(public_pem + private_pem),
        encode_base64(private_pem + public_pem),
    ]
    bundles.append(base64.encodebytes(public_pem + private_pem).decode().strip())
    texts = [f"data: {bundle} next" for bundle in bundles]
    assert collect_confirmed_findings(spark, texts) == [
        [("ec_key", bundle)] for bundle in bundles
    ]
    rows = collect_sorted_by_doc_id(redact_secrets(documents(spark, texts)))
    assert [row["text"] for row in rows] == ["data: <SECRET> next"] * 3


@pytest.mark.parametrize("joint", ["\n", "\\n"])
@pytest.mark.parametrize("blank_lines", range(3))
def test_detects_private_key_after_many_public_keys_in_linear_time(
    monkeypatch, joint, blank_lines
):
    scanned_sizes = []
    original_scan = secret_scans._encoded_key_file
    monkeypatch.setattr(
        secret_scans,
        "_encoded_key_file",
        lambda data: scanned_sizes.append(len(data)) or original_scan(data),
    )
    encoded_public_key = segment(
        encode_pem("PUBLIC KEY", PUBLIC_KEY) + b"\n" * blank_lines
    )
    for key in (
        encode_base64(KEYS["ec_key"]),
        encode_base64(encode_pem("KEY", KEYS["ec_key"])),
    ):
        scanned_sizes.clear()
        text = joint.join([encoded_public_key] * 301 + [key])
        (span,) = secret_scans._key_spans(text)
        assert span.kind == "ec_key" and text[span.start : span.end].endswith(key)
        assert sum(scanned_sizes) <= 3 * len(text)


def test_reports_only_tokens_with_header_and_signature(spark):
    def build_token(header, *parts):
        return ".".join(map(segment, [json.dumps(header).encode(), *parts]))

    jwt = build_token({"alg": "HS256", "typ": "JWT"}, b'{"sub":"nobody"}', bytes(32))
    jwe = build_token(
        {"alg": "dir", "enc": "A128GCM"}, b"", bytes(12), bytes(20), bytes(16)
    )
    non_secrets = [
        build_token({"alg": "none", "typ": "JWT"}, b"{}", b""),
        build_token({"name": "not a header"}, b"{}", bytes(32)),
        build_token({"alg": "HS256"}, b"{}", b"short"),
        "eyebrows_and_eyelashes.are.no_token_at_all_however_long_this_part_may_be",
    ]
    findings = collect_confirmed_findings(
        spark, [f"Bearer {jwt}. Next", jwe, *non_secrets]
    )
    assert findings == [[("jwt", jwt)], [("jwe", jwe)], [], [], [], []]


def test_ignores_public_keys_and_der_like_noise(spark):
    rng = random.Random(1)
    noise = [
        b"\x30" + bytes([rng.randrange(130)]) + rng.randbytes(200) for _ in range(3000)
    ]
    assert not any(
        collect_confirmed_findings(
            spark, [encode_base64(data) for data in (PUBLIC_KEY, *noise)]
        )
    )


@pytest.mark.parametrize("kind", KEYS)
def test_key_detection_ignores_trailing_bytes_and_rejects_truncated_keys(kind):
    key = KEYS[kind]
    assert detect_private_key(key + b"rest") == (kind, len(key))
    assert not any(detect_private_key(key[:end]) for end in range(len(key)))


def test_redaction_removes_all_secrets_and_preserves_other_text(spark):
    texts = [
        f'é token = "{"a1" * 20}" and AKIA{"Q" * 16}.',
        f"({encode_base64(KEYS['rsa_key'])})",
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = redact_secrets(documents(spark, texts))
    expected = ['é token = "<SECRET>" and <SECRET>.', "(<SECRET>)", *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_doc_id(find_secrets(redacted_df))
    assert [row["text"] for row in rows] == expected
    assert not any(row["secrets"] for row in rows)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = documents(spark, ["secret=abcdef"] * 3, ids=[1, 1, None]).withColumn(
        "secrets", lit(0)
    )
    assert [
        len(row["secrets"]) for row in collect_sorted_by_doc_id(find_secrets(docs_df))
    ] == [1, 1, 1]
    assert (
        collect_sorted_by_doc_id(find_secrets(redact_secrets(documents(spark, []))))
        == []
    )


def test_secret_findings_query_matches_reference_on_sample_documents(spark, sample_dir):
    def build_expected_row(doc):
        spans = reference_pattern_matches(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        return (
            doc["doc_id"],
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    rows = collect_sorted_by_doc_id(queries.secret_findings(spark, sample_dir))
    assert any(row["spans"] for row in rows)
    docs = read_sample_table(sample_dir, "documents")
    assert [tuple(row.values()) for row in rows] == [
        build_expected_row(doc) for doc in docs
    ]
