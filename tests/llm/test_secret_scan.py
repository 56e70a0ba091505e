"""All keys, tokens and passwords here are synthetic and only mimic the structure of real credentials."""

import base64
import hashlib
import json
import re
import textwrap
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeloom.llm.__main__ import main
from hazeloom.llm.key_formats import OPENSSH_MAGIC, is_private_key
from hazeloom.llm.secret_scan import BASE_KINDS, find_secrets, secrets_in
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_column_by_doc_id,
    make_documents_df,
    make_edge_case_documents,
)

noise = Random(0).randbytes


def encode_der(tag, *values):
    content = b"".join(values)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2, "big")
    )
    return bytes([tag]) + length + content


def encode_length_prefixed(*values):
    return b"".join(len(value).to_bytes(4, "big") + value for value in values)


def encoded(data):
    return base64.b64encode(data).decode()


def armoured(data, line_end="\n"):
    lines = textwrap.wrap(encoded(data), 64)
    return line_end.join(
        ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
    )


def make_jwt(header, signature_length):
    parts = [json.dumps(header).encode(), b'{"sub":"nobody"}', noise(signature_length)]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
KEYS = {
    "pkcs1": encode_der(
        0x30, encode_der(2, b"\0"), *[encode_der(2, noise(130)) for _ in range(8)]
    ),
    "pkcs8": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ALGORITHM_IDENTIFIER,
        encode_der(4, encode_der(4, noise(57))),
    ),
    "encrypted": encode_der(
        0x30,
        encode_der(
            0x30, encode_der(6, noise(9)), encode_der(0x30, encode_der(4, noise(8)))
        ),
        encode_der(4, noise(64)),
    ),
    "sec1": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, noise(32)),
        encode_der(0xA0, encode_der(6, noise(8))),
    ),
    "openssh": OPENSSH_MAGIC
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(noise(51), noise(136)),
}


def find_confirmed_secrets(text):
    return [
        (span.kind, text[span.start : span.end])
        for span in secrets_in(text)
        if not span.base
    ]


def by_plain_patterns(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 8
    ]
    spans += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 32
    ]
    return [(BASE_KINDS[kind], start, end) for start, kind, end in sorted(spans)]


@pytest.mark.parametrize("key", KEYS.values(), ids=KEYS)
def test_confirms_valid_keys_and_rejects_malformed_keys_in_every_encoding(key):
    encoders = [
        armoured,
        lambda data: armoured(data, "\\n"),
        encoded,
        bytes.hex,
        lambda data: data.hex().upper(),
    ]
    for encoder in [
        *encoders,
        lambda data: "\n".join(textwrap.wrap(encoded(data), 64)),
    ]:
        assert find_confirmed_secrets(f"é: {encoder(key)}\n, and on") == [
            ("private_key", encoder(key))
        ]
        for malformed_key in (key[:-1], key + b"\0", noise(len(key))):
            assert (
                find_confirmed_secrets(f"é: {encoder(malformed_key)}\n, and on") == []
            )


def test_parser_rejects_public_keys_digests_and_invalid_nested_lengths():
    assert not is_private_key(
        encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, noise(33)))
    )
    assert not is_private_key(
        encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(4, noise(32)))
    )
    assert not is_private_key(KEYS["pkcs8"].replace(b"\x06\x03\x2b", b"\x06\x04\x2b"))


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.sampled_from(list(KEYS.values())),
    st.integers(0, 60),
    st.binary(max_size=4),
    st.integers(0, 1_200),
)
def test_parser_does_not_raise_on_corrupted_keys(key, offset, replacement, length):
    assert is_private_key(
        (key[:offset] + replacement + key[offset + len(replacement) :])[:length]
    ) in (True, False)


def test_jwt_requires_known_algorithm_and_matching_signature_length():
    for token in (
        make_jwt({"alg": "HS256"}, 32),
        make_jwt({"typ": "JWT", "alg": "RS256"}, 256),
    ):
        assert find_confirmed_secrets(f"Bearer {token}.") == [("signed_token", token)]
    assert find_confirmed_secrets(make_jwt({"alg": "HS256"}, 33)) == []
    for header in ({"alg": "none"}, {"alg": ["HS256"]}, {"typ": "JWT"}):
        assert find_confirmed_secrets(make_jwt(header, 32)) == []


def test_detects_encoded_secrets():
    for secret in (
        b"db:\n  password = not-a-real-one",
        armoured(KEYS["sec1"]).encode(),
    ):
        for payload in (encoded(secret), encoded(secret.hex().encode())):
            assert find_confirmed_secrets(f"data: {payload}") == [
                ("encoded_secret", payload)
            ]
    assert find_confirmed_secrets(
        f"Authorization: Basic {encoded(b'kim:made-up')}"
    ) == [("basic_auth", encoded(b"kim:made-up"))]
    assert (
        find_confirmed_secrets(
            f"Basic understanding of {encoded(b'a harmless sentence, long enough')}"
        )
        == []
    )


def test_base_spans_match_reference_regexes(spark):
    rng = Random(0)
    fragments = [
        *"\"' :=éZ",
        "Token",
        "toKen",
        "api_key=",
        "PASSWD: ",
        "AKIA",
        "ABCD12",
        "0123456789abcdef",
        "f" * 15,
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(3_000)]
    spans_per_doc = collect_column_by_doc_id(
        find_secrets(make_documents_df(spark, texts)), "spans"
    )
    assert [
        [span[:3] for span in spans if span.base] for spans in spans_per_doc
    ] == list(map(by_plain_patterns, texts))


def test_redaction_merges_overlapping_spans_at_end_of_long_text(spark):
    text = f"{LONG_TEXT} token={'ab' * 20} and {armoured(KEYS['pkcs8'])}"
    redacted_df = find_secrets(make_documents_df(spark, [text]), redact=True)
    assert collect_column_by_doc_id(redacted_df, "text") == [
        f"{LONG_TEXT} [ASSIGN] and [PRIVATE_KEY]"
    ]


def test_scan_handles_edge_cases_and_empty_input(spark):
    results = find_secrets(make_edge_case_documents(spark)).collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    assert [(row.doc_id, *span) for row in results for span in row.spans] == [
        (5, "hex", 0, 50_000, True)
    ]
    assert find_secrets(make_edge_case_documents(spark).limit(0)).collect() == []


def test_cli_report_matches_reference_on_supplied_corpus(spark, medium_data, tmp_path):
    expected = []
    for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist():
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in by_plain_patterns(row["text"])
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *map(serialized_spans.count, BASE_KINDS),
                digest,
                serialized_spans,
            )
        )
    main(["secrets", medium_data, str(tmp_path / "found")], spark)
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "found"))) == sorted(
        expected
    )
