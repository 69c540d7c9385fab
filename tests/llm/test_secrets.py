"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import zlib

from seriesmart.llm import queries, secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_and_check, documents


def _reference_find_secrets(text):
    matches = [
        (match.start(rule.group), rule_idx, match.end(rule.group), rule.kind)
        for rule_idx, rule in enumerate(secrets.PATTERN_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, end, kind in sorted(matches)
    ]


def _make_github_token(body):
    checksum = zlib.crc32(body.encode())
    return f"ghp_{body}" + "".join(
        secrets.BASE62[checksum // 62**power % 62] for power in reversed(range(6))
    )


def test_prefiltered_scan_matches_plain_regex_search(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "Q7" * 4,
    ]
    parts += ["é😀", "c0ffee" * 2, "F"]
    texts = [
        *EDGE_CASE_TEXTS,
        "f" * 50_000,
        *("".join(rng.choices(parts, k=40)) for _ in range(1500)),
    ]
    rows = collect_and_check(
        secrets.scan_secrets(documents(spark, texts), secrets.PATTERN_RULES)
    )
    assert [row["secrets"] for row in rows] == [
        _reference_find_secrets(text) for text in texts
    ]
    assert {span["kind"] for row in rows for span in row["secrets"]} == {
        "assign",
        "access",
        "hex",
    }
    assert all(
        row["redacted_text"] == row["text"] for row in rows if not row["secrets"]
    )


def test_redacts_only_secrets_with_valid_checksum(spark):
    token = _make_github_token("MadeUpForThisTestOnlyNotAToken")
    texts = {
        f"ü {token} ü": "ü [service_token] ü",
        token.replace("Test", "Tset"): None,
        "pay 4111 1111 1111 1111 now": "pay [card] now",
        "pay 4111111111111112 now": None,
        f"token = '{'ab12' * 10}'!": "token = '[assign]'!",
        "token: token: long-enough": None,
    }
    rows = collect_and_check(secrets.scan_secrets(documents(spark, texts)))
    assert [row["redacted_text"] for row in rows] == [
        redacted or text for text, redacted in texts.items()
    ]


def test_bech32_checksum_accepts_spec_test_vector():
    example = "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    assert secrets.has_bech32_checksum(example.upper())
    assert not secrets.has_bech32_checksum(example.replace("9x8", "8x9"))


def test_handles_duplicate_rows_and_empty_input(spark):
    docs = documents(spark, ["secret=abcdef"] * 2, [None, None])
    assert [
        row["redacted_text"] for row in collect_and_check(secrets.scan_secrets(docs))
    ] == ["secret=[assign]"] * 2
    assert secrets.scan_secrets(docs.limit(0)).isEmpty()


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql(
        "SELECT 1 AS doc_id, string(unhex('FF')) || ' secret=abcdef' AS text"
    )
    assert secrets.scan_secrets(docs).selectExpr("inline(secrets)").collect() == [
        ("assign", 9, 15)
    ]


def test_report_spans_cover_whole_matches(spark, tmp_path):
    expected = {
        "é😀 Token = 'abcdef'": "assign:3:18",
        f"secret={'ab12' * 6}": "assign:0:31,hex:7:31",
        f"API_KEY: AKIA{'Q7' * 8}": "assign:0:29,access:9:29",
        "token=short": "",
        None: "",
    }
    docs = documents(spark, expected)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_and_check(queries.secret_findings(spark, str(tmp_path)))
    assert [(row["spans"], row["base_sha256"]) for row in rows] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]
    assert (
        collect_and_check(secrets.scan_secrets(docs, whole_matches=True))[0][
            "redacted_text"
        ]
        == "é😀 Token = '[assign]'"
    )
