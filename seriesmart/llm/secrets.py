"""Detect and redact credentials in text, in a single pass without a shuffle.

An Aho-Corasick automaton searches for the keywords of all rules at once. A rule's regex runs only at positions where
one of its keywords starts, and secrets that include a checksum are reported only if it is valid.

The automaton scans case-folded text with all hexadecimal digits mapped to one character, so that a run of digits
can also serve as a keyword.
"""

import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.arrays import to_struct_array
from seriesmart.llm.tables import expand_struct, pack_docs, unpack_docs
from seriesmart.llm.text import text_udf

FOLDED = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte for byte in range(256)
).lower()
SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# The alphabet and the generator of the Bech32 checksum (BIP 173).
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32(token: str) -> bool:
    """Check that the last six characters are the Base62 CRC-32 of the payload between the prefix and the checksum."""
    body = token.partition("_")[2]
    expected_crc = sum(
        BASE62.index(digit) * 62**power
        for power, digit in enumerate(reversed(body[-6:]))
    )
    return expected_crc == zlib.crc32(body[:-6].encode())


def has_bech32_checksum(key: str) -> bool:
    prefix, _, payload = key.lower().rpartition("1")
    values = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, payload),
    ]
    remainder = 1
    for value in values:
        carry = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            remainder ^= term * (carry >> bit & 1)
    return remainder == 1


def has_luhn_digit(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


class SecretRule(NamedTuple):
    """A secret detection rule. Every match of `pattern` must start with one of the ASCII `keywords`, after folding.

    The secret is capture group `group`. It is reported if it has at least `min_length` characters and passes
    `checksum`.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    group: int = 0
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None


PATTERN_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24),
)
CHECKSUM_RULES = (
    SecretRule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(gh[pousr]|npm)_[A-Za-z0-9]{36}\b",
        checksum=has_crc32,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        checksum=has_bech32_checksum,
    ),
    SecretRule(
        "card",
        ("0" * 15, "0000 0000 0000", "0000-0000-0000"),
        r"\b[2-6](\d{14,15}|\d{3}([ -])\d{4}\2\d{4}\2\d{4})\b",
        checksum=has_luhn_digit,
    ),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = PATTERN_RULES + CHECKSUM_RULES,
    whole_matches: bool = False,
) -> DataFrame:
    """Scan each full text and add `secrets` and `redacted_text`, in which each secret is replaced with `[kind]`.

    A secret is a (`kind`, `start`, `end`) span in code points, with an exclusive end. Spans are sorted by start, then
    by rule order. Each rule takes its leftmost non-overlapping matches and drops those that are too short or fail
    the checksum; secrets of different kinds may overlap. A null or empty text has no secrets and is left unchanged.
    Rows are scanned independently, including duplicates, and an empty input produces no rows.

    With `whole_matches`, a span covers the full regex match, including e.g. the variable name in an assignment.
    In both modes, only the secret itself is redacted.
    """
    return_type = (
        "secrets array<struct<kind string, start int, end int>>, redacted_text string"
    )
    scan_udf = text_udf(partial(_scan_texts, tuple(rules), whole_matches), return_type)
    scanned = pack_docs(docs, expand_struct(scan_udf("text"))).withColumn(
        "redacted_text", F.coalesce("redacted_text", "doc.text")
    )
    return unpack_docs(scanned, "secrets", "redacted_text")


def _fold_to_ascii(text: str) -> str:
    """Fold each code point to a single ASCII character, preserving offsets."""
    return text.encode("ascii", "replace").translate(FOLDED).decode("ascii")


def _scan_texts(
    rules: Sequence[SecretRule], whole_matches: bool, texts: pa.Array
) -> pa.StructArray:
    automaton = ahocorasick.Automaton()
    for rule_index, rule in enumerate(rules):
        for keyword in {_fold_to_ascii(keyword) for keyword in rule.keywords}:
            automaton.add_word(
                keyword, [*automaton.get(keyword, []), (len(keyword), rule_index)]
            )
    automaton.make_automaton()
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def find_matches(text: str) -> Iterator[tuple[int, re.Match]]:
        hits = (
            (last + 1 - length, rule_index)
            for last, entries in automaton.iter(_fold_to_ascii(text))
            for length, rule_index in entries
        )
        last_match_end = [0] * len(rules)
        for start, rule_index in sorted(hits):
            if start >= last_match_end[rule_index] and (
                match := patterns[rule_index].match(text, start)
            ):
                last_match_end[rule_index], rule = match.end(), rules[rule_index]
                secret = match[rule.group]
                if len(secret) >= rule.min_length and (
                    rule.checksum is None or rule.checksum(secret)
                ):
                    yield rule_index, match

    def to_spans(
        matches: list[tuple[int, re.Match]], groups: list[int]
    ) -> list[tuple[str, int, int]]:
        spans = sorted(
            (match.start(groups[rule_index]), rule_index, match.end(groups[rule_index]))
            for rule_index, match in matches
        )
        return [
            (rules[rule_index].kind, start, end) for start, rule_index, end in spans
        ]

    redacted_groups = [rule.group for rule in rules]
    reported_groups = [0] * len(rules) if whole_matches else redacted_groups
    secrets, redacted = [], []
    for text in texts.to_pylist():
        matches = list(find_matches(text))
        secrets.append(to_spans(matches, reported_groups))
        redacted.append(
            _redact(text, to_spans(matches, redacted_groups)) if matches else None
        )
    return to_struct_array(
        secrets=pa.array(secrets, SPANS_TYPE),
        redacted_text=pa.array(redacted, pa.string()),
    )


def _redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
