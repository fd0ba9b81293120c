"""PII detection: match candidate spans with regexes, validate them, and adjust their scores using context words."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from stepfree.llm.documents import sanitize_text, with_arrow_columns

MIN_SCORE = 0.5

# Context window around a span, in characters, and the score adjustments for context words found in it.
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
CUE_BONUS, DOUBT_PENALTY = 0.35, 0.2

# Words suggesting that a value is sample data or a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "dummy example invoice isbn order placeholder sample serial sku test tracking version".split()
)

LETTERS = regex.compile(r"\p{L}+")
NON_DIGIT = regex.compile(r"[^0-9]")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    ``pattern`` finds leftmost, non-overlapping candidates. A candidate that fails ``is_valid`` is dropped and its
    substrings are not rescanned. ``hint`` is a cheap RE2 prefilter that must match every text containing a match.
    ``score`` is the base score of a validated span, and ``cues`` are the context words that boost it.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    cues: str
    is_valid: Callable[[str], bool] = bool


def passes_luhn(digits: str) -> bool:
    """Check that the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card(span: str) -> bool:
    """Check that the span has 14 to 19 digits and passes the Luhn check."""
    digits = NON_DIGIT.sub("", span)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone(span: str) -> bool:
    """Check that the span has 10 to 15 digits."""
    return 10 <= len(NON_DIGIT.sub("", span)) <= 15


def is_ipv4(span: str) -> bool:
    """Check that no octet exceeds 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") for octet in span.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(span: str) -> bool:
    """Check for a valid IPv6 address with at least three groups, which excludes slices such as ``1::2``."""
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return sum(map(bool, span.split(":"))) >= 3


def is_iban(span: str) -> bool:
    """Check that the span has 15 to 34 non-space characters and a valid IBAN mod-97 checksum."""
    compact = span.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def is_french_social_number(span: str) -> bool:
    """Check that the 13 digits of a French NIR are followed by the correct mod-97 control key."""
    digits = NON_DIGIT.sub("", span)
    return 97 - int(digits[:13]) % 97 == int(digits[13:])


def is_us_social_number(span: str) -> bool:
    """Check that the SSN's area, group and serial numbers are in valid ranges."""
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# (*SKIP) does not affect the matches. It avoids rescanning a long run of letters or digits from every position.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "@",
        0.9,
        "contact email mail",
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]+){3}",
        r"\d\.\d+\.\d",
        0.7,
        "address client host ip login",
        is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        r"(\d[ -]?){14}",
        0.8,
        "amex card credit mastercard visa",
        is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+\d",
        0.75,
        "call fax mobile phone tel",
        is_phone,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?:[A-Z0-9]{1,3}| [0-9][A-Z0-9]{0,2})?\b",
        r"[A-Z]{2}\d\d",
        0.85,
        "account bank iban transfer",
        is_iban,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        r":[0-9A-Fa-f]*:",
        0.6,
        "address client host ip ipv login",
        is_ipv6,
    ),
    Recognizer(
        "fr_nir",
        r"\b[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
        r"(\d ?){15}",
        0.55,
        "insee nir sécu sécurité sociale",
        is_french_social_number,
    ),
    Recognizer(
        "us_ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        r"\d-\d\d-\d",
        0.35,
        "security social ssn taxpayer",
        is_us_social_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+]|[0-9][ .-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9](?:[ .][0-9]{2}){4})\b",
        r"\d\d[ .-]\d\d",
        0.35,
        "call fax mobile phone portable tel tél téléphone",
    ),
)

SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint, score: double>>, redacted string"


def find_personal_data(
    docs_df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add the PII ``spans`` scoring at least ``min_score``, and ``redacted`` text with placeholders like ``<EMAIL>``.

    Span offsets are in code points and end-exclusive. Spans are sorted by start, then by recognizer order.
    Spans of different kinds may overlap; they are merged for redaction and use the first span's kind. At the default
    ``min_score``, negative context cannot suppress a validated email, ip, card or phone. Null or empty text yields
    no spans and an empty ``redacted`` value. Reads only the text, row by row, in time linear in its length.
    """

    def detect_and_redact(texts: pa.Array) -> dict:
        strings = texts.to_pylist()
        spans = [[] for _ in range(len(texts))]
        for recognizer in recognizers:
            for row in np.flatnonzero(pc.match_substring_regex(texts, recognizer.hint)):
                spans[row] += (
                    span
                    for span in _find_valid_matches(strings[row], recognizer)
                    if span["score"] >= min_score
                )
        for row_spans in spans:
            row_spans.sort(key=lambda span: span["start"])
        return {"spans": spans, "redacted": list(map(_redact_spans, strings, spans))}

    return with_arrow_columns(docs_df, SCHEMA, detect_and_redact, sanitize_text())


def _find_valid_matches(text: str, recognizer: Recognizer) -> Iterator[dict]:
    for match in regex.finditer(recognizer.pattern, text):
        if recognizer.is_valid(match[0]):
            start, end = match.span()
            context = f"{text[max(start - CONTEXT_BEFORE, 0) : start]} {text[end : end + CONTEXT_AFTER]}"
            words = set(LETTERS.findall(context.lower()))
            has_cue = not words.isdisjoint(recognizer.cues.split())
            has_negative_cue = not words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
            score = (
                recognizer.score
                + CUE_BONUS * has_cue
                - DOUBT_PENALTY * has_negative_cue
            )
            yield {
                "kind": recognizer.kind,
                "start": start,
                "end": end,
                "score": round(min(score, 1.0), 6),
            }


def _redact_spans(text: str, spans: list[dict]) -> str:
    segments, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            segments += text[cursor : span["start"]], f"<{span['kind'].upper()}>"
        cursor = max(cursor, span["end"])
    return "".join([*segments, text[cursor:]])
