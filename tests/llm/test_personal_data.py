"""All addresses and numbers in these tests are synthetic or are published examples of their formats."""

import random
import re
from hashlib import sha256

from stepfree.llm.personal_data import find_personal_data
from stepfree.llm.queries import personal_data_report
from tests.llm.corpus import (
    assert_input_preserved,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def extract_digits(span):
    return [int(character) for character in span if character.isdigit()]


def is_card(span):
    luhn_digits = "".join(
        str(digit * (1 + position % 2))
        for position, digit in enumerate(reversed(extract_digits(span)))
    )
    return (
        14 <= len(extract_digits(span)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 10 <= len(extract_digits(span)) <= 15,
    ),
}


def build_reference_report(doc_id, text):
    matches = [
        (k, m)
        for k, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    serialized_spans = ",".join(
        f"{kind}:{m.start()}:{m.end()}"
        for kind, m in sorted(matches, key=lambda span: span[1].start())
    )
    return (
        doc_id,
        *(sum(k == kind for k, _ in matches) for kind in REFERENCE_PII_RULES),
        sha256(serialized_spans.encode()).hexdigest(),
    )


def findings(spark, *texts):
    return sorted(find_personal_data(documents(spark, enumerate(texts))).collect())


def test_common_pii_types_match_regex_reference(spark, sample_rows, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"0123456789" * 2,
        *"....@@++--  _(é😀",
        "a",
        "b.c",
        "255.",
        "256",
        "test ",
        "4111 1111 1111 1111",
    ]
    rows = [
        *sample_rows,
        *(
            (1000 + index, "".join(rng.choices(fragments, k=80)))
            for index in range(2000)
        ),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        personal_data_report(spark, str(tmp_path)).drop("spans"),
        [build_reference_report(*row) for row in rows],
    )


def test_redacts_only_spans_passing_checksum_and_format_validation(spark):
    expected_redactions = {
        "to GB82 WEST 1234 5698 7654 32 now": "to <IBAN> now",
        "to GB82 WEST 1234 5698 7654 33 now": None,
        "DE89370400440532013000.": "<IBAN>.",
        "😀 4111-1111-1111-1111": "😀 <CARD>",
        "4111-1111-1111-1112": None,
        "n° 1 84 12 76 451 089 46": "n° <FR_NIR>",
        "n° 1 84 12 76 451 089 45": None,
        "2001:db8::8a2e:370:7334 at 12:30:45, x[1::2]": "<IPV6> at 12:30:45, x[1::2]",
        "root@10.0.0.1 or 10.0.0.256": "<EMAIL> or 10.0.0.256",
    }
    assert [row.redacted for row in findings(spark, *expected_redactions)] == [
        redacted or text for text, redacted in expected_redactions.items()
    ]


def test_context_raises_and_lowers_the_score(spark):
    texts = [
        "10.1.2.3",
        "Host 10.1.2.3",
        "version 10.1.2.3",
        "219-09-9999",
        "SSN: 219-09-9999",
        "SSN: 666-09-9999",
    ]
    texts += ["call (555) 555-0100", "(555) 555-0100", f"call{' ' * 60}(555) 555-0100"]
    scores = [[span.score for span in row.spans] for row in findings(spark, *texts)]
    assert scores == [[0.7], [1.0], [0.5], [], [0.7], [], [0.7], [], []]


def test_detects_pii_after_long_character_runs_in_linear_time(spark):
    text = f"{'a' * 500_000} {'7' * 500_000} {'0' * 5000}1.2.3.4 me@example.com"
    assert [span.kind for span in findings(spark, text)[0].spans] == ["ip", "email"]


def test_edge_case_rows_have_no_spans(spark):
    result_df = find_personal_data(
        with_conflicting_columns(documents(spark, edge_case_rows()), "spans")
    )
    assert_input_preserved(result_df, rows := result_df.collect())
    assert all(row.spans == [] and row.redacted == (row.text or "") for row in rows)


def test_empty_input(spark):
    assert findings(spark) == []
