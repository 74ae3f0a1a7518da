"""Test PII detection against a reference regex scan. All addresses and numbers are synthetic."""

import hashlib
import re

from cardwarden.llm.jobs import pii_report
from cardwarden.llm.pii import find_pii, redact_pii
from tests.llm.corpus import (
    write_documents_dataset,
    collect_sorted_by_id,
    make_documents_df,
    generate_random_strings,
    make_edge_case_texts,
)

# Synthetic fragments that combine into PII-like strings.
TEXT_FRAGMENTS = [
    *(
        "a",
        "bob",
        "@",
        "@x.org",
        ".",
        ".",
        "-",
        "_",
        "+",
        "+1 ",
        " ",
        "(",
        ")",
        "é",
        "🙂",
        "\n",
    ),
    *(
        "1",
        "25",
        "255",
        "256",
        "000",
        "10.0.",
        "4111",
        "1111",
        "4111111111111111",
        " order ",
    ),
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits):
    checksum_terms = (
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(reversed(digits))
    )
    return sum(checksum_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and is_luhn_valid(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    return ",".join(
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_pii_report_matches_reference_scan(spark, tmp_path):
    fast_edge_cases = [
        text for text in make_edge_case_texts() if "a" * 1000 not in (text or "")
    ]
    texts = [
        *fast_edge_cases,
        *generate_random_strings(1500, TEXT_FRAGMENTS, 30),
        "a@b.c_d@e.f",
        "🙂 a@b.c " * 20_000,
    ]
    report = collect_sorted_by_id(
        pii_report(
            spark, write_documents_dataset(make_documents_df(spark, texts), tmp_path)
        )
    )
    assert len(report) == len(texts)
    assert all(
        sum(row[f"n_{kind}"] > 0 for row in report) > 10 for kind in REFERENCE_RULES
    )
    for row, expected_spans in zip(report, map(plain_spans, texts)):
        assert row.spans.startswith(expected_spans)
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row[1:5] == tuple(expected_spans.count(kind) for kind in REFERENCE_RULES)


def test_long_repetitive_text_does_not_overflow_or_hang(spark):
    texts = ["7" * 10**6, "a" * 10**6, "1 " * 10**5]
    texts += ["x@" + "a." * 10**5 + "b", "0" * 10**5 + ".1.1.1"]
    spans_per_doc = collect_sorted_by_id(
        find_pii(make_documents_df(spark, texts)), "pii"
    )
    assert [[span.kind for span in spans] for spans in spans_per_doc] == [
        [],
        [],
        [],
        ["email"],
        ["ip"],
    ]


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "IBAN: GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN: GB83WEST12345698765432": [],
        "4111 1111 1111 1111": [("card", 0.7)],
        "4111 1111 1111 1111 is my Card": [("card", 1.0)],
        "order 4111 1111 1111 1111": [("card", 0.4)],
        "card" + " " * 50 + "4111 1111 1111 1111": [("card", 0.7)],
        "card 4111 1111 1111 1112": [],
        "part 123-45-6789": [],
        "SSN 123-45-6789": [("ssn", 0.6)],
        "SSN 000-45-6789": [],
        "call (212) 555-0100": [("local_phone", 0.6)],
    }
    spans_per_doc = collect_sorted_by_id(
        find_pii(make_documents_df(spark, list(expected))), "pii"
    )
    assert [
        [(span.kind, span.score) for span in spans] for spans in spans_per_doc
    ] == list(expected.values())


def test_redaction_masks_overlapping_spans_once(spark):
    docs_df = make_documents_df(
        spark, ["🙂 10.0.0.1 or bob@10.0.0.2!", "clean", "", None]
    )
    assert collect_sorted_by_id(redact_pii(docs_df), "text") == [
        "🙂 [ip] or [email]!",
        "clean",
        "",
        None,
    ]


def test_pii_report_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = (
        pii_report(spark, sample_dir("sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
