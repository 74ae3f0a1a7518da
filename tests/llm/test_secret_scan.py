"""Test secret scanning against a brute-force regex scan. All credentials are synthetic."""

import hashlib
import random
import re

import pytest

from cardwarden.llm.jobs import secret_report
from cardwarden.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from cardwarden.llm.trigram_index import build_index, search_index
from cardwarden.llm.trigram_query import MATCH_ALL, build_trigram_query
from tests.llm.corpus import (
    write_documents_dataset,
    collect_sorted_by_id,
    make_documents_df,
    generate_random_strings,
    make_edge_case_texts,
)

# Synthetic fragments that combine into credential-like strings.
TEXT_FRAGMENTS = [
    *(
        "token",
        "TOKEN",
        "Api_Key",
        "apikey",
        "passwd",
        "secret",
        "toKen",
        "AKIA",
        "é",
        "🙂",
    ),
    *(
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "0123abcd",
        "deadbeef",
        "ABCDEFG",
        "x-y_z",
        "token=",
    ),
    "AKIA" + "Z" * 13,
]
FAKE_SECRETS = {
    "repository_token": "ghp" + "_" + "Z" * 36,
    "chat_token": "xoxb" + "-" + "Z" * 12,
    "payment_key": "sk_live" + "_" + "Z" * 16,
    "web_token": "eyJZZZZZZZZZ.eyJZZZZZZZZZ.ZZZZZZZZ",
    "bearer": "BEARER " + "Z" * 24,
    "url_password": "://nobody:madeup@",
    "private_key": "-----BEGIN PRIVATE KEY-----\nZZZZ\n-----END PRIVATE KEY-----",
}
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 16),
]


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.every else any)(
        matches_query(term, text) for term in query.terms
    )


def test_secret_report_matches_reference_scan(spark, tmp_path):
    repeated_secrets = "🙂 token=0123456789abcdef " * 5000
    texts = [
        *make_edge_case_texts(),
        *generate_random_strings(400, TEXT_FRAGMENTS, 25),
        repeated_secrets,
        "token=secret: " + "z" * 20,
    ]
    report = collect_sorted_by_id(
        secret_report(
            spark, write_documents_dataset(make_documents_df(spark, texts), tmp_path)
        )
    )
    assert len(report) == len(texts) and sum(row.n_access > 0 for row in report) > 3
    for row, spans in zip(report, map(plain_spans, texts)):
        expected_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.spans == expected_spans
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            expected_spans.count(kind) for kind in ("assign", "access", "hex")
        )


def test_detects_and_redacts_additional_secret_formats(spark):
    texts = [f"﻿🙂 {secret} ﻿end" for secret in FAKE_SECRETS.values()]
    texts += ['a token = "0123456789abcdef0123" b', "nothing", None]
    expected = [f"﻿🙂 [{kind}] ﻿end" for kind in FAKE_SECRETS] + [
        'a [assign]" b',
        "nothing",
        None,
    ]
    ids = [-(2**63), -65, -1, 0, 63, 64, 2**40, 2**41, 2**42, 2**63 - 1]
    docs_df = make_documents_df(spark, texts, ids)
    assert collect_sorted_by_id(redact_secrets(docs_df), "text", "n_chars") == [
        (text, text and len(text)) for text in expected
    ]


def test_only_hex_rule_has_no_required_trigrams():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert build_trigram_query("ab?cd").trigrams() == {"abc", "bcd", "acd"}


@pytest.mark.parametrize(
    "pattern", [r"\p{Lu}abc", "[a[bcd]e]", "abc|.", "(abc)*", "[^a]bc"]
)
def test_unindexable_pattern_falls_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)
    atoms = [
        "a",
        "b",
        "C",
        "ab",
        "abC",
        "[ab]",
        "[^a]",
        ".",
        "(ab|Ca)",
        "(a|bCa)",
        "(?:a[a-c]b)",
    ]
    quantifiers = ["", "", "", "?", "*", "+", "{2}", "{2,}", "{4}", "++"]
    texts = generate_random_strings(300, "abC", 14)
    for _ in range(400):
        pattern = "".join(rng.choice(atoms) + rng.choice(quantifiers) for _ in range(4))
        query = build_trigram_query(pattern)
        assert all(
            matches_query(query, text) for text in texts if re.search(pattern, text)
        ), pattern


def test_search_intersects_postings_and_full_index_supports_new_rules(spark):
    docs_df = make_documents_df(spark, ["aki", "kia", "KIA and Aki", "pin 1234", None])
    index = build_index(docs_df)
    assert search_index(index, {"key": build_trigram_query("AKIA")}).collect() == [
        (2, ["key"])
    ]
    secrets_df = find_secrets(docs_df, [SecretRule("pin", "pin [0-9]{4}")], index)
    assert collect_sorted_by_id(secrets_df, "secrets") == [
        [],
        [],
        [],
        [("pin", 0, 8)],
        [],
    ]


def test_redaction_plan_has_no_python_udf(spark):
    redacted_df = redact_secrets(make_documents_df(spark, ["text"]))
    plan = redacted_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
