"""Test license detection against a brute-force phrase search and on edited notices."""

import re
import string

import pytest

from cardwarden.llm.jobs import license_report
from cardwarden.llm.license_scan import find_licenses
from cardwarden.llm.license_templates import NOTICES, LicenseTemplate
from tests.llm.corpus import (
    write_documents_dataset,
    collect_sorted_by_id,
    make_documents_df,
    generate_random_strings,
    make_edge_case_texts,
    generate_text,
)

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
TEXT_FRAGMENTS = [
    *(
        "GNU General ",
        "general ",
        "Public ",
        "public-license ",
        "License",
        "LICENSE.",
        "Apache\n",
    ),
    *("MIT ", "MİT ", "cc ", "CC_", "by ", "by", "é", "\xa0", "2", ", "),
]


def plain_report(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def test_report_matches_brute_force_search(spark, tmp_path):
    texts = [
        *make_edge_case_texts(),
        *generate_random_strings(500, TEXT_FRAGMENTS, 30),
        "cc by " * 5000,
        "mit",
        "license",
    ]
    report = collect_sorted_by_id(
        license_report(
            spark, write_documents_dataset(make_documents_df(spark, texts), tmp_path)
        )
    )
    assert [row[1:6] for row in report] == list(map(plain_report, texts))
    assert all(
        any(label in row.base_labels for row in report) for label in PHRASES.values()
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == bool(row.labels)


def test_detects_notice_when_edits_shift_word_alignment(spark):
    edited = (
        NOTICES["bsd"]
        .replace("binary forms,", "in any binary form")
        .replace("above ", "")
    )
    shuffled = " ".join(sorted(NOTICES["bsd"].split()))
    texts = [
        f"{generate_text(1, 20)} {edited} {generate_text(2, 20)}",
        shuffled,
        NOTICES["bsd"][:90],
        edited * 2,
    ]
    matches_by_doc = collect_sorted_by_id(
        find_licenses(make_documents_df(spark, texts)), "licenses"
    )
    num_words = len(edited.split())
    assert [
        [(match.label, match.start, match.end) for match in matches]
        for matches in matches_by_doc
    ] == [
        [("bsd", 20, 20 + num_words)],
        [],
        [],
        [("bsd", 0, num_words), ("bsd", num_words, 2 * num_words)],
    ]
    assert 0.9 < matches_by_doc[0][0].score < 1


def test_each_notice_matches_only_its_own_label(spark):
    matches_by_doc = collect_sorted_by_id(
        find_licenses(make_documents_df(spark, list(NOTICES.values()))), "licenses"
    )
    assert [
        {(match.label, match.score) for match in matches} for matches in matches_by_doc
    ] == [{(label, 1.0)} for label in NOTICES]


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="needs 2 words"):
        find_licenses(
            make_documents_df(spark, ["text"]), [LicenseTemplate("gpl", "GPL")]
        )
