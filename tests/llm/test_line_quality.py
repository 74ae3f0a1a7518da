"""Test quality rules against a brute-force reference and on synthetic hosts."""

import re
from collections import Counter

from cardwarden.llm.line_quality import (
    METRIC_COLUMNS,
    QualityThresholds,
    clean_documents,
    judge_documents,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    generate_random_strings,
    make_edge_case_texts,
    generate_text,
)


def measures(text):
    text = text or ""
    word_pattern = re.compile("[^\x20\x09-\x0d]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    long_words = ["x" * 40 + "a ", "x" * 40 + "b ", "x" * 8 + " ", "x" * 9 + "\n"]
    texts = (
        make_edge_case_texts()
        + generate_random_strings(60, ["a ", "b ", "A ", "\n"])
        + generate_random_strings(30, long_words, 12)
    )
    assert collect_sorted_by_id(
        judge_documents(make_documents_df(spark, texts)), *METRIC_COLUMNS
    ) == list(map(measures, texts))


def test_base_rules_pass_at_exact_threshold(spark):
    repetitive_text = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        generate_text(3, 49),
        generate_text(4, 50),
        repetitive_text,
        repetitive_text.replace(generate_text(2, 30), generate_text(2, 29)),
        None,
    ]
    result = judge_documents(make_documents_df(spark, texts))
    assert collect_sorted_by_id(result, "base_failed") == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert collect_sorted_by_id(result, "kept") == [False, True, True, False, False]


def test_removes_lines_above_host_frequency_threshold(spark):
    footers = [
        "Visit us in 2023!",
        "visit  US in 1999",
        "Visit us, in 2024.",
        "VISIT US IN 0000",
    ]
    bodies = [generate_text(n, 60) for n in range(7)]
    texts = [
        f"{footers[n % 4]}\n\n{body}\n---\n{footers[0]}"
        for n, body in enumerate(bodies)
    ]
    docs = make_documents_df(spark, texts, sources=[None] * 4 + ["small"] * 3)
    assert (
        collect_sorted_by_id(judge_documents(docs), "removed_lines")
        == [[0, 4]] * 4 + [[]] * 3
    )
    expected_texts = [f"\n{body}\n---" for body in bodies[:4]] + texts[4:]
    assert collect_sorted_by_id(clean_documents(docs), "text", "n_chars") == [
        (text, len(text)) for text in expected_texts
    ]
    lenient_result = judge_documents(docs, QualityThresholds(line_share=1.0))
    assert collect_sorted_by_id(lenient_result, "removed_words") == [0] * 7


def test_rejects_mostly_boilerplate_documents_but_keeps_exact_duplicates(spark):
    boilerplate = generate_text(0, 40)
    texts = [
        f"{boilerplate}\n{generate_text(num_words, num_words)}"
        for num_words in (10, 39, 40, 41)
    ] + [generate_text(9, 80)] * 20
    docs = make_documents_df(spark, texts)
    assert (
        collect_sorted_by_id(judge_documents(docs), "depleted")
        == [True, True] + [False] * 22
    )
    assert collect_sorted_by_id(clean_documents(docs), "doc_id") == list(range(2, 24))


def test_removes_line_shared_by_all_documents_of_large_host(spark):
    texts = [f"{generate_text(n, 50)}\nall rights reserved" for n in range(1500)]
    result = judge_documents(make_documents_df(spark, texts))
    assert set(collect_sorted_by_id(result, "removed_words", "kept")) == {(3, True)}
