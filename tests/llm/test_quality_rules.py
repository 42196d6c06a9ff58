"""Tests for quality rules: hand-computed counts, rule thresholds, and a plan without Python UDFs."""

import re
from collections import Counter
from itertools import pairwise
from random import Random
from unicodedata import category

import pytest

from landledger.llm.quality_rules import (
    COUNT_COLUMNS,
    RULES,
    STOP_WORDS,
    Rule,
    apply_quality_rules,
)
from landledger.llm.queries import quality_verdicts
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    collect_with_edge_case_columns,
    make_corpus,
    make_random_text,
    read_sample_rows,
    with_edge_case_columns,
    split_on_whitespace,
)

CLEAN_WORDS = [
    "the" if n % 5 == 0 else f"wo{chr(97 + n % 26)}{chr(97 + n // 26)}d"
    for n in range(100)
]
LINES = [" ".join(CLEAN_WORDS[i : i + 10]) for i in range(0, 100, 10)]

# For each rule, one synthetic text just within its threshold and one just beyond it.
BOUNDARY_CASES = {
    "too_short": [" ".join(CLEAN_WORDS[:n]) for n in (10, 9)],
    "word_length": [
        " ".join(w.ljust(12, "x") for w in CLEAN_WORDS[:20]) + suffix
        for suffix in ("", "x")
    ],
    "symbols": [" ".join(CLEAN_WORDS) + "#" * n for n in (10, 11)],
    "capitals": [
        " ".join(CLEAN_WORDS)[:n].upper() + " ".join(CLEAN_WORDS)[n:]
        for n in (224, 225)
    ],
    "few_letters": [" ".join(CLEAN_WORDS) + "1" * n for n in (306, 307)],
    "few_stop_words": [
        " ".join(CLEAN_WORDS).replace("the", "tho", n) for n in (17, 18)
    ],
    "stuttering": [" ".join(CLEAN_WORDS[:n] + ["ah"] * 4) for n in (6, 5)],
    "repeated_phrases": [" ".join(CLEAN_WORDS[:n] + CLEAN_WORDS[:5]) for n in (45, 44)],
    "repeated_lines": [" ".join(CLEAN_WORDS) + "\nread more" * n for n in (3, 4)],
    "bullet_lines": [prefix + "\n- ".join(LINES) for prefix in ("", "- ")],
    "cut_off_lines": ["\n".join(LINES).replace("\n", "…\n", n) for n in (3, 4)],
}


def test_counts_match_hand_computed_values(spark):
    text = "a b c d e f\n \n- The thé… \na b c d e f\n \nx x <#1>\x0ba b c d e"
    expected = {
        "n_words": 23,
        "word_chars": 31,
        "n_symbols": 3,
        "n_capitals": 1,
        "n_non_letters": 6,
        "n_stop_words": 4,
        "n_echo_words": 1,
        "n_repeat_words": 17,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_bullet_lines": 1,
        "n_ellipsis_lines": 1,
    }
    counts_df = apply_quality_rules(make_corpus(spark, [(1, text)])).select(
        *COUNT_COLUMNS
    )
    assert counts_df.first().asDict() == expected


def test_each_rule_passes_at_threshold_and_fails_beyond_it(spark):
    texts = [text for rule in RULES for text in BOUNDARY_CASES[rule.name]]
    result = apply_quality_rules(make_corpus(spark, enumerate(texts)))
    failed_rules = dict(collect_sorted_rows(result, "text", "failed_rules"))
    for name, (passing_text, failing_text) in BOUNDARY_CASES.items():
        assert (
            failed_rules[passing_text] == [] and name in failed_rules[failing_text]
        ), name


def test_custom_rules_and_stop_words(spark):
    docs = make_corpus(spark, [(1, "og så videre"), (2, "and so on")])
    rules = [Rule("foreign", "n_stop_words", "n_words", low=0.3)]
    assert collect_sorted_rows(
        apply_quality_rules(docs, rules, ["og"]).where("kept"), "doc_id"
    ) == [(1,)]
    assert apply_quality_rules(docs, []).where("kept").count() == 2
    with pytest.raises(ValueError):
        Rule("typo", "n_wrods")


def test_handles_edge_case_rows(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(Random(1), 100_000, vocabulary=12),
        "la " * 50_000,
        "a a a a a a",
    ]
    make_corpus(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    data_dir = str(tmp_path)
    assert_matches_statement(
        quality_verdicts(spark, data_dir), "quality_verdicts", data_dir
    )

    rows = [(1, None), (2, LINES[0]), (2, LINES[0]), (None, LINES[0])]
    result = apply_quality_rules(
        with_edge_case_columns(make_corpus(spark, rows), "KEPT", "n_words")
    )
    verdicts = collect_with_edge_case_columns(result, "doc_id", "kept")
    assert verdicts == [(1, False), (2, True), (2, True), (None, True)]


def test_query_matches_sql_with_single_scan_and_no_python_udfs(
    spark, many_runs_dir, capsys
):
    result = quality_verdicts(spark, many_runs_dir)
    result.explain("formatted")
    plan_operators = set(
        re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)
    )
    assert plan_operators == {"Scan", "ColumnarToRow", "Project"}
    assert_matches_statement(result, "quality_verdicts", many_runs_dir)

    kept_by_id = dict(collect_sorted_rows(result, "doc_id", "kept"))
    labels = read_sample_rows(many_runs_dir, "labels", "doc_id", "quality")
    assert sum(
        kept_by_id[doc_id] == quality for doc_id, quality in labels
    ) > 0.95 * len(labels)


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    characters = "".join(words)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    normalized_words = [
        word.lower()
        for word in words
        if word in (word.lower(), word.title(), word.upper())
    ]
    return {
        "n_words": len(words),
        "word_chars": len(characters),
        "n_symbols": sum(character in "#*$%&|<>" for character in characters),
        "n_capitals": sum(category(character) == "Lu" for character in characters),
        "n_non_letters": sum(
            category(character)[0] not in "LM" for character in characters
        ),
        "n_stop_words": sum(word in STOP_WORDS for word in normalized_words),
        "n_echo_words": sum(word == previous for previous, word in pairwise(words)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_bullet_lines": sum(bool(re.match(r"\s*[-*•‣◦]\s", line)) for line in lines),
        "n_ellipsis_lines": sum(line.rstrip().endswith(("...", "…")) for line in lines),
    }


def test_query_matches_python_reference(spark, many_runs_dir):
    output_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    expected = []
    for doc_id, text in read_sample_rows(many_runs_dir):
        counts = reference_counts(text) | {None: 1}
        applicable_rules = [
            r for r in RULES if counts["n_words"] >= r.from_words and counts[r.per]
        ]
        failed_rules = [
            r.name
            for r in applicable_rules
            if not r.low <= counts[r.count] / counts[r.per] <= r.high
        ]
        base_failed = (
            counts["n_words"] < 10 or 5 * counts["n_repeat_words"] > counts["n_words"]
        )
        verdict = base_failed, not failed_rules, ",".join(failed_rules)
        expected.append((doc_id, *[counts[name] for name in output_columns], *verdict))
    assert collect_sorted_rows(quality_verdicts(spark, many_runs_dir)) == expected
