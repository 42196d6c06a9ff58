"""Heuristic quality filtering with threshold rules compiled into a single projection.

All rules are row-level built-in expressions, so the operator needs no shuffle or Python worker and
also supports streaming DataFrames.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.llm.support.corpus import let, with_struct_fields
from landledger.llm.support.words import WORD_PATTERN, split_words

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it of on or that the this to was with
    auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au dans de des du en est et la le les pour que qui sur un une
    con de del el en es la las los no para por que se un una y
    """.split())

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
REPEAT_WINDOW = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_non_letters",
    "n_stop_words",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """Require ``count``, optionally divided by ``per``, to be between ``low`` and ``high``.

    Both bounds are inclusive. The rule is skipped if the text has fewer than ``from_words`` words
    or its ``per`` count is 0.
    """

    name: str
    count: str
    per: str | None = None
    low: float = -inf
    high: float = inf
    from_words: int = 0

    def __post_init__(self) -> None:
        unknown = {self.count, self.per} - {*COUNT_COLUMNS, None}
        if unknown:
            raise ValueError(
                f"Rule {self.name} uses {sorted(unknown)}; the counts are {COUNT_COLUMNS}"
            )

    def is_broken(self, counts: Column) -> Column:
        value = F.try_divide(
            counts[self.count], counts[self.per] if self.per else F.lit(1)
        )
        return (counts["n_words"] >= self.from_words) & ~value.between(
            self.low, self.high
        )


TOO_SHORT = Rule("too_short", "n_words", low=10)
REPEATED_PHRASES = Rule("repeated_phrases", "n_repeat_words", "n_words", high=0.2)
RULES = (
    TOO_SHORT,
    Rule("word_length", "word_chars", "n_words", low=3, high=12),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("capitals", "n_capitals", "word_chars", high=0.4),
    Rule("few_letters", "n_non_letters", "word_chars", high=0.4),
    Rule("few_stop_words", "n_stop_words", "n_words", low=0.03, from_words=50),
    Rule("stuttering", "n_echo_words", "n_words", high=0.3),
    REPEATED_PHRASES,
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9, from_words=50),
    Rule("cut_off_lines", "n_ellipsis_lines", "n_lines", high=0.3, from_words=50),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``failed_rules`` (rule names) and ``kept`` (true if none failed).

    Lines are split on line feeds and counted only if they contain a word. ``n_dup_lines`` counts
    duplicates of an earlier line, ``n_echo_words`` counts words equal to the previous word, and
    ``n_repeat_words`` counts words covered by a 5-gram that repeats within the text. Stop words
    match in lower, title and upper case.

    Rows are evaluated independently, including duplicates and rows without an id. Null and empty
    texts have all-zero counts and therefore fail ``too_short``.
    """

    def evaluate_rules(counts: Column) -> Column:
        rule_names = [F.when(rule.is_broken(counts), rule.name) for rule in rules]
        failed_rules = F.array_compact(F.array(*rule_names).cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    text = F.coalesce("text", F.lit(""))
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    tokenized = F.struct(
        split_words(text).alias("words"), non_blank_lines.alias("lines")
    )
    counts = let(
        tokenized,
        lambda parts: _compute_counts(text, parts["words"], parts["lines"], stop_words),
    )
    return with_struct_fields(
        docs, let(counts, evaluate_rules), [*COUNT_COLUMNS, "failed_rules", "kept"]
    )


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_variants = sorted(
        {form for w in stop_words for form in (w.lower(), w.title(), w.upper())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(UPPERCASE_PATTERN)),
        "n_non_letters": F.regexp_count(text, F.lit(NON_LETTER_PATTERN)),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_echo_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
        ),
    }
    return F.struct(*[counts[name].cast("long").alias(name) for name in COUNT_COLUMNS])


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Most texts have none, so a hash set check skips the sort."""
    # Avoid slice: inside a lambda it would copy the whole word array for each window.
    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
        lambda start: F.concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        ),
    )

    def count_repeats(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows, lambda w, i: F.struct(w.alias("phrase"), i.alias("start"))
        )
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(indexed_windows), _count_words_in_duplicate_windows)
        )

    return F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(
        let(ngrams, count_repeats)
    )


def _count_words_in_duplicate_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows. ``windows`` must be sorted by phrase."""

    def is_duplicate(window: Column, i: Column) -> Column:
        prev_window = F.get(windows, i - 1)
        next_window = F.get(windows, i + 1)
        return (window["phrase"] == prev_window["phrase"]) | (
            window["phrase"] == next_window["phrase"]
        )

    covered_positions = F.transform(
        F.filter(windows, is_duplicate),
        lambda window: F.sequence(window["start"], window["start"] + REPEAT_WINDOW - 1),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))
