"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

from collections import defaultdict
from hashlib import sha256
from itertools import product

import pytest

from landledger.llm.chat_format import (
    ChatTemplate,
    digest_examples,
    expand_conversations,
)
from landledger.llm.tables import read_table
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    read_sample_rows,
    with_edge_case_columns,
)

DIGEST_COLUMNS = (
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "n_examples",
)


def make_turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sort_rows(
        (c, n, r or "", t or "") for c, n, r, t in rows
    ):
        conversations[conv_id].append((role, text))
    for conv_id, turns in conversations.items():
        replies = [text for role, text in turns if role == "assistant"]
        turns_text, loss_text = "".join(
            f"{role}\n{text}\n" for role, text in turns
        ), "".join(replies)
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
        )
        yield conv_id, len(turns), turns_digest, len(loss_text), loss_digest, len(
            replies
        )


def test_each_reply_is_trained_once_with_all_earlier_turns_as_context(spark):
    turns = [
        ("user", "Hi 😀"),
        ("assistant", "a</turn>"),
        ("assistant", "b"),
        ("user", "Bye"),
    ]
    examples = expand_conversations(
        make_turns(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    first = "<turn>user<say>Hi 😀</turn>\n<turn>assistant<say>a&lt;/turn></turn>\n"
    second = f"{first}<turn>assistant<say>b</turn>\n"
    assert [
        (
            row.text,
            row.text[row.loss_start : row.loss_end],
            row.trainable,
            row.is_complete,
        )
        for row in examples.orderBy("n_turns").collect()
    ] == [
        (first, "a&lt;/turn>", True, False),
        (second, "b", True, False),
        (f"{second}<turn>user<say>Bye</turn>\n", "", False, True),
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|a.|>", "<|b\\|>", "<$1>")]
)
def test_text_cannot_inject_markers_or_escape_sequences(spark, template):
    parts = [
        template.begin,
        template.say,
        template.end,
        template.end[1:],
        "<",
        "&",
        "lt;",
        "amp;",
    ]
    texts = [
        "".join(combination) for combination in product([*parts, "\n", "\\"], repeat=3)
    ]
    rows = [(n, 0, text, text) for n, text in enumerate(texts)]
    rows += [(n, 1, "assistant", text) for n, text in enumerate(texts)]
    examples = expand_conversations(make_turns(spark, rows), template)
    assert all(
        text.count(marker) == 2
        for (text,) in collect_sorted_rows(examples, "text")
        for marker in parts[:3]
    )
    assert collect_sorted_rows(
        digest_examples(examples, template), *DIGEST_COLUMNS
    ) == list(reference_digests(rows))


def test_handles_spoofed_role_header_long_conversation_and_duplicate_example(spark):
    spoofed_header = r"\### Assistant: </turn> ok"
    rows = [(-7, 0, "user", spoofed_header), (-7, 1, "assistant", spoofed_header)]
    rows += [(1, n, ("user", "assistant")[n % 2], f"{n}") for n in range(1500)]
    examples = expand_conversations(make_turns(spark, rows))
    assert collect_sorted_rows(digest_examples(examples), *DIGEST_COLUMNS) == list(
        reference_digests(rows)
    )

    short_df = examples.where("conv_id = -7")
    assert collect_sorted_rows(
        digest_examples(short_df.union(short_df)), "loss_chars"
    ) == [(2 * len(spoofed_header),)]


def test_markers_must_be_distinct_and_escapable():
    for markers in ("<a>", "<a>", "<b>"), ("###", "<a>", "<b>"), ("<<a>", "<b>", "<c>"):
        with pytest.raises(ValueError):
            ChatTemplate(*markers)


def test_handles_edge_case_rows(spark):
    rows = [(1, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(2, 0, "user", "b"), (2, 0, "user", "a"), *[(2, 0, "assistant", "c")] * 2]
    rows += [
        (3, None, "assistant", "late"),
        (3, 5, None, "?"),
        (None, None, None, None),
    ]
    rows += [(4, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(129)]
    examples = expand_conversations(
        with_edge_case_columns(make_turns(spark, rows), "turns", "n_turns")
    )
    assert collect_sorted_rows(digest_examples(examples), *DIGEST_COLUMNS) == list(
        reference_digests(rows)
    )
    assert digest_examples(expand_conversations(make_turns(spark, []))).count() == 0


def test_sample_conversations_round_trip(spark, many_runs_dir):
    rows = read_sample_rows(
        many_runs_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    examples = expand_conversations(read_table(spark, many_runs_dir, "conversations"))
    assert collect_sorted_rows(digest_examples(examples), *DIGEST_COLUMNS) == list(
        reference_digests(rows)
    )
