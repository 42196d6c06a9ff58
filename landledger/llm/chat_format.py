"""Convert conversations to training examples using prefix-target expansion.

Each assistant turn produces one example, in which all earlier turns are context and only that
reply is trainable. Output size is therefore quadratic in conversation length.
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_BLOCK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``begin``, role, ``say``, text, ``end`` and a line feed.

    To prevent marker injection, the ``<`` of any marker in a role or text is escaped as ``&lt;``.
    An ``&`` that would be parsed as an escape sequence becomes ``&amp;``. Nothing else is escaped.
    """

    begin: str = "<turn>"
    say: str = "<say>"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = set(astuple(self))
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>&]+>", marker) for marker in markers
        ):
            raise ValueError(
                "A template needs three different markers of the form <name>"
            )

    def escape(self, text: Column) -> Column:
        marker_pattern = "|".join(re.escape(marker[1:]) for marker in astuple(self))
        amp_escaped = F.regexp_replace(text, "&(?=lt;|amp;)", "&amp;")
        return F.regexp_replace(amp_escaped, f"<(?={marker_pattern})", "&lt;")

    def unescape(self, text: Column) -> Column:
        return F.replace(
            F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
        )

    def heading(self, role: Column) -> Column:
        """Return the prefix that precedes a turn's text."""
        return F.concat(F.lit(self.begin), self.escape(role), F.lit(self.say))

    @property
    def closing(self) -> str:
        """The suffix that follows a turn's text."""
        return f"{self.end}\n"

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with their original ``role`` and ``text``."""
        turn_pattern = F.lit(
            "(?s){}(.*?){}(.*?){}".format(*map(re.escape, astuple(self)))
        )
        roles, texts = (
            F.transform(
                F.regexp_extract_all(formatted, turn_pattern, group), self.unescape
            )
            for group in (1, 2)
        )
        return F.zip_with(
            roles, texts, lambda r, t: F.struct(r.alias("role"), t.alias("text"))
        )


DEFAULT_TEMPLATE = ChatTemplate()


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    target_role: str = "assistant",
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per reply.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text``, and a loss mask given as the
    code point range ``[loss_start, loss_end)``. ``is_complete`` flags the example that contains the
    full conversation. If it does not end with a reply, its mask is empty and ``trainable`` is
    false; it is still emitted so that no turn is dropped.

    A null role or text is treated as empty. Null turn numbers sort last, and duplicate turn numbers
    are all kept, ordered by role and then text. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored. Each conversation becomes a single string, so it must fit in one row.
    """
    turn_struct = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def render_turn(turn: Column) -> Column:
        body = template.escape(turn["text"])
        is_reply = turn["role"] == target_role
        return F.struct(
            F.concat(
                template.heading(turn["role"]), body, F.lit(template.closing)
            ).alias("text"),
            F.when(is_reply, F.length(body)).otherwise(0).alias("loss_chars"),
            is_reply.alias("is_reply"),
        )

    conversations = turns.groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(turn_struct)), render_turn).alias(
            "turns"
        ),
        F.count("*").cast("int").alias("all_turns"),
    )
    last_turn = F.element_at("turns", F.col("n_turns"))
    is_complete = F.col("n_turns") == F.col("all_turns")
    return (
        _explode_prefixes(conversations)
        .where(last_turn["is_reply"] | is_complete)
        .withColumn("text", F.concat_ws("", F.slice("turns.text", 1, F.col("n_turns"))))
        .withColumn("loss_end", F.length("text") - len(template.closing))
        .select(
            "conv_id",
            "n_turns",
            "text",
            (F.col("loss_end") - last_turn["loss_chars"]).alias("loss_start"),
            "loss_end",
            last_turn["is_reply"].alias("trainable"),
            is_complete.alias("is_complete"),
        )
    )


def digest_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Aggregate examples into one digest row per conversation, for reconciliation with the source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover all text in the loss masks, unescaped and in order.

    A conversation with no reply gets the empty string's hash as its ``loss_sha256``. Examples with
    a null ``conv_id`` form one conversation, and a duplicate example contributes its reply again.
    Other columns are ignored.
    """
    loss_text = F.substr(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    reply = F.struct("n_turns", template.unescape(loss_text).alias("text"))
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return (
        examples.withColumn(
            "turns", F.when(F.col("is_complete"), template.parse(F.col("text")))
        )
        .groupBy("conv_id")
        .agg(
            F.max(F.array_size("turns")).cast("long").alias("n_turns"),
            F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
            F.concat_ws("", F.sort_array(F.collect_list(reply))["text"]).alias(
                "loss_text"
            ),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count_if("trainable").alias("n_examples"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("loss_text").cast("long").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_examples",
        )
    )


def _explode_prefixes(conversations: DataFrame) -> DataFrame:
    """Emit one row per prefix length ``n_turns``, spreading long conversations across tasks."""
    block_starts = F.sequence(F.lit(1), "all_turns", F.lit(TURNS_PER_BLOCK))
    return (
        conversations.withColumn("block_start", F.explode(block_starts))
        .withColumn(
            "turns", F.slice("turns", 1, F.col("block_start") + TURNS_PER_BLOCK - 1)
        )
        .repartition("conv_id", "block_start")
        .withColumn("n_turns", F.explode(F.sequence("block_start", F.size("turns"))))
    )
