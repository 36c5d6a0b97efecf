"""Convert a chat event log into training text with a loss mask, using only built-in Spark functions.

Each event has a ``conv_id``, the ``turn`` and ``message_id`` of its message, a sequence number ``seq``, a ``kind``,
a ``role`` and a ``text``. To handle skew, each step groups by the narrowest possible key: first by message, then by
conversation part (a bounded range of turns). Even a conversation with a third of all events is spread over many tasks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.frames import null_to_empty

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
TURNS_PER_PART = 256

_MESSAGE_KEY = ["conv_id", "turn", "message_id"]


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``before_role``, the role, ``before_text``, the text and ``after_text``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    marker or ``reserved`` string. This prevents text from injecting a turn, and ``unescape`` reverses it losslessly.
    """

    before_role: str = "<|role|>"
    before_text: str = "<|text|>"
    after_text: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        start_chars = {"\\", *(token[:1] for token in self.controls)}
        if any(
            len(token) < 2 or token[0] == "\\" or start_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "a control string needs an opening character that stands nowhere else, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.before_role, self.before_text, self.after_text, *self.reserved

    def escape(self, text: Column) -> Column:
        start_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *start_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array with the ``role`` and ``text`` of each turn."""

        def parse_turn(raw_turn: Column) -> Column:
            fields = F.split(
                F.substr(raw_turn, F.lit(len(self.before_role) + 1)),
                re.escape(self.before_text),
            )
            return F.struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.after_text)), ""),
            parse_turn,
        )


def reconstruct_messages(events_df: DataFrame) -> DataFrame:
    """Replay each message's events in ``seq`` order to compute its final ``role`` and ``text``.

    Message, edit and regenerate events replace the text, and deltas append to it. A delete removes the message and
    discards later deltas until the next replacement. The last non-null role is used.

    Duplicate events are applied once. Ties on ``seq`` are ordered with replacements first, then by kind, text and
    role. A null ``seq`` sorts first, a missing text or role becomes an empty string, and events with a null or unknown
    kind are dropped. Null ids and turns are valid grouping keys. Other columns are ignored, and empty input produces
    empty output.
    """
    valid_df = events_df.filter(
        F.col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE)
    )
    event = F.struct(
        "seq",
        (F.col("kind") == DELTA).alias("appends"),
        "kind",
        null_to_empty("text").alias("text"),
        "role",
    )
    logs_df = valid_df.groupBy(*_MESSAGE_KEY).agg(
        F.sort_array(F.collect_set(event)).alias("log")
    )

    # Accumulate log positions instead of the concatenated text to keep the cost linear.
    def apply_event(state: Column, entry: Column) -> Column:
        return F.struct(
            (state["next"] + 1).alias("next"),
            F.when(entry["appends"], state["start"])
            .otherwise(state["next"])
            .alias("start"),
            F.when(entry["appends"], state["deleted"])
            .otherwise(entry["kind"] == DELETE)
            .alias("deleted"),
            F.coalesce(entry["role"], state["role"]).alias("role"),
        )

    initial_state = F.expr(
        "struct(1 AS next, 1 AS start, false AS deleted, '' AS role)"
    )
    state_df = logs_df.select(
        "*", F.inline(F.array(F.aggregate("log", initial_state, apply_event)))
    ).filter("NOT deleted")
    text = F.concat_ws("", F.slice("log.text", F.col("start"), F.size("log")))
    return state_df.select(*_MESSAGE_KEY, "role", text.alias("text"))


def render_conversations(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render messages as one row per ``conv_id`` and ``part``, with the ``formatted`` text and its ``loss_mask``.

    Most conversations fit in one part. Longer ones are split every ``turns_per_part`` turn numbers, and concatenating
    the parts in order gives the full conversation. The mask lists the zero-based ``start`` and the ``length``, in
    characters, of each text from a trained role. Messages are ordered by turn (nulls last), then by id, role and text.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    header = F.concat(
        F.lit(template.before_role),
        template.escape(null_to_empty("role")),
        F.lit(template.before_text),
    )
    turns_df = messages_df.select(
        "conv_id",
        turn.alias("turn"),
        "message_id",
        header.alias("head"),
        template.escape(null_to_empty("text")).alias("body"),
        F.col("role").isin(*template.trained_roles).alias("trained"),
    ).withColumn("part", F.expr(f"turn div {turns_per_part}"))

    turn_text = F.concat("head", "body", F.lit(template.after_text))
    window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "message_id", "head", "body"
    )
    offset = F.sum(F.length(turn_text)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.length(turn_text)
    span = F.struct(
        (F.col("offset") + F.length("head")).alias("start"),
        F.length("body").alias("length"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("offset", turn_text.alias("piece")))
    )
    return (
        turns_df.withColumn("offset", offset)
        .groupBy("conv_id", "part")
        .agg(
            F.concat_ws("", sorted_turns["piece"]).alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("trained"), span))).alias(
                "loss_mask"
            ),
        )
    )


def extract_masked_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return F.transform(
        loss_mask,
        lambda span: template.unescape(
            F.substr(formatted, span.start + 1, span.length)
        ),
    )


def compute_conversation_digests(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered parts and compute per-conversation counts and checksums for validation against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline; ``loss_sha256`` hashes the text in
    the loss mask. Hashing needs the full input, so this is the only step where a conversation must fit in one row.
    """

    def concat_parts(column: str) -> Column:
        return F.concat_ws(
            "", F.sort_array(F.collect_list(F.struct("part", column)))[column]
        )

    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_df = parts_df.withColumn("turns", template.parse("formatted")).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.concat_ws("", lines).alias("lines"),
        F.concat_ws(
            "", extract_masked_texts(F.col("formatted"), F.col("loss_mask"), template)
        ).alias("trained"),
        F.length("formatted").alias("formatted_chars"),
    )
    return parsed_df.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sha2(concat_parts("lines"), 256).alias("turns_sha256"),
        F.sum(F.length("trained")).alias("loss_chars"),
        F.sha2(concat_parts("trained"), 256).alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
