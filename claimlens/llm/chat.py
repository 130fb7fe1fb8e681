"""Convert chat logs to training text: replay events into final messages, then render them with a loss mask.

Each event has a `conv_id`, a sequence number `seq` within the conversation, the `turn` it applies to, a `kind`, and
a nullable `role` and `text`. The event kinds are:

    message      starts the turn with its text
    delta        appends streamed text
    edit         replaces the text
    regenerate   discards the current response and starts a new one with its text
    delete       removes the turn, unless a later message, edit or regenerate event recreates it
"""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    floor,
    isnull,
    lag,
    length,
    lit,
    max_by,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from claimlens.llm.columns import let, empty_if_null, scan_left, substrings

RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")


def replay_events(events: DataFrame) -> DataFrame:
    """Replay events into final messages: `conv_id`, `turn`, `role` (the latest non-null one, or empty) and `text`.

    Events are partitioned by conversation and turn, to avoid skew from very large conversations, and sorted by
    sequence number. Superseded text is dropped before it is collected, so each group holds only its final text.
    Input that is already partitioned by conversation is not shuffled.

    Redelivered events are deduplicated, and events with a null or unknown kind are ignored. A null `seq` sorts first;
    on ties, deltas sort last and other events sort by content. Null text is treated as empty, a null `conv_id` or
    `turn` is a valid grouping key, and extra columns are ignored.
    """
    is_reset = col("kind").isin(*RESET_EVENT_TYPES)
    valid_events = events.filter(is_reset | (col("kind") == "delta"))
    valid_events = valid_events.select(
        "conv_id",
        "turn",
        struct("seq", (~is_reset).alias("appends"), "kind", "text", "role").alias("e"),
    )

    latest_first_window = Window.partitionBy("conv_id", "turn").orderBy(desc("e"))
    n_later_resets = count_if(~col("e.appends")).over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_current = (n_later_resets == 0) & ~col("e").eqNullSafe(
        lag("e").over(latest_first_window)
    )
    turns = (
        valid_events.withColumn("live", is_current)
        .groupBy("conv_id", "turn")
        .agg(
            max_by(
                "e.role", when(col("e.role").isNotNull(), struct("e.seq", "e.role"))
            ).alias("role"),
            sort_array(collect_list(when(col("live"), col("e")))).alias("pieces"),
        )
    )
    return turns.filter(col("pieces")[0]["kind"] != "delete").select(
        "conv_id",
        "turn",
        empty_if_null("role").alias("role"),
        concat_ws("", "pieces.text").alias("text"),
    )


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: `role_open`, the role, `role_close`, a newline, the text, `turn_end` and a newline.

    In roles and texts, these markers and the `reserved` strings are escaped with a backslash after their first
    character, and backslashes are doubled. The escaping is reversible and prevents control string injection.
    """

    role_open: str = "<|"
    role_close: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or "\\" in control or "\n" in control
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash or line break."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.role_open, self.role_close, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        first_char_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse `formatted` back into an array of (`role`, `text`) structs."""

        def parse_turn(turn: Column) -> Column:
            parts = split(
                substr(turn, lit(len(self.role_open) + 1)),
                re.escape(self.role_close) + "\n",
                2,
            )
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        turns = split(formatted, re.escape(self.turn_end) + "\n")
        return transform(array_remove(turns, ""), parse_turn)

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Return an array with the unescaped text of each loss span."""
        return transform(
            substrings(formatted, loss_spans), lambda text: self.unescape(text)
        )


def render(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render one row per `conv_id` and `part`, with the `formatted` text and the trained role's `loss_spans`.

    Spans are (`start`, `end`) code point offsets, end exclusive. By default, the whole conversation is part 0.
    Set `turns_per_part` to split it by turn number, which bounds row and task size regardless of conversation length.

    Turns are sorted by number, with nulls last and ties broken by content; duplicate rows are kept. A null role or
    text is treated as empty, extra columns are ignored, and empty input produces no rows.
    """
    role = empty_if_null("role")
    turn_struct = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        concat(
            lit(template.role_open),
            template.escape(role),
            lit(template.role_close + "\n"),
        ).alias("head"),
        template.escape(empty_if_null("text")).alias("body"),
        (role == template.trained_role).alias("trained"),
    )
    part = (
        lit(0).cast("bigint")
        if turns_per_part is None
        else floor(col("turn") / turns_per_part)
    )
    grouped_turns = messages.groupBy("conv_id", part.alias("part")).agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )

    suffix = template.turn_end + "\n"
    rendered_turns = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit(suffix))
    )

    def build_loss_spans(offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            start = offsets[index] + length(turn["head"])
            end = offsets[index + 1] - len(suffix)
            return when(turn["trained"], struct(start.alias("start"), end.alias("end")))

        return array_compact(transform("turns", build_span))

    offsets = scan_left(
        transform(rendered_turns, lambda text: length(text)), operator.add
    )
    return grouped_turns.select(
        "conv_id",
        "part",
        concat_ws("", rendered_turns).alias("formatted"),
        let(offsets, build_loss_spans).alias("loss_spans"),
    )


def _parse_rendered(rendered: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse each part into `lines` (every turn's role and text, each newline-terminated), `trained` text and counts."""
    parsed = rendered.select(
        "conv_id",
        "part",
        template.read_turns(col("formatted")).alias("turns"),
        concat_ws("", template.read_masked(col("formatted"), col("loss_spans"))).alias(
            "trained"
        ),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed.withColumns(
        {"n_turns": size("turns").cast("bigint"), "lines": concat_ws("", lines)}
    )


def _compute_digests(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def audit_rendering(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each rendered part independently and compute counts and digests to reconcile with the source.

    `turns_sha256` hashes every turn's role and text, each newline-terminated. `loss_sha256` hashes the loss span text.
    """
    return _compute_digests(_parse_rendered(rendered, template))


def audit_conversations(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Like `audit_rendering`, but return one row per conversation regardless of how it was split into parts.

    Parts are parsed in parallel. Spark can't compute the two digests incrementally, so they need a conversation's
    text in a single value, which must be under 2 GB. Use `audit_rendering` for larger conversations.
    """
    sorted_parts = sort_array(
        collect_list(struct(isnull("part"), "part", "lines", "trained"))
    ).alias("parts")
    counts = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    conversations = (
        _parse_rendered(rendered, template)
        .groupBy("conv_id")
        .agg(sorted_parts, *counts)
    )
    return _compute_digests(
        conversations.withColumns(
            {name: concat_ws("", f"parts.{name}") for name in ("lines", "trained")}
        )
    )
