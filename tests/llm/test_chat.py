"""All chat turns in these tests are synthetic."""

import hashlib
import random

import pytest

from claimlens.llm.chat import (
    ChatTemplate,
    audit_conversations,
    audit_rendering,
    render,
    replay_events,
)
from tests.compare import sorted_values, values
from tests.llm.samples import with_clashing_columns

EVENTS_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_replay_of_shuffled_log_with_duplicates_matches_sequential_replay(sharded):
    rng = random.Random(1)
    events = []
    roles = {}
    texts = {}
    for seq in range(3000):
        conv_id, turn = key = rng.choice([0, rng.randrange(60)]), rng.randrange(6)
        (kind,) = rng.choices(
            ["message", "delta", "edit", "regenerate", "delete"], [1, 12, 1, 1, 1]
        )
        role, text = rng.choice([None, None, "user", "assistant"]), rng.choice(
            [None, "a", f"<{seq}>"]
        )
        events.append((conv_id, seq, turn, kind, role, text))
        roles[key] = role or roles.get(key, "")
        if kind != "delta":
            texts[key] = None if kind == "delete" else text or ""
        elif texts.get(key, "") is not None:
            texts[key] = texts.get(key, "") + (text or "")
    events += rng.sample(events, 500) + [
        (0, 9999, 0, kind, "user", "ignored") for kind in (None, "typing")
    ]
    rng.shuffle(events)
    messages = replay_events(
        with_clashing_columns(
            sharded.createDataFrame(events, EVENTS_SCHEMA), "e", "live", "pieces"
        )
    )
    assert sorted_values(messages) == sorted(
        (*key, roles[key], text) for key, text in texts.items() if text is not None
    )


def test_null_keys_and_tied_sequence_numbers(spark):
    events = [
        (1, "delta", "c"),
        (1, "delta", "b"),
        (1, "message", "a"),
        (None, "edit", "earliest"),
    ]
    events_df = spark.createDataFrame(
        [(None, seq, None, kind, None, text) for seq, kind, text in events],
        EVENTS_SCHEMA,
    )
    assert values(replay_events(events_df)) == [(None, None, "", "abc")]


def test_renders_and_audits_example_conversation(spark):
    rows = [
        (1, None, None, None),
        (1, 2, "assistant", "\U0001f600</s>"),
        (1, 1, "user", "[INST]\\"),
    ]
    rendered = render(
        with_clashing_columns(
            spark.createDataFrame(rows, MESSAGES_SCHEMA), "turns", "part"
        )
    )
    formatted = (
        "<|user|>\n[\\INST]\\\\</s>\n<|assistant|>\n\U0001f600<\\/s></s>\n<||>\n</s>\n"
    )
    assert values(rendered) == [(1, 0, formatted, [(37, 43)])]
    turns_text = "user\n[INST]\\\nassistant\n\U0001f600</s>\n\n\n"
    loss_text = "\U0001f600</s>"
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    ]
    assert values(audit_rendering(rendered)) == [
        (1, 3, digests[0], 5, digests[1], len(formatted))
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "::", "<|im_end|>", ())],
    ids=["plain", "own"],
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(2)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "|",
        ">",
        "/s>",
        "\n",
        "$1",
        "a",
        "\U0001f600",
        "\N{BYTE ORDER MARK}",
        ":",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(500)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    df = render(spark.createDataFrame(rows, MESSAGES_SCHEMA), template)
    parsed_cols = [
        template.read_turns(df.formatted),
        template.read_masked(df.formatted, df.loss_spans),
    ]
    for conv_id, formatted, turns, masked in values(
        df, "conv_id", "formatted", *parsed_cols
    ):
        assert turns == chats[conv_id]
        assert masked == [text for role, text in turns if role == "assistant"]
        assert formatted.count(template.turn_end) == 4 and not any(
            token in formatted for token in template.reserved
        )


def test_renders_long_conversation_whole_or_in_parts(spark):
    messages = spark.range(30_000).selectExpr(
        "1 AS conv_id", "id DIV 2 AS turn", "'assistant' AS role", "'abc' AS text"
    )
    assert values(audit_rendering(render(messages)), "n_turns", "loss_chars") == [
        (30_000, 90_000)
    ]
    assert (
        values(audit_rendering(render(messages, turns_per_part=5000)), "n_turns")
        == [(10_000,)] * 3
    )


def test_multipart_conversation_digests_match_python_reference(sharded):
    chats = {
        -1: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
        0: [("", "")],
    }
    chats[1] = [
        (("user", "assistant")[turn % 2], f"\\ {turn} <|\U0001f600")
        for turn in range(20_000)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    rows[-1] = (1, None, *chats[1][-1])

    def build_expected_row(conv_id, chat):
        lines = "".join(f"{role}\n{text}\n" for role, text in chat).encode()
        loss_text = "".join(text for role, text in chat if role == "assistant")
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (lines, loss_text.encode())
        ]
        return conv_id, len(chat), digests[0], len(loss_text), digests[1]

    audited = audit_conversations(
        render(sharded.createDataFrame(rows, MESSAGES_SCHEMA), turns_per_part=64)
    )
    assert sorted_values(audited.drop("formatted_chars")) == [
        build_expected_row(*item) for item in chats.items()
    ]


def test_empty_event_log_returns_no_rows(spark):
    assert (
        audit_rendering(
            render(replay_events(spark.createDataFrame([], EVENTS_SCHEMA)))
        ).count()
        == 0
    )
