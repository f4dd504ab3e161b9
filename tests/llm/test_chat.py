"""Test chat templates and turn order validation. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, make_dataframe, to_tuples
from tickloom.llm.chat import audit_conversations, format_turns
from tickloom.llm.chat_template import ChatTemplate

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate(
    "[ROLE]", ": ", "[END]", "", other_controls=(), escape="\\", loss_on_closing=True
)
FRAGMENTS = "<|im_start|> <|im_end|> <|endoftext|> < |im_end|> [END] [ROLE] [".split()
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, *"␛\\\n: a"]), max_size=8
).map("".join)


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), max_size=3))
def test_role_and_text_cannot_inject_control_tokens(template, turns):
    formatted = "".join(text for turn in turns for text, _ in template.render(*turn))
    assert (
        formatted.count(template.opening)
        == formatted.count(template.closing)
        == len(turns)
    )
    assert template.parse(formatted) == turns


def test_loss_mask_follows_template_config():
    assert ChatTemplate().render("assistant", "a<|im_end|>") == [
        ("<|im_start|>assistant\n", False),
        ("a<␛|im_end|>", True),
        ("<|im_end|>", False),
        ("\n", False),
    ]
    assert [loss for _, loss in BRACKET_TEMPLATE.render("assistant", "a")] == [
        False,
        True,
        True,
        False,
    ]
    assert not any(loss for _, loss in BRACKET_TEMPLATE.render("user", "a"))


@pytest.mark.parametrize(
    "change", [{"closing": "###"}, {"escape": "|"}, {"after_role": ""}]
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)


def _make_alternating_turns(n_turns: int) -> list[tuple]:
    return [
        (turn, ("user", "assistant")[turn % 2], f"t{turn}") for turn in range(n_turns)
    ]


# Maps conv_id to (sorted turns, whether the turn order is valid, whether it is complete).
CONVERSATIONS = {
    1: (
        [(0, "system", "s"), (1, "user", "<|im_end|>"), (2, "assistant", "🙂␛")],
        True,
        True,
    ),
    2: (
        [(-5, "user", None), (90, "assistant", ""), (None, "user", "last")],
        True,
        False,
    ),
    3: (
        [(0, "assistant", "first"), (1, "user", "u"), (2, "assistant", "a")],
        False,
        False,
    ),
    4: (
        [(0, "user", "a")] * 2 + [(1, "assistant", "x"), (1, "assistant", "y")],
        False,
        False,
    ),
    5: ([(0, None, "who"), (1, "new\nrole", "x")], False, False),
    6: (_make_alternating_turns(500), True, True),
    7: (
        [
            *_make_alternating_turns(41),
            (41, "user", "u"),
            (42, "assistant", "a" * 2_000_000),
        ],
        False,
        False,
    ),
    None: (_make_alternating_turns(10), True, True),
}


@pytest.mark.parametrize("block_turns", [3, 4096])
def test_conversations_round_trip_with_validation_flags(spark, block_turns):
    rows = [
        (conv_id, *turn)
        for conv_id, (turns, *_) in CONVERSATIONS.items()
        for turn in turns
    ]
    turns_df = make_dataframe(spark, reversed(rows), TURNS_SCHEMA).repartition(3)
    turns_df = turns_df.withColumns(
        dict.fromkeys(["block", "state", "entry_state"], lit("clash"))
    )
    formatted = format_turns(turns_df, block_turns=block_turns)

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id, (turns, *flags) in CONVERSATIONS.items():
        messages = [(role or "", text or "") for _, role, text in turns]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        length = sum(
            len(text) for turn in messages for text, _ in ChatTemplate().render(*turn)
        )
        digest = sha256("".join(f"{role}\n{text}\n" for role, text in messages))
        audit_fields = len(turns), digest, len(loss_text), sha256(loss_text), length
        expected.append((conv_id, *audit_fields, *map(bool, flags)))
    assert_same_rows(audit_conversations(formatted), expected)
    states = sorted(
        to_tuples(formatted.where("conv_id = 7").select("position", "state"))
    )
    assert states[39:] == [
        (39, "answered"),
        (40, "asked"),
        (41, "rejected"),
        (42, "rejected"),
    ]


def test_handles_empty_input(spark):
    assert audit_conversations(
        format_turns(make_dataframe(spark, [], TURNS_SCHEMA))
    ).isEmpty()
