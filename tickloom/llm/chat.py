"""Format conversations for training and validate role order with a finite-state machine.

No task needs a whole conversation. Turns are split into blocks, and each block is first summarized
as a mapping from every entry state to its exit state. Composing these mappings gives each block's
actual entry state, so all blocks can then be formatted in parallel.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, floor, isnull

from tickloom.llm.batches import map_rows, sanitize_text
from tickloom.llm.chat_template import REJECTED, START, ChatTemplate

_BLOCK_KEYS = ("conv_id", "block")
_TURN_SCHEMA = "conv_id long, position long, state string, segments array<struct<text string, loss boolean>>"
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, in_order boolean, complete boolean"
)


def _summarize_blocks(template: ChatTemplate, rows: Iterator[tuple]) -> Iterator[tuple]:
    for block_key, turns in groupby(rows, lambda row: row[:2]):
        exit_states, n_turns = template.states, 0
        for *_, role in turns:
            exit_states, n_turns = [
                template.step(state, role) for state in exit_states
            ], n_turns + 1
        yield *block_key, n_turns, exit_states


def _compute_block_entry_states(
    template: ChatTemplate, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for _, blocks in groupby(rows, lambda row: row[0]):
        state, position = START, 0
        for conv_id, block, n_turns, exit_states in blocks:
            if position:
                yield conv_id, block, position, state
            state = exit_states[template.states.index(state)]
            position = position + n_turns


def _format_turn_rows(template: ChatTemplate, rows: Iterator[tuple]) -> Iterator[tuple]:
    for (conv_id, _), turns in groupby(rows, lambda row: row[:2]):
        state, position = START, 0
        for *_, role, text, entry_position, entry_state in turns:
            if entry_state is not None:
                state, position = entry_state, entry_position
                continue
            state = template.step(state, role)
            yield conv_id, position, state, template.render(role, text)
            position += 1


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), block_turns: int = 4096
) -> DataFrame:
    """Return the position, state and segments of each ``(conv_id, turn, role, text)`` row.

    Concatenating segments by ``position`` gives the conversation's text. The state is ``REJECTED``
    from the first out-of-order turn onwards; such turns are still formatted and left to the caller.

    Turns are sorted by ``turn`` (nulls last), then role and text. Duplicate rows are kept. A null
    role or text is treated as empty, and long texts are not truncated. Rows with a null ``conv_id``
    form one conversation. Extra columns of any name are ignored. Empty input gives an empty result.
    """
    turn_number = col("turn").cast("long")
    rows = turns.select(
        col("conv_id").cast("long"),
        floor(turn_number / block_turns).alias("block"),
        turn_number.alias("turn"),
        sanitize_text("role"),
        sanitize_text(),
    )
    order = col("turn").asc_nulls_last(), "role"
    summaries = map_rows(
        rows.drop("text")
        .repartition(*_BLOCK_KEYS)
        .sortWithinPartitions(*_BLOCK_KEYS, *order),
        partial(_summarize_blocks, template),
        "conv_id long, block long, n_turns long, exits array<string>",
    )
    entry_states = map_rows(
        summaries.repartition("conv_id").sortWithinPartitions(
            "conv_id", asc_nulls_last("block")
        ),
        partial(_compute_block_entry_states, template),
        "conv_id long, block long, entry_position long, entry_state string",
    )
    # Sort each block's entry-state row before its turns.
    blocks = rows.unionByName(entry_states, allowMissingColumns=True).repartition(
        *_BLOCK_KEYS
    )
    blocks = blocks.sortWithinPartitions(
        *_BLOCK_KEYS, isnull("entry_state"), *order, "text"
    )
    return map_rows(
        blocks, partial(_format_turn_rows, template), _TURN_SCHEMA, batch_rows=256
    )


def _audit_turn_rows(template: ChatTemplate, rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, state, texts, loss_mask in turns:
            formatted = "".join(texts)
            for role, text in template.parse(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            loss_text = template.restore(
                "".join(text for text, loss in zip(texts, loss_mask) if loss)
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
        digests = turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
        validity_flags = state != REJECTED, state in template.final_states
        yield conv_id, n_turns, *digests, formatted_chars, *validity_flags


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_turns`` and hash each conversation so copies can be compared.

    ``turns_sha256`` covers each turn's role and text, both newline-terminated, and ``loss_sha256``
    covers the unescaped text included in the loss. ``in_order`` means the state machine accepted
    every turn, and ``complete`` means it ended in a final state. Hashing cannot be parallelized, so
    each conversation streams through a single task, one turn at a time.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    turns = ordered.select("conv_id", "state", "segments.text", "segments.loss")
    return map_rows(turns, partial(_audit_turn_rows, template), _AUDIT_SCHEMA)
