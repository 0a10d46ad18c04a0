"""Conversations as training text: turns marked by a template, with a loss flag on each segment.

A template declares which role may follow which, the control strings around a turn, and
the roles whose texts are learned. Its machine has one state for each role that spoke
last and one for the beginning; a turn is in order if its state has an edge to its role.
Only built-in functions run here, and a long conversation is cut into blocks of turns
that tasks share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 1_000
#: What opens a control string, with any number of escaping backslashes inside.
OPENING = r"<(\\*)\|"
ESCAPED_OPENING = r"<\\(\\*)\|"
LINE_BREAK = "<|nl|>"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and ordered.

    ``follows`` maps each state (the role that spoke last, "" at the beginning) to the
    roles that may speak next. Control strings begin with ``<|``, which no written text holds.
    """

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def segments(self, role: Column, text: Column) -> Column:
        """A turn's text segments in order; only a learned role's text counts in the loss."""
        header = F.concat(F.lit(self.start), F.replace(escaped(role), F.lit("\n"), F.lit(LINE_BREAK)), F.lit(self.after_role))
        parts = [(header, F.lit(False)), (escaped(text), role.isin(*self.learned)), (F.lit(self.end), F.lit(False))]
        return F.array(*[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts])

    def in_order(self, before: Column, role: Column) -> Column:
        """Whether ``role`` may speak after ``before`` (null at the beginning)."""
        edges = [f"{state}>{following}" for state, roles in self.follows.items() for following in roles]
        return F.concat(F.coalesce(before, F.lit("")), F.lit(">"), role).isin(edges)


def escaped(text: Column) -> Column:
    """Text in which no control string can begin; :func:`unescaped` gives back the original."""
    return F.regexp_replace(text, OPENING, r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, ESCAPED_OPENING, "<$1|")


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Write each row of ``turns`` (conv_id, turn, role, text) as segments.

    Returns ``conv_id``, ``turn``, ``segments`` (text and loss flag) and ``in_order``. No turn
    is left out: one that the machine refuses is written and marked, and the next is judged
    from its role. Null roles and texts are read as empty. Turns with the same number keep
    all their rows, ordered by role and text; other columns are ignored.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1)).alias("block"),
    )
    last = rows.groupBy("conv_id", "block").agg(F.max(F.struct("turn", "role")).alias("last"))
    blocks = last.select(
        F.col("conv_id").alias("of"), F.col("block").alias("at"), F.lag("last.role").over(Window.partitionBy("conv_id").orderBy("block")).alias("entry")
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    chained = rows.withColumn("before", F.lag("role").over(inside)).join(
        blocks, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")), "left"
    )
    role = F.col("role")
    return chained.select(
        "conv_id",
        "turn",
        template.segments(role, F.col("text")).alias("segments"),
        template.in_order(F.coalesce("before", "entry"), role).alias("in_order"),
    )


def read_turns(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse the written turns back: ``role``, ``text``, ``loss_text`` (what the loss covers) and ``written``.

    Role and text come from the joined segments alone, found by the template's control strings.
    """
    written = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    covered = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")
    rows = formatted.select("conv_id", "turn", "in_order", written.alias("written"), covered.alias("covered"))
    inner = F.substring(F.col("written"), len(template.start) + 1, 2**31 - 1)
    head = F.substring_index(inner, template.after_role, 1)
    body = F.substring(inner, F.length(head) + len(template.after_role) + 1, F.length(inner) - F.length(head) - len(template.after_role + template.end))
    return rows.select(
        "conv_id",
        "turn",
        "in_order",
        unescaped(F.replace(head, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"),
        unescaped(body).alias("text"),
        unescaped(F.col("covered")).alias("loss_text"),
        "written",
    )


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row for each written conversation: its turns, what the loss covers and its length, as digests.

    A digest runs over a conversation from its first turn to its last, so one task reads
    each conversation, turn by turn; it never holds more than a batch of turns.
    """
    turns = read_turns(formatted, template).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text", "loss_text", "in_order", F.length("written").cast("long").alias("n_written"), F.length("loss_text").cast("long").alias("n_loss")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_())])
        current, state = None, None
        for batch in batches:
            done = []
            for conv, _, role, text, loss, fits, written, covered in zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns))):
                if state is None or conv != current:
                    if state is not None:
                        done.append(closed(current, state))
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += covered
                state[3].update(loss.encode())
                state[4] += written
                state[5] &= fits
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([closed(current, state)], schema)

    def closed(conv: int | None, state: list) -> dict:
        count, turns_hash, covered, loss_hash, written, fits = state
        return {
            "conv_id": conv,
            "n_turns": count,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": covered,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": written,
            "in_order": fits,
        }

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(digest, DIGESTS)
