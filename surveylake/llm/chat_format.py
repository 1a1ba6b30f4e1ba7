"""Formatting conversations with any chat template, and masking what to learn from.

A template is a black box: a function from messages to text. It is given the
conversation's prefixes one after another; what a prefix adds to the text of the
one before is the turn's own piece. Inside it, the message's text is found by
rendering the turn with two other texts and seeing where the results differ. A
template that changes text it has already written, as some do with earlier
answers, is noticed at that turn.

Conversations pass through a task turn by turn, in order. A task holds one
conversation, or only its last turns if the caller knows that the template does
not look further back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = tuple[str, str]
Template = Callable[[list[Message]], str]

#: Texts that no message has, to see where a message's text goes.
_PROBES = ("\ue000", "\ue001")

PIECES = "conv_id long, turn long, role string, start long, piece string, loss_start long, loss_end long, rewrites boolean"

_CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/s>)")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/s>)")
_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.S)


def escape(text: str) -> str:
    """Text whose control strings are broken up by one more backslash each."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return _ESCAPED.sub(r"\1\2\3", text)


def marked_turns(messages: list[Message]) -> str:
    """A template: each turn's role between ``[INST]`` and ``[/INST]``, its text, and ``</s>``."""
    return "".join(f"[INST]{escape(role)}[/INST]{escape(text)}</s>" for role, text in messages)


def read_turns(formatted: str) -> list[Message]:
    """The messages of a text made by ``marked_turns``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class _Conversation:
    """The template's output for a growing conversation."""

    def __init__(self, template: Template, earlier_turns: int | None = None):
        self.template = template
        #: Messages that stay when older ones are dropped. One before the last shows what the template writes only once.
        self.kept = None if earlier_turns is None else max(earlier_turns, 1) + 1
        self.messages: list[Message] = []
        self.text = ""
        #: Characters written before the text of the remembered messages.
        self.before = 0

    def add(self, message: Message, learn: bool) -> tuple[int, str, int | None, int | None, bool]:
        """Where the text changes, what it is from there on, the span to learn
        from, and whether earlier text was rewritten."""
        text = self.template([*self.messages, message])
        same = len(self.text) if text.startswith(self.text) else len(commonprefix([self.text, text]))
        rewrites = same < len(self.text)
        span: tuple[int | None, int | None] = (None, None)
        if learn:
            one, other = (self.template([*self.messages, (message[0], probe)]) for probe in _PROBES)
            first = len(commonprefix([one, other]))
            after = len(commonprefix([one[:first:-1], other[:first:-1]]))
            if first < len(one):
                span = (self.before + first, self.before + len(text) - after)
        piece, start = text[same:], self.before + same
        self.messages.append(message)
        self.text = text
        if self.kept and len(self.messages) >= 2 * self.kept:
            self._forget(piece)
        return start, piece, *span, rewrites

    def _forget(self, piece: str) -> None:
        """Drops old messages, unless the last turn's piece depends on them."""
        recent = self.messages[-self.kept :]
        earlier, text = self.template(recent[:-1]), self.template(recent)
        if text == earlier + piece:
            self.before += len(self.text) - len(text)
            self.messages, self.text = recent, text


def format_conversations(
    turns: DataFrame, template: Template = marked_turns, learn: str = "assistant", earlier_turns: int | None = None
) -> DataFrame:
    """The formatted text of every conversation, a piece per turn (``PIECES``).

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored, and null roles and texts count as empty. From character ``start``
    on, the conversation's text is ``piece``; without rewriting, the pieces
    follow each other. ``loss_start`` and ``loss_end`` bound the message's text
    in turns of the role ``learn`` and are null elsewhere. ``rewrites`` marks
    turns at which the template changed earlier text: spans before ``start``
    hold, later ones of earlier turns do not.

    The template is given all turns so far, which takes time with the square of
    a conversation's length. ``earlier_turns`` states that it only appends, and
    that what it appends for a turn depends on no more than so many turns before
    it (0 for ``marked_turns``); older ones are then dropped.

    A conversation's rows lie in one partition, in order. Repeated rows are
    turns of their own; equal turn numbers are ordered by role and text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation = None, _Conversation(template, earlier_turns)
        for batch in batches:
            rows = []
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (conv_id,) != current:
                    current, conversation = (conv_id,), _Conversation(template, earlier_turns)
                rows.append((conv_id, turn, role, *conversation.add((role, text), role == learn)))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_())
            names = ["conv_id", "turn", "role", "start", "piece", "loss_start", "loss_end", "rewrites"]
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    ordered = (
        turns.select(
            F.col("conv_id").cast("long"),
            F.col("turn").cast("long"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInArrow(run, PIECES)


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """What reading formatted conversations back gives, a row per conversation.

    Takes the result of ``format_conversations`` with ``marked_turns`` as it is,
    each conversation in one partition and in order. Turns and the text to learn
    from are read from the formatted text and unescaped, then counted and hashed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        current = None

        def fresh() -> dict:
            return {"turns": 0, "chars": 0, "loss": 0, "all": hashlib.sha256(), "learnt": hashlib.sha256()}

        def row(key: tuple, s: dict) -> tuple:
            return (*key, s["turns"], s["all"].hexdigest(), s["loss"], s["learnt"].hexdigest(), s["chars"])

        def made(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        state = fresh()
        for batch in batches:
            done = []
            columns = (batch.column(batch.schema.get_field_index(n)).to_pylist() for n in ("conv_id", "start", "piece", "loss_start", "loss_end"))
            for conv_id, start, piece, loss_start, loss_end in zip(*columns, strict=True):
                if (conv_id,) != current:
                    if current:
                        done.append(row(current, state))
                    current, state = (conv_id,), fresh()
                for role, text in read_turns(piece):
                    state["turns"] += 1
                    state["all"].update(f"{role}\n{text}\n".encode())
                if loss_start is not None:
                    text = unescape(piece[loss_start - start : loss_end - start])
                    state["loss"] += len(text)
                    state["learnt"].update(text.encode())
                state["chars"] += len(piece)
            if done:
                yield made(done)
        if current:
            yield made([row(current, state)])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return pieces.mapInArrow(run, schema)
