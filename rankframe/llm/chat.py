"""Conversations as training text with a mask of what the model learns to say.

A template names the strings around each role's turns and says which turns are learned. A finite-state
machine checks the order of the roles. Control strings inside a text are escaped, so that a reader of the
output finds every turn again exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

ESCAPE = "\\"


@dataclass(frozen=True)
class Template:
    """Per role: the strings before and after a text, and whether the text is learned.

    ``other`` opens turns of any other role, whose name follows up to ``other_end``. ``turns`` gives the
    roles that may follow each state; a state is the role of the turn before, at first ``start``.
    """

    roles: dict[str, tuple[str, str, bool]]
    other: str
    other_end: str
    close: str
    turns: dict[str, tuple[str, ...]]
    control: re.Pattern = field(init=False)

    def __post_init__(self):
        strings = {s for opening, closing, _ in self.roles.values() for s in (opening, closing)}
        strings |= {self.other, self.other_end, self.close}
        longest_first = sorted(strings, key=len, reverse=True)
        object.__setattr__(self, "control", re.compile("|".join(map(re.escape, longest_first))))

    def escape(self, text: str) -> str:
        """Double the escape character, and put one after the first character of every control string."""
        text = text.replace(ESCAPE, 2 * ESCAPE)
        return self.control.sub(lambda m: m[0][0] + ESCAPE + m[0][1:], text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn as pieces of output, each with its loss flag."""
        opening, closing, learned = self.roles.get(
            role, (self.other + self.escape(role) + self.other_end, self.close, False))
        return [(opening, False), (self.escape(text), learned), (closing, False)]

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """The role and text of a formatted turn."""
        for role, (opening, closing, _) in self.roles.items():
            if formatted.startswith(opening):
                return role, self.unescape(formatted[len(opening):len(formatted) - len(closing)])
        end = formatted.index(self.other_end)
        return (self.unescape(formatted[len(self.other):end]),
                self.unescape(formatted[end + len(self.other_end):len(formatted) - len(self.close)]))


INSTRUCT = Template(
    roles={"system": ("<<SYS>>", "<</SYS>>", False), "user": ("[INST]", "[/INST]", False),
           "assistant": ("<s>", "</s>", True)},
    other="[ROLE]", other_end="[/ROLE]", close="[END]",
    turns={"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

SEGMENTS = "conv_id long, turn long, turn_start boolean, text string, loss boolean, in_order boolean"


def format_conversations(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as text segments with loss flags.

    Each turn gives three rows in order: the control string before, the text and the control string
    after. ``in_order`` is false from the first turn on that the template does not allow there. Null roles
    and texts count as empty; repeated turns stay, ordered by role and text. The rows of a conversation
    lie together and in order within one partition, and are formatted as a stream, so a conversation
    needs no more memory than a turn.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, valid, started = None, "start", True, False
        for batch in batches:
            rows = []
            for conversation, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not started or conversation != current:
                    current, state, valid, started = conversation, "start", True, True
                role = role or ""
                valid = valid and role in template.turns.get(state, ())
                state = role
                for i, (piece, loss) in enumerate(template.segments(role, text or "")):
                    rows.append((conversation, turn, i == 0, piece, loss, valid))
            if rows:
                types = (pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.bool_(), pa.bool_())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["conv_id", "turn", "turn_start", "text", "loss", "in_order"])
    columns = ["conv_id", "turn", "role", "text"]
    return (turns.selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions(*columns).mapInArrow(run, SEGMENTS))


def conversation_digests(segments: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """One row for each conversation, read back from its segments: counts and digests of turns and loss.

    Works on the partitions of :func:`format_conversations`, in their order and as a stream.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader: _Reader | None = None
        for batch in batches:
            done = []
            for conversation, _, new_turn, text, loss, valid in zip(*(c.to_pylist() for c in batch.columns)):
                if reader is None or reader.conversation != conversation:
                    if reader:
                        done.append(reader.result())
                    reader = _Reader(conversation, template)
                reader.add(new_turn, text, loss, valid)
            yield from _digest_batch(done)
        if reader:
            yield from _digest_batch([reader.result()])
    return segments.mapInArrow(run, DIGESTS)


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, in_order boolean")


def _digest_batch(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
        names = [c.split()[0] for c in DIGESTS.split(", ")]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


class _Reader:
    """Running digests of one conversation."""

    def __init__(self, conversation: int, template: Template):
        self.conversation, self.template = conversation, template
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.valid, self.turn = True, ""

    def _end_turn(self) -> None:
        if self.turn:
            role, text = self.template.read_turn(self.turn)
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1

    def add(self, new_turn: bool, text: str, loss: bool, valid: bool) -> None:
        if new_turn:
            self._end_turn()
            self.turn = ""
        self.turn += text
        self.chars += len(text)
        self.valid = valid
        if loss:
            plain = self.template.unescape(text)
            self.loss.update(plain.encode())
            self.loss_chars += len(plain)

    def result(self) -> tuple:
        self._end_turn()
        return (self.conversation, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.chars, self.valid)
