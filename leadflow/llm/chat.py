"""Format chat turns made of typed parts as training text, reversibly.

A turn becomes `### role: content</turn>` and a newline. Parts other than text
become numbered placeholders such as `<|image 1|>`, and their references and
expanded token counts are recorded. Backslashes and control strings inside texts
and roles are escaped, so the text can always be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,ref:string,tokens:bigint>"
FORMATTED = f"struct<content:string,loss_start:bigint,loss_end:bigint,refs:array<string>,expanded_tokens:bigint>"

_CONTROL = re.compile(r"\\|###|</turn>|<\||:")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|<\||:)")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]++|\\(?:</turn>|<\||.)|<(?!/turn>))*+)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1], text)


@dataclass
class PartVisitor:
    """Flattens a turn's parts in order. Expanded counts say how many tokens the attachments take up in the model."""

    refs: list[str | None] = field(default_factory=list)
    expanded_tokens: int = 0

    def visit(self, part: dict) -> str:
        handler = getattr(self, f"visit_{part['type']}", None)
        if handler is None:
            raise ValueError(f"unknown part type {part['type']!r}")
        return handler(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def _attach(self, part: dict) -> str:
        self.refs.append(part["ref"])
        self.expanded_tokens += part["tokens"] or 0
        return f"<|{part['type']} {len(self.refs)}|>"

    visit_image = visit_audio = visit_document = _attach


def format_turn(role: str | None, parts: list[dict] | None, loss_roles: tuple[str, ...] = ("assistant",)) -> dict:
    """One turn's text, the stretch of it that bears loss, and what its placeholders stand for."""
    visitor = PartVisitor()
    head = f"### {escape(role or '')}: "
    body = "".join(visitor.visit(part) for part in parts or [])
    end = len(head) + len(body)
    return {"content": f"{head}{body}</turn>\n", "loss_start": len(head) if role in loss_roles else end, "loss_end": end,
            "refs": visitor.refs, "expanded_tokens": visitor.expanded_tokens}


def read_turns(content: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in a formatted text, unescaped. Placeholders stay as they are."""
    at = 0
    while at < len(content):
        match = _TURN.match(content, at)
        if match is None:
            raise ValueError(f"no turn begins at character {at}")
        yield unescape(match[1]), unescape(match[2])
        at = match.end()


def text_part(text: Column) -> Column:
    """A text as the only part of its turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("tokens")))


def format_turns(turns: DataFrame, parts: Column, role: str = "role") -> DataFrame:
    """Add a struct column `formatted` to each turn: content, loss_start and loss_end (code points of
    content, end exclusive), refs and expanded_tokens. A conversation's text is its turns' contents joined in order.

    Null texts, parts and roles count as empty. All rows and columns stay, but for an earlier column `formatted`.
    """

    @F.arrow_udf(FORMATTED)
    def run(roles: pa.Array, contents: pa.Array) -> pa.Array:
        rows = [format_turn(r, p) for r, p in zip(roles.to_pylist(), contents.to_pylist())]
        return pa.array(rows, pa.struct([("content", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64()),
                                         ("refs", pa.list_(pa.string())), ("expanded_tokens", pa.int64())]))

    return turns.withColumn("formatted", run(F.col(role), parts))


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


class _Digest:
    """Running digests of one conversation, read back from its formatted turns."""

    def __init__(self, conversation: int | None):
        self.conversation, self.n_turns, self.loss_chars, self.chars = conversation, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, content: str, start: int, end: int) -> None:
        for role, text in read_turns(content):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        learned = unescape(content[start:end])
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.chars += len(content)

    def row(self) -> tuple:
        return self.conversation, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(formatted: DataFrame, key: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Read formatted turns back and digest each conversation, to prove that formatting lost nothing.

    Turns are taken by number, missing numbers first, ties by content. Turns without a key form one
    conversation with a null id. A conversation streams through its task turn by turn, however long it is.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: _Digest | None = None
        for batch in batches:
            done = []
            for conversation, *turn_data in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conversation != conversation:
                    if current is not None:
                        done.append(current.row())
                    current = _Digest(conversation)
                current.add(*turn_data)
            yield _digest_rows(done)
        if current is not None:
            yield _digest_rows([current.row()])

    turns = formatted.select(F.col(key).cast("long").alias("conv_id"), F.col(turn).alias("turn"), "formatted.content", "formatted.loss_start", "formatted.loss_end")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "content")
    return ordered.select("conv_id", "content", "loss_start", "loss_end").mapInArrow(run, DIGESTS)


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    fields = [(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in DIGESTS.split(", ")]
    return pa.RecordBatch.from_pylist([dict(zip((n for n, _ in fields), r)) for r in rows], pa.schema(fields))
