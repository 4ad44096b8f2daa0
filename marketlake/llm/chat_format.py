"""Chat records of several layouts as training texts, with the part that counts as loss.

A record's layout is told by a fingerprint, the SHA-256 of the nested field paths that it
fills. The fingerprint selects a declared layout, which says where roles and texts are.
All turns are then written with the same marks. Marks inside texts are escaped by a
backslash after their first character, which reading takes away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Most characters in a part of a conversation's text, but for a single longer turn.
PART = 1 << 20
#: What stands before and after a turn, by role. Other roles are named in the text.
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
OTHER = ("[ROLE]", "[TEXT]", "[/ROLE]")
#: Everything after the first character of a mark.
_TAILS = "|".join(re.escape(m[1:]) for m in (*(m for pair in MARKS.values() for m in pair), *OTHER))
_TURN = re.compile("|".join(f"{re.escape(a)}(.*?){re.escape(b)}" for a, b in MARKS.values()) + "|" + "(.*?)".join(map(re.escape, OTHER)), re.DOTALL)
_ESCAPED = re.compile(rf"([\[<])\\(\\*(?:{_TAILS}))")


class Turn(NamedTuple):
    """Where a turn's text is: field paths, joined by an empty line. A role after ``$`` is a path too."""

    role: str
    texts: tuple[str, ...]


class Layout(NamedTuple):
    """Turns of a record, or of each element of the list at ``each``; ``names`` renames roles."""

    turns: tuple[Turn, ...]
    each: str = ""
    names: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        own = {p for t in self.turns for p in (*t.texts, *([t.role[1:]] if t.role[0] == "$" else []))}
        return sorted(f"{self.each}[].{p}" if self.each else p for p in own)

    def fingerprint(self) -> str:
        return hashlib.sha256("\n".join(self.paths()).encode()).hexdigest()


LAYOUTS = (
    Layout((Turn("$role", ("content",)),), each="messages"),
    Layout((Turn("$from", ("value",)),), each="conversations", names=(("human", "user"), ("gpt", "assistant"))),
    Layout((Turn("user", ("instruction",)), Turn("assistant", ("output",)))),
    Layout((Turn("user", ("instruction", "input")), Turn("assistant", ("output",)))),
    Layout((Turn("user", ("prompt",)), Turn("assistant", ("completion",)))),
    Layout((Turn("user", ("prompt",)), Turn("assistant", ("response",)))),
    Layout((Turn("$role", ("text",)),)),
)


def _field_paths(kind: T.DataType, at: str = "") -> list[str]:
    """Paths of all fields that hold no others; lists add ``[]``."""
    if isinstance(kind, T.ArrayType):
        return _field_paths(kind.elementType, at + "[]")
    if isinstance(kind, T.StructType):
        return [p for f in kind for p in _field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    return [at]


def _filled(path: str) -> Column:
    outer, listed, inner = path.partition("[].")
    return F.exists(outer, lambda x: x[inner].isNotNull()) if listed else F.col(path).isNotNull()


def _turns(layout: Layout) -> Column:
    def turns(get) -> Column:
        def role(name: str) -> Column:
            if name[0] != "$":
                return F.lit(name)
            found = F.coalesce(get(name[1:]).cast("string"), F.lit(""))
            return reduce(lambda rest, n: F.when(found == n[0], n[1]).otherwise(rest), layout.names, found)

        def text(paths: tuple[str, ...]) -> Column:
            texts = [get(p).cast("string") for p in paths]
            return F.coalesce(texts[0], F.lit("")) if len(texts) == 1 else F.concat_ws("\n\n", *(F.when(t != "", t) for t in texts))

        return F.array(*(F.struct(role(t.role).alias("role"), text(t.texts).alias("text")) for t in layout.turns))

    return F.flatten(F.transform(layout.each, lambda x: turns(lambda p: x[p]))) if layout.each else turns(F.col)


def to_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, turns_col: str = "turns") -> DataFrame:
    """Add the turns of each record: a list of role and text, neither ever null.

    Rows may have different layouts, as when files of several kinds are read together; a
    field counts for the fingerprint if it is not null. A row whose fingerprint no layout
    has, such as one with a null text, takes the layout that has all the table's fields.
    If there is none either, its turns are null. Fields that no layout names are ignored.
    An existing ``turns_col`` is replaced.
    """
    known = {p for layout in layouts for p in layout.paths()}
    here = sorted(known & set(_field_paths(records.schema)))
    possible = [layout for layout in layouts if set(layout.paths()) <= set(here)]
    own = F.sha2(F.concat_ws("\n", *(F.when(_filled(p), p) for p in here)), 256)
    whole = [_turns(layout) for layout in possible if layout.paths() == here]
    otherwise = whole[0] if whole else F.lit(None).cast("array<struct<role string, text string>>")
    chosen = reduce(lambda rest, layout: F.when(own == layout.fingerprint(), _turns(layout)).otherwise(rest), possible, otherwise)
    return records.withColumn(turns_col, chosen)


def write_turns(turns: DataFrame) -> DataFrame:
    """Replace the columns ``role`` and ``text`` (null: empty) by a marked text and the place of its loss.

    Adds formatted, loss_start and loss_end, counted in characters; only the assistant's
    own text counts as loss, and the places are null for other roles.
    """

    def escaped(c: str) -> Column:
        return F.regexp_replace(F.coalesce(c, F.lit("")), rf"([\[<])(\\*(?:{_TAILS}))", r"$1\\$2")

    role, text = F.coalesce("role", F.lit("")), escaped("text")
    formatted = F.concat(F.lit(OTHER[0]), escaped("role"), F.lit(OTHER[1]), text, F.lit(OTHER[2]))
    for name, (before, after) in MARKS.items():
        formatted = F.when(role == name, F.concat(F.lit(before), text, F.lit(after))).otherwise(formatted)
    before, after = map(len, MARKS["assistant"])
    with_text = turns.withColumn("formatted", formatted)
    loss = role == "assistant"
    with_text = with_text.withColumn("loss_start", F.when(loss, F.lit(before)))
    return with_text.withColumn("loss_end", F.when(loss, F.length("formatted") - after)).drop("role", "text")


def conversation_texts(written: DataFrame, id_col: str, order: Sequence[str | Column]) -> DataFrame:
    """Join written turns to the text of each conversation, in the given order.

    Returns id_col, part, text and loss (places in the text, each with start and end). A
    text of over about a million characters comes in several parts, so that a task holds
    one part at a time. All parts of a conversation lie in one task, in order. Turns
    without an id form one conversation.
    """
    kind = written.schema[id_col].dataType.simpleString()
    columns = [id_col, "formatted", "loss_start", "loss_end"]
    in_order = written.repartition(id_col).sortWithinPartitions(id_col, *order).select(*columns)
    schema = f"{id_col} {kind}, part int, text string, loss array<struct<start int, end int>>"

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, size, texts, loss, any_yet = None, 0, 0, [], [], False

        def row() -> pa.RecordBatch:
            places = pa.array([loss], pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))
            return pa.record_batch([pa.array([own], id_type), pa.array([part], pa.int32()), pa.array(["".join(texts)]), places], names=names)

        names = [id_col, "part", "text", "loss"]
        for batch in batches:
            id_type = batch.schema.field(0).type
            for number, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if any_yet and (number != own or size + len(text) > PART):
                    yield row()
                    part, size, texts, loss = part + 1 if number == own else 0, 0, [], []
                own, any_yet = number, True
                if start is not None:
                    loss.append({"start": size + start, "end": size + end})
                texts.append(text)
                size += len(text)
        if any_yet:
            yield row()

    return in_order.mapInArrow(join, schema)


def _read(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def read_turns(texts: DataFrame) -> DataFrame:
    """Replace ``text`` and ``loss`` by ``turns`` (role and text) and ``losses`` (texts), as they were before marking."""

    @F.arrow_udf("array<struct<role string, text string>>")
    def turns(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            own = []
            for turn in _TURN.finditer(text.as_py()):
                *by_role, role, other = turn.groups()
                named = [(r, t) for r, t in zip(MARKS, by_role) if t is not None]
                role, content = named[0] if named else (_read(role), other)
                own.append({"role": role, "text": _read(content)})
            found.append(own)
        return pa.array(found, pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})))

    @F.arrow_udf("array<string>")
    def losses(texts: pa.Array, loss: pa.Array) -> pa.Array:
        pairs = ((t.as_py(), places.as_py()) for t, places in zip(texts, loss))
        return pa.array([[_read(t[p["start"] : p["end"]]) for p in places] for t, places in pairs], pa.list_(pa.string()))

    return texts.withColumns({"turns": turns("text"), "losses": losses("text", "loss")}).drop("text", "loss")
