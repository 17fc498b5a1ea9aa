"""Format conversations with any chat template and find each turn in the result.

A template is a function from turns to a string. It is treated as a black box:
rendering one turn more and comparing the two results shows where the turn lies,
and whether the template has changed what it wrote before. Rendering the same
turn with a probe in place of its text shows where the text lies.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from fleetlake.llm.batches import in_batches

Template = Callable[[list[dict[str, str]]], str]

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that tokenizers of chat models read as control tokens.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(rf"(?<={re.escape(x[0])})\\*(?={re.escape(x[1:])})" for x in CONTROL))

_TURN = T.StructType().add("role", T.StringType()).add("start", T.LongType()).add("end", T.LongType()).add("text_start", T.LongType()).add("text_end", T.LongType())
_ARROW_TURN = pa.struct([("role", pa.string()), *((x, pa.int64()) for x in ("start", "end", "text_start", "text_end"))])


@lru_cache(4096)
def escape(text: str) -> str:
    """Break control strings in a text with a backslash after their first character."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _CONTROL.sub(lambda m: m[0][1:], text)


def marked_turns(turns: list[dict[str, str]]) -> str:
    """The library's own template: every turn between marks, its role on the first line."""
    return "".join(f"{START}{escape(x['role'])}\n{escape(x['content'])}{END}\n" for x in turns)


def _probe(turns: list[dict[str, str]]) -> str:
    """A character for private use that no role or text contains."""
    said = {char for turn in turns for value in turn.values() for char in value if char >= "\ue000"}
    return next(char for char in map(chr, chain(range(0xE000, 0xF900), range(0xF0000, 0x10FFFE))) if char not in said)


def render(turns: list[dict[str, str]], template: Template) -> tuple[str, list[dict], list[int]]:
    """The formatted conversation, the place of each turn and text in it, and the turns that rewrote history.

    Each turn is rendered with all turns before it, so the work grows with the
    square of a conversation's length. A text's place is None if the template
    does not show it exactly once. A turn that rewrites history starts where the
    results part.
    """
    out, places, rewrites, probe = "", [], [], _probe(turns)
    for i, turn in enumerate(turns):
        earlier = turns[:i]
        after, probed = template([*earlier, turn]), template([*earlier, turn | {"content": probe}])
        start = len(out)
        if not after.startswith(out):
            rewrites.append(i)
            start = next((k for k, (a, b) in enumerate(zip(out, after)) if a != b), min(len(out), len(after)))
        place = {"role": turn["role"], "start": start, "end": len(after), "text_start": None, "text_end": None}
        if probed.count(probe) == 1:
            at = probed.index(probe)
            place["text_start"], place["text_end"] = at, len(after) - (len(probed) - at - 1)
        places.append(place)
        out = after
    return out, places, rewrites


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[dict[str, str]]]]:
    """Conversations of rows that are sorted by id."""
    key, turns = None, []
    for batch in batches:
        for name, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if turns and name != key:
                yield key, turns
                turns = []
            key = name
            turns.append({"role": role or "", "content": text or ""})
    if turns:
        yield key, turns


def format_conversations(
    turns: DataFrame,
    template: Template = marked_turns,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per conversation: ``id``, ``text``, ``turns`` (places of turns and texts) and ``rewrites``.

    Turns are ordered by number, NULL first, then by role and text, so ties and
    repeated rows, which all stay, have a fixed order. A NULL role or text is
    empty. Rows without an id form one conversation. Other columns are ignored.
    Rows arrive sorted, so a task holds one conversation at a time.
    """
    named = {"id": id_column, "role": role_column, "text": text_column, "turn": turn_column}
    rows = turns.select(*(F.col(column).alias(name) for name, column in named.items()))
    rows = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").drop("turn")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, conversation in _grouped(batches):
            text, places, rewrites = render(conversation, template)
            columns = [pa.array([key], kind), pa.array([text]), pa.array([places], pa.list_(_ARROW_TURN)), pa.array([rewrites], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "turns", "rewrites"])

    kind = rows.select("id").limit(0).toArrow().schema.field(0).type
    schema = T.StructType([rows.schema["id"]]).add("text", T.StringType()).add("turns", T.ArrayType(_TURN)).add("rewrites", T.ArrayType(T.IntegerType()))
    return in_batches(rows).mapInArrow(run, schema)


def read_back(formatted: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """What the output of ``format_conversations`` with the library's own template says.

    One row per conversation: ``id``, ``n_turns``, ``turns_sha256`` (of role and
    text of each turn, each followed by a line break), ``loss_chars`` and
    ``loss_sha256`` (of all texts of ``loss_role``, those that a model learns to
    write) and ``formatted_chars``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                said = [
                    (unescape(text[x["start"] + len(START) : x["text_start"] - 1]), unescape(text[x["text_start"] : x["text_end"]])) for x in places
                ]
                loss = "".join(content for role, content in said if role == loss_role)
                whole = "".join(f"{role}\n{content}\n" for role, content in said)
                rows.append((len(said), sha256(whole.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(text)))
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    schema = T.StructType([formatted.schema["id"]]).add("n_turns", T.LongType()).add("turns_sha256", T.StringType())
    schema = schema.add("loss_chars", T.LongType()).add("loss_sha256", T.StringType()).add("formatted_chars", T.LongType())
    return in_batches(formatted.select("id", "text", "turns")).mapInArrow(run, schema)
