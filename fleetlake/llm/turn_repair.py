"""Repair the turns of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn and then user and
assistant turns by turns. Turns may be kept, given another role, deleted or
inserted, each at a price. A Viterbi search finds the cheapest edits: going back
from the end, it holds for each state the price of all that is still to come.

Long conversations are searched in chunks at once. Each chunk starts from guessed
prices at its end. What matters about prices is how they differ, and after a few
turns they hardly depend on where the search began. So passes that rerun the
chunks whose prices at the end were guessed wrong soon change nothing. Then the
edits are read off from the front: of equally cheap ones, those whose initials
come first in ASCII order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from fleetlake.llm.batches import in_batches
from fleetlake.llm.stored import stored

#: Prices of edits, and of a turn that stays although its text breaks off.
DELETE, INSERT, KEEP, RELABEL, TRUNCATED = 2, 5, 0, 1, 5
#: States: nothing said yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_INSERTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: A conversation may end before anything is said or after an assistant turn; else turns must be inserted.
END = (0, 2 * INSERT, INSERT, 0)
#: Turns and characters of a chunk, at most (a longer text stands alone).
CHUNK_TURNS, CHUNK_CHARS = 4096, 1 << 20
_BLANK = " \t\n\v\f\r"

Prices = tuple[int, int, int, int]


def _next(role: str, state: int) -> int | None:
    """State after a turn whose role starts with ``role``, or None if it may not follow."""
    if role == "s":
        return SYSTEM if state == START else None
    wanted = _INSERTED[state]
    return wanted if ROLES[wanted][0] == role else None


def _edits(kind: str, state: int) -> list[tuple[str, int, int]]:
    """Initial, price and next state of what can be done with a turn.

    ``kind`` is the first letter of its role, in upper case if its text breaks
    off, or "-" if it must go.
    """
    found = [("D", DELETE, state)]
    if kind != "-":
        extra = TRUNCATED if kind.isupper() else 0
        kept = _next(kind.lower(), state)
        if kept is not None:
            found.append(("K", KEEP + extra, kept))
        found.append(("R", RELABEL + extra, _INSERTED[state]))
    return found


@lru_cache(1 << 16)
def prices_before(kind: str, after: Prices) -> Prices:
    """Prices from a turn on for each state before it, less the lowest; ``after`` are those after it."""
    found = [min(price + after[then] for _, price, then in _edits(kind, state)) for state in range(4)]
    for _ in range(2):
        found = [min(found[state], INSERT + found[_INSERTED[state]]) for state in range(4)]
    lowest = min(found)
    return tuple(x - lowest for x in found)


@lru_cache(1 << 16)
def _turn_edits(kind: str, after: Prices, state: int) -> tuple[str, int, int]:
    """Initials of the edits for one turn and of insertions before it, their price, and the state after it."""
    def cheapest(state: int, inserts: int = 2) -> tuple[int, str, int, int]:
        ways = [(price + after[then], initial, price, then) for initial, price, then in _edits(kind, state)]
        if inserts:
            total, initials, price, then = cheapest(_INSERTED[state], inserts - 1)
            ways.append((total + INSERT, "I" + initials, price + INSERT, then))
        return min(ways)

    return cheapest(state)[1:]


def all_prices(kinds: str, end: Prices) -> list[Prices]:
    """Prices before each turn, and last those at the end."""
    found = [end]
    for kind in reversed(kinds):
        found.append(prices_before(kind, found[-1]))
    return found[::-1]


def trace(kinds: str, prices: list[Prices], state: int = START) -> tuple[list[str], int, int]:
    """Initials of the cheapest edits for each turn, their total price, and the state after the last turn."""
    audit, total = [], 0
    for kind, after in zip(kinds, prices[1:]):
        initials, price, state = _turn_edits(kind, after, state)
        audit.append(initials)
        total += price
    return audit, total, state


def _fault(text: str) -> str:
    """What is wrong with a text by itself: "b" if it is blank, "t" if it breaks off, "." if nothing."""
    text = text.rstrip(_BLANK)
    return "b" if not text else "." if text[-1] in ".!?" else "t"


def _initial(role: str) -> str:
    """First letter of the three roles; others can only be relabelled or deleted."""
    return role[0] if role[:1] in ("s", "u", "a") else "x"


class _Chunk:
    """Turns of one conversation in a row; of those that must go, the text is left out."""

    def __init__(self):
        self.kinds, self.blank, self.chars, self.seen = [], 0, 0, set()
        self.roles, self.texts, self.said, self.turns = [], [], [], []

    def add(self, turn: int | None, role: str, text: str, said: int) -> None:
        fault = _fault(text)
        goes = fault == "b" or said in self.seen
        self.kinds.append("-" if goes else _initial(role).upper() if fault == "t" else _initial(role))
        self.blank += fault == "b"
        self.roles.append(role)
        self.texts.append(None if goes else text)
        self.said.append(None if goes else said)
        self.turns.append(turn)
        self.seen.add(said)
        self.chars += 0 if goes else len(text)

    def row(self, task: int, number: int, cut: bool) -> dict:
        turns = [x for x in self.turns if x is not None]
        initials = "".join(x[:1] or " " for x in self.roles)
        return {
            "task": task, "chunk": number, "cut": cut, "kinds": "".join(self.kinds), "blank": self.blank, "initials": initials, "roles": self.roles,
            "texts": self.texts, "said": self.said, "first_turn": turns[0] if turns else None, "last_turn": turns[-1] if turns else None, "numbers": len(set(turns)),
        }


_INT, _LONG, _TEXT, _TEXTS = pa.int32(), pa.int64(), pa.string(), pa.list_(pa.string())
_PLACE = [("task", _INT), ("chunk", _INT)]
_KNOWN = [("initials", _TEXT), ("first_turn", _LONG), ("last_turn", _LONG), ("numbers", _LONG)]
_CHUNK_ARROW = [*_PLACE, ("cut", pa.bool_()), ("kinds", _TEXT), ("blank", _LONG), *_KNOWN, ("roles", _TEXTS), ("texts", _TEXTS), ("said", pa.list_(_LONG))]
_REPAIRED = [*_PLACE, *_KNOWN, *((x, _LONG) for x in ("blank", "duplicate", "truncated", "price")), ("audit", _TEXT), ("roles", _TEXTS), ("texts", _TEXTS)]
_AUDIT = [*((x, _LONG) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", _TEXT), ("repaired_sha256", _TEXT)]


def _schema(id_field: T.StructField, more: list[tuple[str, pa.DataType]]) -> T.StructType:
    return T.StructType([id_field, *(T.StructField(name, from_arrow_type(kind)) for name, kind in more)])


def _in_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches that hold about ``CHUNK_CHARS`` characters of texts at most."""
    some, chars = [], 0
    for row in rows:
        some.append(row)
        chars += 100 + sum(map(len, filter(None, row.get("texts", ()))))
        if chars > CHUNK_CHARS:
            yield pa.RecordBatch.from_pylist(some, schema)
            some, chars = [], 0
    yield pa.RecordBatch.from_pylist(some, schema)


def _chunked(kind: pa.DataType, most: int):
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, int, _Chunk]]:
        key, task, chunk = None, None, None
        for batch in batches:
            for key_now, task, turn, role, text, said, copies in zip(*(x.to_pylist() for x in batch.columns)):
                for _ in range(copies):
                    if chunk is not None and (key_now != key or len(chunk.kinds) >= most or chunk.chars >= CHUNK_CHARS):
                        yield key, task, chunk
                        chunk = None
                    key, chunk = key_now, chunk or _Chunk()
                    chunk.add(turn, role, text, said)
        if chunk is not None:
            yield key, task, chunk

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """``cut`` marks the first and last chunk of a task and those beside another of the same conversation."""
        before = held = None
        for number, after in enumerate(chain(chunks(batches), [None])):
            if held is not None:
                key, task, chunk = held
                cut = before is None or after is None or key in (before[0], after[0])
                yield {"id": key} | chunk.row(task, number, cut)
                before = held
            held = after

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted turns as chunks of conversations."""
        yield from _in_batches(rows(batches), pa.schema([("id", kind), *_CHUNK_ARROW]))

    return run


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prices before each chunk, and for each state before it the one after it."""
    for batch in batches:
        before, states = [], []
        for kinds, end in zip(batch.column("kinds").to_pylist(), batch.column("end").to_pylist()):
            prices = all_prices(kinds, tuple(end))
            before.append(prices[0])
            states.append([trace(kinds, prices, state)[2] for state in range(4)])
        columns = [pa.array(x, pa.list_(pa.int32())) for x in (before, states)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "before", "states"])


def _without_repeats(cut: DataFrame) -> DataFrame:
    """``id``, ``task``, ``chunk`` and ``kinds`` of chunks, where turns that an earlier chunk of the conversation holds must go too."""
    place = F.struct("task", "chunk", "at")
    said = cut.select("id", "task", "chunk", F.posexplode("said").alias("at", "said")).where("said is not null")
    first = said.groupBy(F.col("id").alias("of"), F.col("said").alias("same")).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = said.join(first, F.col("id").eqNullSafe(F.col("of")) & (F.col("said") == F.col("same"))).where(place > F.col("first"))
    again = again.groupBy(F.col("task").alias("t"), F.col("chunk").alias("c")).agg(F.collect_set("at").alias("again"))
    found = cut.select("id", "task", "chunk", "kinds").join(again, (F.col("task") == F.col("t")) & (F.col("chunk") == F.col("c")), "left").drop("t", "c")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = []
            for old, places in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                gone = set(places or ())
                kinds.append("".join("-" if i in gone else x for i, x in enumerate(old)) if gone else old)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(kinds, pa.string())], ["id", "task", "chunk", "kinds"])

    return in_batches(found).mapInArrow(run, found.drop("again").schema)


def _settled(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the prices at their ends, which passes over them mend until each agrees with the next chunk."""
    end = F.array(*map(F.lit, END))
    following = F.coalesce(F.lead("before").over(Window.partitionBy("id").orderBy("task", "chunk")), end)
    schema = f"{', '.join(f'{x.name} {x.dataType.simpleString()}' for x in chunks.schema)}, end array<int>, before array<int>, states array<int>"
    rows, right = chunks.withColumn("end", end), None
    while True:
        found = in_batches(rows).mapInArrow(_searched, schema)
        found = stored((found if right is None else found.unionByName(right)).withColumn("following", following), "repair-prices")
        wrong = found.where("following <> end")
        if wrong.isEmpty():
            return found.drop("following")
        rows = wrong.select(*chunks.columns, F.col("following").alias("end"))
        right = found.where("following = end").drop("following")


def _entered(chunks: pa.Table) -> pa.Table:
    """State in which each chunk of a conversation begins, and whether it is the last."""
    chunks = chunks.sort_by([("task", "ascending"), ("chunk", "ascending")])
    state, found = START, []
    for states in chunks.column("states").to_pylist():
        found.append(state)
        state = states[state]
    last = [False] * (len(found) - 1) + [True]
    return pa.table({"t": chunks.column("task"), "c": chunks.column("chunk"), "state": pa.array(found, pa.int32()), "last": pa.array(last)})


def _edited(kinds: str, roles: list[str], texts: list[str | None], end: Prices, state: int, last: bool) -> tuple[str, int, list[str], list[str]]:
    """Audit, price, and the roles and texts of a chunk after its edits."""
    edits, price, after = trace(kinds, all_prices(kinds, end), state)
    if last and END[after]:
        inserts = END[after] // INSERT
        edits, price = [*edits, "I" * inserts], price + END[after]
        roles, texts = [*roles, ""], [*texts, ""]
    new_roles, new_texts = [], []
    for initials, role, text in zip(edits, roles, texts):
        for initial in initials:
            if initial != "D":
                state = SYSTEM if initial == "K" and role[0] == "s" else _INSERTED[state]
                new_roles.append(role if initial == "K" else ROLES[state])
                new_texts.append("" if initial == "I" else text)
    return "".join(edits), price, new_roles, new_texts


def _repaired(kind: pa.DataType):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            kinds = row["kinds"]
            audit, price, roles, texts = _edited(kinds, row["roles"], row["texts"], tuple(row["end"]), row["state"], row["last"])
            faults = {"duplicate": kinds.count("-") - row["blank"], "truncated": sum(map(str.isupper, kinds))}
            yield row | faults | {"price": price, "audit": audit, "roles": roles, "texts": texts}

    return lambda batches: _in_batches(rows(batches), pa.schema([("id", kind), *_REPAIRED]))


def repair(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    chunk_turns: int = CHUNK_TURNS,
) -> DataFrame:
    """Repaired conversations in chunks; ``repaired_turns`` and ``audits`` turn them into rows.

    Turns go by number, NULL first, then by role and text. Blank turns and those
    whose role and text were seen before must go. A text that breaks off (its last
    visible character is none of ``.!?``) makes keeping its turn dearer. A NULL
    role or text counts as one blank. Rows without an id form one conversation.
    Other columns are ignored, and an empty table gives no chunks.
    """
    named = [F.col(id_column).alias("id"), F.col(turn_column).cast("long").alias("turn")]
    named += [F.coalesce(F.col(x), F.lit(" ")).alias(y) for x, y in ((role_column, "role"), (text_column, "text"))]
    rows = turns.select(*named).groupBy("id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    rows = rows.repartitionByRange("id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions("id", "turn", "role", "text")
    rows = rows.select("id", F.spark_partition_id().alias("task"), "turn", "role", "text", F.xxhash64("role", "text").alias("said"), "copies")
    id_field, kind = rows.schema["id"], to_arrow_type(rows.schema["id"].dataType)
    chunks = stored(in_batches(rows).mapInArrow(_chunked(kind, chunk_turns), _schema(id_field, _CHUNK_ARROW)), "repair-chunks")

    cut = _settled(_without_repeats(chunks.where("cut")))
    entered = cut.select("id", "task", "chunk", "states").groupBy("id").applyInArrow(_entered, "t int, c int, state int, last boolean")
    place = (F.col("task") == F.col("t")) & (F.col("chunk") == F.col("c"))
    plan = cut.select("task", "chunk", F.col("kinds").alias("settled"), "end").join(entered, place).drop("task", "chunk")
    whole = chunks.drop("cut", "said").join(plan, place, "left").drop("t", "c")
    known = {"kinds": F.coalesce("settled", "kinds"), "end": F.coalesce("end", F.array(*map(F.lit, END))), "state": F.coalesce("state", F.lit(START)), "last": F.coalesce("last", F.lit(True))}
    rows = whole.withColumns(known).drop("settled")
    return in_batches(rows).mapInArrow(_repaired(kind), _schema(id_field, _REPAIRED))


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The turns of repaired conversations: ``id``, ``role``, ``text``, and ``task``, ``chunk`` and ``place``, by which they are in order."""
    both = repaired.select("id", "task", "chunk", F.posexplode(F.arrays_zip("roles", "texts")).alias("place", "turn"))
    return both.select("id", "task", "chunk", "place", F.col("turn.roles").alias("role"), F.col("turn.texts").alias("text"))


_SOUND = ("su", "ua", "au")


class _Audit:
    """What is known of a conversation, chunk by chunk."""

    def __init__(self):
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "price"), 0)
        self.illegal = self.numbers = 0
        self.first = self.last = None
        self.initial, self.audit, self.digest, self.said = "", [], sha256(), False

    def add(self, row: dict) -> None:
        for name in self.counts:
            self.counts[name] += row[name]
        initials = self.initial + row["initials"]
        self.illegal += sum(initials[i : i + 2] not in _SOUND for i in range(len(initials) - 1))
        self.initial = initials[-1]
        if row["numbers"]:
            self.numbers += row["numbers"] - (self.last == row["first_turn"])
            self.first, self.last = row["first_turn"] if self.first is None else self.first, row["last_turn"]
        self.audit.append(row["audit"])
        for role, text in zip(row["roles"], row["texts"]):
            self.digest.update(f"{chr(10) if self.said else ''}{role}:{text}".encode())
            self.said = True

    def row(self) -> dict:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        found = {"gaps": gaps, "illegal": self.illegal, "cost": self.counts["price"], "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}
        return self.counts | found


def _audited(kind: pa.DataType):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        key, audit = None, None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if audit is not None and row["id"] != key:
                yield {"id": key} | audit.row()
                audit = None
            key, audit = row["id"], audit or _Audit()
            audit.add(row)
        if audit is not None:
            yield {"id": key} | audit.row()

    return lambda batches: _in_batches(rows(batches), pa.schema([("id", kind), *_AUDIT]))


def audits(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the edits and their price, and a digest of what they leave.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may
    not follow each other. ``audit`` holds the initials of Keep, Relabel, Delete
    and Insert in order, and ``repaired_sha256`` hashes ``role:text`` of all
    repaired turns, joined by line breaks. Such a hash runs over a whole
    conversation, so its chunks meet in one task, which holds one at a time.
    """
    ordered = repaired.repartition("id").sortWithinPartitions("id", "task", "chunk")
    field = repaired.schema["id"]
    return in_batches(ordered).mapInArrow(_audited(to_arrow_type(field.dataType)), _schema(field, _AUDIT))
