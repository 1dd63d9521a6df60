"""Repair of conversations whose turns got lost, mixed up or cut off.

A sound conversation is an optional system turn, then user and assistant turns in alternation, ending with the
assistant; or it is empty. The cheapest edits that make it so are found by dynamic programming over the turns in
order, with one best path for each kind of last turn kept. Every path has a single whole number as its weight: the
cost in the high digits, below it the edit letters, one fixed place for each from left to right, with zeros where
a path has written fewer. So the smaller number is the cheaper path or, at equal cost, the one whose letters come
first in ASCII order. Letters of a settled stretch are replaced by one digit with the rank of each path's
letters, which keeps the numbers short in any conversation.

A turn's fault is the first that holds: `blank` (no visible character), `duplicate` (role and text seen earlier in
the conversation) or `truncated` (the last visible character isn't one of `.!?`).

| Edit | Letter | Cost |
|-|-|-|
| keep a turn | K | 0, and 1 if truncated |
| change its role | R | 2, and 1 if truncated |
| delete it (the only edit for blank and duplicate turns) | D | 3 |
| insert a turn without text | I | 2 |

Turns are taken by number (nulls first), then role, then text. A null role or text counts as one space. Repeated rows are
duplicates. A null conversation id is a conversation like any other. An empty table gives an empty result. A conversation passes
through one task as a stream: a turn leaves as soon as all paths agree on it, and 16 bytes stay behind to
recognise its duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SPACES = " \t\n\v\f\r"
#: Kinds of last turn: none yet, system, user, assistant. The next turn may be one of these.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NONE: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Digits of the edit letters in ASCII order; 0 is the end.
LETTERS = {letter: digit for digit, letter in enumerate("DIKR", 1)}
#: Turns whose letters a weight holds: two places each (a turn and one inserted before it), of three bits.
STRETCH = 32
PLACES = 2 * STRETCH + 1
RANK_AT, COST_AT = 3 * PLACES, 3 * PLACES + 2
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
EDIT_FIELDS = "place long, turn long, role string, text string, edit string, fault string, illegal boolean, cost int"


@dataclass
class Step:
    """The edits up to one turn: whether a turn is inserted before it, and what happens to it."""

    before: Step | None
    inserted: int | None
    edit: str
    kind: int


@dataclass
class Path:
    weight: int = 0
    written: int = 0  # letters since the last settled stretch
    last: Step | None = None

    def plus(self, letter: str, cost: int) -> tuple[int, int]:
        return self.weight + (cost << COST_AT) + (LETTERS[letter] << 3 * (PLACES - 1 - self.written)), self.written + 1


@dataclass
class Repair:
    """The state of one conversation while its turns pass."""

    paths: dict[int, Path] = field(default_factory=lambda: {NONE: Path()})
    waiting: list[tuple] = field(default_factory=list)
    seen: set[bytes] = field(default_factory=set)
    since_settled: int = 0
    place: int = 0
    last_initial: str | None = None

    def take(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """Consider one more turn; gives the edits that are certain by now."""
        visible = text.rstrip(SPACES)
        digest = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not visible else "duplicate" if digest in self.seen else "truncated" if visible[-1] not in ".!?" else None
        self.seen.add(digest)
        illegal = self.last_initial is not None and self.last_initial + role[:1] not in ("su", "ua", "au")
        self.last_initial = role[:1]
        self.waiting.append((turn, role, text, fault, illegal))

        best: dict[int, tuple[int, int, Path, int | None, str]] = {}
        for kind, path in self.paths.items():
            new = ASSISTANT if kind == USER else USER
            for start, at, inserted in ((path, kind, None), (Path(*path.plus("I", 2)), new, new)):
                edits = [("D", 3, at)]
                if fault not in ("blank", "duplicate"):
                    extra = fault == "truncated"
                    edits.append(("R", 2 + extra, ASSISTANT if at == USER else USER))
                    if role[:1] in NEXT[at]:
                        edits.append(("K", int(extra), NEXT[at][role[:1]]))
                for letter, cost, to in edits:
                    weight, written = start.plus(letter, cost)
                    if to not in best or weight < best[to][0]:
                        best[to] = (weight, written, path, inserted, letter)
        self.paths = {to: Path(weight, written, Step(path.last, inserted, letter, to)) for to, (weight, written, path, inserted, letter) in best.items()}
        self.since_settled += 1
        if self.since_settled == STRETCH:
            yield from self._settle()

    def _settle(self) -> Iterator[tuple]:
        """Replace the letters of all paths by their rank, and give out the edits that all paths share."""
        letters = {path.weight & (1 << COST_AT) - 1 for path in self.paths.values()}
        ranks = {value: rank for rank, value in enumerate(sorted(letters))}
        for path in self.paths.values():
            path.weight = path.weight >> COST_AT << COST_AT | ranks[path.weight & (1 << COST_AT) - 1] << RANK_AT
            path.written = 0
        self.since_settled = 0
        steps = {id(path.last): path.last for path in self.paths.values()}
        later = 0
        while len(steps) > 1:
            steps = {id(step.before): step.before for step in steps.values() if step}
            later += 1
        common = next(iter(steps.values()))
        if common is not None:
            yield from self._edits(common, len(self.waiting) - later)
            common.before = None

    def _edits(self, last: Step | None, n: int) -> Iterator[tuple]:
        """Edits of the first `n` waiting turns, which end with the step `last`."""
        steps = []
        while last is not None and len(steps) < n:
            steps.append(last)
            last = last.before
        for step, (turn, role, text, fault, illegal) in zip(reversed(steps), self.waiting[:n], strict=True):
            if step.inserted is not None:
                yield self._row(None, ROLES[step.inserted], "", "I", None, False, 2)
            cost = {"D": 3, "R": 2, "K": 0}[step.edit] + (fault == "truncated" and step.edit != "D")
            yield self._row(turn, ROLES[step.kind] if step.edit == "R" else role, text, step.edit, fault, illegal, cost)
        del self.waiting[:n]

    def _row(self, *values: object) -> tuple:
        self.place += 1
        return (self.place, *values)

    def end(self) -> Iterator[tuple]:
        """The remaining edits of the best path that ends in a sound conversation."""
        ends = [(path.weight, kind) for kind, path in self.paths.items() if kind in (NONE, ASSISTANT)]
        if USER in self.paths:
            ends.append((self.paths[USER].plus("I", 2)[0], USER))
        _, kind = min(ends)
        yield from self._edits(self.paths[kind].last, len(self.waiting))
        if kind == USER:
            yield self._row(None, ROLES[ASSISTANT], "", "I", None, False, 2)


def _in_slices(rows: Iterator[tuple], schema: pa.Schema, most_rows: int = 2_000, most_chars: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of limited size."""
    waiting, chars = [], 0
    for row in rows:
        waiting.append(row)
        chars += sum(len(value) for value in row if isinstance(value, str))
        if len(waiting) == most_rows or chars > most_chars:
            yield _as_batch(waiting, schema)
            waiting, chars = [], 0
    if waiting:
        yield _as_batch(waiting, schema)


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn with the edit that repairs its conversation, and the turns to insert.

    Columns: `conv_id`, `place` (1, 2, ... in the conversation), `turn`, `role` (after the edit), `text`, `edit`
    (a letter of the table above), `fault`, `illegal` (its role can't follow the one before), `cost`. Without the rows whose edit is D,
    this is the repaired conversation. Rows of a conversation come together and in order.
    """
    value = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), value(role).alias("role"), value(text).alias("text"))
    schema = T.StructType([rows.schema["conv_id"], *T._parse_datatype_string(EDIT_FIELDS).fields])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            current = state = None
            for conversation, *one in _rows(batches):
                if state is None or conversation != current:
                    if state is not None:
                        yield from ((current, *row) for row in state.end())
                    current, state = conversation, Repair()
                yield from ((current, *row) for row in state.take(*one))
            if state is not None:
                yield from ((current, *row) for row in state.end())

        yield from _in_slices(edits(), to_arrow_schema(schema))

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(repair, schema)


@dataclass
class Summary:
    """What `summarise_repairs` gathers about one conversation."""

    conversation: object
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(COUNTS, 0))
    letters: list[str] = field(default_factory=list)
    digest: object = field(default_factory=sha256)
    first: int | None = None
    last: int | None = None
    numbers: int = 0
    kept: int = 0

    def add(self, turn: int | None, role: str, text: str, edit: str, fault: str | None, illegal: bool, cost: int) -> None:
        self.letters.append(edit)
        self.counts["cost"] += cost
        self.counts["illegal"] += illegal
        if fault:
            self.counts[fault] += 1
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
            self.counts["gaps"] = self.last - self.first + 1 - self.numbers
        if edit != "D":
            self.digest.update((chr(10) * (self.kept > 0) + f"{role}:{text}").encode())
            self.kept += 1

    def row(self) -> tuple:
        return (self.conversation, *self.counts.values(), "".join(self.letters), self.digest.hexdigest())


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of `repair_conversations`: its faults, the cost and letters of its edits, and a digest of the result.

    `gaps` counts the numbers missing between the first and the last turn. `repaired_sha256` is taken over the
    repaired turns as `role:text`, joined by newlines. Takes the rows as `repair_conversations` gives them: together and in order.
    """
    fields = [*(T.StructField(name, T.LongType()) for name in COUNTS), T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())]
    schema = T.StructType([edits.schema["conv_id"], *fields])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summaries() -> Iterator[tuple]:
            current = None
            for conversation, place, *edit in _rows(batches):
                if place == 1:
                    if current:
                        yield current.row()
                    current = Summary(conversation)
                current.add(*edit)
            if current:
                yield current.row()

        yield from _in_slices(summaries(), to_arrow_schema(schema))

    return edits.mapInArrow(summarise, schema)
