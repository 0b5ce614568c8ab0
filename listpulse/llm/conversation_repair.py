"""Repair the structure of conversations at the least cost.

A conversation should be an optional system turn, then pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted or inserted, each
at a cost; of all cheapest repairs, the one whose edits come first in the
alphabet is taken.

Both aims are one number. Its high digits are the cost of the edits, its low
digits the edits' letters at fixed places, followed by zeros, so a plain minimum
over sums decides everything. The turns are walked from the last to the first,
and every turn notes the best edit for each state that the conversation may be
in before it. A walk from the first turn then applies the edits.

Every turn has three places for letters: up to two insertions before it, and
its own edit, which ends them. After ``BLOCK`` turns the letters give way to
their order among the states, so the numbers stay short. Turns stream through
both walks; a conversation of any length takes the same memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, RENAME, DELETE, INSERT = 0, 3, 4, 3
# What keeping or renaming a truncated turn costs on top.
TRUNCATED = 3

SPACES = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWS = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}
# The only role that may be inserted or given in each state.
NEXT_ROLE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}

INITIALS = "sua"
MUST_GO, CUT_SHORT, SOUND = range(3)
CODES = {"D": 1, "I": 2, "K": 3, "R": 4}
LETTER_BITS, LETTERS_PER_TURN = 3, 3
TURN_BITS = LETTER_BITS * LETTERS_PER_TURN
BLOCK = 32
COST_PLACE = TURN_BITS * (BLOCK + 1)


def letter_digits(letters: str) -> int:
    """The letters as digits, followed by zeros."""
    digits = 0
    for letter in letters.ljust(LETTERS_PER_TURN):
        digits = digits << LETTER_BITS | CODES.get(letter, 0)
    return digits


def insertions(state: int, n: int) -> int:
    """The state after ``n`` inserted turns."""
    for _ in range(n):
        state = FOLLOWS[state, NEXT_ROLE[state]]
    return state


def turn_edits(initial: str, condition: int) -> list[list[tuple[str, int, int]]]:
    """``(letters, cost, state after)`` of the sensible edits at one turn, for each state before it."""
    choices = []
    for state in STATES:
        best: dict[int, tuple[int, str]] = {}
        for n, edit in product(range(LETTERS_PER_TURN), "DKR"):
            before = insertions(state, n)
            if edit == "D":
                after, cost = before, DELETE
            else:
                after = FOLLOWS.get((before, initial if edit == "K" else NEXT_ROLE[before]))
                cost = (KEEP if edit == "K" else RENAME) + (TRUNCATED if condition == CUT_SHORT else 0)
                if after is None or condition == MUST_GO:
                    continue
            option = (n * INSERT + cost, "I" * n + edit)
            best[after] = min(best.get(after, option), option)
        choices.append([(letters, cost, after) for after, (cost, letters) in best.items()])
    return choices


# By kind of turn: its role's initial (any other counts as one) and its condition.
EDITS = [turn_edits(initial, condition) for initial in (*INITIALS, "") for condition in (MUST_GO, CUT_SHORT, SOUND)]
# Insertions that complete a conversation that ends in each state.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
LAST_VALUES = [len(ENDINGS[s]) * INSERT << COST_PLACE | letter_digits(ENDINGS[s]) for s in STATES]
# The same edits as numbers, for each place in a block.
WEIGHTS = [
    [
        [[(cost << COST_PLACE | letter_digits(letters) << TURN_BITS * place, after) for letters, cost, after in edits] for edits in kind]
        for kind in EDITS
    ]
    for place in range(1, BLOCK + 1)
]


def shortened(values: list[int]) -> list[int]:
    """Numbers that compare like ``values``, their letters replaced by the letters' order."""
    letters = [value & (1 << COST_PLACE) - 1 for value in values]
    order = sorted(set(letters))
    least = min(values) >> COST_PLACE
    return [((value >> COST_PLACE) - least) << COST_PLACE | order.index(own) for value, own in zip(values, letters)]


def best_edits(kinds: Iterator[int], values: list[int], place: int, plans: list[int]) -> tuple[list[int], int]:
    """Walk back over turns; append to ``plans`` the number of the best edit in each state, two bits a state."""
    for kind in kinds:
        if place == BLOCK:
            values, place = shortened(values), 0
        plan, before = 0, []
        for state, edits in enumerate(WEIGHTS[place][kind]):
            sums = [weight + values[after] for weight, after in edits]
            least = min(sums)
            before.append(least)
            plan |= sums.index(least) << 2 * state
        values, place = before, place + 1
        plans.append(plan)
    return values, place


def _plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``plan`` to turns that come conversation by conversation, the last turn first."""
    values, place, conversation = LAST_VALUES, 0, object()
    for batch in batches:
        owners, kinds, plans = batch.column("conv_id").to_pylist(), batch.column("kind").to_pylist(), []
        start = 0
        while start < len(owners):
            if owners[start] != conversation:
                values, place, conversation = LAST_VALUES, 0, owners[start]
            end = start
            while end < len(owners) and owners[end] == conversation:
                end += 1
            values, place = best_edits(iter(kinds[start:end]), values, place, plans)
            start = end
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plans, pa.int16())], [*batch.schema.names, "plan"])


def planned_turns(turns: DataFrame) -> DataFrame:
    """Judge every turn and note its best edits; conversations come whole and in order.

    Adds ``fault`` (``blank``, ``duplicate``, ``truncated`` or null), ``kind`` and
    ``plan``. Turns are ordered by ``turn``, nulls first; equal ones by role and text.
    """
    own = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    said_before = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    written = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(written == "", "blank")
        .when(F.col("again"), "duplicate")
        .when(~F.substring(written, -1, 1).isin(".", "!", "?"), "truncated")
    )
    initial = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    initial = F.when((F.col("role") == "") | (initial == 0), len(INITIALS)).otherwise(initial - 1)
    condition = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault").isNotNull(), CUT_SHORT)
    # Partitioned by conversation once; the windows and both walks keep to it.
    judged = (
        own.repartition("conv_id")
        .withColumn("again", F.row_number().over(said_before) > 1)
        .withColumn("fault", fault)
        .withColumn("kind", initial * 3 + F.coalesce(condition, F.lit(SOUND)))
    )
    order = ["turn", "role", "text", "again"]
    backwards = judged.sortWithinPartitions("conv_id", *[F.col(c).desc_nulls_last() for c in order])
    columns = "conv_id long, turn long, role string, text string, again boolean, fault string, kind int"
    return backwards.mapInArrow(_plan_batches, f"{columns}, plan short").sortWithinPartitions("conv_id", *order)


def edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Apply the plans: ``(conv_id, turn, edit, role, text, cost, fault, former role)`` for every edit, in order.

    An inserted turn has no number, a deleted one no role and text. A
    conversation's last edits come with the batch after it.
    """
    state, conversation, begun = START, None, False

    def insert(n: int) -> Iterator[tuple]:
        nonlocal state
        for _ in range(n):
            yield conversation, None, "I", ROLES[NEXT_ROLE[state]], "", INSERT, None, None
            state = insertions(state, 1)

    for batch in batches:
        edits = []
        for owner, turn, role, text, fault, kind, plan in zip(
            *[batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "kind", "plan")]
        ):
            if owner != conversation or not begun:
                edits += insert(len(ENDINGS[state]))
                state, conversation, begun = START, owner, True
            letters, cost, after = EDITS[kind][state][plan >> 2 * state & 3]
            edits += insert(len(letters) - 1)
            cost -= INSERT * (len(letters) - 1)
            edit = letters[-1]
            if edit == "D":
                edits.append((owner, turn, edit, None, None, cost, fault, role))
            else:
                edits.append((owner, turn, edit, role if edit == "K" else ROLES[NEXT_ROLE[state]], text, cost, fault, role))
            state = after
        yield edits
    yield list(insert(len(ENDINGS[state])))


def _turn_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, place = object(), 0
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])
    for edits in edited_turns(batches):
        rows = []
        for owner, turn, edit, role, text, *_ in edits:
            place = place + 1 if owner == conversation else 0
            conversation = owner
            rows.append((owner, place, turn, edit, role, text))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * 6, schema)], schema=schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, turn, edit, role, text)``: all edits of all conversations.

    ``edit`` is K (kept), R (given another role), D (deleted: no role and text)
    or I (inserted: no ``turn``, empty text); ``place`` counts a conversation's
    edits from 0. The rows that are not deleted make the repaired conversation.
    Null roles and texts count as one space, rows without ``conv_id`` as one
    conversation; other columns are dropped.
    """
    return planned_turns(turns).mapInArrow(
        _turn_batches, "conv_id long, place long, turn long, edit string, role string, text string"
    )


class _Summary:
    """What the report says of one conversation, gathered edit by edit."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.cost, self.illegal, self.initial = conv_id, 0, 0, None
        self.first = self.last = None
        self.n_turns = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit, self.digest, self.gap = bytearray(), hashlib.sha256(), b""

    def add(self, turn: int | None, edit: str, role: str | None, text: str | None, cost: int, fault: str | None, former: str | None):
        self.cost += cost
        self.audit += edit.encode()
        if fault:
            self.faults[fault] += 1
        if former is not None:
            if self.initial is not None and self.initial + former[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = former[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.n_turns += 1
        if role is not None:
            self.digest.update(self.gap + f"{role}:{text}".encode("utf-8", "replace"))
            self.gap = b"\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.n_turns if self.n_turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")  # fmt: skip
_REPORT_TYPES = [pa.int64()] * 7 + [pa.string()] * 2


def _report_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(done: list[_Summary]) -> pa.RecordBatch:
        columns = list(zip(*[s.row() for s in done])) or [[]] * len(_REPORT_TYPES)
        names = [field.split()[0] for field in REPORT.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _REPORT_TYPES)], names)

    current = None
    for edits in edited_turns(batches):
        done = []
        for owner, *edit in edits:
            if current is None or owner != current.conv_id:
                done += [current] if current else []
                current = _Summary(owner)
            current.add(*edit)
        yield rows(done)
    if current:
        yield rows([current])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for every conversation: its faults, and the cheapest repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns with that fault (the first that applies),
    ``illegal`` the neighbours whose roles may not follow each other. ``audit``
    holds the letters of the edits, ``repaired_sha256`` the digest of the
    repaired turns as ``role:text`` lines.
    """
    return planned_turns(turns).mapInArrow(_report_batches, REPORT)
