"""Repairing the structure of dialogues at the least cost.

A dialogue should hold an optional system turn and then pairs of a user and an
assistant turn.  Blank turns and repeats of earlier ones have to go; a turn that
breaks off may stay at a price.  Each turn is kept, given another role or
deleted, and empty turns may be put in between.

The cheapest edits are found by depth-first branch and bound.  Prefixes wait on
an explicit stack and are taken in the order of their edits' letters.  The lower
bound of what is left comes from the same dialogue when it may end after any
turn.  The best complete repair so far prunes every prefix whose cost and bound
exceed it, and a table per place and last role drops prefixes that cost no less
than an earlier one.  The search ends when the stack is empty, which proves the
repair optimal.

A search sees one letter per turn, never a text, so a dialogue with a large part
of all turns takes one byte each.  Texts meet their edits in a join on dialogue
and place, and are read in order as a stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

# What came last in the repaired dialogue.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
#: Initials that may follow; the last one is the role that an inserted or changed turn takes.
_ALLOWED = ("su", "u", "a", "u")
_MAY_END = (_NOTHING, _ASSISTANT)
#: The most that ending in place of stopping anywhere can cost: a user and an assistant turn.
_MOST_TO_END = 2 * INSERT_COST
#: Turns that have to be deleted.  Other turns are known by their initial, in capitals if they break off.
_LOST = "x"
_REMEMBERED_LENGTH = 64


def _steps(turn: str, last: int) -> Iterator[tuple[str, int, int]]:
    """Ways to treat ``turn`` after ``last``, by letter: edit, its cost, what comes last then."""
    yield DELETE, DELETE_COST, last
    if turn == _LOST:
        return
    initial, extra = turn.lower(), TRUNCATED_COST if turn.isupper() else 0
    if initial in _ALLOWED[last]:
        yield KEEP, extra, _AFTER[initial]
    wanted = _ALLOWED[last][-1]
    if initial != wanted:
        yield REROLE, REROLE_COST + extra, _AFTER[wanted]


def suffix_bounds(turns: str) -> list[list[int]]:
    """Least cost of the turns from each place on, per last role, if the dialogue may end after any turn."""
    bounds = [[0] * 4]
    for turn in reversed(turns):
        rest = bounds[-1]
        treated = [min(cost + rest[after] for _, cost, after in _steps(turn, last)) for last in range(4)]
        bounds.append([min(treated[last], INSERT_COST + treated[_AFTER[_ALLOWED[last][-1]]]) for last in range(4)])
    return bounds[::-1]


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of ``turns``; of equally cheap ones the first by letters.

    Edits are taken from the stack in the order of their letters, so of two
    prefixes with the same cost at the same place the earlier one is the better.
    """
    bounds = suffix_bounds(turns)
    limit, best = bounds[0][_NOTHING] + _MOST_TO_END, None
    least: dict[tuple[int, int], int] = {}
    edits: list[str] = []
    stack = [(0, _NOTHING, 0, 0, "")]
    while stack:
        place, last, cost, length, edit = stack.pop()
        reach = cost + bounds[place][last]
        if reach > limit or (reach == limit and best is not None) or least.get((place, last), cost + 1) <= cost:
            continue
        least[place, last] = cost
        del edits[max(length - 1, 0):]
        edits.append(edit)
        if place == len(turns) and last in _MAY_END:
            limit, best = cost, "".join(edits)
            continue
        following = [(place + 1, after, cost + price, length + 1, letter)
                     for letter, price, after in (_steps(turns[place], last) if place < len(turns) else ())]
        inserted = place, _AFTER[_ALLOWED[last][-1]], cost + INSERT_COST, length + 1, INSERT
        stack += sorted([*following, inserted], key=lambda step: step[-1], reverse=True)
    return limit, best


_cheapest_of_short = lru_cache(maxsize=1 << 14)(cheapest_edits)


def repaired_roles(turns: str, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """For each edit the place of its turn (none if inserted) and the role it gives (none if it gives none)."""
    last, place = _NOTHING, 0
    for edit in edits:
        role = None
        if edit in (INSERT, REROLE):
            last = _AFTER[_ALLOWED[last][-1]]
            role = "user" if last == _USER else "assistant"
        elif edit == KEEP:
            last = _AFTER[turns[place].lower()]
        yield (None if edit == INSERT else place), role
        place += edit != INSERT


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of every dialogue; rows come dialogue by dialogue, in order."""

    def edits_of(dialogue, letters: list[str]) -> pa.RecordBatch:
        turns = "".join(letters)
        _, edits = (_cheapest_of_short if len(turns) <= _REMEMBERED_LENGTH else cheapest_edits)(turns)
        at, roles = zip(*repaired_roles(turns, edits))
        return pa.RecordBatch.from_arrays(
            [pa.array([dialogue] * len(edits), id_type), pa.array(range(len(edits)), pa.int64()),
             pa.array(at, pa.int64()), pa.array(list(edits)), pa.array(roles, pa.string())],
            names=["dialogue", "place", "at", "edit", "new_role"])

    current, letters, id_type = None, [], None
    for batch in batches:
        id_type = batch.column("dialogue").type
        for dialogue, letter in zip(batch.column("dialogue").to_pylist(), batch.column("letter").to_pylist()):
            if letters and dialogue != current:
                yield edits_of(current, letters)
                letters = []
            current = dialogue
            letters.append(letter)
    if letters:
        yield edits_of(current, letters)


def _marked_turns(turns: DataFrame, id_column: str) -> DataFrame:
    """Turns in order (``at`` from 0) with their fault."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select(F.col(id_column).alias("dialogue"), "turn", role.alias("role"), text.alias("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    whole = Window.partitionBy("dialogue").orderBy(*order)
    same = Window.partitionBy("dialogue", "role", "text").orderBy("turn")
    # Both windows and the search run on this one exchange.
    rows = rows.repartition("dialogue").withColumn("copy", F.row_number().over(same)).withColumn(
        "at", F.row_number().over(whole).cast("long") - 1)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return rows.withColumn("fault", fault).drop("copy")


def _letter() -> Column:
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin(*_AFTER), initial).otherwise("o")
    return (F.when(F.col("fault").isin("blank", "duplicate"), _LOST)
            .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))


def repair_dialogues(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """The cheapest edits that give every dialogue a legal structure, one row per edit.

    ``turns`` holds the id column, turn (a number), role and text.  Rows lie in the
    order of turn (null first), then role and text, so rows that share a turn have
    a defined order.  A null role or text counts as empty, an empty or unknown role
    is never kept, and rows without an id form one dialogue.  Other columns are
    ignored, whatever their names; an empty table gives no rows.

    Returns the id, ``place`` (order of the edits, from 0), ``edit`` (D, I, K or R for
    delete, insert, keep and change the role), ``cost``, ``turn``, ``fault`` (blank,
    duplicate, truncated or null), ``old_role``, ``role`` and ``text``.  The repaired
    dialogue is what is left without the rows of edit D.
    """
    marked = _marked_turns(turns, id_column)
    id_type = marked.schema["dialogue"].dataType.simpleString()
    edits = (marked.select("dialogue", "at", _letter().alias("letter")).sortWithinPartitions("dialogue", "at")
             .select("dialogue", "letter")
             .mapInArrow(_search, f"dialogue {id_type}, place long, at long, edit string, new_role string"))
    marked = marked.withColumnsRenamed({"dialogue": "its_dialogue", "at": "its_at", "role": "old_role"})
    joined = edits.join(marked, F.col("dialogue").eqNullSafe(F.col("its_dialogue")) & (F.col("at") == F.col("its_at")),
                        "left")
    price = F.create_map(*[F.lit(v) for pair in {DELETE: DELETE_COST, INSERT: INSERT_COST, KEEP: 0,
                                                 REROLE: REROLE_COST}.items() for v in pair])
    stays_truncated = (F.col("fault") == "truncated") & (F.col("edit") != DELETE)
    return joined.select(
        F.col("dialogue").alias(id_column), "place", "edit",
        (price[F.col("edit")] + F.when(stays_truncated, TRUNCATED_COST).otherwise(0)).alias("cost"), "turn", "fault",
        "old_role", F.coalesce("new_role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


class _Report:
    """What one dialogue's edits come to, taken row by row."""

    def __init__(self, dialogue):
        self.dialogue = dialogue
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first_turn = self.last_turn = self.last_initial = None
        self.turns = self.illegal = self.cost = 0
        self.edits: list[str] = []
        self.repaired, self.empty = sha256(), True

    def add(self, edit: str, cost: int, turn: int | None, fault: str | None, old_role: str | None, role: str,
            text: str) -> None:
        self.edits.append(edit)
        self.cost += cost
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last_turn:
                self.turns += 1
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn = turn
            initial = old_role[:1]
            self.illegal += self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au")
            self.last_initial = initial
        if edit != DELETE:
            self.repaired.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.dialogue, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits),
                self.repaired.hexdigest())


def repair_report(repaired: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per dialogue of :func:`repair_dialogues`.

    ``gaps`` (turn numbers missing between the first and the last), counts of
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours that may
    not follow each other), ``cost``, ``audit`` (the edits' letters in order) and
    ``repaired_sha256`` of the repaired ``role:text`` lines.  Texts pass by in order
    and only their hash state is kept.
    """
    id_type = repaired.schema[id_column].dataType.simpleString()
    read = ["edit", "cost", "turn", "fault", "old_role", "role", "text"]
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            types = [ids.type, *[pa.int64()] * len(columns), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays(
                [pa.array(values, of) for values, of in zip(zip(*[r.row() for r in reports]), types)],
                names=[id_column, *columns, "audit", "repaired_sha256"])

        reports: list[_Report] = []
        for batch in batches:
            ids = batch.column("dialogue")
            for dialogue, *row in zip(ids.to_pylist(), *[batch.column(name).to_pylist() for name in read]):
                if not reports or reports[-1].dialogue != dialogue:
                    reports.append(_Report(dialogue))
                reports[-1].add(*row)
            if len(reports) > 1:
                last = reports.pop()
                yield finished()
                reports = [last]
        if reports:
            yield finished()

    rows = repaired.select(F.col(id_column).alias("dialogue"), "place", *read)
    return (rows.repartition("dialogue").sortWithinPartitions("dialogue", "place")
            .mapInArrow(report, f"{id_column} {id_type}, {', '.join(f'{c} long' for c in columns)}, audit string, "
                                "repaired_sha256 string"))
