"""Conversations mended into turns that alternate, by the cheapest edits.

A mended conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Each row is kept (free), given the role user or
assistant (2) or deleted (3); a turn without text may be inserted anywhere (2).
Blank rows and repeats must go, and a kept row that breaks off costs 1. Of
equally cheap repairs, the one whose edits spell the ASCII-least word counts.

Rows of one conversation pass through one task in order, since the digest of
its text can only be computed so. The task keeps no rows: it carries one open
repair for each role that may have come last, with its digest so far, and
writes out the edits that all open repairs share. Memory thus grows by one
letter a row. Spark sorts the rows, on disk if need be.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.llm.audit_trail import Step, precedes, settle, letters

# What came last in a repair: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
# The role that a turn takes, what may precede it, and what then came last.
TURNS = (("user", (NOTHING, SYSTEM, ASSISTANT), USER), ("assistant", (USER,), ASSISTANT))
FOLLOWING = {"su", "ua", "au"}

SETTLE_ROWS = 4096

_REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
_COUNTS = ("blank", "duplicate", "truncated")


class Repair(NamedTuple):
    """An open repair: what it costs, its edits, and a digest of its turns."""

    cost: int
    edits: Step
    digest: object


def _better(new: tuple[int, Step], old: tuple[int, Step] | None) -> bool:
    return old is None or new[0] < old[0] or (new[0] == old[0] and precedes(new[1], old[1]))


def _extend(options: list[tuple[int, int, int, str, str | None]], repairs: dict[int, Repair], best: dict[int, Repair]) -> dict[int, Repair]:
    """The best of ``best`` and of what the options make of ``repairs``. An
    option is (last before, last after, cost, edit, turn written or None)."""
    chosen: dict[int, tuple[int, Step, int, str | None]] = {}
    for before, after, cost, edit, turn in options:
        if before in repairs:
            new = (repairs[before].cost + cost, Step(repairs[before].edits, edit))
            if _better(new, chosen.get(after) or best.get(after)):
                chosen[after] = (*new, before, turn)
    out = dict(best)
    for after, (cost, edits, before, turn) in chosen.items():
        digest = repairs[before].digest
        if turn is not None:
            digest = digest.copy()
            digest.update((turn if before == NOTHING else "\n" + turn).encode())
        out[after] = Repair(cost, edits, digest)
    return out


INSERTS = [(before, after, 2, "I", f"{role}:") for role, befores, after in TURNS for before in befores]


def _insert(repairs: dict[int, Repair]) -> dict[int, Repair]:
    """Also with turns inserted here; more than two never pay."""
    for _ in range(2):
        repairs = _extend(INSERTS, repairs, repairs)
    return repairs


class Conversation:
    """Faults and open repairs of one conversation, fed row by row."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(_COUNTS, 0)
        self.illegal = self.turns = self.rows = 0
        self.least = self.most = self.role = None
        self.settled: list[str] = []
        self.repairs = _insert({NOTHING: Repair(0, Step(None), hashlib.sha256())})

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.most:
            self.turns += 1
            self.least, self.most = turn if self.least is None else self.least, turn
        if self.role is not None and self.role[:1] + role[:1] not in FOLLOWING:
            self.illegal += 1
        self.role = role
        if fault:
            self.faults[fault] += 1
        options = [(last, last, 3, "D", None) for last in self.repairs]
        if fault not in ("blank", "duplicate"):
            extra = int(fault == "truncated")
            if role[:1] == "s":
                options.append((NOTHING, SYSTEM, extra, "K", f"{role}:{text}"))
            for name, befores, after in TURNS:
                for before in befores:
                    if role[:1] == name[0]:
                        options.append((before, after, extra, "K", f"{role}:{text}"))
                    options.append((before, after, extra + 2, "R", f"{name}:{text}"))
        self.repairs = _insert(_extend(options, self.repairs, {}))
        self.rows += 1
        if self.rows % SETTLE_ROWS == 0:
            done, ends = settle([r.edits for r in self.repairs.values()])
            self.settled.append(done)
            self.repairs = {k: r._replace(edits=end) for (k, r), end in zip(self.repairs.items(), ends)}

    def report(self) -> tuple:
        best = None
        for last in COMPLETE:
            repair = self.repairs.get(last)
            if repair and _better(repair[:2], best and best[:2]):
                best = repair
        gaps = self.most - self.least + 1 - self.turns if self.turns else 0
        audit = "".join(self.settled) + letters(best.edits)
        return (gaps, *self.faults.values(), self.illegal, best.cost, audit, best.digest.hexdigest())


def _repair_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports of the conversations of one task, whose rows come in order."""
    names, now, current = ["conv_id", *(c.split()[0] for c in _REPORT.split(", "))], None, None
    for batch in batches:
        done = []
        for conv, removed, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv != now:
                if current:
                    done.append((now, *current.report()))
                now, current = conv, Conversation()
            if not removed:
                current.add(turn, role, text, fault)
        if done:
            yield _table(done, names, batch)
        last = batch
    if current:
        yield _table([(now, *current.report())], names, last)


def _table(rows: list[tuple], names: list[str], like: pa.RecordBatch) -> pa.RecordBatch:
    columns = [pa.array(column) for column in zip(*rows)]
    columns[0] = columns[0].cast(like.schema.types[0])
    return pa.RecordBatch.from_arrays(columns, names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns(conv_id, turn, role, text)``: its
    faults, and the cheapest edits that mend it.

    * ``gaps``: numbers missing between its least and greatest turn;
    * ``blank``, ``duplicate``, ``truncated``: rows whose first fault is to
      have no text, to repeat role and text of an earlier row, or to end
      without ``.``, ``!`` or ``?``;
    * ``illegal``: neighbours other than system-user, user-assistant and
      assistant-user, by their roles' first letters;
    * ``cost``, ``audit``: price and first letters of the edits Keep, Rerole,
      Delete and Insert;
    * ``repaired_sha256``: digest of the mended turns, ``role:text`` a line.

    Rows are taken by turn, NULL first, then role and text. NULL role or text
    counts as one space. A row whose column ``removed`` is true, if there is
    such a column, has no part in this, but its conversation still gets a row:
    without any other, one with zeros and an empty audit. NULL ``conv_id``
    forms one conversation. A role without letters must be replaced.
    """
    removed = F.coalesce(F.col("removed"), F.lit(False)) if "removed" in turns.columns else F.lit(False)
    filled = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", removed.alias("removed"), F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))
    # One shuffle serves the search for repeats and the repair.
    rows = rows.repartition("conv_id")
    alike = Window.partitionBy("conv_id", "removed", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    last = F.regexp_extract("text", r"([^ \t-\r])[ \t-\r]*\z", 1)
    fault = (
        F.when(last == "", "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    ordered = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_repair_tasks, f"conv_id {kind}, {_REPORT}")
