"""Cheapest repair of conversations by generalised LR parsing of their roles.

A sound conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn.  An LR parser of that grammar reads the turns from first to
last; where a turn doesn't fit, it may be deleted, given another role, or preceded by an
inserted turn, each at a price.  All ways are followed at once on one graph-structured
stack: stacks with equal tops accept the same turns from there on, so of those only the
one with the least cost goes on, and of equal costs the one whose audit, the initials of
its edits, comes first in the alphabet.

Which stack tops follow from which depends only on the tops' relative costs and on the
kind of the next turn, so every such step is worked out once and then looked up.

A conversation is read as a sorted stream: of each turn one reference is kept until the
conversation ends, but never its text.  A second stream applies the edits.  Its turns
depend on each other, and so one task reads a conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelark.llm.storage import stored
from lakelark.session import new_work_dir

DELETE, REROLE, INSERT, KEEP_TRUNCATED = 2, 1, 5, 5
SOUND, TRUNCATED, SPOILT = 0, 1, 2

#: Stack tops by what lies on the stack: nothing, a system turn, a user's turn that opens
#: the first pair, whole pairs, whole pairs after a system turn, and another user's turn.
EMPTY, SYSTEM, FIRST_USER, PAIRS, SYSTEM_PAIRS, NEXT_USER = range(6)
ACCEPTED = (EMPTY, PAIRS, SYSTEM_PAIRS)
SHIFT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): FIRST_USER, (SYSTEM, "u"): FIRST_USER,
         (PAIRS, "u"): NEXT_USER, (SYSTEM_PAIRS, "u"): NEXT_USER}
ROLES = {"u": "user", "a": "assistant"}

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_PLANS = ("conv_id long, turns long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string")
_TURNS = ("conv_id long, place long, turn long, edit string, role string, text string, sha256 string")

#: A stack: for each top its state, and below it what a reduction goes back to.
Stack = tuple[int, ...]


def shift(stack: Stack, role: str) -> Stack | None:
    """The stack after a turn of ``role`` (its initial) and the reductions it allows, if it fits."""
    top = stack[-1]
    if role == "a" and top in (FIRST_USER, NEXT_USER):
        below = stack[:-1] if top == FIRST_USER else stack[:-2]
        return (*below, SYSTEM_PAIRS if below[-1] == SYSTEM else PAIRS)
    return (*stack, SHIFT[top, role]) if (top, role) in SHIFT else None


class StackTops:
    """The live tops of the graph-structured stack: cost, place in audit order, and stack of each.

    No audit of a live top begins another's: each ends with an edit of the last turn, and
    equal edits lead to equal tops.  So their order stands, whatever is added to them.
    """

    __slots__ = ("tops", "_next", "_end")

    def __init__(self, tops: tuple[tuple[int, int, Stack], ...]):
        self.tops = tops
        self._next: dict[tuple[str, int], tuple] = {}
        self._end: tuple[int, int, str] | None = None

    def _inserted(self) -> Iterator[tuple[int, int, str, Stack]]:
        """Every top, as it is and after one or two inserted turns."""
        for cost, nth, stack in self.tops:
            added = ""
            for _ in range(3):
                yield cost, nth, added, stack
                stack = shift(stack, "u") or shift(stack, "a")
                cost, added = cost + INSERT, added + "I"

    def after(self, role: str, fault: int, known: dict[tuple, StackTops]) -> tuple[int, StackTops, list[tuple[int, str]]]:
        """Cost common to all next tops, those tops, and from which top and by which edits each comes."""
        if (role, fault) not in self._next:
            best: dict[int, tuple[int, int, str, Stack]] = {}
            for cost, nth, added, stack in self._inserted():
                ways = [(DELETE, "D", stack)]
                if fault != SPOILT:
                    extra = KEEP_TRUNCATED if fault == TRUNCATED else 0
                    ways += [(extra, "K", shift(stack, role)),
                             *((extra + REROLE, "R", shift(stack, other)) for other in ROLES)]
                for price, edit, to in ways:
                    if to:
                        found = (cost + price, nth, added + edit, to)
                        best[to[-1]] = min(found, best.get(to[-1], found))
            least = min(x[0] for x in best.values())
            order = sorted(best.values(), key=lambda x: x[1:3])
            tops = tuple((cost - least, i, stack) for i, (cost, _, _, stack) in enumerate(order))
            self._next[role, fault] = (least, known.setdefault(tops, StackTops(tops)),
                                       [(nth, edits) for _, nth, edits, _ in order])
        return self._next[role, fault]

    def end(self) -> tuple[int, int, str]:
        """Cost, top and inserted turns of the best way to end here."""
        if self._end is None:
            self._end = min((cost, nth, added) for cost, nth, added, stack in self._inserted()
                            if stack[-1] in ACCEPTED)
        return self._end


_START = StackTops(((0, 0, (EMPTY,)),))
_known: dict[tuple, StackTops] = {_START.tops: _START}


def cheapest_repair(turns: Iterator[tuple[str, int]]) -> tuple[int, str]:
    """Cost and audit of the best repair of turns given as role initial and fault."""
    tops, cost, steps = _START, 0, []
    for role, fault in turns:
        price, tops, came = tops.after(role, fault, _known)
        cost += price
        steps.append(came)
    price, nth, last = tops.end()
    edits = [last]
    for came in reversed(steps):
        nth, edit = came[nth]
        edits.append(edit)
    return cost + price, "".join(reversed(edits))


class _Report:
    """What is counted of one conversation while its turns pass by."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns: list[tuple[str, int]] = []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.distinct = 0
        self.first = self.last = self.line = None

    def add(self, turn: int | None, role: str, blank: bool, again: bool, truncated: bool, line: tuple) -> None:
        again = again or line == self.line
        self.line = line
        fault = "blank" if blank else "duplicate" if again else "truncated" if truncated else None
        if fault:
            self.faults[fault] += 1
        if self.turns and self.turns[-1][0] + role not in ("su", "ua", "au"):
            self.illegal += 1
        self.turns.append((role, SOUND if not fault else TRUNCATED if fault == "truncated" else SPOILT))
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, len(self.turns), min(gaps, 2**63 - 1), *self.faults.values(), self.illegal,
                *cheapest_repair(iter(self.turns)))


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, {"long": pa.int64(), "string": pa.string()}[k]) for c, k in zip(columns, kinds)], list(names))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report = None
    for batch in batches:
        done = []
        for conv_id, turn, role, blank, again, truncated, *line in zip(*(c.to_pylist() for c in batch.columns)):
            if report is None or conv_id != report.conv_id:
                if report is not None:
                    done.append(report.row())
                report = _Report(conv_id)
            report.add(turn, role, blank, again, truncated, (turn, *line))
        yield _table(done, _PLANS)
    if report is not None:
        yield _table([report.row()], _PLANS)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, at, place, stack, digest = "", 0, 0, (EMPTY,), hashlib.sha256()
    conv_id, done = None, []

    def add(edit: str, turn: int | None, role: str, text: str) -> None:
        nonlocal place, stack
        if edit != "K":
            role = ROLES["u" if shift(stack, "u") else "a"]
        stack = shift(stack, role[:1])
        digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        done.append((conv_id, place, turn, edit, role, text, digest.hexdigest()))
        place += 1

    def insert() -> None:
        nonlocal at
        while at < len(audit) and audit[at] == "I":
            add("I", None, "", "")
            at += 1

    for batch in batches:
        for key, plan, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if plan is not None:
                insert()
                conv_id, audit, at, place, stack, digest = key, plan, 0, 0, (EMPTY,), hashlib.sha256()
                continue
            insert()
            if audit[at] != "D":
                add(audit[at], turn, role, text)
            at += 1
        yield _table(done, _TURNS)
        done.clear()
    insert()
    yield _table(done, _TURNS)


def _filled(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(" "))


def _in_order(rows: DataFrame, *first: Column) -> DataFrame:
    """Each conversation in one partition, by turn (null first), role and text."""
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.col("turn").asc_nulls_first(), "role", "text")


class RepairedConversations:
    """Repairs of all conversations of ``rows`` (conv_id, turn, role, text).

    ``plans`` has a row for each conversation: conv_id, turns (rows), gaps (turn numbers
    left out between its least and greatest), blank, duplicate and truncated (turns by
    their first fault), illegal (neighbours whose roles may not follow each other), cost
    and audit (K keep, R give another role, D delete, I insert).  ``turns`` has the turns
    afterwards: conv_id, place (from 0), turn (null if inserted), edit, role, text and
    sha256, the digest of the conversation's ``role:text`` lines up to this one.

    A turn without text beyond blanks, or equal in role and text to an earlier one, is
    deleted.  One that ends without ``.``, ``!`` or ``?`` is truncated and costs more to keep.
    A null role or text counts as one blank; turns without a number come first, and
    equal numbers are ordered by role and text.  Roles are told apart by their first
    letter.  A null conv_id is a conversation like others.  An empty table gives empty
    tables.  Repeated rows count as often as they occur, all but the first as duplicates.
    """

    def __init__(self, rows: DataFrame):
        path = new_work_dir(rows.sparkSession, "conversation-repair")
        self._rows = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                 _filled("role").alias("role"), _filled("text").alias("text"))
        self.plans = stored(self._planned(), f"{path}/plans")
        self.turns = stored(self._repaired(), f"{path}/turns")

    def _planned(self) -> DataFrame:
        line = [F.xxhash64("role", "text").alias("line"), F.xxhash64("text", F.lit(1), "role").alias("line_2")]
        at = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"))
        lines = self._rows.select("*", *line, at.alias("at"))
        repeated = (lines.groupBy("conv_id", "line", "line_2").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n").toDF("c", "l", "l_2", "first"))
        same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("line") == F.col("l")) & (F.col("line_2") == F.col("l_2"))
        text = F.regexp_replace("text", r"[\x20\x09-\x0D]+$", "")
        return (_in_order(lines.join(repeated, same, "left"))
                .select("conv_id", "turn", F.substring("role", 1, 1).alias("role"),
                        (text == "").alias("blank"), F.coalesce(F.col("at") > F.col("first"), F.lit(False)).alias("again"),
                        (~F.substring(text, -1, 1).isin(".", "!", "?")).alias("truncated"), "line", "line_2")
                .mapInArrow(_plan, _PLANS))

    def _repaired(self) -> DataFrame:
        none = F.lit(None)
        plans = self.plans.select("conv_id", "audit", none.cast("long").alias("turn"),
                                  none.cast("string").alias("role"), none.cast("string").alias("text"))
        rows = self._rows.select("conv_id", none.cast("string").alias("audit"), "turn", "role", "text")
        return (_in_order(plans.unionByName(rows), F.col("audit").isNull())
                .select("conv_id", "audit", "turn", "role", "text").mapInArrow(_apply, _TURNS))
