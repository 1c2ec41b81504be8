"""Repair of conversations whose turns don't take turns any more.

A sound conversation may open with a system turn; then user and assistant
alternate, the user first and the assistant last.  Its rows are edited so that
they do, at the least cost.  The search is a Viterbi walk: after each row it
keeps one best list of edits for each role that could have spoken last.  These
survivors share their beginning, held as a tree of edits.  As soon as all of
them agree on an edit it is final, given out and forgotten, so memory holds
only what is still open, however long the conversation is.

Equally dear lists are told apart by the whole order of their edits.  After a
row no survivor's list begins another's, since each has one edit for every row
and ends in one.  So their places in that order settle all later comparisons.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, DELETE, INSERT, REROLE = "K", "D", "I", "R"
KEEP_COST, DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 0, 3, 2, 2, 1
FAULTS = ("blank", "duplicate", "truncated")
# Who may speak after whom; None stands for the beginning.
NEXT = {None: ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
NAMES = {"u": "user", "a": "assistant"}
LAST = (None, "a")  # where a conversation may end
# From any survivor, one insert and one delete lead to whatever another can still reach.
# So a survivor that is dearer by more than both has lost.
MOST_BEHIND = INSERT_COST + DELETE_COST
BLANKS = " \t\n\x0b\x0c\r"


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None


class _Edit:
    """One edit of the tree; `uses` counts the edits after it and the survivors that end in it."""

    __slots__ = ("kind", "line", "before", "after", "uses")

    def __init__(self, kind: str, line: str | None, before: "_Edit | None") -> None:
        self.kind, self.line, self.before, self.uses = kind, line, before, 0
        self.after: set[_Edit] = set()


class _Way(NamedTuple):
    """A list of edits: a survivor's, whose place among them is `rank`, and more `kinds`."""

    cost: int
    rank: int
    kinds: str
    edit: _Edit

    def then(self, kind: str, cost: int, line: str | None) -> "_Way":
        return _Way(self.cost + cost, self.rank, self.kinds + kind, _Edit(kind, line, self.edit))


def _best(ways: list[_Way]) -> _Way:
    """The cheapest way; of equal ones that whose kinds come first in the alphabet."""
    return min(ways, key=lambda way: way[:3])


class Repair:
    """Reads the turns of one conversation in order and finds the cheapest edits.

    `audit` and `digest` receive edits as soon as they are final.
    """

    def __init__(self) -> None:
        self.root = _Edit("", None, None)
        self.root.uses = 1
        self.survivors: dict[str | None, _Way] = {None: _Way(0, 0, "", self.root)}
        self.audit = bytearray()
        self.digest = hashlib.sha256()
        self.any_line = False

    def read(self, turn: Turn) -> None:
        found: dict[str | None, list[_Way]] = {}
        extra = TRUNCATED_COST if turn.fault == "truncated" else 0
        for last, way in self._with_inserts().items():
            found.setdefault(last, []).append(way.then(DELETE, DELETE_COST, None))
            if turn.fault in ("blank", "duplicate"):
                continue
            for role in NEXT[last]:
                if turn.role[:1] == role:
                    found.setdefault(role, []).append(
                        way.then(KEEP, KEEP_COST + extra, f"{turn.role}:{turn.text}"))
                elif role in NAMES:
                    found.setdefault(role, []).append(
                        way.then(REROLE, REROLE_COST + extra, f"{NAMES[role]}:{turn.text}"))
        chosen = {last: _best(ways) for last, ways in found.items()}
        most = min(way.cost for way in chosen.values()) + MOST_BEHIND
        self._take({last: way for last, way in chosen.items() if way.cost <= most})

    def finish(self) -> int:
        """Decide what is still open; returns the cost."""
        ends = self._with_inserts()
        best = _best([ends[last] for last in LAST if last in ends])
        self._take({None: best})
        return best.cost

    def _with_inserts(self) -> dict[str | None, _Way]:
        """The survivors and what they reach by adding empty turns, never more than two."""
        reached = dict(self.survivors)
        for _ in range(2):
            for last, way in list(reached.items()):
                for role in NEXT[last]:
                    if role in NAMES:
                        added = way.then(INSERT, INSERT_COST, f"{NAMES[role]}:")
                        reached[role] = _best([reached.get(role, added), added])
        return reached

    def _take(self, chosen: dict[str | None, _Way]) -> None:
        old = self.survivors
        order = sorted(chosen, key=lambda last: chosen[last][1:3])
        self.survivors = {last: _Way(chosen[last].cost, rank, "", chosen[last].edit)
                          for rank, last in enumerate(order)}
        for way in self.survivors.values():
            self._hold(way.edit)
        for way in old.values():
            self._release(way.edit)
        # With a single branch left, its first edit is final.
        while self.root.uses == 1 and self.root.after:
            self.root = self.root.after.pop()
            self.root.before = None
            self._final(self.root)

    def _hold(self, edit: _Edit) -> None:
        edit.uses += 1
        # An edit joins the tree when its first survivor is held.
        while edit.uses == 1 and edit.before is not None:
            edit.before.after.add(edit)
            edit.before.uses += 1
            edit = edit.before

    def _release(self, edit: _Edit) -> None:
        edit.uses -= 1
        while not edit.uses and edit.before is not None:
            edit.before.after.discard(edit)
            edit.before.uses -= 1
            edit = edit.before

    def _final(self, edit: _Edit) -> None:
        self.audit += edit.kind.encode()
        if edit.line is not None:
            if self.any_line:
                self.digest.update(b"\n")
            self.digest.update(edit.line.encode())
            self.any_line = True


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id, turn, role, text``) with the first ``fault`` of each row, or null.

    A row is blank without any visible character, a duplicate if the same role
    has said the same before, and truncated if it doesn't end in ``.``, ``!``
    or ``?``.  The rows of a conversation come to one partition, where Spark
    sorts them on disk if need be.
    """
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    said = F.sha2(F.encode(F.concat_ws("\n", F.length("role"), "role", "text"), "UTF-8"), 256)
    earlier = Window.partitionBy("conv_id", "said").orderBy("turn")
    trimmed = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = (F.when(trimmed == "", "blank")
             .when(F.row_number().over(earlier) > 1, "duplicate")
             .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (turns.repartition(parts, "conv_id").withColumn("said", said)
            .select("conv_id", "turn", "role", "text", fault.alias("fault")))


REPORT = pa.schema([
    ("conv_id", pa.int64()), *[(name, pa.int64()) for name in (
        "gaps", *FAULTS, "illegal", "cost")], ("audit", pa.string()),
    ("repaired_sha256", pa.string())])


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A report for each conversation of a partition sorted by conversation and turn."""
    done, conv_id, repair = [], None, None
    faults, illegal, numbers, last_role, last_turn = {}, 0, [], None, None

    def report():
        cost = repair.finish()
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        return (conv_id, gaps, *(faults[name] for name in FAULTS), illegal, cost,
                repair.audit.decode(), repair.digest.hexdigest())

    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in
                   ("conv_id", "turn", "role", "text", "fault")]
        for row_id, turn, role, text, fault in zip(*columns):
            if repair is None or row_id != conv_id:
                if repair is not None:
                    done.append(report())
                conv_id, repair = row_id, Repair()
                faults, illegal, numbers = dict.fromkeys(FAULTS, 0), 0, []
                last_role = last_turn = None
            if turn is not None:
                numbers = [numbers[0], turn, numbers[2] + (turn != last_turn)] if numbers \
                    else [turn, turn, 1]
                last_turn = turn
            if fault:
                faults[fault] += 1
            if last_role is not None:
                illegal += last_role[:1] + role[:1] not in ("su", "ua", "au")
            last_role = role
            repair.read(Turn(role, text, fault))
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*done), REPORT.types)], schema=REPORT)
            done = []
    if repair is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(report(), REPORT.types)], schema=REPORT)


def repaired(turns: DataFrame) -> DataFrame:
    """What each conversation of ``turns`` (``conv_id, turn, role, text``) lacks and how it is mended.

    One row per conversation: ``gaps`` counts turn numbers missing between its
    first and last; ``blank``, ``duplicate`` and ``truncated`` its faulty rows;
    ``illegal`` the neighbours that may not follow each other; ``cost`` and
    ``audit`` tell the cheapest edits (Keep, Rerole, Delete, Insert), and
    ``repaired_sha256`` identifies the mended text.

    Rows stand in the order of their turn, those without one first, and equal
    turns in the order of role and text.  A null role or text counts as a
    blank.  Rows without a ``conv_id`` are one conversation.  A conversation is
    read in order by a single task, which keeps only undecided edits and one
    letter for each edit made.
    """
    filled = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                          F.col("turn").cast("long").alias("turn"),
                          F.coalesce("role", F.lit(" ")).alias("role"),
                          F.coalesce("text", F.lit(" ")).alias("text"))
    schema = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in REPORT)
    return with_faults(filled).sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        _repair_batches, schema)
