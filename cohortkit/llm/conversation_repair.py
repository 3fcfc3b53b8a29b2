"""Repairing the structure of conversations with the cheapest edits.

A well-formed conversation may begin with a system turn and then alternates between user and assistant, who has the last word.
Rows that are blank or repeat an earlier one must go, and rows that break off in mid-sentence should. The cheapest edits
are found by dynamic programming over the role that the last kept row had (Viterbi). Its survivors, the best edits that lead
to each role, form a tree of backpointers with reference counts. As soon as they all pass through one node, what lies
before it is settled and written out, so a long conversation flows through instead of being held.

Where two ways cost the same, the one whose edits come first in the alphabet wins. That depends on all edits since the two parted.
Every survivor therefore keeps its rank among the others, which is the order of their complete edits, and a tie is decided
by the ranks and the last edit.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.tables import SPACE

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# What the last kept row was: none yet, system, user or assistant. By it, the only role that may be written next and what follows.
START, SYSTEM, USER, ASSISTANT = range(4)
WRITTEN = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}


def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """``(from, to, cost, edits)`` for a row: K keeps, R changes the role, D deletes, and I before them inserts a row first.

    Two insertions side by side never pay, nor does one before a deletion come first in the alphabet.
    """
    moves = [(state, state, DELETE, "D") for state in range(4)]
    if fault in ("blank", "duplicate"):
        return moves
    extra = TRUNCATED if fault else 0
    for state in range(4):
        for before, cost, edits in ((state, extra, ""), (WRITTEN[state][1], extra + INSERT, "I")):
            if (before, initial) in KEPT:
                moves.append((state, KEPT[before, initial], cost, edits + "K"))
            moves.append((state, WRITTEN[before][1], cost + REROLE, edits + "R"))
    return moves


class Repair:
    """The survivors of one conversation. ``add`` and ``end`` return the rows that are settled, as ``(row, edit, new role)``."""

    MOVES: dict[tuple[str, str | None], list[tuple[int, int, int, str]]] = {}

    def __init__(self):
        # By state: cost, rank and node. A node is [references, the node before, edits].
        self.survivors = {START: (0, 0, [1, None, ""])}
        # Rows that are not settled, each with the nodes that survivors pass through.
        self.open: deque[tuple[tuple, list[list]]] = deque()
        self.state = START

    def add(self, row: tuple, role: str, fault: str | None) -> list[tuple]:
        key = (role[:1] if role[:1] in "sua" else "", fault)
        moves = self.MOVES.get(key) or self.MOVES.setdefault(key, _moves(*key))
        best: dict[int, tuple] = {}
        for before, after, cost, edits in moves:
            if before in self.survivors:
                paid, rank, node = self.survivors[before]
                found = (paid + cost, rank, edits, node)
                if after not in best or found[:3] < best[after][:3]:
                    best[after] = found
        ordered = sorted(best.items(), key=lambda item: item[1][1:3])
        old, self.survivors, nodes = self.survivors, {}, []
        for rank, (state, (cost, _, edits, node)) in enumerate(ordered):
            node[0] += 1
            nodes.append([1, node, edits])
            self.survivors[state] = (cost, rank, nodes[-1])
        self.open.append((row, nodes))
        for _, _, node in old.values():
            self._release(node)
        return self._settled()

    def end(self) -> list[tuple]:
        """The rest; the conversation ends with an assistant, who is inserted if need be, or is empty."""
        ends = [(cost + (INSERT if state == USER else 0), rank, state) for state, (cost, rank, _) in self.survivors.items() if state != SYSTEM]
        last = min(ends)[2]
        for state, (_, _, node) in self.survivors.items():
            if state != last:
                self._release(node)
        rows = self._settled()
        return [*rows, (None, "I", WRITTEN[USER][0])] if last == USER else rows

    @staticmethod
    def _release(node: list | None) -> None:
        while node is not None:
            node[0] -= 1
            if node[0]:
                return
            node = node[1]

    def _settled(self) -> list[tuple]:
        rows = []
        while self.open:
            row, nodes = self.open[0]
            live = [node for node in nodes if node[0]]
            if len(live) > 1:
                break
            live[0][1] = None
            self.open.popleft()
            for edit in live[0][2]:
                role = None
                if edit in "IR":
                    role, self.state = WRITTEN[self.state]
                elif edit == "K":
                    role = row[2]
                    self.state = KEPT[self.state, role[0]]
                rows.append((None if edit == "I" else row, edit, role))
        return rows


def with_faults(rows: DataFrame) -> DataFrame:
    """``rows`` with the first ``fault`` of each, in partitions of whole conversations and in order of their turns.

    Faults are ``blank`` (nothing visible), ``duplicate`` (role and text stood earlier) and ``truncated`` (no full stop, exclamation or
    question mark at the end). Null turns come first. Rows of the same turn are ordered by role and text.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    whole = rows.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    )
    return (
        whole.withColumn("copy", copies)
        .withColumn("fault", fault)
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy")
        .drop("copy")
    )


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Every row of ``conv_id``, ``turn``, ``role`` and ``text`` with its ``fault``, its ``edit`` (K, R, D or I) and its ``new_role``.

    Conversations stay whole and in order within a partition. Inserted rows have no turn and role and an empty text; deleted ones
    have no new role. Null roles and texts count as empty ones. Rows without an id are one conversation. Further columns are left out.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair = None, Repair()
        for batch in batches:
            out = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or row[0] != current[0]:
                    if current is not None:
                        out += [(current[0], *settled) for settled in repair.end()]
                    current, repair = (row[0],), Repair()
                out += [(row[0], *settled) for settled in repair.add(row, row[2], row[4])]
            yield edited(out)
        if current is not None:
            yield edited([(current[0], *settled) for settled in repair.end()])

    def edited(out: list[tuple]) -> pa.RecordBatch:
        rows = [(conv, *(row[1:] if row else (None, None, "", None)), edit, role) for conv, row, edit, role in out]
        return pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(zip(*rows) if rows else [[]] * 7, kinds)], names=names)

    schema = T.StructType(
        [rows.schema["conv_id"], rows.schema["turn"], *T._parse_datatype_string("role string, text string, fault string, edit string, new_role string").fields]
    )
    names = schema.names
    kinds = [pa.int64() if isinstance(f.dataType, T.LongType) else pa.int32() if isinstance(f.dataType, T.IntegerType) else pa.string() for f in schema]
    return with_faults(rows).mapInArrow(repair, schema)


class Summary:
    """What ``repair_summary`` says of a conversation, row by row."""

    def __init__(self):
        self.turns, self.first, self.last = 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.cost, self.before = 0, 0, None
        self.audit, self.digest, self.written = [], hashlib.sha256(), False

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        if turn is not None and turn != self.last:
            self.turns, self.first, self.last = self.turns + 1, turn if self.first is None else self.first, turn
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        self.audit.append(edit)
        if edit != "D":
            self.digest.update(f"{chr(10) if self.written else ''}{new_role}:{text}".encode())
            self.written = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_summary(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose order it needs.

    ``gaps`` counts the turns missing between the first and the last, ``illegal`` the neighbours whose roles may not follow
    each other, both before the repair. ``audit`` has the edits in order, and ``repaired_sha256`` is the digest of what is
    left: ``role:text``, joined by line feeds.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary = None, Summary()
        for batch in batches:
            done = []
            for conv, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or conv != current[0]:
                    if current is not None:
                        done.append((current[0], *summary.row()))
                    current, summary = (conv,), Summary()
                summary.add(*row)
            if done:
                yield table(done)
        if current is not None:
            yield table([(current[0], *summary.row())])

    def table(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(column)) for column in zip(*done)], names=names)

    schema = T.StructType([repaired.schema["conv_id"], *T._parse_datatype_string(SUMMARY).fields])
    names = schema.names
    return repaired.mapInArrow(summarise, schema)
