"""Repair of conversations whose turns are missing, empty, repeated or in the wrong role.

A repaired conversation is empty or has an optional system turn followed by
pairs of a user and an assistant turn. The cheapest edits that lead there are
found by a Viterbi pass over the turns. Its survivors, the best way into each
state, share a tree of back pointers. Nodes that no survivor needs go as soon as
their last reference does, and once all survivors descend from one node, the
edits up to it are certain and leave the task. So memory follows the stretch
that is still open, not the length of a conversation.

Of equally cheap edits, those that sort first win. That needs a comparison of all
that is still open; the survivors' order under it is kept as ranks, so a tie
costs no walk through the tree.
"""

from __future__ import annotations

import hashlib
import pickle
import shutil
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5  # for every truncated turn that stays
# Two inserted turns and one deleted turn lead from any state to where another one goes on.
# A survivor that costs more than that above the cheapest can neither win nor tie.
SLACK = 2 * COSTS[INSERT] + COSTS[DELETE]
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
# A state is the first letter of the last role so far. These may follow it; "" and "a" may end a conversation.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
SPOOL_BYTES = 8 << 20
BATCH_ROWS, BATCH_BYTES = 10_000, 8 << 20
EDIT_TYPES = {
    "conv_id": pa.int64(), "turn": pa.int64(), "old_role": pa.string(), "fault": pa.string(), "edit": pa.string(),
    "cost": pa.int64(), "role": pa.string(), "text": pa.string(),
}
EDITS = "conv_id long, turn long, old_role string, fault string, edit string, cost long, role string, text string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


def marked(conversations: DataFrame) -> DataFrame:
    """Turns in order within one partition a conversation, each with its first fault.

    Turns go by number, null first, then by role and text. One shuffle by
    conversation serves both sorts, which can spill to disk.
    """
    together = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.regexp_extract("text", r"(?s)([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(F.coalesce(last, F.lit("")) == "", BLANK)
        .when(F.col("_copy") > 1, DUPLICATE)
        .when(~last.isin(".", "!", "?"), TRUNCATED)
    )
    counted = together.withColumn("_copy", F.row_number().over(same)).withColumn("fault", fault).drop("_copy")
    return counted.sortWithinPartitions("conv_id", "turn", "role", "text")


class Node:
    """One edit in the tree of back pointers; ``references`` counts its children and the survivors that end here."""

    __slots__ = ("parent", "children", "references", "edit", "role", "cost")

    def __init__(self, parent: Node | None = None, edit: str = "", role: str | None = None, cost: int = 0) -> None:
        self.parent, self.children, self.references = parent, [], 0
        self.edit, self.role, self.cost = edit, role, cost
        if parent:
            parent.children.append(self)
            parent.references += 1


def release(node: Node) -> None:
    """Give up one reference to ``node``, and with it every ancestor that nothing else needs."""
    node.references -= 1
    while not node.references and node.parent:
        node.parent.children.remove(node)
        node = node.parent
        node.references -= 1


class Repair:
    """The cheapest edits of one conversation, handed out as soon as they are certain."""

    def __init__(self) -> None:
        self.root = Node()
        self.root.references = 1
        self.survivors = {"": (0, self.root)}  # by state: cost and last edit, in the order in which their edits sort

    def _ways(self) -> Iterator[tuple[str, int, int, Node, list]]:
        """Every survivor as it is and with one turn inserted: state, cost, rank, last edit, new edits.

        Two inserted turns in a row are never cheapest: the rest stays in order
        without them, and a system turn alone is cheaper to delete.
        """
        for rank, (state, (cost, node)) in enumerate(self.survivors.items()):
            yield state, cost, rank, node, []
            role = "a" if state == "u" else "u"
            yield role, cost + COSTS[INSERT], rank, node, [(INSERT, ROLES[role], COSTS[INSERT])]

    def _settle(self, best: dict) -> None:
        """Let the best ways (cost, rank, letters, last edit, new edits) into each state survive."""
        before, self.survivors = self.survivors, {}
        most = min(way[0] for way in best.values()) + SLACK
        for state, (cost, _, _, node, edits) in sorted(best.items(), key=lambda way: way[1][1:3]):
            if cost > most:
                continue
            for edit in edits:
                node = Node(node, *edit)
            node.references += 1
            self.survivors[state] = cost, node
        for _, node in before.values():
            release(node)

    def add(self, role: str, fault: str | None) -> None:
        """Extend the survivors by one turn."""
        best: dict = {}
        for state, cost, rank, node, edits in self._ways():
            steps = [(state, DELETE, None, COSTS[DELETE])]
            if fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST if fault == TRUNCATED else 0
                if role and role[0] in NEXT[state]:
                    steps.append((role[0], KEEP, role, extra))
                new = "a" if state == "u" else "u"
                steps.append((new, REROLE, ROLES[new], COSTS[REROLE] + extra))
            for then, edit, new_role, price in steps:
                letters = INSERT * len(edits) + edit
                if then not in best or (cost + price, rank, letters) < best[then][:3]:
                    best[then] = cost + price, rank, letters, node, [*edits, (edit, new_role, price)]
        self._settle(best)

    def finish(self) -> None:
        """Keep only the cheapest survivor that may end the conversation."""
        ends = [(cost, rank, INSERT * len(edits), node, edits) for s, cost, rank, node, edits in self._ways() if s in ENDS]
        self._settle({"": min(ends, key=lambda way: way[:3])})

    def certain(self) -> Iterator[Node]:
        """The edits that all survivors share and that were not handed out before."""
        while self.root.references == 1 and self.root.children:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root


class Waiting:
    """Turns whose edit is still open, first in, first out; beyond ``SPOOL_BYTES`` they wait on disk."""

    def __init__(self) -> None:
        self.file, self.start, self.end = tempfile.SpooledTemporaryFile(SPOOL_BYTES), 0, 0

    def put(self, turn: tuple) -> None:
        self.file.seek(self.end)
        pickle.dump(turn, self.file)
        self.end = self.file.tell()

    def get(self) -> tuple:
        self.file.seek(self.start)
        turn = pickle.load(self.file)
        self.start = self.file.tell()
        if self.start > max(self.end // 2, SPOOL_BYTES // 2):  # give back the room of turns that have left
            rest = tempfile.SpooledTemporaryFile(SPOOL_BYTES)
            shutil.copyfileobj(self.file, rest)
            self.file.close()
            self.file, self.start, self.end = rest, 0, self.end - self.start
        return turn


def repair(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that put every conversation in order, one row each, in order within a partition.

    ``conversations`` has conv_id, turn, role and text; other columns are ignored.
    ``edit`` is K (keep), R (give the turn the role user or assistant), D (delete)
    or I (insert an empty turn). ``role`` and ``text`` are those of the repaired
    turn, null for a deleted one; ``turn``, ``old_role`` and ``fault`` are null for
    an inserted one. Roles count by their first letter: s, u or a.

    A turn's first fault counts: blank (no text), duplicate (role and text came
    earlier) or truncated (the text does not end in ``.``, ``!`` or ``?``). Blank
    and duplicate turns go. A null text is blank and a null role must change.
    Turns with equal numbers go by role, then text; those without a number come
    first. A null conv_id is a conversation like others. An empty table gives an
    empty result.

    Every conversation passes through one task as a stream, since an edit may
    depend on all turns before it.
    """

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, size = [], 0
        current, work, waiting = None, None, Waiting()

        def hand_out() -> None:
            nonlocal size
            for node in work.certain():
                turn, old_role, fault, text = (None, None, None, "") if node.edit == INSERT else waiting.get()
                kept = None if node.edit == DELETE else text
                ready.append((current[0], turn, old_role, fault, node.edit, node.cost, node.role, kept))
                size += len(kept or "")

        def packed() -> pa.RecordBatch:
            columns = zip(*ready) if ready else [[]] * len(EDIT_TYPES)
            arrays = [pa.array(c, t) for c, t in zip(columns, EDIT_TYPES.values(), strict=True)]
            return pa.record_batch(arrays, names=list(EDIT_TYPES))

        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("conv_id", "turn", "role", "fault", "text")]
            for conv_id, turn, role, fault, text in zip(*columns, strict=True):
                if current != (conv_id,):
                    if work:
                        work.finish()
                        hand_out()
                    current, work = (conv_id,), Repair()
                waiting.put((turn, role, fault, text))
                work.add(role or "", fault)
                hand_out()
                if len(ready) >= BATCH_ROWS or size >= BATCH_BYTES:
                    yield packed()
                    ready, size = [], 0
        if work:
            work.finish()
            hand_out()
        waiting.file.close()
        yield packed()

    return marked(conversations).mapInArrow(edits, EDITS)


class Report:
    """What was wrong with one conversation and what its repair did, taken in edit by edit."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.audit, self.digest = conv_id, bytearray(), hashlib.sha256()
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.cost = self.illegal = self.numbers = 0
        self.first = self.last = self.before = None
        self.joint = ""

    def add(self, turn: int | None, old_role: str | None, fault: str | None, edit: str, cost: int, role: str, text: str) -> None:
        self.audit += edit.encode()
        self.cost += cost
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            initial = (old_role or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.numbers = turn, self.numbers + 1
        if edit != DELETE:
            self.digest.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        audit, digest = self.audit.decode(), self.digest.hexdigest()
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, audit, digest


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost of its repair and what the repair gave.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles
    cannot follow each other. ``audit`` is the edits' letters in order and
    ``repaired_sha256`` the digest of the repaired ``role:text`` lines. Odd rows
    count as in :func:`repair`.
    """
    names = [field.split()[0] for field in REPORT.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()] * 2

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = Report(conv_id)
                current.add(*edit)
            if done:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), types, strict=True)], names=names)
        if current:
            yield pa.record_batch([pa.array([c], t) for c, t in zip(current.row(), types, strict=True)], names=names)

    return repair(conversations).mapInArrow(report, REPORT)
