"""Repair of conversations against a search of all edits. All turns are made up for the tests."""

import hashlib
import random
from itertools import product

from pyspark.sql import functions as F

from roadlake.llm import turn_repair
from roadlake.llm.turn_repair import Repair, repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        kept = (text or "").strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not kept else "duplicate" if (role, text) in seen else None if kept[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def every_repair(rows):
    """The cheapest (cost, audit, lines) over all edits, with up to two inserted turns anywhere."""
    inserts = ["", "u", "a", "ua", "au"]
    best = [(0, "", "", ())]
    for role, text, fault in [*[(*row, fault) for row, fault in zip(rows, faults(rows), strict=True)], (None, None, None)]:
        best = [way for way in best if way[0] <= 2 * len(rows)]  # deleting every turn costs no more
        wider = {(c + 5 * len(i), a + "I" * len(i), s + i, lines + tuple(f"{({'u': 'user', 'a': 'assistant'})[x]}:" for x in i))
                 for (c, a, s, lines), i in product(best, inserts)}
        if role is None:
            best = list(wider)
            break
        best = []
        for c, a, s, lines in wider:
            best.append((c + 2, a + "D", s, lines))
            if fault in ("blank", "duplicate"):
                continue
            more = 5 if fault else 0
            best.append((c + more, a + "K", s + role[:1], (*lines, f"{role}:{text}")))
            best += [(c + 1 + more, a + "R", s + new[0], (*lines, f"{new}:{text}")) for new in ("user", "assistant")]

    def fits(s):
        rest = s.removeprefix("s")
        return not s or (rest and rest == "ua" * (len(rest) // 2))

    return min((c, a, lines) for c, a, s, lines in best if fits(s))


def test_equals_a_search_of_all_edits(spark):
    draw = random.Random(7)
    conversations, rows = {}, []
    for conv_id in range(150):
        turns = [(draw.choice(["user", "assistant", "system", " "]), draw.choice(["A.", "B!", "C", " ", "D?"]))
                 for _ in range(draw.randint(1, 4))]
        conversations[conv_id] = turns
        rows += [(conv_id, number, *turn) for number, turn in enumerate(turns)]
    draw.shuffle(rows)
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    for conv_id, turns in conversations.items():
        cost, audit, lines = every_repair(turns)
        row = found[conv_id]
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        kinds = faults(turns)
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "First."), (1, 5, "assistant", "Then."), (1, 5, "assistant", "Then."), (1, 9, None, None),
        (None, 1, "user", "Hello."), (None, 2, None, "No role."), (2, None, "user", "x"),
    ]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("cost", F.lit("other"))
    found = {r.conv_id: r for r in repair_report(table).collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].audit) == (3, 1, 1, "KKDD")
    assert (found[None].audit, found[None].illegal, found[2].gaps, found[2].audit) == ("KR", 1, 0, "D")
    assert repair_report(table.where("false")).count() == 0
    edits = repair(table).where("conv_id is null").orderBy("turn").collect()
    assert [(e.edit, e.role, e.text) for e in edits] == [("K", "user", "Hello."), ("R", "assistant", "No role.")]


def test_memory_follows_the_open_stretch():
    work, handed_out = Repair(), 0
    for i in range(10_000):
        work.add(("user", "assistant")[i % 2], None)
        handed_out += sum(1 for _ in work.certain())
        assert i - handed_out < 10
    work.finish()
    assert handed_out + sum(1 for _ in work.certain()) == 10_000


def test_a_stretch_that_stays_open_waits_on_disk(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "SPOOL_BYTES", 2_000)
    waiting, seen = turn_repair.Waiting(), []
    for i in range(300):
        waiting.put((i, "x" * 50))
        seen += [waiting.get()[0]] if i % 3 else []
    assert seen + [waiting.get()[0] for _ in range(300 - len(seen))] == list(range(300))
    rows = [(1, i, "user", f"Turn {i}.") for i in range(3_001)]
    row = repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row.cost, row.audit) == (1502, "D" + "KR" * 1500)
