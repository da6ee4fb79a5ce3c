"""Conversation repair against a search that keeps every way in full. All turns here are made up."""

import hashlib
import random

import pytest

from pagestar.llm import conversations as c

ROLES = ["system", "user", "assistant", "tool", ""]


def cheapest(turns):
    """(cost, edits) by trying all edits, with every way's edits kept as a whole."""
    ways = {"": (0, "")}

    def insert(ways):
        for _ in range(3):
            for state, (cost, edits) in list(ways.items()):
                after = "a" if state == "u" else "u"
                ways[after] = min(ways.get(after, (cost + 3, edits + "I")), (cost + 3, edits + "I"))

    for role, must_go, truncated in turns:
        insert(ways)
        found = {}
        for state, (cost, edits) in ways.items():
            options = [(state, cost + 4, edits + "D")]
            if not must_go:
                spoken = "a" if state == "u" else "u"
                options.append((spoken, cost + 3 + 3 * truncated, edits + "R"))
                if role[:1] == spoken or (role[:1] == "s" and state == ""):
                    options.append((role[:1], cost + 3 * truncated, edits + "K"))
            for after, *way in options:
                found[after] = min(found.get(after, tuple(way)), tuple(way))
        ways = found
    insert(ways)
    return min(ways[s] for s in ("", "a") if s in ways)


@pytest.mark.parametrize("seed", range(30))
def test_search_finds_the_cheapest_edits(seed):
    rng = random.Random(seed)
    for _ in range(200):
        roles = ROLES[: rng.randint(2, 5)] if seed % 3 else ["user"]
        turns = [c.Turn(rng.choice(roles), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randint(0, 40))]
        search = c.EditSearch()
        for turn in turns:
            search.take(turn)
        assert search.finish() == cheapest(turns)


def test_memory_stays_bounded():
    search = c.EditSearch()
    for k in range(50_000):
        search.take(c.Turn("assistant" if k % 2 else "user", k % 1000 == 7, False))
        unsettled, branches = 0, {w.branch for w in search.ways.values()}
        while branches:
            unsettled += sum(len(b.edits) for b in branches)
            branches = {b.above for b in branches if b.above}
        assert unsettled < 2000
    assert len(search.settled) > 48_000


def repaired(edits, turns):
    turns, out, state = list(turns), [], ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else turns.pop(0)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if state == "u" else "user"
        state = role[:1]
        out.append((role, text))
    return out


def test_repair_of_odd_conversations(spark):
    said = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 2, "user", "Hi."), (1, 5, "assistant", "cut off"),
        (2, None, None, None), (2, 3, "user", "Yes?"), (2, 3, "user", "Yes?"),
        (None, 1, "system", "Be kind. "), (None, 2, "assistant", "Of course."),
        (4, 1, "user", " \t\n"), (4, None, "assistant", "x" * 100_000 + "."),
    ]
    turns = spark.createDataFrame([(*row, "extra", 7) for row in said],
                                  "conv_id long, turn long, role string, text string, audit string, cost int")
    listed = spark.createDataFrame([(1,), (3,), (3,), (None,)], "conv_id long")
    rows = {r["conv_id"]: r.asDict() for r in c.repair_conversations(turns, listed).collect()}
    assert set(rows) == {1, 2, 3, 4, None}
    want = {1: dict(gaps=2, blank=0, duplicate=1, truncated=1, illegal=0), 2: dict(gaps=0, blank=1, duplicate=1, truncated=0, illegal=2),
            3: dict(gaps=0, blank=0, duplicate=0, truncated=0, illegal=0), 4: dict(gaps=0, blank=1, duplicate=0, truncated=0, illegal=0),
            None: dict(gaps=0, blank=0, duplicate=0, truncated=0, illegal=1)}
    for conv_id, counts in want.items():
        assert {k: rows[conv_id][k] for k in counts} == counts, conv_id
    assert (rows[3]["cost"], rows[3]["audit"], rows[3]["repaired_sha256"]) == (0, "", hashlib.sha256(b"").hexdigest())
    assert (rows[None]["cost"], rows[None]["audit"]) == (3, "KIK")
    assert rows[None]["repaired_sha256"] == hashlib.sha256(b"system:Be kind. \nuser:\nassistant:Of course.").hexdigest()
    assert (rows[1]["cost"], rows[1]["audit"]) == cheapest([("user", 0, 0), ("assistant", 0, 0), ("user", 1, 0), ("assistant", 0, 1)])

    left = c.repair_turns(turns, c.plan_repairs(turns)).where("conv_id = 1").orderBy("position").collect()
    assert [(r["role"], r["text"]) for r in left] == repaired(rows[1]["audit"], [r[2:] for r in said[:4]])


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert c.repair_conversations(none).count() == 0
