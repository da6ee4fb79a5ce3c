"""Repairing the turn structure of conversations at the least cost.

A well-formed conversation starts with at most one system turn and then alternates between user and
assistant, ending with the assistant: its role initials match (s?(ua)+)?. Turns are kept, given another
role or deleted, and empty turns are inserted, so that the result is well-formed and costs least.

A Viterbi search runs over each conversation's turns in order. Its states are the role of the last turn
kept so far. The ways to reach them form a tree, and edits leave it as soon as all states share them, so a
conversation is never held in memory, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pagestar.sources.tables import materialize, new_run_folder

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")

# States: the role of the last turn of the result so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
_FOLLOWERS = {NOTHING: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
_COMPLETE = (NOTHING, ASSISTANT)
# What it costs at most to go on from one state as if from another: a way that is dearer than another way
# and this together can't be part of the result.
_GO_ON_AS = {
    NOTHING: {SYSTEM: 0, USER: 3, ASSISTANT: 0},
    SYSTEM: {NOTHING: 6, USER: 3, ASSISTANT: 6},
    USER: {NOTHING: 7, SYSTEM: 3, ASSISTANT: 3},
    ASSISTANT: {NOTHING: 4, SYSTEM: 0, USER: 3},
}

PLAN = "turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class Turn(NamedTuple):
    """What the search needs to know of a turn."""

    role: str
    must_go: bool
    truncated: bool


def _spoken(state: int) -> int:
    """The state after a turn that is inserted or given another role."""
    return _FOLLOWERS[state][-1]


@cache
def _steps(state: int, initial: str, must_go: bool, truncated: bool) -> dict[int, tuple[int, str]]:
    """The cheapest edits that take in one turn, turns inserted before it included, for each next state."""
    best: dict[int, tuple[int, str]] = {}
    cost, edits = 0, ""
    for _ in range(3):
        options = [(state, DELETE_COST, DELETE)]
        if not must_go:
            extra = TRUNCATED_COST if truncated else 0
            options.append((_spoken(state), REROLE_COST + extra, REROLE))
            if _STATE_OF.get(initial) in _FOLLOWERS[state]:
                options.append((_STATE_OF[initial], extra, KEEP))
        for after, more, edit in options:
            found = (cost + more, edits + edit)
            best[after] = min(best.get(after, found), found)
        state, cost, edits = _spoken(state), cost + INSERT_COST, edits + INSERT
    return best


class _Branch:
    """Edits that several ways share. uses: ways and branches that go on from here."""

    __slots__ = ("above", "edits", "uses")

    def __init__(self, above: _Branch | None, edits: str):
        self.above, self.edits, self.uses = above, bytearray(edits, "ascii"), 1


class _Way(NamedTuple):
    """The best way to a state. order: its rank among the ways by their edits, which no tie shares."""

    cost: int
    order: int
    branch: _Branch


class EditSearch:
    """Finds the cheapest edits of one conversation from its turns in order, ties by the least edit string.

    take() gets the turns one by one, finish() gives the cost and all edits. settled grows as edits become
    certain; only those that still differ between ways are kept apart.
    """

    def __init__(self) -> None:
        self.settled = bytearray()
        self.ways = {NOTHING: _Way(0, 0, _Branch(None, ""))}

    def take(self, turn: Turn) -> None:
        found: dict[int, tuple[int, int, str, int]] = {}
        for state, way in self.ways.items():
            for after, (cost, edits) in _steps(state, turn.role[:1], turn.must_go, turn.truncated).items():
                # Ways differ before the turn or, from one state, in its edits; neither begins with the other.
                option = (way.cost + cost, way.order, edits, state)
                found[after] = min(found.get(after, option), option)
        self._go_on({after: option for after, option in found.items() if not any(
            option[0] > other[0] + _GO_ON_AS[rival][after] for rival, other in found.items() if rival != after)})

    def finish(self) -> tuple[int, str]:
        """The least cost and its edits."""
        found = []
        for state, way in self.ways.items():
            added = 0
            while state not in _COMPLETE:
                state, added = _spoken(state), added + 1
            found.append((way.cost + INSERT_COST * added, way.order, INSERT * added, way.branch))
        cost, _, last, branch = min(found, key=lambda f: f[:3])
        parts = [last.encode()]
        while branch:
            parts.append(branch.edits)
            branch = branch.above
        return cost, (self.settled + b"".join(reversed(parts))).decode()

    def _go_on(self, chosen: dict[int, tuple[int, int, str, int]]) -> None:
        """Add a step to the tree for each way chosen, drop the ways that end, and settle what all share."""
        going = [state for _, _, _, state in chosen.values()]
        ranks = {key: rank for rank, key in enumerate(sorted((order, edits) for _, order, edits, _ in chosen.values()))}
        ended = False
        for state, way in self.ways.items():
            way.branch.uses = going.count(state)
            if not way.branch.uses:
                ended = True
                above = way.branch.above
                while above:
                    above.uses -= 1
                    above = above.above if not above.uses else None
        ways = {}
        for after, (cost, order, edits, state) in chosen.items():
            branch = self.ways[state].branch
            if going.count(state) == 1:
                branch.edits += edits.encode()
            else:
                branch = _Branch(branch, edits)
            ways[after] = _Way(cost, ranks[order, edits], branch)
        self.ways = self._joined(ways) if ended else ways
        self._settle()

    @staticmethod
    def _joined(ways: dict[int, _Way]) -> dict[int, _Way]:
        """Join branches that only one way goes on from with what follows them."""
        moved: dict[_Branch, _Branch] = {}

        def joined(branch: _Branch) -> _Branch:
            if branch in moved or not branch.above:
                return moved.get(branch, branch)
            above = joined(branch.above)
            if above.uses == 1:
                above.edits += branch.edits
                above.uses = branch.uses
                moved[branch] = above
            else:
                branch.above = above
                moved[branch] = branch
            return moved[branch]

        return {state: way._replace(branch=joined(way.branch)) for state, way in ways.items()}

    def _settle(self) -> None:
        roots = set()
        for way in self.ways.values():
            root = way.branch
            while root.above:
                root = root.above
            roots.add(root)
        (root,) = roots
        self.settled += root.edits
        root.edits.clear()


def edited(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Apply edits to turns (role, text): each edit with the role and text it leaves; deleted turns too."""
    state = NOTHING
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == KEEP:
            state = _STATE_OF[role[:1]]
        elif edit != DELETE:
            state = _spoken(state)
            role = _ROLE_OF[state]
        yield edit, role, text


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """Groups of consecutive rows with one conv_id, read as they come."""
    rows = (row for batch in batches for row in batch.to_pylist())
    held = next(rows, None)
    while held is not None:
        conv_id = held["conv_id"]

        def own() -> Iterator[dict]:
            nonlocal held
            while held is not None and held["conv_id"] == conv_id:
                row, held = held, next(rows, None)
                yield row

        group = own()
        yield conv_id, group
        for _ in group:
            pass


def _plan(rows: Iterator[dict]) -> dict:
    search, counts = EditSearch(), dict.fromkeys(("turns", "gaps", "blank", "duplicate", "truncated", "illegal"), 0)
    first = last = role = None
    distinct = 0
    for row in rows:
        if row["said"] is None:
            continue
        counts["turns"] += 1
        if (turn := row["turn"]) is not None:
            first = turn if first is None else first
            distinct += turn != last
            last = turn
        fault = next((f for f in ("blank", "duplicate", "truncated") if row[f]), None)
        if fault:
            counts[fault] += 1
        if role is not None and role[:1] + row["role"][:1] not in ("su", "ua", "au"):
            counts["illegal"] += 1
        role = row["role"]
        search.take(Turn(role, fault in ("blank", "duplicate"), fault == "truncated"))
    if last is not None:
        counts["gaps"] = last - first + 1 - distinct
    cost, audit = search.finish()
    return counts | {"cost": cost, "audit": audit}


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """All rows of a conversation in one partition, one after the other."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 4096, most_text: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    held, text = [], 0
    for row in rows:
        held.append(row)
        text += len(row.get("text") or row.get("audit") or "")
        if len(held) == size or text >= most_text:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, text = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _told_apart(turns: DataFrame) -> DataFrame:
    """turns with nulls as one space, and a digest of the text that sorts turns with one number and role."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        text.alias("text"), F.unhex(F.md5(text)).alias("said"))


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Count the faults of each conversation and find its cheapest edits, from turns (conv_id, turn, role, text).

    One row per conv_id: turns; gaps in the turn numbers; rows by their first fault: blank (no text),
    duplicate (role and text came before) and truncated (no sentence end); illegal (neighbours whose roles
    don't follow each other); cost; audit (the edits: K keep, R change the role, D delete, I insert).

    Turns come in order of turn, nulls first, then of role and a digest of the text. A null role or text is
    one space. Rows with a null conv_id are one conversation. conversations lists conv_ids to report even if
    turns has none of their rows; without rows all counts are 0 and the audit is empty. Other columns are
    ignored. Only digests move here, not the texts.
    """
    kept = F.rtrim("text", F.lit(BLANKS))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "said").orderBy("turn")) > 1
    light = _told_apart(turns).select("conv_id", "turn", "role", "said", (kept == "").alias("blank"),
                                      (~F.right(kept, F.lit(1)).isin(*SENTENCE_ENDS)).alias("truncated"))
    light = light.withColumn("duplicate", again)
    if conversations is not None:
        light = light.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    kind = turns.schema["conv_id"].dataType
    schema = T.StructType([T.StructField("conv_id", kind), *T.StructType.fromDDL(PLAN).fields])
    arrow = to_arrow_schema(schema)

    def plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(({"conv_id": c} | _plan(rows) for c, rows in _conversations(batches)), arrow)

    return _in_order(light, "turn", "role", "said", "duplicate").mapInArrow(plan, schema)


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan, followed by its turns in order."""
    return _in_order(plans.withColumn("follows", F.lit(0)).unionByName(
        _told_apart(turns).withColumn("follows", F.lit(1)), allowMissingColumns=True), "follows", "turn", "role", "said")


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: turns edited by the plans that plan_repairs found for them.

    One row per turn that stays or is inserted: conv_id, position (from 0), edit, role, text. Inserted turns
    have an empty text.
    """
    kind = turns.schema["conv_id"].dataType
    schema = T.StructType([T.StructField("conv_id", kind), *T.StructType.fromDDL(
        "position long, edit string, role string, text string").fields])
    arrow = to_arrow_schema(schema)

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for conv_id, group in _conversations(batches):
                kept = (e for e in edited(next(group)["audit"], ((r["role"], r["text"]) for r in group)) if e[0] != DELETE)
                for position, (edit, role, text) in enumerate(kept):
                    yield {"conv_id": conv_id, "position": position, "edit": edit, "role": role, "text": text}

        yield from _batches(rows(), arrow)

    return _with_plans(turns, plans).mapInArrow(repair, schema)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The plan of each conversation (see plan_repairs) with repaired_sha256, the digest of what it leaves.

    The digest covers the repaired turns as role:text, joined by line feeds, in UTF-8.
    """
    spark = turns.sparkSession
    plans = materialize(spark, plan_repairs(turns, conversations), new_run_folder(spark, "repair-plans"))
    schema = T.StructType([*plans.schema.fields, T.StructField("repaired_sha256", T.StringType())])
    arrow, columns = to_arrow_schema(schema), plans.columns

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for _, group in _conversations(batches):
                plan, sha, between = next(group), hashlib.sha256(), ""
                for edit, role, text in edited(plan["audit"], ((r["role"], r["text"]) for r in group)):
                    if edit != DELETE:
                        sha.update(f"{between}{role}:{text}".encode())
                        between = "\n"
                yield {c: plan[c] for c in columns} | {"repaired_sha256": sha.hexdigest()}

        yield from _batches(rows(), arrow)

    return _with_plans(turns, plans).mapInArrow(digest, schema)
