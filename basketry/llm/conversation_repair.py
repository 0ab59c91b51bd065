"""Repairing the turn structure of damaged conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Each turn of a conversation is kept (free), given
the role that its place needs (2) or deleted (3), and empty user or assistant
turns can be inserted anywhere (2). Turns without any text and exact repeats of an
earlier turn have to go. A text that stops in mid-sentence costs 1 where it stays.

All ways to edit a conversation form a lattice: how many turns are dealt with, and
what the repaired part ends with. Two searches cross it, one from each end, always
taking up the cheapest place next. They stop once no path through unseen places can
be as cheap as the best meeting found. Among equally cheap repairs the one with the
alphabetically first list of edits is taken, so results don't depend on chance.
Conversations of more than ``SEGMENT`` turns are searched segment by segment, for
every pair of states at the ends of a segment, so work grows with their length.

Spark deals whole conversations to tasks and sorts each twice: first its turns without
texts, from which the edits follow, then the turns themselves, which stream
through. A task holds some 100 bytes for each turn of one conversation, never its texts.

Defined results for odd rows: a null role or text reads as one space, so a null text
is blank and a null role fits nowhere. Turns without a number come first, and turns of
one number are ordered by role and then by a hash of the text. Rows without a
conversation id form one conversation. An empty table gives an empty result. Other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = 512
# What a repaired part ends with: nothing yet, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# The user or assistant turn that can follow each state.
NEXT = AFTER["u"] | AFTER["a"]
REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
WHITE_SPACE = " \t\n\v\f\r"

TURNS = "conv_id long, turn long, edit string, fault string, was string, role string, text string"
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")

Place = tuple[int, int]


def edits(turns: str, at: Place) -> Iterator[tuple[Place, int, str]]:
    """Every edit possible at a place: where it leads, its cost and its initial.

    ``turns`` has a letter for each turn: ``x`` where it must go, else the initial of
    its role (``?`` for a strange one), and upper case, or ``!``, where its text is cut short.
    """
    i, state = at
    yield (i, NEXT[state]), INSERT, "I"
    if i == len(turns):
        return
    yield (i + 1, state), DELETE, "D"
    letter = turns[i]
    if letter == "x":
        return
    extra = CUT_SHORT if letter.isupper() or letter == "!" else 0
    if state in AFTER.get(letter.lower(), ()):
        yield (i + 1, AFTER[letter.lower()][state]), extra, "K"
    yield (i + 1, NEXT[state]), REROLE + extra, "R"


def cheapest_path(turns: str, source: int, goals: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and edits of the cheapest repair that leads from state ``source`` to one of ``goals``."""
    leaving = {(i, s): list(edits(turns, (i, s))) for i in range(len(turns) + 1) for s in range(4)}
    arriving: dict[Place, list[tuple[Place, int, str]]] = {place: [] for place in leaving}
    for place, ways in leaving.items():
        for to, cost, edit in ways:
            arriving[to].append((place, cost, edit))
    # The best known cost and edits from the start to a place, and from a place to a goal.
    ahead, behind = {(0, source): (0, "")}, {(len(turns), g): (0, "") for g in goals}
    # Free edits lead to later turns, so equally cheap places are taken up in that order:
    # each then has its final edits when its turn comes.
    front, back = [(0, 0, source)], [(0, -len(turns), g) for g in goals]
    passed: tuple[set[Place], set[Place]] = set(), set()
    best: tuple[int, str] | None = (0, "") if not turns and source in goals else None
    while front and back and (best is None or front[0][0] + back[0][0] <= best[0]):
        forward = front[0][0] <= back[0][0]
        cost, i, state = heappop(front if forward else back)
        place = (i if forward else -i, state)
        own, other = (ahead, behind) if forward else (behind, ahead)
        done, met = passed if forward else passed[::-1]
        if place in done:
            continue
        done.add(place)
        so_far = own[place][1]
        for to, price, edit in (leaving if forward else arriving)[place]:
            reached = (cost + price, so_far + edit if forward else edit + so_far)
            if to in met:
                rest = other[to]
                whole = (reached[0] + rest[0], reached[1] + rest[1] if forward else rest[1] + reached[1])
                best = whole if best is None else min(best, whole)
            if to not in done and (to not in own or reached < own[to]):
                own[to] = reached
                heappush(front if forward else back, (reached[0], to[0] if forward else -to[0], to[1]))
    return best


@lru_cache(1 << 16)
def _short_repair(turns: str) -> tuple[int, str]:
    return cheapest_path(turns, START, COMPLETE)


def cheapest_edits(turns: str) -> str:
    """The initials of the edits that repair a conversation at the least cost; see ``edits`` for ``turns``."""
    if len(turns) <= SEGMENT:
        return _short_repair(turns)[1]
    ways = {START: (0, "")}
    for first in range(0, len(turns), SEGMENT):
        part, following = turns[first:first + SEGMENT], {}
        for state, (cost, done) in ways.items():
            for goal in COMPLETE if first + SEGMENT >= len(turns) else range(4):
                step = cheapest_path(part, state, (goal,))
                if step:
                    way = (cost + step[0], done + step[1])
                    following[goal] = min(way, following.get(goal, way))
        ways = following
    return min(ways[state] for state in COMPLETE if state in ways)[1]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edited turns, from conversations whose turns come twice: without texts, then with them."""
    conversation, started, last = None, False, START
    letters: list[str] = []
    faults: list[str] = []
    seen: set[str] = set()
    todo: Iterator[str] = iter("")
    out: list[tuple] = []

    def insert() -> None:
        nonlocal last
        last = NEXT[last]
        out.append((conversation, None, "I", None, None, "user" if last == USER else "assistant", ""))

    def finish() -> None:
        for _ in todo:
            insert()

    for batch in batches:
        for conv, with_text, turn, role, mark, end, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not started or conv != conversation:
                finish()
                conversation, started, last = conv, True, START
                letters, faults, seen, todo = [], [], set(), iter("")
            if not with_text:
                fault = "blank" if not end else "duplicate" if mark in seen else "truncated" if end not in ".!?" else None
                seen.add(mark)
                letter = role[:1] if role[:1] in AFTER else "?"
                letters.append("x" if fault in ("blank", "duplicate") else letter if fault is None else
                               "!" if letter == "?" else letter.upper())
                faults.append(fault)
                continue
            if letters:
                todo = iter(cheapest_edits("".join(letters)))
                letters, seen = [], set()
                faults.reverse()
            edit = next(todo)
            while edit == "I":
                insert()
                edit = next(todo)
            new = role
            if edit == "R":
                last = NEXT[last]
                new = "user" if last == USER else "assistant"
            elif edit == "K":
                last = AFTER[role[0]][last]
            out.append((conversation, turn, edit, faults.pop(), role[:1], new if edit != "D" else None,
                        text if edit != "D" else None))
        yield _turn_batch(out)
        out.clear()
    finish()
    yield _turn_batch(out)


def _turn_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 5]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      [part.split()[0] for part in TURNS.split(", ")])


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Every turn of the repaired conversations and every deleted one, in order within a partition.

    ``edit`` is ``K`` (kept), ``R`` (new role), ``D`` (deleted; no role or text) or ``I``
    (inserted; no turn number), ``fault`` is ``blank``, ``duplicate``, ``truncated`` or null,
    and ``was`` is the initial of the role before the repair.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"),
        F.md5(F.concat(role, F.lit("\0"), text)).alias("mark"), F.substring(F.rtrim(text, F.lit(WHITE_SPACE)), -1, 1).alias("end"),
        text.alias("text"))
    columns = ["conv_id", "with_text", "turn", "role", "mark", "end", "text"]
    outline = turns.withColumn("with_text", F.lit(False)).withColumn("text", F.lit(None).cast("string"))
    return (outline.select(columns).unionAll(turns.withColumn("with_text", F.lit(True)).select(columns))
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "with_text", F.col("turn").asc_nulls_first(), "role", "mark")
            .mapInArrow(_repair, TURNS))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from its edited turns in order."""
    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    names = [part.split()[0] for part in SUMMARY.split(", ")]
    own: dict | None = None
    out: list[list] = []

    def finish() -> None:
        if own is not None:
            gaps = own["last"] - own["first"] + 1 - own["numbers"] if own["numbers"] else 0
            out.append([own["id"], gaps, own["blank"], own["duplicate"], own["truncated"], own["illegal"], own["cost"],
                        "".join(own["audit"]), own["digest"].hexdigest()])

    def batch_of(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else
                                          [pa.array([], k) for k in kinds], names)

    for batch in batches:
        for conv, turn, edit, fault, was, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if own is None or conv != own["id"]:
                finish()
                own = {"id": conv, "first": None, "last": None, "numbers": 0, "blank": 0, "duplicate": 0, "truncated": 0,
                       "illegal": 0, "cost": 0, "audit": [], "digest": hashlib.sha256(), "was": None, "any": False}
            own["audit"].append(edit)
            own["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            if edit != "D":
                own["cost"] += CUT_SHORT * (fault == "truncated")
                own["digest"].update(("\n" * own["any"] + f"{role}:{text}").encode())
                own["any"] = True
            if edit == "I":
                continue
            if fault:
                own[fault] += 1
            if own["was"] is not None:
                own["illegal"] += own["was"] + was not in ("su", "ua", "au")
            own["was"] = was
            # Turns come in order, so a number is new if it isn't the one before.
            if turn is not None and turn != own["last"]:
                own["first"] = turn if own["first"] is None else own["first"]
                own["last"], own["numbers"] = turn, own["numbers"] + 1
        yield batch_of(out)
        out = []
    finish()
    yield batch_of(out)


def repair_summary(conversations: DataFrame) -> DataFrame:
    """For each conversation its faults, the cost and edits of its repair, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles can't
    follow each other. ``repaired_sha256`` is that of the repaired turns as ``role:text`` lines.
    """
    return repaired_turns(conversations).mapInArrow(_summarise, SUMMARY)
