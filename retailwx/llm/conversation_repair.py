"""Repairs conversations whose turns were lost, doubled, cut short or given a wrong role.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Among all edits that lead there the cheapest are chosen.

Turns are sorted across the cluster once.  The search needs one letter of each turn (its
role and fault), so stretches of turns become short strings, which are solved on their
own for every state they can start in.  The solved stretches of a conversation are then
joined, and the edits go back to the turns.  A conversation of any length is thus spread
over many tasks; what one task holds of it are these letters and edits, never its texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailwx.llm.tables import stored

STRETCH = 128  # turns solved at once

# What a conversation may go on with: nothing yet, after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {
    START: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
# New turns that complete a conversation.
ENDING = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs; a truncated turn costs more if it stays

# Letters of a turn by the initial of its role: sound, truncated, and to be deleted.
SOUND, CUT, LOST = "suax", "SUAX", "1234"
_INITIAL = str.maketrans(CUT + LOST, SOUND + SOUND)


def new_role(state: int) -> str:
    """Initial of the only role that a new or changed turn can have in this state."""
    return "a" if state == USER else "u"


class Path(NamedTuple):
    """Cheapest edits from one state to another, of equal cost the least in ASCII order."""

    exit: int
    cost: int
    audit: str


def edits(letter: str, state: int) -> list[tuple[str, int, int]]:
    """Ways to deal with a turn: edit, cost and the state after it."""
    found = [("D", DELETE, state)]
    if letter not in LOST:
        extra = TRUNCATED * (letter in CUT)
        found.append(("R", REROLE + extra, FOLLOWS[state][new_role(state)]))
        if letter.lower() in FOLLOWS[state]:
            found.append(("K", extra, FOLLOWS[state][letter.lower()]))
    return found


def least_costs(letters: str, exit: int) -> list[list[float]]:
    """What the turns from each place on cost at least to end in ``exit``, by the state before them."""
    later = [0 if state == exit else math.inf for state in FOLLOWS]
    bounds = [later]
    for letter in reversed(letters):
        now = [min(cost + later[after] for _, cost, after in edits(letter, state)) for state in FOLLOWS]
        for _ in range(2):  # one new turn before this one, then a second
            now = [min(now[state], INSERT + now[FOLLOWS[state][new_role(state)]]) for state in FOLLOWS]
        bounds.append(now)
        later = now
    return bounds[::-1]


def search(letters: str, entry: int, exit: int) -> Path | None:
    """Depth-first branch and bound over the edits of a stretch, None where none lead to ``exit``.

    A node is a turn and the state before it.  A branch ends where its cost and the least
    cost of the turns that follow exceed the incumbent, the best path so far, or equal it
    with edits that come later in order.  It also ends where its node was reached before
    at less cost or by edits that come first.  The incumbent is optimal when no branch is
    left.  New turns are placed before a turn, never after the last one.
    """
    bounds = least_costs(letters, exit)
    incumbent: tuple[float, str] = (math.inf, "")
    reached: list[dict[int, tuple[int, str]]] = [{} for _ in range(len(letters) + 1)]
    stack = [(0, entry, 0, "")]
    while stack:
        i, state, cost, audit = stack.pop()
        bound = cost + bounds[i][state]
        if bound == math.inf or (bound, audit) > (incumbent[0], incumbent[1][: len(audit)]):
            continue
        if state in reached[i] and reached[i][state] <= (cost, audit):
            continue
        reached[i][state] = (cost, audit)
        if i == len(letters):
            incumbent = (cost, audit)
            continue
        role = new_role(state)
        branches = [(i + 1, after, cost + more, audit + edit) for edit, more, after in edits(letters[i], state)]
        branches.append((i, FOLLOWS[state][role], cost + INSERT, audit + "I"))
        # The most promising branch is followed first: it comes last on the stack.
        stack += sorted(branches, key=lambda b: (b[2] + bounds[b[0]][b[1]], b[3]), reverse=True)
    return None if incumbent[0] == math.inf else Path(exit, *incumbent)


@lru_cache(maxsize=100_000)
def solve(letters: str) -> tuple[tuple[Path, ...], ...]:
    """The paths through a stretch, by the state it is entered in."""
    return tuple(tuple(p for exit in FOLLOWS if (p := search(letters, entry, exit))) for entry in FOLLOWS)


class Stretch(NamedTuple):
    """Letters of consecutive turns, and their paths by the state they start in."""

    first: int
    letters: str
    paths: tuple[tuple[Path, ...], ...]


class Repair(NamedTuple):
    cost: int
    entries: list[int]
    audits: list[str]
    ending: str


def join_stretches(stretches: list[Stretch]) -> Repair:
    """The cheapest edits of a whole conversation, of equal cost the least in ASCII order.

    The edits so far end with an edit of a turn, so of two different ones neither begins
    with the other, and their order stays whatever follows.  It is kept as a rank.
    """
    best = {START: (0, 0)}  # state: cost and rank of the edits so far
    steps: list[dict[int, tuple[int, str]]] = []
    for stretch in stretches:
        offers: dict[int, tuple[int, int, str, int]] = {}
        for entry, (cost, rank) in best.items():
            for path in stretch.paths[entry]:
                offer = (cost + path.cost, rank, path.audit, entry)
                offers[path.exit] = min(offers.get(path.exit, offer), offer)
        order = sorted((rank, audit, state) for state, (_, rank, audit, _) in offers.items())
        best = {state: (offers[state][0], rank) for rank, (_, _, state) in enumerate(order)}
        steps.append({state: (entry, audit) for state, (_, _, audit, entry) in offers.items()})
    cost, _, state = min((cost + INSERT * len(ENDING[state]), rank, state) for state, (cost, rank) in best.items())
    entries, audits, ending = [], [], ENDING[state]
    for step in reversed(steps):
        state, audit = step[state]
        entries.append(state)
        audits.append(audit)
    return Repair(cost, entries[::-1], audits[::-1], ending)


def edits_by_turn(letters: str, entry: int, audit: str) -> list[tuple[str, str]]:
    """For each turn the initials of the new ones before it, and its own role afterwards.

    The role is ``u`` or ``a`` where it changes, ``k`` where the turn stays as it is and
    empty where it goes.
    """
    edits, state, before, turn = [], entry, "", 0
    for edit in audit:
        if edit == "I":
            role = new_role(state)
            before, state = before + role, FOLLOWS[state][role]
            continue
        role = {"D": "", "K": "k", "R": new_role(state)}[edit]
        if role:
            state = FOLLOWS[state][letters[turn].lower() if edit == "K" else role]
        edits.append((before, role))
        before, turn = "", turn + 1
    return edits


def in_order(turns: DataFrame) -> DataFrame:
    """Turns with a number ``at`` that grows along each conversation, stored.

    They are sorted by conversation, turn (nulls first), role and text.
    """
    place = ["conv_id", "turn", "role", "text"]
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*+$", 1)
    return stored(
        turns.select(*place).repartitionByRange(*place).sortWithinPartitions(*place)
        .select("*", F.monotonically_increasing_id().alias("at"), F.sha2("text", 256).alias("text_id"),
                F.coalesce(last, F.lit("")).alias("last")),
        "turns-in-order",
    )


def with_faults(ordered: DataFrame) -> DataFrame:
    """The first fault of each turn and its letter: ``conv_id, turn, at, fault, letter``, stored.

    Faults are ``blank``, ``duplicate`` of an earlier turn, and ``truncated``: without an end
    of sentence.
    """
    same = Window.partitionBy("conv_id", "role", "text_id").orderBy("at")
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    sound = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = (
        F.when(F.col("fault").isin("blank", "duplicate"), F.translate(sound, SOUND, LOST))
        .when(F.col("fault") == "truncated", F.translate(sound, SOUND, CUT)).otherwise(sound)
    )
    faults = ordered.select("conv_id", "turn", "role", "at", fault.alias("fault"))
    return stored(faults.select("conv_id", "turn", "at", "fault", letter.alias("letter")), "turn-faults")


_PATHS = "array<struct<entry:int,exit:int,cost:int,audit:string>>"
_PIECES = "array<struct<first:long,letters:string,entry:int,audit:string,ending:string>>"


def _solve(letters: pa.Array) -> pa.Array:
    rows = [
        [{"entry": entry, **path._asdict()} for entry, paths in enumerate(solve(text)) for path in paths]
        for text in letters.to_pylist()
    ]
    kind = pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int32()), ("audit", pa.string())])
    return pa.array(rows, pa.list_(kind))


def _join(conversations: pa.Array) -> pa.Array:
    rows = []
    for parts in conversations.to_pylist():
        stretches = []
        for part in parts:
            paths: list[list[Path]] = [[] for _ in FOLLOWS]
            for path in part["paths"]:
                paths[path.pop("entry")].append(Path(**path))
            stretches.append(Stretch(part["first"], part["letters"], paths))
        repair = join_stretches(stretches)
        endings = [""] * (len(stretches) - 1) + [repair.ending]
        initials = "".join(s.letters for s in stretches).translate(_INITIAL)
        rows.append({
            "cost": repair.cost,
            "illegal": sum(pair not in LEGAL for pair in zip(initials, initials[1:])),
            "pieces": [
                {"first": s.first, "letters": s.letters, "entry": entry, "audit": audit, "ending": ending}
                for s, entry, audit, ending in zip(stretches, repair.entries, repair.audits, endings)
            ],
        })
    piece = pa.struct([("first", pa.int64()), ("letters", pa.string()), ("entry", pa.int32()), ("audit", pa.string()),
                       ("ending", pa.string())])
    return pa.array(rows, pa.struct([("cost", pa.int64()), ("illegal", pa.int64()), ("pieces", pa.list_(piece))]))


def _edits(letters: pa.Array, entries: pa.Array, audits: pa.Array) -> pa.Array:
    rows = [
        [{"before": before, "role": role} for before, role in edits_by_turn(*row)]
        for row in zip(letters.to_pylist(), entries.to_pylist(), audits.to_pylist())
    ]
    return pa.array(rows, pa.list_(pa.struct([("before", pa.string()), ("role", pa.string())])))


class Repaired(NamedTuple):
    turns: DataFrame
    report: DataFrame


def repair_conversations(turns: DataFrame) -> Repaired:
    """Repaired conversations and what was wrong with them.

    ``turns`` of the result has ``conv_id, at, place, role, text``, in order by ``at`` and
    ``place``.  ``report`` has for each conversation ``conv_id``, the missing numbers between
    its turns (``gaps``), its ``blank``, ``duplicate`` and ``truncated`` turns, neighbours
    whose roles can't follow each other (``illegal``), and the ``cost`` and ``audit`` of its
    edits: K keeps a turn, R changes its role, D deletes it and I inserts one without text.

    Blank and duplicate turns go.  A missing text is blank, a missing role fits nowhere.
    Turns of equal number are taken by role and text.  Turns without a conversation count as
    one conversation.  An empty table gives empty results.
    """
    solve_stretch = F.arrow_udf(_solve, _PATHS)
    join_parts = F.arrow_udf(_join, f"struct<cost:long,illegal:long,pieces:{_PIECES}>")
    edits_of_turns = F.arrow_udf(_edits, "array<struct<before:string,role:string>>")

    ordered = in_order(turns)
    faults = with_faults(ordered)
    letters = F.array_sort(F.collect_list(F.struct("at", "letter")))
    stretches = (
        faults.groupBy("conv_id", F.expr(f"at div {STRETCH}").alias("stretch"))
        .agg(F.min("at").alias("first"), F.array_join(F.transform(letters, lambda t: t["letter"]), "").alias("letters"))
    )
    joined = join_parts(F.array_sort(F.collect_list(F.struct("first", "letters", "paths"))))
    repairs = stored(
        stretches.withColumn("paths", solve_stretch("letters")).groupBy("conv_id").agg(joined.alias("repair"))
        .select("conv_id", "repair.*"),
        "conversation-repairs",
    )

    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    audit = F.array_join(
        F.transform("pieces", lambda p: F.concat(p["audit"], F.repeat(F.lit("I"), F.length(p["ending"])))), ""
    )
    report = counts.join(
        repairs.select(F.col("conv_id").alias("id"), "illegal", "cost", audit.alias("audit")),
        F.col("conv_id").eqNullSafe(F.col("id")),
    ).drop("id")

    edits_of = (
        repairs.select(F.explode("pieces").alias("p"))
        .select("p.first", "p.ending", F.length("p.letters").alias("n"), edits_of_turns("p.letters", "p.entry", "p.audit").alias("edits"))
        .select("first", "ending", "n", F.posexplode("edits").alias("i", "edit"))
        .select((F.col("first") + F.col("i")).alias("at"), "edit.before", F.col("edit.role").alias("becomes"),
                F.when(F.col("i") == F.col("n") - 1, F.col("ending")).otherwise("").alias("after"))
    )

    def named(initial: Column) -> Column:
        return F.when(initial == "u", "user").otherwise("assistant")

    def inserted(initials: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(initials, F.lit("."), F.lit(0)),
            lambda r: F.struct(named(r).alias("role"), F.lit("").alias("text")),
        )

    role = F.when(F.col("becomes") == "k", F.col("role")).otherwise(named(F.col("becomes")))
    own = F.filter(F.array(F.struct(role.alias("role"), F.col("text"))), lambda _: F.col("becomes") != "")
    lines = F.concat(inserted(F.col("before")), own, inserted(F.col("after")))
    repaired = (
        ordered.select("conv_id", "at", "role", "text").join(edits_of, "at")
        .select("conv_id", "at", F.posexplode(lines).alias("place", "line")).select("conv_id", "at", "place", "line.*")
    )
    return Repaired(repaired, report)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's lines ``role:text``, joined by line ends.

    The lines stream through one hash, so a conversation of any length takes no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([now], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "sha256"]
            )

        for batch in batches:
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or conversation != now:
                    if state is not None:
                        yield row()
                    now, state = conversation, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
        if state is not None:
            yield row()

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    return (
        turns.select("conv_id", "at", "place", line.alias("line")).repartition("conv_id")
        .sortWithinPartitions("conv_id", "at", "place").select("conv_id", "line")
        .mapInArrow(digest, "conv_id long, sha256 string")
    )
