import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from retailwx.llm import conversation_repair as repair

SHAPE = re.compile("(s?(ua)+)?")


def cheapest_by_hand(turns):
    """Cost, edits and roles of the best repair: every sequence of edits with few new turns is tried.

    A turn is its role's initial, whether it must go and whether it is truncated.
    """
    found = [(0, "", "")]
    for initial, lost, cut in turns:
        now = []
        for cost, audit, roles in found:
            for new in ("", "u", "a", "ua", "au"):
                start = (cost + 2 * len(new), audit + "I" * len(new), roles + new)
                now.append((start[0] + 3, start[1] + "D", start[2]))
                if not lost:
                    now.append((start[0] + cut, start[1] + "K", start[2] + initial))
                    now += [(start[0] + cut + 2, start[1] + "R", start[2] + r) for r in "ua"]
        # Roles that can't begin a conversation lead nowhere.
        found = list({x for x in now if SHAPE.fullmatch(x[2]) or SHAPE.fullmatch(x[2] + "a") or SHAPE.fullmatch(x[2] + "ua")})
        found = [x for x in found if x[0] <= min(f[0] for f in found) + 8]
    ends = [(c + 2 * len(new), a + "I" * len(new), r + new) for c, a, r in found for new in ("", "a", "ua")]
    return min(x for x in ends if SHAPE.fullmatch(x[2]))


@pytest.mark.parametrize("size", [1, 2, 128])
def test_search_finds_the_cheapest_edits(size):
    """Stretches of any size join to the same repair."""
    draw = random.Random(size)
    for _ in range(60):
        kinds = draw.choice(["ua", "suax", repair.SOUND + repair.CUT + repair.LOST])
        letters = "".join(draw.choice(kinds) for _ in range(draw.randint(0, 4)))
        parts = [letters[i : i + size] for i in range(0, len(letters), size)]
        got = repair.join_stretches([repair.Stretch(0, p, repair.solve(p)) for p in parts])
        turns = [("suax"["suaxSUAX1234".index(x) % 4], x.isdigit(), x.isupper()) for x in letters]
        cost, audit, _ = cheapest_by_hand(turns)
        assert (got.cost, "".join(got.audits) + "I" * len(got.ending)) == (cost, audit)


# Made-up chat turns with faults of every kind.
TURNS = [
    (1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello! \n"), (1, 5, "assistant", "So it is"),
    (2, None, "system", "Be brief."), (2, 3, "user", "Why?"), (2, 3, "user", "Why?"),
    (3, 0, None, "Who?"), (3, 1, "assistant", None), (None, 0, "user", " \t"),
    (4, 0, "user", "Ends with a space? "), (4, 1, "assistant", "word " * 40_000 + "."),
]


@pytest.fixture(scope="module")
def turns(spark):
    """With one conversation that is longer than many stretches: a third of its turns come twice."""
    long = [(9, i, "user" if i % 2 == 0 else "assistant", f"Turn {i - i % 3 // 2 * 2}.") for i in range(2000)]
    frame = spark.createDataFrame(TURNS + long, "conv_id long, turn long, role string, text string")
    return frame.withColumn("at", F.lit("x")).repartition(7)


def test_faults_and_repairs(turns):
    result = repair.repair_conversations(turns)
    report = {r.conv_id: r for r in result.report.collect()}
    fields = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert {i: tuple(report[i][f] for f in fields) for i in (1, 2, 3, 4, None)} == {
        1: (2, 0, 1, 1, 2, 6, "KDKD"),
        2: (0, 0, 1, 0, 1, 5, "KKDI"),
        3: (0, 1, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 0, 0, "KK"),
        None: (0, 1, 0, 0, 0, 3, "D"),
    }
    lines = defaultdict(list)
    for r in sorted(result.turns.collect(), key=lambda r: (r.at, r.place)):
        lines[r.conv_id].append((r.role, r.text))
    assert lines[2] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "")]
    assert lines[4][0] == ("user", "Ends with a space? ")
    for conversation in lines.values():
        assert SHAPE.fullmatch("".join(role[0] for role, _ in conversation))
    assert len(report[9].audit) >= 2000
    kept = sum(e != "D" for e in report[9].audit)
    assert len(lines[9]) == kept


def test_no_conversations(turns):
    result = repair.repair_conversations(turns.limit(0))
    assert result.report.count() == result.turns.count() == 0
    assert repair.conversation_digests(result.turns).count() == 0
