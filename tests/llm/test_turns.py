"""Conversation repairs against a search over all edits, on made-up turns."""

import heapq
import random
from collections import defaultdict
from hashlib import sha256

import pytest

from larkspur.llm import turns

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
SCHEMA = "conv_id long, turn long, role string, text string, place string"


def faults(rows):
    seen = set()
    for _, role, text in rows:
        ending = text.strip("\t\n\x0b\x0c\r ")[-1:]
        yield "blank" if not ending else "duplicate" if (role, text) in seen else "" if ending in ".!?" else "truncated"
        seen.add((role, text))


def cheapest(rows):
    """Cost, audit and lines of the repair, by always going on from the cheapest start with the least audit."""
    found, fault, starts = set(), list(faults(rows)), [(0, "", 0, "", ())]
    while starts:
        cost, audit, i, last, lines = heapq.heappop(starts)
        if (i, last) in found:
            continue
        found.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, "\n".join(lines)
        ways = [(5, "I", i, role, role + ":") for role in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(starts, (cost + 2, audit + "D", i + 1, last, lines))
            if fault[i] in ("", "truncated"):
                stays = 5 if fault[i] else 0
                ways += [(stays, "K", i + 1, role, f"{role}:{text}")] + [(1 + stays, "R", i + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
        for more, initial, following, role, line in ways:
            if (last, role[:1]) in FOLLOWS:
                heapq.heappush(starts, (cost + more, audit + initial, following, role[:1], (*lines, line)))


def report(rows):
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    known, fault = [t for t, _, _ in rows if t is not None], list(faults(rows))
    cost, audit, lines = cheapest(rows)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    return gaps, *map(fault.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256(lines.encode()).hexdigest()


@pytest.mark.parametrize("bits", [12, 1])
def test_repairs_are_the_cheapest_with_the_least_audit(spark, monkeypatch, bits):
    monkeypatch.setattr(turns, "BLOCK_TURNS_BITS", bits)  # 1: every two turns are a block
    rng = random.Random(bits)
    conversations = defaultdict(list)
    for i in range(250):
        for _ in range(rng.randrange(1, 10)):
            text = rng.choice(["A.", "B!", "C?", "open", "cut off \n", "x" * 5000 + ".", "", " \t", None, "Fin.\x85"])
            conversations[i or None].append((rng.choice([None, *range(12)]), rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]), text))
    rows = [(i, *turn, "clash") for i, found in conversations.items() for turn in found]
    ids = spark.createDataFrame([(i,) for i in [*conversations, 999]], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in turns.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    assert got == {i: report(found) for i, found in conversations.items()}


def test_one_long_conversation(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["user", "assistant"]), f"turn {i}{rng.choice(['.', ''])}") for i in range(9000)]
    (got,) = turns.repair_report(spark.createDataFrame([(1, *row, "") for row in rows], SCHEMA)).collect()
    front = {"": (0, "")}  # the cheapest way to each last role, turn by turn
    assert tuple(got)[1:5] == (0, 0, 0, sum(not text.endswith(".") for *_, text in rows))
    assert got["audit"].replace("I", "").count("") - 1 == len(rows)
    for _, role, text in rows:
        stays, ways = (0 if text.endswith(".") else 5), []
        for last, (cost, audit) in front.items():
            for inserted in range(3):
                ways.append((last, cost + 2, audit + "D"))
                ways += [(r[0], cost + stays + (r != role), audit + ("K" if r == role else "R")) for r in ("user", "assistant") if (last, r[0]) in FOLLOWS]
                last, cost, audit = ("a" if last == "u" else "u"), cost + 5, audit + "I"
        front = {state: min((cost, audit) for end, cost, audit in ways if end == state) for state in {end for end, *_ in ways}}
    cost, audit = front["u"]
    assert (got["cost"], got["audit"]) == min(front[""], front["a"], (cost + 5, audit + "I"))


def test_no_turns(spark):
    assert turns.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
