"""Repairs the structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in pairs.  Turns may be kept (0), given the user's or the
assistant's role (1) or deleted (2), and empty turns inserted (5).  Blank turns
and repeats must be deleted; a truncated turn costs 5 more if it stays.  Of equally
cheap repairs the one whose audit, the initials of its edits in order, comes
first in ASCII order is taken.

Which repair is cheapest depends on a conversation's turns only through four
states: nothing yet, after the system turn, after a user's, after an assistant's.
So a stretch of turns is described by what it costs to get from each state to
each other one, and by the order of the audits.  The repair is found by divide and
conquer: costs from the front and from the back meet in the middle of a stretch,
the cheapest crossing with the least audit is taken, and both halves follow.
Nothing but four costs a side is kept.  A long conversation is cut into blocks that
are described side by side; the same search over its blocks, then over the turns of
each block, gives the repair.  Only the closing digest reads a conversation in
order in one task, as a stream.

Odd input: a null role or text counts as one space, and null turns come first.
Rows that share a turn go by role, then text; repeated rows are repeats.  Null ids
are one conversation.  Further columns are ignored, texts of any length are read
whole, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import groupby, islice
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.common import materialize, text_key
from larkspur.sources.tables import read_table

BLOCK_TURNS_BITS = 12  # up to 4096 turns a block

WHITESPACE = "\t\n\x0b\x0c\r "
ROLES = "sua"
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
SOUND, TRUNCATED, USELESS = range(3)
CLOSE = 4 * 3  # the element behind the last turn

# What a stretch of turns costs from one state (row) to another (column), and the rank of its least audit among those of the row.
Stretch = tuple[tuple[tuple[float, int], ...], ...]


def followed(state: int, role: str) -> int | None:
    """The state after a turn of ``role``, or None where it may not follow."""
    if role == "s":
        return AFTER_SYSTEM if state == NOTHING else None
    if role == "u":
        return AFTER_USER if state != AFTER_USER else None
    return AFTER_ASSISTANT if role == "a" and state == AFTER_USER else None


def edits(element: int) -> list[list[tuple[float, str]]]:
    """The cheapest edits of one turn from each state to each other one, with insertions before it: cost and initials."""
    role, fault = (ROLES + " ")[element // 3 % 4], element % 3
    table = [[(inf, "")] * 4 for _ in STATES]
    for begin in STATES:
        state = begin
        for inserted in range(3):
            ways = []
            if element == CLOSE:
                ways = [(0, "", NOTHING)] if state in (NOTHING, AFTER_ASSISTANT) else []
            else:
                ways.append((2, "D", state))
                if fault != USELESS:
                    stays = 5 if fault == TRUNCATED else 0
                    ways += [(stays, "K", followed(state, role)), (1 + stays, "R", followed(state, "a" if state == AFTER_USER else "u"))]
            for cost, initial, end in ways:
                if end is not None:
                    table[begin][end] = min(table[begin][end], (5 * inserted + cost, "I" * inserted + initial))
            state = followed(state, "a" if state == AFTER_USER else "u")
    return table


def ranked(row: list[tuple[float, str]]) -> tuple[tuple[float, int], ...]:
    """Costs with the rank of each way's audit instead of the audit."""
    order = sorted(initials for _, initials in row)
    return tuple((cost, order.index(initials)) for cost, initials in row)


EDITS = [edits(element) for element in range(CLOSE + 1)]
TURNS: list[Stretch] = [tuple(map(ranked, table)) for table in EDITS]


def reach(front: Sequence[tuple[float, int]], stretch: Stretch) -> list[tuple[float, int]]:
    """Costs and audit ranks of the states behind ``stretch``, from those before it.

    Audits that differ so far differ for good, so ranks decide before the edits that follow.
    """
    best = [min((front[m][0] + stretch[m][end][0], front[m][1], stretch[m][end][1]) for m in STATES) for end in STATES]
    order = sorted(way[1:] for way in best)
    return [(way[0], order.index(way[1:])) for way in best]


def remaining(stretch: Stretch, back: Sequence[float]) -> list[float]:
    """Costs from each state before ``stretch`` to the end, from those behind it."""
    return [min(stretch[begin][m][0] + back[m] for m in STATES) for begin in STATES]


def from_state(state: int) -> list[tuple[float, int]]:
    return [(0, 0) if s == state else (inf, 0) for s in STATES]


def crossings(stretches: Sequence[Stretch], begin: int, end: int) -> list[int]:
    """The states between ``stretches`` on the cheapest way from ``begin`` to ``end`` with the least audit."""
    found = [begin] + [0] * (len(stretches) - 1) + [end]
    halves = [(0, len(stretches))]
    while halves:
        low, high = halves.pop()
        if high - low < 2:
            continue
        middle = (low + high) // 2
        front = from_state(found[low])
        for stretch in stretches[low:middle]:
            front = reach(front, stretch)
        back = [0 if s == found[high] else inf for s in STATES]
        for stretch in reversed(stretches[middle:high]):
            back = remaining(stretch, back)
        found[middle] = min(STATES, key=lambda s: (front[s][0] + back[s], front[s][1]))
        halves += [(low, middle), (middle, high)]
    return found


def describe(elements: bytes) -> Stretch:
    """The costs and audit ranks of a whole block."""
    rows = []
    for begin in STATES:
        front = from_state(begin)
        for element in elements:
            front = reach(front, TURNS[element])
        rows.append(tuple(front))
    return tuple(rows)


def describe_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stretches = [describe(bytes(elements)) for elements in batch.column("elements").to_pylist()]
        costs = [[cost if cost < inf else -1 for row in s for cost, _ in row] for s in stretches]
        ranks = [[rank for row in s for _, rank in row] for s in stretches]
        columns = [batch.column("conv_id"), batch.column("block"), pa.array(costs, pa.list_(pa.int64())), pa.array(ranks, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "block", "costs", "ranks"])


def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states before and behind each block, from the descriptions of a conversation's ``blocks`` in order."""
    for batch in batches:
        rows = []
        for conversation, blocks in zip(batch.column("conv_id").to_pylist(), batch.column("blocks").to_pylist()):
            stretches = [
                tuple(tuple((b["costs"][4 * i + j] if b["costs"][4 * i + j] >= 0 else inf, b["ranks"][4 * i + j]) for j in STATES) for i in STATES)
                for b in blocks
            ]
            states = crossings([*stretches, TURNS[CLOSE]], NOTHING, NOTHING)
            rows += [(conversation, b["block"], *states[i:i + 2], i == len(blocks) - 1) for i, b in enumerate(blocks)]
        names = ["conv_id", "block", "begin", "end", "last"]
        types = [batch.schema.field("conv_id").type, pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names=names)


def edit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block the state before each turn, its edits, and at the end of a conversation those behind the last turn."""
    for batch in batches:
        states, steps = [], []
        for elements, begin, end, last in zip(*(batch.column(name).to_pylist() for name in ("elements", "begin", "end", "last"))):
            way = crossings([TURNS[e] for e in elements], begin, end)
            done = [EDITS[e][a][b][1] for e, a, b in zip(elements, way, way[1:])]
            states.append(way)
            steps.append([*done, EDITS[CLOSE][end][NOTHING][1] if last else ""])
        columns = [*(batch.column(name) for name in ("conv_id", "block", "first")), pa.array(states, pa.list_(pa.int32())), pa.array(steps, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, names=["_id", "_block", "first", "states", "steps"])


def ordered_turns(rows: DataFrame) -> DataFrame:
    """The turns with their ``place``, rising along each conversation, their ``block`` and their ``fault``."""
    space = F.lit(" ")
    turns = rows.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("*", F.monotonically_increasing_id().alias("place"))
    placed = materialize(placed.withColumn("block", F.shiftright("place", BLOCK_TURNS_BITS)).withColumn("key", text_key(F.col("text"))), "turns")
    said = placed.groupBy("conv_id", "role", "key").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    said = said.select(F.col("conv_id").alias("_id"), F.col("role").alias("_role"), F.col("key").alias("_key"), "first")
    same = placed["conv_id"].eqNullSafe(said["_id"]) & (placed["role"] == said["_role"]) & (placed["key"] == said["_key"])
    ending = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    fault = (
        F.when(ending == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
        .when(~ending.isin(".", "!", "?"), "truncated").otherwise("")
    )
    return placed.join(said, same, "left").select("conv_id", "turn", "role", "text", "place", "block", fault.alias("fault"))


def repair_turns(rows: DataFrame) -> DataFrame:
    """The turns of ``rows`` with their cheapest repair.

    ``place`` orders the turns of a conversation and ``fault`` is blank, duplicate,
    truncated or empty.  ``edits`` are the initials of the edits from the one
    before to this turn, ``state`` is the state before them, and ``closing`` are
    the insertions behind a conversation's last turn.
    """
    turns = materialize(ordered_turns(rows), "faulty-turns")
    role = F.when(F.length("role") > 0, F.instr(F.lit(ROLES), F.left("role", F.lit(1)))).otherwise(0)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), USELESS).when(F.col("fault") == "truncated", TRUNCATED).otherwise(SOUND)
    element = (F.pmod(role - 1, F.lit(4)) * 3 + kind).cast("int")
    blocks = materialize(
        turns.groupBy("conv_id", "block").agg(F.min("place").alias("first"), F.array_sort(F.collect_list(F.struct("place", element.alias("element")))).alias("_turns"))
        .select("conv_id", "block", "first", F.col("_turns.element").alias("elements")),
        "turn-blocks",
    )
    kind_of_id = rows.schema["conv_id"].dataType.simpleString()
    described = blocks.mapInArrow(describe_blocks, f"conv_id {kind_of_id}, block long, costs array<long>, ranks array<long>")
    in_order = described.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "costs", "ranks"))).alias("blocks"))
    joined = in_order.mapInArrow(join_blocks, f"conv_id {kind_of_id}, block long, begin int, end int, last boolean")
    met = blocks.join(joined.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")) & (blocks["block"] == joined["block"]))
    done = materialize(
        met.select("conv_id", blocks["block"], "first", "elements", "begin", "end", "last")
        .mapInArrow(edit_blocks, f"_id {kind_of_id}, _block long, first long, states array<int>, steps array<string>"),
        "edits",
    )
    at = (F.col("place") - F.col("first")).cast("int")
    return turns.join(done, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("block") == F.col("_block"))).select(
        "conv_id", "turn", "role", "text", "place", "fault",
        F.get("states", at).alias("state"), F.get("steps", at).alias("edits"),
        F.when(at == F.size("steps") - 2, F.get("steps", at + 1)).otherwise("").alias("closing"),
    )


def repaired_lines(role: str, text: str, state: int, initials: str) -> Iterator[str]:
    """``role:text`` of the turns that stand where this one stood."""
    for initial in initials:
        expected = "assistant" if state == AFTER_USER else "user"
        if initial == "D":
            continue
        yield f"{role}:{text}" if initial == "K" else f"{expected}:{text if initial == 'R' else ''}"
        state = followed(state, role[0] if initial == "K" else expected[0])


def report_turns(turns: Iterator[tuple]) -> tuple:
    """One conversation's report from its turns in order, read as a stream."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    illegal = cost = different = lines = 0
    least = latest = before = None
    audit, digest = [], sha256()
    for turn, role, text, fault, state, initials, closing in turns:
        if turn is not None and turn != latest:
            least, latest, different = turn if least is None else least, turn, different + 1
        if fault:
            counts[fault] += 1
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        audit += [initials, closing]
        cost += sum({"K": 0, "R": 1, "D": 2, "I": 5}[initial] for initial in initials + closing)
        cost += 5 if fault == "truncated" and not initials.endswith("D") else 0
        after = followed_all(state, role, initials)
        for line in [*repaired_lines(role, text, state, initials), *repaired_lines("", "", after, closing)]:
            digest.update(("\n" if lines else "").encode() + line.encode())
            lines += 1
    gaps = latest - least + 1 - different if different else 0
    return gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()


def followed_all(state: int, role: str, initials: str) -> int:
    """The state after all edits of a turn."""
    for initial in initials:
        if initial != "D":
            state = followed(state, role[0] if initial == "K" else "a" if state == AFTER_USER else "u")
    return state


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def report_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found = ((key, *report_turns(turn[1:] for turn in turns)) for key, turns in groupby(rows, key=lambda row: row[0]))
    while some := list(islice(found, 1000)):
        ids, *numbers, audits, digests = zip(*some)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), *(pa.array(n, pa.int64()) for n in numbers), pa.array(audits), pa.array(digests)], names=["_id", *REPORT, "audit", "repaired_sha256"])


def repair_report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row a conversation: its faults, and the cost, audit and digest of its repair.

    ``gaps`` counts the turn numbers that are missing between the first and the
    last; ``illegal`` the neighbouring turns whose roles may not follow each other.
    ``repaired_sha256`` is taken over the repaired ``role:text`` lines.  Ids in
    ``conversations`` that have no rows get zeros and the digest of nothing.
    """
    turns = repair_turns(rows).select("conv_id", "place", "turn", "role", "text", "fault", "state", "edits", "closing")
    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = ", ".join([f"_id {kind}", *(f"{name} long" for name in REPORT), "audit string", "repaired_sha256 string"])
    found = in_order.mapInArrow(report_conversations, schema)
    ids = (rows if conversations is None else conversations).select("conv_id").distinct()
    return ids.join(found, ids["conv_id"].eqNullSafe(found["_id"]), "left").select(
        "conv_id", *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in REPORT],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"),
    )


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repair of every conversation."""
    return repair_report(read_table(spark, tables_dir, "conversations"))
