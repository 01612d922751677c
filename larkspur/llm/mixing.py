"""Interleaves sources at target weights with proportionate-fair scheduling.

Each source is cut into blocks of about equal bytes.  Block ``j`` of a source
with weight ``w`` may not start before slot ``j / w`` and must be done by slot
``(j + 1) / w``; earliest deadline first meets all these windows, so at every
slot each source has had its share of the blocks to within one block.  When a
source runs out, the others share its weight and the schedule goes on, until
every document has its place.  Nothing is dropped or repeated.

Weights are exact fractions and the schedule is laid out in full, so that no
rounding adds up however long it gets.  It takes 24 bytes for each block.

Odd input: rows with a null source form one source of their own; a null text
counts one byte.  A document larger than a block fills several of its
source's slots.  Input columns named like an output column are replaced.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.common import with_running_totals
from larkspur.sources.tables import read_table

BLOCK_BYTES = 1 << 18
#: Documents find their block in runs of this many.
RUN_BLOCKS = 1024


def tempered_weights(sizes: Mapping[str | None, float], exponent: float = 0.5) -> dict[str | None, float]:
    """Weights that grow as a power of each source's size, so that large sources do not crowd out small ones."""
    return {source: float(size) ** exponent for source, size in sizes.items()}


def windows(blocks: Mapping[str | None, int], weights: Mapping[str | None, float]) -> dict[str | None, Iterator[tuple[int, int]]]:
    """The ``release`` and ``deadline`` of every block of each source.

    They come from the schedule that serves all sources at once, each at its
    exact weight; a source that runs out leaves its part to the others.
    """
    exact = {s: Fraction(weights[s]) for s in blocks}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    whole = {s: int(w * scale) for s, w in exact.items()}
    ends = sorted(blocks, key=lambda s: Fraction(blocks[s], whole[s]))  # who runs out first
    done = [0, *accumulate(blocks[s] for s in ends)]
    left = [sum(whole.values()) - w for w in (0, *accumulate(whole[s] for s in ends))]

    def of_source(source: str | None) -> Iterator[tuple[int, int]]:
        weight, out, release = whole[source], 0, 0
        for block in range(1, blocks[source] + 1):
            while blocks[ends[out]] * weight < block * whole[ends[out]]:
                out += 1
            end = done[out] * weight + block * left[out]  # in parts of a slot, ``weight`` to each
            yield release, -(-end // weight)
            release = end // weight

    return {s: of_source(s) for s in blocks}


def schedule(blocks: Mapping[str | None, int], weights: Mapping[str | None, float]) -> dict[str | None, np.ndarray]:
    """For each source, the release, deadline and slot of its blocks, one row each: earliest deadline first.

    Sources without weight come after all others, in equal parts.
    """
    plan = {s: np.empty((n, 3), np.int64) for s, n in blocks.items()}
    first = 0
    weighted = {s: n for s, n in blocks.items() if weights[s] > 0}
    for part, shares in ((weighted, weights), ({s: n for s, n in blocks.items() if s not in weighted}, dict.fromkeys(blocks, 1))):
        names = list(part)
        coming = list(windows(part, shares).values())
        rows, placed = [plan[s] for s in names], [0] * len(names)
        waiting = [(*next(own), k) for k, own in enumerate(coming)]  # release, deadline, source
        heapq.heapify(waiting)
        ready: list[tuple[int, int, int]] = []  # deadline, source, release
        for slot in range(sum(part.values())):
            while waiting and waiting[0][0] <= slot:
                release, deadline, k = heapq.heappop(waiting)
                heapq.heappush(ready, (deadline, k, release))
            deadline, k, release = heapq.heappop(ready)
            rows[k][placed[k]] = first + release, first + deadline, first + slot
            placed[k] += 1
            if following := next(coming[k], None):
                heapq.heappush(waiting, (*following, k))
        first += sum(part.values())
    return plan


def stored_schedule(spark: SparkSession, plan: Mapping[str | None, np.ndarray]) -> DataFrame:
    """``plan`` with the blocks of each ``_source`` in runs of ``RUN_BLOCKS``, numbered by ``_run``."""
    rows = [(s, k, own[k * RUN_BLOCKS:(k + 1) * RUN_BLOCKS]) for s, own in plan.items() for k in range(-(-len(own) // RUN_BLOCKS))]
    offsets = np.cumsum([0, *(len(part) for *_, part in rows)]).astype(np.int32)
    numbers = np.concatenate([np.empty((0, 3), np.int64), *(part for *_, part in rows)])
    columns = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(c))) for c in numbers.T]
    keys = [pa.array([s for s, *_ in rows], pa.string()), pa.array([k for _, k, _ in rows], pa.int64())]
    return spark.createDataFrame(pa.table([*keys, *columns], names=["_source", "_run", "_release", "_deadline", "_slot"]))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``block``, its window (``release``, ``deadline``), its ``slot``, and ``place`` within it.

    Sorted by ``slot`` and ``place`` the documents are mixed at ``weights``
    (by default tempered by size); sources that ``weights`` leaves out come last.  ``docs`` needs ``source`` and ``n_bytes``.
    The driver holds three numbers per block.
    """
    names = ["block", "release", "deadline", "slot", "place", "before_in_group"]
    docs = docs.select(*[c for c in docs.columns if c.lower() not in names])
    rows = with_running_totals(docs, F.col("source"), F.col("n_bytes"), "mix")
    rows = rows.withColumn("block", F.expr(f"before_in_group div {block_bytes}"))
    sizes = {r["source"]: r for r in rows.groupBy("source").agg(F.max("block").alias("last"), F.sum("n_bytes").alias("bytes")).collect()}
    weights = weights or tempered_weights({s: r["bytes"] or 1 for s, r in sizes.items()})
    weights = {s: weights.get(s, 0.0) for s in sizes}
    plan = stored_schedule(docs.sparkSession, schedule({s: r["last"] + 1 for s, r in sizes.items()}, weights))
    of_block = lambda name: F.element_at(name, (F.col("block") % RUN_BLOCKS + 1).cast("int"))
    return (
        rows.join(F.broadcast(plan), rows["source"].eqNullSafe(plan["_source"]) & (F.expr(f"block div {RUN_BLOCKS}") == plan["_run"]))
        .select(
            *docs.columns,
            "block",
            of_block("_release").alias("release"),
            of_block("_deadline").alias("deadline"),
            of_block("_slot").alias("slot"),
            (F.col("before_in_group") % block_bytes).alias("place"),
        )
    )


def with_bytes(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_bytes", F.greatest(F.coalesce(F.octet_length("text"), F.lit(0)), F.lit(1)).cast("long"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The block, window and slot of every document when its sources are mixed at tempered weights."""
    docs = with_bytes(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "n_bytes")
    return mix_sources(docs)
