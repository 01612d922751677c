"""Groups of linked records, found without gathering or listing all pairs of a group.

Records that may be linked meet in groups (hash cells, then components).  A
group is cut into blocks, and each task compares two blocks; what leaves the
task is one row per record, never one per pair.  Equal records are merged into
one node first, so a text or vector with millions of copies is compared once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.llm.common import materialize


def block_pairs(entries: DataFrame, block_rows: int) -> DataFrame:
    """Deal out groups so that any two nodes of a group meet in exactly one run.

    ``entries`` has ``node`` and ``group``, a long.  The result has ``node``,
    ``run`` and ``block``; in a run of two blocks only nodes of different
    blocks are to be compared.  Groups of one node are left out.
    """
    sizes = entries.groupBy("group").agg(F.count("*").alias("_n")).where("_n > 1")
    sizes = sizes.select("group", F.ceil(F.col("_n") / block_rows).alias("_blocks"))
    placed = entries.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("node"), F.col("_blocks")))
    placed = placed.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    run = F.xxhash64("group", F.least("block", "_other"), F.greatest("block", "_other"))
    return placed.select("node", run.alias("run"), "block")


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``run``, which follow one another but may span batches."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table]).combine_chunks()
        keys = table["run"].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for begin, end in zip(cuts, cuts[1:]):
            yield table.slice(begin, end - begin)
        held = table.slice(cuts[-1]) if len(keys) else None
    if held is not None and len(held):
        yield held


def to_compare(run: pa.Table) -> np.ndarray:
    """Which pairs of the rows of ``run`` are to be compared in it."""
    block = run["block"].to_numpy()
    across = block[:, None] != block[None, :]
    return across if across.any() else ~np.eye(len(block), dtype=bool)


def compare_runs(placed: DataFrame, linked: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """``node``, its ``links`` in each run weighted by ``copies``, and ``root``, the first node of its linked part.

    ``linked`` gives the symmetric matrix of links among the rows of a run.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches):
            if len(run) < 2:
                continue
            links = linked(run)
            found = np.flatnonzero(links.any(axis=1))
            if not len(found):
                continue
            links = links[np.ix_(found, found)]
            root = np.arange(len(found))
            while True:
                nearer = np.minimum(root, np.where(links, root[None, :], len(found)).min(axis=1))
                nearer = np.minimum(nearer, nearer[nearer])
                if (nearer == root).all():
                    break
                root = nearer
            nodes = run["node"].combine_chunks().take(pa.array(found))
            weights = links @ run["copies"].to_numpy()[found].astype(np.float64)
            yield pa.RecordBatch.from_arrays([nodes, pa.array(weights.astype(np.int64)), nodes.take(pa.array(root))], names=["node", "links", "root"])

    together = placed.repartition("run").sortWithinPartitions("run", "node")  # a group's runs then agree on most roots
    return together.mapInArrow(compare, "node binary, links long, root binary")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, from edges ``node``, ``root``."""
    edges = edges.select("node", "root").where("node != root")
    both = materialize(edges.union(edges.select("root", "node")).distinct(), "links")
    labels = materialize(both.groupBy("node").agg(F.min("root").alias("_least")).select("node", F.least("node", "_least").alias("component")), "labels")
    while True:
        heard = both.join(labels.select(F.col("node").alias("root"), "component"), "root").groupBy("node").agg(F.min("component").alias("_heard"))
        nearer = labels.join(heard, "node").select("node", "component", F.least("component", "_heard").alias("_near"))
        ahead = labels.select(F.col("node").alias("_near"), F.col("component").alias("_ahead"))
        moved = F.least("_near", "_ahead")
        labels = materialize(nearer.join(ahead, "_near").select("node", moved.alias("component"), (moved != F.col("component")).alias("_moved")), "labels")
        if labels.where("_moved").isEmpty():
            return labels.select("node", "component")
        labels = labels.drop("_moved")


def summarize_links(rows: DataFrame, key: str, nodes: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with ``n_links`` and ``component_id``, the smallest ``key`` of their component.

    ``rows`` has ``node``, null where a row takes no part: it then has no
    links and is its own component.  ``nodes`` has ``copies`` and ``first_id``.
    """
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "copies", "first_id").join(totals, "node", "left").join(groups, "node", "left")
    known = materialize(known.withColumn("component", F.coalesce("component", "node")), "linked-nodes", keep=True)
    named = known.groupBy("component").agg(F.min("first_id").alias("_component_id"))
    known = known.join(named, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"), "_component_id")
    return rows.join(known, "node", "left").select(
        *[c for c in rows.columns if c != "node"],
        F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("_component_id", F.col(key)).alias("component_id"),
    )
