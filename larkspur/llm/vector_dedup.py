"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Rotations are learned that turn vectors into balanced binary codes.  Each of
several tables is keyed by bits of its own, so close vectors, whose codes
differ in few bits, share a key in at least one table.  Vectors that meet are
compared by the cosine of the original vectors.

Tables share no bits, so that their misses are nearly independent: with 20
tables of 16 bits, at most about 2 in 10,000 pairs at a cosine of exactly 0.98
do not meet, and fewer of the closer ones.  The rate is measured on the vectors at
hand; where it would exceed 5 in 10,000, keys are shortened until it does not.
Vectors that are linked through others are compared directly as well, so links
inside a group are complete.

Odd input: vectors that are null, zero, of another length than the rest, or
hold null or non-finite numbers are linked with nothing, as are vectors
without a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.common import materialize, passing_tables
from larkspur.llm.linking import block_pairs, compare_runs, components, summarize_links, to_compare
from larkspur.sources.tables import read_table

LEAST_COSINE = 0.98
TABLES, TABLE_BITS = 20, 16
#: The share of pairs at ``LEAST_COSINE`` that may meet in no table, and the pairs it is measured on.
MOST_MISSED, TRIED_PAIRS = 0.0005, 1 << 15
#: Rotations are learned on at most this many vectors.
FIT_VECTORS = 8192


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers only, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A matrix with one vector in each row, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample_vectors(vectors: DataFrame, vector: str, limit: int) -> np.ndarray:
    """At most ``limit`` rows of ``vector``, picked by hash and so without regard to their order."""
    rows = vectors.select(vector).orderBy(F.xxhash64(vector)).limit(limit).toArrow()
    return vector_rows(rows[vector]) if len(rows) else np.zeros((0, 1))


def learn_rotations(sample: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """The centre, and rotations that bring ``sample`` closest to the corners of a cube, side by side.

    They start from different random ones and give every table its own bits.
    """
    centre, random = sample.mean(axis=0), np.random.default_rng(3)
    axes = np.linalg.svd((sample - centre).T @ (sample - centre))[0]
    projected = (sample - centre) @ axes
    rotations = []
    for _ in range(-(-TABLES * TABLE_BITS // sample.shape[1])):
        rotation = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(np.sign(projected @ rotation).T @ projected)
            rotation = (left @ right).T
        rotations.append(axes @ rotation)
    return centre, np.hstack(rotations)[:, :TABLES * TABLE_BITS]


def table_codes(vectors: np.ndarray, centre: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """The bits of each of the unit ``vectors`` in every table."""
    return ((vectors - centre) @ rotations > 0).reshape(len(vectors), TABLES, TABLE_BITS)


def missed_shares(sample: np.ndarray, centre: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """The share of pairs at ``LEAST_COSINE`` that meet in no table, for keys of 0, 1, ... ``TABLE_BITS`` bits.

    Each pair is a vector of ``sample`` and one in a random direction from it.
    """
    vectors = np.resize(sample, (TRIED_PAIRS, sample.shape[1]))
    aside = np.random.default_rng(29).normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    near = LEAST_COSINE * vectors + np.sqrt(1 - LEAST_COSINE**2) * aside
    differ = table_codes(vectors, centre, rotations) != table_codes(near, centre, rotations)
    agreeing = np.where(differ.any(axis=2), differ.argmax(axis=2), TABLE_BITS).max(axis=1)  # first bits, in the best table
    return np.array([(agreeing < width).mean() for width in range(TABLE_BITS + 1)])


def with_table_keys(vectors: DataFrame, centre: np.ndarray, rotations: np.ndarray, width: int) -> DataFrame:
    """``vectors`` (``node``, ``label``, ``vector``, ...) with ``groups``, their key of ``width`` bits in every table."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            codes = table_codes(unit_rows(vector_rows(batch.column("vector"))), centre, rotations)
            keys = codes[:, :, :width] @ (1 << np.arange(width, dtype=np.int64)) + (np.arange(TABLES) << TABLE_BITS)
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * TABLES)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))], names=[*batch.schema.names, "groups"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(encode, f"{fields}, groups array<long>")


def close_pairs(run: pa.Table) -> np.ndarray:
    """The pairs of a run with equal labels and a cosine of at least ``LEAST_COSINE``."""
    vectors, label = unit_rows(vector_rows(run["vector"])), run["label"].to_numpy()
    return to_compare(run) & (vectors @ vectors.T >= LEAST_COSINE) & (label[:, None] == label[None, :])


def link_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every row."""
    length = rows.where(is_usable(F.col(vector))).groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    taking_part = is_usable(F.col(vector)) & F.col(label).isNotNull() & (F.size(vector) == (length["n"] if length else 0))
    node = F.unhex(F.md5(F.concat_ws(",", F.col(label).cast("string"), F.col(vector).cast("array<string>")).cast("binary")))
    rows = rows.select(key, F.when(taking_part, node).alias("node"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min(key).alias("first_id"), F.min(F.struct("label", "vector")).alias("_of")
    ).select("node", "copies", "first_id", "_of.*")
    with passing_tables(rows.sparkSession):
        nodes = materialize(nodes, "distinct-vectors")
        sample = sample_vectors(nodes, "vector", FIT_VECTORS)
        if len(sample):
            sample = unit_rows(sample)
        learned = learn_rotations(sample)
        width = int(np.flatnonzero(missed_shares(sample, *learned) <= MOST_MISSED)[-1])
        keyed = with_table_keys(nodes.select("node", "label", "vector"), *learned, width)

        payload = nodes.select("node", "copies", "label", "vector")
        met = block_pairs(keyed.select("node", "label", F.explode("groups").alias("table_key")).select("node", F.xxhash64("label", "table_key").alias("group")), block_rows=512)
        groups = components(compare_runs(met.join(payload, "node"), close_pairs))
        met = block_pairs(groups.select("node", F.xxhash64("component").alias("group")), block_rows=512)
        links = compare_runs(met.join(payload, "node"), close_pairs)
        linked = summarize_links(rows.select(key, "node"), key, nodes, links, groups)
    return linked.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicates of every embedding: their number, their group, and which one stays."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
