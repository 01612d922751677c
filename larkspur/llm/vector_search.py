"""Nearest vectors by inner product, through learned partitions.

On a sample, the graph of nearest neighbours is cut into balanced parts with
few edges between them, and a small network learns which part a vector belongs
to.  Every vector is stored in its most probable part; a query looks into as
many of its most probable parts as the sample shows to be needed, and into
further ones while they hold fewer vectors than it asks for; what it finds there
is ranked by exact inner products.

Odd input: vectors that are null, zero, of another length than the rest, or
hold null or non-finite numbers take no part.  Of repeated rows each is
searched for and can be found by the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.common import materialize
from larkspur.llm.vector_dedup import is_usable, sample_vectors, vector_rows
from larkspur.sources.tables import read_table

PARTS = 32
#: Graph, parts and network are fitted on at most this many vectors.
FIT_VECTORS = 8192
#: The share of true neighbours that queries of the sample must find.
TARGET_RECALL = 0.97
CANDIDATE_BLOCK, QUERY_BLOCK = 4096, 1024


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest others of every row by inner product."""
    near = np.empty((len(vectors), k), np.int64)
    for begin in range(0, len(vectors), 1024):
        scores = vectors[begin:begin + 1024] @ vectors.T
        scores[np.arange(len(scores)), begin + np.arange(len(scores))] = -np.inf
        near[begin:begin + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return near


def balanced_parts(vectors: np.ndarray, near: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for every row: first by halving along main axes, then moved next to neighbours where there is room."""
    part = np.zeros(len(vectors), np.int64)
    for _ in range(parts.bit_length() - 1):
        halves = np.empty_like(part)
        for p in np.unique(part):
            rows = np.flatnonzero(part == p)
            centred = vectors[rows] - vectors[rows].mean(axis=0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            halves[rows[np.argsort(along, kind="stable")]] = 2 * p + (np.arange(len(rows)) >= len(rows) / 2)
        part = halves
    room = int(1.1 * len(vectors) / parts) + 1
    sizes = np.bincount(part, minlength=parts)
    here, there = np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()
    for _ in range(rounds):
        edges = np.zeros((len(vectors), parts))
        np.add.at(edges, (here, part[there]), 1)
        np.add.at(edges, (there, part[here]), 1)
        gain = edges.max(axis=1) - edges[np.arange(len(part)), part]
        for row in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            best = int(edges[row].argmax())
            if sizes[best] < room:
                sizes[part[row]] -= 1
                sizes[best] += 1
                part[row] = best
    return part


class PartClassifier:
    """One hidden layer that tells the parts a vector may belong to."""

    def __init__(self, inputs: int, parts: int, hidden: int = 128):
        random = np.random.default_rng(5)
        self.weights = [random.normal(0, inputs**-0.5, (inputs, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, (hidden, parts)), np.zeros(parts)]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        first, shift, second, bias = self.weights
        return np.maximum(vectors @ first + shift, 0) @ second + bias

    def fit(self, vectors: np.ndarray, wanted: np.ndarray, rounds: int = 40, batch: int = 256, rate: float = 0.003) -> None:
        """Minimise the cross-entropy to ``wanted``, the share of each part, by Adam."""
        random, step = np.random.default_rng(7), 0
        mean, square = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for _ in range(rounds):
            order = random.permutation(len(vectors))
            for begin in range(0, len(vectors), batch):
                x, y = vectors[order[begin:begin + batch]], wanted[order[begin:begin + batch]]
                hidden = np.maximum(x @ self.weights[0] + self.weights[1], 0)
                scores = hidden @ self.weights[2] + self.weights[3]
                odds = np.exp(scores - scores.max(axis=1, keepdims=True))
                error = (odds / odds.sum(axis=1, keepdims=True) - y) / len(x)
                back = (error @ self.weights[2].T) * (hidden > 0)
                step += 1
                for k, slope in enumerate((x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    square[k] = 0.999 * square[k] + 0.001 * slope**2
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)


def learn_parts(sample: np.ndarray, parts: int, k: int) -> tuple[PartClassifier, float, int]:
    """The classifier, the scale of its inputs, and how many parts a query has to look into."""
    scale = float(np.linalg.norm(sample, axis=1).mean()) or 1.0
    scaled = sample / scale
    near = neighbour_graph(scaled, min(k, len(sample) - 1))
    part = balanced_parts(scaled, near, parts)
    wanted = np.zeros((len(sample), parts))
    np.add.at(wanted, (np.arange(len(sample)), part), 0.5)
    np.add.at(wanted, (np.repeat(np.arange(len(near)), near.shape[1]), part[near].ravel()), 0.5 / near.shape[1])
    classifier = PartClassifier(sample.shape[1], parts)
    classifier.fit(scaled, wanted)
    scores = classifier.scores(scaled)
    place = np.argsort(np.argsort(-scores, axis=1), axis=1)  # of each part in a query's order
    stored = scores.argmax(axis=1)
    needed = place[np.arange(len(near))[:, None], stored[near]]
    recall = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    return classifier, scale, int(np.searchsorted(recall, TARGET_RECALL)) + 1


def best_in_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest candidates of every query; ties go to the smaller id."""
    if queries.empty or candidates.empty:
        return pd.DataFrame({"query_row": [], "query_id": [], "vec_id": [], "score": []})
    theirs, mine = np.stack(candidates["vector"]).astype(np.float64), np.stack(queries["vector"]).astype(np.float64)
    ids, rows = candidates["vec_id"].to_numpy(), candidates["row"].to_numpy()
    found = []
    for query, row, query_id, scores in zip(mine, queries["row"], queries["vec_id"], mine @ theirs.T):
        scores[rows == row] = -np.inf
        n = min(k, int((scores > -np.inf).sum()))
        if n:
            least = -np.partition(-scores, n - 1)[n - 1]
            near = np.flatnonzero(scores >= least - 1e-9 * max(1.0, abs(least)))
            near = near[rows[near] != row]
            exact = (theirs[near] * query).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:n]
            found.append(pd.DataFrame({"query_row": row, "query_id": query_id, "vec_id": ids[near[order]], "score": exact[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_row": [], "query_id": [], "vec_id": [], "score": []})


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows of each query."""
    rows = rows.withColumn("_query", F.coalesce(is_query, F.lit(False))).where(is_usable(F.col(vector)))
    length = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size(vector) == (length["n"] if length else 0))
    rows = rows.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"), "_query", F.monotonically_increasing_id().alias("row"))
    sample = sample_vectors(rows, "vector", FIT_VECTORS)
    if len(sample) > parts * k:
        classifier, scale, looks = learn_parts(sample, parts, k)
    else:
        classifier, scale, looks = PartClassifier(sample.shape[1], 1), 1.0, 1

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                order = np.argsort(-classifier.scores(vector_rows(batch.column("vector")) / scale), axis=1, kind="stable").astype(np.int32)
                kept = np.where(batch.column("_query").to_numpy(zero_copy_only=False), order.shape[1], 1)  # one part stores a vector
                offsets = pa.array(np.concatenate([[0], np.cumsum(kept)]).astype(np.int32))
                order = order[np.arange(order.shape[1]) < kept[:, None]]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(order))], names=[*batch.schema.names, "parts"])

    kind = rows.schema["vector"].dataType.simpleString()
    routed = materialize(rows.mapInArrow(route, f"vec_id long, vector {kind}, _query boolean, row long, parts array<int>"), "routed-vectors")
    stored = routed.withColumn("part", F.element_at("parts", 1))
    held = dict(stored.groupBy("part").count().collect())
    sizes = F.array(*[F.lit(held.get(p, 0)).cast("long") for p in range(max(held, default=0) + 1)])
    before = lambda i: F.aggregate(F.slice("parts", 1, i), F.lit(0).cast("long"), lambda n, p: n + F.coalesce(F.get(sizes, p), F.lit(0)))
    looked_into = F.filter("parts", lambda _, i: (i < looks) | (before(i) <= k))  # further ones until there are k besides the query
    asked = routed.where("_query").withColumn("part", F.explode(looked_into))
    blocks = lambda df, size, name: df.groupBy("part").agg(F.ceil(F.count("*") / size).alias(name))
    cells = blocks(stored, CANDIDATE_BLOCK, "_stored").join(blocks(asked, QUERY_BLOCK, "_asked"), "part")
    up_to = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    stored = stored.join(cells, "part").select("part", F.pmod("row", F.col("_stored")).alias("c"), up_to("_asked").alias("q"), "row", "vec_id", "vector")
    asked = asked.join(cells, "part").select("part", up_to("_stored").alias("c"), F.pmod("row", F.col("_asked")).alias("q"), *[F.col(c).alias(c) for c in ("row", "vec_id", "vector")])
    found = asked.groupBy("part", "c", "q").cogroup(stored.groupBy("part", "c", "q")).applyInPandas(
        lambda queries, candidates: best_in_block(queries, candidates, k), "query_row long, query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
