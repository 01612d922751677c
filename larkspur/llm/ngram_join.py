"""Documents linked by the Jaccard similarity of their five-word shingles.

Equal texts are merged.  Bands of MinHash values bring similar texts together;
their values are then compared a few at a time, and a pair is dropped as soon
as the posterior probability that it reaches the threshold falls below a
tolerance.  What remains is verified on the full sets of shingles.

With 32 bands of 6 values, a pair at exactly 0.8 meets in some band with
probability 0.99994, a pair at 0.85 with 0.9999997.

Odd input: words are split at white space.  A text of fewer than five words is
one shingle; a null text, or one without words, is linked with nothing.  Rows
with equal ids are judged by their own texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.common import materialize, passing_tables, text_key
from larkspur.llm.linking import block_pairs, compare_runs, components, summarize_links, to_compare
from larkspur.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6
BANDS, BAND_VALUES = 32, 6
VALUES = BANDS * BAND_VALUES
#: Values compared before each look at the posterior.
STEP = 32

#: MinHash values are taken over blocks of about this many shingles, which stay in the processor's cache.
BLOCK_SHINGLES = 1 << 16


def mixed_bits(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def odd_numbers(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all ``texts`` in order, and how many each text has."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    encoded = words.values.dictionary_encode()
    of_word = pd.util.hash_array(np.array(encoded.dictionary.to_pylist(), object), categorize=False)
    hashes = of_word[encoded.indices.to_numpy(zero_copy_only=False)]
    offsets = words.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    n_words = np.diff(offsets)
    blank = pc.equal(pc.utf8_trim_whitespace(texts), "").to_numpy(zero_copy_only=False)
    counts = np.where(blank, 0, np.maximum(n_words - WORDS + 1, 1))

    factors = odd_numbers(5, WORDS)
    padded = np.concatenate([hashes, np.zeros(WORDS - 1, np.uint64)])
    sums = functools.reduce(np.add, (padded[k:k + len(hashes)] * factors[k] for k in range(WORDS)))
    for short in np.flatnonzero((n_words < WORDS) & ~blank):
        own = hashes[offsets[short]:offsets[short + 1]]
        sums[offsets[short]] = (own * factors[:len(own)]).sum()
    positions = np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return mixed_bits(sums[positions]), counts


def minhash_values(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The low 16 bits of ``VALUES`` MinHash values for each of the texts, none of which is empty."""
    factors, terms = odd_numbers(11, VALUES).astype(np.uint32), odd_numbers(13, VALUES).astype(np.uint32)
    values = np.empty((len(counts), VALUES), np.uint16)
    ends = np.cumsum(counts)
    blocks = np.flatnonzero(np.diff((ends - 1) // BLOCK_SHINGLES, prepend=-1))
    for first, last in zip(blocks, [*blocks[1:], len(counts)]):
        begin = ends[first] - counts[first]
        x = (hashes[begin:ends[last - 1]] >> np.uint64(32)).astype(np.uint32)
        starts = ends[first:last] - counts[first:last] - begin
        drawn = np.empty_like(x)
        for k in range(VALUES):
            np.multiply(x, factors[k], out=drawn)
            np.add(drawn, terms[k], out=drawn)
            values[first:last, k] = np.minimum.reduceat(drawn, starts)
    return values


def band_groups(values: np.ndarray) -> np.ndarray:
    """A hash of each band of ``values``, different for each band."""
    banded = values.reshape(len(values), BANDS, BAND_VALUES).astype(np.uint64)
    sums = (banded * odd_numbers(17, VALUES).reshape(BANDS, BAND_VALUES)).sum(axis=2, dtype=np.uint64)
    return mixed_bits(sums + odd_numbers(19, BANDS)).view(np.int64)


@functools.lru_cache(maxsize=8)
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest matches among ``compared`` values that leave a pair a chance of ``tolerance``.

    With a uniform prior, the chance that the similarity reaches the threshold
    is that of at most as many successes in ``compared + 1`` draws.
    """
    chance, n = 0.0, compared + 1
    for matches in range(compared + 1):
        chance += comb(n, matches) * threshold**matches * (1 - threshold) ** (n - matches)
        if chance >= tolerance:
            return matches
    return compared


def plausible_pairs(run: pa.Table) -> np.ndarray:
    """The pairs of a run that stay plausible while their MinHash values are compared step by step."""
    values = np.frombuffer(b"".join(run["signature"].to_pylist()), np.uint16).reshape(len(run), VALUES)
    left, right = np.nonzero(np.triu(to_compare(run)))
    matches = np.zeros(len(left), np.int64)
    for begin in range(0, VALUES, STEP):
        now = slice(begin, begin + STEP)
        matches += (values[left, now] == values[right, now]).sum(axis=1)
        kept = matches >= least_matches(begin + STEP, THRESHOLD, TOLERANCE)
        left, right, matches = left[kept], right[kept], matches[kept]
    found = np.zeros((len(run), len(run)), bool)
    found[left, right] = found[right, left] = True
    return found


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many members every two of the sets share."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    column = (np.cumsum(common) - 1)[member]
    kept = common[member]
    owners, column = owners[kept], column[kept]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    for begin in range(0, int(common.sum()), 4096):
        part = slice(*np.searchsorted(column, [begin, begin + 4096]))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owners[part], column[part] - begin] = 1
        shared += held @ held.T
    return shared


def similar_pairs(run: pa.Table) -> np.ndarray:
    """The pairs of a run whose sets of shingles reach the threshold."""
    found = plausible_pairs(run)
    if not found.any():
        return found
    sets = [np.frombuffer(s, np.uint64) for s in run["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    shared = shared_counts(sets)
    return found & (shared >= THRESHOLD * (sizes[:, None] + sizes[None, :] - shared) - 1e-9)


def with_signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node``, and for texts with words the ``signature`` and ``groups`` of its bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = word_shingles(batch.column("text"))
            some = np.flatnonzero(counts)
            if not len(some):
                continue
            values = minhash_values(hashes, counts[some])
            signatures = pa.array([row.tobytes() for row in values], pa.binary())
            groups = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS), pa.array(band_groups(values).ravel()))
            kept = pa.array(some)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(kept), batch.column("node").take(kept), signatures, groups], names=["doc_id", "node", "signature", "groups"])

    texts = docs.where("text IS NOT NULL").select("doc_id", text_key(F.col("text")).alias("node"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"doc_id {kind}, node binary, signature binary, groups array<long>")


def with_shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full set of shingles of every text in ``wanted`` (``node``, ``first_id``), one row each."""

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = word_shingles(batch.column("text"))
            ends = np.cumsum(counts)
            sets = [np.unique(hashes[end - n:end]).tobytes() for n, end in zip(counts, ends)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"])

    first = docs.select("doc_id", "text").join(wanted.select("node", "first_id"), F.col("doc_id").eqNullSafe(F.col("first_id")))
    first = first.where(text_key(F.col("text")) == F.col("node")).select("node", "text")
    return first.mapInArrow(collect_sets, "node binary, shingles binary").groupBy("node").agg(F.any_value("shingles").alias("shingles"))


def join_by_ngrams(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_links`` and ``component_id`` of every document.

    ``n_links`` counts the other documents at a Jaccard similarity of 0.8 or
    more, equal texts included.  ``component_id`` is the smallest id that
    links lead to.
    """
    with passing_tables(docs.sparkSession):
        signed = materialize(with_signatures(docs), "signatures")
        nodes = materialize(
            signed.groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.min(F.struct("signature", "groups")).alias("_signed"))
            .select("node", "copies", "first_id", "_signed.*"),
            "distinct-texts",
        )
        signature = nodes.select("node", "copies", "signature")
        met = block_pairs(nodes.select("node", F.explode("groups").alias("group")), block_rows=512).join(signature, "node")
        plausible = components(compare_runs(met, plausible_pairs))

        met = block_pairs(plausible.select("node", F.xxhash64("component").alias("group")), block_rows=256)
        shingles = materialize(with_shingles(docs, nodes.join(plausible, "node")).join(signature, "node"), "shingle-sets")
        links = materialize(compare_runs(met.join(shingles, "node"), similar_pairs), "similar-texts")
        rows = docs.select("doc_id", F.when(F.col("text").isNotNull(), text_key(F.col("text"))).alias("node"))
        return summarize_links(rows, "doc_id", nodes, links, components(links))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The similar documents of every document: their number and their group."""
    return join_by_ngrams(read_table(spark, tables_dir, "documents"))
