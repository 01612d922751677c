"""Products whose buyers overlap most.

Listing every pair of products of every buyer would explode on buyers of many
products.  Instead products are dealt into blocks of a bounded size, and for any
two blocks one task counts, buyer by buyer, how many each pair of their products
shares.  The counts are a matrix of bounded size and the purchases pass by as a
stream, so neither a buyer of every product nor a product that everyone buys
fills a task: the first is spread over all pairs of blocks, and the second over
slices of the buyers, whose counts are added up afterwards.

One buyer of everything gives all products a buyer in common.  So where only the
closest products are asked for, a task returns no others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larkspur.operators.ordering import number_in_order
from larkspur.operators.retail import ALL_COUNTRIES, product_customer_pairs, product_popularity
from larkspur.session import new_output_path, write_table

# Products of one block: the matrix of two blocks takes about 100 MB.
BLOCK_PRODUCTS = 5000
# Purchases of one block that one task reads.
SLICE_PURCHASES = 1 << 24
# Pairs that are counted at once.
STEP_PAIRS = 1 << 21
# Products of one buyer from which they are counted row by row.
WIDE_BASKET = 256
# Up to this part of all cells, those in use are sorted; beyond, the largest are looked for.
SPARSE_PART = 0.05
# Rows of the matrix that are ranked at once.
STEP_ROWS = 64


def purchases_by_buyer(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Pieces of each ``run`` that hold whole buyers, from rows sorted by run and buyer."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        run, buyer = table["run"].to_numpy(), table["customer_id"].to_numpy()
        ends = np.flatnonzero((run[1:] != run[:-1]) | (buyer[1:] != buyer[:-1])) + 1
        done = int(ends[-1]) if len(ends) else 0
        cuts = [0, *(np.flatnonzero(run[1:done] != run[:max(done - 1, 0)]) + 1).tolist(), done]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield int(run[begin]), table.slice(begin, end - begin)
        held = table.slice(done)
    if held is not None and len(held):
        yield int(held["run"][0].as_py()), held


class SharedCounts:
    """How many buyers the products of two blocks share; of one block, both sides are the same."""

    def __init__(self, blocks: tuple[int, int], n_blocks: int, n_products: int) -> None:
        side = n_products // n_blocks + 1
        self.blocks, self.n_blocks = blocks, n_blocks
        self.counts = np.zeros((side, side), np.int32)
        self.buyers = np.ones((2, side), np.int64)

    def add(self, piece: pa.Table) -> None:
        customer, product = piece["customer_id"].to_numpy(), piece["product"].to_numpy()
        place, block = np.divmod(product >> 32, self.n_blocks)
        sides = []
        for i, own in enumerate(self.blocks):
            mine = block == own
            self.buyers[i, place[mine]] = product[mine] & 0xFFFFFFFF
            sides.append((customer[mine], place[mine]))
        (buyers, rows), (others, columns) = sides
        first, last = np.searchsorted(others, buyers, "left"), np.searchsorted(others, buyers, "right")
        wide = last - first >= WIDE_BASKET
        for row, begin, end in zip(rows[wide], first[wide], last[wide]):
            self.counts[row, columns[begin:end]] += 1  # a buyer has each product once
        rows, first, last = rows[~wide], first[~wide], last[~wide]
        met = np.cumsum(last - first)
        begin = 0
        while begin < len(rows):
            end = max(begin + 1, int(np.searchsorted(met, (met[begin - 1] if begin else 0) + STEP_PAIRS, "right")))
            times = (last - first)[begin:end]
            offsets = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            cells = np.repeat(rows[begin:end], times) * self.counts.shape[1] + columns[np.repeat(first[begin:end], times) + offsets]
            np.add.at(self.counts.reshape(-1), cells, 1)
            begin = end

    def closest(self, best: int, flipped: bool) -> tuple[np.ndarray, np.ndarray]:
        """Rows and columns of the ``best`` most similar products of each row; of each column if ``flipped``."""
        counts, (own, other) = (self.counts.T, self.buyers[::-1]) if flipped else (self.counts, self.buyers)
        found = []
        for begin in range(0, len(counts), STEP_ROWS):
            shared = np.ascontiguousarray(counts[begin:begin + STEP_ROWS])
            met = np.flatnonzero(shared != 0)
            if len(met) < shared.size * SPARSE_PART:
                rows, columns = np.divmod(met, shared.shape[1])
                common = shared[rows, columns]
                order = np.lexsort((-common / (own[begin + rows] + other[columns] - common), rows))  # the lowest place first on ties
                place = np.arange(len(met)) - np.searchsorted(rows, rows)  # order keeps the rows where they are
                found.append(np.stack([rows + begin, columns[order]])[:, place < best])
                continue
            similarity = shared / (own[begin:begin + STEP_ROWS, None] + other - shared)
            rows = np.arange(len(shared))
            for _ in range(min(best, len(other))):
                top = similarity.argmax(axis=1)  # the lowest place on ties
                real = similarity[rows, top] > 0
                if not real.any():
                    break
                found.append(np.stack([rows[real] + begin, top[real]]))
                similarity[rows, top] = 0
        rows, columns = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return (columns, rows) if flipped else (rows, columns)

    def result(self, best: int | None) -> pa.RecordBatch:
        within = self.blocks[0] == self.blocks[1]
        if within:
            np.fill_diagonal(self.counts, 0)
        if best is None:
            a, b = np.nonzero(self.counts)
        else:
            a, b = np.concatenate([self.closest(best, flipped) for flipped in ((False,) if within else (False, True))], axis=1)
        if within:
            a, b = np.minimum(a, b), np.maximum(a, b)
        a, b = np.divmod(np.unique(a * self.counts.shape[1] + b), self.counts.shape[1])
        columns = [a * self.n_blocks + self.blocks[0], b * self.n_blocks + self.blocks[1], self.counts[a, b].astype(np.int64), self.buyers[0, a], self.buyers[1, b]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "shared", "a_buyers", "b_buyers"])


def count_shared(batches: Iterator[pa.RecordBatch], n_blocks: int, n_slices: int, n_products: int, best: int | None) -> Iterator[pa.RecordBatch]:
    current, counts = None, None
    for run, piece in purchases_by_buyer(batches):
        if run != current:
            if counts is not None:
                yield counts.result(best)
            current, counts = run, None  # one matrix at a time
            counts = SharedCounts(divmod(run // n_slices, n_blocks), n_blocks, n_products)
        counts.add(piece)
    if counts is not None:
        yield counts.result(best)


def numbered_shared_buyers(pairs: DataFrame, best: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Products with their ``number`` in binary order, and :func:`shared_buyers` with these numbers.

    With ``best``, pairs may be missing that are not among the ``best`` most similar ones of either product.
    """
    spark = pairs.sparkSession
    pairs = write_table(pairs.select("product_id", "customer_id"), new_output_path(spark, "purchases"))
    sizes = number_in_order(pairs.groupBy("product_id").agg(F.count("*").alias("n_buyers")), "product_id", "number")
    sizes = write_table(sizes, new_output_path(spark, "buyers"))
    n_products = sizes.count()
    n_blocks = max(1, ceil(n_products / BLOCK_PRODUCTS))
    block = F.pmod("number", F.lit(n_blocks))
    largest = sizes.groupBy(block.alias("block")).agg(F.sum("n_buyers").alias("n")).agg(F.max("n")).first()[0] or 0
    n_slices = max(1, ceil(largest / SLICE_PURCHASES))
    bought = pairs.join(sizes, "product_id").select("customer_id", (F.shiftleft("number", 32) + F.col("n_buyers")).alias("product"), block.alias("_own"))
    # Two blocks only need the purchases of buyers of both.
    met = bought.withColumn("_others", F.collect_set("_own").over(Window.partitionBy("customer_id"))).withColumn("_other", F.explode("_others"))
    part = F.pmod(F.xxhash64("customer_id"), F.lit(n_slices))
    run = (F.least("_own", "_other") * n_blocks + F.greatest("_own", "_other")) * n_slices + part
    count = partial(count_shared, n_blocks=n_blocks, n_slices=n_slices, n_products=n_products, best=best if n_slices == 1 else None)
    counted = met.select(run.alias("run"), "customer_id", "product").repartition("run").sortWithinPartitions("run", "customer_id").mapInArrow(
        count, "a long, b long, shared long, a_buyers long, b_buyers long")
    if n_slices > 1:
        counted = counted.groupBy("a", "b", "a_buyers", "b_buyers").agg(F.sum("shared").alias("shared"))
    return sizes.select("number", "product_id"), counted


def shared_buyers(pairs: DataFrame) -> DataFrame:
    """``(a, b, shared, a_buyers, b_buyers)`` for every two products with a common buyer, each pair once.

    ``pairs`` holds different ``(product_id, customer_id)`` without nulls.
    """
    products, counted = numbered_shared_buyers(pairs)
    for side in ("a", "b"):
        counted = counted.join(products.select(F.col("number").alias(side), F.col("product_id").alias(f"_{side}")), side)
    return counted.select(F.col("_a").alias("a"), F.col("_b").alias("b"), "shared", "a_buyers", "b_buyers")


def also_bought(tx: DataFrame, h: int = 5, country: str = ALL_COUNTRIES) -> DataFrame:
    """``(product_id, rank, other_product_id, shared_buyers, similarity)``: the ``h`` most similar products of each.

    ``similarity`` is the share of common buyers among the buyers of either
    product; ties go to the lower other product.  Products that share no buyer
    are never paired.
    """
    if h < 1:
        raise ValueError(f"h must be at least 1, got {h}")
    sides = F.explode(F.array(
        F.struct(F.col("a").alias("number"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("number"), F.col("a").alias("other")),
    ))
    similarity = F.col("shared") / (F.col("a_buyers") + F.col("b_buyers") - F.col("shared"))
    products, counted = numbered_shared_buyers(product_customer_pairs(tx, country), best=h)
    both = counted.select(sides.alias("_"), F.col("shared").alias("shared_buyers"), similarity.alias("similarity"))
    both = both.select("_.*", "shared_buyers", "similarity")
    best = Window.partitionBy("number").orderBy(F.desc("similarity"), "other")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= h).join(products, "number")
    ranked = ranked.join(products.select(F.col("number").alias("other"), F.col("product_id").alias("other_product_id")), "other")
    return ranked.select("product_id", "rank", "other_product_id", "shared_buyers", "similarity")


def recommend_products(tx: DataFrame, h: int = 10, partners: int = 5) -> DataFrame:
    """``(customer_id, rank, product_id, votes)``: up to ``h`` products that each buyer has not bought yet.

    Every bought product votes for its ``partners`` closest ones by shared
    buyers.  Ties in votes go to the product with more buyers, then to the lower
    product_id.  One grouping adds up the votes and tells what is already bought;
    purchases are moved to their buyer before they are copied for it.
    """
    pairs = product_customer_pairs(tx)
    popularity = product_popularity(tx).withColumnRenamed("product_id", "other_product_id")
    closest = also_bought(tx, partners).join(popularity, "other_product_id").groupBy("product_id").agg(
        F.collect_list(F.struct("other_product_id", "popularity")).alias("others"))
    itself = F.array(F.struct(F.col("product_id").alias("other_product_id"), F.lit(None).cast("long").alias("popularity")))
    offered = F.posexplode(F.concat(itself, F.coalesce("others", F.array().cast("array<struct<other_product_id: string, popularity: bigint>>"))))  # 0: the product itself
    votes = (
        pairs.join(closest, "product_id", "left").repartition("customer_id")
        .select("customer_id", offered.alias("place", "_")).select("customer_id", "place", F.col("_.other_product_id").alias("product_id"), "_.popularity")
        .groupBy("customer_id", "product_id").agg(F.count_if(F.col("place") > 0).alias("votes"), F.min("place").alias("first"), F.max("popularity").alias("popularity"))
        .where(F.col("first") > 0)
    )
    order = Window.partitionBy("customer_id").orderBy(F.desc("votes"), F.desc("popularity"), "product_id")
    ranked = votes.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= h).select("customer_id", "rank", "product_id", "votes")
