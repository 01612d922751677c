"""Groups spelling variants: words that differ by one inserted, deleted or replaced code point.

Cut a word into four parts: of two such words, the parts before the edit and those
behind it are equal.  So every word joins a group for each part, with all that
have its other parts, once as the shorter word of a pair and once as the longer.
Groups are cut into blocks of a bounded number of code points, and any two
blocks of a group meet in one task.  There the words stand as padded matrices of
code points, from their start and from their end; two words are near when their
common prefix and suffix together reach the longer length less one.  A pair that
meets in several groups counts in that of the first part.  Each word leaves the
task with a count and its best partner, never with a list of pairs.

Odd input: null and empty texts have no words; repeated rows count again.  Words
of any length are compared whole.  Further columns are ignored, and an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.common import materialize
from larkspur.sources.tables import read_table

MIN_LENGTH = 7
MIN_COUNT = 2
# A form is at least this many times as frequent as its variant.
DOMINANCE = 10

PARTS = 4
BLOCK_CODE_POINTS = 4096
TILE_ROWS = 128
TILE_CELLS = 1 << 22


def words_in(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` without ``text``, one row for each ``word``: a maximal run of Latin letters, with A-Z in lower case."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    word = F.explode(F.split(lowered, r"[^a-z\u00C0-\u00FF]+")).alias("word")
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("text", "word")]
    return docs.select(*others, word).where(F.length("word") >= min_length)


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number of rows ``n``, for words long and frequent enough."""
    long_enough = words.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def blocks_to_compare(words: DataFrame) -> DataFrame:
    """``word`` and ``n`` for each ``run`` in which the word is compared.

    ``shorter`` is the shorter length of the pairs that count there, and ``cut``
    the place where the part that may differ begins.  A run holds one block or
    two; ``block`` is -1 in a run of one, where all words are compared.
    """
    length = F.length("word")
    parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.struct(
        F.floor(i * F.col("shorter") / PARTS).cast("int").alias("cut"), F.floor((i + 1) * F.col("shorter") / PARTS).cast("int").alias("end")))
    entries = (
        words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"))
        .select("word", "n", "shorter", F.inline(parts)).where(F.col("end") > F.col("cut"))
        .select("word", "n", "shorter", "cut", F.xxhash64(
            "shorter", "cut", F.left("word", "cut"), F.right("word", F.col("shorter") - F.col("end"))).alias("group"))
    )
    sizes = entries.groupBy("group").agg(F.count("*").alias("_n"), F.sum(F.length("word")).alias("_size")).where("_n > 1")
    sizes = sizes.select("group", F.ceil(F.col("_size") / BLOCK_CODE_POINTS).alias("_blocks"))
    placed = entries.join(sizes, "group").withColumn("_own", F.pmod(F.xxhash64("word", F.lit("block")), F.col("_blocks")))
    placed = placed.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    return placed.select(
        "word", "n", "shorter", "cut", F.xxhash64("group", F.least("_own", "_other"), F.greatest("_own", "_other")).alias("run"),
        F.when(F.col("_own") != F.col("_other"), F.col("_own")).otherwise(F.lit(-1)).alias("block"),
    )


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matrices of the words' code points from the start and from the end, one row a position, padded with 0; and the lengths."""
    lengths = np.array([len(word) for word in words])
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    inside = np.arange(lengths.max()) < lengths[:, None]
    from_start = np.zeros(inside.shape, np.uint8 if points.max() < 256 else np.uint32)
    from_start[inside] = points
    from_end = np.zeros_like(from_start)
    from_end[inside] = np.frombuffer("".join(word[::-1] for word in words).encode("utf-32-le"), np.uint32)
    return np.ascontiguousarray(from_start.T), np.ascontiguousarray(from_end.T), lengths


def common_start(points: np.ndarray, rows: slice) -> np.ndarray:
    """How many leading code points each word of ``rows`` shares with every word."""
    equal = np.ones((len(points[0, rows]), points.shape[1]), bool)
    reach = np.zeros(equal.shape, np.uint8 if len(points) < 128 else np.int32)  # two of them are added up
    for position in points:
        equal &= position[rows, None] == position
        if not equal.any():
            break
        reach += equal
    return reach


def near_words(words: list[str], run: np.ndarray, block: np.ndarray, shorter: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The symmetric matrix of near words among the rows of a tile, each pair marked in one of its groups only."""
    from_start, from_end, lengths = code_points(words)
    near = np.zeros((len(words), len(words)), bool)
    step = max(1, TILE_CELLS // len(words))
    needed = (lengths - 1).astype(np.int16 if len(from_start) < 1 << 14 else np.int32)
    for begin in range(0, len(words), step):
        rows = slice(begin, begin + step)
        prefix, suffix = common_start(from_start, rows), common_start(from_end, rows)
        a, b = np.nonzero(prefix + suffix >= np.maximum(needed[rows, None], needed))
        ending, a = suffix[a, b], a + begin
        least = np.minimum(lengths[a], lengths[b])
        together = (run[a] == run[b]) & ((block[a] < 0) | (block[a] != block[b])) & (a != b)
        counted = (least == shorter[a]) & ((cut[a] == 0) | (ending < shorter[a] - cut[a]))
        single = together & counted & (np.abs(lengths[a] - lengths[b]) <= 1)
        near[a[single], b[single]] = True
    return near


def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tiles of whole runs, small runs together."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        run = table["run"].to_numpy()
        cuts = np.flatnonzero(run[1:] != run[:-1]) + 1
        begin = 0
        for cut, following in zip(cuts, [*cuts[1:], len(run)]):
            if following - begin > TILE_ROWS:
                yield table.slice(begin, cut - begin)
                begin = int(cut)
        held = table.slice(begin)
    if held is not None and len(held):
        yield held


def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word``, ``n_near`` and its most frequent near word in each tile."""
    for tile in tiles(batches):
        words, counts = tile["word"].to_pylist(), tile["n"].to_numpy()
        near = near_words(words, *(tile[name].to_numpy() for name in ("run", "block", "shorter", "cut")))
        found = np.flatnonzero(near.any(axis=1))
        best = near[found].argmax(axis=1)  # the rows of a run start with the most frequent word
        columns = [[words[i] for i in found], near[found].sum(axis=1), [words[i] for i in best], counts[best]]
        types = [pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "n_near", "form", "form_n"])


def group_spellings(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for different words with counts ``n``.

    ``n_near`` counts the near words.  ``form`` is the most frequent of them
    (ties: the first in code-point order) if it is at least ten times as
    frequent as the word, else null; ``root`` is the last of the chain of forms.
    """
    words = materialize(words.select("word", "n"), "words")
    met = blocks_to_compare(words).repartition("run").sortWithinPartitions("run", F.desc("n"), "word")
    partners = met.mapInArrow(compare_tiles, "word string, n_near long, form string, form_n long")
    best = partners.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("_best"))
    frequent = -F.col("_best.less") >= DOMINANCE * F.col("n")
    known = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, F.col("_best.form")).alias("form"), F.when(frequent, -F.col("_best.less")).alias("form_n"),
    ), "spellings")
    return known.join(last_forms(known.where("form IS NOT NULL").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.

    Counts grow tenfold along a chain, so it has at most 19 links; every pass
    doubles the links that are followed.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        followed = roots.join(ahead, "root", "left")
        if followed.where("_next IS NOT NULL").isEmpty():
            return roots
        roots = materialize(followed.select("word", F.coalesce("_next", "root").alias("root")), "forms")


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return group_spellings(count_words(words_in(read_table(spark, tables_dir, "documents").select("text"))))
