"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three characters) of a
language from the most to the least frequent.  A document's own list is
compared with each profile: every n-gram adds the number of places between its
two ranks, or the whole list length where the profile lacks it, and the
language with the least total wins.  N-grams are held as hash buckets, which
gives profiles a fixed size in any script.

Odd input: a text that is null or has no letter is ``und`` with score 0.  With
no labelled text at all every document is ``und``.  Input columns named like
an output column are replaced.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.sources.tables import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 14
#: Length of a profile, and of the list that a document is compared by.
PROFILE_NGRAMS = 400

#: Texts are counted in blocks of this many characters.
BLOCK = 1 << 16


@functools.lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """A number for every code point: 0 for what is no letter, else well-mixed bits."""
    points = np.arange(0x110000, dtype=np.uint32)
    letters = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
    return np.where(letters, (points * np.uint32(2654435761)) | np.uint32(1), np.uint32(0))


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams of letters and word ends occur in the whole text."""
    codes = letter_codes()
    counts = np.zeros(BUCKETS, np.int64)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for begin in range(0, len(points) - 2, BLOCK):
        c = codes[points[begin:begin + BLOCK + 2]]
        left, middle, right = c[:-2], c[1:-1], c[2:]
        kept = middle != 0
        left, middle, right = left[kept], middle[kept], right[kept]
        pairs = middle * np.uint32(0x85EBCA6B) + right
        triples = (left * np.uint32(0xC2B2AE35) + pairs) * np.uint32(0x27D4EB2F)
        for grams in (middle * np.uint32(0x9E3779B1), pairs * np.uint32(0x9E3779B1), triples):
            counts += np.bincount(grams >> shift, minlength=BUCKETS)
    return counts


def by_rank(counts: np.ndarray) -> np.ndarray:
    """The most frequent buckets first; ties go to the smaller bucket."""
    order = counts * BUCKETS + np.arange(BUCKETS)[::-1]
    top = np.argpartition(order, -PROFILE_NGRAMS)[-PROFILE_NGRAMS:]
    top = top[np.argsort(-order[top])]
    return top[counts[top] > 0]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[int]]:
    """The ranked n-grams of every language in ``labelled``, counted over all its texts.

    The driver gets one list of fixed length for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for content, language in zip(batch.column(0), batch.column(1)):
                counts = ngram_counts(content.as_py())
                language = language.as_py()
                totals[language] = totals[language] + counts if language in totals else counts
        for language, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(counts[found])], names=["lang", "bucket", "n"])

    rows = labelled.select(F.col(text), F.col(lang)).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "bucket"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE_NGRAMS).collect()
    profiles: dict[str, list[int]] = {r["lang"]: [] for r in sorted(top, key=lambda r: r["lang"])}
    for r in sorted(top, key=lambda r: r["rank"]):
        profiles[r["lang"]].append(r["bucket"])
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score``: 1 where the ranks agree in full, 0 where nothing is shared."""
    kept = [c for c in docs.columns if c.lower() not in {"lang_pred", "score"}]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    languages = list(profiles)
    ranks = np.full((len(languages), BUCKETS), -1, np.int64)
    for row, language in enumerate(languages):
        ranks[row, profiles[language]] = np.arange(len(profiles[language]))

    def judge(content: str | None) -> tuple[str, float]:
        grams = by_rank(ngram_counts(content)) if content and languages else []
        if not len(grams):
            return UNDETERMINED, 0.0
        theirs = ranks[:, grams]
        places = np.where(theirs < 0, PROFILE_NGRAMS, np.abs(theirs - np.arange(len(grams))))
        totals = places.sum(axis=1)
        best = int(np.argmin(totals))
        return languages[best], 1.0 - float(totals[best]) / (PROFILE_NGRAMS * len(grams))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(content.as_py()) for content in batch.column(text)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], names=schema.names
            )

    return docs.select(*kept).mapInArrow(identify, schema)


def with_fold(docs: DataFrame) -> DataFrame:
    """Add ``held_out``: a quarter of the documents, by a hash of their id, is kept from learning."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return docs.withColumn("held_out", F.coalesce(fold == 2, F.lit(False)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from profiles of the labelled ones that are not held out."""
    docs = with_fold(read_table(spark, tables_dir, "documents"))
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), profiles).drop("text")
