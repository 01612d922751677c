"""Finds license notices in texts by an exact set-similarity join with notice templates.

A text block is a run of twice as many words as the template has, starting at a
multiple of that number, so every run as long as the template lies whole in one
block.  A block matches when it holds at least ``threshold`` of the template's
different words.  Three filters spare most comparisons without losing a match:

- *prefix*: words are ordered by how often the whole corpus holds them.  A
  matching block holds one of the template's rarest words, so only the places of
  those words are looked at, and they meet the templates in a join on the word;
- *length*: blocks with fewer different template words than the match needs are left out;
- *positional*: a pair is taken up at the rarest word that both sides share.
  Words of the block that are rarer than that cannot match, so the others must
  suffice; this also makes every pair appear once.

Texts are read once, into the places of the words that templates have; the rest
works on those.  Everything is DataFrame functions.  Only the counts of the
templates' own words reach the driver.

Odd input: a null or empty text has no words and no labels.  Rows are told apart
by themselves, so repeated rows, null ids and any further columns are kept as
they are; an input column of a result's name is replaced.  Very long texts are
scanned whole.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.common import materialize
from larkspur.sources.tables import read_table


class Template(NamedTuple):
    """A notice in lower-case words.  Places of a ``phrase`` are also counted where its words stand consecutively."""

    label: str
    text: str
    phrase: bool = False


TEMPLATES = (
    Template("mit", "under the mit license", phrase=True),
    Template("apache-2", "apache license version 2", phrase=True),
    Template("cc-by-nc", "cc by nc", phrase=True),
    # Opening words of widely used license notices.
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache-2", "you may not use this file except in compliance with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("gpl", "licensed under the gnu general public license"),
    Template("gpl", "under the terms of the gnu general public license as published by the free software foundation"),
    Template("cc-by", "licensed under a creative commons attribution international license"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license"),
)

THRESHOLD = 0.8


def words_of(text: Column) -> Column:
    """The words of ``text``: runs of digits, letters a-z in either case and characters beyond ASCII; A-Z become a-z.

    Letters beyond ASCII may change case too, which no template tells apart.  The
    Kelvin sign would become a plain k, so it is replaced first.
    """
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u00e5")))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def template_words(words: str, vocabulary: list[str]) -> Column:
    """Where the array ``words`` holds words of ``vocabulary``: structs of the position ``at`` and the word's ``code``."""
    hits = F.transform(words, lambda word, at: F.when(word.isin(*vocabulary), F.struct(at.alias("at"), word.alias("word"))))
    return F.transform(
        F.filter(hits, lambda hit: hit.isNotNull()),
        lambda hit: F.struct(hit["at"].cast("long").alias("at"), F.array_position(F.lit(vocabulary), hit["word"]).cast("int").alias("code")),
    )


def template_index(spark: SparkSession, templates: Sequence[Template], order: list[str], threshold: float) -> DataFrame:
    """One row for each template and word of its prefix; words are their ranks in ``order``, from 1."""
    rank = {word: i for i, word in enumerate(order, 1)}
    rows = []
    for template in templates:
        sequence = [rank[word] for word in template.text.split()]
        ranks = sorted(set(sequence))
        needed = ceil(threshold * len(ranks) - 1e-9)
        rows += [
            F.struct(
                F.lit(first).alias("rank"), F.lit(template.label).alias("label"), F.lit(template.phrase).alias("phrase"),
                F.lit(needed).alias("needed"), F.lit(len(sequence)).alias("length"),
                F.lit(ranks).alias("ranks"), F.lit(sequence).alias("sequence"),
            )
            for first in ranks[:len(ranks) - needed + 1]
        ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def matching_blocks(sites: DataFrame, index: DataFrame) -> DataFrame:
    """Blocks that match a template: ``row``, ``label``, ``phrase``, ``share`` of its words, ``places`` of the phrase.

    ``sites`` has ``row``, the ``rank`` of a word, its position ``at``, and ``near``:
    the template words around it, each with ``at`` and ``rank``.
    """
    length, rank = F.col("length"), F.col("rank")
    tile = F.floor(F.col("at") / length)
    pairs = (
        sites.join(F.broadcast(index), "rank")
        .withColumn("start", F.explode(F.array((tile - 1) * length, tile * length))).where("start >= 0")
        .withColumn("block", F.filter("near", lambda w: (w["at"] >= F.col("start")) & (w["at"] < F.col("start") + 2 * length)))
        .withColumn("words", F.col("block.rank"))
    )
    different = F.array_distinct("words")
    long_enough = F.size(different) >= F.col("needed")
    enough_left = F.size(F.filter(different, lambda r: r >= rank)) >= F.col("needed")
    first_there = F.get("block.at", (F.array_position("words", rank) - 1).cast("int")) == F.col("at")
    matches = pairs.where(long_enough & enough_left & first_there).withColumn("shared", F.array_intersect("ranks", "words")).where(
        (F.size("shared") >= F.col("needed")) & (F.array_min("shared") == rank)
    )
    # Positions rise, so words that follow one another in ``block`` are neighbours in the text if their first and last are.
    places = F.filter(
        F.transform("block", lambda word, i: F.when(
            (F.slice("words", i + 1, length) == F.col("sequence"))
            & (F.get("block.at", i + length - 1) - word["at"] == length - 1) & (word["at"] < F.col("start") + length),
            word["at"],
        )),
        lambda at: at.isNotNull(),
    )
    return matches.select(
        "row", "label", "phrase", (F.size("shared") / F.size("ranks")).alias("share"),
        F.when(F.col("phrase"), places).otherwise(F.array().cast("array<bigint>")).alias("places"),
    )


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without ``text``, with the license notices found in it.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, smallest and
    largest start of the places where a phrase stands word for word;
    ``base_labels``: labels of those; ``labels``: labels of all matching blocks
    too, both sorted and comma-joined; ``score``: the largest share of a
    template's words in one block, 0 without a match.
    """
    vocabulary = sorted({word for template in templates for word in template.text.split()})
    results = {"text", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in results]
    scanned = materialize(
        docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("doc"), words_of(F.col("text")).alias("words")).select(
            "doc", F.monotonically_increasing_id().alias("row"), F.size("words").cast("long").alias("n_words"),
            template_words("words", vocabulary).alias("hits"),
        ),
        "template-words",
    )
    counts = {r["code"]: r["count"] for r in scanned.select(F.inline("hits")).groupBy("code").count().collect()}
    codes = sorted(range(1, len(vocabulary) + 1), key=lambda code: (counts.get(code, 0), code))  # from the rarest word on
    index = template_index(docs.sparkSession, templates, [vocabulary[code - 1] for code in codes], threshold)
    prefix = [r["rank"] for r in index.select("rank").distinct().collect()]

    rank = {code: i for i, code in enumerate(codes, 1)}
    ranks = F.lit([rank[code] for code in range(1, len(vocabulary) + 1)])
    reach = 2 * max(len(template.text.split()) for template in templates)
    ranked = scanned.select("row", F.transform("hits", lambda w: F.struct(w["at"].alias("at"), F.get(ranks, w["code"] - 1).alias("rank"))).alias("hits"))
    sites = F.filter(
        F.transform("hits", lambda w, i: F.when(w["rank"].isin(*prefix), F.struct(
            w["at"].alias("at"), w["rank"].alias("rank"), F.slice("hits", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach)).alias("near")))),
        lambda site: site.isNotNull(),
    )
    blocks = matching_blocks(ranked.select("row", F.inline(sites)), index)
    exact = F.col("phrase") & (F.size("places") > 0)
    summary = blocks.groupBy("row").agg(
        F.sum(F.size("places")).alias("n_base"),
        F.min(F.array_min("places")).alias("first_word"),
        F.max(F.array_max("places")).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    return scanned.join(summary, "row", "left").select(
        *[F.col(f"doc.`{c}`") for c in scanned.schema["doc"].dataType.names if c != "_"],
        "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
