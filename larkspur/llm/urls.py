"""URL filter: explicit host and path rules, and boosted trees for the rest.

URLs that a rule covers are the labelled examples.  Gradient-boosted trees
learn from the shape of those URLs (length, depth, digit ratio, character
entropy, number of parameters) and from how often URLs with the same host
suffix are blocked; they judge every URL that no rule covers.

Odd input: a null URL, or one without ``://``, has an empty host and path and
is judged by the trees like any other.  With no labelled URLs, or labels of
one kind only, there is nothing to learn: the verdict is then that kind, or
``allow``.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.common import materialize
from larkspur.sources.tables import read_table

#: Verdict and rule; a rule is a host, which covers its subdomains, and the start of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_length", "host_labels", "suffix_blocked", "suffix_seen"]

#: Host suffixes are counted in this many hash buckets, so their statistics have a fixed size.
SUFFIX_BUCKETS = 1024


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that covers a URL, and its verdict; null where none does."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, _, start = rule.partition("/")
        covered = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        fits.append((covered, rule, verdict))
    return (F.coalesce(*[F.when(c, F.lit(r)) for c, r, _ in fits]), F.coalesce(*[F.when(c, F.lit(v)) for c, _, v in fits]))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Numbers that describe the text of ``url`` and its ``host``, and the bucket of the host's suffix."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.length(url)
    characters = F.array_distinct(F.split(url, ""))
    share = lambda c: (length - F.length(F.replace(url, c))) / F.greatest(length, F.lit(1))
    entropy = F.aggregate(characters, F.lit(0.0), lambda total, c: total - F.when((c != "") & (share(c) > 0), share(c) * F.log2(share(c))).otherwise(0.0))
    return urls.select(
        "*",
        length.cast("double").alias("length"),
        F.regexp_count(F.col("path"), F.lit("/")).cast("double").alias("depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1))).alias("digit_ratio"),
        entropy.alias("entropy"),
        F.regexp_count(url, F.lit("[?&][^=&#]*=")).cast("double").alias("parameters"),
        F.length("host").cast("double").alias("host_length"),
        F.size(F.split("host", "[.]")).cast("double").alias("host_labels"),
        F.pmod(F.xxhash64(F.substring_index("host", ".", -1)), F.lit(SUFFIX_BUCKETS)).cast("int").alias("suffix_bucket"),
    )


def with_suffix_statistics(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add how often the suffix of a URL's host is blocked and seen among all ``labelled`` URLs."""
    counts = labelled.groupBy("suffix_bucket").agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).collect()
    blocked, seen = [0.5] * SUFFIX_BUCKETS, [0.0] * SUFFIX_BUCKETS
    total = sum(r["n"] for r in counts)
    for r in counts:
        blocked[r["suffix_bucket"]] = (r["blocked"] + 1.0) / (r["n"] + 2.0)
        seen[r["suffix_bucket"]] = r["n"] / total
    at = lambda values: F.element_at(F.lit(values), F.col("suffix_bucket") + 1)
    return urls.withColumns({"suffix_blocked": at(blocked), "suffix_seen": at(seen)})


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], trees: int = 20, depth: int = 4, fit_rows: int = 20_000) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The trees are fitted on at most ``fit_rows`` labelled URLs, picked by hash;
    the suffix statistics cover all of them.  Columns of ``pages`` with one of
    the new names are replaced.
    """
    kept = [c for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"}]
    urls = pages.select(F.struct(*kept).alias("page"), "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    urls = lexical_features(urls.withColumns({"rule": rule, "ruled": verdict}))

    labelled = urls.where("ruled IS NOT NULL").withColumn("label", (F.col("ruled") == "block").cast("double"))
    sample = with_suffix_statistics(labelled, labelled).select(*FEATURES, "label", F.xxhash64("url").alias("_order"))
    sample = materialize(sample.orderBy("_order", *FEATURES).limit(fit_rows), "labelled-urls")
    kinds = [r["label"] for r in sample.select("label").distinct().collect()]
    output = ["page.*", "host", "path", "rule"]
    if len(kinds) < 2:
        return urls.select(*output, F.coalesce("ruled", F.lit("block" if kinds == [1.0] else "allow")).alias("verdict"))

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    boosted = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_blocked", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7)
    model = boosted.fit(assembler.transform(sample.coalesce(1)))
    judged = model.transform(assembler.transform(with_suffix_statistics(urls, labelled)))
    return judged.select(*output, F.coalesce("ruled", F.when(F.col("_blocked") > 0.5, "block").otherwise("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every crawled page's URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
