"""Corpus operators against plain-Python versions, on small tables that hold odd rows."""

import hashlib
import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larkspur.llm import language, mixing, ngram_join, packing, repeats, sharding, urls, vector_dedup, vector_search, warc

DOCS = "doc_id long, text string, lang string, source string, shard string"


def words(rng, n):
    return [rng.choice("lorem ipsum dolor sit amet née ça über".split()) + str(rng.randrange(500)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs():
    """Made-up documents: copies, near copies, a shared passage, repeated characters, empty and null ones."""
    rng = random.Random(3)
    base, passage = words(rng, 120), " ".join(words(rng, 60))
    near = [" ".join(w if rng.random() > 0.02 else "x" for w in base) for _ in range(12)]
    texts = [" ".join(base)] * 3 + near + [" ".join(words(rng, 30)) + " " + passage + " é" * k for k in range(5)]
    texts += ["a" * 450, "", None, " ", "two words", "two words", "  wide   space \n x ", " ".join(words(rng, 4000))]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3 % 2}", "clash") for i, t in enumerate(texts)]
    return [*rows, (None, "no id", None, "s0", "clash")]


@pytest.fixture(scope="module")
def table(spark, docs):
    return spark.createDataFrame(docs, DOCS).repartition(3)


def linked(pairs, ids):
    """Degrees, and the smallest id that links lead to."""
    degree, part = defaultdict(int), {i: i for i in ids}
    for a, b in pairs:
        degree[a] += 1
        degree[b] += 1
    for _ in ids:
        for a, b in pairs:
            part[a] = part[b] = min(part[a], part[b])
    return {i: (degree[i], part[i]) for i in ids}


def test_ngram_join_finds_all_similar_documents(table, docs):
    sets = {}
    for i, text, *_ in docs:
        w = (text or "").split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    pairs = [(a, b) for a, b in combinations([i for i in sets if i is not None], 2) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    got = {r["doc_id"]: (r["n_links"], r["component_id"]) for r in ngram_join.join_by_ngrams(table).collect()}
    assert got.pop(None) == (0, None)
    assert got == linked(pairs, sorted(got)) and pairs


@pytest.mark.parametrize("largest_group", [0, 2000])
def test_repeats_are_removed_byte_by_byte(table, docs, monkeypatch, largest_group):
    monkeypatch.setattr(repeats, "LARGEST_GROUP", largest_group)
    data, seen = {i: (t or "").encode() for i, t, *_ in docs}, defaultdict(int)
    for text in data.values():
        for k in range(len(text) - 199):
            seen[text[k:k + 200]] += 1
    for r in repeats.remove_repeats(table).collect():
        text = data[r["doc_id"]]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if seen[text[k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert bytes(r["kept"]) == bytes(b for b, g in zip(text, gone) if not g)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(text), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_pieces_hold_the_tokens_and_fill_sequences(table, docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        rows = packing.pack_pieces(packing.tokenized_pieces(table, file.read())).collect()
    ids, places = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r["piece"]):
        assert r["start"] == len(ids[r["doc_id"]]) and (r["length"] == 1024 or r["piece"] == 0)
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t, *_ in docs}
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))] and sum(n for _, n in held) <= 1024


def test_added_tokens_are_kept_whole(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "<|endoftext|>", "one  <|endoftext|><|endoftext|>\n two ", "no <|endoftext |> here", "plain words"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        rows = packing.tokenized_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file.read()).collect()
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in rows} == {i: tokenizer.encode(t, add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}


def test_fullest_sequence_closes_first():
    assert packing.best_fit([6, 5, 5, 4, 3], capacity=10, open_limit=1) == ([0, 1, 1, 2, 2], [0, 0, 5, 0, 4])


def test_sources_keep_their_share_at_every_slot(table, docs):
    many = {"hot": 9.5} | {f"s{i}": 1.0 for i in range(19)}
    for weights, n in (({"a": 5.0, "b": 2.0, None: 1.0}, 1024), (many, 30_000)):
        exact = {s: w / sum(weights.values()) for s, w in weights.items()}
        plan = mixing.schedule({s: int(n * w) + 1 for s, w in exact.items()}, weights)
        slots = {s: own[:, 2] for s, own in plan.items()}
        assert sorted(s for own in slots.values() for s in own) == list(range(sum(map(len, slots.values()))))
        for source, own in slots.items():
            taken = np.cumsum(np.isin(np.arange(n), own))
            assert np.abs(taken - np.arange(1, n + 1) * exact[source]).max() < 1
    rows = mixing.mix_sources(mixing.with_bytes(table), block_bytes=500).collect()
    assert len(rows) == len(docs) and all(r["release"] <= r["slot"] < r["deadline"] for r in rows)
    assert len({(r["slot"], r["source"]) for r in rows}) == len({r["slot"] for r in rows})


def test_sources_that_run_out_leave_their_part_to_the_others():
    blocks, weights = {"a": 3, "b": 4000, "c": 900, "none": 5, None: 2000}, {"a": 0.7, "b": 1.1, "c": 0.3, "none": 0.0, None: 0.1}
    plan = mixing.schedule(blocks, weights)
    assert {s: len(own) for s, own in plan.items()} == blocks and plan["none"][:, 2].tolist() == list(range(6903, 6908))
    assert sorted(np.concatenate([own[:, 2] for own in plan.values()])) == list(range(6908))
    assert all((own[:, 0] <= own[:, 2]).all() and (own[:, 2] < own[:, 1]).all() for own in plan.values())


def test_more_shards_take_records_only_into_the_new_one(spark):
    keys = spark.range(20_000).select(sharding.rendezvous_shard(F.col("id"), [1, 1, 2]).alias("a"), sharding.rendezvous_shard(F.col("id"), [1, 1, 2, 1]).alias("b"))
    counts = {(r["a"], r["b"]): r["count"] for r in keys.groupBy("a", "b").count().collect()}
    assert all(a == b or b == 3 for a, b in counts)
    assert abs(sum(n for (a, _), n in counts.items() if a == 2) - 10_000) < 400


def test_slots_number_the_records_of_each_shard(spark):
    keys = [None, None, 7, 7, *range(400)]
    records = spark.createDataFrame([(k, "clash", "clash", i) for i, k in enumerate(keys)], "id long, slot string, _group string, row int").repartition(5)
    rows = sharding.shard_records(records, "id", [1.0, 3.0, 1.0]).collect()
    shards, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        shards[r["id"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert sorted(r["row"] for r in rows) == list(range(len(keys))) and {r["_group"] for r in rows} == {"clash"}
    assert all(len(s) == 1 for s in shards.values()) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_sources_left_out_of_the_weights_come_last(spark):
    rows = [(i, f"s{i % 3}" if i % 4 else None, 10) for i in range(60)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, n_bytes long"), {"s1": 1.0}, block_bytes=20).collect()
    assert len(mixed) == 60 and max(r["slot"] for r in mixed if r["source"] == "s1") < min(r["slot"] for r in mixed if r["source"] != "s1")


def test_rules_and_hosts(spark):
    pages = [("http://A.net/x", "a.net", "/x", "net/"), ("https://b.example.net/en/1?q", "b.example.net", "/en/1", "example.net/en/"), ("http://net?x=/", "net", "", None), ("no scheme", "", "", None), (None, "", "", None)]
    rows = urls.judge_urls(spark.createDataFrame([(p[0], 1) for p in pages], "url string, depth int"), urls.RULES).collect()
    assert {(r["url"], r["host"], r["path"], r["rule"]) for r in rows} == set(pages)
    assert all(r["verdict"] in ("allow", "block") and r["depth"] == 1 for r in rows)


def test_archives_read_back(spark, tmp_path):
    html = {1: "x" * 150, 2: "x" * 150, 3: "short", 4: "short", 5: None, 6: "é\r\n\r\n" * 90}
    pages = spark.createDataFrame([(i, f"http://h/{i} \n", h) for i, h in html.items()], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    rows = {r["page_id"]: tuple(r)[1:] for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    full = lambda i: ((html[i] or "").encode(), hashlib.sha256((html[i] or "").encode()).hexdigest())
    assert rows == {i: (len(full(i)[0]), full(i)[1], "revisit" if i == 2 else "response", 1 if i == 2 else None) for i in html}


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    known = {"one": "the of and that with", "two": "der und nicht eine über"}
    rows = [(i, " ".join(rng.choices(known[k].split(), k=30)), k) for i, k in enumerate(list(known) * 20)] + [(99, "12 %", "one"), (100, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.identify_language(table, language.learn_profiles(table.where("doc_id < 20"))).collect()}
    assert all(found[i]["lang_pred"] == k and 0 < found[i]["score"] <= 1 for i, _, k in rows[:40])
    assert found[99]["lang_pred"] == found[100]["lang_pred"] == "und"


def test_vector_links_and_neighbours(spark):
    random_ = np.random.default_rng(1)
    centres = random_.normal(size=(20, 16))
    vectors = [(centres[i % 20] + random_.normal(size=16) * 0.08).tolist() for i in range(300)] + [[0.0] * 16, None, [float("nan")] * 16, [1.0]]
    rows = [(i, v, None if i == 7 else i % 2) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    x = np.array(vectors[:300])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.98
    pairs = [(i, j) for i, j in combinations(range(300), 2) if close[i, j] and i % 2 == j % 2 and 7 not in (i, j)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.link_vectors(table).collect()}
    assert got == linked(pairs, range(len(rows))) and pairs
    found = defaultdict(list)
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    for query in range(0, 300, 20):
        scores = x @ x[query]
        scores[query] = -np.inf
        assert found[query] == np.argsort(-scores)[:5].tolist()


def test_queries_look_further_until_they_have_enough(spark):
    """Parts hold about as many vectors as are asked for, some of them fewer; copies tie."""
    random_ = np.random.default_rng(6)
    vectors = np.repeat(random_.normal(size=(600, 8)), 3, axis=0)
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    rows = vector_search.nearest_vectors(table, F.col("vec_id") % 100 == 0, k=50).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        found[r["query_id"]].append((-r["score"], r["vec_id"]))
    assert len(found) == 18 and all(len(f) == 50 and f == sorted(f) for f in found.values())


def test_isolated_vector_pairs_are_linked(spark):
    """Pairs at a cosine of 0.98 to 0.985 that no third vector connects."""
    random_ = np.random.default_rng(4)
    x, aside = vector_dedup.unit_rows(random_.normal(size=(3000, 64))), random_.normal(size=(3000, 64))
    aside = vector_dedup.unit_rows(aside - (aside * x).sum(axis=1, keepdims=True) * x)
    cosine = random_.uniform(0.9801, 0.985, size=(3000, 1))
    vectors = np.concatenate([x, cosine * x + np.sqrt(1 - cosine**2) * aside])
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    found = vector_dedup.link_vectors(table).where("n_links = 1 AND component_id = vec_id % 3000").count()
    assert found >= 0.999 * len(vectors)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert ngram_join.join_by_ngrams(none).isEmpty() and repeats.remove_repeats(none).isEmpty()
    assert mixing.mix_sources(mixing.with_bytes(none)).isEmpty() and sharding.shard_records(none, "doc_id", [1.0]).isEmpty()
    assert language.identify_language(none, language.learn_profiles(none)).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_dedup.link_vectors(vectors).isEmpty() and vector_search.nearest_vectors(vectors, F.col("vec_id") == 0).isEmpty()
    assert urls.judge_urls(spark.createDataFrame([], "url string"), urls.RULES).isEmpty()
