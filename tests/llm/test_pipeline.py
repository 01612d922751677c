"""The stages of the corpus pipeline, on small tables."""

import base64
import random

import pytest

import corpus_pipeline
from larkspur.llm.common import materialize

DOCS = "doc_id long, text string, lang string, source string, held_out boolean, n_chars int"


@pytest.fixture
def tokenizer(tmp_path, monkeypatch):
    """A made-up rank file in which every byte is a token."""
    ranks = [base64.b64encode(bytes([b])) + b" %d\n" % b for b in range(256)]
    (tmp_path / "byte_bpe_50k.tiktoken").write_bytes(b"".join(ranks))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))


def test_documents_are_packed_in_their_mixed_order(spark, tokenizer):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("abcdefgh", k=1023)), "en", f"s{i % 3}", False, 1023) for i in range(80)]  # made-up texts that fill a sequence each
    mixed = corpus_pipeline.mix_by_source(spark, spark.createDataFrame(rows, DOCS), "").orderBy("slot", "place").collect()
    parts = [mixed[:5], mixed[5:20], mixed[20:]]  # one file each; the largest, which is last, is read first
    stored = materialize(spark.sparkContext.parallelize(parts, 3).flatMap(list).toDF(DOCS + ", slot long, place long"), "growing-files")
    assert [r["doc_id"] for r in stored.collect()] != [r["doc_id"] for r in mixed]
    packed = corpus_pipeline.pack_into_sequences(spark, stored, "").collect()
    assert [r["doc_id"] for r in sorted(packed, key=lambda r: r["sequence_id"])] == [r["doc_id"] for r in mixed]


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(5)
    first, second, third = (" ".join(rng.choices("abcdefgh", k=300)) for _ in range(3))  # made-up texts
    texts = [(1, first), (1, first), (1, second), (2, first + " a"), (3, third), (3, first), (4, third)]
    docs = spark.createDataFrame([(i, text, "en", f"s{k}", False, len(text)) for k, (i, text) in enumerate(texts)], DOCS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["source"]) for r in kept.collect()) == [(1, "s0"), (1, "s2"), (3, "s4")]


def test_missing_languages_are_filled_in(spark):
    known = {"one": "the of and that with", "two": "der und nicht eine über"}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(known[k].split(), k=30)), k if i < 20 else None, "s", False, 0) for i, k in enumerate(list(known) * 15)]
    kept = corpus_pipeline.keep_language(spark, spark.createDataFrame([*rows, (99, "1 2", "one", "s", False, 3)], DOCS), "").collect()
    assert {r["doc_id"]: r["lang"] for r in kept} == {i: ("one", "two")[i % 2] for i in range(30)}


def test_repeated_passages_are_cut(spark):
    rng = random.Random(6)
    passage, own = ("".join(rng.choices("abcdefgh", k=k)) for k in (400, 50))  # made-up texts
    texts = {1: passage, 2: own + passage, 3: "short", 4: "", 5: None}
    docs = spark.createDataFrame([(i, t, "en", "s", False, 0) for i, t in texts.items()], DOCS)
    cut = {r["doc_id"]: (r["text"] or "", r["n_chars"]) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert cut == {2: (own, 50), 3: ("short", 5), 4: ("", 0), 5: ("", 0)}


def test_all_stages_run_on_small_and_empty_tables(spark, tokenizer, tmp_path):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["lorem", "ipsum", "dolor", "sit", "amet", "elit"], k=40)) for _ in range(12)]  # made-up texts
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", False, len(t or "")) for i, t in enumerate([*texts, texts[0], "", None, "12"])]
    for name, part in (("some", rows), ("none", [])):
        spark.createDataFrame(part, DOCS).write.parquet(str(tmp_path / name / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path / "some")).collect()
    assert {r["doc_id"] for r in packed} == set(range(12)) and {r["lang"] for r in packed} == {"en"}
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).isEmpty()


def test_unlabelled_documents_are_kept(spark):
    texts = ["A text without a label", "друго", "12 + 3", "", None]
    docs = spark.createDataFrame([(i, text, None, "s", False, 0) for i, text in enumerate(texts)], DOCS)
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_language(spark, docs, "").collect()) == [0, 1]
