"""Spelling variants against a plain comparison of all words, on made-up words."""

import random
from collections import Counter

import pytest

from larkspur.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def variants(counts):
    forms = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (best if best and counts[best] >= 10 * n else None, len(near))
    for word, (form, near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        yield word, form, root, counts[word], near, counts[form] if form else None


def made_up_words():
    rng = random.Random(2)
    words = Counter({"aaaaaaaa": 7000, "aaaaaaa": 700, "aaaaaaaaa": 70, "baaaaaaaa": 7, "abababab": 9, "babababa": 9, "z" * 9000: 50, "z" * 9001: 5})
    for _ in range(60):
        base = "".join(rng.choices("abcçÿ", k=rng.randrange(7, 14)))
        words[base] += rng.choice([3, 40, 500])
        for _ in range(6):
            at = rng.randrange(len(base))
            words[base[:at] + rng.choice(["", rng.choice("abc"), base[at] + "b"]) + base[at + 1:]] += rng.choice([1, 2, 30])
    return words


@pytest.mark.parametrize("block", [4096, 40])
def test_spellings_equal_plain_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_CODE_POINTS", block)
    words = {word: n for word, n in made_up_words().items() if len(word) < 9000 or block > 40}
    got = spelling.group_spellings(spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, variants(words)))


def test_words_of_texts(spark):
    rows = [(1, "Überall-ÜBERALL überall2überall", "x"), (1, None, "x"), (None, "", "x"), (2, "shorter éééééééé", "x"), (2, "shorter éééééééé", "x")]
    words = spelling.words_in(spark.createDataFrame(rows, "doc_id long, text string, word string"))
    assert Counter((r["doc_id"], r["word"]) for r in words.collect()) == Counter(
        [(1, "Überall"), (1, "Überall"), (1, "überall"), (1, "überall"), *[(2, "shorter"), (2, "éééééééé")] * 2])
    assert {tuple(r) for r in spelling.count_words(words).collect()} == {("Überall", 2), ("überall", 2), ("shorter", 2), ("éééééééé", 2)}


def test_no_words(spark):
    assert spelling.group_spellings(spelling.count_words(spelling.words_in(spark.createDataFrame([], "text string")))).collect() == []
