"""License scans against a plain search of every block, on made-up texts."""

import random
from math import ceil

import pytest
import regex

from larkspur.llm.licenses import TEMPLATES, THRESHOLD, Template, scan_licenses

WORD = regex.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def scan(text, templates):
    words = WORD.findall((text or "").translate(LOWER))
    places, labels, score = [], set(), 0.0
    for template in templates:
        sought = template.text.split()
        places += [(i, template.label) for i in range(len(words)) if template.phrase and words[i:i + len(sought)] == sought]
        for start in range(0, len(words), len(sought)):
            shared = set(words[start:start + 2 * len(sought)]) & set(sought)
            if len(shared) >= ceil(THRESHOLD * len(set(sought)) - 1e-9):
                labels.add(template.label)
                score = max(score, len(shared) / len(set(sought)))
    base = sorted({label for _, label in places})
    ends = (min(places)[0], max(places)[0]) if places else (None, None)
    return len(words), len(places), *ends, ",".join(base), ",".join(sorted(labels)), score


def texts():
    rng = random.Random(1)
    notices = [template.text for template in TEMPLATES]
    yield from [None, "", " ... ", "mit", "Under the MIT-License!", "under the MIT license under the mit license", "cc by nc by cc nc"]
    yield from ["ünder the mit license", "under the mıt license", "under the mit lİcense", "ccKby nc", "licenſe under the mit license 2"]
    yield from ["Apache License, Version 2.0", "apache license version 20", "version 2 of the Apache license"]
    for _ in range(300):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            parts += rng.choices(["the", "license", "mit", "word", "cc", "by", "nc", "2", "Été"], k=rng.randrange(12))
            parts += [word for word in rng.choice(notices).split() if rng.random() > 0.15]
        yield " ".join(parts)
    yield "the license " * 30_000 + "under the mit license"


@pytest.mark.parametrize("templates", [TEMPLATES, (Template("twice", "a b a b c", phrase=True), Template("one", "license", phrase=True))])
def test_scan_equals_plain_search(spark, templates):
    rows = [(i if i % 9 else None, text, "kept") for i, text in enumerate(texts())] + [(5, "a b a b a b c", "kept")] * 2
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(4), templates).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((i, extra, *scan(text, templates))) for i, text, extra in rows)


def test_scan_of_nothing(spark):
    found = scan_licenses(spark.createDataFrame([], "doc_id long, text string, labels string"))
    assert found.columns == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    assert found.collect() == []
