"""Locally consistent parsing against a plain version, and what fingerprints promise."""

import random

import numpy as np
import pytest

from spcflow.llm import fingerprints as fp

LETTERS = "abcdefghijklmnopqrstuvwxyz     ,.éß漢😀"


def text(seed, n):
    return "".join(random.Random(seed).choices(LETTERS, k=n))


def lengths_of_phrases(symbols):
    """Where the phrases of one text end, told symbol by symbol."""
    runs = [s for i, s in enumerate(symbols) if not i or s != symbols[i - 1]]
    values = runs
    for _ in range(4):
        labels = []
        for i, x in enumerate(values):
            before = values[i - 1] if i else x ^ 1
            place = next(k for k in range(64) if (x >> k & 1) != (before >> k & 1))
            labels.append(2 * place + (x >> place & 1))
        values = labels
    n = len(values)
    begins = [i for i in range(n) if i == 0 or (1 < i < n - 1 and values[i - 1] < values[i] > values[i + 1])]
    return len(begins)


def parsed(*texts):
    names = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(t) for t in texts])
    return fp.next_level(names, np.cumsum(sizes) - sizes, fp.toss_table())


def test_phrases_equal_those_of_the_plain_version():
    for seed in range(60):
        letters = sorted({c for c in text(seed, 80)})
        sample = "".join(random.Random(seed).choices(letters, k=random.Random(seed).randint(1, 90)))
        names, _ = parsed(sample)
        # Runs get hashed names, so only texts without repeats can be told by their letters.
        single = "".join(c for i, c in enumerate(sample) if not i or c != sample[i - 1])
        assert len(parsed(single)[0]) == lengths_of_phrases([ord(c) for c in single])
        assert len(names) <= len(sample)


def test_a_passage_has_the_same_phrases_at_any_offset_and_beside_any_text():
    passage = text(1, 400)
    alone = parsed(passage)[0]
    for seed in range(2, 12):
        before, behind = text(seed, seed * 3), text(-seed, 50)
        names, starts = parsed(text(seed, 30), before + passage + behind, "x")
        inside = names[starts[1]:starts[2]]
        assert len(np.intersect1d(alone[5:-5], inside)) >= len(np.unique(alone[5:-5]))
    # Texts parsed together do not touch each other.
    for other in ("ab", "ba", "zzz", text(3, 60)):
        names, starts = parsed(other, passage, other)
        assert np.array_equal(names[starts[1]:starts[2]], alone)


@pytest.fixture(scope="module")
def prints(spark):
    body = text(7, 3000)
    texts = {"body": body, "copy": body, "moved": "A new beginning. " + body, "changed": body[:1500] + "#" + body[1501:],
             "half": body[:1500] + text(8, 1500), "other": text(9, 3000), "empty": "", "null": None, "one": "a", "run": "a" * 5000,
             "long": text(10, 1_200_000), "long, cut": text(10, 1_200_000)[:900_000]}
    table = spark.createDataFrame([*texts.items(), ("copy", body)], "k string, text string")
    printed = table.select("k", fp.text_fingerprint(spark, "text").alias("f"))
    pairs = printed.alias("a").crossJoin(printed.alias("b"))
    return {(r[0], r[1]): r[2] for r in pairs.select("a.k", "b.k", fp.likeness("a.f", "b.f")).collect()}


def test_likeness_follows_shared_passages(prints):
    assert prints["body", "copy"] == prints["empty", "null"] == prints["run", "run"] == 1
    assert prints["moved", "body"] > 0.85 and prints["changed", "body"] > 0.85
    assert 0.15 < prints["half", "body"] < 0.55
    assert prints["other", "body"] < 0.1 and prints["one", "run"] == prints["one", "empty"] == 0
    assert 0.55 < prints["long", "long, cut"] < 0.95
    assert all(abs(v - prints[b, a]) < 1e-12 for (a, b), v in prints.items())


def test_no_texts(spark):
    assert spark.createDataFrame([], "t string").select(fp.text_fingerprint(spark, "t")).count() == 0
