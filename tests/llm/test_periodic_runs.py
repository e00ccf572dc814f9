"""Periodic runs against a search that tries every period at every place."""

import random

import pytest

from roomledger.llm.periodic_runs import Run, find, runs
from roomledger.llm.suffix_tree import SuffixTree


def every_run(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if i > start and length >= max(6, 4 * q) and not any(
                    words[start:start + length - p] == words[start + p:start + length] for p in range(1, q)):
                found.append(Run(start, length, q))
            i = max(i, start + 1)
    return sorted(found, key=lambda r: (r.start, r.period))


def made_up(chance):
    words = [chance.choice("abcde"[:chance.choice([1, 2, 3, 5])]) for _ in range(chance.randrange(70))]
    if words and chance.random() < 0.5:
        begin, period = chance.randrange(len(words)), chance.randrange(1, 9)
        words = [w if i < begin else words[begin + (i - begin) % min(period, len(words) - begin)] for i, w in enumerate(words)]
    return words


def test_common_extensions():
    chance = random.Random(5)
    values = [chance.randrange(1, 3) for _ in range(200)]
    tree = SuffixTree(values)
    assert [int(i) for i in tree.rank.argsort()] == sorted(range(201), key=lambda i: values[i:])
    for a, b in ((chance.randrange(200), chance.randrange(200)) for _ in range(500)):
        if a != b:
            shared = next((k for k in range(200 - max(a, b)) if values[a + k] != values[b + k]), 200 - max(a, b))
            assert tree.common(*([x] for x in (a, b)))[0] == shared


@pytest.mark.parametrize("seed", range(20))
def test_runs(seed):
    chance = random.Random(seed)
    for _ in range(100):
        words = made_up(chance)
        assert runs(words) == every_run(words)


def test_runs_of_texts(spark):
    chance = random.Random(8)
    texts = [" \n".join(w for part in range(6) for w in [f"w{chance.randrange(300)}" for _ in range(30)] + made_up(chance)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find(docs, with_text=True).collect():
        words = texts[row.doc_id].split()
        expected = every_run(words)
        repeated = {i for r in expected for i in range(r.start + r.period, r.start + r.length)}
        assert row.n_runs == len(expected)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
        if expected:
            assert Run(row.start, row.length, row.period) in expected
            assert row.exponent_milli == max(1000 * r.length // r.period for r in expected)


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "a " * 6, 0), (3, "a " * 6, 0), (None, "a b " * 4, 0), (4, "x " + "long words " * 50_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = sorted(((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.collapsed) for r in find(docs, with_text=True).collect()))
    assert found == [(0, 1, 0, 8, 2, "a b"), (1, 0, None, None, None, ""), (2, 0, None, None, None, ""), (3, 1, 0, 6, 1, "a"),
                     (3, 1, 0, 6, 1, "a"), (4, 1, 1, 100_000, 2, "x long words")]
    assert find(docs.where("false")).count() == 0
