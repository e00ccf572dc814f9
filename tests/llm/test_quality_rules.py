"""Statistics against plain counting, and verdicts on texts made up for the test, some of them junk or rude."""

import random
from collections import Counter

import numpy as np

from roomledger.llm import boosting
from roomledger.llm.quality_rules import COUNTS, judge, train


def made_up(chance, kind):
    size = chance.randrange(60, 300)
    words = [f"{chance.choice('bcdfg')}{chance.choice('aeiou')}{chance.choice('lmnr')}{chance.randrange(40)}" for _ in range(size)]
    if kind == "marks":
        words = [w + "##" for w in words]
    if kind == "lines":
        words = words[:10] + ["\nsame line again"] * 20 + words[10:60]
    if kind == "rude":
        words[chance.randrange(size)] = chance.choice(["nitwit", "dolt"])
    return " ".join(words)


def counted(text):
    words = (text or "").split()
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip()]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside)


def test_statistics_and_verdicts(spark):
    chance = random.Random(2)
    kinds = [chance.choice(["good"] * 6 + ["marks", "lines", "rude"]) for _ in range(3000)]
    texts = [made_up(chance, kind) for kind in kinds]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(k in ("good", "rude")), int(k == "rude")) for i, k in enumerate(kinds) if i % 3],
                                   "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in judge(docs, train(docs, labels)).collect()}
    assert all(tuple(rows[i][c] for c in COUNTS) == counted(text) for i, text in enumerate(texts))
    share = {k: sum(rows[i].kept for i, x in enumerate(kinds) if x == k and i % 3 == 0) / sum(x == k for x in kinds[::3]) for k in set(kinds)}
    assert share["good"] > 0.97 and max(share["marks"], share["lines"], share["rude"]) < 0.1


def test_constrained_scores_never_rise():
    chance = np.random.default_rng(3)
    x = chance.random((4000, 2))
    good = (np.sin(9 * x[:, 0]) - x[:, 1] + chance.normal(0, 0.5, 4000) > 0).astype(float)
    trees = boosting.fit(x, good, [-1, 0])
    steps = np.linspace(0, 1, 200)
    for other in (0.1, 0.5, 0.9):
        assert (np.diff(trees.log_odds(np.stack([steps, np.full(200, other)], axis=1))) <= 1e-9).all()
    assert ((boosting.fit(x, good, [0, 0]).log_odds(x) > 0) == good).mean() > 0.8


def test_odd_rows(spark):
    long = "é " * 60_000 + "\n" + "word" * 100_000
    rows = [(1, None), (2, ""), (None, "a b"), (3, long), (3, long), (4, " \n \n")]
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, kept boolean")
    for labels in ([], [(1, None, None), (1, 1, 0), (None, 1, 0)]):
        found = judge(docs, train(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()
        assert sorted(tuple(r[c] for c in COUNTS) for r in found) == sorted(counted(text) for _, text in rows)
        assert all(r.base_failed and not r.kept for r in found)
    assert judge(docs.where("false"), train(docs.where("false"), spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0
