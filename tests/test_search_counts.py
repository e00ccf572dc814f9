"""Counts of keyword searches, against testing every search on every row."""

import contextlib
import io
import random

from pyspark.sql import functions as F

from roomledger.operators.search_counts import count_matches


def counted(spark, rows, searches):
    table = spark.createDataFrame(rows, "a string, b string, c string")
    return count_matches(table, {c: F.col(c) for c in "abc"}, [["a", "b"], ["c"]], spark.createDataFrame([(s,) for s in searches], "tokens array<string>"))


def test_counts_agree_with_testing_every_pair(spark):
    chance = random.Random(5)
    word = lambda n: "".join(chance.choice("abß0-") for _ in range(n))
    rows = [(word(chance.randrange(6)), None if i % 7 == 0 else word(4), "2030-0" + word(1)) for i in range(400)]
    searches = [[]] + [sorted({word(chance.randrange(1, 4)) for _ in range(chance.randrange(1, 5))}) for _ in range(80)] + [["2030-0"], ["0", "2030-0"]]
    found = counted(spark, rows * 2, searches * 2).collect()
    fits = lambda row, tokens: all(any(t in text for text in row if text is not None) for t in tokens)
    expected = {tuple(s): 2 * n for s in searches if (n := sum(fits(row, s) for row in rows))}
    assert len(found) == len(expected) and {tuple(r.tokens): r.matches for r in found} == expected


def test_rows_and_searches_meet_by_equality(spark):
    """A nested loop would test every search on every row."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        counted(spark, [("ab", "cd", "ef")], [["a", "e"]]).explain()
    assert "HashJoin" in out.getvalue() and "NestedLoop" not in out.getvalue() and "Cartesian" not in out.getvalue()
