"""Mixing: targets against repeated sharing, and what each source gives."""

import random

import pytest

from roomledger.llm.mixing import mix, source_targets, with_copies


def shared_out(sizes, weights=(3.0, 1.0, 2.0), share=1.5, repeats=2.0):
    """Targets by sharing again and again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        left = total - sum(full.values())
        given = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = {s: repeats * sizes[s] for s in rest if given[s] > repeats * sizes[s] + 1e-9}
        if not above:
            return full | given
        full |= above


@pytest.mark.parametrize("sizes", [
    {"a": 100}, {"a": 0, "b": 0}, {"a": 10, "b": 1000, "c": 20, "é": 5, "Z": 900, None: 40},
    {f"s{i}": random.Random(i).randrange(1, 5000) ** 2 for i in range(40)}])
def test_targets_agree_with_repeated_sharing(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(shared_out(sizes))


def test_mix_comes_near_its_targets(spark):
    chance = random.Random(3)
    rows = [(i, " ".join(["w"] * chance.randrange(1, 60)), "big" if i % 3 == 0 else f"s{i % 7}") for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    plan = with_copies(docs, ["doc_id"]).select("doc_id", "mix.*").collect()
    size = {i: len(t.split()) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    assert {r.doc_id: r.size for r in plan} == size and max(r.copies for r in plan) <= 2
    for name in set(source.values()):
        own = [r for r in plan if source[r.doc_id] == name]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.06)
    again = {r.doc_id: r.copies for r in plan}
    mixed = [r.doc_id for r in mix(docs.repartition(2)).collect()]
    assert len(mixed) == sum(again.values()) and all(mixed.count(i) == again[i] for i in range(0, 9000, 500))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a", 1), (2, "", None, 2), (None, "x y", None, 3), (3, "\x0b\t z", "a", 4), (3, "\x0b\t z", "a", 4)],
                                 "doc_id long, text string, source string, mix int")
    plan = with_copies(docs, ["doc_id"]).select("doc_id", "mix.*").collect()
    assert sorted((r.size, r.source_size) for r in plan) == [(0, 2), (0, 2), (1, 2), (1, 2), (2, 2)]
    assert mix(docs).columns == docs.columns and mix(docs.where("false")).count() == 0
