"""Links between vectors, against a comparison of all pairs."""

import tracemalloc

import numpy as np

from roomledger.llm import vectors
from roomledger.llm.vectors import near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int"


def compared(rows, least=0.93):
    """Number of links and smallest id reachable for each row, from all pairs."""
    sound = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    x = np.array([r[1] for r in sound], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in sound])
    near = (x @ x.T >= least) & (labels[:, None] == labels)
    ids = np.array([r[0] for r in sound])
    least_id = ids.copy()
    while (now := np.where(near, least_id, 1 << 60).min(axis=1)).tolist() != least_id.tolist():
        least_id = now
    found = {r[0]: (0, r[0]) for r in rows}
    return found | {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), least_id)}


def test_links_and_components(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_VECTORS", 120)
    monkeypatch.setattr(vectors, "SAMPLE_PER_CENTRE", 60)
    chance = np.random.default_rng(3)
    rows = []
    for group in (*[1] * 500, *[2] * 60, 9, 40, 200):
        centre = chance.normal(size=24)
        label = int(chance.integers(3))
        rows += [(centre + chance.normal(size=24) * 0.12, label) for _ in range(group)]
    rows = [(int(i), v.astype(np.float32).tolist(), label) for i, (v, label) in zip(chance.permutation(5000), rows)]
    rows += [(9000, rows[0][1], rows[0][2]), (9001, rows[0][1], None), (9002, [0.0] * 24, 1), (9003, None, 1),
             (9004, [float("nan")] * 24, 1), (9005, [None] * 24, 1), (9006, [], 1), (9007, [1.0, 2.0], 1), (9008, [2.0, 4.0], 1)]
    wanted = compared([r for r in rows if r[0] < 9007]) | {9007: (1, 9007), 9008: (1, 9007)}
    found = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == wanted.keys()
    assert all(found[i].n_links <= wanted[i][0] for i in wanted)
    assert sum(r.n_links for r in found.values()) >= 0.97 * sum(n for n, _ in wanted.values())
    assert sum(found[i].component_id == wanted[i][1] for i in wanted) >= 0.99 * len(wanted)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_few_links_among_many_vectors_are_missed_when_lost(spark, monkeypatch):
    search, calls = vectors._links, []

    def lose_all_at_first(*args, **options):
        calls.append(args)
        return search(*args, **options).where("true" if len(calls) > 1 else "false")

    monkeypatch.setattr(vectors, "_links", lose_all_at_first)
    x = np.random.default_rng(5).normal(size=(3000, 24))
    x[:2] = x[2:4] * 2 + 0.01
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x.astype(np.float32))]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).where("n_links > 0").collect()
    assert {r.vec_id: r.n_links for r in found} == {0: 1, 1: 1, 2: 1, 3: 1}


def test_noisy_copies_of_one_vector_are_all_linked(spark):
    chance = np.random.default_rng(6)
    base = chance.normal(size=256)
    rows = [(i, v.astype(np.float32).tolist(), 1) for i, v in enumerate([base, *(base + chance.normal(size=(500, 256)) * 0.24)])]
    wanted = compared(rows)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.n_links for r in found) >= 0.95 * sum(n for n, _ in wanted.values()) > 200_000


def test_the_sample_for_centres_stays_on_the_executors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_VECTORS", 50)
    x = np.random.default_rng(7).normal(size=(5000, 8))
    classes = spark.createDataFrame([(i, "1/8", v.tolist()) for i, v in enumerate(x)], "id long, space string, vector array<double>")
    fetch, sizes = type(classes).toPandas, []

    def counted(table):
        rows = fetch(table)
        sizes.append(len(rows))
        return rows

    monkeypatch.setattr(type(classes), "toPandas", counted)
    centres = vectors._centres(classes)["1/8"]
    assert len(centres) == 100 and max(sizes) < 500
    assert np.allclose(np.linalg.norm(centres, axis=1), 1)


def test_small_labels_of_noisy_copies_beside_a_large_one(spark):
    chance = np.random.default_rng(9)
    large = np.repeat(chance.normal(size=(1200, 256)), 2, axis=0) + chance.normal(size=(2400, 256)) * 0.05
    labelled = [(v, 0) for v in large]
    for label in (1, 2, 3):
        base = chance.normal(size=256)
        labelled += [(v, label) for v in [base, *(base + chance.normal(size=(400, 256)) * 0.24)]]
    rows = [(i, v.astype(np.float32).tolist(), label) for i, (v, label) in enumerate(labelled)]
    wanted = compared(rows)
    found = {r.vec_id: r.n_links for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    for label in range(4):
        own = [i for i, _, of in rows if of == label]
        assert sum(found[i] for i in own) >= 0.9 * sum(wanted[i][0] for i in own) > 0


def test_search_among_near_copies_needs_little_memory():
    chance = np.random.default_rng(4)
    x = chance.normal(size=16) + chance.normal(size=(1500, 16)) * 0.05
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = [chance.choice(1500, 100, replace=False) for _ in x]
    tracemalloc.start()
    a, b = vectors.range_search(x, graph, np.arange(1500), 0.9)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(a) == len(set(zip(a.tolist(), b.tolist()))) == 1500 * 1499
    assert most < 1 << 29
