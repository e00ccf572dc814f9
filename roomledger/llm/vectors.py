"""Near duplicates among embeddings, by search in a pruned neighbour graph.

Vectors of one label are cut into shards around cluster centres, each vector
going to its two nearest.  Every shard builds a graph whose neighbour lists are
pruned so that they point in different directions; the lists that a vector has
in its shards are united.  Each vector is then searched for once, in its home
shard: greedily from the shard's medoid, and from its own place in the graph,
and outward from everything found within range until nothing new is.  Links
are verified in double precision, and the share of links found is audited
against a plain comparison of sampled vectors with all others, until enough
vectors with links have been seen.  Where it is too low, all vectors of a shard
are compared with each other, and vectors go to more shards until the share is
right or every vector has met all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.components import connected_components
from roomledger.session import cut_lineage

MIN_COSINE = 0.93
SHARD_VECTORS = 1000
NEIGHBOURS = 24
PRUNING = 1.2
BEAM = 12
MIN_RECALL = 0.95
# Vectors sampled for the cluster centres, for each centre.
SAMPLE_PER_CENTRE = 16
# In the audit: vectors compared at once, at least of each space and in all, how many with links
# each space must show, and spaces audited at once.
AUDITED, AUDITED_AT_ONCE = 200, 2000
AUDITED_WITH_LINKS = 40
SPACES_AT_ONCE = 50
# Pairs of a query and another vector that a search holds at once.
PAIRS_AT_ONCE = 1 << 22
# Shards whose vectors meet those of another at once where all are compared.
MET_AT_ONCE = 4


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def pruned_graph(x: np.ndarray, size: int = NEIGHBOURS, pruning: float = PRUNING) -> np.ndarray:
    """Neighbour lists of unit vectors, padded with the vector itself.

    The nearest candidate joins the list and rules out all that are closer to
    it, by the factor ``pruning``, than to the vector.
    """
    lists = np.repeat(np.arange(len(x))[:, None], size, axis=1)
    pool = min(len(x) - 1, 3 * size)
    if pool < 1:
        return lists
    for begin in range(0, len(x), 512):
        rows = np.arange(begin, min(begin + 512, len(x)))
        near = x[rows] @ x.T
        near[np.arange(len(rows)), rows] = -2
        candidates = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        candidates = np.take_along_axis(candidates, np.argsort(-np.take_along_axis(near, candidates, 1), axis=1, kind="stable"), 1)
        distance = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(near, candidates, 1)))
        between = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("rid,rjd->rij", x[candidates], x[candidates])))
        open_, held = np.ones(candidates.shape, bool), np.zeros(len(rows), int)
        for place in range(pool):
            chosen = open_[:, place] & (held < size)
            lists[rows[chosen], held[chosen]] = candidates[chosen, place]
            held += chosen
            open_[chosen] &= pruning * between[chosen, place] > distance[chosen]
    return lists


def range_search(x: np.ndarray, graph: list[np.ndarray], queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and another vector with a cosine of at least ``least``; queries are places in ``x``."""
    degree = np.array([len(g) for g in graph])
    first, flat = np.concatenate([[0], np.cumsum(degree)]), np.concatenate(graph)
    medoid = int(np.argmax(x @ x.mean(axis=0)))
    found_q, found_x = [np.empty(0, int)], [np.empty(0, int)]
    step = max(1, PAIRS_AT_ONCE // len(x))
    for begin in range(0, len(queries), step):
        own = queries[begin:begin + step]
        seen = np.zeros((len(own), len(x)), bool)
        beam = np.full((len(own), 0), -2.0)
        reached = np.zeros_like(seen)
        reached[np.arange(len(own)), own] = reached[:, medoid] = True
        while reached.any():
            q, node = np.nonzero(reached)
            seen |= reached
            near = np.concatenate([np.einsum("nd,nd->n", x[own[q[i:i + 65536]]], x[node[i:i + 65536]])
                                   for i in range(0, len(q), 65536)] or [np.empty(0)])
            within = near >= least
            found_q.append(own[q[within]])
            found_x.append(node[within])
            # Expanded next: all within range, and those that are among the query's best so far.
            order = np.lexsort((-near, q))
            rank = np.arange(len(q)) - np.searchsorted(q[order], q[order])
            top = order[rank < BEAM]
            latest = np.full((len(own), BEAM), -2.0)
            latest[q[top], rank[rank < BEAM]] = near[top]
            beam = -np.sort(-np.concatenate([beam, latest], axis=1), axis=1)[:, :BEAM]
            chosen = within | (near >= beam[q, -1]) & (near > -2)
            q, node = q[chosen], node[chosen]
            reached[:] = False
            # Among many near copies nearly all lists are followed at once: in parts, as they hold far more entries than pairs.
            upto = np.cumsum(degree[node])
            parts = np.flatnonzero(np.diff(upto // PAIRS_AT_ONCE, prepend=-1)).tolist()
            for i, j in zip(parts, [*parts[1:], len(q)]):
                size = degree[node[i:j]]
                place = np.arange(size.sum()) + np.repeat(first[node[i:j]] - np.cumsum(size) + size, size)
                reached[np.repeat(q[i:j], size), flat[place]] = True
            reached &= ~seen
    a, b = np.concatenate(found_q), np.concatenate(found_x)
    return a[a != b], b[a != b]


def _nearest(x: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest centres of each vector, nearest first."""
    count, found = min(count, len(centres)), [np.empty((0, min(count, len(centres))), int)]
    step = max(1, (1 << 22) // len(centres))
    for begin in range(0, len(x), step):
        far = -(x[begin:begin + step] @ centres.T)
        chosen = np.argpartition(far, count - 1, axis=1)[:, :count]
        found.append(np.take_along_axis(chosen, np.argsort(np.take_along_axis(far, chosen, 1), axis=1, kind="stable"), 1))
    return np.concatenate(found)


def _centres(classes: DataFrame) -> dict[str, np.ndarray]:
    """Cluster centres for each space, one for about ``SHARD_VECTORS`` vectors, fitted on a sample.

    The sample stays on the executors; the driver holds only centres, and at
    first a few times as many vectors to choose them from.
    """
    sizes = {r.space: r.n for r in classes.groupBy("space").agg(F.count("*").alias("n")).collect()}
    place = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(float(1 << 53))
    sample = cut_lineage(classes.where(place < SAMPLE_PER_CENTRE / SHARD_VECTORS).select("space", "vector", place.alias("place")))
    first = sample.where(F.col("place") < 3 / SHARD_VECTORS).select("space", "vector").toPandas()
    found = {space: _unit(np.stack(own.to_numpy()[:-(-sizes[space] // SHARD_VECTORS)])) for space, own in first.groupby("space").vector
             if sizes[space] > SHARD_VECTORS and len(own) > 1}

    def mean(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.stack(rows.vector.to_numpy()).sum(axis=0)
        return pd.DataFrame({"space": rows.space[:1], "centre": rows.centre[:1], "vector": [total / max(np.linalg.norm(total), 1e-12)]})

    for _ in range(5 if found else 0):
        model = classes.sparkSession.sparkContext.broadcast(found)

        def sums(batches: Iterator[pd.DataFrame], model=model) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for space, rows in batch.groupby("space"):
                    if space in model.value:
                        x = _unit(np.stack(rows.vector.to_numpy()))
                        centre, own = np.unique(_nearest(x, model.value[space], 1)[:, 0], return_inverse=True)
                        total = np.zeros((len(centre), x.shape[1]))
                        np.add.at(total, own, x)
                        yield pd.DataFrame({"space": space, "centre": centre, "vector": list(total)})

        schema = "space string, centre long, vector array<double>"
        moved = sample.select("space", "vector").mapInPandas(sums, schema).groupBy("space", "centre").applyInPandas(mean, schema).toPandas()
        found = {space: centres.copy() for space, centres in found.items()}
        for space, centre, vector in zip(moved.space, moved.centre, moved.vector):
            found[space][centre] = vector
    return found


def _links(classes: DataFrame, centres: dict[str, np.ndarray], overlap: int, least: float, plain: bool = False) -> DataFrame:
    """``a, b`` for every link found, ``a < b``; if ``plain``, by comparing all vectors of a shard instead of searching its graph."""
    model = classes.sparkSession.sparkContext.broadcast(centres)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, rows in batch.groupby("space"):
                centres = model.value.get(space)
                nearest = np.zeros((len(rows), 1), int)
                if centres is not None:
                    nearest = _nearest(_unit(np.stack(rows.vector.to_numpy())), centres, overlap)
                # Guests of a shard are split into parts, each of which meets all that are at home there.
                parts = -(-nearest.shape[1] // MET_AT_ONCE) if plain else 1
                for turn, part in [(0, part) for part in range(parts)] + [(turn, turn * parts // nearest.shape[1]) for turn in range(1, nearest.shape[1])]:
                    yield pd.DataFrame({"shard": [f"{space}:{c}:{part}" for c in nearest[:, turn]], "home": turn == 0, "id": rows.id.to_numpy(), "vector": rows.vector.to_numpy()})

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        ids = shard.id.to_numpy()
        return pd.DataFrame({"id": ids, "near": list(ids[pruned_graph(_unit(np.stack(shard.vector.to_numpy())))])})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id", ignore_index=True)
        ids = shard.id.to_numpy()
        graph = []
        for near in shard.near:
            at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
            graph.append(np.unique(at[ids[at] == near]))
        # Neighbours count both ways, so that every vector can be reached.
        reverse = [[] for _ in graph]
        for i, near in enumerate(graph):
            for j in near[:NEIGHBOURS].tolist():
                reverse[j].append(i)
        graph = [np.union1d(near, np.array(back[:4 * NEIGHBOURS], int)) for near, back in zip(graph, reverse)]
        a, b = range_search(_unit(np.stack(shard.vector.to_numpy())), graph, np.flatnonzero(shard.home.to_numpy()), least)
        return pd.DataFrame({"a": ids[np.minimum(a, b)], "b": ids[np.maximum(a, b)]}).drop_duplicates()

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        ids, x, home = shard.id.to_numpy(), _unit(np.stack(shard.vector.to_numpy())), np.flatnonzero(shard.home.to_numpy())
        found, step = [np.empty((2, 0), int)], max(1, (1 << 23) // len(x))
        for begin in range(0, len(home), step):
            own = home[begin:begin + step]
            i, j = np.nonzero(x[own] @ x.T >= least)
            found.append(np.stack([ids[own[i]], ids[j]])[:, own[i] != j])
        a, b = np.concatenate(found, axis=1)
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()

    placed = classes.select("id", "space", "vector").mapInPandas(place, "shard string, home boolean, id long, vector array<double>")
    if plain:
        return placed.groupBy("shard").applyInPandas(compare, "a long, b long")
    placed = cut_lineage(placed)
    united = placed.groupBy("shard").applyInPandas(build, "id long, near array<long>").groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    return cut_lineage(placed.join(united, "id").groupBy("shard").applyInPandas(search, "a long, b long").distinct())


def _true_links(classes: DataFrame, sample: pd.DataFrame, least: float) -> DataFrame:
    """``space, own, a, b`` for every link of the vectors ``own`` of the sample, by comparison with all vectors."""
    shared = classes.sparkSession.sparkContext.broadcast(sample)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, rows in batch.groupby("space"):
                own = shared.value[shared.value.space == space]
                if len(own):
                    near = _unit(np.stack(own.vector.to_numpy())) @ _unit(np.stack(rows.vector.to_numpy())).T >= least
                    i, j = np.nonzero(near)
                    i, j = own.id.to_numpy()[i], rows.id.to_numpy()[j]
                    yield pd.DataFrame({"space": space, "own": i, "a": np.minimum(i, j), "b": np.maximum(i, j)})[i != j]

    return classes.select("id", "space", "vector").mapInPandas(compare, "space string, own long, a long, b long")


def spaces_with_lost_links(classes: DataFrame, links: DataFrame, least: float, min_recall: float) -> list[str]:
    """The spaces where less than ``min_recall`` of the audited links are among ``links``.

    The vectors of each space are audited in blocks until ``AUDITED_WITH_LINKS``
    of them have links, or else all: a sample without links tells nothing.
    """
    place = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(float(1 << 53))
    sizes = {r.space: r.n for r in classes.groupBy("space").agg(F.count("*").alias("n")).where("n > 1").collect()}
    audited, totals = dict.fromkeys(sizes, 0.0), {space: (0, 0, 0) for space in sizes}
    while unsure := [space for space in sizes if audited[space] < 1 and totals[space][2] < AUDITED_WITH_LINKS][:SPACES_AT_ONCE]:
        size = max(AUDITED, AUDITED_AT_ONCE // len(unsure))
        block = [(space, audited[space], audited[space] + size / sizes[space]) for space in unsure]
        sample = classes.join(F.broadcast(classes.sparkSession.createDataFrame(block, "space string, begin double, end double")), "space").where(
            (place >= F.col("begin")) & (place < F.col("end"))).select("id", "space", "vector").toPandas()
        for r in _true_links(classes, sample, least).join(links.withColumn("found", F.lit(1)), ["a", "b"], "left").groupBy("space").agg(
                F.count("*").alias("n"), F.count("found").alias("found"), F.count_distinct("own").alias("own")).collect():
            totals[r.space] = tuple(a + b for a, b in zip(totals[r.space], (r.n, r.found, r.own)))
        audited |= {space: end for space, _, end in block}
    return [space for space, (n, found, _) in totals.items() if found < min_recall * n]


def near_duplicates(vectors: DataFrame, least: float = MIN_COSINE, min_recall: float = MIN_RECALL) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Rows are linked when they have the same label and a cosine of ``least`` or
    more.  Null labels, null or zero vectors and vectors with null or
    non-finite components have no links and are their own component.  Equal
    vectors are searched for once and linked with each other; so are repeated
    rows.  A row without ``vec_id`` has links, but gives no component its name.
    """
    vector = F.col("embedding").cast("array<double>")
    odd = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    sound = F.col("label").isNotNull() & vector.isNotNull() & ~odd & F.exists(vector, lambda v: v != 0)
    rows = vectors.select("vec_id", F.when(F.coalesce(sound, F.lit(False)), F.concat_ws("/", F.col("label").cast("string"), F.size(vector).cast("string"))).alias("space"),
                          F.transform(vector, lambda v: v + F.lit(0.0)).alias("vector"))
    classes = cut_lineage(rows.where("space is not null").groupBy("space", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    classes = cut_lineage(classes.withColumn("id", F.monotonically_increasing_id()))
    centres, overlap = _centres(classes), 2
    links = _links(classes, centres, overlap, least)
    part = classes
    while lost := spaces_with_lost_links(part, links, least, min_recall):
        overlap *= 2
        part = classes.where(F.col("space").isin(lost))
        links = cut_lineage(links.union(_links(part, centres, overlap, least, plain=True)).distinct())
        if overlap >= max(len(centres.get(space, ())) for space in lost):
            break  # all vectors of these spaces have been compared

    sizes = classes.select("id", "copies")
    each = links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("id"), F.col("a").alias("other")))).alias("link")).select("link.*")
    others = each.join(sizes.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.sum("copies").alias("others"))
    reached = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    known = cut_lineage(classes.join(others, "id", "left").join(reached, "id", "left").select(
        "space", "vector", "first_id", F.coalesce("component", "id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    named = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(known.join(named, "component"), ["space", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all embeddings of the folder."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
