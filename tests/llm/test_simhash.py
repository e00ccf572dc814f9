"""Near duplicates by fingerprint, against a plain comparison of all pairs."""

import random

import pytest
import xxhash

from roomledger.llm.components import connected_components
from roomledger.llm.simhash import _links, fingerprint, keep_one_each, near_duplicates


def plain_fingerprint(text, n=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words, word = [], ""
    for c in lowered + " ":
        if c == " " or "\x09" <= c <= "\x0d":
            words, word = words + [word] * bool(word), ""
        else:
            word += c
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(marks, distance):
    """Smallest id reachable for each ``(id, bits)``, by repeated comparison of all pairs."""
    found = {i: i for i, _ in marks}
    changed = True
    while changed:
        changed = False
        for i, a in marks:
            for j, b in marks:
                if (a ^ b).bit_count() <= distance and found[j] < found[i]:
                    found[i], changed = found[j], True
    return found


TEXTS = ["", None, " \t\n", "one", "One", "one two three", "a b c d", "A B\x0bC D", "é É x y z",
         "long " * 700, "".join(f"w{i} " for i in range(900)), "".join(f"w{i} " for i in range(899)) + "other"]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_follows_its_definition(text):
    assert fingerprint(text) == plain_fingerprint(text)


def test_links_are_all_pairs_within_the_distance(spark):
    chance = random.Random(5)
    bits = {0, (1 << 64) - 1}
    for _ in range(40):
        base = chance.getrandbits(64)
        bits |= {base, *(base ^ sum(1 << b for b in chance.sample(range(64), k)) for k in (1, 2, 3, 4, 4, 5, 6))}
    signed = sorted(b - (1 << 64) if b >> 63 else b for b in bits)
    for distance in (0, 3, 4):
        found = [tuple(r) for r in _links(spark.createDataFrame([(b,) for b in signed], "bits long"), distance).collect()]
        wanted = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance]
        assert sorted(found) == wanted


def test_index_is_not_broadcast(spark):
    classes = spark.range(50).selectExpr("xxhash64(id) as bits").distinct()
    links = _links(classes, 4)
    links.collect()
    assert "BroadcastHashJoin" not in links._jdf.queryExecution().executedPlan().toString()


def test_components_and_kept_rows(spark):
    chance = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = list(TEXTS)
    for _ in range(6):
        text = [chance.choice(words) for _ in range(300)]
        for _ in range(5):
            texts.append(" ".join(text))
            text[chance.randrange(300)] = "changed"
    rows = [(i * 3 + 1, t, "en") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    wanted = plain_components([(i, plain_fingerprint(t)) for i, t, _ in rows], 4)
    found = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == wanted and len(found) == len(rows)
    assert {r.fingerprint for r in found} == {f"{plain_fingerprint(t):016x}" for t in texts}
    kept = keep_one_each(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(wanted.values()))


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (None, "else where is it"), (9, "else where is it")],
                                 "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in keep_one_each(docs).collect()) == ["9", "None"]
    assert {r.component_id for r in near_duplicates(docs).collect()} == {9, None}
    assert near_duplicates(docs.where("false")).count() == 0 and keep_one_each(docs.where("false")).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(200).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {i: 0 for i in range(1, 201)} | {901: 900}
