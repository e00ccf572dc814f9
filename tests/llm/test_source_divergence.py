"""Divergence of sources against plain counting of whole words."""

import random
import re
from collections import Counter

import pytest

from roomledger.llm.source_divergence import audit

LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, value long"


def compared(docs, min_docs, top):
    count, held, groups, rows = Counter(), Counter(), set(), []
    for _, text, lang, source, _ in docs:
        lang, source = lang or "", source or ""
        words = LETTERS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang, source))
        count.update((lang, source, w) for w in words)
        held.update((lang, w) for w in set(words))
    for lang in {g[0] for g in groups}:
        kept = [w for (x, w), n in held.items() if x == lang and n >= min_docs]
        sources = [s for x, s in groups if x == lang]
        shares = lambda n: {w: 1 + 10 ** 9 * (n[w] + 1) // (sum(n.values()) + len(kept)) for w in kept}
        own = {s: shares({w: count[lang, s, w] for w in kept}) for s in sources}
        common = shares({w: sum(count[lang, s, w] for s in sources) for w in kept})
        distance = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pairs = [(-sum(distance(own[s][w], own[o][w]) for w in kept), o.encode()) for o in sources if o != s]
            terms = [(-distance(own[s][w], common[w]), w.encode()) for w in kept if count[lang, s, w] and own[s][w] > common[w]]
            rows += [(lang, s, part, item.decode(), -value, rank) for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top]))
                     for rank, (value, item) in enumerate(found, 1)]
    return sorted(rows)


@pytest.mark.parametrize("bits", [64, 5])
def test_divergence(spark, bits):
    """With digests of 5 bits nearly all words share theirs with others."""
    chance = random.Random(bits)
    word = lambda: chance.choice(["Straße", "naïve", "ÉTÉ", "don't", "x1y", "中文"] + [f"{a}{b}" for a in "abcdefgh" for b in "xyz"])
    docs = [(i, " ".join(word() for _ in range(chance.choice([0, 3, 40]))), chance.choice(["en", "de", None]), chance.choice(["a", "b", "c", None]), 0)
            for i in range(150)] + [(7, None, "fr", "a", 0), (7, "same", "it", "a", 0), (7, "same", "it", "a", 0), (7, "same", "it", "b", 0)]
    table = spark.createDataFrame(docs, SCHEMA)
    found = audit(table, top=6, digest_bits=bits)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == compared(docs, 3, 6)


def test_odd_rows(spark):
    assert audit(spark.createDataFrame([], SCHEMA)).count() == 0
    long = [(i, "Word" * 50_000 + " and more" * 50_000, "en", s, 0) for i, s in enumerate("aabb")]
    assert sorted(map(tuple, audit(spark.createDataFrame(long, SCHEMA)).collect())) == compared(long, 3, 200)
