"""The quality model on texts made up for the test, some of them junk or rude."""

import random

from roomledger.llm.resampling import resample


def made_up(chance, kind):
    words = [f"{chance.choice('bcdfg')}{chance.choice('aeiou')}{chance.randrange(60)}" for _ in range(chance.randrange(20, 200))]
    if kind == "marks":
        words = [w + "$$$" for w in words]
    if kind == "repeats":
        words = [w for w in words[:20] for _ in range(8)]
    if kind == "rude":
        words[chance.randrange(len(words))] = chance.choice(["nitwit", "dolt"])
    return " ".join(words)


def test_junk_and_rude_texts_go_and_good_ones_stay(spark):
    chance = random.Random(1)
    kinds = [chance.choice(["good"] * 7 + ["marks", "repeats", "rude"]) for _ in range(3000)]
    docs = spark.createDataFrame([(i, made_up(chance, k), 0.5) for i, k in enumerate(kinds)], "doc_id long, text string, LOG_WEIGHT double")
    labels = spark.createDataFrame([(i, int(k in ("good", "rude")), int(k == "rude")) for i, k in enumerate(kinds) if i % 3],
                                   "doc_id long, quality int, toxic int")
    kept = resample(docs, labels)
    assert kept.columns == docs.columns
    kept = {r.doc_id for r in kept.collect()}
    share = {k: sum(i in kept for i, x in enumerate(kinds) if x == k and i % 3 == 0) / sum(x == k for x in kinds[::3]) for k in set(kinds)}
    assert share["good"] > 0.95 and max(share["marks"], share["repeats"], share["rude"]) < 0.1


def test_long_good_texts_stay_like_short_ones(spark):
    """Words of adverts, made up for the test, stand in good texts too, a few in every long one."""
    chance = random.Random(4)
    kinds = [chance.choice(["short", "short", "long", "advert"]) for _ in range(3000)]

    def text(kind):
        size, share = {"short": (60, 0), "long": (800, 0.004), "advert": (200, 0.5)}[kind]
        return " ".join(f"offer{chance.choice('abcdefghijklmnop')}{chance.choice('abcdefghij')}" if chance.random() < share else
                        f"{chance.choice('bcdfg')}{chance.choice('aeiou')}{chance.choice('klmnprst')}{chance.choice('aeiou')}{chance.choice('klmnprst')}"
                        for _ in range(size))

    docs = spark.createDataFrame([(i, text(k)) for i, k in enumerate(kinds)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(k != "advert"), 0) for i, k in enumerate(kinds) if i % 3], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in resample(docs, labels).collect()}
    share = {k: sum(i in kept for i, x in enumerate(kinds) if x == k and i % 3 == 0) / sum(x == k for x in kinds[::3]) for k in set(kinds)}
    assert min(share["short"], share["long"]) > 0.95 and share["advert"] < 0.1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (3, "x" * 5000), (3, "x" * 5000)], "doc_id long, text string")
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert resample(docs, nothing).count() == 5
    assert resample(docs, spark.createDataFrame([(1, None, None), (1, 1, 0)], nothing.schema)).count() == 5
    assert resample(docs.where("false"), nothing).count() == 0
