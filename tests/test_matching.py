"""Search terms in names, against testing every term on every name."""

import random

from roomledger.operators.lookup import search_hotels, search_visitors
from tests import small_tables as st


def like(text, term):
    """Whether ``text`` has a part that fits ``term``, where % stands for any characters and _ for one."""
    import re
    return re.search("".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in term), text, re.DOTALL) is not None


def test_every_fitting_pair_is_found_once(spark):
    chance = random.Random(6)
    word = lambda n: "".join(chance.choice("abßé \\%_") for _ in range(n))
    names = sorted({word(chance.randrange(0, 12)) for _ in range(150)})
    terms = ["", "%", "a", "ab", "aba", "a%b", "aab_ab", "\\", "%%%", "ßé"] + [word(chance.randrange(1, 6)).strip() for _ in range(60)]
    hotels = st.hotels(spark, [(i, name, 9.0, 1, "x") for i, name in enumerate(names)])
    searches = spark.createDataFrame(list(enumerate(terms)), "seq long, term string")
    found = [(r.seq, r.hotelId) for r in search_hotels(hotels, searches, exact=False).collect()]
    assert found == [(seq, i) for seq, term in enumerate(terms) for i in range(len(names) - 1, -1, -1) if like(names[i], term)]

    people = [(i, a, b) for i, (a, b) in enumerate(zip(names, reversed(names)))]
    found = [(r.seq, r.visitorId) for r in search_visitors(st.visitors(spark, people), searches, exact=False).collect()]
    assert found == [(seq, i) for seq, term in enumerate(terms) for i, a, b in reversed(people) if like(a, term) or like(b, term)]
