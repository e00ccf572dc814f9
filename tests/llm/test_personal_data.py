"""Spans against plain matching one by one.  All addresses and numbers are made up for the test."""

import hashlib
import random
import re

from roomledger.llm.personal_data import find, redact

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or "", re.ASCII):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return found


ODD = [None, "", "a@b.c_d@e.f x", "a@b.c@d.e", "é𝄞 me@x.org.", "1.2.3.4.5.6.7.8", "001.255.256.1 0255.1.1.1 9999999999999999999.1.1.1", "4111 1111-1111 1111",
       "4111111111111111 4111111111111112", "+1 (555) 555-0100 +1(2)3 ++49 30 1234567", "\x01a@b.c\x01", "a" * 30000, "1" * 30000, "a.b" * 9000 + "@c.d", "1.2.3.300 1.2.3.4",
       "@@ a@ @b.c a@b a@b.c.", "+1-", "4111 1111 1111 1111 +4915112345678", "x@y." + "z." * 3000]


def test_strict_spans_agree_with_plain_matching(spark):
    chance = random.Random(8)
    texts = ODD + ["".join(chance.choice(["a", "b.", "@", "1", "22", "255", ".", " ", "-", "+", "(", ")", "é", "\n", "4111111111111111"])
                           for _ in range(60)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find(docs).collect():
        wanted = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(wanted).encode()).hexdigest(), texts[r.doc_id][:200]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in wanted) for k in PLAIN]
        assert set(wanted) <= set(r.spans.split(","))


def test_trees_add_what_looks_like_certain_findings(spark):
    rows = [(i, f"my mail is user{i}@example.org or call +1 (555) 555-{i % 10000:04d} now", 1) for i in range(900)]
    rows += [(1000 + i, f"order {i * 7919 % 10 ** 9 + 10 ** 9} of lot", 1) for i in range(900)]
    rows += [(5000, "my mail is some.one@example (dot) org ok", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    found = {r.doc_id: r.spans for r in find(docs).collect()}
    assert found[5000] == "email:11:37" and not any(found[1000 + i] for i in range(900))
    clean = {r.doc_id: r for r in redact(docs).collect()}
    assert clean[5000].text == "my mail is [EMAIL] ok" and clean[5000].n_chars == 21
    assert clean[3].text == "my mail is [EMAIL] or call [PHONE] now" and clean[1003].text == rows[903][1]


def test_addresses_without_an_at_sign_are_found(spark):
    rows = [(i, f"my mail is user{i}@example.org ok") for i in range(900)]
    rows += [(1000 + i, f"my mail is user{i} (at) example (dot) org ok") for i in range(100)]
    rows += [(2000 + i, f"we met (at) noon. Then we left {i}") for i in range(100)]
    found = {r.doc_id: r.spans for r in find(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1000] == "email:11:39" and all(found[1000 + i] for i in range(100))
    assert not any(found[2000 + i] for i in range(100))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find(docs).count() == 0 and redact(docs).columns == docs.columns
