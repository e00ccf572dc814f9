"""Counts after edits, against encoding the whole text again."""

import os
import random

import pytest

from roomledger.llm.token_counts import CountedText, count_edited, token_counter

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="no rank file")
PIECES = ["word", " and", "  ", "\n", "\n\n", " I'll", "'s", " 42", "é", " naïve", "!?", " \t", "𝄞", " x", "\x1c", "\xa0"]


@pytest.mark.parametrize("seed", range(30))
def test_edits_keep_text_and_count(seed):
    chance, count = random.Random(seed), token_counter(RANKS)
    text = "".join(chance.choice(PIECES) for _ in range(chance.choice([0, 1, 40, 900])))
    counted = CountedText(text, count, stretch_chars=chance.choice([1, 8, 64]))
    for _ in range(40):
        start = chance.randrange(len(text) + 3)
        end = start + chance.choice([0, 0, 1, 5, 200])
        new = "".join(chance.choice(PIECES) for _ in range(chance.choice([0, 1, 4, 4, 300])))
        text = text[:start] + new + text[max(start, end):]
        counted.edit(start, end, new)
        assert counted.text == text and counted.n_tokens == count(text) and counted.chars[1] == len(text)


def test_only_the_edited_part_is_read_again(spark):
    text = "some words in a row " * 4000
    rows = [(1, text, [(40000, 40004, "other")]), (2, None, [(0, 5, "new text")]), (3, "", None), (4, "a b", [None, (0, None, "x")]), (4, "a b", [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:long,end:long,replacement:string>>")
    found = sorted(count_edited(docs, RANKS).collect())
    assert found[0].encoded_chars < 1500 and found[0].edited_tokens == token_counter(RANKS)(text[:40000] + "other" + text[40004:])
    assert [(r.n_tokens, r.n_edits, r.edited_tokens) for r in found[1:]] == [(0, 1, 2), (0, 0, 0), (2, 0, 2), (2, 0, 2)]
    assert count_edited(docs.where("false"), RANKS).count() == 0


def test_a_long_insertion_reads_little_more_than_itself():
    count = token_counter(RANKS)
    text, new = "some words in a row " * 20_000, "other text " * 3000
    counted = CountedText(text, count)
    read = counted.encoded_chars
    counted.edit(200_003, 200_003, new)
    assert counted.encoded_chars - read < len(new) + 1500
    assert counted.text == text[:200_003] + new + text[200_003:] and counted.n_tokens == count(counted.text)
