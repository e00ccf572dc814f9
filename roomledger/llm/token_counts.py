"""Token counts of documents that are edited, without encoding them anew.

A text is cut into stretches at single spaces between words, where the
tokenizer never joins what comes before and after.  The counts of the
stretches are the leaves of a tree whose inner nodes hold sums, so that the
total is at the root and the place of an edit is found from the top.  An edit
encodes only the stretches it touches, and a neighbour where the cut between
them is no longer at such a space; then it updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The rule by which the vocabulary's texts are cut into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STRETCH_CHARS = 256
CUT = re.compile(r"(?<=\S) (?=\S)")

EDITS = "array<struct<start:long,end:long,replacement:string>>"


class CountedText:
    """A text in stretches, with a tree of sums over their characters and tokens."""

    def __init__(self, text: str, count: Callable[[str], int], stretch_chars: int = STRETCH_CHARS):
        self.count, self.stretch_chars, self.encoded_chars = count, stretch_chars, 0
        self._build(self._stretches(text))

    def _stretches(self, text: str) -> list[tuple[str, int]]:
        """The stretches of a text, each with its tokens."""
        found, begin = [], 0
        while begin < len(text):
            cut = CUT.search(text, begin + self.stretch_chars)
            end = cut.start() if cut else len(text)
            found.append((text[begin:end], self._encode(text[begin:end])))
            begin = end
        return found

    def _build(self, stretches: list[tuple[str, int]]) -> None:
        self.width = 1 << max(0, len(stretches) - 1).bit_length()
        stretches = stretches + [("", 0)] * (self.width - len(stretches))
        self.leaves = [part for part, _ in stretches]
        self.chars = [0] * self.width + [len(part) for part in self.leaves]
        self.tokens = [0] * self.width + [tokens for _, tokens in stretches]
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _encode(self, part: str) -> int:
        self.encoded_chars += len(part)
        return self.count(part) if part else 0

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _set(self, leaf: int, part: str) -> None:
        node = self.width + leaf
        self.leaves[leaf], self.chars[node], self.tokens[node] = part, len(part), self._encode(part)
        while node := node // 2:
            self._sum(node)

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and how many characters lie before the leaf."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if place >= before + self.chars[node]:
                before += self.chars[node]
                node += 1
        return node - self.width, before

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace characters ``start`` to ``end``, the end exclusive; places beyond the text are its end."""
        length = self.chars[1]
        start = min(max(start, 0), length)
        end = min(max(end, start), length)
        first, before = self._leaf_at(max(0, min(start, length - 1)))
        last, upto = self._leaf_at(max(0, end - 1)) if end > start else (first, before)
        upto += len(self.leaves[last])
        region = "".join(self.leaves[first:last + 1])
        region = region[:start - before] + replacement + region[len(region) - (upto - end):]
        # Take in neighbours until the region begins and ends at a space between words.
        while before and not (region[:1] == " " and region[1:2].strip() and self._char(before - 1).strip()):
            first, before = self._leaf_at(before - 1)
            region = self.leaves[first] + region
        while upto < length and not (region and region[-1].strip()):
            last, begin = self._leaf_at(upto)
            region += self.leaves[last]
            upto = begin + len(self.leaves[last])
        if len(region) > 16 * self.stretch_chars and CUT.search(region, self.stretch_chars):
            self._spread(first, last, region)
            return
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._set(leaf, "")
        self._set(first, region)

    def _char(self, place: int) -> str:
        leaf, before = self._leaf_at(place)
        return self.leaves[leaf][place - before]

    def _spread(self, first: int, last: int, region: str) -> None:
        """Put the stretches of a long insertion among the others, which keep their counts."""
        known = list(zip(self.leaves, self.tokens[self.width:]))
        self._build([leaf for leaf in known[:first] if leaf[0]] + self._stretches(region) + [leaf for leaf in known[last + 1:] if leaf[0]])


@lru_cache(maxsize=1)
def token_counter(path: str) -> Callable[[str], int]:
    """Counts tokens with the vocabulary of a rank file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def count_edited(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token counts of each row of ``doc_id, text, edits`` before and after its edits.

    ``edits`` holds ``start, end, replacement``, applied in order, each to the
    text the last one left; null edits, and nulls in them, change nothing.  A
    null text counts as empty.  ``encoded_chars`` is what the edits made the
    tokenizer read again.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    names = ["doc_id", "n_tokens", "n_edits", "edited_tokens", "edited_chars", "encoded_chars"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(path)
        for batch in rows:
            out = []
            for doc_id, text, edits in zip(batch["doc_id"].to_pylist(), batch["text"], batch["edits"].to_pylist()):
                counted = CountedText(text.as_py() or "", count)
                before, read = counted.n_tokens, counted.encoded_chars
                edits = [e for e in edits or [] if e and None not in e.values()]
                for edit in edits:
                    counted.edit(edit["start"], edit["end"], edit["replacement"])
                out.append((doc_id, before, len(edits), counted.n_tokens, counted.chars[1], counted.encoded_chars - read))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*out)) or [[]] * len(names)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("edits").cast(EDITS)).mapInArrow(
        batches, ", ".join(f"{name} long" for name in names))
