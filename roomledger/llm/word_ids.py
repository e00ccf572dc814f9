"""Token ids of texts, with the ids of each word remembered."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# When a process remembers so many words, it forgets those that did not come again since the last time.
REMEMBERED_WORDS = 250_000
LONGEST_REMEMBERED = 64
SEPARATOR = "\x01"
# Text encoded at a time, apart from single longer texts, and words encoded together.
SLICE_BYTES = 1 << 20
WORDS_TOGETHER = 8192


def _plain(text: str) -> str:
    """``text`` as the tokenizer normalises it: letter by letter, so that a sigma at the end of a word is like any other."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class WordIds(dict):
    """Ids by lower-case word, as little-endian unsigned 32-bit numbers.

    For byte-level tokenizers that drop white space, ignore case and never join
    letters with marks or what white space separates: the ids of a text are then
    those of its words in a row, and marks after letters are a word of their own.
    Letters are judged in lower case, where some come with a mark.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.signs = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
        self.separator = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.earlier = {}
        # Marks that occur in tokens like <|endoftext|> stay where they are.
        special = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        marks = "".join(f"\\{mark}" for mark in string.punctuation if mark not in special)
        self.mark_after_letter = f"([a-z0-9À-ÖØ-öø-ÿ])([{marks}])"

    def encoded(self, text: str) -> np.ndarray:
        """The ids of a text.

        Words of letters with separators between them go straight to the
        tokenizer's model, which takes a third of the time.
        """
        plain = _plain(text)
        if not plain.replace(f" {SEPARATOR} ", "").isalpha():
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        (signs, _), = self.signs.pre_tokenize_str(plain)
        (space, _), = self.signs.pre_tokenize_str(" ")
        return np.fromiter((token.id for word in signs.split(space) for token in self.model.tokenize(word)), "<u4")

    def __missing__(self, word: bytes) -> bytes:
        ids = self.earlier[word] if word in self.earlier else self.encoded(word.decode()).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def learn(self, words: Iterable[bytes]) -> None:
        """Encode the words of letters among ``words`` many at a time, which takes half the time of one by one."""
        words = [w for w in words if _plain(w.decode()).isalpha()]
        for begin in range(0, len(words), WORDS_TOGETHER):
            self._learn_together(words[begin:begin + WORDS_TOGETHER])

    def _learn_together(self, words: list[bytes]) -> None:
        ids = self.encoded(f" {SEPARATOR} ".join(map(bytes.decode, words)))
        ends = np.append(np.flatnonzero(ids == self.separator[0]), len(ids))
        if len(ends) == len(words):
            ids = ids.tobytes()
            for word, begin, end in zip(words, [0, *(4 * ends[:-1] + 4).tolist()], (4 * ends).tolist()):
                self[word] = ids[begin:end]

    def texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some texts at a time, their ids in a row and how many each text has; null has none."""
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        begins = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=-1)).tolist()
        for begin, end in zip(begins, [*begins[1:], len(texts)]):
            yield self._encode_all(texts.slice(begin, end - begin))

    def _encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each different word is looked up once; its ids are then copied to all its places."""
        apart = pc.replace_substring_regex(pc.replace_substring(pc.ascii_lower(texts.fill_null("")), "\n", " "),
                                           self.mark_after_letter, r"\1 \2")
        split = pc.split_pattern(apart, " ")
        words = split.flatten().dictionary_encode()
        different = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self) > REMEMBERED_WORDS:
            self.earlier = dict(self)
            self.clear()
        self.learn(w for w in different if w not in self and w not in self.earlier and len(w) <= LONGEST_REMEMBERED)
        known = [self[w] for w in different]
        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        first, word = np.cumsum(size) - size, words.indices.to_numpy()
        size, first = size[word], first[word]
        upto = np.append(0, np.cumsum(size))
        ids = np.frombuffer(b"".join(known), "<u4")[np.repeat(first - upto[:-1], size) + np.arange(upto[-1])]
        offsets = split.offsets.to_numpy()
        return ids, np.diff(upto[offsets - offsets[0]])


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The tokenizer of a file, read once for each worker process."""
    return WordIds(path)
