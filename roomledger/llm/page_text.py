"""The main text of web pages: the article without what surrounds it.

A page is read as a sequence of text blocks, each with the tags and classes
it lies in.  A small recurrent network reads the sequence in both directions
and labels every block, so that a block is judged by the whole page: a comment
by the heading above it, an article by the menus around it.

The network is trained on a bounded sample of the pages.  Blocks inside the
elements that HTML has for articles, menus, footers and the like are taken as
labelled, and laid out again in many made-up ways, so that pages without such
elements are understood too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.bounded_sample import rows_of_lowest_hash

TRAINING_PAGES = 200
LAYOUTS = 1500
HIDDEN = 16
STEPS = 220
BATCH = 24
# Blocks that the network reads together, padding included, apart from single longer pages.
READ_AT_ONCE = 1 << 13
# Blocks of an article in a made-up page, so that all layouts are of similar length; real pages are read whole.
LAYOUT_BLOCKS = 40
SEED = 11

PATH_SLOTS, WORD_SLOTS = 96, 32
FEATURES = PATH_SLOTS + WORD_SLOTS + 3

INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNREAD = set("script style template noscript head title svg iframe object textarea select button".split())
IN_HEAD = set("html head base link meta noscript script style template title".split())
CLOSES_PARAGRAPH = {"p", "li", "dd", "dt", "tr", "td", "th", "option"}

ARTICLE = [["article"], ["main"], ["main", "article"], ["div", "content"], ["div", "post", "body"], ["div", "entry"],
           ["section", "story"], ["div", "article", "text"], ["div", "main"]]
AROUND = [["nav", "ul", "li"], ["header"], ["footer"], ["aside"], ["div", "ad"], ["div", "sidebar"], ["div", "menu", "ul", "li"],
          ["div", "cookie", "notice"], ["div", "footer"], ["div", "header"], ["form"], ["form", "newsletter"], ["div", "promo"],
          ["div", "banner"], ["div", "related", "ul", "li"], ["div", "share"], ["div", "sponsored"], ["div", "breadcrumb"], ["div", "login"]]
COMMENTS = [["section", "comments"], ["div", "comments", "comment"], ["ol", "comment", "list", "li"], ["div", "replies"], ["div", "disqus"]]
KNOWN_ARTICLE, KNOWN_AROUND = {"article", "main"}, {"nav", "footer", "aside", "form", "header", "ad"}

Block = tuple[tuple[str, ...], str, int]
"""Path, text, and how many of its characters are in links."""


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, tuple[str, ...]]] = []
        self.found: list[Block] = []
        self.parts: list[str] = []
        self.unread = self.links = self.linked = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.found.append((tuple(word for _, words in self.stack for word in words), text, self.linked))
        self.parts, self.linked = [], 0

    def end_head(self) -> None:
        """The end tag of a head may be left out: what cannot stand in one ends it."""
        if self.stack and self.stack[-1][0] == "head":
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" and any(open_ == "head" for open_, _ in self.stack):
            self.handle_endtag("head")
        elif tag not in IN_HEAD:
            self.end_head()
        if tag in INLINE:
            self.parts.append(" " if tag == "br" else "")
        else:
            self.end_block()
            if tag in CLOSES_PARAGRAPH and self.stack and self.stack[-1][0] == tag:
                self.stack.pop()
        self.links += tag == "a"
        if tag in VOID or tag in INLINE:
            return
        self.unread += tag in UNREAD
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        self.stack.append((tag, (tag, *re.findall(r"[a-z]+", names.lower()))))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE:
            return
        self.end_block()
        if any(tag == open_ for open_, _ in self.stack):
            while (closed := self.stack.pop()[0]) != tag:
                self.unread -= closed in UNREAD
            self.unread -= tag in UNREAD

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.unread:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order, white space within them made single."""
    reader = _Blocks()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.found


def vectors(page: list[Block]) -> np.ndarray:
    """One row for each block: hashed path, hashed words, length, share of links and of sentence marks."""
    x = np.zeros((len(page), FEATURES), np.float32)
    for row, (path, text, linked) in zip(x, page):
        for name in path:
            row[crc32(name.encode()) % PATH_SLOTS] = 1
        words = text.lower().split()
        for word in words:
            row[PATH_SLOTS + crc32(word.encode("utf-8", "replace")) % WORD_SLOTS] += 1 / len(words)
        row[-3:] = np.log1p(len(text)) / 8, linked / max(1, len(text)), min(1, sum(map(text.count, ".!?,")) * 20 / len(text))
    return x


class Labeller:
    """A bidirectional LSTM with one logistic output for each block."""

    def __init__(self, chance: np.random.Generator):
        self.w = {f"{d}{k}": (chance.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for d in "fb"
                  for k, s in (("x", (FEATURES, 4 * HIDDEN)), ("h", (HIDDEN, 4 * HIDDEN)), ("o", (HIDDEN, 1)))}
        self.w |= {f"{d}c": np.zeros(4 * HIDDEN, np.float32) for d in "fb"} | {"bias": np.zeros(1, np.float32)}

    def _run(self, d: str, x: np.ndarray, keep: bool = True) -> tuple[np.ndarray, list]:
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        given, out, kept = x @ self.w[d + "x"] + self.w[d + "c"], np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(x.shape[1]):
            z = given[:, t] + h @ self.w[d + "h"]
            i, f, o = np.split(1 / (1 + np.exp(-np.clip(z[:, :3 * HIDDEN], -30, 30))), 3, axis=1)
            g, before = np.tanh(z[:, 3 * HIDDEN:]), (h, c)
            c = f * c + i * g
            h = o * np.tanh(c)
            out[:, t] = h
            if keep:
                kept.append((*before, i, f, o, g, c))
        return out, kept

    @staticmethod
    def _reversed(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each sequence backwards, with its padding still at the end."""
        t = np.arange(x.shape[1])
        place = np.where(t < lengths[:, None], lengths[:, None] - 1 - t, t)
        return np.take_along_axis(x, place[:, :, None], axis=1)

    def scores(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log odds that each block belongs to the article."""
        ahead, back = self._run("f", x, keep=False)[0], self._run("b", self._reversed(x, lengths), keep=False)[0]
        return (ahead @ self.w["fo"] + self._reversed(back, lengths) @ self.w["bo"] + self.w["bias"])[:, :, 0]

    def gradients(self, x: np.ndarray, y: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss over all blocks."""
        runs = {"f": (x, *self._run("f", x)), "b": ((r := self._reversed(x, lengths)), *self._run("b", r))}
        score = runs["f"][1] @ self.w["fo"] + self._reversed(runs["b"][1], lengths) @ self.w["bo"] + self.w["bias"]
        inside = (np.arange(x.shape[1]) < lengths[:, None])[:, :, None]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y[:, :, None]) * inside / inside.sum()
        found = {"bias": error.sum((0, 1))}
        for d, (given, out, kept) in runs.items():
            e = error if d == "f" else self._reversed(error, lengths)
            found[d + "o"] = np.einsum("bth,bto->ho", out, e)
            found[d + "h"], dz_all = np.zeros_like(self.w[d + "h"]), np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            for t in reversed(range(x.shape[1])):
                h0, c0, i, f, o, g, c = kept[t]
                dh = dh + e[:, t] @ self.w[d + "o"].T
                dc = dc + dh * o * (1 - np.tanh(c) ** 2)
                dz = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * np.tanh(c) * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
                found[d + "h"] += h0.T @ dz
                dz_all[:, t], dh, dc = dz, dz @ self.w[d + "h"].T, dc * f
            found[d + "x"], found[d + "c"] = np.einsum("btf,btz->fz", given, dz_all), dz_all.sum((0, 1))
        return found


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((len(pages), lengths.max(), *pages[0].shape[1:]), np.float32)
    for row, page in zip(x, pages):
        row[:len(page)] = page
    return x, lengths


def layouts(pages: list[list[Block]], chance: np.random.Generator, count: int = LAYOUTS) -> list[tuple[list[Block], list[int]]]:
    """Made-up pages from the labelled blocks of real ones, with the label of each block."""
    inside = [own for page in pages if (own := [b for b in page if KNOWN_ARTICLE & set(b[0]) and not KNOWN_AROUND & set(b[0])])]
    around = [b for page in pages for b in page if KNOWN_AROUND & set(b[0])]
    made = []
    pick = lambda options: options[int(chance.integers(len(options)))]
    shell = lambda: ["html", "body"] + ["div", *pick([[], ["wrapper"], ["container"], ["page"], ["content"]])] * int(chance.integers(2))
    for _ in range(count if inside else 0):
        page, outer = [], shell()

        def surround() -> None:
            for _ in range(int(chance.integers(0, 4))):
                path, linked = outer + pick(AROUND), chance.random() < 0.5
                for _ in range(int(chance.integers(1, 7))):
                    text = pick(around)[1] if around and chance.random() < 0.7 else pick(pick(inside))[1][:int(chance.integers(10, 200))]
                    page.append(((*path, *pick([[], ["p"], ["div"]])), text, len(text) * linked, 0))

        surround()
        path = outer + pick(ARTICLE)
        page += [((*path, pick(["p", "p", "p", "h", "li", "blockquote", "div"])), text, linked, 1) for _, text, linked in pick(inside)[:LAYOUT_BLOCKS]]
        if chance.random() < 0.4:
            path = (path if chance.random() < 0.3 else outer) + pick(COMMENTS)
            page += [((*path, "p"), pick(pick(inside))[1][:300], 0, 0) for _ in range(int(chance.integers(1, 8)))]
        surround()
        made.append(([b[:3] for b in page], [b[3] for b in page]))
    return made


def train(pages: list[list[Block]], steps: int = STEPS, seed: int = SEED) -> Labeller | None:
    """A labeller fitted to layouts made from ``pages``; none when they hold no labelled article."""
    chance = np.random.default_rng(seed)
    made = [(vectors(page), np.array(labels, np.float32)) for page, labels in layouts([[(tuple(p), t, n) for p, t, n in page] for page in pages], chance)]
    if not made:
        return None
    model = Labeller(chance)
    mean, square = ({k: np.zeros_like(v) for k, v in model.w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = chance.integers(len(made), size=BATCH)
        (x, lengths), (y, _) = padded([made[i][0] for i in chosen]), padded([made[i][1] for i in chosen])
        for name, slope in model.gradients(x, y, lengths).items():  # Adam
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope ** 2
            model.w[name] -= 0.02 * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
    return model


def article_texts(pages: list[list[Block]], model: Labeller | None) -> list[str]:
    """The blocks that the model finds to be the article, one on each line; all blocks without a model."""
    found = ["\n".join(text for _, text, _ in page) if model is None else "" for page in pages]
    order = sorted((i for i, page in enumerate(pages) if page and model), key=lambda i: len(pages[i]))
    while order:
        # Shortest pages first, so that the last one chosen sets the room that each takes.
        count = max(1, sum((n + 1) * len(pages[i]) <= READ_AT_ONCE for n, i in enumerate(order[:64])))
        chosen, order = order[:count], order[count:]
        scores = model.scores(*padded([vectors(pages[i]) for i in chosen]))
        for i, score in zip(chosen, scores):
            found[i] = "\n".join(text for (_, text, _), s in zip(pages[i], score) if s > 0)
    return found


def extract(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``page_id, url, html``.

    ``text`` is empty for null and empty pages and where no article is found.
    The model is fitted on ``training_pages`` pages chosen by a hash of their
    id, then reads every page whole.
    """
    sample = rows_of_lowest_hash(pages.select("page_id", "html"), "page_id", training_pages, "html is not null")
    model = pages.sparkSession.sparkContext.broadcast(train([blocks(r.html) for r in sample]))

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for begin in range(0, len(batch), 512):
                part = batch.slice(begin, 512)
                texts = article_texts([blocks(html.as_py()) for html in part["html"]], model.value)
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        read, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages of the folder."""
    return extract(spark.read.parquet(f"{tables_dir}/pages.parquet"))
