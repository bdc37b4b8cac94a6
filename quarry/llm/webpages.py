"""The main text of web pages, found by a recurrent network that labels every block.

A page is read as a sequence of blocks, the stretches of text between block
elements. Each block has a vector of its tag path (names, classes and ids of the
elements around it) and of its words, both hashed. A bidirectional LSTM reads
the sequence in both directions and tells main text from everything else, so
that a block is judged in the context of the whole page.

The network learns from a bounded sample of the pages whose own markup names
the article. Their texts are also set anew into layouts with other names, so
that pages without such markup can be read too.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import slices
from quarry.session import table

SAMPLE_PAGES = 200
HIDDEN = 16
PATH_DIMS, WORD_DIMS = 256, 32
STEM = 5  # letters of a name that count, so that related names are alike
STEPS, BATCH, RATE = 600, 32, 0.01
SLICE_BYTES = 4 << 20
WIDE = 1 << 14  # blocks, filled up to equal lengths, that are labelled at a time

SILENT = {"script", "style", "template", "noscript", "title", "svg", "iframe", "object", "textarea", "select"}
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements that end by themselves when one of these begins inside them.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
ARTICLE, APART = {"article", "main"}, {"nav", "aside", "footer", "form"}


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int  # characters inside links


class Reader(HTMLParser):
    """Collects the blocks of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[str] = []
        self.linked = self.links = 0
        self.silent: list[str] = []

    def end_block(self):
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(tuple(w for _, words in self.open for w in words), text, self.linked))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in SILENT:
            self.silent.append(tag)
        elif tag == "a":
            self.links += 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            if self.open and tag in ENDED_BY.get(self.open[-1][0], ()):
                self.open.pop()
            if tag != "hr":
                names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
                self.open.append((tag, (tag, *re.findall("[a-z]+", names))))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in SILENT and tag in ("svg", "iframe", "object"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in SILENT:
            if tag in self.silent:
                del self.silent[self.silent.index(tag):]
        elif tag == "a":
            self.links = max(self.links - 1, 0)
        elif tag in BLOCKS:
            self.end_block()
            for i in reversed(range(len(self.open))):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break

    def handle_data(self, data):
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def read_blocks(html: str) -> list[Block]:
    """The blocks of a page in order."""
    reader = Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


@lru_cache(1 << 16)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    found = np.zeros(PATH_DIMS, np.float32)
    for word in {*(word[:STEM] for word in path), f"in {path[-1]}" if path else ""}:
        found[zlib.crc32(word.encode()) % PATH_DIMS] = 1
    return found


@lru_cache(1 << 18)
def _word_place(word: str) -> int:
    return zlib.crc32(word.lower().encode()) % WORD_DIMS


def vectors(blocks: list[Block]) -> np.ndarray:
    """A row for each block: its hashed path, its hashed words as shares, its length and its share of links."""
    split = [b.text.split() for b in blocks]
    sizes = np.array([len(w) for w in split])
    places = np.fromiter((_word_place(w) for words in split for w in words), np.int64, int(sizes.sum()))
    words = np.bincount(np.repeat(np.arange(len(blocks)), sizes) * WORD_DIMS + places, minlength=len(blocks) * WORD_DIMS)
    chars = np.array([len(b.text) for b in blocks])
    linked = np.array([b.linked for b in blocks]) / chars
    return np.column_stack([np.stack([_path_vector(b.path) for b in blocks]), words.reshape(len(blocks), -1) / sizes[:, None],
                            np.log1p(chars) / 5, np.minimum(linked, 1)]).astype(np.float32)


class Labeller:
    """A bidirectional LSTM with one output for each block: positive for main text."""

    def __init__(self, inputs: int, hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / shape[0] ** 0.5).astype(np.float32)
        bias = np.repeat(np.array([0, 1, 0, 0], np.float32), hidden)  # remember at first
        self.ways = [[draw(inputs, 4 * hidden), draw(hidden, 4 * hidden), bias.copy()] for _ in range(2)]
        self.out = [draw(2 * hidden), np.zeros(1, np.float32)]

    def weights(self) -> list[np.ndarray]:
        return [*self.ways[0], *self.ways[1], *self.out]

    @staticmethod
    def run(x: np.ndarray, way: list[np.ndarray], keep: list | None = None) -> np.ndarray:
        """States after each step of ``x[step, page, input]``; ``keep`` gets what the way back needs."""
        n = way[1].shape[0]
        ahead = x @ way[0] + way[2]
        h = c = np.zeros((x.shape[1], n), np.float32)
        states = np.empty((*x.shape[:2], n), np.float32)
        for t, z in enumerate(ahead):
            z = z + h @ way[1]
            gates = 0.5 * np.tanh(0.5 * z[:, :3 * n]) + 0.5
            new = np.tanh(z[:, 3 * n:])
            before, old = c, h
            c = gates[:, n:2 * n] * c + gates[:, :n] * new
            squashed = np.tanh(c)
            states[t] = h = gates[:, 2 * n:] * squashed
            if keep is not None:
                keep.append((gates, new, before, old, squashed))
        return states

    @staticmethod
    def learn(x: np.ndarray, way: list[np.ndarray], kept: list, slope: np.ndarray) -> list[np.ndarray]:
        """Slopes of the weights, from those of the states."""
        n = way[1].shape[0]
        ahead = np.empty((*x.shape[:2], 4 * n), np.float32)
        again, dh, dc = np.zeros_like(way[1]), 0, 0
        for t in reversed(range(len(x))):
            gates, new, before, old, squashed = kept[t]
            i, f, o = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            dh = slope[t] + dh
            dc = dh * o * (1 - squashed ** 2) + dc
            ahead[t] = np.hstack([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)])
            again += old.T @ ahead[t]
            dh, dc = ahead[t] @ way[1].T, dc * f
        flat = ahead.reshape(-1, 4 * n)
        return [x.reshape(-1, x.shape[2]).T @ flat, again, flat.sum(0)]

    def read(self, pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages filled up to equal lengths, the order that turns each one round, and which blocks are real."""
        sizes = np.array([len(p) for p in pages])
        steps = np.arange(sizes.max())[:, None]
        x = np.zeros((sizes.max(), len(pages), pages[0].shape[1]), np.float32)
        for i, p in enumerate(pages):
            x[:len(p), i] = p
        real = steps < sizes
        return x, np.where(real, sizes - 1 - steps, steps), real

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """A score for each block of each page."""
        x, turned, _ = self.read(pages)
        every = np.arange(len(pages))
        there, back = self.run(x, self.ways[0]), self.run(x[turned, every], self.ways[1])[turned, every]
        found = np.concatenate([there, back], axis=2) @ self.out[0] + self.out[1]
        return [found[:len(p), i] for i, p in enumerate(pages)]

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = STEPS, seed: int = 0) -> None:
        """Minimise the cross-entropy by Adam over random batches."""
        rng = np.random.default_rng(seed)
        weights = self.weights()
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            chosen = rng.choice(len(pages), min(BATCH, len(pages)), replace=False)
            x, turned, real = self.read([pages[i] for i in chosen])
            every, n = np.arange(len(chosen)), len(self.out[0]) // 2
            y = np.zeros(real.shape, np.float32)
            for k, i in enumerate(chosen):
                y[:len(labels[i]), k] = labels[i]
            kept: list[list] = [[], []]
            states = np.concatenate([self.run(x, self.ways[0], kept[0]), self.run(x[turned, every], self.ways[1], kept[1])[turned, every]], axis=2)
            wrong = (0.5 * np.tanh(0.5 * (states @ self.out[0] + self.out[1])) + 0.5 - y) * real / real.sum()
            slope = wrong[:, :, None] * self.out[0]
            slopes = [*self.learn(x, self.ways[0], kept[0], slope[:, :, :n]),
                      *self.learn(x[turned, every], self.ways[1], kept[1], slope[:, :, n:][turned, every]),
                      np.tensordot(wrong, states, axes=2), wrong.sum(keepdims=True).reshape(1)]
            size = max(1.0, float(np.sqrt(sum((g ** 2).sum() for g in slopes))))
            rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, g, m, s in zip(weights, slopes, mean, square):
                m += 0.1 * (g / size - m)
                s += 0.01 * ((g / size) ** 2 - s)
                w -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


# Names that pages give to the element around the main text, and to the other parts of a page.
MAIN = ("article; main; main article; div.content; div#content; div.post; div.entry-content; div.article-body; section.story; div#main div.text; "
        "div.post-body; div.page-content; article.post div.entry; div.article; section.body; div; div.container div; section")
OTHER = {
    "top": "header; div.header; div#masthead; div.top-bar; header.site-header; div.logo; div.breadcrumbs; div.notice; div.cookie-notice; div#cookie-banner; "
           "div.consent; div.alert; section.banner; dialog; div.gdpr; div.popup",
    "menu": "nav ul li; ul.menu li; div#navigation li; div.navbar; nav; div.nav ul li; div#menu li; header nav li",
    "inside": "div.ad; div.ads; div.advert; div.advertisement; div.sponsored; div.promo; aside; div.share; ul.social li; div.related li; div.newsletter; "
              "form; form.signup; div.subscribe form; figure.ad; aside.promo; div.banner",
    "after": "div.comments; section#comments; ol.comment-list li; div.comment; div.replies; div#disqus; ul.comments li; section.discussion; div.reader-comments; "
             "aside.comments; aside; div.sidebar; div#sidebar; aside.widget; div.widget-area; div.related li; div.recommended; form; form.search; div.login form",
    "end": "footer; div.footer; div#footer; footer.site-footer; div.copyright; div.legal; footer nav li; div.bottom",
}
PHRASES = ("Home; About us; Contact; Log in; Sign up for our newsletter; We use cookies to improve this site.; Accept all; Advertisement; Share this; "
           "Read more; Related articles; Privacy policy; Terms of use; All rights reserved.; Leave a comment; Reply; Search; Subscribe now")


def _path(names: str) -> tuple[str, ...]:
    return ("html", "body", *re.findall("[a-z]+[0-9]?", names))


def set_anew(texts: list[str], extra: list[str], rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """A page that holds ``texts`` as its main text in a layout drawn at random, and each block's label."""
    one_of = lambda items: items[int(rng.integers(len(items)))]
    pick = lambda names: one_of(names.split("; "))
    blocks, labels = [], []

    def other(part, most=4):
        around = _path(pick(OTHER[part]))
        if rng.random() < 0.3 and part in ("inside", "after"):
            around = (*main, *around[2:])
        text = [pick(PHRASES) if rng.random() < 0.4 else one_of(extra) for _ in range(int(rng.integers(1, most + 1)))]
        link = part == "menu" or around[-1] == "li" or rng.random() < 0.2
        leaf = ("p",) if rng.random() < 0.6 and around[-1] != "li" else (one_of(["h1", "h2", "h3"]),) if rng.random() < 0.3 else ()
        blocks.extend(Block(around + leaf, t, len(t) if link else 0) for t in text)
        labels.extend([0] * len(text))

    main = _path(pick(MAIN))
    for part in ("top", "menu", "inside"):
        if rng.random() < 0.6 or main[-1] in ("div", "section") and part == "menu":
            other(part, 8 if part == "menu" else 2)
    for i, text in enumerate(texts):
        leaf = ("h1" if rng.random() < 0.9 else "h2") if i == 0 else one_of(["p"] * 6 + ["li", "li", "h2", "blockquote", "pre"])
        blocks.append(Block((*main, *(("ul",) if leaf == "li" else ()), leaf), text, len(text) if rng.random() < 0.03 else 0))
        labels.append(1)
        if rng.random() < (0.4 if i == len(texts) - 2 else 0.15):
            other("inside", 2)
    for part in ("after", "after", "end"):
        if rng.random() < 0.6 or main[-1] in ("div", "section") and part == "end":
            other(part)
    return blocks, labels


def labelled_by_markup(blocks: list[Block]) -> np.ndarray:
    """1 for blocks inside an element that names the article, and outside menus, sidebars, footers and forms."""
    return np.array([bool(ARTICLE & {*b.path}) and not APART & {*b.path} for b in blocks], np.int64)


def trained(pages: Iterable[str], seed: int = 0, layouts: int = 5) -> Labeller:
    """A labeller fitted to pages as they are, if their markup names the article, and to their texts in new layouts."""
    rng = np.random.default_rng(seed)
    examples = []
    main, rest = [], [p for p in PHRASES.split("; ")]
    for html in pages:
        blocks = read_blocks(html)[:100]
        labels = labelled_by_markup(blocks)
        if labels.any():
            examples.append((blocks, labels))
            main.append([b.text for b, y in zip(blocks, labels) if y])
            rest += [b.text for b, y in zip(blocks, labels) if not y]
    main = main or [[" ".join(rng.choice(rest, 5)) for _ in range(6)] for _ in range(20)]
    rest += [t for texts in main for t in texts[1:3]]
    for texts in main * layouts:
        start = int(rng.integers(0, max(len(texts) - 20, 1)))
        texts = texts[start:start + int(rng.integers(1, 20))]
        if rng.random() < 0.1:
            texts = [*texts, *texts[-1:] * int(rng.integers(1, 40))]  # some pages repeat themselves
        examples.append(set_anew(texts, rest, rng))
    model = Labeller(PATH_DIMS + WORD_DIMS + 2, seed=seed)
    model.fit([vectors(b) for b, _ in examples], [np.asarray(y) for _, y in examples], seed=seed)
    return model


def main_texts(pages: list[str], model: Labeller) -> list[str]:
    """The main text of each page, one block a line."""
    blocks = [read_blocks(html) for html in pages]
    found = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))
    while order:
        fits = max(1, WIDE // len(blocks[order[-1]]))
        some, order = order[-fits:], order[:-fits]
        for i, score in zip(some, model.scores([vectors(blocks[i]) for i in some])):
            found[i] = "\n".join(b.text for b, s in zip(blocks[i], score) if s > 0)
    return found


def extract(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row of ``pages(page_id, url, html)``.

    ``text`` is the main text: character references are decoded, white space
    inside a block becomes one space, and blocks stand on lines of their own. It is
    empty for null, empty and blank pages and where no block is main text.
    Repeated rows are all returned. The network learns from ``sample_pages``
    different pages, the ones with the lowest hashes among those that have an
    ``<article>`` or ``<main>`` element, so the same pages give the same result.
    """
    html = F.col("html").cast("string")
    hashed = pages.where(html.rlike("(?i)<(article|main)[ >]")).select(html.alias("html"), F.xxhash64(html).alias("hash"))
    # Hashes are compared first, so that no more than the chosen pages come to the driver, each once.
    last = hashed.select("hash").distinct().orderBy("hash").limit(sample_pages).agg(F.max("hash")).first()[0]
    sample = hashed.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.min("html").alias("html")).orderBy("hash").collect()
    model = trained(r.html for r in sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", SLICE_BYTES):
            text = pa.array(main_texts(pc.fill_null(batch.column("html"), "").to_pylist(), model), pa.string())
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), text, pc.utf8_length(text).cast(pa.int64())],
                                  ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract(table(spark, root, "pages"))
