"""Main text of web pages: a recurrent model labels every block of a page as text or not.

A page becomes the sequence of its text blocks, each with the tags, classes and ids above it
and its words.  Both enter as hashed vectors.  A bidirectional LSTM in numpy reads the whole
sequence, so each label depends on the document around the block.  Two models are trained when
a job starts, on made-up pages whose blocks are known: one for pages whose markup names some
part, such as ``nav`` or ``comments``, and one for plain pages, which goes by wording (of English pages).
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motorpool.llm.texts import whole

PATH_SIZE, WORD_SIZE, PLAIN_WORD_SIZE, HIDDEN = 96, 16, 256, 24
TRAINING_PAGES, PLAIN_TRAINING_PAGES, ROUNDS, SEED = 2000, 1000, 10, 7

# Elements whose text runs on within the block around them.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_NEVER_TEXT = frozenset("script style template noscript".split())
# An opening tag ends an open element of these names.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_NAMES = re.compile(r"[a-z]+").findall
_MARKS = b".,:;!?()\""  # marks that don't make another word


class _Blocks(HTMLParser):
    """Collects (names above the block, its text) in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.above: Counter[str] = Counter()  # how many open elements have each name
        self.parts: list[str] = []
        self.found: list[tuple[tuple[str, ...], str]] = []
        self.silent = 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.found.append((tuple(self.above), text))
            self.parts = []

    def _leave(self, at: int) -> None:
        for tag, names in self.open[at:]:
            self.silent -= tag in _NEVER_TEXT
            for name in names:
                self.above[name] -= 1
                if not self.above[name]:
                    del self.above[name]
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.end_block()
            ends = _CLOSES.get(tag, ())
            for at in range(len(self.open) - 1, -1, -1):
                above = self.open[at][0]
                if above == "p" or above in ends:
                    self._leave(at)
                    break
                if above not in _INLINE:
                    break
        elif tag == "br":
            self.parts.append(" ")
        if tag in _VOID:
            return
        self.silent += tag in _NEVER_TEXT
        names = [tag]
        for key, value in attrs:
            if value and key in ("class", "id", "role"):
                names += _NAMES(value.lower())
        self.open.append((tag, tuple(names)))
        self.above.update(names)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._leave(at)
                break

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers read ``<![`` up to the next ``>`` as a comment, whatever it holds."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)


def page_blocks(html: str | None) -> list[tuple[tuple[str, ...], str]]:
    """The blocks of a page: the different names of tags, classes and ids above each, and its text."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


@lru_cache(maxsize=1 << 14)
def _name_vector(name: str) -> np.ndarray:
    signs = np.random.default_rng(zlib.crc32(name.encode())).integers(0, 2, PATH_SIZE)
    return (2.0 * signs - 1) / np.sqrt(PATH_SIZE)


@lru_cache(maxsize=1 << 12)
def _path_vector(names: tuple[str, ...]) -> np.ndarray:
    return np.sum([_name_vector(n) for n in set(names)], axis=0) if names else np.zeros(PATH_SIZE)


def block_vectors(blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """One row per block: its hashed path, its hashed words, and its length."""
    out = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 1), np.float32)
    for row, (names, text) in zip(out, blocks, strict=True):
        words = text.encode().split()
        places = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_SIZE
        row[:PATH_SIZE] = _path_vector(names)
        row[PATH_SIZE:-1] = np.bincount(places, minlength=WORD_SIZE) / max(1, len(words))
        row[-1] = np.log1p(len(words)) / 5
    return out


def plain_vectors(blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """One row per block of a plain page: its hashed tags, more room for its words, and its length."""
    out = np.zeros((len(blocks), PATH_SIZE + PLAIN_WORD_SIZE + 1), np.float32)
    for row, (names, text) in zip(out, blocks, strict=True):
        words = text.lower().encode().translate(None, _MARKS).split()
        places = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % PLAIN_WORD_SIZE
        row[:PATH_SIZE] = _path_vector(tuple(name for name in names if name in _PLAIN_TAGS))
        row[PATH_SIZE:-1] = np.bincount(places, minlength=PLAIN_WORD_SIZE) / max(1, len(words)) ** 0.5
        row[-1] = np.log1p(len(words)) / 5
    return out


def is_plain(blocks: list[tuple[tuple[str, ...], str]]) -> bool:
    """Whether no tag, class or id of the page names a part of it."""
    return not any(name in _TELLING for names in {names for names, _ in blocks} for name in names)


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as (place, page, feature) and which places hold a block."""
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i] = page
    return x, np.arange(len(x))[:, None] < np.array(list(map(len, pages)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, inputs: int = PATH_SIZE + WORD_SIZE + 1, hidden: int = HIDDEN, seed: int = SEED):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        bias = np.zeros(4 * hidden, np.float32)
        bias[hidden:2 * hidden] = 1
        self.hidden = hidden
        self.weights = [normal(inputs, 4 * hidden), normal(hidden, 4 * hidden), bias,
                        normal(inputs, 4 * hidden), normal(hidden, 4 * hidden), bias.copy(),
                        normal(2 * hidden, 1)[:, 0], np.zeros(1, np.float32)]

    def _read(self, x, there, wx, wh, b):
        """All states of one direction; states are carried unchanged over places without a block."""
        n, hidden = self.hidden, np.zeros((x.shape[1], self.hidden), np.float32)
        cell, steps, given = hidden, [], x @ wx + b
        for t in range(len(x)):
            gates = given[t] + hidden @ wh
            i, f, o, g = (*np.split(_sigmoid(gates[:, :3 * n]), 3, axis=1), np.tanh(gates[:, 3 * n:]))
            new = f * cell + i * g
            out = np.tanh(new)
            steps.append((i, f, o, g, cell, hidden, out))
            here = there[t][:, None]
            cell, hidden = np.where(here, new, cell), np.where(here, o * out, hidden)
        states = [s[5] for s in steps[1:]] + [hidden]
        return np.stack(states), steps

    def _both(self, x, there):
        ahead, ahead_steps = self._read(x, there, *self.weights[:3])
        back, back_steps = self._read(x[::-1], there[::-1], *self.weights[3:6])
        return np.concatenate([ahead, back[::-1]], axis=2), ahead_steps, back_steps

    def scores(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The probability of each block of each page to be main text."""
        x, there = _padded(pages)
        states, _, _ = self._both(x, there)
        out = _sigmoid(states @ self.weights[6] + self.weights[7])
        return [out[:len(page), i] for i, page in enumerate(pages)]

    def _learn_direction(self, x, there, steps, error, wh):
        n = self.hidden
        d_wx, d_wh, d_b = np.zeros((x.shape[2], 4 * n)), np.zeros_like(wh), np.zeros(4 * n)
        d_hidden = d_cell = np.zeros((x.shape[1], n), np.float32)
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, cell, hidden, out = steps[t]
            here = there[t][:, None]
            d_hidden = d_hidden + error[t]
            d_h = np.where(here, d_hidden, 0)
            d_new = np.where(here, d_cell, 0) + d_h * o * (1 - out * out)
            d_gates = np.concatenate([d_new * g * i * (1 - i), d_new * cell * f * (1 - f), d_h * out * o * (1 - o),
                                      d_new * i * (1 - g * g)], axis=1)
            d_wx += x[t].T @ d_gates
            d_wh += hidden.T @ d_gates
            d_b += d_gates.sum(axis=0)
            d_hidden = np.where(here, d_gates @ wh.T, d_hidden)
            d_cell = np.where(here, d_new * f, d_cell)
        return [d_wx, d_wh, d_b]

    def slopes(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> list[np.ndarray]:
        """The gradient of the mean log loss with respect to each weight."""
        x, there = _padded(pages)
        states, ahead, back = self._both(x, there)
        wanted = _padded([label[:, None] for label in labels])[0][:, :, 0]
        error = (_sigmoid(states @ self.weights[6] + self.weights[7]) - wanted) * there / there.sum()
        spread = error[:, :, None] * self.weights[6]
        n = self.hidden
        return [*self._learn_direction(x, there, ahead, spread[:, :, :n], self.weights[1]),
                *self._learn_direction(x[::-1], there[::-1], back, spread[::-1, :, n:], self.weights[4]),
                np.einsum("tps,tp->s", states, error), np.array([error.sum()])]

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int, seed: int = SEED) -> None:
        """Adam over small groups of pages, with steps that shrink to nothing."""
        rng, step = np.random.default_rng(seed), 0
        steps = rounds * -(-len(pages) // 32)
        first, second = ([np.zeros(w.shape) for w in self.weights] for _ in range(2))
        for _ in range(rounds):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), 32):
                step += 1
                group = order[at:at + 32]
                slopes = self.slopes([pages[i] for i in group], [labels[i] for i in group])
                for w, m, v, slope in zip(self.weights, first, second, slopes, strict=True):
                    m += 0.1 * (slope - m)
                    v += 0.01 * (slope * slope - v)
                    w -= 0.01 * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)


# What the made-up training pages call the parts around and inside an article.
_AROUND_TAGS = "nav header footer aside form menu dialog".split()
_AROUND_NAMES = (
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disclaimer discussion footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promotion recommended related replies respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe tags toolbar topbar widget").split()
_ARTICLE_TAGS = "article main section".split()
_ARTICLE_NAMES = "article body content entry main page post story text".split()
_TELLING = {*_AROUND_TAGS, *_AROUND_NAMES, *_ARTICLE_TAGS, *_ARTICLE_NAMES} - {"body"}
# The tags that say something about a block of a plain page.
_PLAIN_TAGS = frozenset("title h1 h2 h3 p ul li a blockquote pre table td figcaption".split())
# What the parts around an article say, by kind, and common words of prose.  Plain training pages
# mix them with invented words.
_AROUND_WORDS = [kind.split() for kind in (
    "home about us contact products services blog news login sign in register account help faq categories archive menu "
    "search sitemap events careers shop",
    "we use cookies to improve your experience accept all reject settings privacy policy consent this site uses agree "
    "preferences by continuing you",
    "reply says comment comments leave a thanks great post i agree ago posted by like report nice article days",
    "subscribe to our newsletter enter your email address sign up weekly updates inbox free join",
    "copyright all rights reserved terms of use privacy policy imprint contact powered by legal",
    "sponsored advertisement buy now sale off save deal shop free shipping best price click here offer",
    "share tweet facebook follow us related posts read more next previous popular recommended you may also like tags")]
_PROSE_WORDS = (
    "the of and to in a is was that it for on with as at by from were their which had has this be are an or its not but "
    "after when more than into been who one two years first during between").split()


class _PageMaker:
    """Made-up pages with the label of every block."""

    def __init__(self, seed: int, plain: bool = False):
        self.rng = np.random.default_rng(seed)
        self.plain = plain

    def one(self, names: list[str]) -> str:
        return names[self.rng.integers(len(names))]

    def chance(self, share: float) -> bool:
        return self.rng.random() < share

    def text(self, least: int, most: int, known: list[str] | None = None, share: float = 0.0) -> str:
        """Invented words; on a plain page a ``share`` of them is replaced by ``known`` ones."""
        letters = self.rng.integers(97, 123, (self.rng.integers(least, most + 1), 5), dtype=np.uint8)
        words = [bytes(w[:2 + w[0] % 4]).decode() for w in letters]
        if self.plain and known:
            words = [self.one(known) if self.chance(share) else w for w in words]
        return " ".join(words)

    def element(self, tag: str, inside: str, name: str = "") -> str:
        if self.plain:
            tag, name = "div" if tag in _TELLING else tag, ""
        key = "id" if self.chance(0.3) else "class"
        return f'<{tag} {key}="{name}">{inside}</{tag}>' if name else f"<{tag}>{inside}</{tag}>"

    def around(self) -> str:
        """A part that is not main text; its blocks carry the mark ``0``."""
        known = self.one(_AROUND_WORDS) if self.plain else None
        block = lambda: "0 " + self.text(1, 40 if self.chance(0.3) else 10, known, 0.8)
        inner = self.one(["ul", "div", "p", "h3", "plain", "article"])
        if inner == "plain":
            inside = block()
        elif inner == "ul":
            inside = "<ul>" + "".join(f'<li><a href="/">{block()}</a></li>' for _ in range(self.rng.integers(1, 8))) + "</ul>"
        else:
            inside = "".join(self.element(inner, self.element("p", block())) for _ in range(self.rng.integers(1, 4)))
        if self.chance(0.5):
            return self.element(self.one(_AROUND_TAGS), inside, self.one(["", self.one(_AROUND_NAMES)]))
        name = self.one(_AROUND_NAMES) + (" " + self.one(["box", "left", "top", "wrap", "inner"]) if self.chance(0.3) else "")
        return self.element(self.one(["div", "section", "p" if inner == "plain" else "div"]), inside, name)

    def article(self) -> str:
        parts = ["<h1>1 " + self.text(1, 14) + "</h1>"] if self.chance(0.9) else []
        for _ in range(self.rng.integers(1, 25)):
            tag = self.one(["p"] * 12 + ["h2", "h3", "ul", "blockquote", "pre", "div", "table", "figcaption"])
            text = "1 " + self.text(1, 60 if self.chance(0.6) else 6, _PROSE_WORDS, 0.5)
            if tag == "ul":
                parts.append(f"<ul><li>{text}</li><li>1 {self.text(1, 12)}</li></ul>")
            elif tag == "table":
                parts.append(f"<table><tr><td>{text}</td><td>1 {self.text(1, 4)}</td></tr></table>")
            else:
                unclosed = tag == "p" and self.chance(0.1)
                parts.append(f"<{tag}>" + (f"<b>{text}<br>" if unclosed else f"{text}</{tag}>"))
            if self.chance(0.04):
                parts.append(self.around())
        inside = "".join(parts)
        if self.chance(0.75):
            name = self.one(_ARTICLE_NAMES) if self.chance(0.4) else ""
            return self.element(self.one(_ARTICLE_TAGS), inside, name)
        return self.element("div", inside, self.one(_ARTICLE_NAMES))

    def page(self) -> str:
        some = lambda most: "".join(self.around() for _ in range(self.rng.integers(0, most + 1)))
        body = some(4) + (self.article() if self.chance(0.97) else "") + some(4)
        for _ in range(self.rng.integers(0, 3)):
            body = self.element(self.one(["div", "main"]), body, self.one(["", "wrapper", "container", "site", "page"]))
        return f"<html><head><title>0 {self.text(1, 12)}</title></head><body>{body}</body></html>"


def labelled_pages(count: int, seed: int, plain: bool = False) -> Iterator[tuple[list[tuple[tuple[str, ...], str]], np.ndarray]]:
    """Blocks and labels of made-up pages; the mark that carries a label is cut off its text."""
    maker = _PageMaker(seed, plain)
    for _ in range(count):
        blocks = page_blocks(maker.page())
        yield [(names, text[2:]) for names, text in blocks], np.array([float(text[0]) for _, text in blocks], np.float32)


@lru_cache(maxsize=4)
def trained_labeller(plain: bool = False, pages: int = TRAINING_PAGES, rounds: int = ROUNDS, seed: int = SEED) -> BlockLabeller:
    """The labeller of named or ``plain`` pages after training; equal arguments give the same model."""
    known = [(blocks, labels) for blocks, labels in labelled_pages(pages, seed, plain) if blocks]
    vectors = [(plain_vectors if plain else block_vectors)(blocks) for blocks, _ in known]
    labeller = BlockLabeller(vectors[0].shape[1], seed=seed)
    labeller.train(vectors, [labels for _, labels in known], rounds, seed)
    return labeller


class _Extraction:
    """The task-side step."""

    def __init__(self, named: BlockLabeller, plain: BlockLabeller, pages_at_once: int = 256):
        self.named, self.plain, self.pages_at_once = named, plain, pages_at_once

    def texts(self, pages: list[str | None]) -> list[str]:
        blocks = [page_blocks(html) for html in pages]
        out = [""] * len(pages)
        order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
        plain = {i for i in order if is_plain(blocks[i])}
        for labeller, vectors, kind in ((self.named, block_vectors, [i for i in order if i not in plain]),
                                        (self.plain, plain_vectors, [i for i in order if i in plain])):
            for at in range(0, len(kind), 64):
                group = kind[at:at + 64]
                scores = labeller.scores([vectors(blocks[i]) for i in group])
                for i, page in zip(group, scores, strict=True):
                    out[i] = "\n\n".join(text for (_, text), p in zip(blocks[i], page, strict=True) if p > 0.5)
        return out

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, self.pages_at_once):
                part = batch.slice(first, self.pages_at_once)
                texts = pa.array(self.texts(part.column("html").to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], [*part.schema.names[:-1], "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text``, with the blocks of main text in page order.

    White space within a block becomes one space; blocks are joined by an empty line.  A null
    or empty page, or one without main text, has an empty text.  Repeated rows give equal
    texts; other columns are ignored.
    """
    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", whole("html").alias("html")).mapInArrow(
        _Extraction(trained_labeller(), trained_labeller(plain=True, pages=PLAIN_TRAINING_PAGES)), f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
