"""Extracts the article text of web pages with a conditional random field over their text blocks.

A page is cut into leaf blocks at block-level tags.  Each block has features of
its ancestors (tags, words of class and id) and of its text.  A linear-chain
field with the states *boilerplate* and *article* is trained on labelled pages
and decoded by Viterbi.  Labelled pages can be passed in; by default they are
composed from the page parts below, whose roles are known.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Never text of a page.
SILENT = frozenset("head title script style noscript template svg math iframe object select option textarea button canvas audio video".split())
#: A new one ends an open one of the same group.
ENDS = {"p": {"p"}, "li": {"li", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}}
#: Elements of a head; any other ends a head that wasn't closed.
HEAD = frozenset("base basefont bgsound link meta title style script noscript template".split())
#: Elements that can't stand in a button or a choice; they end one that wasn't closed.
FLOW = frozenset("article aside blockquote footer h1 h2 h3 h4 h5 h6 header main nav ol p section table ul".split())
CONTROLS = frozenset("button select option textarea".split())
#: Parts of a page; a form around one of them is no form to fill in.
PARTS = frozenset("article footer h1 header main nav section".split())
NAME_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """Text of one leaf, its ancestors' features, and how many of its characters are links."""

    path: tuple[str, ...]
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class BlockParser(HTMLParser):
    """Cuts a page into blocks; unclosed, misnested and cut-off tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.path: tuple[str, ...] = ()
        self.silent: list[str] = []
        self.links = 0
        self.fresh = True
        self.forms = 0
        #: Features of forms that hold parts of the page.
        self.wrappers: set[str] = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent == ["head"] and tag not in HEAD or self.silent and tag in FLOW and CONTROLS.issuperset(self.silent):
            self.silent.clear()
        if self.silent:
            if tag in SILENT:
                self.silent.append(tag)
            elif tag == "body":
                self.silent.clear()
            return
        if tag in SILENT:
            self.silent.append(tag)
            return
        if tag in ("a", "br") or tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.handle_data("\n")
            return
        self.fresh = True
        if tag in VOID:
            return
        if tag in ENDS or tag not in ("html", "body"):
            endable = ENDS.get(tag, {"p"})
            while self.open and self.open[-1][0] in endable:
                self.open.pop()
        names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in NAME_WORD.findall(v.lower())}
        if tag in PARTS:
            self.wrappers.update(own[0] for name, own in self.open if name == "form")
        self.forms += tag == "form"
        self.open.append((tag, (f"<form> {self.forms}" if tag == "form" else f"<{tag}>", *(f".{w}" for w in sorted(names)))))
        self.path = self.joined()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag in INLINE:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                del self.silent[len(self.silent) - 1 - self.silent[::-1].index(tag):]
            return
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.fresh = True
        self.links = 0
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                self.path = self.joined()
                break

    def joined(self) -> tuple[str, ...]:
        names = dict.fromkeys(n for _, own in self.open for n in own)
        last = self.open[-1][0] if self.open else "none"
        return (f"in {last}", *names)

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        if self.fresh or not self.blocks:
            self.blocks.append(Block(self.path))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        if self.links:
            self.blocks[-1].linked += len(data.strip())


def page_blocks(html: str | None) -> list[tuple[Block, str]]:
    """The blocks of a page that have text, with it."""
    if not html:
        return []
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    for block in parser.blocks if parser.forms else ():
        own = (n for n in block.path if n not in parser.wrappers)
        block.path = tuple(dict.fromkeys("<form>" if n.startswith("<form>") else n for n in own))
    return [(b, t) for b in parser.blocks if (t := b.text())]


def text_features(block: Block, text: str) -> tuple[str, ...]:
    """Length, links, sentence marks and signs of ownership."""
    linked = min(3, 4 * block.linked // (len(text) + 1))
    return (
        f"length {min(8, int(math.log2(len(text) + 1)))}", f"linked {linked}",
        "sentence" if text[-1] in ".!?:;\"»”" else "no sentence",
        "rights" if "©" in text else "no rights",
    )


@dataclass(frozen=True)
class BlockField:
    """Weights of a trained field: features by name, transitions between the two states."""

    weights: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, blocks: list[tuple[Block, str]], known: dict[tuple[str, ...], float]) -> list[bool]:
        """Viterbi: for each block whether it belongs to the article.  ``known`` caches path weights."""
        best, back = (0.0, 0.0), []
        (stay0, to1), (to0, stay1) = self.moves
        for k, (block, text) in enumerate(blocks):
            value = known.get(block.path)
            if value is None:
                value = known[block.path] = sum(self.weights.get(n, 0.0) for n in block.path)
            value += sum(self.weights.get(n, 0.0) for n in text_features(block, text))
            if k == 0:
                best = (0.0, value)
                continue
            a0, a1, b0, b1 = best[0] + stay0, best[1] + to0, best[0] + to1, best[1] + stay1
            back.append((a1 > a0, b1 >= b0))
            best = (max(a0, a1), max(b0, b1) + value)
        state = best[1] > best[0]
        states = [state]
        for step in reversed(back):
            state = step[state]
            states.append(state)
        return states[::-1][: len(blocks)]


def train_field(pages: list[tuple[list[tuple[Block, str]], list[bool]]], steps: int = 300) -> BlockField:
    """Fit a field to labelled pages by gradient ascent on the penalised likelihood."""
    pages = [p for p in pages if p[0]]
    names: dict[str, int] = {}
    rows = [[[names.setdefault(n, len(names)) for n in (*b.path, *text_features(b, t))] for b, t in blocks] for blocks, _ in pages]
    longest = max(map(len, rows))
    x = np.zeros((len(pages), longest, len(names)), np.float32)
    y, mask = np.zeros((len(pages), longest), np.int64), np.zeros((len(pages), longest), bool)
    for i, page in enumerate(rows):
        for k, own in enumerate(page):
            x[i, k, own] = 1
        y[i, : len(page)], mask[i, : len(page)] = pages[i][1], True
    flat = x.reshape(-1, len(names))
    w, moves = np.zeros(len(names)), np.zeros((2, 2))
    total = mask.sum()
    rate = [np.zeros(len(names)), np.zeros((2, 2))]
    pair_mask = mask[:, 1:]
    seen_moves = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pair_mask).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(steps):
        emit = np.stack([np.zeros(mask.shape), (flat @ w.astype(np.float32)).reshape(mask.shape)], axis=2)
        forward, backward = np.zeros(emit.shape), np.zeros(emit.shape)
        forward[:, 0] = emit[:, 0]
        for k in range(1, longest):
            step = np.logaddexp(forward[:, k - 1, :1] + moves[0], forward[:, k - 1, 1:] + moves[1]) + emit[:, k]
            forward[:, k] = np.where(mask[:, k, None], step, forward[:, k - 1])
        for k in range(longest - 2, -1, -1):
            after = emit[:, k + 1] + backward[:, k + 1]
            step = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
            backward[:, k] = np.where(mask[:, k + 1, None], step, 0)
        norm = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        chance = np.exp(forward[:, :, 1] + backward[:, :, 1] - norm[:, None]) * mask
        pairs = np.exp(
            forward[:, :-1, :, None] + moves + (emit + backward)[:, 1:, None, :] - norm[:, None, None, None]
        ) * pair_mask[:, :, None, None]
        slopes = (flat.T @ ((y - chance) * mask).reshape(-1) / total - 2e-4 * w, (seen_moves - pairs.sum(axis=(0, 1))) / total - 2e-4 * moves)
        for value, slope, seen in zip((w, moves), slopes, rate, strict=True):
            seen *= 0.95
            seen += 0.05 * slope**2
            value += 0.05 * slope / (np.sqrt(seen) + 1e-6)
    return BlockField({n: float(w[i]) for n, i in names.items()}, tuple(map(tuple, moves.tolist())))


#: Containers of page parts by role; ``{}`` takes the blocks.
BOILERPLATE = (
    '<nav>{}</nav>', '<nav class="menu"><ul>{}</ul></nav>', '<ul class="navigation">{}</ul>', '<div id="menu">{}</div>', '<div class="breadcrumb">{}</div>',
    '<header>{}</header>', '<div id="header">{}</div>', '<div class="banner">{}</div>', '<footer>{}</footer>', '<div id="footer">{}</div>',
    '<aside>{}</aside>', '<div class="sidebar">{}</div>', '<div class="widget">{}</div>', '<div class="related">{}</div>', '<div class="share social">{}</div>',
    '<div class="ad">{}</div>', '<div class="ads">{}</div>', '<div class="advert">{}</div>', '<div class="advertisement">{}</div>', '<div class="sponsored promo">{}</div>',
    '<div class="cookie">{}</div>', '<div class="cookie-notice">{}</div>', '<div class="notice">{}</div>', '<div class="popup modal">{}</div>', '<div class="consent">{}</div>',
    '<form>{}</form>', '<form class="newsletter subscribe">{}</form>', '<form class="search login">{}</form>',
    '<section class="comments">{}</section>', '<div id="comments">{}</div>', '<div class="comment">{}</div>', '<ol class="comment-list">{}</ol>',
)
ARTICLE = ('<article>{}</article>', '<main>{}</main>', '<div class="content">{}</div>', '<div class="article">{}</div>', '<div class="post entry">{}</div>', '<main><article>{}</article></main>', '<div id="main"><article class="post">{}</article></div>', '<section>{}</section>', '<div class="story">{}</div>')
ARTICLE_BLOCKS = ("h1", "h2", "h3", "p", "p", "p", "p", "li", "blockquote", "pre", "td", "figcaption", "div")
OTHER_BLOCKS = ("p", "li", "div", "h3", "td", "article", "h2")


def composed_pages(n: int = 500, seed: int = 11) -> list[tuple[list[tuple[Block, str]], list[bool]]]:
    """Labelled pages from known parts, with made-up words; boilerplate stands around and within articles."""
    rng = random.Random(seed)

    def words(most: int) -> str:
        count = rng.choice((1, 3, rng.randint(1, most), rng.randint(1, most)))
        return " ".join("".join(rng.choices("abcdeilmnorstu", k=rng.randint(1, 9))) for _ in range(count)) + rng.choice((".", ".", "", "!"))

    def menu() -> str:
        """Links in a container without a name."""
        tag = rng.choice(("li", "div", "p"))
        return "<div>" + "".join(f'<{tag}><a href="/x">0{words(3)}</a></{tag}>' for _ in range(rng.randint(2, 7))) + "</div>"

    def part(role: str) -> str:
        out = []
        for _ in range(rng.randint(1, 5)):
            tag = rng.choice(ARTICLE_BLOCKS if role == "1" else OTHER_BLOCKS)
            text = role + words(90 if role == "1" else 45)
            if role == "0" and rng.random() < 0.4:
                text = f'<a href="/x">{text}</a>'
            out.append(f"<{tag}>{text}</{tag}>")
        return "".join(out)

    pages = []
    for _ in range(n):
        inside = part("1")
        for _ in range(rng.choice((0, 0, 1, 2))):
            inside += rng.choice(BOILERPLATE).format(part("0")) + rng.choice(("", part("1")))
        around = [rng.choice(BOILERPLATE).format(part("0")) for _ in range(rng.randint(0, 5))]
        around += [menu() for _ in range(rng.choice((0, 0, 1)))]
        around.insert(rng.randint(0, len(around)), rng.choice(ARTICLE).format(inside))
        blocks = page_blocks("<html><body>" + "".join(around) + "</body></html>")
        # The first character of a block tells its role and is taken away again.
        labels = [t[0] == "1" for _, t in blocks]
        pages.append(([(b, t[1:] or "x") for b, t in blocks], labels))
    return pages


def extract_text(pages: DataFrame, trained: BlockField | None = None) -> DataFrame:
    """(page_id, url, text, n_chars): each page's article, blocks joined by a space.

    ``pages`` has page_id, url and html.  A NULL or empty page, and one without an
    article, has an empty text.  Nothing is cut from long pages.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained or train_field(composed_pages()))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, ...], float] = {}
        for batch in batches:
            texts = []
            for html in batch.column("html"):
                blocks = page_blocks(html.as_py())
                kept = shared.value.decode(blocks, known) if blocks else []
                texts.append(" ".join(t for (_, t), keep in zip(blocks, kept, strict=True) if keep))
                if len(known) > 100_000:
                    known.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Article text of every page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
