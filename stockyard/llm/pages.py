"""Extract the main text of web pages with a conditional random field over the leaf blocks of the page's DOM.

A page becomes a sequence of blocks: runs of text between the borders of block elements. Each block is described by
the tags and class names around it and by its text. A linear-chain model, trained on labelled pages, decides which
blocks belong to the article; the most likely labelling of the whole sequence is found by the Viterbi method.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.texts import with_rows
from stockyard.sources.tables import read_table

# Elements that do not end a run of text; all others do.
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr input link meta param source track wbr img".split())
# Their content is no text of the page.
UNSHOWN = frozenset("script style noscript template iframe svg textarea select title".split())
# Elements that close themselves when one of the listed elements begins.
CLOSED_BY = {
    "p": frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                   "nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"]),
}
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
MARKED = "data-main"
TRAINING_PAGES, TRAINING_STEPS = 150, 150


@dataclass
class Block:
    text: str
    around: tuple[tuple[str, str], ...]  # (tag, attributes) of each element around the text, outermost first
    linked: int  # characters inside links


def leaf_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in reading order, with character references decoded and white space made single."""
    page = page or ""
    blocks: list[Block] = []
    around: list[tuple[str, str]] = []
    parts: list[str] = []
    linked, link_from, position = 0, None, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(around), linked))
        parts.clear()
        linked = 0

    while True:
        found = MARKUP.search(page, position)
        piece = page[position:found.start() if found else len(page)]
        if piece:
            parts.append(piece)
            linked += len(piece) * (link_from is not None)
        if not found:
            break
        position = found.end()
        if not found[2]:
            continue
        closing, tag = found[1], found[2].lower()
        if tag == "a":
            link_from = None if closing else position
        elif tag in UNSHOWN:
            if not closing and not found[3].endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, position)
                position = end.end() if end else len(page)
        elif tag not in INLINE:
            end_block()
            link_from = None
            if closing:
                if any(x[0] == tag for x in around):
                    while around.pop()[0] != tag:
                        pass
            elif tag not in VOID:
                while around and tag in CLOSED_BY.get(around[-1][0], ()):
                    around.pop()
                around.append((tag, found[3]))
    end_block()
    return blocks


def element_features(tag: str, attributes: str) -> list[str]:
    """The tag, and the words of its class, id and role."""
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
    return [f"in {tag}", *{f"name {x}" for x in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())}]


def text_features(block: Block) -> list[str]:
    """Length, links and form of a block's text."""
    size, text = len(block.text), block.text
    return [f"tag {block.around[-1][0] if block.around else ''}", f"size {min(size, 999).bit_length() // 2}",
            f"links {min(4, 4 * block.linked // size)}", f"sentence {text[-1] in '.!?'}", f"rights {text[0] in '©®'}"]


class BlockLabeller:
    """A linear-chain conditional random field with two labels: 0 for page furniture, 1 for the article."""

    def __init__(self, weights: dict[str, tuple[float, float]], steps: list[list[float]]):
        self.weights, self.steps = weights, steps

    @staticmethod
    def features(block: Block, known: dict) -> list[str]:
        found = set(text_features(block))
        for element in block.around:
            if element not in known:
                if len(known) > 10_000:
                    known.clear()
                known[element] = element_features(*element)
            found.update(known[element])
        return list(found)

    def label(self, blocks: list[Block], known: dict) -> list[int]:
        """Viterbi: the most likely labels of a whole page."""
        none, (s00, s01), (s10, s11) = (0.0, 0.0), *self.steps
        back: list[tuple[int, int]] = []
        a = b = 0.0
        for block in blocks:
            own = [self.weights.get(x, none) for x in self.features(block, known)]
            came_a, came_b = a + s00 < b + s10, a + s01 < b + s11
            a, b = (max(a + s00, b + s10) + sum(x[0] for x in own), max(a + s01, b + s11) + sum(x[1] for x in own))
            back.append((int(came_a), int(came_b)))
        labels = [int(b > a)]
        for step in reversed(back[1:]):
            labels.append(step[labels[-1]])
        return labels[::-1][:len(blocks)]

    @classmethod
    def train(cls, pages: Iterable[tuple[list[Block], list[int]]], steps: int = TRAINING_STEPS) -> BlockLabeller:
        """Maximise the likelihood of the labels by gradient ascent; expectations come from forward and backward sums."""
        pages = [x for x in pages if x[0]]
        known: dict = {}
        described = [[cls.features(x, known) for x in blocks] for blocks, _ in pages]
        names = sorted({x for page in described for block in page for x in block})
        number = {x: i for i, x in enumerate(names)}
        longest = max(len(x) for x in described)
        shape = (len(pages), longest)
        features = np.zeros((*shape, len(names)), dtype=np.float32)
        labels, present = np.zeros(shape, dtype=int), np.zeros(shape, dtype=bool)
        for i, (page, (_, own)) in enumerate(zip(described, pages)):
            labels[i, :len(own)], present[i, :len(own)] = own, True
            for j, block in enumerate(page):
                features[i, j, [number[x] for x in block]] = 1
        weights, chain = np.zeros((len(names), 2)), np.zeros((2, 2))
        squares, chain_squares = np.full_like(weights, 1e-6), np.full_like(chain, 1e-6)
        truth = np.eye(2)[labels] * present[..., None]
        pairs = present[:, 1:] & present[:, :-1]
        true_chain = np.einsum("ija,ijb,ij->ab", truth[:, :-1], truth[:, 1:], pairs)
        flat = features.reshape(-1, len(names))
        for _ in range(steps):
            scores = (flat @ weights).reshape(*shape, 2)
            forward, backward = np.zeros((*shape, 2)), np.zeros((*shape, 2))
            forward[:, 0] = scores[:, 0]
            for j in range(1, longest):
                move = np.logaddexp.reduce(forward[:, j - 1, :, None] + chain, axis=1) + scores[:, j]
                forward[:, j] = np.where(present[:, j, None], move, forward[:, j - 1])
            for j in range(longest - 2, -1, -1):
                move = np.logaddexp.reduce(chain + (scores[:, j + 1] + backward[:, j + 1])[:, None, :], axis=2)
                backward[:, j] = np.where(present[:, j + 1, None], move, 0.0)
            total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
            likely = np.exp(forward + backward - total) * present[..., None]
            both = np.exp(forward[:, :-1, :, None] + chain + (scores + backward)[:, 1:, None, :] - total[..., None])
            slope = flat.T @ (truth - likely).reshape(-1, 2) - 0.05 * weights
            chain_slope = true_chain - (both * pairs[..., None, None]).sum(axis=(0, 1)) - 0.05 * chain
            squares += slope ** 2
            chain_squares += chain_slope ** 2
            weights += 0.5 * slope / np.sqrt(squares)
            chain += 0.5 * chain_slope / np.sqrt(chain_squares)
        return cls({x: (float(weights[i, 0]), float(weights[i, 1])) for x, i in number.items()}, chain.tolist())


def labelled_pages(count: int = TRAINING_PAGES, seed: int = 7) -> Iterator[str]:
    """Pages in common layouts, made up for training; elements of the article carry the attribute ``data-main``."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeiou bcdfghklmnprstvw".replace(" ", "")) for _ in range(draw.randint(2, 9)))
    words = lambda low, high: " ".join(word() for _ in range(draw.randint(low, high)))
    sentence = lambda low, high: words(low, high).capitalize() + draw.choice([".", ".", ".", "!", "?", "", "..."])
    links = lambda: "".join(f'<li><a href="/{word()}">{words(1, 2)}</a></li>' for _ in range(draw.randint(2, 8)))
    either = lambda *choices: draw.choice(choices)

    def furniture(names: str, tags: str = "div section aside") -> str:
        tag, name = draw.choice(tags.split()), draw.choice(names.split())
        inner = either(sentence(2, 40), f"<p>{sentence(2, 30)}</p>", f"<ul>{links()}</ul>",
                       f"<h3>{words(1, 3)}</h3><p>{sentence(4, 30)}</p>", f"<p>{sentence(3, 20)}</p><p>{sentence(3, 20)}</p>")
        return f'<{tag} {either("class", "id")}="{name}">{inner}</{tag}>'

    def article() -> str:
        mark, parts = MARKED, []
        if draw.random() < 0.8:
            parts.append(f"<h1 {mark}>{words(1, 9).capitalize()}</h1>")
        for _ in range(draw.randint(1, 9)):
            kind = draw.random()
            if kind < 0.75:
                parts.append(f"<p {mark}>{either('', '<b>')}{sentence(1, 80)}{either('', '', '<br>')}{either('</p>', '')}")
            elif kind < 0.85:
                parts.append(f"<h2 {mark}>{words(1, 6)}</h2>")
            elif kind < 0.95:
                parts.append(f"<ul {mark}><li>{sentence(2, 15)}</li><li>{sentence(2, 15)}</li></ul>")
            else:
                parts.append(furniture("ad ads advert advertisement share related newsletter promo"))
        if draw.random() < 0.3:
            parts.append(furniture("comments comment reader-comments responses discussion", "div section"))
        body = "".join(parts)
        return either(f"<article>{body}</article>", f"<article>{body}</article>", f"<main><article>{body}</article></main>",
                      f"<main>{body}</main>", f'<div class="{either("content", "post", "entry", "article body", "story")}">{body}</div>')

    for _ in range(count):
        before = [f"<nav><ul>{links()}</ul></nav>", f"<header>{either(words(1, 4), f'<h1>{words(1, 3)}</h1><p>{sentence(2, 8)}</p>')}</header>",
                  furniture("ad ads advert advertisement banner sponsored"), furniture("cookie cookies consent notice alert gdpr"),
                  furniture("menu nav navbar breadcrumbs topbar"), f"<form><label>{words(1, 3)}</label><input><button>{word()}</button></form>"]
        after = [f"<aside>{either(f'<ul>{links()}</ul>', f'<p>{sentence(3, 25)}</p>')}</aside>", furniture("sidebar related widget popular"),
                 furniture("comments comment reader-comments responses", "div section"), furniture("newsletter subscribe signup login", "form div"),
                 f"<footer>{either('&copy; ', '')}{sentence(2, 25)}</footer>", furniture("footer copyright legal disclaimer"),
                 furniture("ad ads advert advertisement")]
        pick = lambda parts: "".join(draw.sample(parts, draw.randint(0, 4)))
        yield f"<html><head><title>{words(1, 5)}</title></head><body>{pick(before)}{article()}{pick(after)}</body></html>"


def read_labels(page: str) -> tuple[list[Block], list[int]]:
    """Blocks of a labelled page without the marks, and a label for each."""
    blocks, labels = leaf_blocks(page), []
    for block in blocks:
        labels.append(int(any(MARKED in attributes for _, attributes in block.around)))
        block.around = tuple((tag, attributes.replace(MARKED, "")) for tag, attributes in block.around)
    return blocks, labels


def extract_main_text(pages: DataFrame, labeller: BlockLabeller, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text``: the article's blocks in page order, joined by one space.

    A NULL, empty or text-free page gives an empty text; ids and addresses pass through unchanged, NULL included.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            texts = []
            for page in batch["html"].to_pylist():
                blocks = leaf_blocks(page)
                texts.append(" ".join(x.text for x, main in zip(blocks, labeller.label(blocks, known)) if main))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
            .mapInArrow(with_rows(extract), "page_id bigint, url string, text string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every crawled page, and its length in characters."""
    labeller = BlockLabeller.train(map(read_labels, labelled_pages()))
    return (extract_main_text(read_table(spark, root, "pages"), labeller)
            .withColumn("n_chars", F.length("text").cast("long")))
