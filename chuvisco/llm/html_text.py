"""Main text of web pages by a conditional random field over their text blocks.

A page is read into leaf blocks: the text between one block-level tag and the
next, with the tags, classes and roles that it lies in.  A linear-chain
conditional random field, trained on labelled pages, then decides by Viterbi
which blocks are main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chuvisco.llm.page_layouts import LABEL, labelled_pages

INLINE_TAGS = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q
    s samp small span strike strong sub sup time tt u var wbr""".split())
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN_TAGS = frozenset("head script style noscript template title textarea select option button svg object".split())
CLOSED_BY_ITSELF = frozenset("p li dt dd td th tr option".split())
CLOSES_PARAGRAPH = frozenset("""address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6
    header hr main nav ol p pre section table ul""".split())
NAME_WORD = re.compile("[a-z]+")
STEPS = 200


@dataclass
class Block:
    """A text block, the features of what it lies in, and its label where it has one."""

    text: str
    features: list[str]
    label: int | None = None


class BlockReader(HTMLParser):
    """Collects the leaf blocks of one page in order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[str], int | None]] = []
        self.unseen = 0
        self.parts: list[str] = []
        self.linked = self.in_link = 0
        self.blocks: list[Block] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            label = next((label for _, _, label in reversed(self.open) if label is not None), None)
            self.blocks.append(Block(text, self._features(text), label))
        self.parts, self.linked = [], 0

    def _features(self, text: str) -> list[str]:
        around = {f"in {tag}" for tag, _, _ in self.open} | {f"named {w}" for _, words, _ in self.open for w in words}
        around |= {f"size {min(4, len(text).bit_length() // 2)}", f"linked {round(2 * self.linked / len(text))}"}
        around.add("sentence" if text[-1] in ".!?" else "no sentence")
        if self.open:
            around.add(f"directly in {self.open[-1][0]}")
        return sorted(around)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in INLINE_TAGS:
            self.in_link += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        if tag in CLOSES_PARAGRAPH and self.open and self.open[-1][0] == "p":
            self._close("p")
        elif tag in CLOSED_BY_ITSELF and self.open and self.open[-1][0] == tag:
            self._close(tag)
        if tag in EMPTY_TAGS:
            return
        found = dict(attributes)
        names = " ".join(found.get(key) or "" for key in ("class", "id", "role")).lower()
        label = found.get(LABEL)
        self.open.append((tag, NAME_WORD.findall(names), int(label) if label in ("0", "1") else None))
        self.unseen += tag in UNSEEN_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            self.in_link = max(0, self.in_link - (tag == "a"))
            return
        self.end_block()
        if any(tag == name for name, _, _ in self.open):
            self._close(tag)

    def _close(self, tag: str) -> None:
        while self.open:
            name = self.open.pop()[0]
            self.unseen -= name in UNSEEN_TAGS
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) * bool(self.in_link)


def page_blocks(html: str | None) -> list[Block]:
    """Leaf blocks of a page, broken markup included; none for null or empty pages."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


@dataclass(frozen=True)
class BlockTagger:
    """Weights of a conditional random field with two labels: 0 around, 1 main text."""

    features: dict[str, np.ndarray]
    moves: np.ndarray

    @classmethod
    def train(cls, pages: list[list[Block]], steps: int = STEPS, decay: float = 1e-3) -> BlockTagger:
        """Maximise the labels' penalised log-likelihood by gradient steps over all pages at once."""
        pages = [page for page in pages if page]
        names = {name: i for i, name in enumerate(sorted({f for page in pages for b in page for f in b.features}))}
        longest = max(map(len, pages))
        present = np.zeros((len(pages), longest, len(names)), dtype=np.float32)
        real, labels = np.zeros((len(pages), longest), dtype=bool), np.zeros((len(pages), longest), dtype=int)
        for i, page in enumerate(pages):
            for j, block in enumerate(page):
                present[i, j, [names[f] for f in block.features]] = 1
                real[i, j], labels[i, j] = True, block.label or 0
        truth = np.eye(2)[labels] * real[..., None]
        flat = present.reshape(-1, len(names))
        true_moves = np.einsum("pta,ptb->ab", truth[:, :-1], truth[:, 1:])
        weights, moves = np.zeros((len(names), 2)), np.zeros((2, 2))
        speed = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
        for _ in range(steps):
            states, expected_moves = _expectations((flat @ weights.astype(np.float32)).reshape(truth.shape), moves, real)
            missed = (truth - states).astype(np.float32).reshape(-1, 2)
            for values, slope, seen in ((weights, (flat.T @ missed).astype(np.float64), speed[0]),
                                        (moves, true_moves - expected_moves, speed[1])):
                slope = slope - decay * len(pages) * values
                seen += slope**2
                values += 0.5 * slope / np.sqrt(seen)
        return cls({name: weights[i] for name, i in names.items()}, moves)

    def decode(self, page: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks."""
        if not page:
            return []
        scores = [sum((self.features[f] for f in block.features if f in self.features), np.zeros(2)) for block in page]
        best, came_from = scores[0], []
        for score in scores[1:]:
            paths = best[:, None] + self.moves
            came_from.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + score
        labels = [int(best.argmax())]
        for previous in reversed(came_from):
            labels.append(int(previous[labels[-1]]))
        return labels[::-1]


def _expectations(scores: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every block and expected label moves, by the forward-backward recursions."""
    pages, longest, _ = scores.shape
    forward, backward = np.zeros_like(scores, dtype=float), np.zeros_like(scores, dtype=float)
    forward[:, 0] = scores[:, 0]
    for t in range(1, longest):
        step = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + scores[:, t]
        forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
    for t in range(longest - 2, -1, -1):
        step = np.logaddexp.reduce(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
        backward[:, t] = np.where(real[:, t + 1, None], step, 0)
    total = np.logaddexp.reduce(forward[:, -1], axis=1)
    states = np.exp(forward + backward - total[:, None, None]) * real[..., None]
    pairs = forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
    return states, (np.exp(np.minimum(pairs, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1))


def main_text(html: str | None, tagger: BlockTagger) -> str:
    """Main blocks in page order, an empty line between them."""
    blocks = page_blocks(html)
    return "\n\n".join(b.text for b, label in zip(blocks, tagger.decode(blocks), strict=True) if label)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; null or empty html gives empty text."""
    tagger = BlockTagger.train([page_blocks(page) for page in labelled_pages()])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, tagger) for html in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": list(map(len, texts))})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")
