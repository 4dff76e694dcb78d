"""Main text of web pages: a linear-chain conditional random field over blocks.

A page is cut into leaf blocks, the stretches of text between block-level tags.
Each block has features from its ancestors (tags, words of their classes and
ids) and from its text (length, links, punctuation). The field is trained on
labelled pages and labels the blocks of a page jointly, by Viterbi's algorithm,
as article or not. Scripts, styles, comments in the markup and the page's head
hold no text.

Inside a block, white space becomes one space; article blocks are joined by a
line feed, in page order. Null and empty pages, and pages without an article,
give an empty text. Unclosed and stray tags are tolerated. Repeated rows give
repeated results.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.labelled_pages import labelled_pages
from flowsieve.llm.setup import prepare

#: Tags that stand within a line of text and don't end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub "
                   "sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
UNSEEN = frozenset("script style title textarea template iframe noembed noframes".split())
#: An open element of the first kind ends where one of the second kind begins.
ENDED_BY_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
                    "tr": {"tr"}, "option": {"option"}}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+>|[^>]*+(?:>|\Z))""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/>]|$)|display\s*:\s*none""", re.I)
_PART = re.compile(r"[a-z]+")

Block = tuple[str, tuple[str, ...]]


def _marks(tag: str, attributes: str) -> tuple[str, ...]:
    marks = [f"in {tag}"]
    if len(attributes) > 1:
        for found in _NAMES.findall(attributes):
            marks += [f"named {part.rstrip('s')}" for part in _PART.findall("".join(found).lower())]
        if _HIDDEN.search(attributes):
            marks.append("hidden")
    return tuple(marks)


def leaf_blocks(page: str) -> list[Block]:
    """Text and features of each block with text, in page order."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, frozenset[str]]] = []  # with the marks of all that they stand in
    times_open: Counter[str] = Counter()
    pieces: list[str] = []
    linked = at = 0
    in_link = False

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            n = len(text)
            marks = set(open_tags[-1][1]) if open_tags else set()
            marks.add(f"block {open_tags[-1][0]}" if open_tags else "block none")
            marks.add(f"length {0 if n < 20 else 1 if n < 60 else 2 if n < 200 else 3}")
            if 2 * linked > n:
                marks.add("mostly links")
            marks.add("sentence" if text[-1] in ".!?:\"'”…" else "no sentence")
            if "©" in text:
                marks.add("copyright")
            blocks.append((text, tuple(marks)))
        pieces.clear()
        linked = 0

    end = len(page)
    while at < end:
        found = _TAG.search(page, at)
        text = page[at:found.start() if found else end]
        if text:
            pieces.append(text)
            linked += len(text) * in_link
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        closing, tag, attributes = found[1], found[2].lower(), found[3]
        if tag in INLINE:
            in_link = not closing if tag == "a" else in_link
            if tag == "br":
                pieces.append(" ")
            continue
        finish()
        in_link = False
        if closing:
            while times_open[tag]:
                ended = open_tags.pop()[0]
                times_open[ended] -= 1
                if ended == tag:
                    break
        elif tag in UNSEEN:
            stop = re.compile(f"</{tag}", re.I).search(page, at)
            at = stop.start() if stop else end
        elif tag not in VOID:
            if open_tags and (open_tags[-1][0] == "p" or tag in ENDED_BY_SIBLING.get(open_tags[-1][0], ())):
                times_open[open_tags.pop()[0]] -= 1
            if tag == "body" and open_tags and open_tags[-1][0] == "head":
                times_open[open_tags.pop()[0]] -= 1
            own, around = frozenset(_marks(tag, attributes)), open_tags[-1][1] if open_tags else frozenset()
            open_tags.append((tag, around if own <= around else around | own))
            times_open[tag] += 1
    finish()
    return blocks


class ChainField:
    """Conditional random field with two labels: weights of features for label 1, and of label pairs."""

    def __init__(self, weights: dict[str, float], pairs: list[list[float]]):
        self.weights, self.pairs = weights, pairs

    @classmethod
    def train(cls, pages: list[tuple[list[tuple[str, ...]], list[int]]], rounds: int = 80, decay: float = 1e-3) -> ChainField:
        """Gradient ascent on the log likelihood of the labels, with a step size for each weight."""
        names = sorted({mark for marks, _ in pages for own in marks for mark in own})
        number = {name: i for i, name in enumerate(names)}
        pages = [(np.array([np.bincount([number[m] for m in own], minlength=len(names)) for own in marks], float), np.array(labels))
                 for marks, labels in pages if labels]
        weights, pairs = np.zeros(len(names)), np.zeros((2, 2))
        steps = [np.full(weights.shape, 1e-6), np.full(pairs.shape, 1e-6)]
        for _ in range(rounds):
            slope, pair_slope = -decay * weights * len(pages), -decay * pairs * len(pages)
            for features, labels in pages:
                scores = np.stack((np.zeros(len(labels)), features @ weights), axis=1)
                ahead, behind = scores.copy(), np.zeros_like(scores)
                for i in range(1, len(labels)):
                    ahead[i] += np.logaddexp(ahead[i - 1, 0] + pairs[0], ahead[i - 1, 1] + pairs[1])
                for i in range(len(labels) - 2, -1, -1):
                    onward = pairs + scores[i + 1] + behind[i + 1]
                    behind[i] = np.logaddexp(onward[:, 0], onward[:, 1])
                total = np.logaddexp(*ahead[-1])
                slope += (labels - np.exp(ahead[:, 1] + behind[:, 1] - total)) @ features
                joint = ahead[:-1, :, None] + pairs + (scores + behind)[1:, None, :] - total
                pair_slope += np.bincount(2 * labels[:-1] + labels[1:], minlength=4).reshape(2, 2) - np.exp(joint).sum(axis=0)
            for value, change, step in zip((weights, pairs), (slope, pair_slope), steps):
                step += change ** 2
                value += 0.5 * change / np.sqrt(step)
        return cls(dict(zip(names, weights.tolist())), pairs.tolist())

    def label(self, marks: list[tuple[str, ...]]) -> list[int]:
        """The most probable labels of a page's blocks."""
        (stay, enter), (leave, go_on) = self.pairs
        off, on, origins = 0.0, 0.0, []
        for i, own in enumerate(marks):
            score = sum(self.weights.get(mark, 0.0) for mark in own)
            if i:
                origins.append((off + stay < on + leave, off + enter < on + go_on))
                off, on = max(off + stay, on + leave), max(off + enter, on + go_on) + score
            else:
                on = score
        labels = [int(on > off)] if marks else []
        for origin in reversed(origins):
            labels.append(int(origin[labels[-1]]))
        return labels[::-1]


def train_extractor(pages: list[tuple[str, set[str]]]) -> ChainField:
    """Train on pages given as HTML and the texts of their article's blocks."""
    examples = []
    for page, main in pages:
        blocks = leaf_blocks(page)
        examples.append(([marks for _, marks in blocks], [int(text in main) for text, _ in blocks]))
    return ChainField.train(examples)


@lru_cache(maxsize=1)
def standard_extractor() -> ChainField:
    return train_extractor(labelled_pages())


def extract(page: str | None, field: ChainField) -> str:
    blocks = leaf_blocks(page or "")
    labels = field.label([marks for _, marks in blocks])
    return "\n".join(text for (text, _), label in zip(blocks, labels) if label)


def extract_main_text(pages: DataFrame, field: ChainField | None = None) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to pages with a column ``html``, which is dropped."""
    prepare(pages)
    shared = pages.sparkSession.sparkContext.broadcast(field or standard_extractor())

    @F.pandas_udf("string")
    def main(page: pd.Series) -> pd.Series:
        return page.map(lambda own: extract(own, shared.value))

    others = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    return (pages.select(*others, main(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
