"""Main text of web pages by a graphical model on the element tree.

Every block element and every run of text is a node that is either part of the
main text or not. A node's own features (tag, class words, share of links)
speak for one or the other, and potentials between parent and child say how
readily the answer changes down the tree. Sum-product messages, once upwards
and once downwards, give each node's exact marginal probability.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from spendflow.llm.labelled_pages import labelled_pages

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

#: Open elements that a new element of the same line ends.
_ENDS = {name: group for group in (("li",), ("dd", "dt"), ("td", "th"), ("tr",)) for name in group}
_SCOPES = frozenset(("ul", "ol", "dl", "table", "body"))

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|select|button|svg|iframe|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"(class|id|role|data-main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Tree:
    """Nodes in page order; ``text`` is None for elements, ``label`` is -1 where unknown."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    features: list[tuple[str, ...]] = field(default_factory=list)
    text: list[str | None] = field(default_factory=list)
    label: list[int] = field(default_factory=list)

    def add(self, parent: int, features: tuple[str, ...], text: str | None = None, label: int = -1) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.features.append(features)
        self.text.append(text)
        self.label.append(label if label >= 0 or parent < 0 else self.label[parent])
        return len(self.parent) - 1


def parse(page: str) -> Tree:
    """The tree of block elements and text runs; markup inside a run is dropped, its text stays."""
    tree = Tree()
    root = tree.add(-1, ("tag:root",), label=0)
    open_: list[tuple[str, int]] = [("", root)]
    run: list[str] = []
    linked, in_link = 0, False

    def flush() -> None:
        nonlocal linked
        if run:
            text = " ".join(html.unescape("".join(run)).split())
            if text:
                share = min(4, 4 * linked // max(1, sum(map(len, run))))
                tree.add(open_[-1][1], (f"links:{share}", f"in:{open_[-1][0]}"), text)
            run.clear()
            linked = 0

    def text_between(a: int, b: int) -> None:
        nonlocal linked
        if a < b:
            run.append(page[a:b])
            linked += (b - a) * in_link

    at = 0
    for m in _TOKEN.finditer(page):
        text_between(at, m.start())
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag not in BLOCKS:
            if tag == "a":
                in_link = not m["end"]
            elif tag in ("br", "img", "input"):
                run.append(" ")
            continue
        flush()
        in_link = False
        if m["end"]:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k][0] == tag:
                    del open_[k:]
                    break
            continue
        if open_[-1][0] == "p":
            open_.pop()
        for k in range(len(open_) - 1, 0, -1) if tag in _ENDS else ():
            if open_[k][0] in _ENDS[tag]:
                del open_[k:]
            if k < len(open_) and open_[k][0] in _SCOPES:
                break
        features, label = [f"tag:{tag}"], -1
        for name, *values in _NAMES.findall(m["attributes"]) if m["attributes"] else ():
            value = "".join(values)
            if name.lower() == "data-main":
                label = int(value == "1")
            else:
                features += {f"name:{w.lower()}" for w in _WORD.findall(value)}
        node = tree.add(open_[-1][1], tuple(features), label=label)
        if tag != "hr":
            open_.append((tag, node))
    text_between(at, len(page))
    flush()
    return tree


@dataclass
class TreeModel:
    """Weights of features for being main text, and potentials by kind of child.

    ``pair[k]`` holds log potentials of (parent no, child yes), (parent yes,
    child no) and (both yes) for elements (0) and text runs (1).
    """

    number: dict[str, int]
    weights: np.ndarray
    pair: np.ndarray

    def beliefs(self, trees: list[Tree]) -> tuple[np.ndarray, ...]:
        """Marginal log odds of all nodes, and of each node and its parent without the other."""
        size = [len(t.parent) for t in trees]
        base = np.repeat(np.cumsum([0, *size[:-1]]), size)
        parent = np.concatenate([t.parent for t in trees])
        parent = np.where(parent < 0, -1, parent + base)
        depth = np.concatenate([t.depth for t in trees])
        kind = np.array([x is not None for t in trees for x in t.text], np.int64)
        row = np.repeat(np.arange(len(parent)), [len(f) for t in trees for f in t.features])
        known = np.array([self.number.get(f, -1) for t in trees for fs in t.features for f in fs], np.int64)
        own = np.bincount(row[known >= 0], self.weights[known[known >= 0]], len(parent))
        up, odds, rest = np.zeros(len(parent)), own.copy(), np.zeros(len(parent))
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        no_yes, yes_no, both = self.pair[kind].T
        for nodes in levels[:0:-1]:
            x = odds[nodes]
            up[nodes] = np.logaddexp(yes_no[nodes], both[nodes] + x) - np.logaddexp(0, no_yes[nodes] + x)
            np.add.at(odds, parent[nodes], up[nodes])
        below = odds.copy()
        for nodes in levels[1:]:
            x = rest[nodes] = odds[parent[nodes]] - up[nodes]
            odds[nodes] += np.logaddexp(no_yes[nodes], both[nodes] + x) - np.logaddexp(0, yes_no[nodes] + x)
        return odds, below, rest, parent, kind, row, known


def train(pages: list[str], rounds: int = 150, rate: float = 0.3, shrink: float = 2e-4) -> TreeModel:
    """Maximum likelihood on labelled pages: observed minus expected features, by gradient steps."""
    trees = [parse(p) for p in pages]
    names = sorted({f for t in trees for fs in t.features for f in fs})
    model = TreeModel({f: k for k, f in enumerate(names)}, np.zeros(len(names)), np.array([[-2.0, -2.0, 0.0]] * 2))
    label = np.concatenate([t.label for t in trees]).astype(float)
    squares, pair_squares = np.full(len(names), 1e-2), np.full((2, 3), 1e-2)
    for _ in range(rounds):
        odds, below, rest, parent, kind, row, known = model.beliefs(trees)
        error = label - 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        step = np.bincount(known, error[row], len(names)) / len(pages) - shrink * model.weights
        squares += step**2
        model.weights += rate * step / np.sqrt(squares)
        child = np.flatnonzero(parent >= 0)
        a, b = label[parent[child]], label[child]
        x, y, p = rest[child], below[child], model.pair[kind[child]]
        joint = np.stack([p[:, 0] + y, p[:, 1] + x, p[:, 2] + x + y, np.zeros(len(x))], 1)
        joint = np.exp(joint - joint.max(1, keepdims=True))
        expected = joint[:, :3] / joint.sum(1, keepdims=True)
        seen = np.stack([(1 - a) * b, a * (1 - b), a * b], 1)
        change = np.zeros((2, 3))
        np.add.at(change, kind[child], seen - expected)
        change = change / len(pages) - shrink * model.pair
        pair_squares += change**2
        model.pair += rate * change / np.sqrt(pair_squares)
    return model


@functools.cache
def default_model() -> TreeModel:
    """The model learned from the made-up pages of ``labelled_pages``."""
    return train(labelled_pages(400))


def extract_main_text(pages: DataFrame, model: TreeModel | None = None, column: str = "text") -> DataFrame:
    """Add the main text of every page's whole ``html`` as ``column``.

    Character references are decoded, white space inside a block becomes one
    space, and the blocks are joined by a line feed in page order. A page
    without main text, or with a null or empty html, gives an empty string.
    A column named like ``column`` is replaced; others and repeated rows pass.
    """
    rows, model = pages.drop(column), model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[str] = []
            for k in range(0, batch.num_rows, 64):
                trees = [parse(x or "") for x in batch.column("html").slice(k, 64).to_pylist()]
                main = iter((model.beliefs(trees)[0] > 0).tolist())
                for tree in trees:
                    kept = [text for text, yes in zip(tree.text, main) if text and yes]
                    found.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, column])

    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField(column, T.StringType())]))
