"""Extracting a page's main text with a tree-structured graphical model.

Every block element and every text between block boundaries is a node with the
state content or not.  Weights on a node's own features and on the states of
parent and child make a distribution over the whole tree.  Messages pass from
the leaves to the root and back, all trees of a batch at once and level by
level, and give each node's exact marginal; texts more likely content than not
are kept.  The weights are learned from labelled pages.
"""

from __future__ import annotations

import functools
import html
import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationflow.llm.page_layouts import labelled_page
from stationflow.llm.text import mix

FEATURE_BITS = 14
TRAINING_PAGES = 600
# An element counts as content in training if more than this share of its texts is.
MOSTLY = 0.5
# Texts of so many characters are modelled at once.
PAGES_CHARS = 1 << 22

_HIDDEN = "script|button|style|title|noscript|template|svg|textarea|select|iframe|annotation|annotation-xml|object|canvas"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    rf"|<({_HIDDEN})(?=[\s/>])[^>]*>(?:.*?</\1(?=[\s/>])[^>]*(?:>|\Z)|.*\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>", re.DOTALL | re.IGNORECASE)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
                    "time tt u var wbr input "
                    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
                    "msqrt mstyle msub msubsup msup mtable mtext munder munderover none semantics".split())
_SPACE = frozenset(("br", "mtr", "mtd"))
# A head holds only hidden and void elements; anything else in it belongs to the body already, as its end tag may be left out.
_VOID = frozenset("area base col embed head hr link meta param source track".split())
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile("[a-z]+")


class Tree(NamedTuple):
    """Nodes in page order: parent (-1: none), feature strings; for text nodes the text, else None."""

    parent: list[int]
    features: list[list[str]]
    text: list[str | None]


def parse(page: str) -> Tree:
    """The page's block elements and texts; characters decoded, white space joined.

    Hidden elements are left out, open ones end with their parent or, for
    paragraphs and list items, where the next one begins.
    """
    parent, features, texts = [-1], [["root"]], [None]
    path = [("", 0)]
    pieces: list[str] = []
    linked, in_link = 0, 0

    def close_text() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                n_words = text.count(" ") + 1
                dense = min(3, 4 * linked // max(1, sum(map(len, pieces))))
                parent.append(path[-1][1])
                texts.append(text)
                features.append(["text", f"in {path[-1][0]}", f"words {n_words.bit_length()}", f"links {dense}", f"stop {text[-1] in '.!?:'}"])
            pieces.clear()
            linked = 0

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            piece = page[at:token.start()]
            pieces.append(piece)
            linked += in_link and len(piece)
        at = token.end()
        if token[3] is None:
            continue
        tag = token[3].lower()
        if tag in _INLINE:
            if tag == "a":
                in_link = not token[2]
            continue
        if tag in _SPACE:
            pieces.append(" ")
            continue
        close_text()
        in_link = 0
        if tag in _VOID:
            continue
        if token[2]:
            depth = next((k for k in range(len(path) - 1, 0, -1) if path[k][0] == tag), 0)
            if depth:
                del path[depth:]
            continue
        if path[-1][0] == "p" or tag == path[-1][0] and tag in ("li", "dt", "dd", "td", "th", "tr", "option"):
            path.pop()
        names = [w for m in _NAMES.finditer(token[4]) for w in _WORD.findall((m[1] or m[2] or m[3] or "").lower())] if token[4] else []
        parent.append(path[-1][1])
        features.append([f"tag {tag}", f"under {path[-1][0]}", *(f"name {w}" for w in names)])
        texts.append(None)
        if not token[4].endswith("/"):
            path.append((tag, len(parent) - 1))
    pieces.append(page[at:])
    close_text()
    return Tree(parent, features, texts)


class Forest(NamedTuple):
    """Many trees as flat arrays; ``levels`` lists the nodes of each depth, the roots first."""

    parent: np.ndarray
    kind: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    levels: list[np.ndarray]


@functools.lru_cache(maxsize=1 << 16)
def _feature_number(name: str) -> int:
    value = np.uint64(0)
    for byte in name.encode():
        value = mix(np.uint64([int(value) ^ byte]))[0]
    return int(value >> np.uint64(64 - FEATURE_BITS))


def forest(trees: list[Tree]) -> Forest:
    starts = np.cumsum([0, *(len(t.parent) for t in trees)])
    parent = np.concatenate([np.array(t.parent) + (np.array(t.parent) >= 0) * a for t, a in zip(trees, starts, strict=False)])
    counts = np.fromiter((len(f) for t in trees for f in t.features), np.int64)
    feature = np.fromiter((_feature_number(x) for t in trees for f in t.features for x in f), np.int64)
    kind = np.fromiter((x is not None for t in trees for x in t.text), np.int64)
    depth, left = np.zeros(len(parent), np.int64), parent.copy()
    while (going := left >= 0).any():
        depth += going
        left = np.where(going, parent[left], -1)
    order = np.argsort(depth, kind="stable")
    return Forest(parent, kind, np.repeat(np.arange(len(parent)), counts), feature, np.split(order, np.cumsum(np.bincount(depth))[:-1]))


def node_marginals(trees: Forest, weights: np.ndarray, bonds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum-product over all trees: each node's probability of being content, and that of each state pair with its parent.

    ``bonds`` [kind of child, parent's state, child's state] are log potentials.
    """
    n = len(trees.parent)
    own = np.zeros((n, 2))
    own[:, 1] = np.bincount(trees.node, weights[trees.feature], n)
    up, sent = own.copy(), np.zeros((n, 2))
    for nodes in trees.levels[:0:-1]:
        sent[nodes] = np.logaddexp(*np.moveaxis(bonds[trees.kind[nodes]] + up[nodes][:, None, :], 2, 0))
        np.add.at(up, trees.parent[nodes], sent[nodes])
    belief, pairs = up.copy(), np.zeros((n, 2, 2))
    for nodes in trees.levels[1:]:
        above = belief[trees.parent[nodes]] - sent[nodes]
        joint = above[:, :, None] + bonds[trees.kind[nodes]] + up[nodes][:, None, :]
        joint -= joint.max(axis=(1, 2), keepdims=True)
        pairs[nodes] = np.exp(joint) / np.exp(joint).sum(axis=(1, 2), keepdims=True)
        belief[nodes] = np.logaddexp(joint[:, 0], joint[:, 1])
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -50, 50))), pairs


def train(pages: list[tuple[str, list[bool]]], rounds: int = 120) -> tuple[np.ndarray, np.ndarray]:
    """Weights that make the labelled pages' states likeliest; an element is content if most texts in it are."""
    trees, states = [], []
    for page, labels in pages:
        tree = parse(page)
        given = iter(labels)
        every = [next(given) if x is not None else None for x in tree.text]
        held, of_them = [0] * len(every), [0] * len(every)
        for k in range(len(every) - 1, -1, -1):  # children come after their parents
            if every[k] is None:
                every[k] = of_them[k] > MOSTLY * held[k]
            else:
                held[k], of_them[k] = 1, int(every[k])
            if tree.parent[k] >= 0:
                held[tree.parent[k]] += held[k]
                of_them[tree.parent[k]] += of_them[k]
        trees.append(tree)
        states.extend(every)
    grown, state = forest(trees), np.array(states, np.int64)
    weights, bonds = np.zeros(1 << FEATURE_BITS), np.zeros((2, 2, 2))
    past, past_bonds = np.full_like(weights, 1e-6), np.full_like(bonds, 1e-6)
    child = np.flatnonzero(grown.parent >= 0)
    seen = np.zeros_like(bonds)
    np.add.at(seen, (grown.kind[child], state[grown.parent[child]], state[child]), 1)
    for _ in range(rounds):
        p, pairs = node_marginals(grown, weights, bonds)
        slope = np.bincount(grown.feature, (state - p)[grown.node], len(weights)) - 0.1 * weights
        past += slope**2
        weights += 0.3 * slope / np.sqrt(past)
        slope_bonds = seen - np.stack([pairs[child][grown.kind[child] == k].sum(axis=0) for k in (0, 1)]) - 0.1 * bonds
        past_bonds += slope_bonds**2
        bonds += 0.3 * slope_bonds / np.sqrt(past_bonds)
    return weights, bonds


def layout_model(n_pages: int = TRAINING_PAGES, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The model learned from ``n_pages`` made-up pages of common layouts."""
    chance = random.Random(seed)
    return train([labelled_page(chance) for _ in range(n_pages)])


def main_texts(pages: list[str], model: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Each page's content texts in page order, joined by line breaks."""
    trees = [parse(page) for page in pages]
    if not trees:
        return []
    p, _ = node_marginals(forest(trees), *model)
    out, at = [], 0
    for tree in trees:
        out.append("\n".join(x for x, q in zip(tree.text, p[at:at + len(tree.text)], strict=True) if x is not None and q >= 0.5))
        at += len(tree.text)
    return out


def extract_main_text(pages: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The main text of every page.

    ``pages``: page_id (long), url and html.  Returns a row per row with page_id,
    url and text.  A null, empty or broken page has the text that can be found,
    maybe none; nothing is cut off.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, first = batch.column(2), 0
            while first < len(batch):
                group, size = [], 0
                while first + len(group) < len(batch) and size < PAGES_CHARS:
                    group.append(column[first + len(group)].as_py() or "")
                    size += len(group[-1])
                part = batch.slice(first, len(group))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(main_texts(group, shared.value), pa.string())],
                                                 ["page_id", "url", "text"])
                first += len(group)

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
