"""Main text of web pages by message passing over the DOM tree.

Every element and every run of text is a node that is either content or not.  A node's own
evidence (its tag, names, length and links) comes from a logistic model; potentials between parent and
child say how labels follow each other.  Sum-product messages, first up to the root and then down, give
each node's marginal; runs of text that are more likely content than not are the page's text.
"""

from __future__ import annotations

import functools
import html
import math
import random
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import words as wd

_MARKUP = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*+))")
_TAG_END = re.compile(r">|\"[^\"]*+\"(?=[\s/>])|'[^']*+'(?=[\s/>])")  # a quoted value may hold a >
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
# Elements whose content is no text of the page.  The first ones hide the rest of a page that never closes them.
_HIDING = ("script", "style", "title", "textarea", "iframe")
_SKIPPED = {t: re.compile(rf"</{t}(?=[\s/>])[^>]*+>", re.I) for t in (*_HIDING, "noscript", "template", "svg", "select")}
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")  # the end tag of one ends any other
# An opening tag ends these open elements, up to the nearest of the elements that hold them.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_HOLDERS = frozenset("ul ol dl table tbody thead tfoot div section article body".split())

# Words in class, id and role attributes, by what they usually say.
NAMES = {
    "advert": "ad ads advert adverts advertisement adsense sponsor sponsored promo promotion promoted banner",
    "menu": "nav menu navigation navbar breadcrumb breadcrumbs toc pagination pager",
    "foot": "footer copyright colophon legal contentinfo",
    "head": "header masthead logo topbar branding",
    "side": "sidebar aside widget related recommended trending popular teaser complementary more",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup paywall disclaimer",
    "comment": "comment comments reply replies disqus respond discussion commentlist reader",
    "share": "share social sharing follow",
    "text": "article content post entry story body main text prose",
}
_NAME_OF = {word: group for group, words in NAMES.items() for word in words.split()}


class Node:
    """An element, or a run of text (``text`` is not None)."""

    __slots__ = ("parent", "features", "size", "linked", "text", "tag", "label")

    def __init__(self, parent: int, tag: str, features: list[str], text: str | None = None, label: bool = False):
        self.parent, self.tag, self.features, self.text, self.label = parent, tag, features, text, label
        self.size = self.linked = 0


def _names(attributes: str) -> list[str]:
    found = []
    for name, *values in _ATTRIBUTE.findall(attributes):
        if (name := name.lower()) in ("class", "id", "role"):
            words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", "".join(values)).lower())
            found += {f"name={_NAME_OF[w]}" for w in words if w in _NAME_OF}
        elif name == "style" and re.search(r"display:\s*none", "".join(values)):
            found.append("hidden")
    return found + ["hidden"] * bool(re.search(r"(?:^|\s)hidden(?:\s|$)", attributes))


def markup(page: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, closing slash, lower-case tag and attributes of all markup, in one pass over the page.

    Comments, declarations and elements without text of the page come as markup without a tag.  A
    quote that isn't closed in its tag is an ordinary character; markup without any end reaches to
    the end of the page.
    """
    at, n, quotes, unclosed = 0, len(page), True, set()
    while m := _MARKUP.search(page, at):
        slash, tag = m[1] or "", (m[2] or "").lower()
        end = None
        if tag and quotes:
            end = next((q.end() for q in _TAG_END.finditer(page, m.end()) if q[0] == ">"), None)
            quotes = end is not None  # else no later tag has an end outside of quotes either
        at = end or page.find(*(("-->", m.end()) if m[0] == "<!--" else (">", m.end()))) + 1 or n
        if m[0] == "<!--" and at < n:
            at += 2
        attributes = page[m.end() : at - 1] if tag else ""
        if tag in _SKIPPED:
            over = None
            if not slash and tag not in unclosed and not (tag == "svg" and attributes.endswith("/")):
                over = _SKIPPED[tag].search(page, at)
                if over:
                    at = over.end()
                elif tag in _HIDING:
                    at = n
                else:
                    unclosed.add(tag)
            tag = ""
        yield m.start(), at, slash, tag, attributes


def parse(page: str) -> list[Node]:
    """The tree in page order, so that parents come before their children; the root is first."""
    nodes, open_nodes = [Node(-1, "root", ["tag=root"])], [0]
    run: list[str] = []
    linked, in_link, at = 0, False, 0

    def close_run() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            parent = nodes[open_nodes[-1]]
            leaf = Node(open_nodes[-1], "text", ["text", f"in={parent.tag}"], text, parent.label)
            leaf.size, leaf.linked = len(text), min(linked, len(text))
            nodes.append(leaf)
        run.clear()
        linked = 0

    def close(tags: tuple[str, ...], holders: frozenset[str]) -> None:
        for i in range(len(open_nodes) - 1, 0, -1):
            tag = nodes[open_nodes[i]].tag
            if tag in tags:
                del open_nodes[i:]
                return
            if tag in holders:
                return

    for start, to, closing, tag, attributes in chain(markup(page), [(len(page), len(page), "", "", "")]):
        if start > at:
            run.append(page[at:start])
            linked += start - at if in_link else 0
        at = to
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                run.append(" ")
            continue
        close_run()
        in_link = False
        if closing:
            close(_HEADINGS if tag in _HEADINGS else (tag,), frozenset())
            continue
        close(("p",), _HOLDERS)
        if tag in _ENDS:
            close(_ENDS[tag], _HOLDERS)
        if tag not in _VOID:
            label = nodes[open_nodes[-1]].label
            if "data-label" in attributes:  # only labelled pages have it
                label = "data-label=main" in attributes
            names = _names(attributes)
            kind = f"named={tag}" if names else f"tag={tag}"  # a name says more than a general tag
            nodes.append(Node(open_nodes[-1], tag, [kind, *names], None, label))
            open_nodes.append(len(nodes) - 1)
    close_run()
    for node in reversed(nodes[1:]):
        nodes[node.parent].size += node.size
        nodes[node.parent].linked += node.linked
    for node in nodes:
        kind = "run" if node.text is not None else "element"
        node.features.append(f"{kind} size={min(int(math.log2(node.size + 1)), 9) // 2}")
        node.features.append(f"{kind} links={round(3 * node.linked / max(node.size, 1))}")
    return nodes


class PageModel(NamedTuple):
    """Evidence for content per feature, and the potentials [parent label][child label]."""

    weights: dict[str, float]
    follow: np.ndarray


class Forest(NamedTuple):
    """The trees of many pages side by side: each node's parent (roots have none), and nodes by depth."""

    parent: np.ndarray
    levels: list[np.ndarray]
    first: np.ndarray


def plant(trees: list[list[Node]]) -> Forest:
    first = np.cumsum([0, *map(len, trees)])
    parent = np.array([x.parent for t in trees for x in t]) + np.repeat(first[:-1], np.diff(first))
    depth = []
    for t, start in zip(trees, first):
        for x in t:
            depth.append(depth[start + x.parent] + 1 if x.parent >= 0 else 0)
    order, sizes = np.argsort(depth, kind="stable"), np.bincount(depth)
    return Forest(parent, np.split(order, np.cumsum(sizes)[:-1]), first)


def pass_messages(forest: Forest, score: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum-product over all trees: each node's probability of content, and the expected [parent label, child label] counts."""
    belief = np.stack([-np.logaddexp(0, score), -np.logaddexp(0, -score)], 1)  # logarithms
    told = np.zeros_like(belief)
    for own in forest.levels[:0:-1]:  # up: children have told their parents before these tell theirs
        b = belief[own]
        message = np.log(np.exp(b - b.max(1, keepdims=True)) @ follow.T)
        told[own] = message - message.max(1, keepdims=True)
        np.add.at(belief, forest.parent[own], told[own])
    root = belief[forest.levels[0]]
    result, counts = np.zeros(len(belief)), np.zeros((2, 2))
    result[forest.levels[0]] = 1 / (1 + np.exp((root[:, 0] - root[:, 1]).clip(-500, 500)))
    for own in forest.levels[1:]:  # down: what the parent believes without this child's own message
        above = result[forest.parent[own]]
        rest = np.log(np.stack([1 - above, above], 1) + 1e-300) - told[own]
        joint = rest[:, :, None] + np.log(follow) + belief[own][:, None, :]
        joint = np.exp(joint - joint.max((1, 2), keepdims=True))
        joint /= joint.sum((1, 2), keepdims=True)
        result[own] = joint[:, :, 1].sum(1).clip(0, 1)
        counts += joint.sum(0)
    return result, counts


def marginals(model: PageModel, trees: list[list[Node]]) -> list[list[float]]:
    """The probability of each node to be content, given its whole page."""
    forest = plant(trees)
    score = np.array([sum(model.weights.get(f, 0.0) for f in x.features) for t in trees for x in t])
    found = pass_messages(forest, score, model.follow)[0].tolist()
    return [found[a:b] for a, b in zip(forest.first[:-1], forest.first[1:])]


def labelled_pages(n: int, seed: int) -> list[str]:
    """Made-up pages in many layouts; ``data-label`` marks where content begins and where it is interrupted."""
    rng = random.Random(seed)
    one = rng.choice
    words = lambda a, b: " ".join("".join(one("etaoinsrhldu") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(a, b)))
    links = lambda: "".join(f"<li><a href='/{i}'>{words(1, 3)}</a></li>" for i in range(rng.randrange(2, 8)))
    text = lambda: one([lambda: f"<p>{words(2, one([4, 9, 40, 90]))}.</p>", lambda: f"<p>{words(2, 9)}. <a href='/x'>{words(1, 4)}</a> {words(4, 30)}</p>"])()

    def named(group: str, inner: str, tags: str = "div section") -> str:
        return f"<{(t := one(tags.split()))} {one(['class', 'id'])}='{one(['', words(1, 2) + ' '])}{one(NAMES[group].split())}'>{inner}</{t}>"

    def other(group: str) -> str:
        if group == "menu":
            return one([f"<nav><ul>{links()}</ul></nav>", named("menu", f"<ul>{links()}</ul>"), f"<nav>{links()}</nav>"])
        if group == "foot":
            return one([f"<footer>&copy; {words(2, 14)}.</footer>", f"<footer><p>{words(3, 25)}</p><ul>{links()}</ul></footer>", named("foot", f"<p>{words(4, 20)}</p>")])
        if group == "head":
            return one([f"<header><h1>{words(1, 5)}</h1><p>{words(2, 12)}</p></header>", f"<header>{words(2, 9)}</header>", named("head", f"<h2>{words(1, 5)}</h2>")])
        if group == "side":
            return one([f"<aside><h3>{words(1, 4)}</h3>{text()}</aside>", named("side", f"<h3>{words(1, 4)}</h3><ul>{links()}</ul>{text()}"), f"<aside>{words(3, 30)}</aside>"])
        if group == "form":
            return f"<form><p>{words(2, 20)}</p><label>{words(1, 3)}</label><input name='q'><button>{words(1, 2)}</button></form>"
        if group == "comment":
            remarks = "".join(one(["<li>{}</li>", "<div class='comment'>{}</div>", "<article class='comment'>{}</article>"]).format(text()) for _ in range(rng.randrange(1, 6)))
            return named("comment", f"<h3>{words(1, 4)}</h3>{remarks}", "div section ol")
        return named(group, one([text, lambda: words(3, 40), lambda: f"<h3>{words(1, 4)}</h3>{text()}"])())

    groups = ["menu", "foot", "head", "side", "form", "comment", "advert", "notice", "share"]
    pages = []
    for _ in range(n):
        parts = [f"<{one(['h1', 'h1', 'h2'])}>{words(2, 12)}</h1>"] * (rng.random() < 0.85)
        for _ in range(rng.randrange(1, one([3, 12]))):
            parts.append(one([text] * 7 + [lambda: f"<h2>{words(1, 7)}</h2>", lambda: f"<ul><li>{words(3, 20)}</li><li>{words(3, 20)}</li></ul>", lambda: f"<blockquote>{text()}</blockquote>", lambda: f"<pre>{words(4, 30)}</pre>", lambda: f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>", lambda: f"<div>{text()}</div>", lambda: f"<p>{words(1, 5)}</p>"])())
        for _ in range(rng.randrange(3)):
            parts.insert(rng.randrange(1, len(parts) + 1), re.sub("<([a-z]+)", r"<\1 data-label=other", other(one(["advert", "side", "form", "share", "notice", "comment"])), count=1))
        main = "".join(parts)
        holder = one(["<article data-label=main>{}</article>"] * 4 + ["<main data-label=main>{}</main>", "<main data-label=main><article>{}</article></main>"] + ["<{0} data-label=main class='{1}'>{{}}</{0}>".format(one(["div", "section"]), one(NAMES["text"].split()))] * 3)
        before = "".join(other(one(["menu", "head", "advert", "notice", "side", "form"])) for _ in range(rng.randrange(0, 5)))
        after = "".join(other(one(groups)) for _ in range(rng.randrange(0, 5)))
        page = before + holder.format(main) + after
        pages.append(f"<html><head><title>{words(2, 9)}</title></head><body>{one(['{}', '<div>{}</div>', '<div id=page>{}</div>']).format(page)}</body></html>")
    return pages


@functools.cache
def train(n: int = 800, seed: int = 11, steps: int = 150) -> PageModel:
    """Fit node evidence and parent-child potentials to ``n`` labelled pages: the most likely ones given all labels."""
    trees = [parse(p) for p in labelled_pages(n, seed)]
    nodes = [x for t in trees for x in t]
    index: dict[str, int] = {}
    pairs = [(i, index.setdefault(f, len(index))) for i, x in enumerate(nodes) for f in x.features]
    row, column = np.array(pairs).T
    y = np.array([x.label for x in nodes], float)
    forest = plant(trees)
    inner = np.concatenate(forest.levels[1:])
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[forest.parent[inner]].astype(int), y[inner].astype(int)), 1)
    w, speed = np.zeros(len(index) + 4), np.zeros(len(index) + 4)
    for _ in range(steps):
        p, expected = pass_messages(forest, np.bincount(row, w[column], len(y)), np.exp(w[-4:].reshape(2, 2)))
        slope = np.concatenate([np.bincount(column, (p - y)[row], len(index)), (expected - seen).ravel()]) + 0.2 * w
        speed += slope * slope
        w -= 0.5 * slope / np.sqrt(speed + 1e-9)
    return PageModel({f: float(w[i]) for f, i in index.items()}, np.exp(w[-4:].reshape(2, 2)))


def main_texts(model: PageModel, pages: list[str | None]) -> list[str]:
    """The content blocks of each page, one per line; empty for null, empty and text-free pages."""
    trees = [parse(p or "") for p in pages]
    return ["\n".join(x.text for x, p in zip(t, own) if x.text is not None and p >= 0.5) for t, own in zip(trees, marginals(model, trees))]


def extract_pages(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Per page: page_id, url, text and n_chars (code points).

    Whole pages are read; character references are decoded and white space inside a block becomes one
    space.  Pages without content have an empty text.  Other columns are ignored, repeated rows each extracted.
    """
    model = model or train()

    def extract(batches):
        for batch in wd.slices(batches, "html"):
            texts = main_texts(model, batch["html"].to_pylist())
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
