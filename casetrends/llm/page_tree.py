"""The block structure of an HTML page, with the features that tell main text from the rest."""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>) | <[!?][^>]*+> | <[a-zA-Z/!?][^>]*+\Z""",
    re.S | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")

# Elements whose content is not text of the page.
_HIDDEN = {"script", "style", "template", "noscript", "title", "textarea", "svg", "iframe", "select", "object"}

# Elements inside a line of text.
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base col embed hr input link meta param source track".split())

# A start tag ends an open element of these kinds, unless a container of its own lies between.
_ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
_ENDS = {tag: (set(ended.split()), set(within.split())) for tag, (ended, within) in _ENDS.items()}

# What tags and the words of class, id and role say about a part of a page.
ROLES = {
    "article": "article main content post entry story text body",
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs toolbar tabs pagination pager",
    "header": "header masthead topbar branding logo",
    "footer": "footer copyright colophon legal",
    "sidebar": "aside sidebar rail widget related recommended trending popular share social complementary",
    "notice": "dialog cookie cookies consent gdpr banner alert notice popup modal overlay",
    "advert": "ad ads advert advertisement adsense sponsor sponsored promo promotion",
    "form": "form input button fieldset search newsletter subscribe signup login",
    "comments": "comment comments commentlist reply replies respond disqus discussion reviews",
}
_ROLE_OF = {word: k for k, words in enumerate(ROLES.values()) for word in words.split()}
N_ROLES = len(ROLES)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class PageTree:
    """Nodes in page order: block elements, and blocks of text as their leaves (``text`` is null for elements)."""

    def __init__(self, page: str):
        self.tags, self.parents, self.depths, self.roles, self.text, self.link_chars = ["#page"], [-1], [0], [()], [None], [0]
        self._parse(page)

    def _add(self, tag, parent, roles=(), text=None, link_chars=0) -> int:
        self.tags.append(tag)
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.roles.append(roles)
        self.text.append(text)
        self.link_chars.append(link_chars)
        return len(self.tags) - 1

    def _parse(self, page: str) -> None:
        path, pieces, linked, in_link, at = [0], [], 0, False, 0
        is_open: Counter[str] = Counter()  # so that a stray end tag costs no search

        def end_block():
            nonlocal pieces, linked
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                self._add("#text", path[-1], text=text, link_chars=min(linked, len(text)))
            pieces, linked = [], 0

        def leave(place):
            is_open.subtract(self.tags[k] for k in path[place:])
            del path[place:]

        while True:
            found = _TAG.search(page, at)
            piece = page[at : found.start() if found else len(page)]
            pieces.append(piece)
            linked += len(piece) if in_link else 0
            if not found:
                break
            at = found.end()
            closing, name, rest = found.groups()
            if not name:
                continue
            name = name.lower()
            if name in _INLINE:
                in_link = not closing if name == "a" else in_link
                if name in ("br", "img"):
                    pieces.append(" ")
                continue
            if name in _HIDDEN:
                if not closing and not (name == "svg" and rest.endswith("/>")):
                    end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
                    at = end.end() if end else len(page)
                pieces.append(" ")
                continue
            end_block()
            in_link = False
            if closing:
                if is_open[name]:
                    leave(next(k for k in range(len(path) - 1, 0, -1) if self.tags[path[k]] == name))
                continue
            if self.tags[path[-1]] == "p":
                leave(len(path) - 1)
            ended, within = _ENDS.get(name, ((), ()))
            for k in range(len(path) - 1, 0, -1) if any(is_open[t] for t in ended) else ():
                if self.tags[path[k]] in within:
                    break
                if self.tags[path[k]] in ended:
                    leave(k)
                    break
            words = [w.lower() for names in _NAMES.findall(rest) for w in _WORD.findall("".join(names))]
            node = self._add(name, path[-1], tuple({_ROLE_OF[w] for w in (name, *words) if w in _ROLE_OF}))
            if name not in _EMPTY:
                path.append(node)
                is_open[name] += 1
        end_block()


class PageForest:
    """The trees of many pages in one set of arrays, handled level by level."""

    def __init__(self, trees: list[PageTree]):
        sizes = np.array([len(t.tags) for t in trees])
        self.root = np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.trees, n = trees, len(self.root)
        self.parent = np.maximum(np.array([p for t in trees for p in t.parents]), 0) + self.root
        depth = np.array([d for t in trees for d in t.depths])
        by_depth = np.argsort(depth, kind="stable")
        self.levels = np.split(by_depth, np.searchsorted(depth[by_depth], np.arange(1, depth.max() + 1)))
        self.depth, self.n = depth, n

    def features(self) -> np.ndarray:
        """One row per node: its subtree's text, links and nodes, its place, and the roles named on it and above it."""
        n, up = self.n, self.parent
        texts = [x for t in self.trees for x in t.text]
        chars = np.array([len(t) if t else 0 for t in texts], dtype=float)
        marks = [t.count(".") + t.count(",") + t.count("?") if t else 0 for t in texts]
        below = np.column_stack([chars, [c for t in self.trees for c in t.link_chars], np.ones(n), chars > 0, marks])
        for level in self.levels[:0:-1]:
            np.add.at(below, up[level], below[level])
        inner = up != np.arange(n)
        children = np.bincount(up[inner], minlength=n)
        siblings = np.where(inner, up, -1)
        in_turn = np.argsort(siblings, kind="stable")
        turn = np.zeros(n)
        turn[in_turn] = np.arange(n) - np.searchsorted(siblings[in_turn], siblings[in_turn])
        named = np.zeros((n, N_ROLES))
        roles = [(k, r) for k, rs in enumerate(rs for t in self.trees for rs in t.roles) for r in rs]
        if roles:
            named[tuple(np.array(roles).T)] = 1
        above = named.copy()  # 1 if named here, and less with each level up to the nearest element that names the role
        for level in self.levels[1:]:
            above[level] = np.maximum(above[level], above[up[level]] * 0.8)
        heading = np.array([tag in HEADINGS for t in self.trees for tag in t.tags])
        start = np.cumsum(chars) - chars
        size, links, nodes, blocks, marks = below.T
        some, total, parent_size = np.maximum(size, 1), np.maximum(size[self.root], 1), np.maximum(size[up], 1)
        text = [np.log1p(size), links / some, np.log1p(nodes), size / nodes, size / np.maximum(blocks, 1), marks / some]
        place = [self.depth, turn, children[up], children, size / parent_size, size / total, (start - start[self.root]) / total, heading | heading[up], np.log1p(size[up]), links[up] / parent_size]
        return np.column_stack([*text, *place, named, above])

    def chosen(self, log_odds: np.ndarray) -> np.ndarray:
        """The most likely choice of nodes in which nothing is chosen below a node that is not."""
        gain = log_odds.copy()
        for level in self.levels[:0:-1]:
            np.add.at(gain, self.parent[level], np.maximum(0, gain[level]))
        keep = gain > 0
        for level in self.levels[1:]:
            keep[level] &= keep[self.parent[level]]
        return keep
