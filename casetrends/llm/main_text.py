"""Extracting the main text of web pages with boosted trees over the nodes of a page.

Each node of a page's block structure gets the odds that it holds main text.
Decoding picks the likeliest set of nodes in which none is kept below one that is
dropped, so a comment box cannot survive in a dropped sidebar.

Pages carry no marks of what is main text. The trees therefore learn from layouts
made here, of which the truth is known: articles among menus, adverts, forms and
comments, with and without telling names, filled with words of a sample of the pages.
"""

from __future__ import annotations

import html

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from casetrends.llm.boosted_trees import BoostedTrees
from casetrends.llm.page_tree import ROLES, PageForest, PageTree
from casetrends.session import ship_package

# Pages whose words fill the layouts, and layouts that are learned from.
SAMPLE_PAGES = 100
LAYOUTS = 700

_NODES_AT_ONCE = 20_000

# Elements that usually hold a part of a page; a div may stand for each.
_ELEMENTS = {"article": "article main", "menu": "nav ul", "header": "header", "footer": "footer", "sidebar": "aside", "notice": "dialog section", "advert": "section", "form": "form", "comments": "section"}
_MAIN = "⁣"  # marks main text in a made layout


def _layout(rng: np.random.Generator, words: list[str]) -> str:
    """A made page; blocks of main text begin with a mark."""

    def some(low, high):
        at = int(rng.integers(0, max(1, len(words) - high)))
        return html.escape(" ".join(words[at : at + int(rng.integers(low, high + 1))]))

    def part(role, content, plain=0.15):
        tag = "div" if rng.random() < 0.5 else str(rng.choice(_ELEMENTS[role].split()))
        name = str(rng.choice(ROLES[role].split()))
        name = {0: name, 1: f"{name}-{rng.integers(9)}", 2: f"site-{name}", 3: f"x {name}_box"}[int(rng.integers(4))]
        label = "" if (tag != "div" and rng.random() < 0.6) or rng.random() < plain else f' {rng.choice(["class", "id"])}="{name}"'
        return f"<{tag}{label}>{content}</{tag}>"

    def links(n):
        return "<ul>" + "".join(f'<li><a href="/">{some(1, 4)}</a></li>' for _ in range(n)) + "</ul>"

    def other(role):
        if role == "menu":
            return part(role, links(rng.integers(2, 10)))
        if role == "form":
            return part(role, f"<p>{some(2, 12)}</p><input><button>{some(1, 2)}</button>")
        if role == "comments":
            return part(role, "".join(f"<div><p>{some(1, 3)}</p><p>{some(3, 60)}</p></div>" for _ in range(rng.integers(1, 6))), plain=0)
        if role == "sidebar":
            return part(role, f"<h3>{some(1, 4)}</h3>" + (links(rng.integers(2, 7)) if rng.random() < 0.6 else f"<p>{some(4, 40)}</p>"), plain=0)
        text = some(2, 25)
        return part(role, text if rng.random() < 0.5 else f"<p>{text}</p>", plain=0)

    def maybe(roles, chance):
        return "".join(other(r) for r in roles if rng.random() < chance)

    blocks = [f"<h1>{_MAIN}{some(1, 14)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(int(rng.choice([1, 2, 4, 8, 16]))):
        kind, text = rng.random(), _MAIN + some(1, int(rng.choice([3, 12, 60, 200])))
        if kind < 0.8:
            blocks.append(f"<p>{text}</p>")
        elif kind < 0.87:
            blocks.append(f"<h2>{_MAIN}{some(1, 8)}</h2>")
        elif kind < 0.94:
            blocks.append("<ul>" + "".join(f"<li>{_MAIN}{some(1, 20)}</li>" for _ in range(rng.integers(1, 6))) + "</ul>")
        else:
            blocks.append(f"<blockquote>{text}</blockquote>")
        if rng.random() < 0.06:
            blocks.append(other(str(rng.choice(["advert", "sidebar", "form", "notice"]))))
    article = part("article", "".join(blocks) + maybe(["comments", "sidebar"], 0.15))
    before, after = maybe(["notice", "header", "menu", "advert", "sidebar", "form"], 0.5), maybe(["sidebar", "comments", "form", "advert", "menu", "footer"], 0.5)
    body = before + article + after
    for _ in range(int(rng.integers(0, 3))):
        body = f"<div>{body}</div>"
    return f"<html><head><title>{some(1, 9)}</title></head><body>{body}</body></html>"


def fit_extractor(pages: DataFrame, html_col: str = "html", layouts: int = LAYOUTS, sample_pages: int = SAMPLE_PAGES) -> BoostedTrees:
    """Learns to tell main text from made layouts, filled with words of at most ``sample_pages`` pages."""
    sample = pages.where(F.length(html_col) > 0).select(F.substring(html_col, 1, 20_000).alias("h")).orderBy(F.xxhash64("h")).limit(sample_pages).collect()
    words = [w for row in sample for text in PageTree(row.h).text if text for w in text.replace(_MAIN, "").split()]
    words = words if len(words) > 500 else words + "One two three, four five. Six seven eight nine ten!".split() * 100
    rng = np.random.default_rng(5)
    trees = [PageTree(_layout(rng, words)) for _ in range(layouts)]
    main = np.array([bool(text) and text.startswith(_MAIN) for t in trees for text in t.text])
    for t in trees:
        t.text = [text.replace(_MAIN, "") if text else text for text in t.text]
    forest = PageForest(trees)
    for level in forest.levels[:0:-1]:
        main[forest.parent[level[main[level]]]] = True
    return BoostedTrees.fit(forest.features(), main.astype(float))


def _texts(trees: list[PageTree], model: BoostedTrees) -> list[str]:
    forest = PageForest(trees)
    keep = forest.chosen(model.log_odds(forest.features())).tolist()
    out, at = [], 0
    for tree in trees:
        out.append("\n\n".join(text for text, kept in zip(tree.text, keep[at : at + len(tree.text)]) if text and kept))
        at += len(tree.tags)
    return out


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of their HTML in ``text_col`` in place of ``html_col``.

    Blocks stand in page order with an empty line between; white space inside one is a single space, and character
    references are decoded. The whole page is read. Null, empty and textless pages give an empty text. Without a
    ``model``, one is learned by :func:`fit_extractor`. A column named ``text_col`` is replaced.
    """
    ship_package(pages.sparkSession)
    model = model or fit_extractor(pages, html_col)
    others = [c for c in pages.columns if c not in (html_col, text_col)]

    def extract(batches):
        for batch in batches:
            texts, trees, nodes = [], [], 0
            for page in batch.column(len(others)):
                trees.append(PageTree(page.as_py() or ""))
                nodes += len(trees[-1].tags)
                if nodes > _NODES_AT_ONCE:
                    texts += _texts(trees, model)
                    trees, nodes = [], 0
            texts += _texts(trees, model) if trees else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*others, text_col])

    rows = pages.select(*others, html_col)
    schema = StructType([*rows.schema.fields[:-1]]).add(text_col, StringType())
    return rows.mapInArrow(extract, schema)
