"""Extract the main text of web pages with a recurrent block labeller.

The labeller is trained on pages whose markup names their article; where none does,
all that their markup doesn't name as clutter counts as the article.  Variants of
these pages hold clutter of many kinds in and around the article, and articles without
an element of their own, so that it also learns to tell layouts that the sampled pages
lack.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.batches import by_size
from weekcast.llm.block_labeller import BlockLabeller, block_slots
from weekcast.llm.html_blocks import Block, leaf_blocks
from weekcast.sources.tables import read_table

ARTICLE = {"article", "main", ".main", ".article"}
#: Elements and names around text that is no part of an article.
CLUTTER = [
    ("nav", "ul", "li"), ("header",), ("header", "div", ".logo"), ("header", "h1"), ("footer",),
    ("footer", "p"), ("aside",), ("aside", "p"), ("aside", "ul", "li"), ("div", ".sidebar", "p"),
    ("div", ".ad"), ("div", ".ads", "p"), ("div", ".advert"), ("div", ".advertisement"),
    ("div", ".sponsored", "p"), ("div", ".promo"), ("div", ".banner"), ("form",), ("form", "p"),
    ("form", "button"), ("div", ".newsletter", "form"), ("div", ".cookie", ".notice"),
    ("div", ".cookie", ".banner", "p"), ("div", ".notice"), ("div", ".consent", "p"),
    ("div", ".popup"), ("section", ".comments", "p"), ("section", ".comments", "h2"),
    ("div", ".comments", "div", ".comment", "p"), ("div", ".comment"), ("ol", ".comment", ".list", "li"),
    ("div", ".menu", "ul", "li"), ("ul", ".menu", "li"), ("div", ".breadcrumbs"), ("div", ".share"),
    ("div", ".social", "ul", "li"), ("div", ".related", "ul", "li"), ("button",)]
CLUTTER_NAMES = {name for path in CLUTTER for name in path} - {
    "div", "section", "p", "ul", "ol", "li", "h1", "h2", ".list"}
MOST_BLOCKS = 60
#: At least so many pages and variants are trained on.
LEAST_EXAMPLES = 600
#: Stands in where no page has any text.
PLAIN_PAGE = "<nav>home</nav><article><h1>title</h1><p>first paragraph</p><p>second paragraph</p></article>"


def named_labels(blocks: list[Block]) -> list[int]:
    """1 for blocks inside an article and outside clutter, by the names in their paths.

    On a page that names no article, all blocks outside clutter are 1.
    """
    plain = not any(ARTICLE & set(b.path) for b in blocks)
    return [int((plain or bool(ARTICLE & set(b.path))) and not CLUTTER_NAMES & set(b.path)) for b in blocks]


def _around_article(path: tuple[str, ...]) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """What lies around the article, and the block's own elements inside of it."""
    named = next((i for i, name in enumerate(path) if name in ARTICLE), None)
    if named is not None:
        return path[:named], path[named + 1:]
    last = max((i for i, name in enumerate(path) if not name.startswith(".")), default=0)
    return path[:last], path[last:]


def training_page(blocks: list[Block], dice: random.Random) -> tuple[list[Block], list[int]]:
    """A variant of a page: other elements, and clutter inside and around the article."""
    blocks, labels = blocks[:MOST_BLOCKS], named_labels(blocks)[:MOST_BLOCKS]
    texts = [b.text for b in blocks]
    outer = blocks[0].path[:2]
    container = dice.choice([("article",), ("article",), ("main",), ("section",), ()])
    inner = dice.choice([(), (), ("div",), ("section",), ("div", ".content")])
    varied = []
    for block, label in zip(blocks, labels):
        path = block.path
        if label:
            before, own = _around_article(path)
            tag = dice.choice(["ul li", "blockquote", "h2", "table tr td", "pre"]).split() \
                if dice.random() < 0.1 else own
            path = (*before, *container, *inner, *tag)
        varied.append((Block(path, block.text), label))
    inside = [i for i, (_, label) in enumerate(varied) if label]
    for _ in range(dice.randrange(8)):
        path, text = dice.choice(CLUTTER), " ".join(dice.choice(texts).split()[:dice.randrange(1, 40)])
        at = dice.randrange(len(varied) + 1)
        around = (*container, *inner) if inside and inside[0] < at <= inside[-1] else ()
        for _ in range(dice.randrange(1, 4)):
            varied.insert(at, (Block((*outer, *around, *path), text), 0))
        inside = [i for i, (_, label) in enumerate(varied) if label]
    return [b for b, _ in varied], [label for _, label in varied]


def train_labeller(pages: list[str], seed: int = 3) -> BlockLabeller:
    """Fit on pages that name their article, or on all if none does.

    The fewer pages there are, the more variants of each are made.
    """
    dice = random.Random(seed)
    parsed = [blocks for html in pages if (blocks := leaf_blocks(html))] or [leaf_blocks(PLAIN_PAGE)]
    taught = [blocks for blocks in parsed if any(ARTICLE & set(b.path) for b in blocks)] or parsed
    variants = max(2, LEAST_EXAMPLES // len(taught))
    inputs, labels = [], []
    for blocks in taught:
        known = [(blocks[:MOST_BLOCKS], named_labels(blocks)[:MOST_BLOCKS]),
                 *(training_page(blocks, dice) for _ in range(variants))]
        for some, wanted in known:
            inputs.append([block_slots(*b) for b in some])
            labels.append(wanted)
    return BlockLabeller().fit(inputs, labels)


def sample_pages(pages: DataFrame, most_pages: int = 200, most_bytes: int = 1 << 18) -> list[str]:
    """At most ``most_pages`` pages to train on, none over ``most_bytes``, the same ones every time."""
    short = pages.where(F.octet_length("html") <= most_bytes).select("html", F.xxhash64("html").alias("h"))
    chosen = short.select("h").distinct().orderBy("h").limit(most_pages)
    rows = short.join(F.broadcast(chosen), "h").groupBy("h").agg(F.first("html"))
    return sorted(r[1] for r in rows.collect())


def extract_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """The input's columns with ``text``: the blocks labelled as main text, one a line.

    White space inside a block is one space.  Null, empty and textless pages have
    an empty text.  Pages are read one by one, so repeated rows stay.  A column
    named text is replaced.
    """
    kept = pages.drop("text", "_html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_html", 4 << 20):
            blocks = [leaf_blocks(html) for html in batch.column("_html").to_pylist()]
            chances = labeller.scores([[block_slots(*b) for b in page] for page in blocks])
            texts = ["\n".join(b.text for b, c in zip(page, cs) if c >= 0.5)
                     for page, cs in zip(blocks, chances)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())],
                                             [*batch.schema.names[:-1], "text"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    return kept.withColumn("_html", html).mapInArrow(run, f"{fields}text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages")
    labeller = train_labeller(sample_pages(pages))
    return extract_text(pages, labeller).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
