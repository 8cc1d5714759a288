"""Main text of web pages: the article without menus, headers, footers, sidebars,
notices, adverts, forms and reader comments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.blocks import Paths, text_blocks
from ratingflow.llm.labeller import BlockLabeller, Leaves
from ratingflow.llm.layouts import MAIN, Layouts

#: Pages that lend their words to the training pages, at most, and the longest of them in characters.
SAMPLE, LONGEST = 200, 100_000
#: Training: pages in a step, steps, and rate of the first step, which falls to a tenth.
PAGES, STEPS, RATE = 32, 400, 0.01
#: Pages whose blocks are labelled together.
TOGETHER = 256


def fitted_labeller(texts: list[str], steps: int = STEPS, seed: int = 5) -> BlockLabeller:
    """A labeller that has learned from pages made of the words of some texts."""
    layouts, labeller = Layouts(texts, seed), BlockLabeller()
    for step in range(steps):
        paths = Paths()
        pages = [text_blocks(layouts.page(), paths) for _ in range(PAGES)]
        main = np.array([b.text.startswith(MAIN) for page in pages for b in page], np.float32)
        for block in (b for page in pages for b in page):
            block.text = block.text.removeprefix(MAIN)
        labeller.learn(Leaves.of(pages, paths), main, RATE * 0.1 ** (step / steps))
    return labeller


def main_texts(pages: list[str], labeller: BlockLabeller) -> list[str]:
    """The main text of each page, its blocks joined by spaces."""
    out = []
    for at in range(0, len(pages), TOGETHER):
        paths = Paths()
        blocks = [text_blocks(page, paths) for page in pages[at:at + TOGETHER]]
        main = iter(labeller.label(Leaves.of(blocks, paths)) >= 0.5)
        out += [" ".join([b.text for b in page if next(main)]) for page in blocks]
    return out


def extracted_texts(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add the column ``text`` to pages: the main text, empty if there is none.

    Every page is read whole.  A null page counts as empty; repeated rows are
    rows like others; an empty table gives no rows.  A column ``text`` of the
    input is replaced.

    The labeller is trained first, on pages that are put together from the
    words of the first ``SAMPLE`` pages in many layouts, so what their main text
    is needs no labels.
    """
    html = F.col(html_column)
    stock = pages.where(F.length(html) <= LONGEST).select(html.alias("page")).limit(SAMPLE).collect()
    labeller = fitted_labeller([b.text for row in stock for b in text_blocks(row.page, Paths())]) if stock else BlockLabeller()
    shared = pages.sparkSession.sparkContext.broadcast(labeller.p)
    kept = [c for c in pages.columns if c != "text"]
    rows = pages.select(*[F.col(f"`{c}`") for c in kept if c != html_column], F.coalesce(html, F.lit("")).alias(html_column))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = BlockLabeller()
        model.p = shared.value
        for batch in batches:
            texts = main_texts(batch.column(html_column).to_pylist(), model)
            others = [n for n in batch.schema.names if n != html_column]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in others), pa.array(texts, pa.string())], [*others, "text"])

    schema = rows.drop(html_column).withColumn("text", F.lit("")).schema
    return rows.mapInArrow(extract, schema)
