"""Extract the main text of web pages with a conditional random field over their leaf blocks."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.batches import split_text_batches
from curbcast.llm.block_features import extract_block_features
from curbcast.llm.chain_model import ChainModel, fit_chain_model
from curbcast.llm.expressions import text_of
from curbcast.llm.html_blocks import BOILERPLATE_PARTS, Page
from curbcast.llm.page_layouts import SyntheticPage
from curbcast.llm.tables import save

# Maximum blocks per training chain. Longer pages are split for training but decoded whole.
CHAIN_BLOCKS = 128


def label_pages(
    pages: DataFrame, sample_pages: int = 200, n_layouts: int = 1300
) -> DataFrame:
    """Generate training rows of ``html`` and ``main_text`` from a sample of unlabelled pages.

    Pages with an ``<article>`` element are labelled from that markup. The sampled text is also
    rendered into about ``n_layouts`` synthetic layouts, with and without semantic markup.
    """
    sample = _sample_by_hash(pages.select(text_of("html").alias("text")), sample_pages)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled = [html for batch in batches for html in batch["text"].to_pylist()]
        for page_index, html in enumerate(sampled):
            page, rows = Page(html), []
            article = [
                block.text
                for block in page.blocks
                if "in:article" in (ancestry := page.ancestry[block.element])
                and not ancestry & BOILERPLATE_PARTS
            ]
            if article:
                rows.append({"html": html, "main_text": "\n".join(article)})
            if paragraphs := article or [block.text for block in page.blocks]:
                for seed in range(page_index, n_layouts, len(sampled)):
                    layout = SyntheticPage(paragraphs, str(seed))
                    rows.append(
                        {"html": layout.html, "main_text": "\n".join(layout.article)}
                    )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return save(sample.mapInArrow(label_batches, "html STRING, main_text STRING"))


def train_extractor(labelled_pages: DataFrame, sample_chains: int = 1500) -> ChainModel:
    """Fit the model on pages with ``html`` and ``main_text`` (one block per line).

    At most ``sample_chains`` block chains are collected to the driver, as feature names and labels.
    Nulls are treated as empty strings. With no labelled blocks, the model extracts nothing.
    """

    def build_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            rows = []
            for html, main_text in zip(*batch.to_pydict().values()):
                page = Page(html)
                features = extract_block_features(page)
                labels = _label_main_text_blocks(page, main_text)
                for start in range(0, len(labels), CHAIN_BLOCKS):
                    span = slice(start, start + CHAIN_BLOCKS)
                    rows.append(
                        {
                            "features": list(map(sorted, features[span])),
                            "labels": labels[span],
                        }
                    )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    pages = labelled_pages.select(
        text_of("html").alias("text"), text_of("main_text").alias("main_text")
    )
    schema = "features ARRAY<ARRAY<STRING>>, labels ARRAY<BOOLEAN>"
    chains = _sample_by_hash(pages, sample_chains).mapInArrow(build_chains, schema)
    return fit_chain_model(
        chains.orderBy(F.xxhash64(*chains.columns)).take(sample_chains)
    )


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Extract the main text of ``html`` into ``text``, replacing any column of that name.

    The text has one line per block, with whitespace collapsed to single spaces. Null, empty and
    boilerplate-only pages produce an empty string. Each page is processed independently and in
    full, and other columns are preserved.
    """

    def extract_page_text(html: pa.Scalar) -> str:
        page = Page(html.as_py())
        labelled_blocks = zip(page.blocks, model.decode(extract_block_features(page)))
        return "\n".join(block.text for block, is_main in labelled_blocks if is_main)

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(map(extract_page_text, htmls), pa.string())

    return pages.withColumn("text", extract(text_of("html")))


def _sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` distinct rows with the smallest hashes, shuffling about twice as many."""
    row_hash = F.xxhash64("*")
    n_distinct = df.agg(F.approx_count_distinct(row_hash)).first()[0]
    candidates = df.filter(
        row_hash / 2.0**64 + 0.5 <= (2 * size + 20) / max(n_distinct, 1)
    )
    return candidates.distinct().orderBy(F.xxhash64(*df.columns)).limit(size)


def _label_main_text_blocks(page: Page, main_text: str) -> list[bool]:
    """Label each block by whether it is a line of ``main_text``.

    Boilerplate may repeat a line, so among identical blocks, prefer those whose container holds
    the most main text.
    """
    line_counts = Counter(" ".join(line.split()) for line in main_text.split("\n"))
    container_scores = Counter()
    labels = [False] * len(page.blocks)
    for block in page.blocks:
        container_scores[block.element.container] += len(block.text) * (
            block.text in line_counts
        )
    ranked_blocks = sorted(
        enumerate(page.blocks),
        key=lambda pair: -container_scores[pair[1].element.container],
    )
    for index, block in ranked_blocks:
        labels[index] = line_counts[block.text] > 0
        line_counts[block.text] -= 1
    return labels
