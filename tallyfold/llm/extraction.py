"""Extract the main text of web pages with a recurrent block classifier.

Each page is a sequence of leaf blocks. A bidirectional LSTM runs over their tag-path and
hashed-word vectors, so every block is classified in the context of the whole page.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyfold.llm import lstm
from tallyfold.llm.batches import as_strings, sliced_udf
from tallyfold.llm.corpus import (
    draw,
    lowest,
    checkpoint_and_free_shuffle,
    text_or_empty,
)
from tallyfold.llm.html_blocks import parse_leaf_blocks
from tallyfold.llm.html_examples import generate_page_examples
from tallyfold.llm.html_features import NUM_FEATURES, block_vectors

TRAINING_TASKS = 6


def fit(
    pages: DataFrame,
    *,
    max_training_pages: int = 500,
    layouts: int = 1500,
    hidden_size: int = 24,
    num_updates: int = 300,
) -> lstm.BiLstm | None:
    """Train the block classifier on labels inferred from markup, or return None if pages are blank.

    The training set is a hash-based sample of at most ``max_training_pages`` pages, augmented with
    about ``layouts`` synthetic layouts of their articles. Each page or layout is one training
    sequence containing all of its blocks.
    """
    non_empty_pages = pages.select(text_or_empty("html").alias("html")).filter(
        col("html") != ""
    )
    sample = lowest(non_empty_pages, draw("html"), max_training_pages, "html")
    sample = checkpoint_and_free_shuffle(sample.repartition(TRAINING_TASKS))
    layouts_per_page = layouts // max(sample.count(), 1)

    def make_examples(htmls: pa.Array) -> pa.Array:
        serialized = [
            [
                np.column_stack(example).tobytes()
                for example in generate_page_examples(html, layouts_per_page)
            ]
            for html in as_strings(htmls)
        ]
        return pa.array(serialized, pa.list_(pa.binary()))

    example_rows = sample.select(
        "priority", sliced_udf(make_examples, "array<binary>")("html")
    ).collect()
    matrices = [
        np.frombuffer(example, np.float32).reshape(-1, NUM_FEATURES + 1)
        for _, page_examples in sorted(example_rows)
        for example in page_examples
    ]
    examples = [(matrix[:, :-1], matrix[:, -1]) for matrix in matrices]
    return (
        lstm.train(examples, hidden=hidden_size, updates=num_updates)
        if examples
        else None
    )


def extract(pages: DataFrame, model: lstm.BiLstm | None) -> DataFrame:
    """Add a ``text`` column with all article blocks of ``html``, one per line in page order.

    Character references are decoded and whitespace within a block is collapsed. The text is empty
    if the page is null, empty or has no article, or if ``model`` is None. Malformed markup is
    parsed on a best-effort basis, and there is no limit on page length or nesting depth.

    All rows are preserved, including duplicates, and any existing ``text`` column is replaced.
    Empty input produces an empty result. No shuffle is required.
    """
    if model is None:
        return pages.withColumn("text", lit(""))

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(extract_main_texts(as_strings(htmls), model), pa.string())

    return pages.withColumn(
        "text", sliced_udf(extract_batch, "string")(text_or_empty("html"))
    )


def extract_main_texts(htmls: list[str], model: lstm.BiLstm) -> list[str]:
    """Return each page's text from the blocks with a predicted article probability above 0.5."""
    pages = [parse_leaf_blocks(html) for html in htmls]
    lengths = np.array([len(blocks) for blocks in pages])
    is_article = model.predict(block_vectors(pages), lengths) > 0.5
    return [
        "\n".join(block.text for block in compress(blocks, mask))
        for blocks, mask in zip(
            pages, np.split(is_article, np.cumsum(lengths)[:-1]), strict=True
        )
    ]
