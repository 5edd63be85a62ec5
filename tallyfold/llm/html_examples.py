"""Generate weakly supervised training examples for the block classifier.

Labels are inferred from each page's markup. The data is augmented by placing the article text in
random synthetic layouts and by masking semantic tags and names, so the classifier learns to use
context and generalizes to sites without semantic markup.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from html import escape

import numpy as np

from tallyfold.llm.html_blocks import (
    BY_ARTICLE,
    CONTENT_NAMES,
    BOILERPLATE_NAMES,
    BOILERPLATE_TAGS,
    HEADINGS,
    UNDECLARED,
    Block,
    parse_leaf_blocks,
)
from tallyfold.llm.html_features import (
    block_vectors,
    find_container,
    max_declaration_level,
    prose_length_by_container,
)

# Blocks above this link density count as navigation, unless explicitly marked as article content.
MAX_LINK_SHARE = 0.8

ARTICLE_TEMPLATES = (
    *["<p>{text}</p>"] * 10,
    '<p>{text} <a href="#">{phrase}</a></p>',
    '<p><a href="#">{phrase}</a></p>',
    "<p>{phrase}</p>",
    "<h2>{phrase}</h2><p>{text}</p>",
    "<h3>{phrase}</h3><p>{text}</p>",
    "<ul><li>{phrase}</li><li>{text}</li></ul>",
    "<ol><li>{text}</li><li>{phrase}</li></ol>",
    "<blockquote>{text}</blockquote>",
    "<pre>{text}</pre>",
    "<table><tr><th>{phrase}</th><td>{text}</td></tr></table>",
    "{text}<br>",
)
BOILERPLATE_REPEATS = (1, 1, 1, 1, 2, 3, 5, 10)
BOILERPLATE_TEMPLATES = (
    '<li><a href="#">{phrase}</a></li>',
    '<ul><li><a href="#">{phrase}</a></li><li><a href="#">{phrase}</a></li></ul>',
    '<a href="#">{phrase}</a> | ',
    '<h3>{phrase}</h3><p><a href="#">{text}</a></p>',
    '<p>{text} <a href="#">{phrase}</a></p>',
    "<div><b>{phrase}</b><p>{text}</p></div>",
    "<article><h4>{phrase}</h4><p>{text}</p></article>",
    "<div>{text}</div>",
    "<h1>{phrase}</h1>",
    "<p>{phrase}</p>",
    "{phrase} ",
)


def infer_labels_from_markup(blocks: Sequence[Block]) -> np.ndarray:
    """Label article blocks from the markup, falling back to the container with the most prose."""
    max_level = max_declaration_level(blocks)
    prose_lengths = prose_length_by_container(
        [block for block in blocks if not block.element.is_furniture]
    )
    largest_container = max(prose_lengths, key=prose_lengths.get, default=None)

    def is_article(block: Block) -> bool:
        element = block.element
        is_declared = max_level > UNDECLARED
        in_main_content = (
            element.declared == max_level
            if is_declared
            else find_container(block) is largest_container
        )
        is_prose = block.link_share <= MAX_LINK_SHARE or element.tag in HEADINGS
        return (
            in_main_content
            and not element.is_furniture
            and (is_prose or max_level == BY_ARTICLE)
        )

    return np.array([is_article(block) for block in blocks], np.float32)


def generate_page_examples(
    html: str, num_layouts: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield block vectors and labels for a page and ``num_layouts`` synthetic article layouts."""
    original_blocks = parse_leaf_blocks(html)
    texts = [
        block.text
        for block, label in zip(
            original_blocks, infer_labels_from_markup(original_blocks)
        )
        if label
    ]
    rng = random.Random(html)
    synthetic_pages = [
        parse_leaf_blocks(_random_layout(texts, rng))
        for _ in range(num_layouts if texts else 0)
    ]
    for blocks in filter(None, [original_blocks, *synthetic_pages]):
        vectors = block_vectors([blocks], anonymous=rng.random() < 0.4)
        yield vectors, infer_labels_from_markup(blocks)


def _random_layout(texts: Sequence[str], rng: random.Random) -> str:
    def render_template(template: str, max_words: int | None = None) -> str:
        words = escape(rng.choice(texts)).split()
        phrase = rng.choices(words, k=rng.randint(1, 6))
        return template.format(
            text=" ".join(words[:max_words]), phrase=" ".join(phrase)
        )

    def wrap_in_element(
        inner_html: str, tags: Sequence[str], class_names: Sequence[str]
    ) -> str:
        tag = rng.choice(tags)
        div_html = f'<div class="{rng.choice(class_names)}">{inner_html}</div>'
        return div_html if rng.random() < 0.4 else f"<{tag}>{inner_html}</{tag}>"

    def generate_boilerplate(max_sections: int) -> str:
        sections = []
        for template in rng.choices(
            BOILERPLATE_TEMPLATES, k=rng.randint(0, max_sections)
        ):
            repeats = rng.choice(BOILERPLATE_REPEATS)
            inner_html = "".join(
                render_template(template, rng.randint(5, 60)) for _ in range(repeats)
            )
            sections.append(
                wrap_in_element(
                    inner_html, sorted(BOILERPLATE_TAGS), sorted(BOILERPLATE_NAMES)
                )
            )
        return "".join(sections)

    body = [
        render_template(template)
        for template in rng.choices(ARTICLE_TEMPLATES, k=rng.randint(1, 14))
    ]
    body.insert(rng.randint(0, len(body)), generate_boilerplate(1))
    if rng.random() < 0.2:
        body[-1] = "<{0}>{1}</{0}>".format(rng.choice(["div", "section"]), body[-1])
    title = render_template("<h1>{phrase}</h1>") if rng.random() < 0.8 else ""
    article = wrap_in_element(
        title + "".join(body), ["article", "main", "div"], sorted(CONTENT_NAMES)
    )
    distractor = (
        render_template("<div><p>{text}</p></div>", 20) if rng.random() < 0.3 else ""
    )
    before, after = rng.sample(
        [distractor + generate_boilerplate(3), generate_boilerplate(4)], 2
    )
    depth = rng.randint(0, 2)
    return f"<html><body>{'<div>' * depth}{before}{article}{after}{'</div>' * depth}</body></html>"
