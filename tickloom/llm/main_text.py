"""Main-text extraction by tag-path ratios.

Based on Wu et al., "Web News Extraction via Tag Path Feature Fusion" (2016). An article's
paragraphs share a tag path that holds a lot of punctuated text in few nodes; menus, adverts and
comments do not. For each page:

1. text length and punctuation are aggregated per path, as totals and as ratios per node;
2. these features are fused into one score, weighted by the path's semantic markup;
3. scores are smoothed over the path tree, so that headings, lists and quotations are retained
   with the surrounding paragraphs;
4. blocks whose paths reach a given fraction of the best score form the main text.

Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from tickloom.llm.batches import decoded, map_texts
from tickloom.llm.html_blocks import HEADINGS, Block, TagPath, parse_blocks

# Sentence punctuation of Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?،؟।。，、；：！？]")
# Score multipliers for paths outside the article, and for each step away from the headline.
_OUTSIDE_WEIGHT, _STEP_WEIGHT = 0.1, 0.7
_MAX_TREE_DISTANCE = 6
_MAX_LINK_DENSITY = 0.6
# Minimum repetitions for a multi-part element to count as a list of comments or teasers.
_MIN_RECORDS = 3
# Set above the punctuation count of a typical byline.
_MIN_ARTICLE_PUNCTUATION = 3
_LANDMARK_TAGS = frozenset("article footer h1 main nav".split())
_WRAPPER_TAGS = frozenset("article div form main section table td".split())


def extract_main_text(pages: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Extract the main text from each row's `html`, returning `page_id`, `url`, `text`, `n_chars`.

    Blocks are joined by newlines in page order, with character references decoded and whitespace
    collapsed; a `<br>` ends a block. A null page, or one without content, yields an empty string.
    `threshold` is the fraction of the page's best score that a path must reach to be included.
    """

    def extract_batch(html_pages: list[bytes]) -> list[str]:
        return [extract_page_text(decoded(html), threshold) for html in html_pages]

    texts = pages.select("page_id", "url", col("html").alias("text"))
    texts = texts.withColumn("text", map_texts(extract_batch, pa.string()))
    return texts.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, threshold: float = 0.6) -> str:
    """Extract the main text of a single page."""
    paths, blocks = parse_blocks(html)
    _propagate_boilerplate_flags(paths, blocks)
    by_path = defaultdict(list)
    for block in blocks:
        by_path[block.path].append(block)
    candidates = {
        path: group
        for path, group in by_path.items()
        if _is_content_candidate(path, group)
    }
    candidates = _drop_nested_comments(paths, candidates)
    if not candidates:
        return ""

    weights = _markup_weights(paths, candidates)
    scores = {
        path: _content_density_score(group) * weights[path]
        for path, group in candidates.items()
    }
    best_path = max(scores, key=scores.get)
    headline = _find_headline(blocks[: blocks.index(candidates[best_path][0]) + 1])
    smoothed = _smooth_scores(
        paths, scores, best_path, _find_article_root(best_path, headline)
    )
    selected = {
        path for path in candidates if smoothed[path] >= threshold * scores[best_path]
    }
    return "\n".join(
        block.text for block in blocks if block.path in selected or block is headline
    )


def _propagate_boilerplate_flags(paths: list[TagPath], blocks: list[Block]) -> None:
    """Propagate boilerplate flags to descendants, except from wrappers such as a page-wide form.

    A flagged element is a wrapper if it has more text than the unflagged part of the page and holds
    a landmark tag that occurs once, while the unflagged part has no headline and no article.
    """
    regions = {None: None}
    landmarks = defaultdict(set)
    chars = Counter()
    for path in paths:
        regions[path] = (
            path if path.is_chrome or path.is_header else regions[path.parent]
        )
        if path.tag in _LANDMARK_TAGS and path.elements == 1:
            landmarks[regions[path if path.tag in _WRAPPER_TAGS else path.parent]].add(
                path.tag
            )
    for block in blocks:
        chars[regions[block.path]] += len(block.text) - block.link_chars
    unflagged = {block.path for block in blocks if regions[block.path] is None}
    wrappers = [
        path
        for path in landmarks
        if chars[path] > chars[None] and path.tag in _WRAPPER_TAGS
    ]
    if wrappers and not any(path.in_article or path.tag == "h1" for path in unflagged):
        for path in max(
            wrappers, key=lambda w: ("h1" in landmarks[w], chars[w])
        ).lineage():
            path.is_chrome = path.is_header = False
    for path in paths:
        path.inherit()


def _is_content_candidate(path: TagPath, blocks: list[Block]) -> bool:
    """Return False for boilerplate, link lists and header content other than article headings."""
    if path.in_chrome:
        return False
    if path.tag == "h1" and path.in_article:
        return True
    link_chars = sum(b.link_chars for b in blocks)
    chars = sum(len(b.text) for b in blocks)
    are_sentences = link_chars < chars and all(
        _PUNCTUATION.match(b.text[-1]) for b in blocks
    )
    if link_chars > _MAX_LINK_DENSITY * chars and not (
        path.in_article and are_sentences
    ):
        return False
    return not path.in_header or path.in_article and path.tag in HEADINGS


def _drop_nested_comments(
    paths: list[TagPath], candidates: dict[TagPath, list]
) -> dict[TagPath, list]:
    """Drop comments: untitled `<article>` elements nested in an article with its own sentences."""
    article_by_path = {None: None}
    punctuation_counts = Counter()
    for path in paths:
        article_by_path[path] = (
            path if path.tag == "article" else article_by_path[path.parent]
        )
    nested = {
        path for path in paths if path.tag == "article" and article_by_path[path.parent]
    }
    if not (
        nested := nested.difference(
            article_by_path[path] for path in candidates if path.tag == "h1"
        )
    ):
        return candidates
    for path, blocks in candidates.items():
        if path.tag not in HEADINGS:
            punctuation_counts[article_by_path[path]] += _count_punctuation(blocks)
    in_comment = {None: False}
    for path in paths:
        is_comment = (
            path in nested
            and punctuation_counts[article_by_path[path.parent]]
            >= _MIN_ARTICLE_PUNCTUATION
        )
        in_comment[path] = is_comment or in_comment[path.parent]
    return {path: blocks for path, blocks in candidates.items() if not in_comment[path]}


def _count_punctuation(blocks: list[Block]) -> int:
    return sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)


def _content_density_score(blocks: list[Block]) -> float:
    """Return the geometric mean of text and punctuation density, per node and per container.

    Dividing by the container count ranks a multi-paragraph article above one-paragraph comments.
    """
    chars = sum(len(block.text) - block.link_chars for block in blocks)
    punctuation = _count_punctuation(blocks)
    divisors = len(blocks), len({block.container for block in blocks})
    return (
        prod(1 + n / divisor for n in (chars, punctuation) for divisor in divisors)
        ** 0.25
    )


def _markup_weights(
    paths: list[TagPath], candidates: dict[TagPath, list]
) -> dict[TagPath, float]:
    has_article = any(
        path.in_article and path.tag not in HEADINGS for path in candidates
    )
    headlines = [path for path in candidates if path.tag == "h1"]
    distances = _distances_from_headline(
        max(headlines, key=lambda path: path.in_article, default=None), paths
    )
    return {
        path: (_OUTSIDE_WEIGHT if has_article and not path.in_article else 1)
        * _STEP_WEIGHT ** min(distances[path.parent or path], _MAX_TREE_DISTANCE)
        for path in candidates
    }


def _distances_from_headline(
    headline: TagPath | None, paths: list[TagPath]
) -> dict[TagPath, int]:
    """Return each path's tree distance from the headline's parent; upward steps count double."""
    if headline is None:
        return dict.fromkeys(paths, 0)
    distances, path = {}, headline
    while path := path.parent:
        distances[path] = 2 * len(distances)
    for path in paths:
        if path not in distances:
            distances[path] = distances[path.parent] + 1
    return distances


def _find_headline(leading_blocks: list[Block]) -> Block | None:
    """Return the last `<h1>` block that does not look like the site name."""
    for block in reversed(leading_blocks):
        may_be_site_name = block.path.in_header or block.link_chars
        if block.path.tag == "h1" and not block.path.in_chrome:
            if block.path.in_article or not may_be_site_name:
                return block
    return None


def _find_article_root(best_path: TagPath, headline: Block | None) -> TagPath | None:
    """Return the best path's enclosing `<article>`, or its common ancestor with the headline."""
    headline_ancestors = set(headline.path.lineage()) if headline else ()
    ancestors = [
        path
        for path in best_path.lineage()
        if path.tag not in ("", "html", "body", "h1")
    ]
    articles = [path for path in ancestors if path.tag == "article"]
    return next(
        iter(articles or [path for path in ancestors if path in headline_ancestors]),
        None,
    )


def _smooth_scores(
    paths: list[TagPath],
    scores: dict[TagPath, float],
    best_path: TagPath,
    article_root: TagPath | None,
) -> dict[TagPath, float]:
    """Propagate each path's score up to its container, then down to the container's descendants.

    The best score applies to the whole article, and scores outside the article are down-weighted.
    Repeated records do not inherit scores from their ancestors.
    """
    in_article = {None: article_root is None}
    for path in paths:
        in_article[path] = path is article_root or in_article[path.parent]
    container_scores = defaultdict(float)
    for path, score in scores.items():
        is_container = path.parent is None or path.tag in (
            "article",
            "body",
            "div",
            "main",
            "td",
        )
        container = path if is_container else path.parent
        container_scores[container] = max(
            container_scores[container],
            score * (1 if in_article[path] else _OUTSIDE_WEIGHT),
        )
    container_scores[article_root or best_path] = scores[best_path]
    records = _find_repeated_records(paths, scores).difference(best_path.lineage())
    smoothed = {None: 0.0}
    for path in paths:
        smoothed[path] = max(
            0 if path in records else smoothed[path.parent], container_scores[path]
        )
    return smoothed


def _find_repeated_records(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> set[TagPath]:
    """Find repeated containers with text on several paths, such as a comment's author and body.

    A `<div>` with its own `<h2>` or `<h3>` is treated as an article section and excluded.
    """
    text_path_counts = Counter(scores.keys())
    for path in reversed(paths):
        text_path_counts[path.parent] += text_path_counts[path]
    heading_parents = (path.parent for path in scores if path.tag in ("h2", "h3"))
    sections = {path for path in heading_parents if path.tag == "div"}
    repeated = (
        path for path in paths if path.elements >= _MIN_RECORDS and path not in sections
    )
    return {
        path
        for path in repeated
        if path.tag in ("article", "div") and text_path_counts[path] > 1
    }
