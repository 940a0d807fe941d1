"""Extract the main text of web pages with a wrapper inferred for each host.

The wrapper (see `wrappers`) records where a host's pages differ, and by how much. The article is
the subtree that holds most of the variable, non-link text. Slots that are constant across pages are
template text and are removed, as are elements that the markup identifies as boilerplate.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.llm import wrappers
from moodlake.llm.arrays import split_batches
from moodlake.llm.frames import Steps, extend_schema
from moodlake.llm.markup import HEADING_TAGS, read_page
from moodlake.llm.wrappers import TEXT, Term
from moodlake.operators.joins import join_lookup

# Maximum number of rare terms per wrapper. The template is always kept, regardless of its size.
MAX_TERMS = 1000

# Text counts as template text if it is identical on at least this many pages and half of all pages.
TEMPLATE_PAGES = 3

# The article search descends into a subtree that holds at least this share of the variable text.
ARTICLE_SHARE = 0.6

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer hidden masthead menu nav navbar
    navigation newsletter notice popup promo related share sidebar sponsor sponsored subscribe
    widget""".split()
)

_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_URL_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_MERGE_PARTS = 64
_BATCH_BYTES = 1 << 20


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one (`host`, `wrapper`) row per host, with the wrapper serialized as JSON.

    Pages without a host are ignored. Each task aligns the pages it reads, so no page is shuffled.
    The partial wrappers are then merged in two stages, the first salted, so that the largest host
    is not processed by a single task.
    """
    host_pages_df = pages.select(
        _extract_host().alias("host"), F.col("html").alias("wrapper")
    )
    host_pages_df = host_pages_df.filter(F.isnotnull("host") & F.isnotnull("wrapper"))
    wrappers_df = _align_by_host(host_pages_df, partial(read_page, with_blocks=False))
    salt = F.pmod(F.xxhash64("wrapper"), F.lit(_MERGE_PARTS))
    wrappers_df = _align_by_host(
        wrappers_df.repartition("host", salt), wrappers.from_json
    )
    return _align_by_host(wrappers_df.repartition("host"), wrappers.from_json)


def extract_main_text(
    pages: DataFrame, known_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from each row's full `html`.

    Character references are decoded, whitespace inside a block collapses to one space, and blocks
    are joined by \\n in page order; <br> ends a block. The text is empty for a null page or one
    without an article. Wrappers are inferred from `pages` unless `known_wrappers` is provided.
    A page without a host, or without a wrapper, is used as its own wrapper.
    """
    if known_wrappers is None:
        with Steps(pages.sparkSession) as steps:
            known_wrappers = steps.result(infer_wrappers(pages), "wrappers")
    host_pages_df = pages.select(
        "page_id", "url", "html", _extract_host().alias("host")
    )
    joined_df = join_lookup(host_pages_df, known_wrappers, "host", "left").drop("host")
    return joined_df.mapInArrow(
        _extract_text_batches,
        extend_schema(pages.select("page_id", "url"), "text string"),
    )


def _extract_host() -> Column:
    return F.nullif(F.lower(F.regexp_extract("url", _URL_HOST_PATTERN, 1)), F.lit(""))


def _align_by_host(df: DataFrame, parse: Callable[[str], Term]) -> DataFrame:
    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in split_batches(batches, "wrapper", _BATCH_BYTES)
            for pair in zip(
                batch["host"].to_pylist(), batch["wrapper"].to_pylist(), strict=True
            )
        )
        output_rows = []
        for host, host_rows in groupby(pairs, itemgetter(0)):
            wrapper = parse(next(host_rows)[1])
            for _, text in host_rows:
                wrapper = _prune_wrapper(wrappers.align(wrapper, parse(text)))
            output_rows.append({"host": host, "wrapper": wrappers.to_json(wrapper)})
            if len(output_rows) == 100:
                yield pa.RecordBatch.from_pylist(output_rows)
                output_rows = []
        if output_rows:
            yield pa.RecordBatch.from_pylist(output_rows)

    # Sort for determinism, so that a retried task infers the same wrappers.
    sorted_df = df.sortWithinPartitions("host", "wrapper")
    return sorted_df.mapInArrow(align_partition, "host string, wrapper string")


def _prune_wrapper(wrapper: Term) -> Term:
    return wrappers.prune(
        wrapper, MAX_TERMS, partial(_is_boilerplate, in_article=False)
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html", 4 * _BATCH_BYTES):
        encoded = batch["wrapper"].dictionary_encode()
        wrappers_by_index = dict(
            enumerate(map(wrappers.from_json, encoded.dictionary.to_pylist()))
        )
        rows = zip(batch["html"].to_pylist(), encoded.indices.to_pylist(), strict=True)
        texts = [
            extract_page_text(markup, wrappers_by_index.get(index))
            for markup, index in rows
        ]
        yield batch.select([0, 1]).append_column("text", pa.array(texts, pa.string()))


def extract_page_text(markup: str | None, wrapper: Term | None) -> str:
    """Align one page with its host's wrapper and concatenate the article's text blocks."""
    page = read_page(markup, with_blocks=True)
    aligned = wrappers.align(wrapper, page) if wrapper else page
    # Add 1 to the threshold because alignment counts the current page again.
    content = _remove_boilerplate(
        aligned, max(TEMPLATE_PAGES + 1, aligned.seen / 2), in_article=False
    )
    if not _has_variable_text(content):
        # All pages are duplicates, so template text cannot be distinguished from the article.
        content = _remove_boilerplate(aligned, float("inf"), in_article=False)
    slots = (
        slot for term in _select_article_terms(content) for slot in wrappers.walk(term)
    )
    return "\n".join(
        text for _, text in sorted(block for slot in slots for block in slot.blocks)
    )


def _tag_name(term: Term) -> str:
    return term.label.partition(" ")[0]


def _has_variable_text(term: Term) -> bool:
    return any(
        node.label == TEXT and node.constant is None for node in wrappers.walk(term)
    )


def _remove_boilerplate(
    term: Term, min_template_pages: float, in_article: bool
) -> Term:
    """Return the term without boilerplate elements, template text and link lists."""
    children = []
    for child in term.children:
        tag = _tag_name(child)
        if tag == TEXT:
            is_template = (
                child.constant is not None and child.seen >= min_template_pages
            )
            if not is_template or in_article and _is_prose(term):
                children.append(child)
        elif not _is_boilerplate(child, in_article):
            children.append(
                _remove_boilerplate(
                    child, min_template_pages, in_article or tag == "article"
                )
            )
    return term._replace(children=tuple(children))


def _is_prose(term: Term) -> bool:
    """Check for a heading or plain paragraph. Inside <article>, these are kept even if constant."""
    return term.label == "p" or _tag_name(term) in HEADING_TAGS


def _is_boilerplate(term: Term, in_article: bool) -> bool:
    tag, *words = term.label.split()
    if tag == "header" and in_article:
        return False
    if tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words):
        # Some sites wrap the whole page in a form, or in a class such as "with-sidebar".
        return in_article or tag not in _CONTAINER_TAGS or not _contains_article(term)
    if tag in ("ul", "ol", "div") and not in_article:
        slots = list(wrappers.walk(term))
        return sum(slot.link_chars for slot in slots) > 0.8 * sum(
            slot.chars for slot in slots
        )
    return False


def _contains_article(term: Term) -> bool:
    tags = set(map(_tag_name, wrappers.walk(term)))
    return "p" in tags and not tags.isdisjoint(("h1", "main"))


def _content_weight(term: Term, pages: int) -> float:
    """Return the non-link text length averaged over `pages`; 0 if the current page has no text here.

    Each block of the current page counts for at least its slot's mean length, so a slot that is
    rare or new to the wrapper is not outweighed merely because another was seen more often.
    """
    slots = list(wrappers.walk(term))
    if not any(slot.blocks for slot in slots):
        return 0
    return 1 / pages + sum(
        (slot.chars - slot.link_chars) * max(1 / pages, len(slot.blocks) / slot.seen)
        for slot in slots
        if slot.chars
    )


def _select_article_terms(content: Term) -> list[Term]:
    """Return the <article> or <main> terms, falling back to the highest-weight subtree."""
    # Trust a semantic tag if either the per-page weights or the host's totals support it.
    for tag, num_pages in product(("article", "main"), (content.seen, 1)):
        tagged = _find_outermost(content, tag)
        weight_fn = partial(_content_weight, pages=num_pages)
        # Tagged terms that occur only on other pages are excluded from both weights.
        tagged_weight = sum(map(weight_fn, tagged))
        other_weight = weight_fn(content) - weight_fn(
            content._replace(children=tuple(tagged))
        )
        if tagged_weight and tagged_weight >= (1 - ARTICLE_SHARE) * (
            tagged_weight + other_weight
        ):
            return tagged
    titles, num_pages = [], content.seen
    while content.children:
        weights = [_content_weight(child, num_pages) for child in content.children]
        best_child = content.children[weights.index(max(weights))]
        is_single_container = (
            not best_child.cycle and _tag_name(best_child) in _CONTAINER_TAGS
        )
        if not is_single_container or max(weights) < ARTICLE_SHARE * sum(weights):
            break
        titles += [child for child in content.children if _tag_name(child) == "h1"]
        content = best_child
    return [*titles, content]


def _find_outermost(term: Term, tag: str) -> list[Term]:
    if _tag_name(term) == tag:
        return [term]
    return [match for child in term.children for match in _find_outermost(child, tag)]
