"""Main text extraction from web pages, using each host's inferred template to locate the article.

The template's equivalence classes nest like the loops and conditionals of the program that generated the pages. An
element whose class occurs a fixed number of times is a slot. One whose class repeats is an item of a set, and a set
whose items have several fields holds records, such as comments or teasers. The body is the slot with the most novel
prose across the host, so a short article is still found next to long comments. The article is all content around the
body, up to the ancestor that also contains the headline, plus the constant headings that introduce it.

Elements missing from the template, as on hosts with very few pages, fall back to per-page statistics. A tag or full
name that indicates a menu, advert or similar excludes an element; a partial name match is only a tiebreaker.
"""

import math
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lower, regexp_extract, struct

from heliofleet.llm.arrays import BatchIterator
from heliofleet.llm.markup import (
    CONTAINERS,
    HEADINGS,
    START,
    TextBlock,
    Element,
    ParsedPage,
)
from heliofleet.llm.templates import infer_templates
from heliofleet.llm.words import limit_arrow_batch_size, iter_chunks, text_or_empty
from heliofleet.toolkit.joins import lookup_join
from heliofleet.workspace import materialize_and_clean_up

HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Prose is weighted down in record lists, such as comments or teasers, and up in an article or main element.
RECORD_WEIGHT, LANDMARK_WEIGHT = 0.2, 4
RECORD_TAGS = frozenset(["article", "div", "li"])
# An element is treated as rotating notices or adverts if its novelty is below this fraction of the article's.
ROTATION_THRESHOLD = 0.5
# A block is treated as a menu if less than this fraction of its text is outside links.
MIN_PROSE_RATIO = 0.25
# A slot after the body needs this fraction of the body's mean paragraph length, unless markup puts it in the article.
MIN_CONTINUATION_RATIO = 0.5
# Text in these elements introduces what follows, so it is treated as a lowest-level heading.
LABEL_TAGS = frozenset(["caption", "dt", "summary", "th"])


class TemplateToken(NamedTuple):
    """The class and statistics of one token in a host's template; see ``infer_templates``."""

    class_id: int
    parent_class: int | None
    pages: int
    least: int
    most: int
    prose: int
    novel: int


class Template(NamedTuple):
    """A host's template: its ``tokens``, its repeating classes (``sets``), and the sets that hold ``records``."""

    tokens: dict[int, TemplateToken]
    sets: set[int]
    records: set[int]

    @classmethod
    def of(cls, rows: Iterable[dict]) -> "Template":
        """Build a template from token rows. An item's fields are the elements of its class and its child classes."""
        tokens = {
            row["token"]: TemplateToken(*map(row.get, TemplateToken._fields))
            for row in rows
        }
        elements = [entry for token, entry in tokens.items() if token % 4 == START]
        sets = {entry.class_id for entry in elements if entry.least < entry.most}
        field_counts = Counter(
            class_id
            for entry in elements
            for class_id in {entry.class_id, entry.parent_class}
        )
        return cls(
            tokens, sets, {class_id for class_id in sets if field_counts[class_id] > 2}
        )


class ElementContext(NamedTuple):
    """An element's slot and its enclosing landmark, record and suspected boilerplate element, if any."""

    slot: Element
    landmark: Element | None = None
    record: Element | None = None
    doubtful: Element | None = None
    in_item: bool = False
    opens_item: bool = False


def extract_main_text(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.02
) -> DataFrame:
    """Return ``page_id, url, text`` for every input row of ``page_id, url, html``.

    The text is the article's blocks in document order, joined by two newlines, with character references decoded and
    whitespace normalized. Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed.

    Null, empty or textless HTML gives an empty string; malformed and very long pages are parsed in full. A page with
    no host, or whose host has fewer than ``min_pages`` pages, is processed without a template. Ties between slots go
    to the first. Duplicate rows and rows with a null id are preserved, other columns are ignored, and empty input
    gives empty output.
    """
    limit_arrow_batch_size(pages.sparkSession)
    host = lower(regexp_extract("url", HOST_PATTERN, 1)).alias("host")
    pages_with_host = pages.select(
        col("page_id").cast("long"), "url", host, text_or_empty("html")
    )

    def build_host_templates() -> DataFrame:
        tokens = infer_templates(
            pages_with_host.filter("host != ''"), min_pages, min_share
        )
        return tokens.groupBy("host").agg(
            collect_list(struct("token", *TemplateToken._fields)).alias("template")
        )

    def extract(batches: BatchIterator) -> BatchIterator:
        for chunk in iter_chunks(batches, "html"):
            templates, texts = {}, []
            for hostname, template, html in zip(
                chunk["host"].to_pylist(), chunk["template"], chunk["html"].to_pylist()
            ):
                if hostname not in templates:
                    templates[hostname] = Template.of(template.as_py() or [])
                texts.append(
                    "\n\n".join(
                        block.text
                        for block in select_main_blocks(
                            ParsedPage(html), templates[hostname]
                        )
                    )
                )
            yield pa.record_batch(
                {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}
            )

    pages_with_template = lookup_join(
        pages_with_host,
        materialize_and_clean_up(pages.sparkSession, build_host_templates, "templates"),
        ["host"],
        spread="page_id",
    )
    return pages_with_template.mapInArrow(
        extract, "page_id long, url string, text string"
    )


def select_main_blocks(page: ParsedPage, template: Template) -> list[TextBlock]:
    """Return the article's headline and content blocks, plus the headings and labels that introduce them."""
    contexts = _build_element_contexts(page, template)
    tokens = template.tokens
    body = _find_main_content_slot(page, tokens, contexts)
    landmark = contexts[body].landmark
    headline = _find_headline(page, tokens, landmark or body)
    region = landmark or _find_common_ancestor(body, headline)
    body_indices = [
        index
        for index in range(body.first, body.last)
        if contexts[page.blocks[index].element].slot is body
    ]
    body_entries = [
        tokens[token]
        for token in {page.blocks[index].element.token for index in body_indices}
        & tokens.keys()
    ]
    novelty = (
        sum(entry.novel for entry in body_entries)
        / max(sum(entry.prose for entry in body_entries), 1)
        if body_entries
        else 1
    )
    boilerplate = _find_boilerplate(page, tokens, body, body_indices, novelty)
    mean_paragraph_length = sum(
        page.blocks[index].prose for index in body_indices
    ) / max(len(body_indices), 1)

    def is_aside(container: Element | None) -> bool:
        """Check whether an element neither contains the body nor starts with a section heading."""
        if container is None or (
            container.first <= body.first and body.last <= container.last
        ):
            return False
        first_block = page.blocks[container.first]
        return not (first_block.element.tag in ("h2", "h3") and first_block.prose)

    def is_content(index: int) -> bool:
        element, token, text, prose = page.blocks[index]
        context = contexts[element]
        entry = tokens.get(element.token)
        after_body = bool(body_indices) and index > body_indices[-1]
        is_body_text = (
            context.slot is body and not element.named and element.tag not in CONTAINERS
        )
        is_rotating = (
            entry
            and not is_body_text
            and entry.novel < ROTATION_THRESHOLD * novelty * entry.prose
        )
        is_menu = prose < MIN_PROSE_RATIO * len(text) and not (
            is_body_text and element.parent is body
        )
        is_trailing_record = (
            after_body and context.slot is not body and is_aside(context.record)
        )
        is_too_short = (
            not landmark
            and index >= body.last
            and context.slot.prose < MIN_CONTINUATION_RATIO * mean_paragraph_length
        )
        is_suspect = is_aside(context.doubtful) and not (
            landmark and element.tag not in CONTAINERS
        )
        return not (
            element.chrome
            or token in boilerplate
            or is_rotating
            or is_menu
            or is_trailing_record
            or is_too_short
            or is_suspect
        )

    start = region.first if landmark and landmark.tag == "article" else body.first
    indices = range(start if headline is None else min(headline, start), region.last)
    content_indices = {
        index for index in indices if index == headline or is_content(index)
    }
    return [
        page.blocks[index]
        for index in sorted(
            content_indices | _find_label_blocks(page, region, indices, content_indices)
        )
    ]


def _find_common_ancestor(body: Element, headline: int | None) -> Element:
    """Return the lowest common ancestor of the body and the headline, or the body if that ancestor is the root."""
    region = body
    while headline is not None and headline < region.first:
        region = region.parent
    return region if region.parent else body


def _find_label_blocks(
    page: ParsedPage, region: Element, indices: range, content_indices: set[int]
) -> set[int]:
    """Find headings and labels followed by content in their section, before any heading of equal or higher rank."""
    labels, next_content, headings_between = set(), math.inf, set()
    for index in reversed(indices):
        element, _, _, prose = page.blocks[index]
        if element.tag not in HEADINGS and element.tag not in LABEL_TAGS:
            next_content, headings_between = (
                (index, set())
                if index in content_indices
                else (next_content, headings_between)
            )
            continue
        section = element.parent
        while (
            section.tag in ("header", "hgroup", "tr", "thead") and section is not region
        ):
            section = section.parent
        is_superseded = element.tag in HEADINGS and any(
            tag <= element.tag for tag in headings_between
        )
        if (
            prose
            and next_content < section.last
            and region.first <= index
            and not (section.chrome or is_superseded)
        ):
            labels.add(index)
        headings_between |= {element.tag} & HEADINGS
    return labels


def _find_boilerplate(
    page: ParsedPage,
    tokens: dict[int, TemplateToken],
    body: Element,
    body_indices: list[int],
    novelty: float,
) -> set[int]:
    """Return the tokens of the text blocks generated by the template.

    Duplicates of an article also have equal occurrence vectors, but are not boilerplate. So nothing is returned if the
    body slot has low novelty across the host, and text found on only some pages is excluded from the result if it
    makes up most of the slot on this page.
    """
    if novelty <= ROTATION_THRESHOLD:
        return set()
    n_pages = tokens[body.token].pages if body.token in tokens else math.inf
    template_tokens = {block.token for block in page.blocks if block.token in tokens}
    sitewide_tokens = {
        token for token in template_tokens if tokens[token].pages >= n_pages
    }
    other_blocks = [
        block
        for block in map(page.blocks.__getitem__, body_indices)
        if block.token not in sitewide_tokens
    ]
    is_duplicate = 2 * sum(
        block.prose for block in other_blocks if block.token in template_tokens
    ) > sum(block.prose for block in other_blocks)
    return sitewide_tokens if is_duplicate else template_tokens


def _build_element_contexts(
    page: ParsedPage, template: Template
) -> dict[Element, ElementContext]:
    counts = Counter(element.token for element in page.elements)
    contexts = {page.root: ElementContext(page.root)}
    for element in page.elements[1:]:
        parent_context = contexts[element.parent]
        entry = template.tokens.get(element.token)
        repeats_on_page = counts[element.token] > 1
        in_set = (
            entry.class_id in template.sets
            if entry
            else repeats_on_page and element.tag != "td"
        )
        has_fields = (
            entry.class_id in template.records
            if entry
            else element.last - element.first > 1
        )
        in_item = parent_context.in_item or parent_context.opens_item
        is_repeated_item = repeats_on_page and (
            in_item or element.named or element.tag == "section"
        )
        is_slot = element.tag in CONTAINERS and not (in_set or is_repeated_item)
        is_item = not is_slot and element.tag in RECORD_TAGS
        in_article = (
            parent_context.landmark and parent_context.landmark.tag == "article"
        )
        contexts[element] = ElementContext(
            element if is_slot else parent_context.slot,
            (
                element
                if element.tag == "article" or (element.landmark and not in_article)
                else parent_context.landmark
            ),
            parent_context.record or (element if is_item and has_fields else None),
            element if element.doubtful else parent_context.doubtful,
            in_item and not is_slot,
            is_item,
        )
    return contexts


def _find_main_content_slot(
    page: ParsedPage,
    tokens: dict[int, TemplateToken],
    contexts: dict[Element, ElementContext],
) -> Element:
    """Return the slot with the highest weighted prose score.

    An element contributes its mean novel prose across the host's pages. If it is missing from the template, or several
    slots share its slot's token, its prose on this page is used instead.
    """
    slot_counts = Counter(
        element.token
        for element, context in contexts.items()
        if context.slot is element
    )
    page_prose = Counter()
    for block in page.blocks:
        page_prose[block.element] += 0 if block.token in tokens else block.prose
    scores, seen_tokens = {page.root: 0.0}, set()
    for element, context in contexts.items():
        if element.chrome or element.token in seen_tokens:
            continue
        prose = page_prose[element]
        entry = tokens.get(element.token)
        if entry and slot_counts[context.slot.token] == 1:
            prose = entry.novel / entry.pages
            seen_tokens.add(element.token)
        is_secondary = context.in_item or (context.doubtful and not context.landmark)
        weight = (
            RECORD_WEIGHT
            if is_secondary
            else LANDMARK_WEIGHT if context.landmark else 1
        )
        scores[context.slot] = scores.get(context.slot, 0) + weight * (
            prose + element.landmark
        )
    return max(scores, key=scores.get)


def _find_headline(
    page: ParsedPage, tokens: dict[int, TemplateToken], region: Element
) -> int | None:
    """Return the block index of the region's first ``h1``, or else the last one before it, skipping the site name."""
    headings = [
        index for index in range(region.last) if page.blocks[index].element.tag == "h1"
    ]
    for index in sorted(
        headings, key=lambda index: (index < region.first, abs(index - region.first))
    ):
        element, token, text, prose = page.blocks[index]
        if index >= region.first and region.tag == "article":
            return index
        if (
            prose
            and token not in tokens
            and (not element.chrome or page.title.startswith(text))
        ):
            return index
    return None
