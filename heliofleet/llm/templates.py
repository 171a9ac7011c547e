"""Infer each host's page template from equivalence classes of tokens (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of its host. Tokens with equal vectors were generated by the
same part of the template, so an equivalence class that is frequent and contains markup is treated as such a part. A
class is valid if its tokens always appear in the same order and it nests properly with the other classes. Any text
between the tokens of valid classes is data.

Each vector is stored as the XOR of its entries' hashes, which supports partial aggregation per partition. No task
therefore needs all pages of a host, regardless of the host's size.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    bool_and,
    col,
    collect_list,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from heliofleet.llm.arrays import BatchIterator
from heliofleet.llm.markup import END, START, TEXT, ParsedPage
from heliofleet.llm.words import iter_chunks
from heliofleet.toolkit.joins import sort_merge_join, lookup_join
from heliofleet.workspace import materialize

TOKEN_ARRAY_COLUMNS = ("token", "within", "n", "prose", "sequence")


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.02
) -> DataFrame:
    """Return the template tokens of each host, inferred from all of its ``host, html`` rows.

    A class is frequent if it appears on at least ``min_pages`` pages and ``min_share`` of the host's pages, which also
    bounds the template size relative to the average page size. Each row holds a ``token``, its ``class_id`` and
    ``parent_class``, its enclosing element (``within``), its page count (``pages``) and its minimum and maximum count
    per page (``least``, ``most``). Element rows also hold the amount of ``prose`` directly inside the element and the
    ``novel`` portion of it, which is the data with duplicates counted once.
    """
    schema = ", ".join(
        ["host string", *[f"{name} array<long>" for name in TOKEN_ARRAY_COLUMNS]]
    )
    page_tokens = pages.select("host", "html").mapInArrow(_tokenize_pages, schema)
    page_tokens = materialize(
        page_tokens.withColumn("page", monotonically_increasing_id()), "page-tokens"
    )
    tokens = materialize(
        _find_frequent_tokens(page_tokens, min_pages, min_share), "template-tokens"
    )
    class_validity = _validate_classes(page_tokens, tokens)

    # Split each invalid class into one class per element, keeping only the text directly inside that element.
    elements = tokens.filter(_is_token_kind(START)).select(
        "host", col("token").alias("within"), "class_id"
    )
    annotated = lookup_join(
        tokens, class_validity, ["host", "class_id"], "inner", spread=None
    )
    annotated = lookup_join(
        annotated,
        elements.withColumn("own_text", lit(True)),
        elements.columns,
        spread=None,
    )
    element = when(_is_token_kind(START), col("token")).otherwise(col("within"))
    return annotated.filter(
        col("valid") | _is_token_kind(START) | col("own_text")
    ).select(
        "host",
        when(col("valid"), col("class_id")).otherwise(element).alias("class_id"),
        *"parent_class token within pages least most prose novel".split(),
    )


def _is_token_kind(kind: int) -> Column:
    return col("token") % 4 == kind


def _tokenize_pages(batches: BatchIterator) -> BatchIterator:
    """Yield each page's distinct tokens with their counts, and its full token sequence.

    End tokens are not listed among the distinct tokens; they are implied by their start tokens.
    """
    for chunk in iter_chunks(batches, "html"):
        rows = []
        for page in map(ParsedPage, chunk["html"].to_pylist()):
            token_info = {
                element.token: (element.parent.token if element.parent else -1, 0)
                for element in page.elements
            }
            for block in page.blocks:
                token_info[block.token] = block.element.token, (
                    0 if block.element.chrome else block.prose
                )
            counts = Counter(page.tokens)
            parent_tokens, prose = zip(*token_info.values())
            rows.append(
                (
                    list(token_info),
                    parent_tokens,
                    [counts[token] for token in token_info],
                    prose,
                    page.tokens,
                )
            )
        arrays = [pa.array(column, pa.list_(pa.int64())) for column in zip(*rows)]
        yield pa.record_batch([chunk["host"], *arrays], ["host", *TOKEN_ARRAY_COLUMNS])


def _find_frequent_tokens(
    page_tokens: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return the tokens of the frequent classes that contain markup."""
    occurrences = page_tokens.select(
        "host", "page", inline(arrays_zip(*TOKEN_ARRAY_COLUMNS[:-1]))
    )
    vectors = occurrences.groupBy("host", "token", "within").agg(
        bit_xor(xxhash64("page", "n")).alias("class_id"),
        count("*").alias("pages"),
        F.min("n").alias("least"),
        F.max("n").alias("most"),
        F.sum(col("prose") * col("n")).alias("prose"),
        F.max("prose").alias("novel"),
    )
    vectors = materialize(vectors, "occurrence-vectors")
    thresholds = page_tokens.groupBy("host").agg(
        (count("*") * min_share).alias("needed")
    )
    frequent = lookup_join(
        vectors.filter(col("pages") >= min_pages), thresholds, ["host"], spread="token"
    )
    frequent = frequent.filter("pages >= needed").drop("needed", "prose", "novel")
    with_markup = sort_merge_join(
        frequent,
        frequent.filter(_is_token_kind(START)),
        ["host", "class_id"],
        "left_semi",
    )
    text_by_element = vectors.filter(_is_token_kind(TEXT)).groupBy(
        "host", col("within").alias("token")
    )
    prose_totals = text_by_element.agg(
        F.sum("prose").alias("prose"), F.sum("novel").alias("novel")
    )
    return sort_merge_join(with_markup, prose_totals, ["host", "token"], "left").fillna(
        0, ["prose", "novel"]
    )


def _validate_classes(page_tokens: DataFrame, tokens: DataFrame) -> DataFrame:
    """Check each class's token order and nesting on every page. Return ``host, class_id, valid, parent_class``."""

    def extract_instances(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            classes_by_host, seen = {}, set()
            for host, members, sequence in zip(
                batch["host"].to_pylist(), batch["members"], batch["sequence"]
            ):
                if host not in classes_by_host:
                    token_to_class = {
                        member["token"]: member["class_id"]
                        for member in members.as_py()
                    }
                    token_to_class |= {
                        token + END: class_id
                        for token, class_id in token_to_class.items()
                        if token % 4 == START
                    }
                    classes_by_host[host] = token_to_class, Counter(
                        token_to_class.values()
                    )
                instances = iter_class_instances(
                    sequence.values.to_numpy().tolist(), *classes_by_host[host]
                )
                seen.update((host, *instance) for instance in instances)
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
            if seen:
                yield pa.record_batch(
                    list(map(pa.array, zip(*seen), types)),
                    ["host", "class_id", "parent", "order"],
                )

    classes = tokens.groupBy("host").agg(
        collect_list(struct("token", "class_id")).alias("members")
    )
    pages = lookup_join(
        page_tokens.select("host", "page", "sequence"),
        classes,
        ["host"],
        "inner",
        spread="page",
    )
    instances = pages.mapInArrow(
        extract_instances, "host string, class_id long, parent long, `order` long"
    )
    is_valid = bool_and(col("order").isNotNull()) & (F.min("order") == F.max("order"))
    return instances.groupBy("host", "class_id").agg(
        is_valid.alias("valid"), F.min("parent").alias("parent_class")
    )


def iter_class_instances(
    sequence: list[int], token_to_class: dict[int, int], class_sizes: Counter
) -> Iterator[tuple]:
    """Yield the class ID, enclosing class ID and token order hash for each instance of a class on a page.

    The hash is ``None`` if the instance does not nest: a token of an enclosing class appears before it is complete.
    """
    open_instances: dict[int, list[int]] = {}
    for token in filter(token_to_class.__contains__, sequence):
        class_id = token_to_class[token]
        open_instances.setdefault(class_id, []).append(token)
        while next(reversed(open_instances)) != class_id:
            yield open_instances.popitem()[0], class_id, None
        if len(open_instances[class_id]) == class_sizes[class_id]:
            order_hash = hash(tuple(open_instances.pop(class_id)))
            yield class_id, next(reversed(open_instances), None), order_hash
