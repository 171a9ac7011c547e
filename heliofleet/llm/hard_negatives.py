"""Hard negative mining for contrastive training: rows of another label that score close to an anchor's positives.

A negative that scores as high as the positive is often a mislabelled positive, and one that scores far lower gives no
training signal. Each positive therefore defines a score window, and the top-scoring rows inside it are selected. Both
positives and negatives are retrieved from cover trees, which prune every node entirely above or below the windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    struct,
    transform,
)

from heliofleet.llm.cover_tree import CoverTree
from heliofleet.llm.scores import LARGEST, SMALLEST, other_label, same_label
from heliofleet.llm.vector_store import (
    VectorStore,
    clean_vectors,
    with_unbounded_window,
)
from heliofleet.toolkit.joins import sort_merge_join
from heliofleet.workspace import materialize_and_clean_up, materialize


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent_window: tuple[int, int] = (30, 90),
    block_rows: int = 16_384,
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, by exact inner product.

    ``vectors`` has ``vec_id``, an integer ``label`` and an integer ``vector``, and ``is_anchor`` is a predicate on
    these columns. An anchor's positives are the top ``n_positives`` other rows with the same label. Each positive
    gets up to ``n_negatives`` top rows with a different label whose score lies within ``percent_window`` (inclusive)
    of the positive's score. A positive with a score below zero has an empty window and produces no rows.

    Ties are broken by the smaller ``vec_id``. Rows with a null id, label, vector or component are dropped. Short or
    empty vectors are zero-padded, and scores are clamped to the 64-bit range. Rows are deduplicated by id, keeping the
    smallest. Other columns are ignored, and empty input gives empty output.
    """
    if min(n_positives, n_negatives) < 1:
        raise ValueError("n_positives and n_negatives must be at least 1")
    min_percent, max_percent = percent_window

    def build_score_window(positive: Column) -> Column:
        score = positive["score"].cast("decimal(20)")
        bounds = {
            "low": ceil(score * min_percent / 100),
            "high": floor(score * max_percent / 100),
        }
        clamped = [
            least(greatest(bound, lit(SMALLEST)), lit(LARGEST))
            for bound in bounds.values()
        ]
        return struct(
            *[bound.cast("long").alias(name) for name, bound in zip(bounds, clamped)]
        )

    def mine() -> DataFrame:
        valid_vectors = materialize(clean_vectors(vectors), "vectors")
        store = VectorStore.build(valid_vectors, CoverTree, block_rows)
        anchors = valid_vectors.filter(is_anchor)
        positives = materialize(
            store.search(with_unbounded_window(anchors), n_positives, same_label),
            "positives",
        )
        windows = transform(
            array_sort(collect_list(struct("rank", "score"))), build_score_window
        ).alias("windows")
        anchor_windows = positives.groupBy(col("query_id").alias("vec_id")).agg(windows)
        negatives = store.search(
            sort_merge_join(anchors, anchor_windows, ["vec_id"]),
            n_negatives,
            other_label,
        )
        positives_by_window = positives.selectExpr(
            "query_id", "rank - 1L", "vec_id", "score"
        )
        positives_by_window = positives_by_window.toDF(
            "query_id", "window", "positive_id", "positive_score"
        )
        return sort_merge_join(
            negatives, positives_by_window, ["query_id", "window"]
        ).selectExpr(
            "query_id AS anchor_id",
            "positive_id",
            "rank",
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )

    return materialize_and_clean_up(vectors.sparkSession, mine, "hard-negatives")
