"""Sharding by extendible hashing (Fagin et al., 1979), implemented with DataFrame operations only.

A bucket holds the documents whose hashes start with its prefix. Its id is that prefix with a leading 1 bit: bucket 1
is the root, and bucket ``b`` splits into ``2b`` and ``2b + 1``. Only buckets over the byte limit are split, so as the
corpus grows, every shard that still fits keeps its id and its documents.

The directory maps hash prefixes to shards and is divided into pages. The depth of the first page is estimated from the
corpus size, and each later page covers only the buckets that are still too large. This prevents a few very long
documents from repeatedly doubling the whole directory.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from heliofleet.toolkit.joins import lookup_join
from heliofleet.workspace import materialize

HASH_BITS = 62
SPARE_BITS = 3
PAGE_BITS = 8
# One write task per shard, capped at a partition count that a single shuffle can handle.
MAX_WRITERS = 1 << 17


@dataclass(frozen=True)
class ShardDirectory:
    """Shard metadata for a corpus and the mapping from hash prefix to shard.

    ``shards`` has the columns ``shard_id, depth, shard_bytes, shard_documents, oversized``, one row per non-empty
    shard. ``depths`` holds the number of hash bits used to index each page.
    """

    shards: DataFrame
    depths: tuple[int, ...]
    seed: int

    def page(self, number: int) -> DataFrame:
        """Return a page as ``slot, shard_id``. A shard with a shorter prefix than the page spans adjacent slots."""
        prev_depth, depth = (-1, *self.depths)[number : number + 2]
        start_slot = f"shiftleft(shard_id, {depth} - depth)"
        end_slot = f"shiftleft(shard_id + 1, {depth} - depth)"
        shards = self.shards.filter(col("depth").between(prev_depth + 1, depth))
        return shards.selectExpr(
            f"explode(sequence({start_slot}, {end_slot} - 1)) AS slot", "shard_id"
        )

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add ``shard_id`` to the documents that the directory was built from, replacing any existing value."""
        bucket = _max_depth_bucket_id(self.seed).alias("bucket")
        rows = documents.drop("shard_id").select(struct("*").alias("row"), bucket)
        for number, depth in enumerate(self.depths):
            page = self.page(number).withColumnRenamed("shard_id", f"on_page_{number}")
            with_slot = rows.withColumn("slot", shiftright("bucket", HASH_BITS - depth))
            rows = lookup_join(with_slot, page, ["slot"], spread=None)
        shard_id = coalesce(
            *[f"on_page_{number}" for number in range(len(self.depths))]
        )
        return rows.select("row.*", shard_id.alias("shard_id"))


def text_bytes() -> Column:
    """Return the size of ``text`` in UTF-8 bytes, which is what counts towards the shard size limit."""
    return coalesce(octet_length("text"), lit(0)).cast("long")


def build_shard_directory(
    documents: DataFrame, max_bytes: int = 16 << 20, seed: int = 0
) -> ShardDirectory:
    """Hash ``doc_id, text`` rows into buckets and split them until none holds more than ``max_bytes`` of text.

    The limit is inclusive, and null or empty text counts as 0 bytes. Rows with the same ``doc_id`` (including null)
    share a hash and cannot be split: if they alone exceed the limit, as one very long text may, they get their own
    shard, flagged ``oversized``. Other columns are ignored, and empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    keys = documents.select(
        _max_depth_bucket_id(seed).alias("deepest"), text_bytes().alias("bytes")
    )
    keys = materialize(keys, "shard-keys")
    total_bytes = keys.agg(F.sum("bytes")).first()[0] or 0
    depths = [min((total_bytes // max_bytes).bit_length() + SPARE_BITS, HASH_BITS)]
    buckets = page = materialize(_buckets(keys, 0, depths[0], max_bytes), "buckets")
    while not (
        to_split := page.filter(col("splits") & (col("depth") == depths[-1]))
    ).isEmpty():
        with_bucket = keys.withColumn(
            "bucket", shiftright("deepest", HASH_BITS - depths[-1])
        )
        keys = materialize(
            lookup_join(
                with_bucket, to_split.select("bucket"), ["bucket"], "left_semi", None
            ),
            "shard-keys",
        )
        depths.append(min(depths[-1] + PAGE_BITS, HASH_BITS))
        page = materialize(
            _buckets(keys, depths[-2] + 1, depths[-1], max_bytes), "buckets"
        )
        buckets = buckets.unionByName(page)
    shards = buckets.filter("NOT splits").select(
        col("bucket").alias("shard_id"),
        "depth",
        col("bytes").alias("shard_bytes"),
        col("documents").alias("shard_documents"),
        (col("bytes") > max_bytes).alias("oversized"),
    )
    return ShardDirectory(shards, tuple(depths), seed)


def write_shards(
    documents: DataFrame, directory: ShardDirectory, folder: str
) -> DataFrame:
    """Write each shard as one Parquet file under ``folder/shard_id=<n>`` and read the written rows back.

    The folder must not already exist. Rows are sorted by hash within each file, giving a pseudo-random order.
    """
    assigned = directory.assign(documents)
    repartitioned = assigned.repartition(
        min(max(directory.shards.count(), 2), MAX_WRITERS), "shard_id"
    )
    sorted_rows = repartitioned.sortWithinPartitions(
        "shard_id", _max_depth_bucket_id(directory.seed)
    )
    sorted_rows.write.partitionBy("shard_id").parquet(folder)
    return documents.sparkSession.read.schema(assigned.schema).parquet(folder)


def _max_depth_bucket_id(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - HASH_BITS) + (
        1 << HASH_BITS
    )


def _buckets(
    keys: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets that exist from ``min_depth`` to ``max_depth``, with ``splits`` flagging those to split.

    A bucket exists if its parent splits, which implies that all its ancestors split too. One aggregation therefore
    resolves every depth in the range.
    """
    aggregates = [F.sum("bytes"), F.sum("documents"), F.min("lowest"), F.max("highest")]
    agg_names = ["bytes", "documents", "lowest", "highest"]
    slots = keys.groupBy(shiftright("deepest", HASH_BITS - max_depth))
    slots = slots.agg(
        F.sum("bytes"), count("*"), F.min("deepest"), F.max("deepest")
    ).toDF("slot", *agg_names)
    ancestors = slots.selectExpr(
        "*", f"explode(sequence({min_depth}, {max_depth})) AS depth"
    )
    buckets = ancestors.groupBy(expr(f"shiftright(slot, {max_depth} - depth)"), "depth")
    buckets = buckets.agg(*aggregates).toDF("bucket", "depth", *agg_names)

    def should_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash < max_hash)

    parent_window = Window.partitionBy(shiftright("bucket", 1))
    parent_bytes, _, parent_min_hash, parent_max_hash = [
        aggregate.over(parent_window) for aggregate in aggregates
    ]
    flagged = buckets.withColumns(
        {
            "exists": (col("depth") == min_depth)
            | should_split(parent_bytes, parent_min_hash, parent_max_hash),
            "splits": should_split(col("bytes"), col("lowest"), col("highest")),
        }
    )
    return flagged.filter("exists").select(
        "bucket", "depth", "bytes", "documents", "splits"
    )
