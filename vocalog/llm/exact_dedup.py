"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

The index consists of two Parquet tables. `directory` maps a slot (the leading bits of a key) to a bucket. `entries`
stores every document in its key's collision chain, which has one `link` per distinct text.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    dense_rank,
    explode,
    first,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from vocalog.llm.documents import WHITESPACE_CHARS, row_key, text_of
from vocalog.llm.places import (
    row_position,
    ensure_row_positions,
    select_kept_distinct,
    with_value_by_position,
)
from vocalog.operators.joins import lookup_join
from vocalog.session import materialize_and_sum, stage, new_temp_folder

KEY_BITS = 62
BUCKET_BYTES = 4 * 2**20

_BYTES_PER_TASK = 64 * 2**20
_ENTRY_BYTES = 64
_INITIAL_LOAD_FACTOR = 0.75
# Splitting cannot separate duplicates of one text. Buckets over capacity after this many doublings get overflow pages.
_MAX_DOUBLINGS = 3


@dataclass(frozen=True)
class HashDirectory:
    """Extendible hash directory. `slots` has 2**`depth` rows, each with a `bucket`, `local_depth` and `n_pages`."""

    slots: DataFrame
    initial_depth: int
    depth: int
    n_bytes: int


def find_exact_duplicates(
    docs: DataFrame,
    index_path: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    hash_function: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`, `row_key` and `place` for each input row.

    Texts are compared byte for byte after collapsing whitespace runs to one space; null is treated as empty text. The
    64-bit `hash_function` only finds candidates, so collisions cost time but never cause false matches. Each group
    keeps its smallest id, nulls last. Rows with the same id and text all count toward `group_size` and get the same
    `kept` flag. Empty input gives empty output. Other columns are not read, so their names cannot collide. Long texts
    are compared as a single value, without chunking.

    The index is written to `index_path`, which must not exist and defaults to a new folder on shared storage. Only
    texts with a non-unique key are shuffled, and only once.
    """
    index_path = index_path or new_temp_folder(docs.sparkSession, "hash-index")
    docs = ensure_row_positions(docs.select("doc_id", "text"))
    texts = docs.select(
        row_key(), row_position(docs), _normalize_whitespace(text_of()).alias("text")
    )
    texts = texts.withColumn(
        "key",
        shiftrightunsigned(hash_function(col("text")).cast("long"), 64 - KEY_BITS),
    )
    sizes = texts.select(
        "key", "place", (octet_length("text") + _ENTRY_BYTES).alias("n_bytes")
    )
    sizes, n_bytes = materialize_and_sum(sizes, col("n_bytes"))
    directory = grow_directory(sizes, n_bytes, bucket_bytes)
    directory.slots.write.parquet(f"{index_path}/directory")
    page_entries = _deduplicate_within_pages(
        _partition_by_bucket(_build_entries(texts, sizes), directory)
    )
    page_entries.write.parquet(f"{index_path}/entries")
    entries = docs.sparkSession.read.schema(page_entries.schema).parquet(
        f"{index_path}/entries"
    )
    return _merge_overflow_pages(entries).select(
        "row_key.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("row_key") == col("keeper")).alias("kept"),
        "text_sha256",
        "row_key",
        "place",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row, with all its columns, from each group found by `find_exact_duplicates`."""
    docs = ensure_row_positions(docs)
    return select_kept_distinct(docs, find_exact_duplicates(docs, **options))


def grow_directory(sizes: DataFrame, n_bytes: int, bucket_bytes: int) -> HashDirectory:
    """Double the directory while any bucket is over capacity. Those buckets split; the others get twice the slots."""
    # Start at this depth, since every bucket of a shallower directory would split anyway.
    initial_depth = math.ceil(
        math.log2(max(n_bytes / (bucket_bytes * _INITIAL_LOAD_FACTOR), 1))
    )
    slots = (
        sizes.sparkSession.range(2**initial_depth)
        .toDF("slot")
        .withColumn("local_depth", lit(initial_depth))
    )
    slot = col("slot")
    split_flag = when(
        (col("n_bytes") > bucket_bytes) & col("keys_differ"), 1
    ).otherwise(0)
    for depth in range(initial_depth, initial_depth + _MAX_DOUBLINGS + 1):
        slot_stats = sizes.groupBy(_slot_index(depth).alias("slot")).agg(
            F.sum("n_bytes").alias("n_bytes"),
            (F.min("key") < F.max("key")).alias("keys_differ"),
        )
        slots_with_stats, n_splits = materialize_and_sum(
            slots.join(slot_stats, "slot", "left"), split_flag
        )
        if not n_splits:
            break
        new_slot = explode(array(2 * slot, 2 * slot + 1))
        slots = slots_with_stats.select(
            new_slot.alias("slot"),
            (col("local_depth") + split_flag).alias("local_depth"),
        )
    n_pages = greatest(ceil(col("n_bytes") / bucket_bytes), lit(1))
    slots = slots_with_stats.select(
        "slot",
        _bucket_id(depth).alias("bucket"),
        "local_depth",
        n_pages.alias("n_pages"),
    )
    return HashDirectory(slots, initial_depth, depth, n_bytes)


def _normalize_whitespace(text: Column) -> Column:
    # The pattern skips single spaces, which would otherwise account for most matches.
    return regexp_replace(
        text, f"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))", " "
    )


def _slot_index(depth: int) -> Column:
    return shiftright("key", KEY_BITS - depth)


def _bucket_id(depth: int) -> Column:
    """Return the bucket id, which is the index of the bucket's first slot."""
    return col("slot") - col("slot") % F.pow(2, depth - col("local_depth")).cast("long")


def _build_entries(texts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add `text_sha256`. Texts with a unique key need no comparison, so they are blanked to avoid shuffling them."""
    any_position = struct(
        *(F.min(f"place.{field}").alias(field) for field in ("block", "position"))
    ).alias("place")
    counts = sizes.groupBy("key").agg(any_position, count("*").alias("n_texts"))
    marked = with_value_by_position(
        texts.withColumn("text_sha256", sha2("text", 256)), counts, col("n_texts") == 1
    )
    return marked.withColumn(
        "text", when(col("mark") == 1, "").otherwise(col("text"))
    ).drop("mark")


def _partition_by_bucket(texts: DataFrame, directory: HashDirectory) -> DataFrame:
    """Repartition texts by their bucket's key range. Overflow pages go to the subsequent partitions."""
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(
        shuffle_partitions, math.ceil(directory.n_bytes / _BYTES_PER_TASK)
    )
    # Only slots that split or overflowed need a lookup, so the lookup table stays small at any directory size.
    changed_slots = directory.slots.filter(
        (col("local_depth") > directory.initial_depth) | (col("n_pages") > 1)
    )
    texts_with_slot = texts.withColumn("slot", _slot_index(directory.depth))
    first_partition = floor(
        _bucket_id(directory.depth) * (n_partitions / 2**directory.depth)
    )
    return (
        lookup_join(texts_with_slot, changed_slots, ["slot"], spread_by="row_key")
        .fillna({"local_depth": directory.initial_depth, "n_pages": 1})
        .withColumn(
            "page", pmod(xxhash64("row_key", spark_partition_id()), col("n_pages"))
        )
        .withColumn(
            "owner", ((first_partition + col("page")) % n_partitions).cast("int")
        )
        .repartitionById(n_partitions, "owner")
    )


def _deduplicate_within_pages(partitioned: DataFrame) -> DataFrame:
    """Compare the bytes of a page's texts that share a key. Only overflow pages keep texts, one for each link."""
    partition_cols = ["key", "page", "owner"]
    text_window = Window.partitionBy(*partition_cols, "text").orderBy("row_key")
    unbounded_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_overflow = col("n_pages") > 1
    return partitioned.select(
        "key",
        "page",
        "row_key",
        "place",
        first("row_key").over(unbounded_window).alias("keeper"),
        count("*").over(unbounded_window).alias("group_size"),
        "text_sha256",
        is_overflow.alias("overflow"),
        when(is_overflow & (row_number().over(text_window) == 1), col("text")).alias(
            "link_text"
        ),
        dense_rank()
        .over(Window.partitionBy(*partition_cols).orderBy("text"))
        .alias("link"),
    )


def _merge_overflow_pages(entries: DataFrame) -> DataFrame:
    """Unite the links of different overflow pages that hold the same bytes."""
    overflow = entries.filter("overflow")
    representatives = overflow.filter(col("link_text").isNotNull())
    aggregates = F.min("keeper").alias("keeper"), F.sum("group_size").alias(
        "group_size"
    )
    groups = stage(representatives.groupBy("key", "link_text").agg(*aggregates))
    join_keys = ["key", "page", "link"]
    merged = (
        representatives.select(*join_keys, "link_text")
        .join(groups, ["key", "link_text"])
        .drop("link_text")
    )
    return entries.filter(~col("overflow")).unionByName(
        overflow.drop("keeper", "group_size").join(merged, join_keys)
    )
