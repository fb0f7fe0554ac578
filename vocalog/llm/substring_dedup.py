"""Remove passages that already appear in an earlier document, using prefix-partitioned suffix trees.

1. Sample suffixes at anchors (see `suffix_trees`). A suffix whose anchor appears in no other document cannot match
   one, so anchor hashes are aggregated first and only the words of the remaining candidates are shuffled.
2. Extend prefixes until the suffixes under each fit in a task (Mansour et al., 2011), then pack them into groups.
3. Build each group's subtree from the actual words. Its deep nodes give the minimum document id for every window.
4. Merge each document's repeated windows into maximal passages and remove them.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from vocalog.llm import suffix_trees
from vocalog.llm.batches import split_batches
from vocalog.llm.documents import WHITESPACE_CHARS, text_of, words
from vocalog.llm.places import (
    row_position,
    ensure_row_positions,
    with_value_by_position,
)
from vocalog.operators.joins import lookup_join, measured, salted_join
from vocalog.session import stage

WINDOW_WORDS = 50
MAX_GROUP_BYTES = 16 * 2**20
PASSAGES_SCHEMA = "array<struct<start: long, end: long, source_id: long>>"

# Maximum fraction of a group that one prefix may fill, so that hash-partitioned groups stay balanced.
_PREFIX_FRACTION = 1 / 4
_SENTINEL_ID = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, group_bytes: int = MAX_GROUP_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, the deduplicated `text` and the removed `passages` for each input row.

    A word is removed if it is part of a sequence of `window` words that also appears in a document with a smaller id.
    Words are split on ASCII whitespace and compared exactly, always against the original input. A passage is a maximal
    range [`start`, `end`) of removed words, and its `source_id` is the smallest id that contains part of it. Whitespace
    following a passage is removed with it; the rest of the text is unchanged.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Repeats within a text or between
    rows with the same id (including duplicate rows) are kept. Null ids sort last. Other columns are not read, and empty
    input gives empty output. A task holds one text's words in memory, or about ten times `group_bytes` for a subtree.
    """
    if window < 1 or group_bytes < 1:
        raise ValueError("window and group_bytes must be at least 1")
    docs = ensure_row_positions(docs.select("doc_id", "text"))
    anchor_words = math.ceil(window / 2)
    texts = docs.select(
        row_position(docs), col("doc_id").cast("long"), text_of().alias("text")
    )
    texts = texts.withColumn("owner", coalesce("doc_id", lit(_SENTINEL_ID)))

    candidate_spans = stage(_find_candidate_spans(texts, window, anchor_words))
    flagged_docs = with_value_by_position(texts, candidate_spans, lit(1))
    candidate_docs = flagged_docs.filter("mark > 0")
    spans = stage(
        _with_span_words(
            candidate_docs.join(candidate_spans.hint("merge"), "place"), window
        )
    )
    repeats = _find_repeated_spans(
        spans, _find_min_doc_ids(spans, window, anchor_words, group_bytes), window
    )

    deduplicated = _remove_repeated_spans(
        candidate_docs.join(repeats.hint("merge"), "place", "left").select(
            "doc_id", "text", "repeats"
        )
    )
    passthrough_columns = (
        "doc_id",
        size(words(col("text"))),
        lit(0),
        "text",
        array().cast(PASSAGES_SCHEMA),
    )
    return deduplicated.union(
        flagged_docs.filter("mark = 0").select(*passthrough_columns)
    )


def _find_candidate_spans(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """For each `place`, collect the spans whose anchor hash occurs under more than one id into `stretches`."""
    fields = ["anchor", "start", "n_windows", "offset"]

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            chunks = [
                (row, chunk)
                for row, text in enumerate(batch["text"].to_pylist())
                for chunk in suffix_trees.stretches(text.split(), window, anchor_words)
            ]
            if chunks:
                rows = np.repeat(
                    [row for row, _ in chunks], [chunk.shape[1] for _, chunk in chunks]
                )
                doc_keys = batch.select(["place", "owner"]).take(rows)
                span_columns = np.hstack([chunk for _, chunk in chunks])
                yield pa.record_batch(
                    [*doc_keys.columns, *span_columns],
                    names=[*doc_keys.column_names, *fields],
                )

    schema = f"place {texts.schema['place'].dataType.simpleString()}, owner long, {' long, '.join(fields)} long"
    spans = stage(
        texts.select("place", "owner", col("text").cast("binary")).mapInArrow(
            extract_spans, schema
        )
    )
    shared_anchors = (
        spans.groupBy("anchor")
        .agg((F.min("owner") < F.max("owner")).alias("several"))
        .filter("several")
    )
    candidates = salted_join(
        spans,
        shared_anchors.select("anchor"),
        ["anchor"],
        "left_semi",
        spread_by="place",
    )
    return candidates.groupBy("place").agg(
        collect_list(struct(*fields[1:])).alias("stretches")
    )


def _with_span_words(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per span with its `suffix` words, the preceding `lead_in`, and a digest of both as `leaf`."""

    def slice_words(start: Column, n_words: Column) -> Column:
        return concat_ws(
            " ", F.slice("words", (start + 1).cast("int"), n_words.cast("int")), lit("")
        )

    start, offset = col("start"), col("offset")
    tokenized = texts.select(
        "place", "owner", "stretches", words(col("text")).alias("words")
    )
    spans = tokenized.select("place", "owner", "words", inline("stretches")).select(
        "place",
        "owner",
        "start",
        slice_words(start, offset).alias("lead_in"),
        slice_words(start + offset, col("n_windows") + window - 1 - offset).alias(
            "suffix"
        ),
    )
    return spans.withColumn("leaf", _digest(concat_ws("\n", "lead_in", "suffix")))


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _find_min_doc_ids(
    spans: DataFrame, window: int, anchor_words: int, group_bytes: int
) -> DataFrame:
    """For each `leaf`, find the minimum document id containing each of its windows. Duplicate spans share a leaf."""
    leaves = stage(
        spans.groupBy("leaf", "lead_in", "suffix").agg(F.min("owner").alias("owner"))
    )
    grouped, skewed_leaves = partition_by_prefix(leaves, anchor_words, group_bytes)

    def search_group(group: pa.Table) -> pa.Table:
        suffixes, left_contexts = (
            group[name].combine_chunks() for name in ("suffix", "lead_in")
        )
        min_doc_ids = suffix_trees.min_doc_ids_per_window(
            suffixes, left_contexts, group["owner"].to_numpy(), window
        )
        return pa.table({"leaf": group["leaf"], "firsts": min_doc_ids})

    result = grouped.groupBy("group").applyInArrow(
        search_group, "leaf binary, firsts array<long>"
    )
    return (
        result
        if skewed_leaves is None
        else result.union(_find_min_doc_ids_by_window(skewed_leaves, window))
    )


def partition_by_prefix(
    leaves: DataFrame, max_words: int, group_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return leaves with a `group` based on their shortest non-skewed prefix, and the still-skewed leaves (or None).

    The prefix length doubles up to `max_words`, the longest prefix that all copies of a window are guaranteed to share.
    """
    leaf_bytes = octet_length("lead_in") + octet_length("suffix")
    n_groups = math.ceil((leaves.agg(F.sum(leaf_bytes)).first()[0] or 1) / group_bytes)
    assigned, pending = [], leaves
    for exponent in range((max_words - 1).bit_length() + 1):
        keyed = pending.withColumn(
            "prefix",
            xxhash64(substring_index("suffix", " ", min(2**exponent, max_words))),
        )
        prefix_sizes = keyed.groupBy("prefix").agg(F.sum(leaf_bytes).alias("n_bytes"))
        skewed_prefixes = measured(
            prefix_sizes.filter(col("n_bytes") > group_bytes * _PREFIX_FRACTION).select(
                "prefix"
            )
        )
        if not skewed_prefixes.n_bytes:
            assigned.append(keyed)
            pending = None
            break
        assigned.append(
            lookup_join(
                keyed, skewed_prefixes, ["prefix"], "left_anti", spread_by="leaf"
            )
        )
        pending = stage(
            lookup_join(
                keyed, skewed_prefixes, ["prefix"], "left_semi", spread_by="leaf"
            ).drop("prefix")
        )
    grouped = reduce(DataFrame.union, assigned).withColumn(
        "group", pmod("prefix", lit(n_groups)).cast("int")
    )
    return grouped.drop("prefix").repartitionById(n_groups, "group"), pending


def _find_min_doc_ids_by_window(leaves: DataFrame, window: int) -> DataFrame:
    """Fallback for `_find_min_doc_ids` when an anchor occurs in too many distinct contexts to fit in one task.

    Whole windows are used as prefixes. Each is a single deep node, so a plain aggregation gives its minimum id.
    """
    tokenized = leaves.select(
        "leaf", "owner", split(concat("lead_in", "suffix"), " ").alias("words")
    )
    exploded = tokenized.withColumn(
        "number", explode(sequence(lit(1), size("words") - window))
    )
    window_hash = _digest(array_join(F.slice("words", "number", window), " "))
    windows = stage(
        exploded.select("leaf", "owner", "number", window_hash.alias("node"))
    )
    joined = salted_join(
        windows,
        windows.groupBy("node").agg(F.min("owner").alias("first")),
        ["node"],
        spread_by="leaf",
    )
    return joined.groupBy("leaf").agg(
        sort_array(collect_list(struct("number", "first")))["first"].alias("firsts")
    )


def _find_repeated_spans(
    spans: DataFrame, min_doc_ids: DataFrame, window: int
) -> DataFrame:
    """Collect the repeated word ranges per `place`. A span's windows all overlap, so it yields at most one range."""
    joined = salted_join(
        spans.drop("lead_in", "suffix"),
        min_doc_ids,
        ["leaf"],
        "inner",
        spread_by="place",
    )
    repeat_starts = transform(
        "firsts",
        lambda min_id, index: when(min_id < col("owner"), col("start") + index),
    )
    repeated = (
        joined.withColumn("source_id", array_min("firsts"))
        .filter("source_id < owner")
        .withColumn("at", repeat_starts)
    )
    repeat_range = array(array_min("at"), array_max("at") + window, "source_id")
    return repeated.groupBy("place").agg(collect_list(repeat_range).alias("repeats"))


def _remove_repeated_spans(texts: DataFrame) -> DataFrame:
    passages_type = pa.list_(
        pa.struct(dict.fromkeys(("start", "end", "source_id"), pa.int64()))
    )
    result_type = pa.struct(
        {
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "text": pa.string(),
            "passages": passages_type,
        }
    )

    def deduplicate_text(text: bytes, repeats: list | None) -> tuple:
        passages = _merge_repeated_spans(repeats or [])
        return (
            len(text.split()),
            sum(end - start for start, end, _ in passages),
            _strip_passages(text, passages),
            passages,
        )

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = pa.array(
                list(
                    map(
                        deduplicate_text,
                        batch["text"].to_pylist(),
                        batch["repeats"].to_pylist(),
                    )
                ),
                result_type,
            )
            yield pa.RecordBatch.from_struct_array(rows).add_column(
                0, "doc_id", batch["doc_id"]
            )

    schema = f"doc_id long, n_words long, n_removed long, text string, passages {PASSAGES_SCHEMA}"
    return texts.withColumn("text", col("text").cast("binary")).mapInArrow(
        deduplicate_partition, schema
    )


def _merge_repeated_spans(
    repeats: Sequence[Sequence[int]],
) -> list[tuple[int, int, int]]:
    passages = []
    for start, end, source_id in sorted(repeats):
        if passages and start <= passages[-1][1]:
            start, prev_end, prev_source_id = passages.pop()
            end = max(end, prev_end)
            source_id = min(source_id, prev_source_id)
        passages.append((start, end, source_id))
    return passages


def _strip_passages(text: bytes, passages: Sequence[tuple[int, int, int]]) -> bytes:
    if not passages:
        return text
    word_offsets = [
        *(
            word.start()
            for word in re.finditer(f"[^{WHITESPACE_CHARS}]+".encode(), text)
        ),
        len(text),
    ]
    boundaries = [
        0,
        *(word_offsets[index] for start, end, _ in passages for index in (start, end)),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
