"""Language identification using prediction by partial matching (PPM): predict the language with the lowest code length.

The frequent contexts across all languages form a size-bounded trunk that is sent to every task. Any rarer contexts form
small branches, which stay in a DataFrame and are hashed into buckets. All contexts of a byte fall in the trunk and at
most one branch, so most bytes are scored map-side and the rest are shuffled once, as n-gram counts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from vocalog.functions.literals import nested_literal
from vocalog.llm.batches import BATCH_BYTES, map_texts, split_batches
from vocalog.llm.context_trees import (
    TreeLevel,
    find,
    gram_code_lengths,
    gram_mask,
    build_context_tree,
)
from vocalog.llm.documents import text_of
from vocalog.llm.hashing import mix64
from vocalog.llm.vectors import matrix_to_vectors
from vocalog.operators.joins import lookup_join, measured
from vocalog.session import stage

UNDETERMINED = "und"

# This byte never occurs in valid UTF-8, so it is safe to use as start-of-text padding.
_START_BYTE = 0xFF
_TRUNK_BUCKET = -1
_COUNTS_PER_FLUSH = 2**20
_NODES_PER_BUCKET = 2**18
_GRAMS_PER_SLICE = 2**20


@dataclass(frozen=True)
class BranchPartitioner:
    """Assigns branches to hash buckets, given the trunk's sorted `contexts` at each depth."""

    contexts: list[np.ndarray]
    count: int

    def of(self, grams: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        """Return each n-gram's bucket by hashing the shortest suffix of its context that is not in the trunk."""
        buckets = np.full(len(grams), _TRUNK_BUCKET)
        for depth in range(len(self.contexts) - 1, 0, -1):
            context = (grams & gram_mask(depth)) >> 8
            in_branch = ~find(self.contexts[depth], context)[1] & (depth <= depths)
            buckets[in_branch] = (
                mix64(context[in_branch].astype(np.uint64)) % self.count
            )
        return buckets


@dataclass(frozen=True)
class LanguageModels:
    """The trunk of each language's fitted context tree, with any remaining nodes in `branches`, keyed by `bucket`."""

    order: int
    trees: dict[str, list[TreeLevel]]
    branches: DataFrame | None = None
    buckets: BranchPartitioner | None = None


def fit_language_models(
    docs: DataFrame, order: int = 3, max_nodes: int = 2_000_000
) -> LanguageModels:
    """Fit one model per `lang` by counting every byte of `text` in contexts of up to `order` bytes.

    Rows without a language or text are ignored, and duplicate rows are counted each time. `max_nodes` limits the size
    of the trunk, which is collected to the driver and sent to tasks; it does not affect predictions.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be between 0 and 6")
    labelled = docs.where(col("lang").isNotNull()).select(
        "lang", text_of().cast("binary").alias("text")
    )
    partial_counts = labelled.mapInArrow(
        lambda batches: _count(batches, order), "lang string, gram long, n long"
    )
    total = F.sum("n").alias("n")
    gram_counts = partial_counts.groupBy("lang", "gram").agg(total)
    nodes = stage(
        gram_counts.select("lang", "n", _context_suffixes(order))
        .groupBy("lang", "depth", "gram")
        .agg(total)
    )
    trunk = (
        nodes
        if nodes.count() <= max_nodes
        else _keep_most_frequent_contexts(nodes, max_nodes)
    )
    trees = {
        lang: build_context_tree(lang_nodes)
        for lang, lang_nodes in trunk.toArrow().to_pandas().groupby("lang")
    }
    if trunk is nodes:
        return LanguageModels(order, trees)
    if not trees:
        raise ValueError("max_nodes is too small for the single bytes of all languages")

    def get_trunk_contexts(depth: int) -> np.ndarray:
        contexts = (
            level.contexts
            for tree in trees.values()
            for level in tree
            if level.depth == depth
        )
        # Contexts are never negative, so a -1 sentinel keeps lookups valid at depths the trunk does not reach.
        return np.unique(np.concatenate([[-1], *contexts]))

    n_branch_nodes = nodes.count() - sum(
        len(level.grams) for tree in trees.values() for level in tree
    )
    partitioner = BranchPartitioner(
        [get_trunk_contexts(depth) for depth in range(order + 1)],
        math.ceil(n_branch_nodes / _NODES_PER_BUCKET),
    )

    @arrow_udf("long")
    def assign_bucket(grams: pa.Array, depths: pa.Array) -> pa.Array:
        return pa.array(partitioner.of(grams.to_numpy(), depths.to_numpy()))

    branches = nodes.withColumn("bucket", assign_bucket("gram", "depth")).where(
        col("bucket") != _TRUNK_BUCKET
    )
    return LanguageModels(order, trees, stage(branches), partitioner)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return one row per input row with `doc_id`, `lang_pred`, its `score` and the full text's code length in `bits`.

    The prediction is the language with the lowest code length, with ties broken by name. `score` is its posterior
    probability under a uniform prior. Null texts and texts without letters get `und`, 0 and null, as do all texts if
    no language was fitted. Duplicate rows and null ids are preserved, and empty input gives empty output. Other columns
    are not read, so their names cannot collide. Text is never shuffled, and very long texts are scored in chunks.
    """
    if not models.trees:
        return docs.selectExpr(
            "doc_id",
            f"'{UNDETERMINED}' AS lang_pred",
            "0D AS score",
            "double(NULL) AS bits",
        )
    texts = docs.select("doc_id", text_of().rlike(r"\p{L}").alias("has_letter"), "text")
    has_letter = col("has_letter")
    min_bits = col("bits")
    scored = compute_code_lengths(texts, models).withColumn(
        "bits", array_min("lengths")
    )
    best_lang = nested_literal(list(models.trees), "array<string>")[
        array_position("lengths", min_bits) - 1
    ]
    normalizer = aggregate(
        "lengths", lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    return scored.select(
        "doc_id",
        when(has_letter, best_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_letter, 1 / normalizer).otherwise(0.0).alias("score"),
        when(has_letter, min_bits).alias("bits"),
    )


def compute_code_lengths(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Replace `text` with `lengths`, its code length in bits under each model, ordered by language name."""
    order = models.order
    trees = list(models.trees.values())
    partitioner = models.buckets

    def score_batch(batch: list[bytes]) -> list[pa.Array]:
        bits, deferred = _score_with_trunk(batch, order, trees, partitioner)
        return [matrix_to_vectors(bits.T), deferred]

    passthrough = struct(*docs.drop("text", "lengths").columns).alias("carried")
    texts = docs.select(passthrough, text_of().cast("binary").alias("text"))
    score_schema = "lengths array<double>, deferred array<struct<bucket: long, grams: array<long>, counts: array<int>>>"
    scored = map_texts(texts, lambda: score_batch, score_schema)
    if models.branches is not None:
        scored = stage(scored.withColumn("row", monotonically_increasing_id()))
        branch_scores = _score_with_branches(
            scored.select("row", inline("deferred")), models
        )
        totals = zip_with(
            "lengths", "rest", lambda trunk_bits, branch_bits: trunk_bits + branch_bits
        )
        scored = scored.join(branch_scores.hint("merge"), "row", "left").withColumn(
            "lengths", coalesce(totals, "lengths")
        )
    return scored.select("carried.*", "lengths")


def _keep_most_frequent_contexts(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Select the nodes of the most frequent contexts, up to `max_nodes`.

    A selected context keeps all its nodes in all languages. Its suffixes are at least as frequent, so they are kept too.
    """
    nodes = nodes.withColumn("context", shiftright("gram", 8))
    contexts = nodes.groupBy("depth", "context").agg(
        floor(log2(F.sum("n")) * 4).alias("class"), F.count("*").alias("size")
    )
    # 64-bit counts fall into at most 256 frequency classes, so the unpartitioned window stays small.
    running_size = F.sum("size").over(Window.orderBy(desc("class")))
    classes = (
        contexts.groupBy("class")
        .agg(F.sum("size").alias("size"))
        .withColumn("fits", running_size <= max_nodes)
    )
    min_class = classes.where("fits").agg(F.min("class")).first()[0]
    frequent_contexts = contexts.where(col("class") >= lit(min_class))
    return nodes.join(frequent_contexts, ["depth", "context"], "left_semi").drop(
        "context"
    )


def _score_with_trunk(
    texts: list[bytes],
    order: int,
    trees: list[list[TreeLevel]],
    partitioner: BranchPartitioner | None,
) -> tuple[np.ndarray, pa.Array]:
    """Return a (tree, text) matrix of code lengths for trunk n-grams, and each text's n-grams deferred to branches."""
    bits = np.zeros((len(trees), len(texts)))
    deferred = [np.zeros((4, 0), np.int64)]
    for grams, lengths in _iter_gram_chunks(texts, order):
        inverse, unique_grams = pd.factorize(grams, sort=True)
        buckets = (
            partitioner.of(unique_grams, order)
            if partitioner
            else np.full(len(unique_grams), _TRUNK_BUCKET)
        )
        in_trunk = buckets == _TRUNK_BUCKET
        ends = lengths.cumsum()
        non_empty = np.flatnonzero(lengths)
        gram_bits = np.zeros(len(unique_grams))
        for lang_bits, tree in zip(bits, trees):
            gram_bits[in_trunk] = gram_code_lengths(unique_grams[in_trunk], tree)
            lang_bits[non_empty] += np.add.reduceat(
                gram_bits[inverse], (ends - lengths)[non_empty]
            )
        if not in_trunk.all():
            positions = np.flatnonzero(~in_trunk[inverse])
            pair_keys = (
                np.searchsorted(ends, positions, side="right") * len(unique_grams)
                + inverse[positions]
            )
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            text_ids, gram_ids = np.divmod(pair_keys, len(unique_grams))
            deferred.append(
                np.stack([text_ids, buckets[gram_ids], unique_grams[gram_ids], counts])
            )
    return bits, _nest_by_text_and_bucket(np.hstack(deferred), len(texts))


def _nest_by_text_and_bucket(deferred: np.ndarray, n_texts: int) -> pa.Array:
    """Group (text index, bucket, gram, count) columns into a list of (bucket, grams, counts) structs per text."""
    text_ids, buckets, grams, counts = deferred[
        :, np.lexsort((deferred[1], deferred[0]))
    ]
    starts = np.flatnonzero(
        np.diff(text_ids, prepend=-1) | np.diff(buckets, prepend=-1)
    )
    lists = (
        pa.ListArray.from_arrays(np.append(starts, len(grams)), arr)
        for arr in (grams, counts.astype(np.int32))
    )
    groups = pa.StructArray.from_arrays(
        [buckets[starts], *lists], ["bucket", "grams", "counts"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids[starts], np.arange(n_texts + 1)), groups
    )


def _score_with_branches(deferred: DataFrame, models: LanguageModels) -> DataFrame:
    """Score deferred `bucket`, `grams` and `counts`, returning each `row`'s remaining bits per language as `rest`.

    To handle skew, hot buckets are salted into slices of bounded size, and their nodes are replicated to each slice.
    """
    trunks = models.trees

    def score_slice(queries: pa.Table, nodes: pa.Table) -> pa.Table:
        inverse, unique_grams = pd.factorize(
            pc.list_flatten(queries["grams"]).to_numpy(), sort=True
        )
        counts = pc.list_flatten(queries["counts"]).to_numpy()
        sizes = pc.list_value_length(queries["grams"]).to_numpy()
        bits = np.zeros((len(trunks), len(queries)))
        for lang_bits, (lang, trunk) in zip(bits, trunks.items()):
            tree = build_context_tree(
                nodes.filter(pc.equal(nodes["lang"], lang))
                .drop_columns("lang")
                .to_pandas(),
                trunk,
            )
            lang_bits += np.add.reduceat(
                gram_code_lengths(unique_grams, tree)[inverse] * counts,
                sizes.cumsum() - sizes,
            )
        return pa.table({"row": queries["row"], "bits": matrix_to_vectors(bits.T)})

    bucket_load = F.sum(size("grams") + len(trunks))
    slice_counts = measured(
        deferred.groupBy("bucket").agg(
            ceil(bucket_load / _GRAMS_PER_SLICE).alias("n_slices")
        )
    )
    n_partitions = slice_counts.rows.agg(F.sum("n_slices")).first()[0] or 1

    def group_by_slice(df: DataFrame, spread_by: str, salt: Column):
        salted = lookup_join(
            df, slice_counts, ["bucket"], "inner", spread_by=spread_by
        ).withColumn("slice", salt)
        return (
            salted.drop("n_slices")
            .repartition(n_partitions, "bucket", "slice")
            .groupBy("bucket", "slice")
        )

    queries = group_by_slice(deferred, "row", pmod(xxhash64("row"), col("n_slices")))
    nodes = group_by_slice(
        models.branches, "gram", explode(sequence(lit(0), col("n_slices") - 1))
    )
    scored = queries.cogroup(nodes).applyInArrow(
        score_slice, "row long, bits array<double>"
    )
    # Decimal addition is exact, so the sums do not depend on row order.
    sums = (
        F.sum(col("bits")[k].cast("decimal(26, 12)")).cast("double")
        for k in range(len(trunks))
    )
    return scored.groupBy("row").agg(array(*sums).alias("rest"))


def _context_suffixes(order: int) -> Column:
    """Explode an n-gram into one (`depth`, `gram`) row per context length."""
    suffixes = array(
        *(col("gram").bitwiseAND(gram_mask(depth)) for depth in range(order + 1))
    )
    return posexplode(suffixes).alias("depth", "gram")


def _iter_gram_chunks(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte in bounded chunks, along with each chunk's n-gram count per text."""
    padding = bytes([_START_BYTE]) * order
    data = np.frombuffer(
        bytes(7) + b"".join(padding + text for text in texts), np.uint8
    )
    byte_windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    sizes = np.array([len(text) for text in texts])
    ends = (sizes + order).cumsum()
    for start in range(0, len(byte_windows), 2 * BATCH_BYTES):
        stop = start + 2 * BATCH_BYTES
        grams = (byte_windows[start:stop] & gram_mask(order))[
            data[7:][start:stop] != _START_BYTE
        ]
        yield grams, ends.clip(start, stop) - (ends - sizes).clip(start, stop)


def _count(batches: Iterable[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """Count a partition's highest-order n-grams, pre-aggregating in bounded memory before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.rename_columns({"n_sum": "n"}).to_batches()

    buffer = []
    for batch in split_batches(batches):
        for lang in batch["lang"].unique():
            for grams, _ in _iter_gram_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist(), order
            ):
                unique_grams, counts = np.unique(grams, return_counts=True)
                buffer.append(
                    pa.table(
                        {
                            "lang": pa.repeat(lang, len(unique_grams)),
                            "gram": unique_grams,
                            "n": counts,
                        }
                    )
                )
                if sum(map(len, buffer)) > _COUNTS_PER_FLUSH:
                    yield from merge_counts(buffer)
                    buffer = []
    if buffer:
        yield from merge_counts(buffer)
