"""Data mixing: resample sources to target weights by allocating a number of copies to each document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_remove,
    ceil,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from vocalog.llm.documents import let, row_key, text_of, words
from vocalog.llm.places import row_position, ensure_row_positions, replicate_rows
from vocalog.operators.joins import lookup_join
from vocalog.operators.ranking import with_position
from vocalog.session import materialize, stage

MAX_COPIES = 2


def plan_mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are `doc_id`, `source`, `size` (in words), `source_size`, `target`, `copies`, `taken` (words sampled)
    and `place`. `weights` has one row per `source` with its `weight`. See `allocate_copies` for details and `options`.
    """
    sizes = stage(_compute_doc_sizes(docs))
    plan = sizes.join(allocate_copies(sizes, weights, **options), "row_key")
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "row_key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        sampled_words,
        "place",
    )


def mix(
    docs: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES, **options
) -> DataFrame:
    """Replicate each row, with all its columns, according to the copy counts from `plan_mix`."""
    docs = ensure_row_positions(docs)
    return replicate_rows(
        docs,
        plan_mix(docs, weights, max_copies=max_copies, **options),
        "copies",
        max_copies,
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("unnamed", col("source").isNull())
    )
    weight = lit([float(weight) for weight in cycle])[col("position") % len(cycle)]
    return with_position(sources, [], ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def allocate_copies(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute `source_size`, `target` and `copies` for each distinct `row_key`, given its `source` and `size`.

    `budget` times the total word count is split across sources by weight. Each target is capped at `max_copies` times
    the source size, and the excess is redistributed. Each document gets floor(target / source size) copies, and pivotal
    rounding adds one more with probability equal to the fractional part. A source deviates from its target by at most
    half its largest document. The result is deterministic for a given input and `seed`, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight and texts that are null or have no words get
    no copies. Rows with the same id, text and source are sampled as one document of their combined size. Empty input
    gives empty output. Other columns are not read, so their names cannot collide. Long texts are never split.
    """
    if budget < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "The budget must not be negative, max_copies must be at least 1 and fan_in at least 2"
        )
    group_key = struct("source").alias("group")
    units = stage(sizes.groupBy("row_key", group_key).agg(F.sum("size").alias("size")))
    sources = units.groupBy("group").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_units")
    )
    weights = weights.select(
        group_key, greatest(col("weight").cast("double"), lit(0.0)).alias("weight")
    )
    sources = materialize(
        sources.join(weights, "group", "left").fillna({"weight": 0.0})
    )
    total_words, max_units = (
        n or 0 for n in sources.agg(F.sum("source_size"), F.max("n_units")).first()
    )

    cap = col("source_size") * float(max_copies)
    target = least(
        cap, col("weight") * _solve_words_per_weight(sources, cap, budget * total_words)
    )
    units = lookup_join(
        units,
        sources.withColumn("target", target).drop("weight"),
        ["group"],
        spread_by="row_key",
    )
    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0.0
    )
    rounded = _pivotal_round(
        units.withColumn("mass", sampling_rate % 1 * col("size")),
        max_units,
        seed,
        fan_in,
    )
    # One document per source may still be fractional after the tree reduction. Round it to the nearest whole copy.
    copies = floor(sampling_rate) + (2 * col("mass") > col("size")).cast("long")
    return rounded.select("row_key", "source_size", "target", copies.alias("copies"))


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key("source"),
        row_position(docs),
        "source",
        size(words(text_of())).cast("long").alias("size"),
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the words per unit of weight by water-filling: raise the level until no more sources reach their cap."""
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _pivotal_round(
    units: DataFrame, max_units: int, seed: int, fan_in: int
) -> DataFrame:
    """Round each `mass` to 0 or `size`, except at most one per group, preserving group sums (Deville and Tillé, 1998).

    Each group is hashed into blocks of about `fan_in` units. Each block leaves at most one unit fractional, and these
    residuals form the next level's blocks, so no task processes more than one block of a source at a time.
    """
    is_fractional = (col("mass") > 0) & (col("mass") < col("size"))
    rounded, subtree_size = units.filter(~is_fractional), 1
    while subtree_size < max_units:
        subtree_size *= fan_in
        block_hash, sort_key, draw = (
            xxhash64("row_key", lit(seed), lit(subtree_size), lit(salt))
            for salt in range(3)
        )
        member = struct(
            sort_key.alias("order"),
            (draw / 2.0**64 + 0.5).alias("draw"),
            *units.columns
        )
        units = stage(
            units.filter(is_fractional)
            .groupBy("group", pmod(block_hash, ceil(col("n_units") / subtree_size)))
            .agg(sort_array(collect_list(member)).alias("members"))
            .select(inline(_pivotal_round_block(col("members"))))
            .drop("order", "draw")
        )
        rounded = rounded.unionByName(units.filter(~is_fractional))
    return rounded.unionByName(units.filter(is_fractional))


def _pivotal_round_block(members: Column) -> Column:
    """Round a block's masses by pairing each member in turn with the pivot, the member holding the residual mass."""

    def make_state(pivot: Column, mass: Column, selected: Column) -> Column:
        return struct(
            pivot.alias("holder"), mass.alias("mass"), selected.alias("filled")
        )

    def round_pair(acc: Column, candidate: Column) -> Column:
        pivot = acc["holder"]
        mass = acc["mass"]
        selected = acc["filled"]
        pivot_size = members[pivot]["size"]
        candidate_size = members[candidate]["size"]
        total_mass = mass + members[candidate]["mass"]
        min_mass = greatest(total_mass - candidate_size, lit(0.0))
        max_mass = least(total_mass, pivot_size)
        # This probability preserves the expected mass of both members.
        pivot_gains = (
            members[candidate]["draw"] * (max_mass - min_mass) < mass - min_mass
        )
        return (
            when(
                pivot_gains & (total_mass < pivot_size),
                make_state(pivot, total_mass, selected),
            )
            .when(
                pivot_gains,
                make_state(
                    candidate, total_mass - pivot_size, array_append(selected, pivot)
                ),
            )
            .when(
                total_mass <= candidate_size,
                make_state(candidate, total_mass, selected),
            )
            .otherwise(
                make_state(
                    pivot,
                    total_mass - candidate_size,
                    array_append(selected, candidate),
                )
            )
        )

    def apply_masses(final_state: Column) -> Column:
        def update_member(member: Column, k: Column) -> Column:
            rounded_mass = when(
                array_contains(final_state["filled"], k), member["size"]
            ).otherwise(0)
            return member.withField(
                "mass",
                when(k == final_state["holder"], final_state["mass"]).otherwise(
                    rounded_mass
                ),
            )

        return transform(members, update_member)

    candidates = array_remove(sequence(lit(0), size(members) - 1), 0)
    initial_state = make_state(lit(0), members[0]["mass"], array().cast("array<int>"))
    return let(aggregate(candidates, initial_state, round_pair), apply_masses)
