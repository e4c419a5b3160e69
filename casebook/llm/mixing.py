"""Mix sources to target weights by pivotal sampling (dependent rounding), using only built-in Spark functions.

A source with a target of 1.4 times its size includes each document once, and again with probability 0.4.
Independent sampling would miss the target by chance. Instead, pairs of undecided documents redistribute their
expected word counts, randomly and without bias, until one is fully selected or rejected (Deville and Tille,
"Unequal probability sampling without replacement through a splitting method", 1998). Each node of a reduction
tree resolves all but one of its documents and passes that one to its parent, so no task sees a whole source.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.texts import WORD_PATTERN, row_key, text_or_empty, with_struct_fields
from casebook.operators.sizing import count_if_small
from casebook.operators.skew import salted_lookup
from casebook.session import checkpoint, unique_name

BUDGET = 1.5
MAX_COPIES = 2
FAN_IN = 64

_ROWS_PER_PARTITION = 2**33


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with nulls last."""
    sources = documents.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    row_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    sources = checkpoint(
        sources.select(
            "source", F.spark_partition_id().alias("partition"), row_index.alias("row")
        )
    )
    counts = dict(sources.groupBy("partition").count().collect())
    offsets = list(
        itertools.accumulate(
            (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
        )
    )
    index = (F.lit(offsets)[F.col("partition")] + F.col("row")) % len(cycle)
    return sources.select(
        "source",
        F.lit([float(weight) for weight in cycle])[index.cast("int")].alias("weight"),
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source's `target` exceeds its cap."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _pivotal_step(state: Column, rival: Column) -> Column:
    """Randomly move the pivot's (`holder`) mass to its upper or lower bound, preserving its expected value."""
    pivot = state["holder"]
    total = pivot["mass"] + rival["mass"]
    upper_bound = F.least(pivot["words"], total)
    lower_bound = F.greatest(F.lit(0.0), total - rival["words"])
    should_increase = (
        rival["draw"] * (upper_bound - lower_bound) < pivot["mass"] - lower_bound
    )

    def build_state(undecided: Column, selected: Column | None = None) -> Column:
        mass = total if selected is None else total - selected["words"]
        selected_keys = (
            state["winners"]
            if selected is None
            else F.array_append(state["winners"], selected["key"])
        )
        return F.struct(
            undecided.withField("mass", mass).alias("holder"),
            selected_keys.alias("winners"),
        )

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        return F.when(
            total >= receiver["words"], build_state(donor, selected=receiver)
        ).otherwise(build_state(receiver))

    return F.when(should_increase, transfer_mass(pivot, rival)).otherwise(
        transfer_mass(rival, pivot)
    )


def _pivotal_sample(
    undecided: DataFrame, num_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the `origin` and `key` of the sampling units selected for an extra copy.

    Each input unit also needs `words`, `mass` (its expected extra words) and a leaf `node`.
    """
    selected = undecided.select("origin", "key").limit(0)
    for level in itertools.count():
        sort_key, draw_hash = (
            F.xxhash64(F.lit(seed), F.lit(level), F.lit(salt), "key")
            for salt in ("turn", "coin")
        )
        draw = F.shiftrightunsigned(draw_hash, 11) / 2.0**53
        unit = F.struct(
            sort_key.alias("turn"), "key", "words", "mass", draw.alias("draw")
        )
        nodes = undecided.groupBy("origin", "node").agg(
            F.sort_array(F.collect_list(unit)).alias("units")
        )
        empty_keys = F.array().cast(
            f"array<{undecided.schema['key'].dataType.simpleString()}>"
        )
        initial_state = F.struct(
            F.col("units")[0].alias("holder"), empty_keys.alias("winners")
        )
        state = F.aggregate(
            F.slice("units", 2, F.size("units")), initial_state, _pivotal_step
        )
        nodes = checkpoint(nodes.select("origin", "node", state.alias("state")))
        selected = selected.union(nodes.select("origin", F.explode("state.winners")))
        undecided = nodes.select(
            "origin", F.floor(F.col("node") / fan_in).alias("node"), "state.holder.*"
        )
        if fan_in**level >= num_leaves:
            return selected.union(
                undecided.filter(2 * F.col("mass") >= F.col("words")).select(
                    "origin", "key"
                )
            )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Add the word counts `size`, `source_size` and per-source `target`, and the number of `copies` in the mix.

    A total of `budget` times the corpus word count is allocated by `weights` (`source`, `weight`), with each
    source capped at `max_copies` times its size. Null is treated as a regular source, and sources without a
    weight get zero copies. The one document per source still undecided at the root is rounded to the nearest
    whole copy, so a source misses its target by at most half that document's size. Rows with the same id,
    source and text are sampled as one document of their combined size. Texts with no words get the floor of
    their source's sampling rate. Sampling depends only on `seed` and the rows, not on row order or partitioning.

    Empty input gives empty output. Existing columns are preserved unless replaced by an added one of the same name.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    units = documents.select(
        _null_safe_source_key(), row_key().alias("key"), word_count.alias("size")
    )
    units = checkpoint(
        units.groupBy("origin", "key").agg(
            F.max("size").alias("size"), F.sum("size").alias("words")
        )
    )
    sources = units.groupBy("origin").agg(
        F.sum("words").alias("source_size"),
        F.ceil(F.count("*") / fan_in).alias("leaves"),
    )
    weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = checkpoint(
        sources.join(weights, "origin", "left").fillna({"weight": 0.0})
    )
    sources = _with_targets(sources, budget, max_copies)
    if count_if_small(sources.select("origin.source")) is None:
        units = checkpoint(salted_lookup(units, sources, "origin", F.col("key")))
    else:
        units = units.join(F.broadcast(sources), "origin")

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    undecided = units.select(
        "origin",
        "key",
        F.col("words").cast("double"),
        (F.col("words") * (rate - F.floor(rate))).alias("mass"),
        F.pmod(F.xxhash64(F.lit(seed), "key"), F.col("leaves")).alias("node"),
    )
    num_leaves = sources.agg(F.max("leaves")).first()[0] or 1
    selected = _pivotal_sample(
        undecided.filter(F.col("mass") > 0), num_leaves, fan_in, seed
    ).withColumn("extra", F.lit(1))

    unit_col = unique_name("unit")
    plan_col = unique_name("plan")
    copies = (F.floor(rate) + F.zeroifnull("extra")).cast("int").alias("copies")
    plans = units.join(selected, ["origin", "key"], "left").select(
        F.struct("origin", "key").alias(unit_col),
        F.struct("size", "source_size", "target", copies).alias(plan_col),
    )
    planned = documents.withColumn(
        unit_col, F.struct(_null_safe_source_key(), row_key().alias("key"))
    ).join(plans, unit_col, "left")
    return with_struct_fields(planned, F.col(plan_col)).drop(unit_col, plan_col)


def explode_copies(planned: DataFrame) -> DataFrame:
    """Repeat each row of the `plan_mix` output `copies` times, adding a zero-based `copy` index."""
    return planned.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
