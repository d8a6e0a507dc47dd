"""Mixing sources to target weights by weighted fair queueing, with built-in functions only.

Each source is a queue of its documents in shuffled order, repeated for as many epochs as it needs.
A document's virtual finish time is the source's cumulative size divided by its target. The mix is
all queues merged in that order and cut at the budget, so that every prefix of it is balanced too.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.ordering import running_sums, running_sums_by_range
from vendaval.distributed.skew import lookup_join
from vendaval.llm import tables
from vendaval.session import shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """The number of runs of anything but ASCII white space, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A `weight` for each distinct `source`, from `cycle` in code point order with null last."""
    distinct = sources.select("source").distinct()
    placed = running_sums(
        distinct, [], [F.asc_nulls_last("source")], {"place": F.lit(1)}
    )
    turn = ((F.col("place") - 1) % len(cycle)).cast("int")
    return placed.select(
        "source", F.lit([float(weight) for weight in cycle])[turn].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    *,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Plan a mix of `budget` tokens, by default as many as `docs` holds.

    `weights` has one `weight` per `source`. Sources share the budget by weight, up to `max_epochs`
    times their size, and what they cannot take is shared among the others. Each comes within about
    one document of that target, and the total never exceeds the budget.

    Returns every input row with its `size` (by default the words of `text`), its source's
    `source_size` and `target`, and `positions`: the token offsets at which the mix holds it, one
    per copy. Null is a source like any other, and a source without a positive weight gives nothing.
    A null size is 0, and such a row is never taken. Repeated rows are separate documents. The
    result depends only on the rows and `seed`, up to swapping rows of equal source, id and size.
    """
    size = word_count("text") if size is None else size
    working = {
        "queue": F.struct(F.col(source_column).alias("source")),
        "size": F.greatest(size.cast("long"), F.lit(0)),
        "shuffle": F.xxhash64(F.lit(seed), id_column),
    }
    rows = tables.materialize_with_row_ids(tables.wrap_columns(docs, working), "number")
    sizes = tables.store(rows.groupBy("queue").agg(F.sum("size").alias("source_size")))
    budget = tables.sum_column(sizes, "source_size") if budget is None else budget
    targets = tables.store(_allocate_token_budget(sizes, weights, budget, max_epochs))
    queued = tables.store(lookup_join(rows.drop("row"), targets, ["queue"]))

    plan = queued.drop("size").join(_assign_positions(queued, budget), "number", "left")
    outputs = {name: F.col(name) for name in ("size", "source_size", "target")}
    positions = F.coalesce("positions", F.array().cast("array<long>"))
    return tables.unwrap_columns(
        rows.join(plan, "number"), outputs | {"positions": positions}
    )


def expand_mix_plan(plan: DataFrame) -> DataFrame:
    """The mix itself: each row of a plan once per copy, with that copy's `position`."""
    return plan.withColumn("position", F.explode("positions")).drop("positions")


def _allocate_token_budget(
    sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Fill the sources like vessels, to one level per unit of weight, without iterating.

    Sources overflow in the order of cap per weight. Taking the first k as full gives a level that
    is too low unless k is right, so the true level is the highest of them.
    """
    weights = weights.select(F.struct("source").alias("queue"), "weight")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = max_epochs * F.col("source_size")
    sources = sizes.join(weights, "queue", "left").withColumn("weight", weight)
    order = [F.try_divide(cap, weight), "queue"]
    sums = running_sums(
        sources.filter(weight > 0), [], order, {"caps": cap, "weights": weight}
    )
    open_weight = F.col("weights_total") - F.col("weights") + weight
    level = (
        sums.agg(F.max((budget - F.col("caps") + cap) / open_weight)).first()[0] or 0.0
    )
    return sources.select(
        "queue", "source_size", F.least(cap, level * weight).alias("target")
    )


def _assign_positions(queued: DataFrame, budget: int) -> DataFrame:
    """The `positions` in the mix of each row `number` that it takes."""
    ranges = shuffle_partitions(queued.sparkSession)
    size = F.col("size")
    source_size = F.col("source_size")
    target = F.col("target")
    ties = ["shuffle", "size", "number"]
    waiting = queued.filter((size > 0) & (target > 0))
    queues = running_sums_by_range(waiting, ["queue"], ties, {"through": size}, ranges)

    # A queue ends with the document that reaches its target.
    epochs = F.ceil((target - F.col("through") + size) / source_size)
    finish = (F.col("epoch") * source_size + F.col("through")) / target
    copies = tables.store(
        queues.filter(epochs > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), epochs - 1)))
        .select(finish.alias("finish"), "queue", "number", "size")
    )
    mix = running_sums_by_range(
        copies, [], ["finish", "queue", "number"], {"end": size}, ranges
    )
    positions = F.sort_array(F.collect_list(F.col("end") - size)).alias("positions")
    return mix.filter(F.col("end") <= budget).groupBy("number").agg(positions)
