"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

Among the sampling rates that meet each source's target word count, entropy balancing (Hainmueller,
2012) picks those closest in relative entropy to sampling every document once. They have the form
``min(cap, exp(tilt * size))``, where the tilts, one per source, minimise a convex dual. The
per-source constraints are independent, so the dual's Hessian is diagonal, and a Newton step needs
only two sums per source.

Documents from one source with sizes within 3 percent form a stratum and share a rate. A source has
fewer than 700 strata regardless of its document count, so a large source does not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    nullif,
    regexp_count,
    row_number,
    shiftright,
    signum,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickloom.functions.barrier import pushdown_barrier
from tickloom.llm.joins import broadcast_if_small, null_safe_join
from tickloom.llm.words import WORD_PATTERN
from tickloom.sources.scratch import materialize

_STRATUM_KEYS = ("source", "stratum")
_STRATA_PER_LOG_UNIT = 32
_STEPS_PER_JOB, _MAX_JOBS = 6, 20


@dataclass(frozen=True)
class MixRule:
    """Settings for source mixing.

    ``share`` is the ratio of output to input words, and ``cap`` is the maximum copies per document.
    """

    share: float = 1.0
    cap: int = 3
    tolerance: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.cap < 1:
            raise ValueError("share must not be negative, and cap must be at least 1")


def _stratify_documents(
    docs: DataFrame, rule: MixRule, passthrough: Column | str
) -> DataFrame:
    """Return each row's source, word count, stratum and deterministic random draw."""
    text = col("text").cast("string")
    word_count = coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")
    rows = docs.select(
        passthrough,
        col("source").cast("string").alias("source"),
        xxhash64(col("doc_id").cast("long"), text, lit(rule.seed)).alias("draw"),
        pushdown_barrier(word_count).alias("size"),
    )
    return rows.withColumn("stratum", floor(log1p("size") * _STRATA_PER_LOG_UNIT))


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        is_valid = col("weight").cast("double").between(0, 1e300)
        valid_weights = (
            weights.where(is_valid)
            .groupBy("source")
            .agg(F.max("weight").alias("weight"))
        )
        weight = coalesce(col("weight").cast("double"), lit(0.0))
        return null_safe_join(sources, valid_weights, ["source"], "left").withColumn(
            "weight", weight
        )
    if not weights or min(weights) < 0:
        raise ValueError("Give at least one weight, and no negative one")
    index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return sources.withColumn(
        "weight", lit(list(map(float, weights)))[index % len(weights)]
    )


def compute_source_targets(sources: DataFrame, rule: MixRule) -> DataFrame:
    """Allocate the word budget by ``weight``, redistributing any excess over a source's cap.

    Uses water-filling: sources saturate in order of capacity per unit weight. Assuming the first k
    are saturated gives a level of words per unit weight for the rest, and the true level is the
    maximum over k.
    """
    capacity = rule.cap * col("source_size")
    weight = col("weight")
    window = Window.orderBy(try_divide(capacity, weight).asc_nulls_last(), "source")
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)

    def remaining(total: Column, used: Column) -> Column:
        return F.sum(total).over(all_rows) - coalesce(
            F.sum(used).over(preceding), lit(0)
        )

    remaining_words = remaining(rule.share * col("source_size"), capacity)
    level = when(weight > 0, try_divide(remaining_words, remaining(weight, weight)))
    uncapped_target = weight * coalesce(F.max("level").over(all_rows), lit(0.0))
    target = least(capacity.cast("double"), uncapped_target).alias("target")
    return sources.withColumn("level", level).select("source", "source_size", target)


def _sampling_rate(rule: MixRule) -> Column:
    capped_rate = least(lit(float(rule.cap)), exp(col("tilt") * col("mean_size")))
    return (
        when((col("words") == 0) | (col("target") <= 0), 0.0)
        .when(col("target") >= rule.cap * col("source_size"), float(rule.cap))
        .otherwise(capped_rate)
    )


def _newton_step(strata: DataFrame, rule: MixRule) -> DataFrame:
    """Apply a Newton step to each tilt, falling back to bisection if it would leave the bracket."""
    by_source = Window.partitionBy("source")
    rate = _sampling_rate(rule)
    slope = when(rate < rule.cap, col("words") * col("mean_size") * rate)
    with_derivatives = strata.withColumns(
        {
            "gradient": F.sum(col("words") * rate).over(by_source) - col("target"),
            "curvature": F.sum(slope).over(by_source),
        }
    )
    tilt, gradient = col("tilt"), col("gradient")
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(gradient, "curvature")
    geometric_midpoint = signum(low) * sqrt(low * high)
    next_tilt = when(newton_tilt.between(low, high), newton_tilt).otherwise(
        geometric_midpoint
    )
    return with_derivatives.withColumns({"low": low, "high": high, "tilt": next_tilt})


def solve_sampling_rates(strata: DataFrame, rule: MixRule) -> DataFrame:
    """Add a ``rate`` to each stratum so that each source's expected word count meets its target."""
    by_source = Window.partitionBy("source")
    size = nullif(col("mean_size"), lit(0.0))
    log_ratio = coalesce(log(try_divide("target", "source_size")), lit(0.0))
    weighted_mean_size = try_divide(
        F.sum(col("words") * size).over(by_source), "source_size"
    )
    # Sort the strata so that floating-point sums are deterministic.
    strata = strata.repartition("source").sortWithinPartitions(*_STRATUM_KEYS)
    strata = strata.withColumns(
        {
            "tilt": log_ratio / weighted_mean_size,
            "low": F.min(log_ratio / size).over(by_source),
            "high": F.max(log_ratio / size).over(by_source),
        }
    )
    for _ in range(_MAX_JOBS):
        for _ in range(_STEPS_PER_JOB):
            strata = _newton_step(strata, rule)
        residual = F.sum(col("words") * _sampling_rate(rule)).over(by_source) - col(
            "target"
        )
        rates = materialize(
            strata.withColumns({"rate": _sampling_rate(rule), "gradient": residual}),
            "tilts",
        )
        if rates.where(F.abs("gradient") > rule.tolerance * col("target")).isEmpty():
            return rates
        strata = rates.repartition("source").sortWithinPartitions(*_STRATUM_KEYS)
    raise ArithmeticError(
        "Entropy balancing did not converge; allow a larger tolerance"
    )


def _allocate_extra_copies(strata: DataFrame) -> DataFrame:
    """Compute how many documents in each stratum get one more copy than ``floor(rate)``.

    Strata are processed from longest to shortest documents, carrying forward the rounding error in
    words. The final error therefore comes from the shortest documents.
    """

    def allocate(acc: Column, stratum: Column) -> Column:
        deficit = (
            acc["owed"] + stratum["fraction"] * stratum["docs"] * stratum["mean_size"]
        )
        rounded_copies = floor(deficit / stratum["mean_size"] + 0.5)
        extra = greatest(lit(0), least(stratum["docs"], rounded_copies))
        quota = struct(stratum["stratum"].alias("stratum"), extra.alias("wanted"))
        quotas = array_append(acc["quotas"], quota)
        return struct(
            (deficit - extra * stratum["mean_size"]).alias("owed"),
            quotas.alias("quotas"),
        )

    fractional = strata.withColumn("fraction", col("rate") % 1).where(
        col("fraction") > 0
    )
    source_strata = collect_list(struct("stratum", "docs", "mean_size", "fraction"))
    initial = struct(lit(0.0), array()).cast(
        "struct<owed double, quotas array<struct<stratum long, wanted long>>>"
    )
    allocations = aggregate(sort_array(source_strata, asc=False), initial, allocate)[
        "quotas"
    ]
    quotas = fractional.groupBy("source").agg(allocations.alias("quotas"))
    return quotas.select("source", inline("quotas")).where(col("wanted") > 0)


def _find_draw_cutoffs(stratified: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the cutoff draw that fills each stratum's quota.

    Uses radix selection on the leading 8, 16 and then all 64 bits, so no task sorts a full stratum.
    """
    keys = list(_STRATUM_KEYS)
    for name, bits in (("first_byte", 8), ("first_bytes", 16), ("last_draw", 64)):
        stratified = stratified.withColumn(name, shiftright("draw", 64 - bits))
        candidates = null_safe_join(
            stratified, broadcast_if_small(materialize(quotas, "quotas")), keys
        )
        counts = candidates.groupBy(*keys, "wanted", name).count()
        n_preceding = F.sum("count").over(
            Window.partitionBy(*keys).orderBy(name)
        ) - col("count")
        remaining = counts.withColumn("wanted", col("wanted") - n_preceding)
        quotas = remaining.where(col("wanted").between(1, col("count"))).drop("count")
        keys.append(name)
    return quotas.select(*_STRATUM_KEYS, "last_draw")


def _build_sampling_plan(
    stratified: DataFrame, weights: DataFrame | Sequence[float], rule: MixRule
) -> DataFrame:
    """Return each stratum's source size, source target, rate and cutoff draw for an extra copy."""
    totals = count("*").alias("docs"), F.sum("size").alias("words")
    strata = stratified.groupBy(*_STRATUM_KEYS).agg(*totals)
    strata = materialize(
        strata.withColumn("mean_size", col("words") / col("docs")), "strata"
    )
    sources = strata.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = compute_source_targets(_with_weights(sources, weights), rule)
    solved_strata = solve_sampling_rates(
        null_safe_join(strata, targets, ["source"]), rule
    )
    cutoffs = _find_draw_cutoffs(stratified, _allocate_extra_copies(solved_strata))
    rates = solved_strata.select(*_STRATUM_KEYS, "source_size", "target", "rate")
    return broadcast_if_small(
        materialize(null_safe_join(rates, cutoffs, _STRATUM_KEYS, "left"), "mix")
    )


def _with_copy_counts(stratified: DataFrame, plan: DataFrame) -> DataFrame:
    extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    return null_safe_join(stratified, plan, _STRATUM_KEYS).withColumn(
        "copies", floor("rate") + extra_copy
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame | Sequence[float], rule: MixRule = MixRule()
) -> DataFrame:
    """Return each row's size, source size and target, sampled words (``taken``), rate and copies.

    ``weights`` is a table of ``source`` and ``weight``, or a sequence assigned round-robin to the
    sources in code point order, nulls last. A source without a valid weight is not sampled. Only
    the ranking of the sources, with one row each, runs in a single task.

    Sizes are word counts of the full text. A null or empty text has size 0 and gets no copies. A
    null source is treated as its own source. Draws are deterministic, depending only on ``doc_id``,
    text and seed. Exact duplicate rows are all counted and get the same number of copies. Extra
    columns are ignored, regardless of name. Empty input produces an empty result.
    """
    stratified = materialize(_stratify_documents(docs, rule, "doc_id"), "sizes")
    sampled_words = (col("copies") * col("size")).alias("taken")
    return _with_copy_counts(
        stratified, _build_sampling_plan(stratified, weights, rule)
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame | Sequence[float], rule: MixRule = MixRule()
) -> DataFrame:
    """Replicate each row by its copy count from ``plan_mix``, preserving all columns."""
    plan = _build_sampling_plan(
        materialize(_stratify_documents(docs, rule, "doc_id"), "sizes"), weights, rule
    )
    rows = _with_copy_counts(
        _stratify_documents(docs, rule, struct("*").alias("row")), plan
    )
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return rows.select("row", repeats).select("row.*")
