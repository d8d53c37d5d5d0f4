"""Exact and approximate quantiles per group.

Spark's exact ``percentile`` merges one group's whole value map in a single task, so a hot
group (one cell can hold a third of the readings) would sit in one task. ``exact_quantiles``
instead ranks values inside fixed value-range buckets:

1. hash-partition the values once on (group, bucket) and count each distinct value;
2. roll those counts up per (group, bucket) - at most ``buckets`` rows per group - and take
   running totals, which give every bucket's first and last rank;
3. keep only the buckets that hold a wanted rank, and rank the distinct values inside them.

The largest unit of work that meets in one task is the distinct values of one bucket of one
group, never a whole group. The bucket function only has to be monotone, so values outside
``domain`` still give exact results (they fall into the edge buckets).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values of one group that may meet in a task as a whole.
GROUP_IN_TASK = 20_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    buckets: int = 1024,
    domain: tuple[float, float] = (0.0, 1.0),
) -> DataFrame:
    """Linearly interpolated quantiles at position p*(n-1) of each group's sorted values.

    Returns ``keys`` plus one DOUBLE column per entry of ``probs`` (name -> p). Nulls are
    ignored; groups without values are absent. Equals pandas' ``quantile`` and DuckDB's
    ``quantile_cont``.
    """
    keys = list(keys)
    lo, hi = domain
    v = F.col("_q_v")
    scaled = F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(buckets))
    bucket = F.least(F.greatest(scaled, F.lit(0)), F.lit(buckets - 1)).cast("int")

    base = df.select(*keys, F.col(value).cast("double").alias("_q_v")).where(v.isNotNull())
    # Equal values are counted before anything is shuffled, so a hot group sends a row for each
    # value and task. The counts, dealt by (group, bucket), then serve the totals and the join below.
    counts = (
        base.withColumn("_q_b", bucket)
        .groupBy(*keys, "_q_b", "_q_v")
        .agg(F.count(F.lit(1)).alias("_q_c"))
        .repartition(*keys, "_q_b")
    )

    group_window = Window.partitionBy(*keys) if keys else Window.partitionBy()
    per_bucket = (
        counts.groupBy(*keys, "_q_b")
        .agg(F.sum("_q_c").alias("_q_bc"))
        .withColumn(
            "_q_end",
            F.sum("_q_bc").over(group_window.orderBy("_q_b").rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn("_q_n", F.sum("_q_bc").over(group_window))
        .withColumn("_q_start", F.col("_q_end") - F.col("_q_bc"))
    )

    wanted = F.array(
        *[F.struct(F.lit(name).alias("name"), F.lit(float(p)).alias("p")) for name, p in probs.items()]
    )
    targets = (
        per_bucket.withColumn("_q_t", F.explode(wanted))
        .withColumn("_q_pos", F.col("_q_t.p") * (F.col("_q_n") - 1))
        .withColumn(
            "_q_r",
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("hi"), F.floor("_q_pos").alias("rank")),
                    F.struct(F.lit(1).alias("hi"), F.ceil("_q_pos").alias("rank")),
                )
            ),
        )
        .where((F.col("_q_start") <= F.col("_q_r.rank")) & (F.col("_q_r.rank") < F.col("_q_end")))
        .select(
            *keys,
            "_q_b",
            "_q_start",
            F.col("_q_t.name").alias("_q_name"),
            (F.col("_q_pos") - F.floor("_q_pos")).alias("_q_frac"),
            F.col("_q_r.hi").alias("_q_hi"),
            F.col("_q_r.rank").alias("_q_rank"),
        )
    )

    inside = Window.partitionBy(*keys, "_q_b", "_q_name", "_q_hi").orderBy("_q_v").rowsBetween(
        Window.unboundedPreceding, 0
    )
    located = (
        counts.join(targets, [*keys, "_q_b"])
        .withColumn("_q_cum", F.col("_q_start") + F.sum("_q_c").over(inside))
        .where(
            (F.col("_q_cum") - F.col("_q_c") <= F.col("_q_rank")) & (F.col("_q_rank") < F.col("_q_cum"))
        )
    )

    aggs = []
    for name in probs:
        is_name = F.col("_q_name") == name
        aggs += [
            F.max(F.when(is_name & (F.col("_q_hi") == 0), F.col("_q_v"))).alias(f"_lo_{name}"),
            F.max(F.when(is_name & (F.col("_q_hi") == 1), F.col("_q_v"))).alias(f"_hi_{name}"),
            F.max(F.when(is_name, F.col("_q_frac"))).alias(f"_fr_{name}"),
        ]
    picked = located.groupBy(*keys).agg(*aggs)
    outputs = [
        (
            F.col(f"_lo_{name}") + (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")) * F.col(f"_fr_{name}")
        ).alias(name)
        for name in probs
    ]
    return picked.select(*keys, *outputs)


def sized_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float], sizes: DataFrame) -> DataFrame:
    """:func:`exact_quantiles` of stored rows whose group sizes are known: ``sizes`` has ``keys`` and ``n``.

    The values of a small group fit into one task, so a single shuffle does. Only groups of more than
    ``GROUP_IN_TASK`` values, few by their size, are ranked in buckets.
    """
    keys, names = list(keys), list(probs)
    large = sizes.where(F.col("n") > GROUP_IN_TASK).select(*keys)
    some_large = not large.isEmpty()
    rows = df.where(F.col(value).isNotNull())
    small = rows.join(F.broadcast(large), keys, "left_anti") if some_large else rows
    found = small.groupBy(*keys).agg(F.sort_array(F.collect_list(F.col(value).cast("double"))).alias("_q_v"))
    outputs = []
    for name, p in probs.items():
        at = F.lit(float(p)) * (F.size("_q_v") - 1)
        lower, upper = F.get("_q_v", F.floor(at).cast("int")), F.get("_q_v", F.ceil(at).cast("int"))
        outputs.append((lower + (upper - lower) * (at - F.floor(at))).alias(name))
    found = found.select(*keys, *outputs)
    if some_large:
        found = found.unionByName(exact_quantiles(rows.join(F.broadcast(large), keys, "left_semi"), keys, value, probs))
    return found


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    accuracy: int = 1000,
) -> DataFrame:
    """Quantiles within a rank error of n / accuracy, from mergeable sketches.

    Each result is one of the group's own values. Sketches merge map-side, so hot groups cost
    no more than others.
    """
    names = list(probs)
    est = F.percentile_approx(F.col(value), [float(probs[n]) for n in names], accuracy)
    out = df.groupBy(*keys).agg(est.alias("_aq"), F.count(F.col(value)).alias("n"))
    return out.select(*keys, "n", *[F.col("_aq")[i].alias(name) for i, name in enumerate(names)])
