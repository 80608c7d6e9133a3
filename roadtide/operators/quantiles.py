"""Exact quantiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtide.operators.joins import Dimension
from roadtide.session import checkpoint


def exact_quantiles(
    value_counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n``, ``total`` and the named quantiles of each group's measures.

    ``value_counts`` has one row per group and ``measure``, with its frequency ``n``. Each quantile is a
    ``struct<low, high>``; the bounds differ when it falls exactly between two measures.

    A histogram with one bin per integer identifies the bins containing the quantiles. Only the
    distinct measures in those bins are sorted: at most a million per bin.
    """
    value_counts = checkpoint(
        value_counts.selectExpr(
            *keys, "measure", "n AS weight", "bigint(floor(measure)) AS bin"
        )
    )
    group_window = Window.partitionBy(*keys)
    predicates = {
        name: f"{q} * n BETWEEN so_far - weight AND so_far"
        for name, q in quantiles.items()
    }
    quantile_bins = Dimension(
        value_counts.groupBy(*keys, "bin")
        .agg(F.expr("sum(weight) AS weight"), F.expr("sum(measure * weight) AS total"))
        .withColumns(
            {
                "n": F.sum("weight").over(group_window),
                "total": F.sum("total").over(group_window),
                "so_far": F.sum("weight").over(group_window.orderBy("bin")),
            }
        )
        .filter(" OR ".join(predicates.values()))
        .selectExpr(*keys, "bin", "n", "total", "so_far - weight AS before_bin")
    )
    running_weight_in_bin = F.sum("weight").over(
        Window.partitionBy(*keys, "bin").orderBy("measure")
    )
    bounds = (
        F.expr(
            f"struct(min(measure) FILTER (WHERE {predicate}) AS low, max(measure) FILTER (WHERE {predicate}) AS high)"
        )
        for predicate in predicates.values()
    )
    return (
        quantile_bins.join_to(value_counts, [*keys, "bin"])
        .withColumn("so_far", F.col("before_bin") + running_weight_in_bin)
        .groupBy(*keys, "n", "total")
        .agg(*(bound.alias(name) for name, bound in zip(predicates, bounds)))
    )
