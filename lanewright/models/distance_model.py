"""Robust regression model for values that grow with distance, such as price or transit time.

    estimate = (fixed + per_mile * miles) * one factor per categorical feature

The fit uses medians, so it is robust to outliers such as mistyped digits or hours entered as days.
The model is stored as two small tables that planners can read, and scoring takes a few joins.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    floor,
    greatest,
    grouping_id,
    isnotnull,
    lit,
    ln,
    log,
    rint,
    when,
)

from lanewright.concurrency import run_concurrently
from lanewright.operators.joins import union_all
from lanewright.sources.scratch import materialize
from lanewright.sources.store import StagedChange, TableStore

# Smoothing prior: shrink each factor towards 1 as if it had this many extra rows with factor 1.
_PRIOR_ROWS = 3

# Each distance band is 20% wider than the previous one, so there are at most about a hundred.
_BAND_GROWTH = 1.2


@dataclass(frozen=True)
class LinearBaseline:
    """Distance-only estimate. Falls back to ``typical``, the median, when the distance is null."""

    fixed: float
    per_mile: float
    typical: float

    def at(self, miles_col: str) -> Column:
        estimate = coalesce(
            self.fixed + self.per_mile * col(miles_col), lit(self.typical)
        )
        return greatest(estimate, lit(self.typical / 100))


@dataclass(frozen=True)
class DistanceModel:
    """A fitted model. ``factors`` has a ``factor`` per feature (``trait``) and seen ``level``."""

    line: LinearBaseline
    traits: Sequence[str]
    factors: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, traits: Sequence[str]) -> "DistanceModel":
        """Fit on rows with ``miles``, a positive ``actual`` and the string columns ``traits``."""
        baseline = _fit_linear_baseline(train_df)
        scored = train_df.withColumn("estimate", baseline.at("miles"))
        factor_dfs = []
        for trait in traits:
            count = F.count(lit(1))
            factor = F.pow(
                _approx_median(expr("actual / estimate")), count / (count + _PRIOR_ROWS)
            )
            by_level = scored.groupBy(
                lit(trait).alias("trait"), col(trait).alias("level")
            )
            factor_dfs.append(
                materialize(by_level.agg(factor.alias("factor")).dropna())
            )
            scored = _apply_factors(scored, trait, factor_dfs[-1])
        return cls(baseline, traits, union_all(factor_dfs))

    @classmethod
    def load(cls, store: TableStore, name: str) -> "DistanceModel":
        """Load the model saved under ``name``."""
        *baseline_params, traits = store.read(f"{name}_line").first()
        return cls(
            LinearBaseline(*baseline_params), traits, store.read(f"{name}_factors")
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a positive ``estimate`` column. Unseen or null levels get a factor of 1."""
        scored = df.withColumn("estimate", self.line.at("miles"))
        for trait in self.traits:
            scored = _apply_factors(
                scored, trait, self.factors.where(col("trait") == trait)
            )
        return scored

    def write(
        self, store: TableStore, name: str, held_out: DataFrame
    ) -> list[StagedChange]:
        """Stage the model tables and the median held-out errors of the model and of ``typical``."""
        fields = {**asdict(self.line), "traits": list(self.traits)}
        params_df = store.spark.range(1, numPartitions=1).select(
            *(lit(value).alias(field) for field, value in fields.items())
        )
        metrics = [F.count(lit(1)).alias("test_rows")]
        for prefix, prediction in {
            "model": col("estimate"),
            "baseline": self.line.typical,
        }.items():
            error = F.abs(col("actual") - prediction)
            metrics.append(_approx_median(error).alias(f"{prefix}_absolute_error"))
            metrics.append(
                _approx_median(error / col("actual")).alias(f"{prefix}_relative_error")
            )
        return run_concurrently(
            store.spark,
            lambda: store.replace(f"{name}_line", params_df),
            lambda: store.replace(f"{name}_factors", self.factors),
            lambda: store.replace(f"{name}_errors", self.score(held_out).agg(*metrics)),
        )


def _fit_linear_baseline(train_df: DataFrame) -> LinearBaseline:
    """Fit weighted least squares to the distance band medians. Empty input gives a constant 1."""
    band = floor(log(_BAND_GROWTH, col("miles") + 1)).alias("band")
    summary = train_df.rollup(band).agg(
        grouping_id().alias("is_overall"),
        F.count(lit(1)).alias("size"),
        _approx_median("miles").alias("miles"),
        _approx_median("actual").alias("actual"),
    )
    rows = summary.collect()
    median = next((row.actual for row in rows if row.is_overall), 1.0)
    bands = sorted(
        (row.miles, row.actual, row.size) for row in rows if row.band is not None
    )
    if len(bands) < 2:
        return LinearBaseline(median, 0.0, median)
    miles, actual, counts = np.array(bands).T
    # A band's median is more reliable with more rows, and its noise grows with its magnitude.
    per_mile, fixed = np.polyfit(
        miles, actual, 1, w=np.sqrt(counts) / (actual + median)
    )
    return LinearBaseline(float(fixed), float(per_mile), median)


def _apply_factors(scored: DataFrame, trait: str, factors: DataFrame) -> DataFrame:
    joined = scored.join(
        factors.select(col("level").alias(trait), "factor"), trait, "left"
    )
    return joined.withColumn("estimate", expr("estimate * nvl(factor, 1)")).drop(
        "factor"
    )


def _approx_median(value: Column | str) -> Column:
    """Approximate the median of non-negative values using log-scale buckets 0.01% apart.

    Only a count per bucket is kept and, unlike a sketch, the result does not depend on row order.
    """
    bucket = rint(ln(greatest(value, lit(1e-9))) * 10_000)
    return exp(F.median(when(isnotnull(value), bucket)) / 10_000)
