"""Generalized linear models for rates, using low-cardinality categorical features.

For such features, the outcome and exposure sums per combination of values are sufficient statistics. The examples
are aggregated in a single pass, and the solver iterates only over the aggregated rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.measures import zero_if_null, ratio
from chairside.functions.values import typed_literal
from chairside.session import checkpoint

_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class RateModel:
    """A fitted GLM with an intercept and one coefficient per feature value, on the log-odds or log-rate scale."""

    intercept: float
    effects: Mapping[str, Mapping[str, float]] = field(default_factory=dict)

    def factor(self) -> Column:
        """Predict the rate for a :func:`fit_poisson_regression` model, reading feature columns by name."""
        return F.exp(self._score())

    def probability(self) -> Column:
        """Predict the probability for a :func:`fit_logistic_regression` model, reading feature columns by name."""
        return 1 / (1 + F.exp(-self._score()))

    def _score(self) -> Column:
        """Return the linear predictor. Nulls and values unseen during training contribute zero."""
        terms = [
            zero_if_null(
                F.try_element_at(
                    typed_literal(effects, "map<string,double>"),
                    F.col(feature).cast("string"),
                )
            )
            for feature, effects in self.effects.items()
        ]
        return sum(terms, F.lit(self.intercept))


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label_col: str
) -> RateModel:
    """Fit a logistic regression on a 0/1 label, falling back to a smoothed base rate if either class is missing."""
    aggregates = _AggregatedExamples(examples, features, F.col(label_col), F.lit(1))
    if 0 < aggregates.outcome < aggregates.exposure:
        return aggregates.fit("binomial")
    return RateModel(
        math.log(
            (aggregates.outcome + 1) / (aggregates.exposure - aggregates.outcome + 1)
        )
    )


def fit_poisson_regression(
    examples: DataFrame, features: Sequence[str], outcome: Column, exposure: Column
) -> RateModel:
    """Fit a Poisson regression for the rate of a non-negative ``outcome`` per unit of positive ``exposure``."""
    aggregates = _AggregatedExamples(examples, features, outcome, exposure)
    return aggregates.fit("poisson") if aggregates.outcome > 0 else RateModel(0.0)


def log2_bucket(count: Column, max_bucket: int) -> Column:
    """Bucket a non-negative count on a log2 scale: 0 for 0, 1 for 1-2, 2 for 3-6, and so on up to ``max_bucket``."""
    return F.when(count >= 0, F.least(F.floor(F.log2(count + 1)), F.lit(max_bucket)))


class _AggregatedExamples:
    """Training examples aggregated by feature values, with grand totals for ``outcome`` and ``exposure``."""

    def __init__(
        self,
        examples: DataFrame,
        features: Sequence[str],
        outcome: Column,
        exposure: Column,
    ):
        sums = F.sum(outcome).cast("double").alias("outcome"), F.sum(exposure).cast(
            "double"
        ).alias("exposure")
        tags = F.array_compact(
            F.array(
                *[
                    F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
                    for name in features
                ]
            )
        )
        self._cells = checkpoint(
            examples.groupBy(*features)
            .agg(*sums)
            .withColumn("tags", tags)
            .drop(*features)
        )

        # Append an empty tag to every row so that its group holds the grand totals.
        by_tag = self._cells.withColumn(
            "tag", F.explode(F.array_append("tags", ""))
        ).groupBy("tag")
        totals = {
            tag: stats
            for tag, *stats in by_tag.agg(
                F.count("*"), F.sum("outcome"), F.sum("exposure")
            ).collect()
        }
        n_groups, self.outcome, self.exposure = totals.get("", (0, 0.0, 0.0))
        self._varying_tags = sorted(
            tag for tag, (n_tagged, *_) in totals.items() if n_tagged < n_groups
        )

    def fit(self, family: str) -> RateModel:
        if not self._varying_tags:
            denominator = (
                self.exposure - self.outcome if family == "binomial" else self.exposure
            )
            return RateModel(math.log(self.outcome / denominator))
        tags = typed_literal(self._varying_tags, "array<string>")
        one_hot = array_to_vector(
            F.transform(tags, lambda tag: F.array_contains("tags", tag).cast("double"))
        )
        train_df = self._cells.withColumns(
            {"features": one_hot, "label": ratio("outcome", "exposure")}
        )
        regression = GeneralizedLinearRegression(
            family=family, weightCol="exposure", regParam=_RIDGE_PENALTY, tol=1e-3
        )
        model = regression.fit(train_df)
        effects: dict[str, dict[str, float]] = {}
        for tag, coefficient in zip(
            self._varying_tags, model.coefficients.toArray().tolist(), strict=True
        ):
            feature, _, value = tag.partition("=")
            effects.setdefault(feature, {})[value] = coefficient
        return RateModel(model.intercept, effects)
