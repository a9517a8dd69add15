"""Additive models fitted from Spark aggregates: a linear term plus one learned offset per level of each factor."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
)

from cabstand.functions.numbers import clamp, zero_if_null
from cabstand.operators.skew import Lookup

log = logging.getLogger(__name__)

# Huber tuning constant: residuals beyond this many standard deviations are downweighted.
_HUBER_THRESHOLD = 1.345


@dataclass(frozen=True)
class LinearModel:
    """A linear regression of column `label` on `features`. `spread` is the residual standard deviation."""

    label: str
    features: tuple[str, ...] = ()
    intercept: float = 0.0
    slopes: tuple[float, ...] = ()
    spread: float = math.inf

    def predict(self) -> Column:
        """Return a column expression for the predicted value."""
        return sum(
            (col(name) * slope for name, slope in zip(self.features, self.slopes)),
            lit(self.intercept),
        )

    def moments(self, sample_weight: Column | None = None) -> Column:
        """Build the aggregate that `refit` needs: weighted sums of pairwise products of 1, the features and label."""
        weight = lit(1.0) if sample_weight is None else sample_weight.cast("double")
        if 0 < self.spread < math.inf:
            huber_delta = _HUBER_THRESHOLD * self.spread
            weight *= huber_delta / greatest(
                F.abs(col(self.label) - self.predict()), lit(huber_delta)
            )
        terms = [lit(1.0), *map(col, self.features), col(self.label)]
        return array(
            *(
                F.sum(weight * terms[i] * terms[j])
                for i, j in zip(*np.triu_indices(len(terms)))
            )
        )

    def refit(self, moments: Sequence[float | None]) -> LinearModel:
        """Return the weighted least-squares fit for `moments`, or an all-zero model if there were no rows."""
        num_terms = len(self.features) + 2
        if not moments[0]:
            return LinearModel(
                self.label, self.features, 0.0, (0.0,) * len(self.features), 0.0
            )
        gram = np.zeros((num_terms, num_terms))
        gram[np.triu_indices(num_terms)] = np.array(moments) / moments[0]
        gram += np.triu(gram, 1).T
        means = gram[0, 1:]
        covariance = gram[1:, 1:] - np.outer(means, means)
        # A small ridge penalty stops rounding error from giving constant or collinear features arbitrary slopes.
        penalty = np.diag(1e-11 * np.diag(gram)[1:-1])
        slopes = np.linalg.lstsq(
            covariance[:-1, :-1] + penalty, covariance[:-1, -1], rcond=None
        )[0]
        residual_variance = max(covariance[-1, -1] - slopes @ covariance[:-1, -1], 0.0)
        intercept = float(means[-1] - slopes @ means[:-1])
        return LinearModel(
            self.label,
            self.features,
            intercept,
            tuple(slopes.tolist()),
            math.sqrt(residual_variance),
        )


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted linear model plus an offset lookup per factor. Factors are integer columns; null is its own level."""

    line: LinearModel
    offsets: tuple[tuple[str, Lookup], ...] = ()

    def predict(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Add a `prediction` column. Joins on skewed factor levels are salted with `salt_column`."""
        df = df.withColumn("prediction", self.line.predict())
        for factor, lookup in self.offsets:
            join_keys = _factor_level_keys(factor)
            joined_df = lookup.attach(
                df.withColumns(join_keys),
                list(join_keys),
                spread_by=salt_column,
                how="left",
            )
            adjusted_prediction = col("prediction") + zero_if_null(col("offset"))
            df = joined_df.withColumn("prediction", adjusted_prediction).select(
                *df.columns
            )
        return df


@dataclass(frozen=True)
class Evaluation:
    """Predictions with the model and baseline errors on the test set. Both errors are None if it is empty."""

    predictions: DataFrame
    error: float | None
    baseline_error: float | None


def fit_lines(df: DataFrame, models: Sequence[LinearModel]) -> list[LinearModel]:
    """Fit several linear models in one scan.

    An unfitted `LinearModel` gets an ordinary least-squares fit. Refitting a fitted model downweights rows with large
    residuals, so a few successive calls give a fit that is robust to outliers (iteratively reweighted least squares).
    """
    model_moments = df.agg(*(model.moments() for model in models)).first()
    return [model.refit(moments) for model, moments in zip(models, model_moments)]


def fit_offsets(
    df: DataFrame,
    base_model: LinearModel,
    factors: Sequence[str],
    salt_column: str,
    prior_rows: float,
    reach: float = math.inf,
) -> AdditiveModel:
    """Fit each factor's offsets to the residuals of `base_model` and the preceding factors, one scan per factor.

    Offsets are smoothed with `prior_rows` zero-residual pseudo-rows, so rare levels shrink toward zero and unseen
    levels get zero. Residuals are clipped at `reach` times the base model's residual standard deviation. The offsets
    stay in Spark regardless of cardinality.
    """
    model = AdditiveModel(base_model)
    limit = reach * base_model.spread if base_model.spread else 0.0
    offset = F.sum(clamp(col(base_model.label) - col("prediction"), -limit, limit)) / (
        count("*") + prior_rows
    )
    for factor in factors:
        keys = _factor_level_keys(factor)
        level_offsets = (
            model.predict(df, salt_column)
            .withColumns(keys)
            .groupBy(*keys)
            .agg(offset.alias("offset"))
        )
        model = AdditiveModel(
            base_model, (*model.offsets, (factor, Lookup.of(level_offsets)))
        )
    return model


def evaluate(
    scored_df: DataFrame,
    label_column: str,
    prediction_column: str,
    squared: bool = False,
) -> Evaluation:
    """Compute and log the MAE (MSE if `squared`) of `prediction_column` and `baseline` over labelled rows."""
    abs_errors = (
        F.abs(col(label_column) - col(name)) for name in (prediction_column, "baseline")
    )
    error, baseline_error = scored_df.agg(
        *(avg(err * err if squared else err) for err in abs_errors)
    ).first()
    error_type = "squared" if squared else "absolute"
    log.info(
        "%s: mean %s error %s, baseline %s",
        prediction_column,
        error_type,
        error,
        baseline_error,
    )
    return Evaluation(scored_df.drop("baseline"), error, baseline_error)


def _factor_level_keys(factor: str) -> dict[str, Column]:
    return {"level": coalesce(col(factor), lit(0)), "level_is_null": isnull(factor)}
