"""Linear models whose coefficients estimate each feature's effect, controlling for the others."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, lit

from staycast.functions.scoring import is_labelled, label_counts
from staycast.operators.preparation import standardise
from staycast.operators.relational import (
    null_safe_join,
    create_small_df,
    stack_categories,
)
from staycast.settings import LABEL, SMOOTHING
from staycast.sources.scratch import IterationState, materialize

# Coefficients are reported, so the optimisers run until the loss stops changing.
_CONVERGENCE_PARAMS = {"tol": 1e-15, "maxIter": 1000}
_EFFECT_TOLERANCE = 1e-9


def odds_ratios(
    df: DataFrame, feature_cols: Sequence[str], penalty: float = 0.0005
) -> DataFrame:
    """Return the odds ratio of resigning for a one standard deviation increase in each feature.

    The fit minimises mean log loss plus `penalty` times the squared coefficients. Unless both
    leavers and stayers are present, there is no optimum and the result is empty.
    """
    schema = "term string, odds_ratio double"
    labelled_df = materialize(df.filter(is_labelled()).select(*feature_cols, LABEL))
    n_rows, n_leavers = labelled_df.agg(*label_counts()).first()
    if not 0 < n_leavers < n_rows:
        return create_small_df(df.sparkSession, [], schema)

    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = LogisticRegression(
        labelCol=LABEL,
        regParam=2 * penalty,
        standardization=False,
        **_CONVERGENCE_PARAMS,
    ).fit(assembler.transform(standardise(labelled_df, feature_cols)))
    terms = {
        **dict(zip(feature_cols, model.coefficients.toArray())),
        "intercept": model.intercept,
    }
    records = [
        {"term": term, "odds_ratio": math.exp(coef)} for term, coef in terms.items()
    ]
    return create_small_df(df.sparkSession, records, schema)


def additive_effects(
    df: DataFrame, cols: Sequence[str], penalty: float = SMOOTHING
) -> DataFrame:
    """Return each category's resignation rate, adjusted for the effects of the other columns.

    This is ridge regression on one-hot encoded categories, fitted on the observed category
    combinations and weighted by row count. Mistyped codes make cardinality grow with the data, so
    the effects are kept in a DataFrame instead of a broadcast vector.
    """
    counts_df = materialize(
        df.filter(is_labelled()).groupBy(*cols).agg(*label_counts())
    )
    categories_df = materialize(
        stack_categories(counts_df, cols, ["n", "leavers"])
        .groupBy("feature", "category")
        .agg(F.sum("n").alias("n"), (F.sum("leavers") / F.sum("n")).alias("raw_rate"))
    )
    prior = counts_df.agg(F.sum("leavers") / F.sum("n")).first()[0]
    if prior is None:
        return categories_df.withColumn("adjusted_rate", col("raw_rate"))

    terms_df = categories_df.withColumns(
        {
            "term": _term_key(col("feature"), col("category")),
            "label": col("raw_rate") - prior,
        }
    )
    observed_df = counts_df.select(
        array(*[_term_key(lit(name), col(name)) for name in cols]).alias("terms"),
        (col("leavers") / col("n") - prior).alias("label"),
        col("n").cast("double").alias("weight"),
    )
    effects_df = _solve_conjugate_gradient(observed_df, terms_df, len(cols), penalty)
    return effects_df.select(
        *categories_df.columns, (prior + col("effect")).alias("adjusted_rate")
    )


def _solve_conjugate_gradient(
    observed_df: DataFrame, terms_df: DataFrame, n_features: int, penalty: float
) -> DataFrame:
    """Add `effect`, solved by the conjugate gradient method (Hestenes and Stiefel, 1952).

    Each iteration runs one set of joins. Residuals are preconditioned by each term's row count, so
    large and small categories converge at a similar rate. The error in any effect is bounded by
    the residual norm divided by the penalty.
    """
    residual = col("residual")
    direction = col("direction")
    response = col("response")
    preconditioned = residual / (col("n") + penalty)
    initial_cols = {
        "effect": lit(0.0),
        "direction": lit(0.0),
        "residual": col("n") * col("label"),
    }
    state_store = IterationState()
    state_df = terms_df.withColumns(initial_cols)
    prev_rho = math.inf
    for _ in range(_CONVERGENCE_PARAMS["maxIter"]):
        rho, squared_norm = state_df.agg(
            F.sum(residual * preconditioned), F.sum(residual * residual)
        ).first()
        if math.sqrt(squared_norm) <= _EFFECT_TOLERANCE * penalty:
            return state_df
        state_df = state_df.withColumn(
            "direction", preconditioned + rho / prev_rho * direction
        )
        state_df = state_store.store(
            state_df.join(
                _sum_directions_by_term(observed_df, state_df, n_features), "term"
            )
            .withColumn("response", col("summed") + penalty * direction)
            .drop("summed")
        )
        step_size = rho / state_df.agg(F.sum(direction * response)).first()[0]
        state_df = state_df.withColumns(
            {
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * response,
            }
        )
        prev_rho = rho
    raise ArithmeticError("the effects did not converge; try a larger penalty")


def _sum_directions_by_term(
    observed_df: DataFrame, state_df: DataFrame, n_features: int
) -> DataFrame:
    """Sum `direction` over each row's terms, then return each term's weighted total as `summed`."""
    row_sums_df = observed_df.withColumn("shift", lit(0.0))
    for feature_idx in range(n_features):
        keyed_df = row_sums_df.withColumn("term", col("terms")[feature_idx])
        row_sums_df = (
            null_safe_join(keyed_df, state_df.select("term", "direction"), ["term"])
            .withColumn("shift", col("shift") + col("direction"))
            .drop("direction")
        )
    exploded_df = row_sums_df.withColumn("term", explode("terms"))
    return exploded_df.groupBy("term").agg(
        F.sum(col("weight") * col("shift")).alias("summed")
    )


def _term_key(feature: Column, category: Column) -> Column:
    """Build the join key 'feature=category', or just 'feature' when the category is null."""
    return concat_ws("=", feature, category)
