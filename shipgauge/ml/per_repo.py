"""Train one merge classifier per repository, since merge behavior varies between them.

Repositories with up to ``ROWS_PER_TASK`` examples are each fitted in a single task. Larger ones
stay distributed: each Newton step runs as one aggregation across all of them.
"""

from collections.abc import Iterator
from itertools import count, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, zip_with

from shipgauge.ml import newton
from shipgauge.ml.classifier import DEFAULT_C
from shipgauge.ml.features import FEATURES, compute_count_medians, build_model_inputs
from shipgauge.ml.preprocessing import scaling_aggregates
from shipgauge.models.staging import read_pull_requests
from shipgauge.operators.joins import salted_join, broadcast_or_salted_join
from shipgauge.runtime import checkpoint_to_parquet
from shipgauge.sources.warehouse import Warehouse

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(newton)

MIN_PER_LABEL = 5
ROWS_PER_TASK = 250_000

_FIT_SCHEMA = "repo string, coefficients array<double>, objective double"
_SEARCH_SCHEMA = f"{_FIT_SCHEMA}, step array<double>, converged boolean"
_TERMS = ("1D", *FEATURES)


def fit_per_repo(
    inputs: DataFrame,
    c: float = DEFAULT_C,
    min_per_label: int = MIN_PER_LABEL,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Fit a model and feature scaling for each repository with enough examples of both labels."""
    merged_count = col("merged_examples")
    repo_stats = checkpoint_to_parquet(
        inputs.groupBy("repo")
        .agg(
            F.count("*").alias("examples"),
            F.sum("label").alias("merged_examples"),
            *scaling_aggregates(FEATURES),
        )
        .where(least(merged_count, col("examples") - merged_count) >= min_per_label)
    )
    standardized = [
        f"({x} - means[{i}]) / scales[{i}] AS {x}" for i, x in enumerate(FEATURES)
    ]
    is_large = col("examples") > rows_per_task

    def get_scaled_inputs(repo_filter: Column) -> DataFrame:
        joined = salted_join(inputs, repo_stats.where(repo_filter), ["repo"], "inner")
        return joined.selectExpr("repo", "label", *standardized)

    models = _fit_in_tasks(get_scaled_inputs(~is_large), c)
    large_repos = repo_stats.where(is_large)
    if not large_repos.isEmpty():
        models = models.unionByName(
            _fit_by_aggregation(
                checkpoint_to_parquet(get_scaled_inputs(is_large)), large_repos, c
            )
        )
    return repo_stats.join(models, "repo").select(
        "repo",
        "examples",
        "merged_examples",
        "objective",
        col("coefficients")[0].alias("intercept"),
        F.slice("coefficients", 2, len(FEATURES)).alias("weights"),
        "means",
        "scales",
    )


def per_repo_merge_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    c: float = DEFAULT_C,
) -> DataFrame:
    """Fit and save a merge classifier for every repository with enough history."""
    pull_requests = read_pull_requests(spark, data_dir)
    medians = compute_count_medians(pull_requests)
    models = fit_per_repo(
        checkpoint_to_parquet(build_model_inputs(pull_requests, medians)), c
    ).withColumns(
        {
            "features": lit(list(FEATURES)),
            "fills": lit([medians.get(name, 0.0) for name in FEATURES]),
        }
    )
    saved_models = Warehouse(spark, out_dir).store("per_repo_merge_models", models)
    return saved_models.drop("means", "scales", "features", "fills")


def _fit_in_tasks(df: DataFrame, c: float) -> DataFrame:
    def fit_group(group: pa.Table) -> pa.Table:
        features = np.column_stack([group[name].to_numpy() for name in FEATURES])
        solution = newton.minimize(features, group["label"].to_numpy(), c)
        model_columns = {
            "coefficients": [solution.coefficients],
            "objective": [solution.objective],
        }
        return pa.table({"repo": group["repo"][:1], **model_columns})

    return df.groupBy("repo").applyInArrow(fit_group, _FIT_SCHEMA)


def _fit_by_aggregation(df: DataFrame, repos: DataFrame, c: float) -> DataFrame:
    def apply_newton_step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            states = [
                newton.Search(row.coefficients, row.objective, row.step).advance(
                    row.loss, row.gradient, row.hessian.reshape(len(_TERMS), -1), c
                )
                for row in batch.itertuples()
            ]
            converged = [state.converged for state in states]
            yield pd.DataFrame(states).assign(
                repo=batch["repo"].to_numpy(), converged=converged
            )

    zeros = lit([0.0] * len(_TERMS))
    state_df = repos.select("repo", zeros, lit(np.inf), zeros, lit(False)).toDF(
        "repo", *newton.Search._fields, "converged"
    )
    for iteration in count():
        active_df = state_df.where("NOT converged")
        active_count = active_df.count()
        if not active_count:
            break
        if iteration == newton.MAX_STEPS:
            raise ArithmeticError(
                f"{active_count} fits did not converge in {iteration} steps"
            )
        trial_coefficients = zip_with(
            "coefficients", "step", lambda coef, step: coef + step
        )
        trials = active_df.select("repo", trial_coefficients.alias("trial"))
        derivatives = _compute_loss_derivatives(
            broadcast_or_salted_join(df, trials, ["repo"], "inner", active_count)
        )
        updated_df = active_df.join(derivatives, "repo").mapInPandas(
            apply_newton_step, _SEARCH_SCHEMA
        )
        state_df = checkpoint_to_parquet(
            state_df.where("converged").unionByName(updated_df)
        )
    return state_df.select("repo", "coefficients", "objective")


def _compute_loss_derivatives(df: DataFrame) -> DataFrame:
    """Sum the log ``loss``, ``gradient`` and ``hessian`` at ``trial`` for each repository."""
    margin = " + ".join(f"trial[{index}] * {term}" for index, term in enumerate(_TERMS))
    gradient = (f"sum((chance - label) * {term})" for term in _TERMS)
    # Sort each pair so symmetric Hessian entries share an expression, which Spark computes once.
    pairs = (sorted(pair) for pair in product(_TERMS, repeat=2))
    hessian = (
        f"sum(chance * (1 - chance) * {first} * {second})" for first, second in pairs
    )
    return (
        df.withColumn("margin", expr(margin))
        .withColumn("chance", expr("1 / (1 + exp(-margin))"))
        .groupBy("repo")
        .agg(
            expr(
                "sum(greatest(margin, 0) + log1p(exp(-abs(margin))) - label * margin) AS loss"
            ),
            expr(f"array({', '.join(gradient)}) AS gradient"),
            expr(f"array({', '.join(hessian)}) AS hessian"),
        )
    )
