"""Accelerated fixed-point solver for `value = update(value)`, with one unknown per player."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.graph.tiles import Arrays, update_blocks
from rookwatch.plans.lineage import materialize_with_metrics


def solve_fixed_point(
    initial_df: DataFrame,
    sums_fn: Callable[[DataFrame], DataFrame],
    update_fn: Callable[[Arrays, np.ndarray], tuple[np.ndarray, np.ndarray]],
    history_size: int = 12,
    max_iterations: int = 2000,
) -> DataFrame:
    """Apply `update_fn` until every player's `value` converges within its tolerance.

    Each new estimate is the combination of the last `history_size` updates that minimizes the
    residual (Anderson acceleration; Walker and Ni, 2011), which saves most passes over the games.
    If the residual grows too much, the solver falls back to a plain update. The values stay in
    Spark: computing the coefficients needs only `history_size` dot products per iteration.

    Args:
        initial_df: Player blocks from `TiledLinks.pack`, with an initial `value`, a `weight` for
            the dot products, and any columns that `update_fn` needs.
        sums_fn: Takes the blocks and returns the `TiledLinks.sums` that `update_fn` needs.
        update_fn: A contraction mapping. Takes a block and its aggregated sums, and returns the
            next values and their convergence tolerances.
    """

    def update_block(block: Arrays, totals: np.ndarray) -> Arrays:
        updated, tolerance = update_fn(block, totals)
        residual = updated - block["value"]
        # float32 is enough: the history stores only deltas and only guides the next estimate.
        residuals = [residual.astype(np.float32), *block["changes"]][:history_size]
        steps = [(updated - block["updated"]).astype(np.float32), *block["steps"]][
            : history_size - 1
        ]
        weighted_residual = block["weight"] * residuals[0].astype(np.float64)
        return {
            "updated": updated,
            "changes": residuals,
            "steps": steps,
            "products": [np.sum(weighted_residual * other) for other in residuals],
            "moving": np.count_nonzero(~(np.abs(residual) <= tolerance)),
        }

    dot_products = [F.sum(F.get("products", lag)) for lag in range(history_size)]
    metric_exprs = {"products": F.array(*dot_products), "moving": F.sum("moving")}

    empty_array = F.array().cast("array<array<float>>")
    initial_history = {
        "updated": F.col("value"),
        "changes": empty_array,
        "steps": empty_array,
    }
    initial_metrics = {
        "products": F.array().cast("array<double>"),
        "moving": F.lit(0).cast("long"),
    }
    estimate_df = accepted_df = initial_df.withColumns(
        initial_history | initial_metrics
    )
    # Gram matrix of the residuals used in the next Anderson step, newest first.
    gram = np.empty((0, 0))
    min_squared_norm = np.inf
    for _ in range(max_iterations):
        trial_df = update_blocks(estimate_df, sums_fn(estimate_df), update_block)
        trial_df, metrics = materialize_with_metrics(trial_df, **metric_exprs)
        if not metrics["moving"]:
            return trial_df.withColumn("value", F.col("updated")).select(
                *initial_df.columns
            )

        depth = min(len(gram), history_size - 1)
        gram_row = np.array(metrics["products"][: depth + 1])
        if len(gram) <= 1 or gram_row[0] <= 4 * min_squared_norm:
            accepted_df = trial_df
            min_squared_norm = min(min_squared_norm, gram_row[0])
            gram = np.block(
                [[gram_row[None, :]], [gram_row[1:, None], gram[:depth, :depth]]]
            )
        else:
            gram = gram[:1, :1]
        estimate_df = accepted_df.withColumn("value", _anderson_mix(gram))
    raise RuntimeError(f"the values still change after {max_iterations} passes")


def _anderson_mix(gram: np.ndarray) -> Column:
    """Combine recent updates using coefficients that sum to 1 and minimize the residual norm."""
    scale = 1 / np.sqrt(np.diag(gram))
    regularized = gram * np.outer(scale, scale) + 1e-12 * np.eye(len(gram))
    coeffs = scale * np.linalg.solve(regularized, scale)
    # Subtracting steps from the latest update preserves precision when coefficients are large.
    # Each step is weighted by the sum of the coefficients of all earlier updates.
    step_coeffs = np.cumsum((coeffs / coeffs.sum())[:0:-1])[::-1].tolist()
    correction_sql = " + ".join(
        f"{coeff!r}D * steps[{lag}][slot]" for lag, coeff in enumerate(step_coeffs)
    )
    return F.expr(
        f"transform(updated, (newest, slot) -> newest - ({correction_sql or 0}))"
    )
