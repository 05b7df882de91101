"""User fold-in: fitting user factors while holding a rating model's product factors fixed."""

from __future__ import annotations

from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import join_dimension
from shelfwise.operators.rating_model import RatingModel
from shelfwise.operators.tasks.least_squares import solve_nnls


def fold_in_users(model: RatingModel, ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, n_ratings, factors)`` for each user in ``ratings`` who rated a product in the model.

    The factors minimise the model's training objective for those ratings. A user's normal equations
    are several times larger than a rating with its factors, so ratings are shuffled by user before
    aggregation. Skewed users are split across several tasks, whose partial sums are then merged.
    """
    rank = model.settings.factor_rank
    reg_param = model.settings.reg_param
    if reg_param <= 0:
        raise ValueError(
            "Without regularisation, a user's few ratings do not determine their factors"
        )
    gram_exprs = (
        f"sum(factors[{row}] * factors[{column}])"
        + f" + {reg_param}D * count(*)" * (row == column)
        for row, column in combinations_with_replacement(range(rank), 2)
    )
    rhs_exprs = (f"sum(factors[{row}] * rating)" for row in range(rank))
    ratings = ratings.select("user_id", "product_id", "rating")
    ratings_with_factors = join_dimension(
        ratings, model.products.select("product_id", "factors"), "product_id"
    )
    normal_equations = (
        ratings_with_factors.hint("rebalance", "user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.expr(f"array({', '.join(gram_exprs)})").alias("triangle"),
            F.expr(f"array({', '.join(rhs_exprs)})").alias("target"),
        )
    )

    @F.arrow_udf("array<double>")
    def solve_factors(upper_triangles: pa.Array, rhs_vectors: pa.Array) -> pa.Array:
        return solve_nnls(upper_triangles, rhs_vectors, rank)

    return normal_equations.select(
        "user_id", "n_ratings", solve_factors("triangle", "target").alias("factors")
    )
