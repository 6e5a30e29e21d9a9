"""Factors for new users from their ratings and a stored model, without retraining.

A user's factors x minimise the sum of (rating - x . y_m)^2 plus reg * n * |x|^2 over its n ratings,
the same objective as in training with the movies held fixed. The sums of the normal equations are
ordinary aggregates; only the small systems are solved in Python.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_in_users(ratings: DataFrame, movies: DataFrame, rank: int, reg_param: float = 0.1) -> DataFrame:
    """``user_id, features`` of every user who rated a movie of the model (``movie_id, features``)."""
    y = [F.col("features")[i].cast("double") for i in range(rank)]
    squares = [F.sum(y[i] * y[j]).alias(f"a{i}_{j}") for i in range(rank) for j in range(rank)]
    products = [F.sum(F.col("rating") * y[i]).alias(f"b{i}") for i in range(rank)]
    sums = ratings.join(movies, "movie_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), *squares, *products)

    def solve(batches):
        for pdf in batches:
            values = pdf.to_numpy(dtype=np.float64)
            a = values[:, 2 : 2 + rank * rank].reshape(-1, rank, rank) + reg_param * values[:, 1, None, None] * np.eye(rank)
            x = np.linalg.solve(a, values[:, 2 + rank * rank :, None])[:, :, 0]
            yield pd.DataFrame({"user_id": pdf["user_id"], "features": list(x)})

    return sums.mapInPandas(solve, "user_id INT, features ARRAY<DOUBLE>")
