"""A gravity model of the network: which airport pairs have more or fewer routes than expected."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.session import materialize


def least_squares(rows: DataFrame, target: str, inputs: list[str]) -> tuple[float, list[float]]:
    """Intercept and coefficients of an ordinary least-squares fit, from one pass over ``rows``.

    The pass collects means and covariances, which Spark merges without loss of
    precision. Where inputs depend on each other, the smallest coefficients are taken;
    fitted values are the same for all choices.
    """
    names = [*inputs, target]
    sums = rows.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(names)],
                    *[F.covar_pop(a, b).alias(f"c{i}_{j}") for i, a in enumerate(names)
                      for j, b in enumerate(names) if i <= j]).first()
    if sums["m0"] is None:
        return 0.0, [0.0] * len(inputs)
    covariance = np.array([[sums[f"c{min(i, j)}_{max(i, j)}"] for j in range(len(names))] for i in range(len(names))])
    # Inputs are scaled to equal spread, so that none is taken for rounding noise.
    spread = np.sqrt(np.diag(covariance)[:-1])
    spread[spread <= 1e-12] = np.inf
    scaled = covariance[:-1, :-1] / np.outer(spread, spread)
    weights = np.linalg.pinv(scaled, rcond=1e-10, hermitian=True) @ (covariance[:-1, -1] / spread) / spread
    means = np.array([sums[f"m{i}"] for i in range(len(names))])
    return float(means[-1] - weights @ means[:-1]), weights.tolist()


def route_demand(distances: DataFrame) -> DataFrame:
    """Per directed airport pair: ``routes``, ``km``, ``expected`` routes and their ``ratio``.

    ln(routes) is fitted to the logarithms of the source's departures, the
    destination's arrivals and the distance. Routes of no or unknown length are left out.
    """
    pair = ["source_airport_id", "dest_airport_id"]
    flown = distances.where((F.col("distance_km") > 0) & (F.col(pair[0]) != F.col(pair[1])))
    pairs = materialize(flown.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("routes"), F.min("distance_km").alias("km")))
    departures = pairs.groupBy(pair[0]).agg(F.sum("routes").alias("departures"))
    arrivals = pairs.groupBy(pair[1]).agg(F.sum("routes").alias("arrivals"))
    inputs = ["departures", "arrivals", "km"]
    logs = materialize(pairs.join(departures, pair[0]).join(arrivals, pair[1]).select(
        *pair, "routes", "km", F.log("routes").alias("ln_routes"), *[F.log(c).alias(f"ln_{c}") for c in inputs]))
    base, weights = least_squares(logs, "ln_routes", [f"ln_{c}" for c in inputs])
    fitted = F.lit(base)
    for name, weight in zip(inputs, weights):
        fitted = fitted + F.lit(weight) * F.col(f"ln_{name}")
    return logs.withColumn("expected", F.exp(fitted)).select(
        *pair, "routes", "km", "expected", (F.col("routes") / F.col("expected")).alias("ratio"))
