"""MLlib models trained on census attributes.

The generalized linear models train in a few passes over the blocks and collect only a small matrix
from the executors. A fifth of the blocks is ``held_out`` for evaluation.
"""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockreach.functions.service import IS_FIBER
from blockreach.functions.sql import exprs_to_columns, lookup, named
from blockreach.operators.coverage import with_location_counts
from blockreach.operators.gaps import blocks_with_offers
from blockreach.operators.statistics import block_totals
from blockreach.operators.technologies import MARKET_SHARES, tract_shares
from blockreach.scratch import checkpoint, materialize, materialize_with_count

IS_HELD_OUT = "right(block_geoid, 1) IN ('3', '8')"

_NUMERIC_COLUMNS = ("aland20", "awater20", "housing20", "pop20")
_CENSUS_FEATURES = (
    "ur20 = 'U'",
    "ur20 = 'R'",
    *(f"log1p(greatest({column}, 0))" for column in _NUMERIC_COLUMNS),
    *(f"{column} IS NULL" for column in _NUMERIC_COLUMNS),
    "aland20 <= 0",
    "housing20 <= 0",
)
# Location count and population both predict housing; each is the fallback when the other is missing.
_HOUSING_FEATURES = (
    "if(pop20 IS NULL, 0, locations)",
    "if(pop20 IS NULL, locations, 0)",
    "if(locations = 0, 0, pop20)",
    "if(locations = 0, pop20, 0)",
    "if(ur20 = 'U', locations, 0)",
    "if(ur20 = 'U', pop20, 0)",
    "log1p(greatest(aland20, 0))",
)
# Ridge penalty in equivalent training blocks, so it stabilizes small datasets and is negligible on large ones.
_PRIOR = 1.0
_CLUSTERING_SEEDS = range(10)


def _feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(
        F.expr(
            f"array({', '.join(f'coalesce(double({feature}), 0)' for feature in features)})"
        )
    )


def _with_prediction(
    blocks: DataFrame,
    label: str,
    features: Sequence[str],
    family: str,
    weight: str = "1",
) -> DataFrame:
    """Add ``held_out`` and the ``prediction`` of a model trained on the labelled blocks outside the holdout set."""
    training_filter = f"NOT held_out AND {label} IS NOT NULL"
    with_holdout = blocks.drop("geometry_wkb").withColumns(
        exprs_to_columns(held_out=IS_HELD_OUT)
    )
    materialized, training_count = materialize_with_count(
        with_holdout, "examples", training_filter
    )
    if not training_count:
        return materialized.withColumn("prediction", F.lit(0.0))
    input_columns = exprs_to_columns(
        label=f"double({label})", weight=f"double({weight})"
    ) | {"features": _feature_vector(features)}
    examples = materialized.withColumns(input_columns)
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_PRIOR / training_count, tol=1e-2
    )
    return (
        estimator.fit(examples.filter(training_filter))
        .transform(examples)
        .drop(*input_columns)
    )


def predict_fiber_presence(blocks: DataFrame, offers: DataFrame) -> DataFrame:
    """Return each block's ``has_fiber`` label and its ``probability`` predicted from census attributes."""
    fiber_blocks = blocks_with_offers(offers, IS_FIBER).withColumn(
        "has_fiber", F.lit(True)
    )
    labelled = blocks.join(fiber_blocks, "block_geoid", "left").fillna(
        {"has_fiber": False}
    )
    predictions = _with_prediction(labelled, "has_fiber", _CENSUS_FEATURES, "binomial")
    return predictions.selectExpr(
        "block_geoid", "has_fiber", "held_out", "prediction AS probability"
    )


def served_share(blocks: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the actual and predicted share of served locations, and the shortfall, per block with offers."""
    shares = block_totals(offers).selectExpr(
        "block_geoid", "total_served / locations AS served_share"
    )
    predictions = _with_prediction(
        blocks.join(shares, "block_geoid"), "served_share", _CENSUS_FEATURES, "binomial"
    )
    output_columns = named(
        expected_share="prediction", shortfall="prediction - served_share"
    )
    return predictions.select(
        "block_geoid", "served_share", "held_out", *output_columns
    )


def estimate_housing_units(blocks: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute an ``estimate`` of each block's housing units and use it to impute missing census counts.

    Errors are weighted inversely to block size so that a few very large blocks do not dominate the fit.
    """
    weight_sql = "pow(5 + greatest(locations, pop20 / 2, 0), -2)"
    blocks_with_counts = with_location_counts(blocks, offers)
    predictions = _with_prediction(
        blocks_with_counts, "housing20", _HOUSING_FEATURES, "gaussian", weight_sql
    )
    estimate_sql = "greatest(prediction, 0)"
    output_columns = named(
        estimate=estimate_sql,
        housing_filled=f"coalesce(housing20, floor({estimate_sql} + 0.5))",
    )
    return predictions.select(
        "block_geoid", "housing20", "locations", "held_out", *output_columns
    )


def _fit_segments(profiles: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with another seed if any cluster is empty."""
    for seed in _CLUSTERING_SEEDS:
        model = KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=1e-3
        ).fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    return model


def market_segments(offers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster tracts by their ``MARKET_SHARES``. Segments are numbered by ascending fiber share."""
    tracts = materialize(tract_shares(offers), "tract-shares")
    profiles = (
        tracts.groupBy(*MARKET_SHARES)
        .count()
        .withColumn("features", _feature_vector(MARKET_SHARES))
    )
    num_segments = profiles.limit(num_segments).count()
    if num_segments < 2:
        return tracts.withColumn("segment", F.lit(0))
    model = _fit_segments(checkpoint(profiles), num_segments)
    fiber_shares = [
        center[list(MARKET_SHARES).index("fiber_share")]
        for center in model.clusterCenters()
    ]
    segment_by_cluster = {
        cluster: rank
        for rank, cluster in enumerate(
            sorted(range(len(fiber_shares)), key=fiber_shares.__getitem__)
        )
    }
    clustered = model.transform(
        tracts.withColumn("features", _feature_vector(MARKET_SHARES))
    )
    return clustered.select(
        *tracts.columns, *named(segment=lookup("prediction", segment_by_cluster))
    )
