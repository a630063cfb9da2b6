"""Cluster stations by the metal concentrations in their sediment."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.functions.sql import literals
from shoreledger.operators.groups import aggregate_by
from shoreledger.plans.series import filter_usable_readings
from shoreledger.plans.stations import STATION_KEY
from shoreledger.session import run_concurrently
from shoreledger.sources.workspace import checkpoint_eagerly

# Maps each profile column to its analyte name.
METALS = {
    "copper_level": "Cobre",
    "lead_level": "Plomo",
    "zinc_level": "Zinc",
    "arsenic_level": "Arsénico",
}

# k-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is kept.
SEEDS = (1, 2, 3)


def metal_profiles(published: DataFrame) -> DataFrame:
    """Return each metal's geometric mean sediment concentration in mg/kg, for stations with readings of all metals."""
    readings = filter_usable_readings(published).filter(
        f"matrix = 'SEDIMENTO' AND unit = 'mg/kg' AND measured > 0 AND analyte IN ({literals(METALS.values())})"
    )
    aggregations = {
        name: f"exp(avg(ln(measured)) FILTER (WHERE analyte = '{metal}'))"
        for name, metal in METALS.items()
    }
    return aggregate_by(readings, STATION_KEY, **aggregations).dropna()


def with_clusters(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add `cluster_no` using k-means on log concentrations, so relative differences weigh equally for each metal."""
    features_df = checkpoint_eagerly(
        profiles.withColumn("features", array_to_vector(F.array(*map(F.ln, METALS))))
    )
    if features_df.isEmpty():
        return profiles.withColumn("cluster_no", F.lit(0))
    estimators = (
        KMeans(k=n_clusters, seed=seed, maxIter=50, predictionCol="cluster_no")
        for seed in SEEDS
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
