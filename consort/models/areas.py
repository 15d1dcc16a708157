"""Cluster SIMs into operating areas to help detect groups that operate in multiple regions."""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    lit,
    struct,
    transform,
)

from consort.functions.geo import AXES, position_from_columns, unit_vector
from consort.operators.fixes import to_fixes
from consort.operators.periods import filter_report_months
from consort.settings import ReportSettings
from consort.sources.readers import Sources, read_loaded_positions
from consort.sources.schemas import SIM
from consort.sources.scratch import checkpointed, new_scratch_path
from consort.sources.tables import VersionedTable

CENTRE_COLUMNS = [f"centre_{axis}" for axis in AXES]

_MAX_STEPS = 100


def operating_areas(
    spark: SparkSession,
    sources: Sources,
    settings: ReportSettings | None = None,
    num_areas: int = 12,
    seed: int = 0,
    target: str | None = None,
) -> DataFrame:
    """Fit cluster centres, write them to ``target`` and assign each SIM to the nearest one.

    Each SIM is represented by the mean unit vector of its fixes. All SIMs are weighted equally.
    """
    settings = settings or ReportSettings()
    fixes = to_fixes(
        filter_report_months(read_loaded_positions(spark, sources), settings)
    )
    means = [
        avg(value).alias(axis)
        for axis, value in unit_vector(position_from_columns()).items()
    ]
    points = checkpointed(fixes.groupBy(SIM).agg(count("*").alias("fixes"), *means))
    centres_table = VersionedTable(
        spark, target or new_scratch_path(spark, "area-centres")
    )
    centres_table.replace(fit_centres(points, num_areas, seed))
    return with_nearest_centre(points, centres_table.read()).drop(*AXES)


def fit_centres(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Fit k-means centres on ``x``, ``y`` and ``z``.

    If there are at most ``k`` distinct points, those points are returned as the centres.
    """
    centres = [list(point) for point in points.select(*AXES).distinct().take(k + 1)]
    if len(centres) > k:
        vectors = points.select(array_to_vector(array(*AXES)).alias("features"))
        model = KMeans(k=k, seed=seed, initSteps=3, maxIter=_MAX_STEPS, tol=0.002).fit(
            vectors
        )
        if model.summary.numIter >= _MAX_STEPS:
            warnings.warn(
                "the area centres have not converged", RuntimeWarning, stacklevel=2
            )
        centres = [centre.tolist() for centre in model.clusterCenters()]
    centres_df = points.sparkSession.tvf.posexplode(
        lit(sorted(centres)).cast("array<array<double>>")
    )
    coordinates = [
        col("col")[index].alias(name) for index, name in enumerate(CENTRE_COLUMNS)
    ]
    return centres_df.select(col("pos").cast("long").alias("area_id"), *coordinates)


def with_nearest_centre(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Add each point's ``area_id``, that area's centre and the ``squared_distance`` to it."""

    def with_distance(centre: Column) -> Column:
        squared_distance = sum(
            (col(axis) - centre[name]) ** 2 for axis, name in zip(AXES, CENTRE_COLUMNS)
        )
        return struct(
            squared_distance.alias("squared_distance"), centre.alias("centre")
        )

    return (
        points.withColumn("centres", centres.agg(collect_list(struct("*"))).scalar())
        .withColumn("nearest", array_min(transform("centres", with_distance)))
        .select(*points.columns, "nearest.centre.*", "nearest.squared_distance")
    )
