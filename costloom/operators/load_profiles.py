"""Group clusters by load with k-means to guide node type selection."""

from pyspark.sql import DataFrame

from costloom.operators.frames import aggregate, with_columns
from costloom.operators.skew import with_running_sum
from costloom.session import materialize

# Feature name -> metric column averaged per cluster.
LOAD_FEATURES = {
    "avg_cpu_user": "cpu_user_percent",
    "avg_cpu_wait": "cpu_wait_percent",
    "avg_mem_used": "mem_used_percent",
}

# K-means has converged once at most this fraction of the clusters would be reassigned.
CONVERGENCE_TOLERANCE = 0.001

Centroids = dict[int, list[float]]


def _distance_expr(centroid: list[float]) -> str:
    squared_diffs = (
        f"pow({feature} - ({value:.17e}D), 2)"
        for feature, value in zip(LOAD_FEATURES, centroid)
    )
    return f"sqrt({' + '.join(squared_diffs)})"


def _nearest_centroid_expr(centroids: Centroids) -> str:
    candidates = (
        f"struct({_distance_expr(centroid)}, {profile_id} AS profile)"
        for profile_id, centroid in centroids.items()
    )
    return f"array_min(array({', '.join(candidates)})).profile"


def _compute_centroids(
    points: DataFrame, profile_expr: str, previous_expr: str
) -> tuple[Centroids, int]:
    """Return the centroids for a profile assignment and the number of reassigned points."""
    groups = aggregate(
        with_columns(points, profile=profile_expr, previous=previous_expr),
        ["profile"],
        centre=f"array({', '.join(f'avg({feature})' for feature in LOAD_FEATURES)})",
        moved="count_if(profile != previous)",
    ).collect()
    return {group.profile: group.centre for group in groups}, sum(
        group.moved for group in groups
    )


def cluster_load_profiles(timeline: DataFrame, num_profiles: int = 4) -> DataFrame:
    """Return each cluster's mean load, k-means `profile` and distance to that profile's centroid.

    All three features are percentages, so they are not scaled. Centroids are initialized from
    equal-sized groups ordered by CPU usage, which MLlib's estimator doesn't support. This makes the
    result deterministic and, as each iteration reduces inertia, never worse than the initial split.
    """
    finite_condition = " AND ".join(
        f"abs({metric}) < double('inf')" for metric in LOAD_FEATURES.values()
    )
    mean_exprs = {
        feature: f"avg({metric})" for feature, metric in LOAD_FEATURES.items()
    }
    partitioned_by_cpu = aggregate(
        timeline.where(finite_condition), ["cluster_id"], **mean_exprs
    ).repartitionByRange("avg_cpu_user", "cluster_id")
    points, num_points = materialize(
        with_columns(partitioned_by_cpu, cpu_range="spark_partition_id()")
    )
    if not num_points:
        return points.selectExpr(
            "cluster_id", *LOAD_FEATURES, "0 AS profile", "0D AS distance"
        )

    ranked = with_running_sum(
        points, [], "avg_cpu_user, cluster_id", "cpu_range", "1", "place"
    )
    group_size, remainder = divmod(num_points, num_profiles)
    group_ends = [
        group * group_size + min(group, remainder)
        for group in range(1, num_profiles + 1)
    ]
    centroids, _ = _compute_centroids(
        ranked, " + ".join(f"int(place > {end})" for end in group_ends), "-1"
    )
    profile_expr = "-1"
    while True:
        next_centroids, num_reassigned = _compute_centroids(
            points, _nearest_centroid_expr(centroids), profile_expr
        )
        if num_reassigned <= CONVERGENCE_TOLERANCE * num_points:
            break
        profile_expr, centroids = _nearest_centroid_expr(centroids), next_centroids

    distance_cases = " ".join(
        f"WHEN {profile_id} THEN {_distance_expr(centroid)}"
        for profile_id, centroid in centroids.items()
    )
    return points.selectExpr(
        "cluster_id",
        *LOAD_FEATURES,
        f"{profile_expr} AS profile",
        f"CASE profile {distance_cases} END AS distance",
    )
