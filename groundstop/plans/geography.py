"""Jobs that compute airport traffic tiers, geographic clusters and route distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.catalog import job
from groundstop.flights.airports import (
    get_airport_coordinates,
    compute_airport_traffic,
    traffic_rank_order,
    tier_for_rank,
)
from groundstop.flights.features import (
    DEFAULT_NUM_CLUSTERS,
    fit_traffic_tiers,
    build_route_geometry_lookup,
    route_length_km,
    with_calendar_features,
    with_traffic_tiers,
    with_same_state_flag,
)
from groundstop.flights.insights import cancellation_aggregates
from groundstop.flights.layout import (
    ENDPOINTS,
    ROUTE_CLUSTERS,
    ROUTE_CODES,
    ROUTE_TIERS,
)
from groundstop.flights.policies import CONSTANT_IMPUTER, PRE_DEPARTURE_POLICY
from groundstop.functions.columns import union_all
from groundstop.operators.clustering import COORDINATES, ClusterModel
from groundstop.operators.frequencies import aggregate_by_value
from groundstop.operators.lookup import LookupTable
from groundstop.operators.ordering import rank_rows
from groundstop.plans.inputs import (
    load_flight_history,
    load_history_and_clusters,
    load_saved_clusters,
)
from groundstop.runtime import checkpoint, run_concurrently, spread
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.schemas import PLAN_ID, ROW_ID
from groundstop.sources.tables import read_table


@job
def airport_traffic_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by departures plus arrivals, and assign each a large, medium or small tier."""
    traffic = compute_airport_traffic(
        CONSTANT_IMPUTER.fill(load_flight_history(spark, data_dir).routes)
    )
    rank = F.col("traffic_rank")
    ranked = rank_rows(traffic, [], traffic_rank_order(), "traffic_rank")
    return ranked.withColumns(
        {"traffic_rank": rank.cast("int"), "tier": tier_for_rank(rank)}
    )


@job
def airport_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one coordinate pair per airport name in the flight history, as input for clustering."""
    history = load_flight_history(spark, data_dir)
    return get_airport_coordinates(
        history.fit_imputer(PRE_DEPARTURE_POLICY).fill(history.routes)
    )


@job
def airport_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = DEFAULT_NUM_CLUSTERS,
) -> DataFrame:
    """Cluster the airports in the flight history by location, and save the ``cluster_centers``.

    The returned assignments are computed from the saved centers, so they match those of downstream jobs.
    """
    points = checkpoint(
        airport_points(spark, data_dir).select("airport_name", *COORDINATES).dropna()
    )
    model = ClusterModel.fit(points, clusters)
    saved_centers = OutputFolder(spark, output_dir).write_table(
        "cluster_centers", model.to_table(spark)
    )
    assignments = points.withColumn(
        "cluster_id",
        ClusterModel.from_table(saved_centers).nearest_id(*map(F.col, COORDINATES)),
    )
    center_columns = {"latitude": "center_lat", "longitude": "center_lon"}
    return LookupTable(saved_centers, ["center_id"]).attach(
        assignments, ["cluster_id"], center_columns
    )


@job
def airport_clusters_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the saved centers to the airports currently in use, and save them as ``cluster_centers``.

    Cluster IDs are preserved, so models trained on them remain usable.
    """
    model = load_saved_clusters(spark, data_dir).refit(airport_points(spark, data_dir))
    saved_centers = OutputFolder(spark, output_dir).write_table(
        "cluster_centers", model.to_table(spark)
    )
    return saved_centers.withColumnRenamed("point_count", "airport_count")


@job
def assign_saved_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each planned flight's origin and destination to the nearest saved cluster center."""
    nearest_cluster = (
        load_saved_clusters(spark, data_dir)
        .nearest_id(*map(F.col, COORDINATES))
        .alias("cluster")
    )
    airport_lookup = LookupTable(
        read_table(spark, data_dir, "airports").select("iata_code", nearest_cluster),
        ["iata_code"],
    )
    planned_flights = read_table(spark, data_dir, "planned_flights")
    for endpoint in ENDPOINTS:
        planned_flights = airport_lookup.attach(
            planned_flights, [endpoint.code], {"cluster": endpoint.cluster}
        )
    return planned_flights.select(PLAN_ID, *ROUTE_CLUSTERS)


@job
def route_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's geodesic distance in kilometers, or null if coordinates are missing."""
    airport_lookup = LookupTable(
        read_table(spark, data_dir, "airports").select("iata_code", *COORDINATES),
        ["iata_code"],
    )
    flights = read_table(spark, data_dir, "flights").select(ROW_ID, *ROUTE_CODES)
    routes = flights.select(*ROUTE_CODES).distinct()
    for endpoint in ENDPOINTS:
        routes = airport_lookup.attach(
            routes,
            [endpoint.code],
            {"latitude": endpoint.lat, "longitude": endpoint.lon},
        )
    geocoded_routes = spread(checkpoint(routes.dropna()), *ROUTE_CODES)
    return LookupTable(
        geocoded_routes.select(*ROUTE_CODES, route_length_km().alias("distance_km")),
        ROUTE_CODES,
    ).attach(flights)


@job
def airport_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's origin and destination clusters and tiers, distance and same-state flag."""
    state_columns = [endpoint.state for endpoint in ENDPOINTS]
    return _build_airport_features(spark, data_dir).select(
        ROW_ID,
        *ROUTE_CLUSTERS,
        *ROUTE_TIERS,
        "distance_km",
        *state_columns,
        "same_state",
    )


@job
def feature_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate for each level of the calendar and airport features."""
    integer_features = [
        "day_of_week",
        "season",
        "is_weekend",
        *ROUTE_CLUSTERS,
        "same_state",
    ]
    flights = with_calendar_features(_build_airport_features(spark, data_dir))
    flights = flights.withColumns(
        {name: F.col(name).cast("bigint") for name in integer_features}
    )
    rates_by_type = aggregate_by_value(
        flights, [*integer_features, *ROUTE_TIERS], cancellation_aggregates()
    )
    rates = union_all(
        df.withColumn("value", F.col("value").cast("string")) for df in rates_by_type
    )
    return rates.withColumnsRenamed({"column_name": "feature", "value": "level_text"})


def _build_airport_features(spark: SparkSession, data_dir: str) -> DataFrame:
    history, clusters = load_history_and_clusters(spark, data_dir)
    imputer, tiers = run_concurrently(
        spark,
        lambda: history.fit_imputer(PRE_DEPARTURE_POLICY),
        lambda: fit_traffic_tiers(history),
    )
    flights_with_geometry = build_route_geometry_lookup(
        imputer.fill(history.routes), clusters
    ).attach(imputer.transform(history.cleaned()))
    return with_same_state_flag(with_traffic_tiers(flights_with_geometry, tiers))
