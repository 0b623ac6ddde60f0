"""Map markers, and marker clustering for maps too dense to show every marker."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    when,
)

from brackish import study
from brackish.functions.geo import has_valid_coordinates, mercator_pixels
from brackish.functions.text import concat_with_spaces, plain_decimal, translate
from brackish.operators.cluster_tree import build_cluster_tree
from brackish.operators.columns import stack
from brackish.operators.joins import without_broadcast
from brackish.operators.leaders import leader_clusters
from brackish.operators.ordered import number_rows
from brackish.plans.facilities.wastewater import read_facilities
from brackish.plans.report.summary import station_catalog
from brackish.schemas import WQP_SITES
from brackish.session import run_concurrently
from brackish.sources.datasets import Output
from brackish.sources.files import materialize
from brackish.sources.tables import read_table

# The map layer of each provider's stations. Other providers' stations are not shown.
STATION_LAYERS = {
    study.WQP: "WQP",
    study.BUZZARDS: "Buzzards Bay Coalition",
    study.CHESAPEAKE: "Eyes On the Bay",
    study.RIDOH: "RI DOH",
    study.MANUAL_SOURCE: "Hand-listed",
}
FACILITY_LAYER = "Water Discharge Facilities"

CLUSTER_PIXELS = 80
MAX_ZOOM = 18


def build_station_markers(
    catalog: DataFrame, layers: Mapping[str, str] = STATION_LAYERS
) -> DataFrame:
    """Build a visible marker for each catalog station with valid coordinates and a layer."""
    layer = translate("coalition", layers)
    date_separator = when(col("coalition") == study.WQP, "to").otherwise(" to ")
    popup_fields = {
        "Site Code": col("stn_id"),
        "Location": col("location"),
        "Mean Temperature": plain_decimal("avg_temp"),
        "Mean Salinity": plain_decimal("avg_sal"),
        "Mean DO": plain_decimal("avg_do"),
        "Mean pH": plain_decimal("avg_ph"),
        "Deployment": concat_with_spaces(
            col("begin_date"), date_separator, col("end_date")
        ),
        "observations": col("n"),
    }
    stations = catalog.where(has_valid_coordinates() & col("coalition").isin(*layers))
    return stations.select(
        layer.alias("layer"),
        "lat",
        "long",
        _build_popup_html(popup_fields),
        lit(True).alias("visible"),
    )


def station_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map's station layers: one marker with its popup text per catalog station."""
    return build_station_markers(station_catalog(spark, data_dir))


def build_facility_markers(facilities: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build a marker, hidden by default, for each facility row with valid coordinates."""
    popup_fields = {
        "PGM System ID": col("pgm_sys_id"),
        "Primary Name": col("primary_name"),
        "Address": col("location_address"),
    }
    link = ("<br>More Information: <a href = ", col("facility_url"), "> Link </a>")
    return facilities.where(has_valid_coordinates("latitude", "longitude")).select(
        lit(FACILITY_LAYER).alias("layer"),
        col("latitude").alias("lat"),
        col("longitude").alias("long"),
        _build_popup_html(popup_fields, *link),
        lit(False).alias("visible"),
        *passthrough_cols,
    )


def facility_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map's hidden layer of wastewater facilities, with a popup for each."""
    return build_facility_markers(read_facilities(spark, data_dir))


def _build_popup_html(fields: Mapping[str, Column], *footer: Column | str) -> Column:
    """Build the popup HTML. Provider text is not escaped, so a public page must sanitise it."""
    parts = (
        part for label, value in fields.items() for part in (f"<br>{label}: ", value)
    )
    return concat_with_spaces(*parts, *footer).alias("popup")


def build_grid_clusters(markers: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Compute the marker count, centroid and size class per layer, zoom level and grid cell.

    Cell width doubles with each lower zoom level, so each marker is projected only once and its
    coarser cells are derived by bit shifting.
    """
    x, y = mercator_pixels(max_zoom)
    marker_cells = markers.select(
        "layer",
        "lat",
        "long",
        floor(x / CLUSTER_PIXELS).alias("x"),
        floor(y / CLUSTER_PIXELS).alias("y"),
    ).withColumn("zoom", explode(sequence(lit(0), lit(max_zoom))))
    cell_cols = [
        expr(f"shiftright({axis}, {max_zoom} - zoom) AS cell_{axis}") for axis in "xy"
    ]
    return marker_cells.groupBy("layer", "zoom", *cell_cols).agg(
        count("*").alias("n"),
        avg("lat").alias("lat"),
        avg("long").alias("long"),
        _size_class(count("*")),
    )


def _size_class(n: Column) -> Column:
    return (
        when(n < 10, "small")
        .when(n < 100, "medium")
        .otherwise("large")
        .alias("size_class")
    )


def marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each layer's markers into grid clusters for every zoom level."""
    stations = station_markers(spark, data_dir)
    return build_grid_clusters(stations.unionByName(facility_markers(spark, data_dir)))


def build_radius_clusters(sites: DataFrame, zoom: int) -> DataFrame:
    """Return `leader_row_id` and `cluster_size` at `zoom` for each site with valid coordinates."""
    x, y = mercator_pixels(zoom, "lat", "lon")
    points = sites.where(has_valid_coordinates("lat", "lon")).select(
        col("row_id").alias("id"), x.alias("x"), y.alias("y")
    )
    return leader_clusters(points, CLUSTER_PIXELS).toDF(
        "row_id", "leader_row_id", "cluster_size"
    )


def greedy_marker_clusters(
    spark: SparkSession, data_dir: str, zoom: int = 14
) -> DataFrame:
    """Cluster WQP sites by radius in input order, so grid boundaries do not split neighbours."""
    return build_radius_clusters(read_table(spark, data_dir, WQP_SITES), zoom)


def read_numbered_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all markers, numbered per layer as `marker`: stations by popup, permits by `row_id`."""
    facilities = build_facility_markers(read_facilities(spark, data_dir), "row_id")
    markers = materialize(
        stack([station_markers(spark, data_dir), facilities], fill_absent=True)
    )
    numbered = number_rows(markers, ["layer"], ["row_id", "popup", "lat", "long"])
    return numbered.selectExpr(
        "layer", "row_no AS marker", "lat", "long", "popup", "visible"
    )


def nested_clusters(markers: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Build a radius cluster tree with the numbered markers as leaves at `max_zoom + 1`."""
    x, y = mercator_pixels(max_zoom)
    points = markers.withColumns({"id": col("marker"), "x": x, "y": y})
    return build_cluster_tree(points, CLUSTER_PIXELS, levels=max_zoom + 1).select(
        "layer",
        (max_zoom + 1 - col("level")).alias("zoom"),
        "leader",
        col("parent").alias("parent_leader"),
        "n",
        "lat",
        "long",
        _size_class(col("n")),
        array_join(col("hull").cast("array<string>"), ",").alias("hull"),
    )


def marker_cluster_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each layer's tree of 80-pixel clusters across zoom levels, with parents and hulls.

    A cluster is identified by the number of its first marker, and `hull` lists the markers at its
    vertices. Alongside `marker_cluster_tree`, the job writes `clustered_markers`, which holds each
    numbered marker with its coordinates, popup and cluster `leader` at the maximum zoom level.
    """
    markers = read_numbered_markers(spark, data_dir)
    output = Output(spark, output_dir)
    tree = materialize(nested_clusters(markers))
    is_marker = col("zoom") > MAX_ZOOM
    assignments = tree.where(is_marker).selectExpr(
        "layer", "leader AS marker", "parent_leader AS leader"
    )
    clustered_markers = markers.join(
        without_broadcast(assignments), ["layer", "marker"]
    )
    clusters, _ = run_concurrently(
        spark,
        lambda: output.publish("marker_cluster_tree", tree.where(~is_marker)),
        lambda: output.publish("clustered_markers", clustered_markers),
    )
    return clusters
