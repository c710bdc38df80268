"""Fixed-radius neighbour search and clustering of sites by great-circle distance.

Sites are converted to points on the unit sphere and indexed in a 3D grid, which has no discontinuity at the
date line or the poles. Each site is first compared with the bounding boxes of the nearby cells. Cells outside
the radius are pruned, and cells fully inside it are handled in aggregate. Dense cells that partially overlap
the radius are recursively split into octants, so only sites near the boundary are compared pairwise.
"""

from collections.abc import Sequence
from functools import reduce
from math import sin, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.components import connected_components
from skytally.operators.skew import ensure_parallelism, lookup_join, salted_join
from skytally.sources.scratch import checkpoint, checkpoint_in_loop

EARTH_RADIUS_KM = 6371

SITE = ["latitude", "longitude"]

_AXES = ("_x", "_y", "_z")

# A partially overlapping cell with more sites than this is split, down to about a millionth of its original width.
DENSE_CELL_THRESHOLD = 16
_MAX_SPLITS = 20


def _sum_of_squares_sql(template: str) -> str:
    return " + ".join(
        f"({template.format(axis)}) * ({template.format(axis)})" for axis in _AXES
    )


def _chord_length(radius_km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * sin(radius_km / EARTH_RADIUS_KM / 2)


def _within_radius_sql(chord_radius: float) -> str:
    return f"{_sum_of_squares_sql('{0} - {0}_other')} <= {chord_radius**2}D"


def _cell(scope_col: str, chord_radius: float, level: int = 0) -> Column:
    """Return a point's grid cell id. Even at level 0, all sites in a cell are within the radius of each other."""
    indexes = ", ".join(
        f"floor({axis} / {0.999 * chord_radius / sqrt(3)}D * {2**level})"
        for axis in _AXES
    )
    return F.expr(f"concat_ws(' ', {scope_col}, {level}, {indexes})")


def _to_cartesian_points(
    sites: DataFrame, scope_col: str, chord_radius: float
) -> DataFrame:
    """Add each site's Cartesian coordinates on the unit sphere and its grid `_cell`."""
    points = sites.selectExpr(
        "*",
        "cos(radians(latitude)) * cos(radians(longitude)) AS _x",
        "cos(radians(latitude)) * sin(radians(longitude)) AS _y",
        "sin(radians(latitude)) AS _z",
    )
    return checkpoint(points.withColumn("_cell", _cell(scope_col, chord_radius)))


def _compute_bounding_boxes(points: DataFrame, *keys: str) -> DataFrame:
    bounds = (
        F.expr(f"{agg}({axis}) AS {axis}_{agg}")
        for axis in _AXES
        for agg in ("min", "max")
    )
    return points.groupBy(*keys, F.col("_cell").alias("_other_cell")).agg(
        *bounds, F.count("*").alias("_size")
    )


def _filter_intersecting_cells(
    with_boxes: DataFrame, columns: Sequence[str], chord_radius: float
) -> DataFrame:
    min_dist_sq = _sum_of_squares_sql("greatest({0}_min - {0}, {0} - {0}_max, 0)")
    max_dist_sq = _sum_of_squares_sql("greatest({0} - {0}_min, {0}_max - {0})")
    intersecting = with_boxes.filter(f"{min_dist_sq} <= {chord_radius**2}D")
    return intersecting.selectExpr(
        *columns,
        "_other_cell",
        "_size",
        f"{max_dist_sq} <= {chord_radius**2}D AS _wholly",
    )


def _find_cells_in_radius(
    points: DataFrame, scope_col: str, chord_radius: float
) -> DataFrame:
    """Pair each point with every `_other_cell` whose bounding box intersects its radius.

    `_size` is the number of sites in that cell, and `_wholly` is true if the box is fully inside the radius.
    """
    boxes = _compute_bounding_boxes(points, scope_col)
    # Replicate each box to every coarse tile within the radius, so each point only joins on its own tile.
    tile_size = f"{3 * chord_radius}D"
    margin = f"{1.001 * chord_radius}D"
    boxes = boxes.selectExpr(
        "*",
        *(
            f"explode(sequence(floor(({a}_min - {margin}) / {tile_size}), floor(({a}_max + {margin}) / {tile_size}))) AS {a}_tile"
            for a in _AXES
        ),
    )
    tiled = points.selectExpr(
        "*", *(f"floor({axis} / {tile_size}) AS {axis}_tile" for axis in _AXES)
    )
    joined = salted_join(
        tiled,
        boxes,
        [scope_col, *(f"{axis}_tile" for axis in _AXES)],
        "inner",
        spread_by=SITE,
    )
    return checkpoint(_filter_intersecting_cells(joined, points.columns, chord_radius))


def _split_dense_cells(
    points: DataFrame, scope_col: str, chord_radius: float
) -> tuple[DataFrame, DataFrame]:
    """Run `_find_cells_in_radius` and recursively replace dense, partially overlapping cells with their subcells.

    Returns a tuple of the point-cell pairs and the member points of the cells at every level.
    """
    needs_split = F.expr(f"NOT _wholly AND _size > {DENSE_CELL_THRESHOLD}")
    candidates = _find_cells_in_radius(points, scope_col, chord_radius)
    leaf_pairs = []
    members = [points]
    for level in range(1, _MAX_SPLITS + 1):
        dense_pairs = candidates.filter(needs_split).selectExpr(
            *points.columns, "_other_cell AS _parent"
        )
        if dense_pairs.isEmpty():
            break
        leaf_pairs.append(candidates.filter(~needs_split))
        subdivided = (
            members[-1]
            .withColumn("_parent", F.col("_cell"))
            .withColumn("_cell", _cell(scope_col, chord_radius, level))
        )
        subcell_points = checkpoint(
            lookup_join(
                subdivided,
                dense_pairs.select("_parent").distinct(),
                ["_parent"],
                "left_semi",
                SITE,
            )
        )
        members.append(subcell_points.drop("_parent"))
        repartitioned = ensure_parallelism(dense_pairs, [scope_col, *SITE])
        with_boxes = lookup_join(
            repartitioned,
            _compute_bounding_boxes(subcell_points, "_parent"),
            ["_parent"],
            "inner",
            SITE,
        )
        candidates = checkpoint_in_loop(
            _filter_intersecting_cells(with_boxes, points.columns, chord_radius), level
        )
    return reduce(DataFrame.unionByName, leaf_pairs, candidates), reduce(
        DataFrame.unionByName, members
    )


def _alias_as_neighbours(points: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    return points.selectExpr(
        "_cell AS _other_cell", *(f"{axis} AS {axis}_other" for axis in _AXES), *columns
    )


def with_neighbour_stats(
    sites: DataFrame, scope_col: str, value_col: str, radius_km: float
) -> DataFrame:
    """Add each site's neighbour count and the minimum, lower median and maximum of its neighbours' `value_col`.

    Neighbours are the other sites in the same scope within the radius. `sites` must have one row per scope,
    latitude and longitude. Neighbours are counted per distinct value as they are joined, so neighbour lists are
    never materialised or shuffled.
    """
    chord_radius = _chord_length(radius_km)
    candidates, members = _split_dense_cells(
        _to_cartesian_points(sites, scope_col, chord_radius), scope_col, chord_radius
    )
    per_site = _alias_as_neighbours(
        members, [f"{value_col} AS _value", "1L AS _sites", "false AS _wholly"]
    )
    per_cell = per_site.groupBy("_other_cell", "_value").agg(
        F.count("*").alias("_sites"), F.lit(True).alias("_wholly")
    )
    neighbours = per_site.unionByName(per_cell, allowMissingColumns=True)
    # The join fans out in dense areas, so even an input that fits in one task needs to be parallelised.
    candidates = ensure_parallelism(candidates, [scope_col, *SITE])
    counts = (
        salted_join(
            candidates, neighbours, ["_other_cell", "_wholly"], "inner", spread_by=SITE
        )
        .filter(f"_wholly OR {_within_radius_sql(chord_radius)}")
        .groupBy(*sites.columns, "_value")
        # Every site matches itself exactly once, which keeps sites without neighbours in the result.
        .agg(F.expr(f"sum(_sites) - int(_value <=> {value_col}) AS _sites"))
    )
    value_window = Window.partitionBy(scope_col, *SITE).orderBy("_value")
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = counts.withColumns(
        {
            "_up_to": F.sum("_sites").over(running_window),
            "_all": F.sum("_sites").over(full_window),
        }
    )
    return cumulative.groupBy(*sites.columns).agg(
        F.sum("_sites").alias("n_neighbours"),
        F.expr("min(if(_sites > 0, _value, NULL)) AS neighbour_min"),
        F.expr(
            "min(if(_sites > 0 AND 2 * _up_to >= _all, _value, NULL)) AS neighbour_median"
        ),
        F.expr("max(if(_sites > 0, _value, NULL)) AS neighbour_max"),
    )


def cluster_sites(sites: DataFrame, scope_col: str, radius_km: float) -> DataFrame:
    """Add a `component` label by single-linkage clustering of each scope's sites, with the radius as the threshold.

    The graph's nodes are cells rather than sites. Two cells are linked if any pair of their sites is within the radius.
    """
    chord_radius = _chord_length(radius_km)
    points = _to_cartesian_points(sites, scope_col, chord_radius)
    candidates = _find_cells_in_radius(points, scope_col, chord_radius).filter(
        "_cell < _other_cell"
    )
    full_overlaps = (
        candidates.filter("_wholly").select("_cell", "_other_cell").distinct()
    )
    partial_overlaps = candidates.filter("NOT _wholly")
    is_near = F.expr(_within_radius_sql(chord_radius))
    matched = salted_join(
        partial_overlaps,
        _alias_as_neighbours(points),
        ["_other_cell"],
        "left_semi",
        SITE,
        on=is_near,
    )
    edges = full_overlaps.union(matched.select("_cell", "_other_cell").distinct()).toDF(
        "a", "b"
    )
    labels = connected_components(edges).withColumnRenamed("node", "_cell")
    labelled = lookup_join(points, labels, ["_cell"], "left", spread_by=SITE)
    return labelled.selectExpr(
        *sites.columns, "coalesce(component, _cell) AS component"
    )
