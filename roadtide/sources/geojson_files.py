"""Write map layers as GeoJSON files.

A layer is a directory of *pages*. Each page is a file containing one valid FeatureCollection of bounded
size, so a city-scale layer fits in one file while a continent-scale layer is written by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtide.sources.stored import overwrite_partitions

FEATURES_PER_PAGE = 5_000


def write_layers(
    features: DataFrame,
    path: str,
    properties: Sequence[str],
    layer: str,
    members: Sequence[str] = (),
    features_per_page: int = FEATURES_PER_PAGE,
) -> None:
    """Write GeoJSON pages partitioned by the ``layer`` column, overwriting only the layers in ``features``.

    Features need a ``geometry`` struct and a ``draw_order`` that starts at 1 within each layer.
    ``members`` are layer-level metadata columns, such as the title.
    """
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*properties).alias("properties"),
        "geometry",
    )
    page = F.ceil(F.col("draw_order") / features_per_page)
    sorted_features = F.array_sort(
        F.collect_list(F.struct("draw_order", feature.alias("feature")))
    )
    pages = (
        features.groupBy(layer, *members, page.alias("page"))
        .agg(sorted_features["feature"].alias("features"))
        .select(F.lit("FeatureCollection").alias("type"), "*")
    )
    overwrite_partitions(
        pages.write.format("json").option("maxRecordsPerFile", 1), path, [layer]
    )
