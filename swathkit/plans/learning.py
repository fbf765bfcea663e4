"""Machine learning models trained on the catalog and on processed pairs."""

from pyspark.sql import DataFrame, SparkSession

from swathkit.operators import catalog, learning
from swathkit.operators.frame_stacks import cluster_footprints
from swathkit.operators.search import DEFAULT_BEAM
from swathkit.plans.inputs import load_latest_scenes, load_valid_requests
from swathkit.sources.tables import read_table


def learn_scene_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each granule's file size. Where the catalog has no size, this is far more accurate than the fixed estimate."""
    return learning.predict_scene_sizes(load_latest_scenes(spark, data_dir))


def learn_pair_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the coherence of each requested pair so that low-coherence pairs can be skipped."""
    return learning.predict_pair_coherence(
        load_valid_requests(spark, data_dir),
        read_table(spark, data_dir, "product_lines"),
    )


def learn_frame_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each orbit's granules into repeat-pass stacks using only their footprints."""
    scenes = catalog.filter_slc(load_latest_scenes(spark, data_dir), DEFAULT_BEAM)
    return cluster_footprints(
        catalog.parse_footprint(catalog.filter_valid_orbit(scenes))
    )
