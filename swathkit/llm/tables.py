"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from swathkit.runtime import ensure_parallelism
from swathkit.sources.tables import table_path

SCHEMAS = {
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_corpus(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table (all by default), with enough partitions to use every core."""
    df = read_table(spark, data_dir, name)
    return ensure_parallelism(df.select(*columns) if columns else df)
