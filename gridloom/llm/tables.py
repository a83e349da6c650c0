"""Read a corpus stored as Parquet tables in a single directory.

Tables and their columns:

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``toxic``
- ``benchmark``: ``item_id``, ``text``
- ``embeddings``: ``vec_id``, ``embedding``
- ``pages``: ``page_id``, ``url``, ``html``
- ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table ``<directory>/<name>.parquet``, including any extra columns."""
    return spark.read.parquet(f"{directory}/{name}.parquet")
