"""Split binary files into byte ranges so that no task has to read an entire file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, least, regexp_replace

from gridloom.filesystem import FileSystem, batched_listing

BLOCK_BYTES = 16 << 20


def list_file_blocks(spark: SparkSession, folder: str, block_bytes: int) -> DataFrame:
    """List the byte ranges (``start`` to ``stop``) of all non-hidden files under a folder.

    Each row includes the file's ``uri``, its ``size`` and its path relative to the folder
    (``file``). Empty files produce no rows.
    """
    with batched_listing(spark):
        listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    prefix_pattern = (
        rf"^[^/]*(//[^/]*)?(/[^/]+){{{FileSystem(spark, folder).depth(folder)}}}/"
    )
    return listing.select(
        col("path").alias("uri"),
        regexp_replace("path", prefix_pattern, "").alias("file"),
        col("length").alias("size"),
        expr(
            f"explode(IF(length > 0, sequence(0, length - 1, {block_bytes}L), NULL)) AS start"
        ),
    ).withColumn("stop", least(col("start") + block_bytes, "size"))
