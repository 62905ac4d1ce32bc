"""The official list of regions, built from fetched registry pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclean.spec import REGION, REGION_RULES


def reference_regions(registry: DataFrame, hand_added: tuple[str, ...] = REGION_RULES.hand_added) -> DataFrame:
    """Distinct upper-cased region names of every registry record, plus ``hand_added``.

    Every record of every page counts; a null page result or record list adds
    nothing and null regions are left out.  Values are not trimmed.  The
    registry has a fixed size, so this list is small whatever the data volume.
    """
    spark = registry.sparkSession
    listed = (
        registry.select(F.explode("result.records").alias("r"))
        .select(F.upper(F.col("r.region")).alias(REGION))
        .where(F.col(REGION).isNotNull())
    )
    extra = spark.createDataFrame([(name,) for name in hand_added], f"{REGION} string")
    return listed.unionByName(extra).distinct()


REGISTRY_DDL = (
    "page_id int, fetched_at timestamp, result struct<records: array<struct<rec_id: bigint, "
    "region: string, province: string, town: string>>, total: int>"
)


def read_registry_pages(spark: SparkSession, path: str) -> DataFrame:
    """Fetched registry pages stored as JSON documents (one page per file or line)."""
    return spark.read.schema(REGISTRY_DDL).option("multiLine", True).json(path)
