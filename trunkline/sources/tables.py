"""Reading the campaign tables from a relational database or from the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trunkline.operators import campaigns as camp


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a database table in parallel ranges of ``partition_column``
    (the campaign id for the history table); small tables read in one go."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=props,
    )


def campaign_read_view(campaigns: DataFrame, types: DataFrame) -> DataFrame:
    """The history read table: campaigns with the type as text and no status,
    as the history endpoint serves it."""
    names = camp.type_dictionary(types).groupBy("type_id").agg(F.min("type_name").alias("type_name"))
    joined = campaigns.join(names, "type_id", "left")
    return joined.select(
        "campaign_id", "type_name", "name", "cost_center", "client", "registered_at",
        "file_rows", "sent", "blacklisted", "errors", "amount",
    )
