"""Recover sales that cleansing rejects only because a customer or product attribute is missing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, struct

from tillhouse.operators.cleanse import cleanse, is_incomplete, missing_columns
from tillhouse.operators.skew import detach_key
from tillhouse.schemas import CUSTOMER, PRODUCT, Dimension
from tillhouse.sources.dataset import Dataset


def repair_from_dimensions(
    bronze: DataFrame, members: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Fill missing attributes from the dimensions and return the repaired rows that pass cleansing.

    ``filled_columns`` lists the columns that were filled. Nothing is written: review the rows,
    then pass them to ``extract.land``.
    """
    df = bronze.where(is_incomplete(bronze)).withColumn(
        "filled_columns", missing_columns(bronze)
    )
    for dimension, dimension_df in members.items():
        lookup = dimension_df.select(
            dimension.key, struct(*dimension.attributes).alias("member")
        )
        fill_exprs = {
            name: coalesce(name, f"member.{name}") for name in dimension.attributes
        }
        joined = detach_key(df.join(lookup, dimension.key, "left"), dimension.key)
        df = joined.withColumns(fill_exprs).drop("member")
    return cleanse(df.select(*bronze.columns, "filled_columns"))


def repairable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected bronze rows that the dimensions can repair, with the repairs applied."""
    dataset = Dataset(spark, data_dir)
    members = {CUSTOMER: dataset.customers(), PRODUCT: dataset.products()}
    return repair_from_dimensions(dataset.bronze(), members)
