"""Demand models: daily sales forecasts and price elasticity per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    log,
    median,
    pmod,
    sequence,
    var_pop,
    when,
)

from tillhouse.functions.values import is_infinite
from tillhouse.operators.cleanse import with_sale_date
from tillhouse.session import materialize
from tillhouse.sources.dataset import Dataset

FORECAST_START = date(2025, 5, 1)

LEVEL_DAYS = 28
PATTERN_DAYS = 52 * 7


def _weekday_factor(daily_sales: DataFrame) -> Column:
    """Return each row's day-of-week seasonal index, from the last year across all categories."""
    last_year = daily_sales.where(col("day").between(-PATTERN_DAYS, -1))
    counts = dict(last_year.groupBy(pmod("day", lit(7))).agg(F.sum("sales")).collect())
    smoothed = [counts.get(weekday, 0) + 1 for weekday in range(7)]
    return lit([7 * count / sum(smoothed) for count in smoothed])[pmod("day", lit(7))]


def demand_forecast(sales: DataFrame, start: date, horizon_days: int = 28) -> DataFrame:
    """Forecast daily sales per category from ``start``, training only on earlier sales.

    The forecast is weekly seasonality times the category's recent level. The level is a median, so
    it is robust to promotions and missing loads. ``baseline_sales`` is the unadjusted recent mean.
    """
    day_offset = datediff("sale_date", lit(start)).alias("day")
    daily_sales = materialize(
        with_sale_date(sales)
        .groupBy("category", day_offset)
        .agg(F.count("*").alias("sales")),
        "daily-sales",
    )
    factor = _weekday_factor(daily_sales)
    past_sales = when(col("day") < 0, col("sales"))
    category_window = Window.partitionBy("category")
    return (
        daily_sales.where("day < 0")
        .select("category")
        .distinct()
        .withColumn("day", explode(sequence(lit(-LEVEL_DAYS), lit(horizon_days - 1))))
        .join(daily_sales, ["category", "day"], "left")
        .fillna(0, ["sales"])
        .select(
            "category",
            date_add(lit(start), "day").alias("forecast_date"),
            col("sales").alias("actual_sales"),
            avg(past_sales).over(category_window).alias("baseline_sales"),
            (median(past_sales / factor).over(category_window) * factor).alias(
                "forecast_sales"
            ),
        )
        .where(col("forecast_date") >= start)
    )


def price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the slope of log quantity on log price per category, with product fixed effects.

    Each product's centered sums are derived from its variance and covariance in a single pass.
    """
    log_price = log("price")
    log_quantity = log("quantity")
    return (
        sales.where((col("quantity") > 0) & (col("price") > 0) & ~is_infinite("price"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sales"),
            covar_pop(log_price, log_quantity).alias("covariance"),
            var_pop(log_price).alias("variance"),
            (F.min("price") < F.max("price")).alias("repriced"),
        )
        .where("repriced")
        .join(products, "product_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("products"),
            F.sum("sales").alias("sale_count"),
            expr(
                "try_divide(sum(sales * covariance), sum(sales * variance)) AS elasticity"
            ),
        )
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return four weeks of forecast and actual sales per category."""
    return demand_forecast(Dataset(spark, data_dir).sales(), start)


def category_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the own-price elasticity of demand per category."""
    dataset = Dataset(spark, data_dir)
    return price_elasticity(dataset.sales(), dataset.products())
