"""Reports on products: best sellers, ABC classification, satisfaction and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    lit,
    rint,
    trunc,
)

from tillhouse.functions.values import sum_in_cents
from tillhouse.operators.cleanse import with_sale_date
from tillhouse.operators.ordered import running_totals, top_n_per_group
from tillhouse.operators.timeline import number_runs
from tillhouse.sources.dataset import Dataset

# Exclusive upper bounds for classes A and B on the revenue share of all higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def best_sellers(sales: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue for each category and quarter."""
    quarterly = (
        with_sale_date(sales)
        .groupBy("product_id", trunc("sale_date", "quarter").alias("quarter_start"))
        .agg(
            F.sum("quantity").alias("units"),
            sum_in_cents("total_amount").alias("revenue"),
        )
        .join(products, "product_id")
    )
    group_cols = ["category", "quarter_start"]
    ranked = top_n_per_group(
        quarterly, group_cols, [desc("revenue"), "product_id"], top_n, "revenue_rank"
    )
    return ranked.select(
        *group_cols,
        "revenue_rank",
        "product_id",
        "product_name",
        "brand",
        "units",
        "revenue",
    )


def abc_classes(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute rank, cumulative revenue share and ABC class for each sold or catalogued product."""
    amounts = sales.select("product_id", "total_amount").unionByName(
        catalogue.select("product_id"), allowMissingColumns=True
    )
    # Sum whole cents so that floating-point error cannot push a product across a class boundary.
    revenues = (
        amounts.groupBy("product_id")
        .agg(
            sum_in_cents("total_amount").alias("revenue"),
            (count("total_amount") > 0).alias("sold"),
        )
        .withColumns({"cents": rint(col("revenue") * 100), "products": lit(1)})
    )
    ranked = running_totals(
        revenues, [], [desc("revenue"), "product_id"], ["cents", "products"]
    )
    return ranked.selectExpr(
        "product_id",
        "revenue",
        "products_before + 1 AS revenue_rank",
        "try_divide(cents_before + cents, cents_total) AS cumulative_share",
        f"""CASE WHEN NOT sold THEN 'unsold'
                 WHEN cents_before * 100 < cents_total * {CLASS_A_PERCENT} THEN 'A'
                 WHEN cents_before * 100 < cents_total * {CLASS_B_PERCENT} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def brand_ratings(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize ratings and most common feedback by category and brand, with the category mean."""
    by_category = Window.partitionBy("category")
    feedback_mode = (
        "min(IF(feedback != '', struct(-sales AS rarity, feedback), NULL)).feedback"
    )
    return (
        sales.where(col("rating").between(1, 5))
        .select("product_id", "feedback", "rating")
        .join(products, "product_id")
        .groupBy("category", "brand", "feedback")
        .agg(
            count("*").alias("sales"),
            F.sum("rating").alias("points"),
            count_if(col("rating") <= 2).alias("low"),
            count_if(col("rating") == 5).alias("top"),
        )
        .groupBy("category", "brand")
        .agg(
            F.sum("sales").alias("rated_sales"),
            *(F.sum(name).alias(name) for name in ("points", "low", "top")),
            expr(feedback_mode).alias("common_feedback"),
        )
        .withColumn(
            "overall",
            F.sum("points").over(by_category) / F.sum("rated_sales").over(by_category),
        )
        .selectExpr(
            "category",
            "brand",
            "rated_sales",
            "points / rated_sales AS mean_rating",
            "low / rated_sales AS low_share",
            "top / rated_sales AS top_share",
            "overall AS category_mean_rating",
            "common_feedback",
        )
    )


def price_periods(sales: DataFrame) -> DataFrame:
    """Group each product's consecutive selling days into periods with the same modal price."""
    daily_prices = (
        with_sale_date(sales)
        .where("price > 0")
        .groupBy("product_id", "sale_date", "price")
        .agg(count("*").alias("sales"))
        .groupBy("product_id", "sale_date")
        .agg(expr("min_by(price, struct(-sales, price))").alias("price"))
    )
    by_period = Window.partitionBy("product_id").orderBy("period_no")
    return (
        number_runs(daily_prices, "product_id", "sale_date", ["price"], "period_no")
        .groupBy("product_id", "period_no")
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.min("price").alias("price"),
            count("*").alias("selling_days"),
        )
        .withColumn("previous_price", lag("price").over(by_period))
        .drop("period_no")
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten best-selling products per category and quarter."""
    dataset = Dataset(spark, data_dir)
    return best_sellers(dataset.sales(), dataset.products())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all products by cumulative revenue share, including unsold products."""
    dataset = Dataset(spark, data_dir)
    return abc_classes(dataset.sales(), dataset.table("prior_products"))


def brand_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's ratings and feedback alongside its category's mean rating."""
    dataset = Dataset(spark, data_dir)
    return brand_ratings(dataset.sales(), dataset.products())


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's price history, which the product dimension does not store."""
    return price_periods(Dataset(spark, data_dir).sales())
