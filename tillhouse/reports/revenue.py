"""Revenue by geography, category, time and fulfilment method.

Sales are pre-aggregated by join key before dimension joins, so a hot customer or product key
does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    pmod,
    sort_array,
    trunc,
    try_divide,
    weekday,
    when,
    year,
)

from tillhouse.functions.dates import (
    SECONDS_PER_HOUR,
    month_number,
    periods_since_epoch,
    utc_date,
)
from tillhouse.functions.quantiles import interpolated_quantile
from tillhouse.operators.cleanse import with_sale_date, with_sale_time
from tillhouse.operators.ordered import running_totals
from tillhouse.operators.star import fact_rows
from tillhouse.operators.timeline import fill_calendar
from tillhouse.sources.dataset import Dataset

HOURS_PER_WEEK = 7 * 24
USUAL_WEEKS = 5
TRACKED_STATUSES = ("delivered", "cancelled", "returned")

COUNTRY_CATEGORY_SQL = """
WITH by_category AS (
    SELECT f.customer_id, p.category, count(*) AS sale_count, sum(f.total_amount) AS revenue
    FROM fact_transaction f JOIN dim_product p USING (product_id)
    GROUP BY f.customer_id, p.category
)
SELECT c.country, s.category,
       sum(s.sale_count) AS sale_count, count(*) AS customers, sum(s.revenue) AS revenue
FROM by_category s JOIN dim_customer c USING (customer_id)
GROUP BY c.country, s.category
"""


def country_category_revenue(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales, buyers and revenue by customer country and product category.

    The inputs remain registered as the temp views ``fact_transaction``, ``dim_customer`` and
    ``dim_product``, for further SQL queries in this session.
    """
    facts.createOrReplaceTempView("fact_transaction")
    customers.createOrReplaceTempView("dim_customer")
    products.createOrReplaceTempView("dim_product")
    return facts.sparkSession.sql(COUNTRY_CATEGORY_SQL)


def daily_trend(sales: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue with a 7-day moving average and year-to-date total.

    ``usual_revenue`` is the median revenue for the same weekday over the previous five weeks.
    """
    grouped = with_sale_date(sales).groupBy("sale_date")
    totals = grouped.agg(
        count("*").alias("sale_count"), F.sum("total_amount").alias("revenue")
    )
    by_date = Window.orderBy("sale_date")
    year_to_date = Window.partitionBy(year("sale_date")).orderBy("sale_date")
    weekly_lags = [
        lag("revenue", 7 * week).over(by_date) for week in range(1, USUAL_WEEKS + 1)
    ]
    median = sort_array(array(*weekly_lags))[USUAL_WEEKS // 2]
    return (
        fill_calendar(totals, "sale_date", "day")
        .withColumns(
            {
                "revenue_7d_mean": avg("revenue").over(by_date.rowsBetween(-6, 0)),
                "revenue_ytd": F.sum("revenue").over(year_to_date),
                "usual_revenue": when(weekly_lags[-1].isNotNull(), median),
            }
        )
        .withColumn("ratio_to_usual", try_divide("revenue", "usual_revenue"))
    )


def category_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each category's monthly revenue with the month total, prior month and prior year."""
    by_month = Window.partitionBy("category").orderBy(month_number("month_start"))
    revenue = col("revenue")

    def lag_revenue(months: int) -> Column:
        return F.sum(revenue).over(by_month.rangeBetween(-months, -months))

    return (
        with_sale_date(sales)
        .groupBy("product_id", trunc("sale_date", "month").alias("month_start"))
        .agg(F.sum("total_amount").alias("revenue"))
        .join(products, "product_id")
        .groupBy("category", "month_start")
        .agg(F.sum(revenue).alias("revenue"))
        .withColumns(
            {
                "month_share": revenue
                / F.sum(revenue).over(Window.partitionBy("month_start")),
                "ratio_to_last_month": revenue / lag_revenue(months=1),
                "ratio_to_last_year": revenue / lag_revenue(months=12),
            }
        )
    )


def geography_rollup(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up sales, buyers and revenue by city, country and total, with share of parent."""
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END"
    )
    by_parent = Window.partitionBy(
        "geo_level", expr("IF(geo_level = 'city', country, NULL)")
    )
    share = col("revenue") / F.sum("revenue").over(by_parent)
    return (
        sales.groupBy("customer_id")
        .agg(count("*").alias("sale_count"), F.sum("total_amount").alias("revenue"))
        .join(customers, "customer_id")
        .rollup("country", "city")
        .agg(
            level.alias("geo_level"),
            F.sum("sale_count").alias("sale_count"),
            count("*").alias("customers"),
            F.sum("revenue").alias("revenue"),
        )
        .select("geo_level", "country", "city", "sale_count", "customers", "revenue")
        .withColumn("share_of_parent", when(col("geo_level") != "total", share))
    )


def fulfilment_summary(sales: DataFrame) -> DataFrame:
    """Compute sales, status rates and the exact median amount by shipping and payment method.

    A null method marks the subtotal across all methods.
    """
    methods = ["shipping_method", "payment_method"]
    count_cols = ["sales", *TRACKED_STATUSES]
    histogram = (
        sales.groupBy(*methods, "total_amount")
        .agg(
            count("*").alias("sales"),
            *(count_if(col("order_status") == s).alias(s) for s in TRACKED_STATUSES),
        )
        .groupingSets(
            [
                [*keys, "total_amount"]
                for keys in (methods, methods[:1], methods[1:], [])
            ],
            *methods,
            "total_amount",
        )
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return (
        running_totals(histogram, methods, ["total_amount"], ["sales"])
        .groupBy(*methods)
        .agg(
            F.sum("sales").alias("sale_count"),
            F.sum(col("sales") * col("total_amount")).alias("revenue"),
            *((F.sum(s) / F.sum("sales")).alias(f"{s}_rate") for s in TRACKED_STATUSES),
            interpolated_quantile("total_amount", "sales", 50).alias("median_amount"),
        )
    )


def sales_by_hour_of_week(sales: DataFrame) -> DataFrame:
    """Aggregate sales, checkouts and revenue for all 168 hours of the week, starting on Monday."""
    hour_of_day = pmod(periods_since_epoch("sold_at", SECONDS_PER_HOUR), lit(24))
    hourly_totals = (
        with_sale_time(sales)
        .groupBy("customer_id", "sold_at")
        .agg(count("*").alias("sale_count"), F.sum("total_amount").alias("revenue"))
        .groupBy(
            (weekday(utc_date("sold_at")) * 24 + hour_of_day).alias("hour_of_week")
        )
        .agg(
            F.sum("sale_count").alias("sale_count"),
            count("*").alias("checkouts"),
            F.sum("revenue").alias("revenue"),
        )
    )
    all_hours = sales.sparkSession.range(0, HOURS_PER_WEEK, numPartitions=1).toDF(
        "hour_of_week"
    )
    return all_hours.join(hourly_totals, "hour_of_week", "left").selectExpr(
        "CAST(hour_of_week DIV 24 + 1 AS INT) AS weekday_no",
        "CAST(hour_of_week % 24 AS INT) AS hour_no",
        "coalesce(sale_count, 0) AS sale_count",
        "coalesce(checkouts, 0) AS checkouts",
        "coalesce(revenue, 0) AS revenue",
        "revenue / checkouts AS mean_checkout_value",
    )


def revenue_by_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the basic dashboard query: revenue by customer country and product category."""
    dataset = Dataset(spark, data_dir)
    facts = fact_rows(dataset.sales())
    return country_category_revenue(facts, dataset.customers(), dataset.products())


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue with its trend and its ratio to the same-weekday baseline."""
    return daily_trend(Dataset(spark, data_dir).sales())


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-on-month and year-on-year growth per category."""
    dataset = Dataset(spark, data_dir)
    return category_growth(dataset.sales(), dataset.products())


def geography_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue at the total, country and city levels."""
    dataset = Dataset(spark, data_dir)
    return geography_rollup(dataset.sales(), dataset.customers())


def fulfilment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, cancellations, returns and median amounts by shipping and payment method."""
    return fulfilment_summary(Dataset(spark, data_dir).sales())


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales for every weekday and hour, to show peak trading times."""
    return sales_by_hour_of_week(Dataset(spark, data_dir).sales())
