"""Register the lakehouse tables in the SQL catalog and run queries against them."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType

from tillhouse.plans.gold import load_gold, seed_dimensions, seeded_store
from tillhouse.plans.silver import load_silver
from tillhouse.schemas import DIMENSIONS, INT, LONG, STRING, schema_of
from tillhouse.session import create_small_df
from tillhouse.sources.catalog import LAYERS, Catalog
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.layers import BRONZE
from tillhouse.sources.store import Store

# Per-batch revenue and row counts for each layer. The braces are namespace placeholders.
LAYER_FUNNEL_SQL = """
WITH layer_rows (batch_id, layer, amount) AS (
    SELECT batch_id, 'bronze', 0D FROM {bronze}.transactions
    UNION ALL SELECT batch_id, 'silver', 0D FROM {silver}.transactions
    UNION ALL SELECT batch_id, 'fact', total_amount FROM {gold}.fact_transaction
    UNION ALL SELECT batch_id, 'customer', 0D FROM {gold}.dim_customer
    UNION ALL SELECT batch_id, 'product', 0D FROM {gold}.dim_product
)
SELECT batch_id,
       count_if(layer = 'bronze') AS bronze_rows,
       count_if(layer = 'silver') AS silver_rows,
       count_if(layer = 'fact') AS fact_rows,
       count_if(layer = 'customer') AS new_customers,
       count_if(layer = 'product') AS new_products,
       sum(amount) AS revenue
FROM layer_rows
WHERE batch_id IS NOT NULL
GROUP BY batch_id
"""


def describe_layers(catalog: Catalog) -> DataFrame:
    """Return catalog metadata for each column of the layer tables, with its table's row count."""
    spark, columns, count_dfs = catalog.spark, [], []
    for layer, name, _ in catalog.tables():
        table = spark.table(f"{catalog.namespace(layer)}.{name}")
        columns += [
            (layer, name, column.name, ordinal, column.dataType.simpleString())
            for ordinal, column in enumerate(table.schema, start=1)
        ]
        count_dfs.append(
            table.agg(
                lit(layer).alias("layer"),
                lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
            )
        )
    schema = schema_of(
        layer=STRING,
        table_name=STRING,
        column_name=STRING,
        ordinal=INT,
        data_type=STRING,
    )
    row_counts = reduce(DataFrame.union, count_dfs)
    return create_small_df(spark, columns, schema).join(
        row_counts, ["layer", "table_name"]
    )


def browse_layers(catalog: Catalog) -> DataFrame:
    """Return each table's schema, query plan and row count as seen by a SQL client.

    An INSERT and a DROP are also attempted. ``refused_writes`` counts the rejections and must be 2.
    """

    def is_rejected(statement: str) -> bool:
        try:
            catalog.sql(statement)
        except ParseException:
            return True
        return False

    rows = []
    for layer in LAYERS:
        tables = catalog.sql(f"SHOW TABLES IN {catalog.namespace(layer)}").where(
            "NOT isTemporary"
        )
        for table in tables.collect():
            name = f"{catalog.namespace(layer)}.{table.tableName}"
            schema_rows = catalog.sql(f"DESCRIBE {name}").collect()
            types = {
                row.col_name: row.data_type
                for row in schema_rows
                if row.col_name[0] != "#"
            }
            (plan,) = catalog.sql(f"EXPLAIN SELECT count(*) FROM {name}").first()
            writes = (
                f"INSERT INTO {name} SELECT * FROM {name} LIMIT 0",
                f"DROP TABLE {name}",
            )
            rejected = sum(map(is_rejected, writes))
            (count,) = catalog.sql(f"SELECT count(*) FROM {name}").first()
            rows.append(
                (
                    layer,
                    table.tableName,
                    [*types],
                    [*types.values()],
                    plan,
                    rejected,
                    count,
                )
            )
    schema = schema_of(
        layer=STRING,
        table_name=STRING,
        column_names=ArrayType(STRING),
        column_types=ArrayType(STRING),
        explanation=STRING,
        refused_writes=INT,
        row_count=LONG,
    )
    return create_small_df(catalog.spark, rows, schema)


def _isolated_catalog(store: Store) -> Catalog:
    """Create a catalog with a random namespace prefix to isolate scratch runs from real tables."""
    return Catalog(store, prefix=f"scratch_{uuid.uuid4().hex[:12]}_")


def _loaded_catalog(dataset: Dataset) -> Catalog:
    store = seeded_store(dataset)
    store.commit(store.write(BRONZE, dataset.bronze(), from_files=True))
    load_silver(store)
    load_gold(store)
    catalog = _isolated_catalog(store)
    catalog.create_tables()
    return catalog


def create_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layer tables, seed the dimensions, rerun the creation and describe the result."""
    dataset = Dataset(spark, data_dir)
    catalog = _isolated_catalog(Store.scratch(spark))
    catalog.create_tables()
    seed_dimensions(catalog.store, {d: dataset.prior_members(d) for d in DIMENSIONS})
    catalog.create_tables()
    return describe_layers(catalog)


def sql_over_layers(
    spark: SparkSession, data_dir: str, statement: str = LAYER_FUNNEL_SQL
) -> DataFrame:
    """Build all layers from the dataset's bronze data and run ``statement`` against them.

    Use ``{bronze}``, ``{silver}`` and ``{gold}`` as namespace placeholders. The default query
    reports each batch's revenue and its row counts in the five tables.
    """
    catalog = _loaded_catalog(Dataset(spark, data_dir))
    for layer in LAYERS:
        statement = statement.replace(f"{{{layer}}}", catalog.namespace(layer))
    return catalog.sql(statement)


def sql_metadata_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers and run SHOW TABLES, DESCRIBE and EXPLAIN on them as a BI tool would."""
    return browse_layers(_loaded_catalog(Dataset(spark, data_dir)))
