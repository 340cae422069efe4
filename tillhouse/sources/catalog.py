"""Register the committed layers as tables in the Spark SQL catalog."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.functions.values import quoted
from tillhouse.sources.layers import BRONZE, SILVER, STAR
from tillhouse.sources.store import Store, Table

LAYERS = {
    "bronze": {"transactions": BRONZE},
    "silver": {"transactions": SILVER},
    "gold": {table.name: table for table in STAR},
}

_ROOT_PROPERTY = "tillhouse.root"
_PUBLISHED_PROPERTY = "tillhouse.published"

_COMMENTS_PATTERN = r"(?is)(?:\s|--[^\n]*|/\*.*?\*/)*+"
_METADATA_RE = re.compile(rf"{_COMMENTS_PATTERN}((?:SHOW|DESCRIBE|DESC)\s.*)")
_EXPLAIN_RE = re.compile(
    rf"{_COMMENTS_PATTERN}(EXPLAIN(?:\s+(?:EXTENDED|CODEGEN|COST|FORMATTED))?)\b(.*)"
)


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _digest(*values: str) -> str:
    return sha256("\n".join(sorted(values)).encode()).hexdigest()


class Catalog:
    """The layers of a store as external tables, such as ``gold.fact_transaction``.

    Catalog partitions point at committed folders only, so SQL never sees a half-written batch.
    ``prefix`` goes before each namespace and lets several stores share one metastore.
    """

    def __init__(self, store: Store, prefix: str = "") -> None:
        self.store = store
        self.spark = store.spark
        self.prefix = prefix

    def namespace(self, layer: str) -> str:
        """Return the quoted SQL namespace for a layer."""
        return quoted(self.prefix + layer)

    def tables(self) -> Iterator[tuple[str, str, Table]]:
        """Yield the layer, unqualified name and stored table for each catalog table."""
        for layer, tables in LAYERS.items():
            for name, table in tables.items():
                yield layer, name, table

    def create_tables(self) -> None:
        """Create any missing namespaces and tables, then publish the committed partitions."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.namespace(layer)} "
                f"LOCATION {_sql_string_literal(f'{self.store.root}/namespaces/{layer}')}"
            )
        for layer, name, table in self.tables():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.namespace(layer)}.{name} "
                f"({table.schema.toDDL()}) USING parquet PARTITIONED BY (batch_id) "
                f"LOCATION {_sql_string_literal(self.store.folder(table))} "
                f"TBLPROPERTIES ('{_ROOT_PROPERTY}' = '{_digest(self.store.root)}')"
            )
        self.publish()

    def publish(self) -> None:
        """Sync every table's catalog partitions with the load history."""
        for layer, name, table in self.tables():
            self._publish(f"{self.namespace(layer)}.{name}", table)

    def sql(self, statement: str, args: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a query, SHOW, DESCRIBE or EXPLAIN against the latest committed data.

        ``args`` safely binds ``:name`` parameters. Queries are wrapped in a subquery, so a write
        that would bypass the load history raises ``ParseException`` and changes nothing.
        """
        self.publish()
        query = statement.strip().removesuffix(";")
        if metadata_match := _METADATA_RE.fullmatch(query):
            query = metadata_match[1]
        elif explain_match := _EXPLAIN_RE.fullmatch(query):
            query = f"{explain_match[1]} SELECT * FROM (\n{explain_match[2]}\n)"
        else:
            query = f"SELECT * FROM (\n{query}\n)"
        return self.spark.sql(query, args=dict(args or {}))

    def _publish(self, name: str, table: Table) -> None:
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if properties.get(_ROOT_PROPERTY) != _digest(self.store.root):
            raise ValueError(
                f"{name} does not belong to {self.store.root}; choose another prefix."
            )
        committed_paths = {
            "null" if batch.partition_id is None else str(batch.partition_id): (
                self.store.location(table, batch)
            )
            for batch in self.store.partitions(table)
            if batch.load_folder
        }
        published_digest = properties.get(_PUBLISHED_PROPERTY, _digest())
        if published_digest == _digest(*committed_paths.values()):
            return

        catalog_ids = {
            row.partition.removeprefix("batch_id=").replace(
                "__HIVE_DEFAULT_PARTITION__", "null"
            )
            for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        if stale_ids := catalog_ids - committed_paths.keys():
            # Dropping partitions from an external table does not delete their files.
            drop_specs = ", ".join(
                f"PARTITION (batch_id = {batch})" for batch in stale_ids
            )
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {drop_specs}")
        if published_digest != _digest(
            *(committed_paths.get(batch, "") for batch in catalog_ids)
        ):
            # The changes were not append-only, so any partition's location may have changed.
            for batch in catalog_ids - stale_ids:
                self.spark.sql(
                    f"ALTER TABLE {name} PARTITION (batch_id = {batch}) "
                    f"SET LOCATION {_sql_string_literal(committed_paths[batch])}"
                )
        add_specs = " ".join(
            f"PARTITION (batch_id = {batch}) LOCATION {_sql_string_literal(location)}"
            for batch, location in committed_paths.items()
            if batch not in catalog_ids
        )
        if add_specs:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {add_specs}")
        self.spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES "
            f"('{_PUBLISHED_PROPERTY}' = '{_digest(*committed_paths.values())}')"
        )
        self.spark.catalog.refreshTable(name)
