"""Schema evolution for stored tables: incoming data may add, drop, rename and widen columns.

Rows are stored in the schema that was current at load time and converted to the latest schema on
read, so a schema change never rewrites existing data.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructField,
    StructType,
)

from tillhouse.operators.conform import SchemaMismatch
from tillhouse.schemas import INT, LONG, STRING, schema_of
from tillhouse.session import create_small_df
from tillhouse.sources.store import Store, Table

_LOAD, _VERSION = "load_no", "schema_version"

# Within each chain, a type can be widened to any later type without loss.
_TYPE_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (ByteType(), ShortType(), IntegerType(), DoubleType()),
    (FloatType(), DoubleType()),
)

_VERSIONS_SCHEMA = schema_of(
    schema_version=INT,
    columns=STRING,
    renames=STRING,
    changes=ArrayType(STRING),
    first_load=LONG,
)


class SchemaVersion(NamedTuple):
    """The schema effective from ``first_load``, with its changes from the previous version."""

    number: int
    schema: StructType
    renames: dict[str, str]
    changes: list[str]
    first_load: int


class EvolvingTable:
    """A stored table and its schema version history."""

    def __init__(self, store: Store, name: str) -> None:
        self.store, self.name = store, name
        self._versions = Table(f"{name}_schemas", _VERSIONS_SCHEMA)

    def versions(self) -> list[SchemaVersion]:
        """Return all schema versions, oldest first."""
        rows = sorted(self.store.read(self._versions).collect())
        return [
            SchemaVersion(number, StructType.fromDDL(ddl), json.loads(renames), *rest)
            for number, ddl, renames, *rest in rows
        ]

    def append(
        self, df: DataFrame, renames: Mapping[str, str] | None = None
    ) -> SchemaVersion:
        """Append ``df`` and return the schema version it is stored under.

        ``renames`` maps existing column names to new ones. Other changes are detected by column
        name: new columns are added, types are widened, and missing columns are filled with nulls.
        An incompatible type raises ``SchemaMismatch`` and leaves the table unchanged.
        """
        store, versions = self.store, self.versions()
        current_schema = versions[-1].schema if versions else StructType()
        renames = {
            old: new
            for old, new in (renames or {}).items()
            if old in current_schema.names
        }
        schema, changes = _evolve_schema(current_schema, renames, df.schema)
        absent_changes = [
            f"absent {name}" for name in schema.names if name not in df.columns
        ]
        table = self._table(schema)
        load_id = (store.last_id(table) or 0) + 1
        partitions = store.write(table, df, [load_id])

        if (
            not versions
            or changes
            or absent_changes != _absent_column_changes(versions[-1])
        ):
            version_number = len(versions) + 1
            changes = changes + absent_changes
            versions.append(
                SchemaVersion(version_number, schema, renames, changes, load_id)
            )
            row = version_number, schema.toDDL(), json.dumps(renames), changes, load_id
            version_df = create_small_df(store.spark, [row], _VERSIONS_SCHEMA)
            partitions += store.write(self._versions, version_df, [load_id])
        store.commit(partitions)
        return versions[-1]

    def read(self) -> DataFrame:
        """Read all rows in the latest schema, tagged with their load-time ``schema_version``."""
        versions, dfs = self.versions(), []
        if not versions:
            return create_small_df(self.store.spark, [], schema_of(schema_version=INT))
        load_ids = self.store.ids(self._table(versions[-1].schema))
        for version in reversed(versions):
            version_load_ids = [
                load_id for load_id in load_ids if load_id >= version.first_load
            ]
            load_ids = load_ids[: len(load_ids) - len(version_load_ids)]
            df = self.store.read(self._table(version.schema), version_load_ids)
            for later_version in versions[version.number :]:
                df = df.toDF(
                    *(later_version.renames.get(name, name) for name in df.columns)
                )
            dfs.append(
                df.to(versions[-1].schema).withColumn(_VERSION, lit(version.number))
            )
        return reduce(DataFrame.union, dfs)

    def _table(self, schema: StructType) -> Table:
        return Table(self.name, StructType([*schema, StructField(_LOAD, LONG)]))


def _absent_column_changes(version: SchemaVersion) -> list[str]:
    return [change for change in version.changes if change.startswith("absent ")]


def _evolve_schema(
    current_schema: StructType, renames: Mapping[str, str], incoming_schema: StructType
) -> tuple[StructType, list[str]]:
    """Merge the current and incoming schemas, returning the result and a list of changes."""
    types = {
        renames.get(field.name, field.name): field.dataType for field in current_schema
    }
    if len(types) < len(current_schema):
        raise SchemaMismatch("a column cannot take the name of another")
    changes = [f"renamed {old} to {new}" for old, new in renames.items()]
    for field in incoming_schema:
        name, new_type, old_type = field.name, field.dataType, types.get(field.name)
        if old_type is None and new_type != NullType():
            changes.append(f"added {name} {new_type.simpleString()}")
        elif old_type is None or _is_wider_type(old_type, new_type):
            continue
        elif _is_wider_type(new_type, old_type):
            changes.append(
                f"widened {name} from {old_type.simpleString()} to {new_type.simpleString()}"
            )
        else:
            raise SchemaMismatch(
                f"{name} is {old_type.simpleString()}, not {new_type.simpleString()}"
            )
        types[name] = new_type
    if len({name.lower() for name in types} - {_LOAD, _VERSION}) < len(types):
        raise SchemaMismatch(
            f"names must differ beyond case, and from {_LOAD} and {_VERSION}"
        )
    return (
        StructType([StructField(name, dtype) for name, dtype in types.items()]),
        changes,
    )


def _is_wider_type(wide: DataType, narrow: DataType) -> bool:
    if narrow in (wide, NullType()):
        return True
    return any(
        wide in chain and narrow in chain[: chain.index(wide)]
        for chain in _TYPE_WIDENING_CHAINS
    )
