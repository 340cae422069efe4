"""List and validate files in the raw zone, and read the valid ones.

Footers and rows are read on executors. The driver collects one small validation result per new
file, comparable to the metadata Spark already holds to scan those files.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from typing import NamedTuple, Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.conform import MISFIT, SchemaMismatch, conform
from tillhouse.schemas import (
    BUSINESS_COLUMNS,
    LONG,
    STRING,
    TIMESTAMP,
    TRANSACTION,
    schema_of,
)
from tillhouse.session import batched_listing, create_small_df
from tillhouse.sources.folders import list_data_files, literal_path, qualify_path

_PART_SCHEMA = schema_of(file_path=STRING, delivery=STRING, location=STRING, uri=STRING)
_LISTING_SCHEMA = StructType(
    [*_PART_SCHEMA, *schema_of(size=LONG, modified_at=TIMESTAMP)]
)
_FOOTER_SCHEMA = StructType(
    [*_PART_SCHEMA, *schema_of(row_count=LONG, columns_digest=STRING, error=STRING)]
)


@dataclass(frozen=True)
class InspectionResult:
    """Raw file validation results by *delivery*, a group of files that is loaded atomically.

    ``sound`` maps each valid, non-empty delivery, in sorted order, to its ``file_path`` values.
    ``problems`` maps invalid deliveries to error messages. ``rows`` has the declared types plus a
    ``delivery`` column, and covers at least the valid deliveries.
    """

    sound: dict[str, list[str]]
    problems: dict[str, str]
    rows: DataFrame


class RawZone(Protocol):
    """A landing zone for raw files."""

    def listing(self) -> DataFrame:
        """List the zone's objects, each with a ``file_path`` relative to the zone."""

    def inspect(self, listing_df: DataFrame) -> InspectionResult:
        """Validate the files in a subset of the listing against the transaction schema."""


def _type_mismatch_message(column: str) -> str:
    return f"a value of {column} does not fit its declared type"


@dataclass(frozen=True)
class RawTable:
    """A raw zone backed by two tables: a file listing, and landed rows with a ``file_path``."""

    objects: DataFrame
    landed: DataFrame

    def listing(self) -> DataFrame:
        return self.objects

    def inspect(self, listing_df: DataFrame) -> InspectionResult:
        conformed_df = conform(self.landed, TRANSACTION, keep=["file_path"])
        files = (
            conformed_df.groupBy("file_path")
            .agg(F.min(MISFIT).alias("misfit"))
            .join(listing_df, "file_path", "left_semi")
            .collect()
        )
        return InspectionResult(
            {
                file.file_path: [file.file_path]
                for file in sorted(files)
                if not file.misfit
            },
            {
                file.file_path: _type_mismatch_message(file.misfit)
                for file in files
                if file.misfit
            },
            conformed_df.drop(MISFIT).withColumnRenamed("file_path", "delivery"),
        )


class _SchemaGroup(NamedTuple):
    """Files that share a schema and can be read in a single scan."""

    schema: StructType
    parts: list[Row]


class RawFolder:
    """A raw zone backed by a tree of Parquet files whose column order and types may differ.

    Files are identified by relative path. New Spark ``part-*`` files in the same subfolder form one
    delivery, named after that subfolder; any other file is its own delivery. ``subfolders`` limits
    the listing to the given subfolders. Deliveries in ``trusted`` skip validation because they are
    known to be non-empty and written with the transaction schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        subfolders: Collection[str] = ("",),
        trusted: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.subfolders = list(subfolders)
        self.trusted = set(trusted)

    def listing(self) -> DataFrame:
        """List every file with its ``file_path``, ``delivery``, ``size`` and ``modified_at``."""
        rows = []
        for subfolder in self.subfolders:
            for file in list_data_files(self.spark, f"{self.path}/{subfolder}"):
                file_path = file.location.removeprefix(f"{self.path}/")
                rows.append((file_path, re.sub("/part-[^/]*$", "", file_path), *file))
        return create_small_df(self.spark, rows, _LISTING_SCHEMA)

    def inspect(self, listing_df: DataFrame) -> InspectionResult:
        files = listing_df.select(*_PART_SCHEMA.names).collect()
        schema_groups, errors = self._layouts(
            [f for f in files if f.delivery not in self.trusted]
        )
        errors |= self._content_problems(schema_groups)
        valid_groups = [
            _SchemaGroup(TRANSACTION, [f for f in files if f.delivery in self.trusted])
        ]
        for schema, checked_files in schema_groups:
            valid_files = [
                f for f in checked_files if f.row_count and f.delivery not in errors
            ]
            valid_groups.append(_SchemaGroup(schema, valid_files))
        delivery_by_uri = {
            f.uri: f.delivery for group in valid_groups for f in group.parts
        }
        if not delivery_by_uri:
            empty_df = create_small_df(
                self.spark, [], schema_of(BUSINESS_COLUMNS, delivery=STRING)
            )
            return InspectionResult({}, errors, empty_df)
        paths_by_delivery = {
            delivery: [] for delivery in sorted(delivery_by_uri.values())
        }
        for file in files:
            paths_by_delivery.get(file.delivery, []).append(file.file_path)
        lookup_df = create_small_df(
            self.spark, delivery_by_uri.items(), schema_of(uri=STRING, delivery=STRING)
        )
        valid_df = (
            self._scan(valid_groups, ignore_corrupt=False)
            .join(lookup_df, "uri")
            .drop("uri", MISFIT)
        )
        return InspectionResult(paths_by_delivery, errors, valid_df)

    def _layouts(self, files: list[Row]) -> tuple[list[_SchemaGroup], dict[str, str]]:
        """Group files by footer schema, returning the groups and any errors by delivery."""
        if not files:
            return [], {}
        errors, files_by_digest = {}, defaultdict(list)
        for file in _read_footers(
            create_small_df(self.spark, files, _PART_SCHEMA)
        ).collect():
            if error := file.error or _name_error(file.file_path):
                errors[file.delivery] = f"unreadable: {error}"
            else:
                files_by_digest[file.columns_digest].append(file)
        schema_groups = [
            self._layout(group, errors) for group in files_by_digest.values()
        ]
        return [schema_group for schema_group in schema_groups if schema_group], errors

    def _layout(self, files: list[Row], errors: dict[str, str]) -> _SchemaGroup | None:
        """Infer a group's schema from its first readable file, recording failures in ``errors``."""
        for index, file in enumerate(files):
            try:
                sample_df = self.spark.read.parquet(literal_path(file.location))
                conform(sample_df, TRANSACTION)
                return _SchemaGroup(sample_df.schema, files[index:])
            except (SchemaMismatch, AnalysisException) as mismatch:
                errors |= {f.delivery: str(mismatch).splitlines()[0] for f in files}
                return None
            except (Py4JJavaError, PySparkException) as error:
                errors[file.delivery] = (
                    f"unreadable: {' '.join(str(error).splitlines()[:2])}"
                )
        return None

    def _content_problems(self, schema_groups: list[_SchemaGroup]) -> dict[str, str]:
        """Decode every value once and return corruption and type errors by delivery.

        A file with a corrupt page yields fewer rows than its footer reports.
        """
        if not schema_groups:
            return {}
        checksum = bit_xor(expr(f"xxhash64({', '.join(BUSINESS_COLUMNS)})"))
        stats_df = (
            self._scan(schema_groups, ignore_corrupt=True)
            .groupBy("uri")
            .agg(F.count("*"), F.min(MISFIT), checksum)
        )
        stats = {
            uri: (count, invalid_col)
            for uri, count, invalid_col, _ in stats_df.collect()
        }
        errors = {}
        for file in (file for group in schema_groups for file in group.parts):
            count, invalid_col = stats.get(file.uri, (0, None))
            if count != file.row_count:
                errors[file.delivery] = (
                    f"unreadable: {count} of {file.row_count} rows decoded"
                )
            elif invalid_col:
                errors[file.delivery] = _type_mismatch_message(invalid_col)
        return errors

    def _scan(
        self, schema_groups: list[_SchemaGroup], ignore_corrupt: bool
    ) -> DataFrame:
        def read_group(schema: StructType, files: list[Row]) -> DataFrame:
            reader = self.spark.read.schema(schema).option(
                "ignoreCorruptFiles", ignore_corrupt
            )
            df = reader.parquet(*(literal_path(file.location) for file in files))
            return conform(
                df.selectExpr("*", "_metadata.file_path AS uri"), TRANSACTION, ["uri"]
            )

        with batched_listing(self.spark):
            dfs = [read_group(*group) for group in schema_groups if group.parts]
        return reduce(DataFrame.unionByName, dfs)


def _name_error(file_path: str) -> str | None:
    if re.search("^[_.]|:", file_path.rpartition("/")[2]):
        return "Spark opens no file whose name begins with _ or . or has a colon; rename it"
    return None


def _read_footers(files_df: DataFrame) -> DataFrame:
    """Return each file's row count and schema digest, or an error if its footer is unreadable."""
    arrow_schema = to_arrow_schema(_FOOTER_SCHEMA)

    def read_footer(uri: str) -> dict:
        try:
            file_system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
            metadata = pq.read_metadata(path, filesystem=file_system)
        except (OSError, pa.ArrowException) as error:
            return {"error": str(error)}
        columns = [
            (c.path, c.physical_type, str(c.logical_type)) for c in metadata.schema
        ]
        digest = sha256(repr(columns).encode()).hexdigest()
        return {"row_count": metadata.num_rows, "columns_digest": digest}

    def add_footer_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = [file | read_footer(file["uri"]) for file in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(files, arrow_schema)

    return files_df.mapInArrow(add_footer_metadata, _FOOTER_SCHEMA)
