"""Reading the source tables with their declared schemas.

Every reader returns lazy DataFrames restricted to the declared columns and
types, so Catalyst prunes columns and pushes time filters into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.functions import in_window
from streamgauge.sources.schemas import SOURCE_SCHEMAS, SOURCE_TIME_COLUMNS, struct_of


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a source's declared columns, cast to the declared types."""
    schema = struct_of(SOURCE_SCHEMAS[table])
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Slices:
    """How a relational table is read in parallel: equal ranges of a numeric or time column.

    The bounds only place the cuts; rows beyond them, and nulls, are read too.
    """

    column: str
    lowest: int | date | datetime
    highest: int | date | datetime
    count: int


class Sources:
    """The ten source tables of a run, each as a lazy DataFrame.

    Build from a folder of parquet files (``from_parquet``), from a relational
    store (``from_jdbc``) or from DataFrames already at hand (``of``).
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self.spark = spark
        self._tables = dict(tables)

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str, names=None) -> Sources:
        names = list(names or SOURCE_SCHEMAS)
        root = root.rstrip("/")
        return cls(spark, {n: _LazyParquet(spark, f"{root}/{n}.parquet", n) for n in names})

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        properties: dict,
        table_names: Mapping[str, str] | None = None,
        slices: Mapping[str, Slices] | None = None,
    ) -> Sources:
        """Tables of a relational store; those named in ``slices`` are read by several tasks at once."""
        table_names, slices = dict(table_names or {}), dict(slices or {})
        return cls(
            spark,
            {n: _LazyJdbc(spark, jdbc_options(url, table_names.get(n, n), properties, slices.get(n)), n) for n in SOURCE_SCHEMAS},
        )

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> Sources:
        return cls(spark, {n: conform(df, n) for n, df in tables.items()})

    def table(self, name: str) -> DataFrame:
        t = self._tables[name]
        if isinstance(t, (_LazyParquet, _LazyJdbc)):
            t = t.load()
            self._tables[name] = t
        return t

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def with_table(self, name: str, df: DataFrame) -> Sources:
        tables = dict(self._tables)
        tables[name] = df
        return Sources(self.spark, tables)


class _LazyParquet:
    def __init__(self, spark, path, name):
        self.spark, self.path, self.name = spark, path, name

    def load(self) -> DataFrame:
        return conform(self.spark.read.schema(struct_of(SOURCE_SCHEMAS[self.name])).parquet(self.path), self.name)


class _LazyJdbc:
    def __init__(self, spark, options, name):
        self.spark, self.options, self.name = spark, options, name

    def load(self) -> DataFrame:
        return conform(self.spark.read.format("jdbc").options(**self.options).load(), self.name)


def jdbc_options(url: str, dbtable: str, properties: dict, slices: Slices | None = None) -> dict[str, str]:
    """Options of a JDBC read; filters on its result are pushed into the store's WHERE clause."""
    options = {"url": url, "dbtable": dbtable} | properties
    if slices:
        options |= {
            "partitionColumn": slices.column,
            "lowerBound": str(slices.lowest),
            "upperBound": str(slices.highest),
            "numPartitions": str(slices.count),
        }
    return options


def source_scan(
    sources: Sources,
    table: str,
    as_of: datetime | date | str | None = None,
    months: int = 1,
) -> DataFrame:
    """One source table with its declared schema, optionally windowed.

    With ``as_of`` the rows are those whose event time lies strictly after
    ``as_of`` minus ``months`` calendar months; the predicate reaches the
    parquet scan (or the JDBC query) as a pushed filter.
    """
    df = sources.table(table)
    if as_of is not None:
        df = df.where(in_window(SOURCE_TIME_COLUMNS[table], as_of, months))
    return df
