"""DataFrame and query plan utilities."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns`` so that downstream filters and explodes do not recompute them.

    Catalyst's predicate pushdown inlines projected expressions into the filter. It cannot do so
    through a generator, so the columns are produced by a single-row generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, F.inline(F.array(values)))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def scalar(rows: DataFrame, aggregate: Column, default=None):
    """Return the value of ``aggregate`` over all ``rows``, or ``default`` if it is null."""
    (value,) = rows.agg(aggregate).first()
    return default if value is None else value


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(nulls).limit(0)


def conformed(rows: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``."""
    fields = StructType.fromDDL(schema)
    return rows.select([F.col(field.name).cast(field.dataType) for field in fields])
