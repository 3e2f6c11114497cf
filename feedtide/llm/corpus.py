"""Read documents, deduplicate them by id and partition them into id ranges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.llm.workspace import Workspace
from feedtide.operators.frames import scalar

RANGE_BYTES = 2 << 20
MAX_RANGES = 500_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text per ``doc_id``, partitioned for joins on that key.

    Ties are broken by the greatest JSON serialization of the remaining columns, so the result is
    deterministic across task retries.
    """
    rank_col = unique_column_name(docs, "rank")
    other_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    tie_break = [F.to_json(F.struct(*other_cols)).desc()] if other_cols else []
    window = Window.partitionBy("doc_id").orderBy(F.desc("text"), *tie_break)
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .repartition("doc_id")
        .withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return scalar(docs, F.sum(F.octet_length("text")), default=0)


class IdRangePartitioner:
    """Partitions document ids into contiguous ranges of about ``range_bytes`` of text.

    Documents are sampled as range boundaries with probability proportional to their size, using a
    hash of the id. Unlike Spark's range partitioning, this is deterministic across runs and
    clusters. If a corpus would exceed ``MAX_RANGES``, the ranges get larger instead.
    """

    def __init__(self, docs: DataFrame, range_bytes: int = RANGE_BYTES):
        sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(range_bytes)) / (
            F.octet_length("text") + 1
        )
        sampled = (
            select_id_and_text(docs)
            .select("doc_id", sample_key.alias("draw"))
            .filter(F.col("draw") < 1)
        )
        # Materializing compacts the sample into few partitions, each limited before collection.
        with Workspace(docs.sparkSession, "id-ranges") as workspace:
            boundaries = (
                workspace.keep(sampled.distinct())
                .orderBy("draw", "doc_id")
                .take(MAX_RANGES)
            )
        self._firsts = np.unique(np.array([row.doc_id for row in boundaries], np.int64))

    def number(self, doc_id: Column | str) -> Column:
        """Return the zero-based index of the range containing ``doc_id``."""
        boundaries = self._firsts

        @F.arrow_udf("long")
        def range_number(ids: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(boundaries, ids.fill_null(0).to_numpy(), "right")
            )

        return range_number(doc_id)
