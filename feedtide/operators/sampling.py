"""Deterministic fixed-size sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.operators.joins import lookup_join
from feedtide.operators.ranking import top_k
from feedtide.storage import checkpointed


def sample_per_group(
    df: DataFrame,
    group: Sequence[str],
    id_cols: Sequence[Column | str],
    sample_size: int,
) -> DataFrame:
    """Sample ``sample_size`` rows per group, uniformly and without replacement.

    The size of each group is added as ``n_rows``. ``id_cols`` must uniquely identify every row,
    including duplicates. They are hashed to a pseudorandom sort key, and the rows with the lowest
    keys are selected. A threshold derived from the group size discards all but slightly more than
    ``sample_size`` rows before any shuffle (based on Meng, ICML 2013).
    """
    group_sizes = checkpointed(df.groupBy(*group).agg(F.count("*").alias("n_rows")))
    sort_key = F.shiftrightunsigned(F.xxhash64(*id_cols), 11) / 2.0**53
    # Oversample so the probability of fewer than sample_size candidates is below 1e-20.
    expected_candidates = sample_size + 10 * math.sqrt(sample_size) + 100
    candidates = lookup_join(
        df.withColumn("ticket", sort_key), group_sizes, group
    ).filter(F.col("ticket") * F.col("n_rows") < expected_candidates)
    return top_k(candidates, group, ["ticket"], sample_size).drop("ticket", "place")
