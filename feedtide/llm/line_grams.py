"""Blocking keys for line deduplication, built from shared n-grams and their frequencies.

There is one n-gram per word, and most occur once. Shuffling and sorting a row for each costs
several times more than packing each into a long and collecting them into one array per *bucket*.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.llm.workspace import Workspace
from feedtide.operators.frames import evaluated_once

# A bucket holds about 2 ** _BUCKET_BITS entries.
_BUCKET_BITS = 17
_BLOCK_BITS = 63 - _BUCKET_BITS
# A blocking key stores its frequency bin in the high bits and a hash in the rest.
_HASH_BITS = _BLOCK_BITS - 6
_FREQUENCY_BIN_RATIO = 1.5
_TEXT_BYTES_PER_TASK = 16 << 20
# Expected count in the sample for an n-gram right at the frequency threshold.
_SAMPLED_TIMES = 10
_MAX_FREQUENT_GRAMS = 100_000


def scaled_partition_conf(
    spark: SparkSession, text_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily scale shuffle partitions to ``text_bytes`` and stop combining input files.

    Collected arrays cannot spill, so partition sizes must not depend on the compression ratio.
    """
    n_partitions = max(
        text_bytes // _TEXT_BYTES_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.files.maxPartitionBytes": _TEXT_BYTES_PER_TASK,
        "spark.sql.files.openCostInBytes": 1 << 30,
    }
    return _override_conf(spark, settings)


def build_blocking_keys(
    lines: DataFrame, ngram_size: int, frequency_threshold: int, workspace: Workspace
) -> DataFrame:
    """Return ``id`` and ``blocks``: a blocking key for each shared n-gram, rarest first.

    N-grams with similar frequency and the same first and last line, such as those of one passage,
    get the same key. Like hash collisions, this only adds candidate pairs.

    N-grams estimated from a sample to occur over ``frequency_threshold`` times are spread across
    buckets to avoid skew, and their counts are approximate. Counts only determine the n-gram order,
    and any order that is consistent across lines is correct.
    """
    totals = lines.agg(F.zeroifnull(F.sum("n_words")), F.zeroifnull(F.max("id")))
    n_words, max_id = totals.first()
    n_buckets = (max(n_words, max_id) >> _BUCKET_BITS) + 1
    id_bits = max_id.bit_length()
    sample_fraction = min(_SAMPLED_TIMES / frequency_threshold, 1.0)
    sample = lines.filter(F.col("digest") <= int(sample_fraction * 2**64) - 2**63 - 1)
    frequent_ngrams = workspace.keep(
        _hash_ngrams(sample, ngram_size, id_bits)
        .groupBy("key")
        .count()
        .filter(F.col("count") > _SAMPLED_TIMES)
        .orderBy(F.desc("count"), "key")
        .limit(_MAX_FREQUENT_GRAMS)
        .select("key", (F.col("count") / sample_fraction).alias("estimate"))
    ).hint("broadcast")

    key = F.col("key")
    line_id = F.col("id")
    is_frequent = F.col("estimate").isNotNull()
    bucket = F.when(is_frequent, -1 - line_id % n_buckets).otherwise(
        F.pmod(key, F.lit(n_buckets))
    )
    by_ngram = (
        _hash_ngrams(lines, ngram_size, id_bits)
        .join(frequent_ngrams, "key", "left")
        .select(bucket.alias("bucket"), "key", line_id.alias("value"))
    )
    frequency_bin = F.floor(
        F.log(_FREQUENCY_BIN_RATIO, F.coalesce("estimate", "count"))
    )
    block_hash = F.when(is_frequent, F.xxhash64(key)).otherwise(
        F.xxhash64("least", "greatest")
    )
    block = F.shiftleft(F.least(frequency_bin, F.lit(63)), _HASH_BITS) + _low_bits(
        block_hash, _HASH_BITS
    )
    # Above this many groups per task, Spark falls back to sort-based aggregation.
    hash_agg_conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 2 * n_buckets + 1
    }
    with _override_conf(lines.sparkSession, hash_agg_conf):
        shared_ngrams = workspace.keep(
            _aggregate_by_key(by_ngram, id_bits, also_single=F.col("bucket") < 0)
            .filter("least < greatest OR bucket < 0")
            .join(frequent_ngrams, "key", "left")
            .select(block.alias("value"), "entries")
            .select("value", F.explode_outer("entries").alias("entry"))
            .select("value", _low_bits(F.col("entry"), id_bits).alias("id"))
        )
        by_line = shared_ngrams.selectExpr(
            f"id % {n_buckets} AS bucket", f"id DIV {n_buckets} AS key", "value"
        )
        line_blocks = _aggregate_by_key(by_line, _BLOCK_BITS, also_single=F.lit(True))
        line_blocks = workspace.keep(
            line_blocks.select(
                (key * n_buckets + F.col("bucket")).alias("id"), "entries"
            )
        )
    blocks = F.transform("entries", lambda entry: _low_bits(entry, _BLOCK_BITS))
    return line_blocks.select("id", blocks.alias("blocks"))


def block_frequency(block: Column | str) -> Column:
    """Return the approximate n-gram frequency encoded in a blocking key."""
    return F.pow(_FREQUENCY_BIN_RATIO, F.shiftright(block, _HASH_BITS) + 0.5)


def _hash_ngrams(lines: DataFrame, ngram_size: int, id_bits: int) -> DataFrame:
    """Return the line ``id`` and hash ``key`` of every n-gram. The hash leaves ``id_bits`` free."""
    starts = lines.select("id", "words", F.posexplode("words").alias("place", "word"))
    next_words = (
        F.get("words", (F.col("place") + n) % F.size("words"))
        for n in range(1, ngram_size)
    )
    return starts.select(
        "id", F.shiftright(F.xxhash64("word", *next_words), id_bits).alias("key")
    )


def _aggregate_by_key(df: DataFrame, value_bits: int, also_single: Column) -> DataFrame:
    """Compute the ``count``, ``least`` and ``greatest`` of ``value`` per ``bucket`` and ``key``.

    The sorted ``entries`` hold the values in their low bits. Keys with a single value are dropped,
    except in buckets where ``also_single`` is true.
    """

    def key_at(index: Column) -> Column:
        return F.shiftright(F.get("sorted", index), value_bits)

    key = F.col("key")
    start = F.col("start")
    end = F.col("end")
    entry = F.shiftleft(key, value_bits).bitwiseOR(F.col("value"))
    # Avoid higher-order functions while the array is in the row: outside codegen it gets copied.
    runs = (
        df.select("bucket", entry.alias("entry"))
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("entry")).alias("sorted"))
        .select("*", F.posexplode("sorted").alias("start", "entry"))
        .withColumns({"key": F.shiftright("entry", value_bits), "end": start})
        .filter(
            (also_single | (key_at(start + 1) == key))
            & ~key_at(start - 1).eqNullSafe(key)
        )
    )
    # Binary search for the key's last entry. Spark arrays hold fewer than 2 ** 28 longs.
    for bit in reversed(range(28)):
        next_end = end + (1 << bit)
        runs = runs.withColumn(
            "end", F.when(key_at(next_end) == key, next_end).otherwise(end)
        )
    return evaluated_once(
        runs,
        count=end - start + 1,
        least=_low_bits(F.col("entry"), value_bits),
        greatest=_low_bits(F.get("sorted", end), value_bits),
    ).select(
        "bucket",
        "key",
        "count",
        "least",
        "greatest",
        F.slice("sorted", start + 1, F.col("count")).alias("entries"),
    )


def _low_bits(value: Column, n_bits: int) -> Column:
    return value.bitwiseAND((1 << n_bits) - 1)


@contextmanager
def _override_conf(
    spark: SparkSession, settings: dict[str, int | bool]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
