"""Screen name history for each account (SCD Type 2), with mention counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.text import mentions
from feedtide.operators.deliveries import deduplicate_posts
from feedtide.operators.frames import union_all
from feedtide.operators.running import max_before, sum_before, with_running
from feedtide.sources.tables import Tables
from feedtide.storage import checkpointed, new_scratch_location, materialize

_PERIOD_KEYS = ["user_id", "version"]
_MAX_TIMESTAMP = 1 << 62


def build_name_history(deliveries: DataFrame) -> DataFrame:
    """Return one row per account and screen name validity period, with its mention count.

    A period covers consecutive posts under one name, from its first post to the first post of the
    next period. A mention is attributed to every account that held the name at that time. An
    account's first name is also treated as valid before its first post.
    """
    columns = "user_id", "ts", "author.screen_name", mentions("text").alias("handles")
    posts = checkpointed(deduplicate_posts(deliveries, *columns))
    periods = checkpointed(
        _build_name_periods(
            posts.select("user_id", "ts", "post_id", "screen_name").dropna()
        )
    )
    return periods.join(_count_mentions_per_period(periods, posts), _PERIOD_KEYS)


def _build_name_periods(posts: DataFrame) -> DataFrame:
    previous = max_before(F.struct("ts", "post_id", "screen_name"))
    name_changed = F.col("previous.screen_name") != F.col("screen_name")
    flagged = with_running(posts, ["user_id"], ["ts", "post_id"], previous=previous)
    flagged = flagged.withColumn(
        "renames", F.zeroifnull(name_changed.cast("int"))
    ).drop("previous")
    numbered = with_running(
        flagged, ["user_id"], ["ts", "post_id"], n=sum_before(F.col("renames"))
    )
    version = (F.col("n") + F.col("renames") + 1).cast("int").alias("version")
    periods = checkpointed(
        numbered.groupBy("user_id", version, "screen_name").agg(
            F.min("ts").alias("valid_from"), F.count("*").alias("n_posts")
        )
    )
    period_ends = periods.select("user_id", F.col("version") - 1, "valid_from").toDF(
        *_PERIOD_KEYS, "valid_to"
    )
    return periods.join(period_ends, _PERIOD_KEYS, "left").select(
        *_PERIOD_KEYS, "screen_name", "valid_from", "valid_to", "n_posts"
    )


def _count_mentions_per_period(periods: DataFrame, posts: DataFrame) -> DataFrame:
    """Count mentions per period as the name's running total at its end minus that at its start.

    Period boundaries and mentions are unioned and sorted, avoiding a range join that would fan out
    when many periods share a name.
    """
    start = F.when(F.col("version") > 1, F.unix_micros("valid_from")).otherwise(
        -_MAX_TIMESTAMP
    )
    end = F.coalesce(F.unix_micros("valid_to"), F.lit(_MAX_TIMESTAMP))
    bounds = F.explode(F.create_map(F.lit(-1), start, F.lit(1), end)).alias(
        "sign", "at"
    )
    boundary_events = periods.select(
        *_PERIOD_KEYS, F.lower("screen_name").alias("handle"), bounds
    )
    mention_events = posts.select(
        F.explode("handles").alias("handle"), F.unix_micros("ts").alias("at")
    )
    # Boundary events have a null count, so they sort before mentions with the same timestamp.
    events = union_all(boundary_events, mention_events.groupBy("handle", "at").count())
    sort_keys = ["at", "count", *_PERIOD_KEYS, "sign"]
    return (
        with_running(events, ["handle"], sort_keys, earlier=sum_before(F.col("count")))
        .filter(F.col("sign").isNotNull())
        .groupBy(*_PERIOD_KEYS)
        .agg(F.sum(F.col("sign") * F.col("earlier")).alias("n_mentions"))
    )


def account_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return each account's screen name history with mention counts."""
    return materialize(
        build_name_history(Tables(spark, data_dir).posts()),
        new_scratch_location(spark, "name-history"),
    )
