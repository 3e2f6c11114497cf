"""Reports on the posts each track matches, and suggestions for additional terms."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.clock import HOUR, MINUTE, period_start, period_start_epoch
from feedtide.functions.labels import NEGATIVE, POSITIVE, label_counts
from feedtide.functions.text import english_text, tokenize_for_tracking
from feedtide.operators.deliveries import deduplicate_posts, mask_text_unless
from feedtide.operators.hashtags import each_hashtag
from feedtide.operators.joins import lookup_join
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.ranking import order_by_count_desc, top_k
from feedtide.operators.tracks import Tracks
from feedtide.sources.tables import Tables
from feedtide.storage import checkpointed


def build_sentiment_timeline(
    deliveries: DataFrame, tracks: Tracks, lexicon: Lexicon, recent_minutes: int = 10
) -> DataFrame:
    """Count each track's English posts and their labels per event-time minute.

    ``voice_share`` is the track's share of all English posts in that minute. ``net_recent`` is the
    positive share minus the negative share over the last ``recent_minutes``, including the current one.
    """
    minute = period_start_epoch("ts", MINUTE).alias("minute")
    posts = checkpointed(
        lexicon.labelled_posts(
            tracks.find_terms(deliveries, english_text()), minute, "found"
        ).select("minute", "sentiment", "found")
    )
    rolling_window = (
        Window.partitionBy("track_name")
        .orderBy("minute")
        .rangeBetween(-(recent_minutes - 1) * MINUTE, 0)
    )
    net_positive = F.sum(F.col("n_positive") - F.col("n_negative")).over(rolling_window)
    return (
        tracks.route(posts)
        .groupBy("track_name", "minute")
        .agg(F.count("*").alias("n"), *label_counts(POSITIVE, NEGATIVE))
        .join(posts.groupBy("minute").count(), "minute")
        .select(
            "track_name",
            F.timestamp_seconds("minute").alias("minute_start"),
            "n",
            "n_positive",
            "n_negative",
            (F.col("n") / F.col("count")).alias("voice_share"),
            (net_positive / F.sum("n").over(rolling_window)).alias("net_recent"),
        )
    )


def find_most_polarized_posts(
    deliveries: DataFrame, tracks: Tracks, lexicon: Lexicon
) -> DataFrame:
    """Return the ten most positive and ten most negative posts per track and event-time hour."""
    has_nonzero_score = F.col("score") != 0
    hour = period_start("ts", HOUR).alias("hour_start")
    scored = mask_text_unless(lexicon.score(deliveries), has_nonzero_score)
    posts = deduplicate_posts(scored, hour, "score", "text").filter(has_nonzero_score)
    matches = tracks.route(tracks.find_terms(posts)).select(
        "track_name",
        "hour_start",
        F.signum("score").cast("int").alias("polarity"),
        "post_id",
        "score",
        "text",
    )
    group_cols = ["track_name", "hour_start", "polarity"]
    return top_k(matches, group_cols, [F.abs("score").desc(), "post_id"]).select(
        *group_cols, "place", "post_id", "score", "text"
    )


def suggest_terms(
    deliveries: DataFrame, tracks: Tracks, min_posts: int = 2
) -> DataFrame:
    """For each track, return the top ten hashtags it does not follow, ranked by post overlap.

    ``overlap`` is the Jaccard index, which avoids favouring globally popular hashtags. Hashtags are
    extracted with the tokenizer used for term matching, so each can be added to the track as is.
    """
    hashtag_tokens = F.filter(
        tokenize_for_tracking("text"), lambda token: token.startswith("#")
    )
    candidates = F.array_distinct(hashtag_tokens)
    posts = checkpointed(
        deduplicate_posts(
            tracks.find_terms(deliveries), "found", candidates.alias("hashtags")
        ).select("found", "hashtags")
    )
    matches = tracks.route(posts)
    track_counts = checkpointed(
        matches.groupBy("track_name").agg(F.count("*").alias("n_track"))
    )
    hashtag_counts = (
        each_hashtag(posts).groupBy("hashtag").agg(F.count("*").alias("n_hashtag"))
    )
    cooccurrences = (
        each_hashtag(
            matches.withColumn("hashtags", F.array_except("hashtags", "terms"))
        )
        .groupBy("track_name", "hashtag")
        .agg(F.count("*").alias("n_both"))
        .filter(F.col("n_both") >= min_posts)
    )
    union_size = F.col("n_track") + F.col("n_hashtag") - F.col("n_both")
    overlaps = (
        lookup_join(cooccurrences, track_counts, ["track_name"])
        .join(hashtag_counts, "hashtag")
        .withColumn("overlap", F.col("n_both") / union_size)
    )
    return top_k(
        overlaps, ["track_name"], order_by_count_desc("overlap", "hashtag")
    ).select("track_name", "place", "hashtag", "n_both", "overlap")


def compute_term_yield(deliveries: DataFrame, tracks: Tracks) -> DataFrame:
    """Count each term's matches: in total (``n_posts``) and unique within its track (``n_alone``)."""
    posts = deduplicate_posts(tracks.find_terms(deliveries), "found")
    # Term combinations have low cardinality, so route them instead of individual posts.
    combinations = posts.groupBy("found").count()
    exclusive_count = F.when(F.size("terms") == 1, F.col("count"))
    term_counts = (
        tracks.route(combinations)
        .withColumn("term", F.explode("terms"))
        .groupBy("track_name", "term")
        .agg(F.sum("count").alias("n_posts"), F.sum(exclusive_count).alias("n_alone"))
    )
    return tracks.terms.join(term_counts, ["track_name", "term"], "left").fillna(0)


def track_sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, share of voice and sentiment per track and minute."""
    tables = Tables(spark, data_dir)
    return build_sentiment_timeline(tables.posts(), tables.tracks(), tables.lexicon())


def extreme_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's most positive and most negative posts per hour."""
    tables = Tables(spark, data_dir)
    return find_most_polarized_posts(tables.posts(), tables.tracks(), tables.lexicon())


def track_term_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest hashtags to add to each track."""
    tables = Tables(spark, data_dir)
    return suggest_terms(tables.posts(), tables.tracks())


def track_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match counts for each track's terms, to find unmatched and redundant terms."""
    tables = Tables(spark, data_dir)
    return compute_term_yield(tables.posts(), tables.tracks())
