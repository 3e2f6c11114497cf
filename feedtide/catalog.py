"""Registry of the analyses and jobs that can be run on a data directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedtide.plans.feed.authors import post_author_geo
from feedtide.plans.feed.connections import feed_line_audit, feed_missed_posts
from feedtide.plans.feed.health import (
    approx_lag_quantiles,
    batch_volume,
    feed_quality_report,
)
from feedtide.plans.feed.names import account_name_history
from feedtide.plans.hashtags.campaigns import pushed_hashtags
from feedtide.plans.hashtags.company import (
    hashtag_clusters,
    hashtag_mood_spread,
    hashtag_pairs,
)
from feedtide.plans.hashtags.estimates import (
    approx_hashtag_audience,
    approx_window_totals,
)
from feedtide.plans.hashtags.places import local_trends
from feedtide.plans.hashtags.rising import hashtag_bursts, trending_phrases
from feedtide.plans.hashtags.trends import (
    trending_by_authors,
    trending_spells,
    trending_with_sentiment,
)
from feedtide.plans.hashtags.usage import (
    hashtag_hourly_ranking,
    hashtag_index,
    hashtag_lifecycle,
    hashtag_spellings,
)
from feedtide.plans.learned.automation import (
    learned_automated_accounts,
    trending_without_automated,
)
from feedtide.plans.learned.forecast import learned_track_forecast
from feedtide.plans.learned.reposts import learned_repost_chance
from feedtide.plans.learned.sentiment import learned_sentiment, learned_word_polarity
from feedtide.plans.learned.suggestions import learned_hashtag_suggestions
from feedtide.plans.learned.topics import learned_topics
from feedtide.plans.network.accounts import author_communities, mention_influence
from feedtide.plans.network.cascades import hashtag_cascades
from feedtide.plans.network.conversations import reply_thread_sentiment, repost_reach
from feedtide.plans.network.rings import coordinated_reposters
from feedtide.plans.sentiment.breakdowns import (
    author_sentiment,
    mention_sentiment,
    sentiment_driver_words,
    sentiment_map,
)
from feedtide.plans.sentiment.evaluation import (
    entries_against_ratings,
    labels_against_ratings,
    scorer_agreement,
    word_list_coverage,
)
from feedtide.plans.sentiment.list_upkeep import rescore_after_edits, word_list_load
from feedtide.plans.sentiment.loads import sentiment_table_merge
from feedtide.plans.sentiment.posts import (
    clean_words,
    post_labels,
    post_scores,
    strict_words,
)
from feedtide.plans.sentiment.samples import approx_label_shares
from feedtide.plans.tracks.cohorts import track_audience_cohorts
from feedtide.plans.tracks.reports import (
    extreme_posts,
    track_sentiment_timeline,
    track_term_suggestions,
    track_term_yield,
)
from feedtide.streaming.programs.capture import english_capture_job, gapped_hashtags_job
from feedtide.streaming.programs.clocked import clocked_windows_job
from feedtide.streaming.programs.monitor import sentiment_monitor_job
from feedtide.streaming.programs.publish import publish_posts_job
from feedtide.streaming.programs.scores import (
    console_scores_job,
    console_transcript_job,
    tracked_scores_job,
)
from feedtide.streaming.programs.shared import shared_feed_job
from feedtide.streaming.programs.trending import (
    trending_hashtags_job,
    trending_report_job,
)
from feedtide.streaming.signals.floods import stream_flood_alerts
from feedtide.streaming.signals.hashtags import (
    approx_heavy_hashtags,
    stream_hashtag_sessions,
    stream_hashtag_totals,
)
from feedtide.streaming.signals.live_scores import stream_live_word_lists
from feedtide.streaming.signals.moods import stream_mood_alarms
from feedtide.streaming.signals.replies import stream_reply_pairs
from feedtide.streaming.signals.writing_time import (
    stream_closed_trends,
    stream_late_sentiment,
)
from feedtide.streaming.upkeep.archive import archive_apply_deletes, post_archive_upsert
from feedtide.streaming.upkeep.ingest import feed_ingest
from feedtide.streaming.upkeep.profiles import author_profile_upsert
from feedtide.streaming.upkeep.raw_counts import raw_feed_counts_job
from feedtide.streaming.upkeep.redeliveries import stream_drop_redeliveries
from feedtide.streaming.upkeep.routing import track_routing

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        account_name_history,
        approx_hashtag_audience,
        approx_heavy_hashtags,
        approx_label_shares,
        approx_lag_quantiles,
        approx_window_totals,
        archive_apply_deletes,
        author_communities,
        author_profile_upsert,
        author_sentiment,
        batch_volume,
        clean_words,
        clocked_windows_job,
        console_scores_job,
        console_transcript_job,
        coordinated_reposters,
        english_capture_job,
        entries_against_ratings,
        extreme_posts,
        feed_ingest,
        feed_line_audit,
        feed_missed_posts,
        feed_quality_report,
        gapped_hashtags_job,
        hashtag_bursts,
        hashtag_cascades,
        hashtag_clusters,
        hashtag_hourly_ranking,
        hashtag_index,
        hashtag_lifecycle,
        hashtag_mood_spread,
        hashtag_pairs,
        hashtag_spellings,
        labels_against_ratings,
        learned_automated_accounts,
        learned_hashtag_suggestions,
        learned_repost_chance,
        learned_sentiment,
        learned_topics,
        learned_track_forecast,
        learned_word_polarity,
        local_trends,
        mention_influence,
        mention_sentiment,
        post_archive_upsert,
        post_author_geo,
        post_labels,
        post_scores,
        publish_posts_job,
        pushed_hashtags,
        raw_feed_counts_job,
        reply_thread_sentiment,
        repost_reach,
        rescore_after_edits,
        scorer_agreement,
        sentiment_driver_words,
        sentiment_map,
        sentiment_monitor_job,
        sentiment_table_merge,
        shared_feed_job,
        stream_closed_trends,
        stream_drop_redeliveries,
        stream_flood_alerts,
        stream_hashtag_sessions,
        stream_hashtag_totals,
        stream_late_sentiment,
        stream_live_word_lists,
        stream_mood_alarms,
        stream_reply_pairs,
        strict_words,
        track_audience_cohorts,
        track_routing,
        track_sentiment_timeline,
        track_term_suggestions,
        track_term_yield,
        tracked_scores_job,
        trending_by_authors,
        trending_hashtags_job,
        trending_phrases,
        trending_report_job,
        trending_spells,
        trending_with_sentiment,
        trending_without_automated,
        word_list_coverage,
        word_list_load,
    )
}
