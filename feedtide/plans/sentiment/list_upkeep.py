"""Publish the lexicon and update stored scores after it changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.text import tokenize_on_spaces
from feedtide.operators.deliveries import deduplicate_posts
from feedtide.operators.joins import broadcast_if_small
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.word_set import WordSet
from feedtide.sinks.keyed_table import CopyOnWriteTable
from feedtide.sources.tables import Tables
from feedtide.storage import Location, checkpointed, new_scratch_location, materialize


class ScoreTable:
    """A persisted table of sentiment scores, keyed by post ID."""

    def __init__(self, location: Location):
        self.table = CopyOnWriteTable(
            location, "post_id BIGINT, score INT", ["post_id"]
        )

    def fill(self, deliveries: DataFrame, lexicon: Lexicon) -> None:
        """Load the initial scores. Does nothing if the table is already populated."""
        self.table.merge(lexicon.scored_posts(deliveries), version=0)

    def rescore(
        self,
        deliveries: DataFrame,
        lexicon: Lexicon,
        changed_words: WordSet | None = None,
    ) -> DataFrame:
        """Upsert the scores that change under ``lexicon`` and return their old and new values.

        If ``changed_words`` is given, only posts containing one of them are scored and shuffled.
        Idempotent: a second call finds no changes and writes nothing.
        """
        if changed_words is None:
            new_scores = lexicon.scored_posts(deliveries)
        else:
            new_scores = _score_posts_containing(changed_words, deliveries, lexicon)
        old_scores = self.table.read().withColumnRenamed("score", "old_score")
        changed = checkpointed(
            old_scores.join(new_scores, "post_id")
            .filter(F.col("score") != F.col("old_score"))
            .select("post_id", "old_score", "score")
        )
        if not changed.isEmpty():
            self.table.merge(changed, self.table.version() + 1)
        return changed.withColumnRenamed("score", "new_score")


def _score_posts_containing(
    words: WordSet, deliveries: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Score the posts whose earliest delivery contains any of ``words``."""
    matching = words.listed(deliveries, tokenize_on_spaces("text"), "found").filter(
        F.size("found") > 0
    )
    scored = broadcast_if_small(checkpointed(lexicon.scored_posts(matching)))
    arrivals = deliveries.select("post_id", "arrived_at").join(
        scored, "post_id", "left_semi"
    )
    return deduplicate_posts(arrivals).join(scored, ["post_id", "arrived_at"])


def word_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the three word lists as one table, with each entry's score contribution."""
    return materialize(
        Tables(spark, data_dir).lexicon().entries,
        new_scratch_location(spark, "lexicon"),
    )


def rescore_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all lexicon edits and return the posts whose stored score changes."""
    tables = Tables(spark, data_dir)
    lexicon = tables.lexicon()
    edits = tables.read("word_edits")
    score_table = ScoreTable(new_scratch_location(spark, "scores"))
    score_table.fill(tables.posts(), lexicon)
    changed_words = WordSet(lexicon.score_changes(edits).select("word").distinct())
    return score_table.rescore(tables.posts(), lexicon.edited(edits), changed_words)
