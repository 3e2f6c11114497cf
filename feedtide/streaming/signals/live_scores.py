"""Streaming sentiment scoring with live lexicon updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.text import tokenize_on_spaces
from feedtide.operators.frames import union_all
from feedtide.operators.joins import lookup_join, salted_join
from feedtide.operators.lexicon import Lexicon
from feedtide.operators.word_set import WordSet
from feedtide.sinks.batch_folders import BatchFolderSink
from feedtide.sources.tables import Tables, read_table
from feedtide.storage import Location, cached
from feedtide.streaming.job import JobFolders, StreamJob

_DELIVERY_KEYS = ["post_id", "arrived_at"]


class LiveScoresJob(StreamJob):
    """Appends non-neutral deliveries to ``scores``, using the lexicon as of their arrival time.

    ``lexicon`` is the base lexicon, before any edits. The Parquet table at ``edits`` is reloaded
    for each micro-batch, so edits take effect without a restart. Every post is scored against the
    base lexicon; only posts containing an edited word are shuffled to adjust their score.
    """

    interval = 10
    columns = (*_DELIVERY_KEYS, "text")

    def __init__(self, folders: JobFolders, lexicon: Lexicon, edits: Location):
        super().__init__(folders)
        self._lexicon = lexicon
        self._edits = edits
        self.scores = BatchFolderSink(
            folders.output / "scores", "post_id BIGINT, arrived_at TIMESTAMP, score INT"
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        edits = read_table(self._edits.spark, "word_edits", self._edits.path)
        with cached(self._lexicon.score_changes(edits)) as score_deltas:
            edited_words = WordSet(score_deltas.select("word"))
            base_scores = self._lexicon.score(batch)
            with_edited_words = edited_words.listed(
                base_scores, tokenize_on_spaces("text"), "edited"
            )
            with cached(with_edited_words.drop("text")) as scored_posts:
                has_edited_words = F.size("edited") > 0
                adjusted_scores = _apply_lexicon_changes(
                    scored_posts.filter(has_edited_words), score_deltas
                )
                scores = union_all(
                    scored_posts.filter(~has_edited_words), adjusted_scores
                )
                self.scores.write(scores.filter(F.col("score") != 0), batch_id)

    def result(self) -> DataFrame:
        return self.scores.read()


def _apply_lexicon_changes(
    scored_posts: DataFrame, score_deltas: DataFrame
) -> DataFrame:
    """Adjust each post's score by the deltas of its ``edited`` words, as of its arrival time."""
    words = scored_posts.distinct().select(
        *_DELIVERY_KEYS, F.explode("edited").alias("word")
    )
    adjustments = (
        lookup_join(words, score_deltas, ["word"])
        .filter(F.col("edited_at") <= F.col("arrived_at"))
        .groupBy(*_DELIVERY_KEYS)
        .agg(F.sum("change").alias("change"))
    )
    return salted_join(scored_posts, adjustments, _DELIVERY_KEYS, "left").withColumn(
        "score", F.col("score") + F.zeroifnull("change")
    )


def stream_live_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through :class:`LiveScoresJob` and return its scores."""
    tables = Tables(spark, data_dir)
    folders = JobFolders.in_scratch(spark)
    job = LiveScoresJob(folders, tables.lexicon(), tables.location("word_edits"))
    return job.finish(tables.stream("posts"))
