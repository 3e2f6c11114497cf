"""Totals and top lists over sliding windows.

A 60-second window that slides by 2 seconds holds every row thirty times, and ``F.window`` makes
those copies before it aggregates. Here a key's total is a step function of the window's end: it
rises when a pane enters the window and falls when the pane leaves. Only the steps that can still
reach a top list are expanded to windows, and their number does not grow with the feed's density.

``since`` and ``until`` are epoch seconds: a row counts in windows with ``since <= end < until``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.functions.clock import HOUR, period_end_epoch
from feedtide.operators.ranking import DEFAULT_TOP_K, order_by_count_desc, top_k

SLIDE_SECONDS = 2
LONG_WINDOW_SECONDS = 60
SHORT_WINDOW_SECONDS = 10
# Top lists are worked out for the windows that end within this many seconds together.
RANKING_BLOCK_SECONDS = 20
# Up to this many ends, copying a pane into each of its windows costs less than finding steps.
MAX_SINGLE_PASS_WINDOWS = 4
# The hashtags of one window are ranked in this many shares before their best ones meet.
SHARES = 1_024


def first_window_end(time: Column | str) -> Column:
    """``since`` for a row at ``time``: the end of the first window that holds it."""
    return period_end_epoch(time, SLIDE_SECONDS).alias("since")


def lasting(panes: DataFrame, window_seconds: Column | int) -> DataFrame:
    """Add ``until`` to rows that stay in the window for its whole length."""
    return panes.withColumn("until", F.col("since") + window_seconds)


def steps(spans: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` per key into stretches of windows over which none of them changes.

    Stretches in which the first measure is zero are left out. ``spans`` should be aggregated by
    pane already. Keys are summed an hour at a time, so no task has to sort more than a few rows
    for each pane of an hour, however hot the key and however long the feed.
    """

    def change(at: str, sign: int) -> Column:
        return F.struct(
            F.col(at).alias("since"), *((F.col(m) * sign).alias(m) for m in measures)
        )

    in_time = Window.partitionBy(*keys, "block").orderBy("since")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        cut_into_blocks(spans, HOUR)
        .repartition(*keys, "block")
        .select(
            *keys, "block", F.inline(F.array(change("since", 1), change("until", -1)))
        )
        .select(
            *keys,
            "since",
            F.lead("since").over(in_time).alias("until"),
            *(F.sum(measure).over(so_far).alias(measure) for measure in measures),
        )
        .filter((F.col("since") < F.col("until")) & (F.col(measures[0]) > 0))
    )


def cut_into_blocks(spans: DataFrame, seconds: int) -> DataFrame:
    """One row for each part of a span that lies within one epoch-aligned ``block``.

    A span that ends where it begins has no parts.
    """
    since = F.col("since")
    block = F.col("block")
    length = F.lit(seconds)
    blocks = F.sequence(since - F.pmod(since, length), F.col("until") - 1, length)
    parts = spans.filter(since < F.col("until")).withColumn("block", F.explode(blocks))
    return parts.withColumns(
        {"since": F.greatest(since, block), "until": F.least("until", block + length)}
    )


def explode_windows(spans: DataFrame) -> DataFrame:
    """Replace ``since`` and ``until`` by one row for each ``window_end`` between them."""
    ends = F.sequence("since", F.col("until") - SLIDE_SECONDS, F.lit(SLIDE_SECONDS))
    return (
        spans.withColumn("window_end", F.explode(ends))
        .withColumn("window_end", F.timestamp_seconds("window_end"))
        .drop("since", "until")
    )


def top_k_per_window(
    stretches: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """The first ``k`` keys of every window, with ``window_end`` and ``place``.

    Two cuts drop what cannot place before windows are made. Stretches with the same ends compete in
    the same windows, so only their first ``k`` stay; that bounds the rows of a block of windows.
    And within a block, a stretch is out if ``k`` better ones last through all of it.
    """
    contenders = top_k(stretches, [*group, "since", "until"], order, k).drop("place")
    in_block = Window.partitionBy(*group, "block").orderBy(*order)
    lasts = F.col("until") - F.col("since") == RANKING_BLOCK_SECONDS
    always_ahead = F.count_if(lasts).over(
        in_block.rowsBetween(Window.unboundedPreceding, -1)
    )
    finalists = (
        cut_into_blocks(contenders, RANKING_BLOCK_SECONDS)
        .withColumn("always_ahead", always_ahead)
        .filter(F.col("always_ahead") < k)
        .drop("always_ahead")
    )
    # Grouping by block as well lets this ranking use the partitions of the last.
    return top_k(
        explode_windows(finalists), [*group, "block", "window_end"], order, k
    ).drop("block")


def top_hashtags(
    stretches: DataFrame, group: Sequence[str] = (), k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Each window's most used hashtags, and ``total_tags``: how many different ones it has."""
    alike = stretches.groupBy(*group, "since", "until").count()
    total_tags = F.sum("count").alias("total_tags")
    totals = explode_windows(alike).groupBy(*group, "window_end").agg(total_tags)
    return (
        top_k_per_window(stretches, order_by_count_desc("n", "hashtag"), group, k)
        .join(totals, [*group, "window_end"])
        .select(*group, "window_end", "place", "hashtag", "n", "total_tags")
    )


def top_hashtags_between(
    panes: DataFrame, window_lengths: Sequence[int], after: int, through: int
) -> DataFrame:
    """:func:`top_hashtags` by ``window_seconds``, for the ends between two epoch seconds.

    ``panes`` has ``since``, ``hashtag`` and ``n``. Rows without a hashtag are ignored.
    """
    first, beyond = (
        second - second % SLIDE_SECONDS + SLIDE_SECONDS for second in (after, through)
    )
    spans = (
        panes.dropna()
        .withColumn("window_seconds", F.explode(F.lit(list(window_lengths))))
        .transform(lasting, F.col("window_seconds"))
        .withColumn("since", F.greatest("since", F.lit(first)))
        .withColumn("until", F.least("until", F.lit(beyond)))
        .filter(F.col("since") < F.col("until"))
    )
    if beyond - first <= MAX_SINGLE_PASS_WINDOWS * SLIDE_SECONDS:
        return _top_hashtags_single_pass(spans)
    return top_hashtags(
        steps(spans, ["window_seconds", "hashtag"], ["n"]), ["window_seconds"]
    )


def _top_hashtags_single_pass(spans: DataFrame) -> DataFrame:
    """The same top lists from one pass without a join, for the few windows that are due live."""
    window = ["window_seconds", "window_end"]
    order = order_by_count_desc("n", "hashtag")

    def best(rows: DataFrame, group: Sequence[Column | str], tags: Column) -> DataFrame:
        ranked = Window.partitionBy(*group).orderBy(*order)
        whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        place = F.row_number().over(ranked).alias("place")
        total_tags = F.sum(tags).over(whole).alias("total_tags")
        return rows.select(*window, place, "hashtag", "n", total_tags).filter(
            F.col("place") <= DEFAULT_TOP_K
        )

    counts = (
        explode_windows(spans).groupBy(*window, "hashtag").agg(F.sum("n").alias("n"))
    )
    by_share = best(
        counts, [*window, F.pmod(F.hash("hashtag"), F.lit(SHARES))], F.lit(1)
    )
    return best(by_share, window, F.when(F.col("place") == 1, F.col("total_tags")))
