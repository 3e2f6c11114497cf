"""The sliding top ten hashtags by distinct authors match brute-force counts per window."""

from pyspark.sql import functions as F

from feedtide.plans.hashtags.trends import top_by_authors
from tests.support.compare import collect_sorted_tuples
from tests.support.feeds import START, make_df, make_post


def test_author_is_counted_once_per_window_across_hour_boundary(spark):
    hour_boundary = 1800
    events = [(hour_boundary + offset, 1) for offset in (-40, -20, -1, 10)] + [
        (hour_boundary - 5, 2)
    ]
    posts = [
        make_post(n, second, "#tag", user_id=user)
        for n, (second, user) in enumerate(events)
    ]
    expected = [
        (end, 1, "#tag", len(set(users)), len(users))
        for end in range(hour_boundary - 60, hour_boundary + 120, 2)
        if (users := [user for second, user in events if end - 60 <= second < end])
    ]
    end_offset = F.unix_seconds("window_end") - int(START.timestamp())
    assert (
        collect_sorted_tuples(
            top_by_authors(make_df(spark, posts)).withColumn("window_end", end_offset)
        )
        == expected
    )
