"""The scalable operators match naive reference implementations."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedtide.operators import hashtags, joins, sliding, word_set
from feedtide.operators.ranking import order_by_count_desc, rank_within_groups, top_k
from feedtide.operators.running import max_before, sum_before, with_running
from feedtide.operators.sampling import sample_per_group
from tests.support.compare import collect_sorted_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows, about a third of which have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50)
    value = F.when(F.col("id") % 7 > 0, F.hash("id") % 20)
    return spark.range(3000, numPartitions=8).withColumns({"key": key, "value": value})


@pytest.mark.parametrize("group", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, group):
    preceding = (
        Window.partitionBy(*group)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sum = F.sum("value").over(preceding)
    running_max = F.max("value").over(preceding)
    expected = skewed.select("*", F.zeroifnull(running_sum), running_max)
    value = F.col("value")
    actual = with_running(
        skewed, group, ["id"], total=sum_before(value), peak=max_before(value)
    )
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(expected)


@pytest.mark.parametrize("k", [3, 1001])
def test_ranking_and_top_k_match_row_number(skewed, k):
    order = order_by_count_desc("value", "id")
    rank = F.row_number().over(Window.partitionBy("key").orderBy(order))
    expected = skewed.withColumn("place", rank)
    assert collect_sorted_tuples(
        rank_within_groups(skewed, ["key"], order)
    ) == collect_sorted_tuples(expected)
    assert collect_sorted_tuples(
        top_k(skewed, ["key"], order, k)
    ) == collect_sorted_tuples(expected.filter(F.col("place") <= k))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 100)
    large_df = skewed.withColumn("key", F.nullif("key", F.lit(2)))
    lookup_rows = [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    lookup_df = spark.createDataFrame(lookup_rows, "key BIGINT, name STRING")
    assert collect_sorted_tuples(joins.find_hot_keys(large_df, ["key"])) == [(0, 11)]
    assert collect_sorted_tuples(
        joins.salted_join(large_df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(large_df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(1600, numPartitions=16).withColumn(
        "id", F.floor(F.col("id") / 2000)
    )
    joined = joins.salted_join(skewed_df, session.range(5), ["id"])
    rows_per_partition = Counter(
        collect_sorted_tuples(joined.select(F.spark_partition_id()))
    )
    assert rows_per_partition.total() == 1600
    assert max(rows_per_partition.values()) <= 500


def test_broadcasts_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    narrow_df = spark.range(10)
    wide_df = narrow_df.select(F.array(F.repeat(F.lit("x"), 200)).alias("words"))
    assert joins.choose_join_strategy(narrow_df) is not joins.salted_join
    assert joins.choose_join_strategy(wide_df) is joins.salted_join
    assert joins.broadcast_if_small(wide_df) is wide_df


@pytest.mark.parametrize("limit", [0, 100])
def test_word_sets_match_verbatim_whether_inlined_or_joined(spark, monkeypatch, limit):
    monkeypatch.setattr(word_set, "MAX_INLINED_WORDS", limit)
    entries = ["it's", "back\\slash", "${env:HOME}", "a\tb", "é", "", "Up", "Up", None]
    words = word_set.WordSet(spark.createDataFrame(zip(entries), "word STRING"))
    tokens = ["up", *entries[:-1], "its"]
    df = spark.createDataFrame(zip([tokens, tokens, []]), "words ARRAY<STRING>")
    actual = words.unlisted(words.listed(df, "words", "on"), "words", "off").drop(
        "words"
    )
    assert words.is_inlined == (limit > 0)
    assert (
        collect_sorted_tuples(actual)
        == [([], [])] + [(entries[:-1], ["up", "its"])] * 2
    )


@pytest.mark.parametrize("window_seconds", [2, 10, 60])
def test_sliding_top_hashtags_match_spark_windows(spark, window_seconds):
    rng = random.Random(0)
    events = [
        (rng.randint(3500, 3700), f"#{int(rng.paretovariate(0.5))}") for _ in range(800)
    ]
    df = spark.createDataFrame(events, "second BIGINT, hashtag STRING")
    event_time = F.timestamp_seconds("second")

    panes = df.groupBy("hashtag", sliding.first_window_end(event_time)).agg(
        F.count("*").alias("n")
    )
    intervals = sliding.steps(
        sliding.lasting(panes, window_seconds), ["hashtag"], ["n"]
    )

    time_windows = F.window(event_time, f"{window_seconds} seconds", "2 seconds")
    counts = df.groupBy(time_windows, "hashtag").count()
    window_spec = Window.partitionBy("window")
    rank = (
        F.row_number()
        .over(window_spec.orderBy(order_by_count_desc("count", "hashtag")))
        .alias("place")
    )
    expected = counts.select(
        "window.end", rank, "hashtag", "count", F.count("*").over(window_spec)
    )
    assert collect_sorted_tuples(
        sliding.top_hashtags(intervals)
    ) == collect_sorted_tuples(expected.filter("place <= 10"))


def test_frequent_pairs_match_brute_force_counts(spark, monkeypatch):
    monkeypatch.setattr(hashtags, "TILE", 3)
    rng = random.Random(0)
    posts = [rng.sample("abcdefghijklmnop", rng.randint(0, 11)) for _ in range(12)]
    posts += [["x", "y"], ["y", "x"], ["x", "z"]]
    tag_counts = Counter(tag for tags in posts for tag in tags)
    pair_counts = Counter(
        pair for tags in posts for pair in itertools.combinations(sorted(tags), 2)
    )
    expected = [
        (a, b, tag_counts[a], tag_counts[b], n)
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]

    tag_sets = hashtags.materialize_hashtag_sets(
        spark.createDataFrame(zip(posts), "hashtags ARRAY<STRING>")
    )
    pairs = hashtags.find_frequent_pairs(tag_sets, 2).select(
        "tag_a", "tag_b", "n_a", "n_b", "n_both"
    )
    assert collect_sorted_tuples(pairs) == sorted(expected)


def test_sample_is_deterministic_uniform_and_correctly_sized(spark):
    df = spark.range(90_010).withColumn("is_large", F.col("id") < 90_000)
    sample, repartitioned_sample = (
        collect_sorted_tuples(
            sample_per_group(input_df, ["is_large"], ["id"], 900).select("id", "n_rows")
        )
        for input_df in (df, df.repartition(3))
    )
    assert sample == repartitioned_sample
    assert Counter(dict(sample).values()) == {90_000: 900, 10: 10}
    bucket_counts = Counter(row_id // 30_000 for row_id, _ in sample)
    assert [bucket_counts[bucket] for bucket in range(3)] == pytest.approx(
        [300] * 3, abs=45
    )


def test_filter_by_keys_pushes_down_separate_range_for_outlier_key(
    spark, tmp_path, capsys
):
    spark.range(-5, 10_000).write.parquet(str(tmp_path / "history"))
    keys = spark.createDataFrame(
        [(-3,), (9_990,), (9_990,), (9_995,), (10_001,)], "id BIGINT"
    )
    actual = joins.filter_by_keys(spark.read.parquet(str(tmp_path / "history")), keys)
    assert collect_sorted_tuples(actual) == [(-3,), (9_990,), (9_995,)]
    actual.explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(id,-3)" in plan and "GreaterThanOrEqual(id,9990)" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("limit", [0, word_set.MAX_INLINED_WORDS])
def test_word_sets_support_streaming_whether_inlined_or_joined(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(word_set, "MAX_INLINED_WORDS", limit)
    (tmp_path / "lines").write_text("a good day\n")
    words = word_set.WordSet(
        spark.createDataFrame([("good",), ("bad",)], "word STRING")
    )
    matches = words.listed(
        spark.readStream.text(str(tmp_path)), F.split("value", " "), "on"
    )
    writer = matches.writeStream.format("memory").queryName(f"listed_{limit}")
    writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_sorted_tuples(spark.table(f"listed_{limit}")) == [
        ("a good day", ["good"])
    ]


@pytest.mark.parametrize(
    "n_ends", [1, sliding.MAX_SINGLE_PASS_WINDOWS, sliding.MAX_SINGLE_PASS_WINDOWS + 1]
)
def test_top_hashtags_match_brute_force_counts_for_few_and_many_windows(
    spark, monkeypatch, n_ends
):
    monkeypatch.setattr(sliding, "SHARES", 3)
    rng = random.Random(2)
    tags = [None, *(f"#{n}" for n in range(80))]
    panes = [
        (2 * rng.randrange(20), rng.choice(tags), rng.randint(1, 3)) for _ in range(600)
    ]
    expected = []
    for length, end in itertools.product((4, 20), range(22, 22 + 2 * n_ends, 2)):
        counts = Counter()
        for since, tag, n in panes:
            if tag and since <= end < since + length:
                counts[tag] += n
        top_ten = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:10]
        expected += [
            (length, end, rank, *entry, len(counts))
            for rank, entry in enumerate(top_ten, 1)
        ]
    panes_df = spark.createDataFrame(panes, "since BIGINT, hashtag STRING, n BIGINT")
    actual = sliding.top_hashtags_between(panes_df, (4, 20), 20, 20 + 2 * n_ends)
    assert collect_sorted_tuples(
        actual.withColumn("window_end", F.unix_seconds("window_end"))
    ) == collect_sorted_tuples(spark.createDataFrame(expected))


def test_empty_interval_produces_no_rows_even_at_block_boundary(spark):
    intervals = spark.createDataFrame(
        [(20, 20), (24, 24), (18, 22)], "since BIGINT, until BIGINT"
    )
    assert collect_sorted_tuples(sliding.cut_into_blocks(intervals, 20)) == [
        (18, 20, 0),
        (20, 22, 20),
    ]
