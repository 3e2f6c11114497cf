"""Predict from early engagement whether a post will be reposted later."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.clock import MINUTE, add_seconds
from feedtide.functions.text import has_link, hashtags
from feedtide.operators.deliveries import deduplicate_posts
from feedtide.operators.frames import scalar
from feedtide.operators.joins import salted_join
from feedtide.plans.learned.training import is_held_out, report
from feedtide.sources.tables import Tables
from feedtide.storage import Location, checkpointed, new_scratch_location

FAMOUS_FOLLOWERS = 100_000


def extract_early_features(
    deliveries: DataFrame, cutoff_seconds: int = 2 * MINUTE
) -> DataFrame:
    """Return each original post's features at the cutoff and whether it is reposted later."""
    attributes = F.struct(
        F.greatest("author.followers", F.lit(0)).alias("followers"),
        F.col("author.verified").eqNullSafe(True).alias("verified"),
        F.size(hashtags("text")).alias("n_hashtags"),
        has_link("text").alias("has_link"),
    )
    posts = checkpointed(
        deduplicate_posts(
            deliveries, "ts", "reply_to_id", "repost_of_id", attributes.alias("about")
        )
    )
    originals = posts.filter(F.coalesce("reply_to_id", "repost_of_id").isNull())
    targets = F.create_map(F.lit(True), "repost_of_id", F.lit(False), "reply_to_id")
    reactions = posts.select(
        "ts", F.explode(targets).alias("is_repost", "post_id")
    ).dropna()
    cutoffs = originals.select(
        "post_id", add_seconds("ts", cutoff_seconds).alias("cut_off")
    )
    is_early = F.col("ts") < F.col("cut_off")
    is_repost = F.col("is_repost")
    counts = (
        salted_join(reactions, cutoffs, ["post_id"])
        .groupBy("post_id")
        .agg(
            F.count_if(is_early & is_repost).alias("n_early"),
            F.count_if(is_early & ~is_repost).alias("n_replies"),
            F.count_if(~is_early & is_repost).alias("n_later"),
        )
    )
    return (
        originals.select("post_id", "about.*")
        .join(counts, "post_id", "left")
        .fillna(0)
        .withColumns({"reposted_later": F.col("n_later") > 0, "is_test": is_held_out()})
        .drop("n_later")
    )


def _build_feature_columns() -> dict[str, Column]:
    count_cols = ("n_early", "n_replies", "followers", "n_hashtags")
    return {f"log_{name}": F.log1p(name) for name in count_cols} | {
        "is_famous": F.col("followers") >= FAMOUS_FOLLOWERS,
        "verified": F.col("verified"),
        "has_link": F.col("has_link"),
    }


def train_and_predict(deliveries: DataFrame, output_dir: Location) -> DataFrame:
    """Train a logistic regression and return each post's repost probability as ``chance``.

    The model and its test metrics are saved in ``output_dir``. If the training set is empty, no
    model is saved and every probability is 0.5.
    """
    label = F.col("reposted_later").cast("double")
    posts = checkpointed(
        extract_early_features(deliveries).withColumns(
            {**_build_feature_columns(), "label": label}
        )
    )
    training = posts.filter(~F.col("is_test"))
    base_rate = scalar(training, F.avg("label"))
    if base_rate is None:
        predictions = posts.withColumn("chance", F.lit(0.5))
    else:
        assembler = VectorAssembler(
            inputCols=list(_build_feature_columns()), outputCol="features"
        )
        model = Pipeline(stages=[assembler, LogisticRegression(regParam=1e-3)]).fit(
            training
        )
        model.save((output_dir / "model").path)
        predictions = PipelineModel.load((output_dir / "model").path).transform(posts)
        predictions = predictions.withColumn(
            "chance", 1 - vector_to_array("probability")[0]
        )
        report(output_dir, **_compute_metrics(predictions.filter("is_test"), base_rate))
    return predictions.select(
        "post_id", "n_early", "reposted_later", "is_test", "chance"
    )


def _compute_metrics(
    test_predictions: DataFrame, base_rate: float
) -> dict[str, float | None]:
    """Compute ROC AUC and the squared error relative to always predicting ``base_rate``."""
    errors = (
        F.sum((F.col("label") - prediction) ** 2)
        for prediction in (F.col("chance"), base_rate)
    )
    n_classes, relative_error = test_predictions.agg(
        F.count_distinct("label"), F.try_divide(*errors)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="chance", numBins=0)
    return {
        "test_area_under_roc": (
            evaluator.evaluate(test_predictions) if n_classes == 2 else None
        ),
        "test_relative_squared_error": relative_error,
    }


def learned_repost_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each original post's probability of being reposted after its first two minutes."""
    return train_and_predict(
        Tables(spark, data_dir).posts(), new_scratch_location(spark, "repost-model")
    )
