"""Language identification, with rejection of low-confidence predictions."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.llm.corpus import unique_column_name, text_or_empty
from feedtide.llm.subword_model import (
    SubwordBag,
    SGDConfig,
    SubwordModel,
    hash_subwords,
)
from feedtide.llm.workspace import ship_package

UNDETERMINED = "und"
MAX_EXAMPLES = 4_000
MAX_EXAMPLE_BYTES = 32 << 20
MAX_LANGUAGES = 500

# Every Nth example of each language is held out of SGD training and used for calibration.
_CALIBRATION_INTERVAL = 5
_EXCERPT_WORDS = (1, 2, 4, 8, 16, 32)
_MODEL_SCHEMA = "lang string, logits binary, sharpness double, half_weight double"
_PREDICTION_ARROW_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier and its rejection thresholds.

    A text is rejected if the calibrated probability of its language is below ``min_score``, or if
    the fraction of its subwords seen in training is below ``min_known`` (e.g. an unseen script).
    """

    languages: tuple[str, ...]
    model: SubwordModel | None
    min_score: float = 0.5
    min_known: float = 0.25

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_bytes: int = MAX_EXAMPLE_BYTES,
        descent: SGDConfig = SGDConfig(),
    ) -> LanguageIdentifier:
        """Train on a deterministic sample of the ``text`` and ``lang`` columns.

        The sample has at most ``max_examples`` full texts and about ``max_bytes`` in total, split
        evenly across languages. Rows with a null language or no letters are ignored, and duplicate
        rows count once. If no training data remains, the identifier has no model or languages.

        Training runs in a single executor task, so only the model is collected to the driver.
        """
        ship_package(labelled_docs.sparkSession)
        sample = _sample_training_data(labelled_docs, max_examples, max_bytes).coalesce(
            1
        )
        rows = sample.mapInArrow(
            lambda batches: _train_model(batches, descent), _MODEL_SCHEMA
        ).collect()
        if not rows:
            return cls((), None)
        logits = np.column_stack(
            [np.frombuffer(row.logits, np.float32) for row in rows]
        )
        model = SubwordModel(logits, rows[0].sharpness, rows[0].half_weight)
        return cls(tuple(row.lang for row in rows[:-1]), model)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred``, its probability ``score`` and ``rejected``.

        Predictions use the full text and no other column, and every row is kept. A null text, a
        text without letters, or any text if there is no model, is rejected as ``und`` with score 0.
        """
        pred_col = unique_column_name(docs, "verdict")
        fields = {
            field.name: F.col(pred_col)[field.name] for field in _PREDICTION_ARROW_TYPE
        }
        return (
            docs.withColumn(pred_col, self._verdict(docs))
            .withColumns(fields)
            .drop(pred_col)
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that :meth:`identify` rejects, leaving the rest unchanged."""
        return docs.filter(~self._verdict(docs)["rejected"])

    def judge(self, text: str) -> tuple[str, float, bool]:
        """Classify a single text and return ``(language, score, rejected)``."""
        buckets = hash_subwords(text)
        if self.model is None or not len(buckets):
            return UNDETERMINED, 0.0, True
        label, score, coverage = self.model.predict(buckets)
        return (
            self.languages[label],
            score,
            score < self.min_score or coverage < self.min_known,
        )

    def _verdict(self, docs: DataFrame) -> Column:
        ship_package(docs.sparkSession)
        broadcast = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("lang_pred string, score double, rejected boolean")
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.array(
                [broadcast.value.judge(text.as_py()) for text in texts],
                _PREDICTION_ARROW_TYPE,
            )

        return predict_language(text_or_empty())


def is_held_out() -> Column:
    """Return a predicate selecting a deterministic 25% holdout of documents for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _sample_training_data(
    labelled_docs: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Take a stratified hash sample of distinct ``(lang, text)`` rows, with sort key ``draw``."""
    rows = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    distinct_texts = rows.select(
        "lang", F.xxhash64("text"), F.octet_length("text").alias("size")
    ).distinct()
    totals = (
        distinct_texts.groupBy("lang")
        .agg(F.count("*"), F.sum("size"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    fractions = {
        lang: min(max_examples / n_texts, max_bytes / n_bytes) / len(totals)
        for lang, n_texts, n_bytes in totals
    }
    fraction = F.map_from_arrays(
        F.lit(list(fractions)).cast("array<string>"),
        F.lit(list(fractions.values())).cast("array<double>"),
    )[F.col("lang")]
    uniform = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    sample = (
        rows.withColumn("draw", uniform / fraction).filter(F.col("draw") < 1).distinct()
    )
    return sample.orderBy("draw", "lang").limit(max_examples)


def _train_model(
    batches: Iterator[pa.RecordBatch], descent: SGDConfig
) -> Iterator[pa.RecordBatch]:
    """Train and calibrate a model, yielding a row per logits column. The last has null ``lang``."""
    examples = [
        (lang.as_py(), sort_key.as_py(), _build_subword_bags(text.as_py()))
        for batch in batches
        for lang, sort_key, text in zip(batch["lang"], batch["draw"], batch["text"])
    ]
    if not examples:
        return
    examples.sort(key=itemgetter(0, 1))
    languages, train_set, calibration_set = [], [], []
    for language, language_examples in groupby(examples, itemgetter(0)):
        for index, (_, _, bags) in enumerate(language_examples, 1):
            split = train_set if index % _CALIBRATION_INTERVAL else calibration_set
            split.extend((bag, len(languages)) for bag in bags)
        languages.append(language)
    model = SubwordModel.train(*zip(*train_set), len(languages), descent)
    model = model.calibrated(*zip(*(calibration_set or train_set)))
    scaling = {
        "sharpness": [float(model.sharpness)],
        "half_weight": [float(model.half_weight)],
    }
    for language, logits in zip([*languages, None], model.logits.T):
        lang = pa.array([language], pa.string())
        yield pa.record_batch({"lang": lang, "logits": [logits.tobytes()], **scaling})


def _build_subword_bags(text: str) -> list[SubwordBag]:
    """Build subword bags for the full text and for an excerpt that simulates a short input."""
    words = text.split()
    text_hash = zlib.crc32(text.encode())
    start = text_hash % len(words)
    size = _EXCERPT_WORDS[(text_hash >> 16) % len(_EXCERPT_WORDS)]
    hashed = hash_subwords(text), hash_subwords(" ".join(words[start : start + size]))
    bucket_counts = (
        np.unique(buckets, return_counts=True) for buckets in hashed if len(buckets)
    )
    return [SubwordBag(*np.array(bag, np.int32)) for bag in bucket_counts]
