"""Detect and redact PII using weak supervision in Spark SQL.

Regex patterns generate candidate spans, and regex, gazetteer and context labeling functions vote on
each one. Expectation-maximisation estimates each function's accuracy from their agreement across
the corpus, and a classifier trained on the resulting labels makes the final prediction.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.llm.corpus import unique_column_name, text_or_empty
from feedtide.llm.pii_labelers import (
    PII_KINDS,
    CANDIDATE_PATTERNS,
    candidate_features,
    is_valid_base_match,
    labeler_votes,
)
from feedtide.llm.weak_labels import WeakClassifier
from feedtide.llm.workspace import Workspace, materialize_shared
from feedtide.operators.frames import evaluated_once

#: Characters of context on each side of a candidate passed to the labeling functions.
CONTEXT_CHARS = 40


def detect_pii(
    docs: DataFrame, min_probability: float = 0.5, output_col: str = "spans"
) -> DataFrame:
    """Add ``output_col``, an array of PII spans (``kind``, ``start``, ``end``, ``is_base``).

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by kind in
    ``PII_KINDS`` order, then by start. Base spans are the leftmost matches for email addresses, IP
    addresses, card numbers and international phone numbers that pass validation; they are always
    included. The classifier adds other spans only if they do not overlap a base span.

    All rows are preserved, including duplicates and null IDs. Null or empty text has no spans.
    """
    with Workspace(docs.sparkSession, "personal-data") as workspace:
        votes = labeler_votes()
        features = candidate_features()
        candidates = workspace.keep(_extract_candidates(docs))
        is_base = F.when(F.col("from_base"), is_valid_base_match()).otherwise(False)
        labeled = candidates.withColumns({**votes, **features, "is_base": is_base})
        labeled = workspace.keep(labeled.drop("match", "before", "after"))
        classifier = WeakClassifier.fit(labeled, PII_KINDS, list(votes), list(features))
        is_predicted = ~F.col("from_base") & (
            classifier.probability() >= min_probability
        )
        spans = materialize_shared(
            _collect_spans_per_row(labeled.filter(F.col("is_base") | is_predicted)),
            "personal-spans",
        )
    join_keys = [
        unique_column_name(docs, "doc_key"),
        unique_column_name(docs, "text_hash"),
    ]
    return (
        docs.drop(output_col)
        .withColumns(dict(zip(join_keys, [_doc_key(), F.xxhash64(text_or_empty())])))
        .join(spans.toDF(*join_keys, output_col), join_keys, "left")
        .withColumn(output_col, F.coalesce(output_col, F.array()))
        .drop(*join_keys)
    )


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in the text with ``<KIND>``, merging overlapping spans."""
    sortable_spans = F.transform(
        spans, lambda span: F.struct(span.start, span.end, span.kind)
    )
    sorted_spans = F.sort_array(
        sortable_spans.cast("array<struct<start: int, end: int, kind: string>>")
    )

    def make_accumulator(prefix: Column, end: Column) -> Column:
        return F.struct(prefix.alias("head"), end.alias("end"))

    def merge_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring(text, acc.end + 1, span.start - acc.end)
        segment = F.when(
            span.start >= acc.end,
            F.format_string("%s<%s>", gap_text, F.upper(span.kind)),
        )
        return make_accumulator(
            F.concat_ws("", acc.head, segment), F.greatest(acc.end, span.end)
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc.head, F.substr(text, acc.end + 1))

    return F.aggregate(
        sorted_spans,
        make_accumulator(F.lit(""), F.lit(0)),
        merge_span,
        append_remainder,
    )


def _doc_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0))


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per pattern ``match``, with its offsets and ``before``/``after`` context.

    Splitting on a pattern gives the gaps between its matches. Offsets are a running sum of gap and
    match lengths, which avoids rescanning the text for each match or shuffling the full text.
    """
    text = F.col("text")
    trigger_cols = {
        spec.trigger: f"trigger_{i}" for i, spec in enumerate(CANDIDATE_PATTERNS)
    }
    texts = docs.select(_doc_key().alias("doc_id"), text_or_empty().alias("text"))
    texts = evaluated_once(
        texts, **{name: text.rlike(trigger) for trigger, name in trigger_cols.items()}
    )
    match_structs = [
        F.struct(
            F.lit(spec.kind).alias("kind"),
            F.lit(spec.is_base).alias("from_base"),
            F.lit(spec.pattern).alias("pattern"),
            F.when(
                F.col(trigger_cols[spec.trigger]),
                F.regexp_extract_all(text, F.lit(spec.pattern), 0),
            ).alias("match"),
        )
        for spec in CANDIDATE_PATTERNS
    ]
    extracted = texts.select("doc_id", "text", F.inline(F.array(*match_structs)))
    extracted = extracted.filter(F.size("match") > 0)
    extracted = evaluated_once(
        extracted, text_hash=F.xxhash64(text), gaps=F.split(text, F.col("pattern"))
    )
    partition_cols = ["doc_id", "text_hash", "kind", "from_base"]
    before = F.slice("gaps", 1, F.size("match")).alias("before")
    after = F.slice("gaps", 2, F.size("match")).alias("after")
    matches = extracted.select(
        *partition_cols, F.posexplode(F.arrays_zip(before, "match", after))
    )
    matches = matches.select(
        *partition_cols,
        "pos",
        "col.match",
        (F.length("col.before") + F.length("col.match")).alias("advance"),
        F.right("col.before", F.lit(CONTEXT_CHARS)).alias("before"),
        F.left("col.after", F.lit(CONTEXT_CHARS)).alias("after"),
    )
    return (
        matches.repartition(*partition_cols)
        .distinct()
        .withColumn(
            "end",
            F.sum("advance").over(Window.partitionBy(*partition_cols).orderBy("pos")),
        )
        .withColumn("start", F.col("end") - F.length("match"))
        .drop("pos", "advance")
    )


def _collect_spans_per_row(spans: DataFrame) -> DataFrame:
    """Group spans by ``doc_id`` and ``text_hash``, dropping predictions that overlap a base span."""
    doc_window = Window.partitionBy("doc_id", "text_hash")
    is_base = F.col("is_base")
    prev_base_end = F.max(F.when(is_base, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_base_start = F.min(F.when(is_base, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = (prev_base_end > F.col("start")) | (next_base_start < F.col("end"))
    span = F.struct("kind", "start", "end", "is_base").alias("span")
    sortable_span = F.struct(
        F.array_position(F.lit(list(PII_KINDS)), F.col("kind")), span
    )
    return (
        spans.withColumn("overlaps", overlaps.eqNullSafe(True))
        .filter("is_base OR NOT overlaps")
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(sortable_span))["span"].alias("spans"))
    )
