"""Queries that run each operator on its full table in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.llm.chat import render_perspectives
from feedtide.llm.corpus import read_table
from feedtide.llm.decontamination import find_contamination
from feedtide.llm.jaccard_join import JaccardJoin
from feedtide.llm.language_id import LanguageIdentifier, is_held_out
from feedtide.llm.line_dedup import LineDedup
from feedtide.llm.packing import pack_documents
from feedtide.llm.pii import detect_pii
from feedtide.llm.pii_labelers import CANDIDATE_PATTERNS
from feedtide.llm.suffix_dedup import remove_duplicate_substrings
from feedtide.llm.url_filter import ALLOW, BLOCK, apply_url_rules

# URL filter rules for crawled pages, as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# DuckDB SQL equivalent of url_verdicts.
URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parsed AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component at 5-word shingle Jaccard similarity >= 0.75."""
    return JaccardJoin().components(read_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(F.inline(rules_array)).toDF("host", "path", "verdict")
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""
    docs_with_spans = detect_pii(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(spans_col, lambda s: F.concat_ws(":", s.kind, s.start, s.end)),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    return docs_with_spans.withColumn(
        "base", F.filter("spans", lambda span: span.is_base)
    ).select(
        "doc_id",
        *(
            count_base_spans(spec.kind).alias(f"n_{spec.kind}")
            for spec in CANDIDATE_PATTERNS
            if spec.is_base
        ),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective, with its training spans."""
    return render_perspectives(read_table(spark, sf_dir, "conversations"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out set."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = LanguageIdentifier.fit(docs.filter(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the first line of each duplicate cluster and count the lines removed per document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    n_removed = F.size("removed_lines").cast("long").alias("n_lines_removed")
    return LineDedup().dedup(docs).select("doc_id", n_removed, "text")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their minimum edit distance."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
        F.array_min("matches.distance").alias("min_distance"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining text."""
    n_removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_duplicate_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
