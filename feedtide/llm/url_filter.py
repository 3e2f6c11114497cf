"""URL allowlist and blocklist filtering using hashed host and path expressions.

Each URL is expanded into every ``host suffix + path prefix`` that could match a rule. A join on a
four-byte SHA-256 prefix eliminates nearly all of them, and the prefix table is small enough to
broadcast even for millions of rules. Remaining candidates are verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.llm.corpus import text_or_empty
from feedtide.llm.workspace import Workspace, materialize_shared
from feedtide.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and ``verdict`` for each row's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest match takes precedence, with ties going to
    block rules. If nothing matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. All rows are preserved, including duplicates. A rule with a null path matches any path;
    rules with no host or an unknown verdict are ignored.
    """
    url = text_or_empty("url")
    url_parts = {"host": _ascii_lower(F.regexp_extract(url, _URL, 1))}
    url_parts["path"] = F.regexp_extract(url, _URL, 2)
    pages = pages.drop("rule", "verdict").withColumns(url_parts)
    with Workspace(pages.sparkSession, "url-filter") as workspace:
        rules = workspace.keep(_hash_rules(rules))
        prefix = F.substring("digest", 1, prefix_bytes)
        expressions = _hash_url_expressions(
            workspace.keep(pages.select("host", "path").distinct()), rules
        )
        prefixes = rules.select(prefix.alias("prefix")).distinct()
        candidates = lookup_join(
            expressions.withColumn("prefix", prefix),
            workspace.keep(prefixes),
            ["prefix"],
        )
        precedence = F.struct(
            F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
        )
        best_matches = (
            lookup_join(candidates, rules, ["digest"])
            .groupBy("host", "path")
            .agg(F.max(precedence).alias("best"))
            .select("host", "path", "best.rule", "best.verdict")
        )
        best_matches = materialize_shared(best_matches, "url-verdicts")
    pages_with_rules = pages.join(best_matches, ["host", "path"], "left")
    return pages_with_rules.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate and hash valid rules. Conflicting verdicts resolve to block."""
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return (
        valid_rules.groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            text_or_empty("path").alias("path"),
        )
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
        .select(
            _digest(F.concat("host", "path")).alias("digest"),
            F.concat("host", "path").alias("rule"),
            F.when(F.col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
            _count_host_labels("host").alias("n_labels"),
            F.length("path").alias("path_length"),
            F.col("path").endswith("/").alias("is_folder"),
        )
    )


def _hash_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute a ``digest`` per host suffix and path prefix whose depth and length occur in rules.

    Rules totalling n characters have fewer than sqrt(2n) distinct lengths, so there are few
    combinations, which bounds the expansion regardless of URL length.
    """
    depths, folder_lengths, other_lengths = (
        F.lit(sorted(values)).cast("array<int>")
        for values in rules.agg(
            F.collect_set("n_labels"),
            F.collect_set(F.when(F.col("is_folder"), F.col("path_length"))),
            F.collect_set(F.when(~F.col("is_folder"), F.col("path_length"))),
        ).first()
    )
    path = F.col("path")
    lengths = F.array_union(
        F.filter(folder_lengths, lambda length: F.substring(path, length, 1) == "/"),
        F.filter(other_lengths, lambda length: length <= F.length(path)),
    )
    host_suffix = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("depth")
    )
    return (
        urls.withColumn(
            "depth",
            F.explode(F.filter(depths, lambda n: n <= _count_host_labels("host"))),
        )
        .withColumn("length", F.explode(lengths))
        .select(
            "host",
            "path",
            _digest(F.concat(host_suffix, F.left(path, "length"))).alias("digest"),
        )
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _count_host_labels(host_col: str) -> Column:
    return F.regexp_count(host_col, F.lit(r"\.")) + 1


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))
