"""Exact and near-duplicate line removal across a corpus.

Implemented entirely in Spark SQL, as a similarity join with prefix filtering on word n-grams. The
n-grams wrap around the end of a line, so one starts at every word. An edit changes only the n-grams
it overlaps, which bounds how many can differ between similar lines. If each line's *prefix* holds a
few more n-grams than that bound, rarest first, the prefixes of two similar lines both contain their
rarest shared n-grams. Lines with the same n-gram in their prefix form a *block*, and comparing
lines that share enough blocks yields no false negatives.

Each large block has a *pivot* line, and all blocks with the same pivot form a *pivot group*. Lines
that share a long passage co-occur in many blocks, but are compared only once per pivot group, and
not at all once they are known to be in the same connected component.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.llm.corpus import (
    select_id_and_text,
    deduplicate_by_doc_id,
    total_bytes,
    unique_column_name,
    text_or_empty,
)
from feedtide.llm.line_grams import (
    block_frequency,
    scaled_partition_conf,
    build_blocking_keys,
)
from feedtide.llm.workspace import Workspace, materialize_shared
from feedtide.operators.forests import connected_components
from feedtide.operators.frames import evaluated_once, scalar, union_all
from feedtide.operators.joins import (
    broadcast_if_small,
    is_small,
    choose_iterative_join_strategy,
    lookup_join,
)

_WORD = r"[\p{L}\p{M}\p{N}]+"

# Cap on the required prefix overlap. Lines rarely share this many n-grams by chance.
_MAX_COMPARISONS = 3
# Up to this block size, comparing all pairs is cheaper than using a pivot.
_SMALL_BLOCK_LINES = 8
# When sizing salt buckets, a long line counts as several lines of this many words.
_TYPICAL_LINE_WORDS = 50
# The probe count per pivot group grows quickly, because each pass launches many small jobs.
_INITIAL_PROBES = 16
_PROBE_GROWTH = 256
# Encoded lines are joined several times in each pass, and their broadcasts add up.
_SYMBOL_COPIES = 16

_MEMBER_COLUMNS = ("id", "n_words", "n_meetings", "times")
_SKETCH_COLUMNS = tuple(f"sketch_{i}" for i in range(12))
_HEAVY_SKETCH_COLUMNS = tuple(f"heavy_{i}" for i in range(len(_SKETCH_COLUMNS)))
_SKETCHED_LINE_COLUMNS = (
    "id",
    "n_words",
    "root",
    "weight",
    *_SKETCH_COLUMNS,
    *_HEAVY_SKETCH_COLUMNS,
)
_SALTED_JOIN_KEYS = ["partner", "lane"]


@dataclass(frozen=True)
class LineDedup:
    """Deduplicates lines, keeping the first of each connected component by ``doc_id`` and position.

    Each line is normalized to its lowercase words, where a word is a run of letters and digits.
    Lines are connected if their normalized forms are equal, or if their word-level edit distance is
    at most ``1 - min_similarity`` times the longer line's word count.

    ``lane_lines`` bounds how much of one pivot group a task handles and does not affect results.
    The session's partitioning settings are overridden while n-grams are counted, then restored.

    Text is split on line feeds. Lines without words are always kept, and a null text stays null.
    Rows with a null id are dropped; for duplicate ids, only the row with the greatest text is kept,
    with ties broken as in :func:`deduplicate_by_doc_id`.
    """

    min_similarity: float = 0.8
    lane_lines: int = 1_000

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    def dedup(self, docs: DataFrame, removed_col: str = "removed_lines") -> DataFrame:
        """Remove duplicate lines from ``text`` and record their line numbers in ``removed_col``."""
        lines_col = unique_column_name(docs, "lines")
        first_lines_col = unique_column_name(docs, "first_lines")
        line_numbers = F.sequence(F.lit(0), F.size(lines_col) - 1)
        candidates = F.array_except(
            line_numbers, F.coalesce(first_lines_col, F.array())
        )
        removed = F.filter(
            candidates, lambda i: F.lower(F.get(lines_col, i)).rlike(_WORD)
        )
        retained = F.transform(
            F.array_except(line_numbers, removed_col), lambda i: F.get(lines_col, i)
        )
        deduped_text = F.when(
            F.size(removed_col) > 0, F.array_join(retained, "\n")
        ).otherwise(F.col("text"))
        docs = docs.drop(removed_col).filter(F.col("doc_id").isNotNull())
        if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
            docs = deduplicate_by_doc_id(docs)
        return (
            docs.join(
                self._first_lines(docs).toDF("doc_id", first_lines_col),
                "doc_id",
                "left",
            )
            .withColumn(lines_col, F.split(text_or_empty(), "\n"))
            .withColumn(removed_col, removed)
            .withColumn("text", deduped_text)
            .drop(lines_col, first_lines_col)
        )

    def drop_repeated_lines(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from ``text`` and drop documents that lose all their words."""
        removed_col = unique_column_name(docs, "removed_lines")
        has_word = F.col("text").rlike(r"[\p{L}\p{M}\p{N}]")
        deduped_docs = evaluated_once(
            self.dedup(docs, removed_col),
            text=F.col("text"),
            **{removed_col: F.col(removed_col)},
        )
        return deduped_docs.filter((F.size(removed_col) == 0) | has_word).to(
            docs.schema.toNullable()
        )

    def _first_lines(self, docs: DataFrame) -> DataFrame:
        """Return, per ``doc_id``, the numbers of the lines that come first in their component."""
        spark = docs.sparkSession
        texts = select_id_and_text(docs)
        with Workspace(spark, "line-dedup") as workspace:
            with Workspace(spark, "grams") as ngram_workspace:
                with scaled_partition_conf(spark, total_bytes(texts)):
                    lines = _assign_contiguous_ids(
                        workspace.keep(_distinct_normalized_lines(texts))
                    )
                    eligible_lines = lines.filter(
                        self._allowed_edits(F.col("n_words") + 1) > 0
                    )
                    blocking_keys = build_blocking_keys(
                        eligible_lines,
                        self._gram_words,
                        self.lane_lines,
                        ngram_workspace,
                    )
                members = self._meeting(
                    ngram_workspace.keep(self._listed(eligible_lines, blocking_keys)),
                    workspace,
                )
            near_duplicates = self._variants(members, eligible_lines, workspace)
            first_lines = lines.join(near_duplicates, "first", "left_anti").groupBy(
                "first.doc_id"
            )
            return materialize_shared(
                first_lines.agg(F.collect_list("first.number").alias("numbers")),
                "lines",
            )

    @property
    def _gram_words(self) -> int:
        """The n-gram size. Longer is more selective, but one must survive the allowed edits."""
        sizes = (
            size for size in (2, 3, 4) if size * (1 - self.min_similarity) < 1 - 1e-6
        )
        return max(sizes, default=1)

    def _shared_grams(self, n_words: Column) -> Column:
        """Return the minimum number of n-grams a similar line must share, always at least one.

        An insertion changes one n-gram fewer than other edits, but can raise the edit budget.
        """
        ngram_size = self._gram_words
        n_changed = (
            ngram_size * self._allowed_edits(n_words + n) - n for n in range(ngram_size)
        )
        return n_words - F.greatest(F.lit(0), *n_changed)

    def _listed(self, lines: DataFrame, blocking_keys: DataFrame) -> DataFrame:
        """Return each ``block`` in a line's prefix, with its occurrence count as ``times``.

        N-grams unique to a line are its rarest. They take up prefix slots but yield no candidates.
        ``n_own`` counts them, plus the inverse frequency of each of the line's shared n-grams.
        """
        min_shared = self._shared_grams(F.col("n_words"))
        min_overlap = F.least(F.ceil(min_shared / 2), F.lit(_MAX_COMPARISONS))
        n_shared = F.size("blocks")
        n_unique = (F.col("n_words") - n_shared).cast("double")
        uniqueness = F.aggregate(
            "blocks", n_unique, lambda acc, block: acc + 1 / block_frequency(block)
        )
        prefix_blocks = F.slice(
            "blocks", 1, (n_shared - min_shared + min_overlap).cast("int")
        )
        line_cols = ["id", "n_words", "n_meetings", "n_own"]
        return (
            blocking_keys.join(lines.select("id", "n_words").hint("shuffle_hash"), "id")
            .filter(n_shared >= min_shared)
            .withColumns({"n_meetings": min_overlap, "n_own": F.floor(uniqueness)})
            .select(*line_cols, F.explode(prefix_blocks).alias("block"))
            .groupBy(*line_cols, "block")
            .agg(F.count("*").alias("times"))
        )

    def _meeting(self, prefix_blocks: DataFrame, workspace: Workspace) -> DataFrame:
        """Return the members of each multi-line ``block``, its ``count`` and, if large, ``pivot``.

        The pivot is the member with the lowest ``n_own``, such as the original among edited copies.
        """
        pivot = F.when(
            F.count("*") > _SMALL_BLOCK_LINES, F.min(F.struct("n_own", "id", "n_words"))
        )
        blocks = prefix_blocks.groupBy("block").agg(
            F.count("*").alias("count"), pivot.alias("pivot")
        )
        return workspace.keep(
            prefix_blocks.join(workspace.keep(blocks.filter("count > 1")), "block")
        )

    def _variants(
        self, members: DataFrame, lines: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return the ``first`` occurrence of each normalized line connected to an earlier one.

        Comparing all pairs in small blocks, and each pivot group member with its pivot, finds most
        near-duplicates. Any two similar lines still unconnected after that share a pivot group.

        Each pass compares some *probe* lines with the rest of their group, then removes them from
        it. The first few probes connect most similar lines, so later passes skip those pairs.
        """
        pivot_cols = F.col("pivot.id").alias("partner"), self._fits("pivot.").alias(
            "fits"
        )
        pivot_pairs = workspace.keep(
            members.filter("id <> pivot.id").select("id", *pivot_cols).distinct()
        )
        pivot_candidates = pivot_pairs.filter("fits").drop("fits")
        pairs = workspace.keep(
            self._among_few(members).union(pivot_candidates).distinct()
        )
        candidate_ids = union_all(pairs, pivot_pairs).select(
            F.explode(F.array("id", "partner")).alias("id")
        )
        candidate_lines = workspace.keep(
            _filter_lines_by_id(lines, candidate_ids, workspace)
        )
        roots = workspace.keep(
            connected_components(workspace.keep(self._verified(pairs, candidate_lines)))
        )
        pivot_groups = self._crowds(pivot_pairs, roots, candidate_lines, workspace)
        merges, n_probes = [roots], _INITIAL_PROBES
        while not (
            unmerged := workspace.keep(_find_unmerged_blocks(pivot_groups))
        ).isEmpty():
            salted = self._in_lanes(
                lookup_join(pivot_groups, unmerged, ["partner"]), n_probes, workspace
            )
            new_edges = workspace.keep(
                self._bridges(salted, candidate_lines, workspace)
            )
            pivot_groups = salted.filter("NOT is_probe").select(
                "partner", *_SKETCHED_LINE_COLUMNS
            )
            if not new_edges.isEmpty():
                merges.append(workspace.keep(connected_components(new_edges)))
                pivot_groups = workspace.keep(_update_roots(pivot_groups, merges[-1]))
            n_probes *= _PROBE_GROWTH
        return union_all(*merges).select(F.col("node").alias("first"))

    def _among_few(self, members: DataFrame) -> DataFrame:
        """Return candidate ``(id, partner)`` pairs that share enough blocks without a pivot."""
        small_blocks = members.filter("pivot IS NULL").select("block", *_MEMBER_COLUMNS)
        min_overlap = F.min(F.least("n_meetings", "other.n_meetings"))
        return (
            small_blocks.join(
                small_blocks.select(
                    "block", F.struct(*_MEMBER_COLUMNS).alias("other")
                ).hint("merge"),
                "block",
            )
            .filter((F.col("id") < F.col("other.id")) & self._fits("other."))
            .groupBy("id", F.col("other.id").alias("partner"))
            .agg(
                (F.sum(F.least("times", "other.times")) >= min_overlap).alias(
                    "meet_enough"
                )
            )
            .filter("meet_enough")
            .select("id", "partner")
        )

    def _crowds(
        self,
        pivot_pairs: DataFrame,
        roots: DataFrame,
        candidate_lines: DataFrame,
        workspace: Workspace,
    ) -> DataFrame:
        """Return the members, with sketches, of pivot groups that span multiple components.

        ``partner`` is the pivot, and ``root`` the earliest line that a member is connected to.
        """
        lines = _update_roots(
            candidate_lines.select("id", "n_words", F.col("first").alias("root")), roots
        )
        members = workspace.keep(
            pivot_pairs.drop("fits").join(lines.hint("merge"), "id")
        )
        unmerged = lookup_join(
            members, workspace.keep(_find_unmerged_blocks(members)), ["partner"]
        )
        return workspace.keep(
            unmerged.join(
                self._loners(unmerged, candidate_lines), ["partner", "id"], "left_anti"
            )
            .join(
                _build_sketches(
                    _filter_lines_by_id(candidate_lines, unmerged, workspace)
                ).hint("merge"),
                "id",
            )
            .select("partner", *_SKETCHED_LINE_COLUMNS)
        )

    def _in_lanes(
        self, members: DataFrame, n_probes: int, workspace: Workspace
    ) -> DataFrame:
        """Assign each member a salt bucket (``lane``) and flag about ``n_probes`` probes per group.

        Probes are sampled from outside the group's largest component. Lines in a bucket have
        similar lengths, and each large component (``family``) gets dedicated buckets.
        """
        component_keys = ["partner", "root"]
        large_components = workspace.keep(
            members.groupBy(component_keys)
            .count()
            .filter(F.col("count") > _SMALL_BLOCK_LINES)
        )
        large_component_root = F.when(F.col("count").isNotNull(), F.col("root")).alias(
            "family"
        )
        length_band = F.floor(F.log(1 / self.min_similarity, "n_words")).alias("band")
        section_key = F.struct(large_component_root, length_band)
        keyed_members = lookup_join(
            members, large_components, component_keys, "left"
        ).withColumn("section", section_key)
        n_lines = F.greatest(F.count("*"), F.sum("n_words") / _TYPICAL_LINE_WORDS)
        n_salts = F.ceil(n_lines / self.lane_lines).alias("n_lanes")
        salt_counts = workspace.keep(
            keyed_members.groupBy("partner", "section").agg(n_salts)
        )
        salt = F.pmod(F.xxhash64("id"), F.col("n_lanes")).alias("number")
        sample_key = F.pmod(F.xxhash64("id", F.lit(n_probes)), F.col("n_strays"))
        return workspace.keep(
            lookup_join(keyed_members, salt_counts, ["partner", "section"]).select(
                "partner",
                F.struct("section.family", "section.band", salt).alias("lane"),
                ((F.col("root") != F.col("main_root")) & (sample_key < n_probes)).alias(
                    "is_probe"
                ),
                *_SKETCHED_LINE_COLUMNS,
            )
        )

    def _visits(self, members: DataFrame) -> DataFrame:
        """Replicate each probe to its group's length-compatible buckets, except its component's."""
        length_bounds = F.min("n_words").alias("least"), F.max("n_words").alias("most")
        probes = members.filter("is_probe").select(
            "partner",
            *(F.col(name).alias(f"probe_{name}") for name in _SKETCHED_LINE_COLUMNS),
        )
        return (
            probes.join(
                members.groupBy(_SALTED_JOIN_KEYS).agg(*length_bounds), "partner"
            )
            .withColumn(
                "n_words", F.greatest("least", F.least("most", "probe_n_words"))
            )
            .filter(
                self._fits("probe_")
                & ~F.col("lane.family").eqNullSafe(F.col("probe_root"))
            )
            .select("lane", *probes.columns)
        )

    def _bridges(
        self, members: DataFrame, candidate_lines: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return edges ``(a, b)`` between the roots of probes and similar members of their group.

        Sketches prefilter each salt bucket, so only lines with a possible match are encoded. Edit
        distance is checked in the join condition, so non-matching pairs are never shuffled or
        stored. A large component's buckets use a semi join, so a probe stops at its first match.
        """
        candidate_conditions = [
            *(
                F.col(f"members.{key}") == F.col(f"probes.{key}")
                for key in _SALTED_JOIN_KEYS
            ),
            ~F.col("is_probe") | (F.col("id") < F.col("probe_id")),
            self._fits("probe_"),
            self._lacks_few_words("probe_", ""),
            self._lacks_few_words("", "probe_"),
            F.col("root") != F.col("probe_root"),
        ]
        # Small partitions can still need many comparisons, so AQE must not coalesce them by size.
        n_partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        members, probes = members.alias("members"), self._visits(members).alias(
            "probes"
        )
        probes = workspace.keep(
            probes.join(members.hint("merge"), candidate_conditions, "left_semi")
        )
        if probes.isEmpty():
            return probes.select(
                F.col("lane.family").alias("a"), F.col("probe_root").alias("b")
            )
        members = members.join(
            probes.alias("probes").hint("merge"), candidate_conditions, "left_semi"
        )
        members = workspace.keep(members)
        lines = _filter_lines_by_id(
            candidate_lines,
            members.select("id").union(probes.select("probe_id")),
            workspace,
        )
        symbols = workspace.keep(
            lines.select("id", _encode_words_as_chars(F.col("words")).alias("symbols"))
        )
        symbols = symbols.hint(
            "broadcast" if is_small(symbols, _SYMBOL_COPIES) else "merge"
        )

        def join_symbols(df: DataFrame, prefix: str) -> DataFrame:
            renamed = symbols.toDF(f"{prefix}id", f"{prefix}symbols")
            return (
                df.join(renamed, f"{prefix}id")
                .repartition(n_partitions, *_SALTED_JOIN_KEYS)
                .hint("merge")
            )

        members = join_symbols(members, "").alias("members")
        probes = join_symbols(probes, "probe_").alias("probes")
        max_edits = self._allowed_edits(F.greatest("n_words", "probe_n_words"))
        match_conditions = [
            *candidate_conditions,
            _within(F.col("symbols"), F.col("probe_symbols"), max_edits),
        ]
        component_matches = probes.filter("lane.family IS NOT NULL").join(
            members, match_conditions, "left_semi"
        )
        other_matches = members.filter("lane.family IS NULL").join(
            probes, match_conditions
        )
        return (
            component_matches.select("lane.family", "probe_root")
            .union(other_matches.select("root", "probe_root"))
            .toDF("a", "b")
        )

    def _lacks_few_words(self, prefix: str, other_prefix: str) -> Column:
        """Return false if sketches show that a line's unmatched words exceed its edit budget.

        ``prefix`` and ``other_prefix`` are the column name prefixes of the two lines.
        """

        def count_missing_bits(sketch_cols: tuple[str, ...]) -> Column:
            absent_masks = (
                F.bitwise_not(other_prefix + name) for name in _SKETCH_COLUMNS
            )
            missing_bits = (
                F.col(prefix + name).bitwiseAND(mask)
                for name, mask in zip(sketch_cols, absent_masks)
            )
            return sum(map(F.bit_count, missing_bits))

        max_edits = self._allowed_edits(F.col(f"{prefix}n_words"))
        return (
            count_missing_bits(_HEAVY_SKETCH_COLUMNS) * F.col(f"{prefix}weight")
            <= max_edits
        ) & (count_missing_bits(_SKETCH_COLUMNS) <= max_edits)

    def _fits(self, prefix: str) -> Column:
        """Check that ``n_words`` and ``{prefix}n_words`` differ by at most the edit budget."""
        length = F.col("n_words")
        other_length = F.col(f"{prefix}n_words")
        return F.abs(length - other_length) <= self._allowed_edits(
            F.greatest(length, other_length)
        )

    def _verified(self, pairs: DataFrame, candidate_lines: DataFrame) -> DataFrame:
        """Verify candidate ``(id, partner)`` pairs and return the matches as edges ``(a, b)``.

        The edit distance is at least the number of missing words and at most the number of
        mismatched positions. It is computed only if the edit budget lies between these bounds.
        """
        line_words = candidate_lines.select("id", "first", "words").hint("merge")
        left, right = F.col("left"), F.col("right")
        max_edits = self._allowed_edits(F.greatest(F.size(left), F.size(right)))
        n_mismatches = F.size(
            F.array_remove(F.zip_with(left, right, lambda a, b: a == b), True)
        )
        n_missing = F.size(F.filter(left, lambda word: F.array_contains("lost", word)))
        is_similar = (n_missing <= max_edits) & _within(
            _encode_words_as_chars(left), _encode_words_as_chars(right), max_edits
        )
        pairs = pairs.join(line_words.toDF("id", "a", "left"), "id")
        pairs = pairs.join(line_words.toDF("partner", "b", "right"), "partner")
        return (
            evaluated_once(pairs, lost=F.array_except(left, right))
            .filter(
                (F.size("lost") <= max_edits)
                & ((n_mismatches <= max_edits) | is_similar)
            )
            .select("a", "b")
        )

    def _loners(self, members: DataFrame, candidate_lines: DataFrame) -> DataFrame:
        """Return ``(partner, id)`` of unmatchable members in groups with many unmerged lines.

        Each word unique to one member costs an edit, so a line with more of them than its edit
        budget cannot match. This prunes templated lines without any pairwise comparison.
        """
        large_groups = members.filter(F.col("n_strays") > self.lane_lines).select(
            "partner", "id"
        )
        if large_groups.isEmpty():
            return large_groups.limit(0)
        line_aggs = [F.min(name).alias(name) for name in ("id", "n_words")]
        return (
            large_groups.join(candidate_lines, "id")
            .select("partner", "id", "n_words", F.explode("words").alias("word"))
            .groupBy("partner", "word")
            .agg(F.count("*").alias("times"), F.max("id").alias("last_id"), *line_aggs)
            .filter("id = last_id")
            .groupBy("partner", "id", "n_words")
            .agg(F.sum("times").alias("n_own"))
            .filter(F.col("n_own") > self._allowed_edits(F.col("n_words")))
            .select("partner", "id")
        )

    def _allowed_edits(self, n_words: Column) -> Column:
        return F.floor(n_words * (1 - self.min_similarity) + 1e-9).cast("int")


def _distinct_normalized_lines(texts: DataFrame) -> DataFrame:
    """Return distinct normalized lines with their hashed ``words`` and ``first`` occurrence."""
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    tokenized = evaluated_once(
        lines, words=F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    )
    return (
        tokenized.select(
            F.struct("doc_id", "number").alias("line"),
            F.xxhash64("words").alias("digest"),
            F.transform("words", lambda word: F.hash(word)).alias("words"),
        )
        .groupBy("digest", "words")
        .agg(F.min("line").alias("first"))
        .select(
            F.monotonically_increasing_id().alias("id"),
            "digest",
            "words",
            F.size("words").alias("n_words"),
            "first",
        )
    )


def _assign_contiguous_ids(lines: DataFrame) -> DataFrame:
    """Renumber materialized ``lines`` to close the id gaps that Spark leaves between partitions."""
    partition_id = F.shiftright("id", 33)
    row_index = F.col("id") % (1 << 33)
    n_partitions = scalar(lines, F.max(partition_id), default=0) + 1
    return lines.withColumn("id", row_index * n_partitions + partition_id)


def _update_roots(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``root`` that appears as a ``node`` in ``components`` with its new root."""
    root_mapping = components.select(
        F.col("node").alias("root"), F.col("root").alias("new_root")
    )
    joined = choose_iterative_join_strategy(root_mapping)(
        lines, root_mapping, ["root"], "left"
    )
    return joined.withColumn("root", F.coalesce("new_root", "root")).drop("new_root")


def _find_unmerged_blocks(members: DataFrame) -> DataFrame:
    """Find pivot groups with members outside their largest component (``main_root``)."""
    return (
        members.groupBy("partner", "root")
        .count()
        .groupBy("partner")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("main_root"),
            (F.sum("count") - F.max("count")).alias("n_strays"),
        )
        .filter("n_strays > 0")
    )


def _filter_lines_by_id(
    lines: DataFrame, ids: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the lines whose ``id`` appears in ``ids``."""
    distinct_ids = workspace.keep(ids.select("id").distinct())
    return lines.join(broadcast_if_small(distinct_ids), "id", "left_semi")


def _build_sketches(lines: DataFrame) -> DataFrame:
    """Build bitmap sketches for each ``id``, setting one bit per word.

    The *heavy* sketch omits words that occur far less often in the line than its other words, so
    each of its bits represents at least ``weight`` word occurrences.
    """
    mean_count = (F.col("n_words") / F.size(F.array_distinct("words"))).alias("usual")
    words = lines.select("id", mean_count, "words").repartition("id")
    counts = (
        words.withColumn("word", F.explode("words"))
        .groupBy("id", "usual", "word")
        .count()
    )
    is_heavy = 2 * F.col("count") >= F.col("usual")
    bit = F.expr("shiftleft(1L, word & 63)")
    column_index = F.pmod(F.shiftright("word", 6), F.lit(len(_SKETCH_COLUMNS)))
    sketch_aggs = (
        F.bit_or(F.when((column_index == i) & condition, bit).otherwise(0)).alias(name)
        for names, condition in (
            (_SKETCH_COLUMNS, F.lit(True)),
            (_HEAVY_SKETCH_COLUMNS, is_heavy),
        )
        for i, name in enumerate(names)
    )
    return counts.groupBy("id").agg(
        F.min(F.when(is_heavy, F.col("count"))).alias("weight"), *sketch_aggs
    )


def _encode_words_as_chars(words: Column) -> Column:
    """Hash each word to one of 2 ** 20 characters, giving a string for word-level edit distance."""

    def to_code_point(word: Column) -> Column:
        return F.lpad(
            F.hex(F.pmod(F.xxhash64(word), F.lit(0x100000)) + 0x10000), 8, "0"
        )

    return F.decode(
        F.unhex(F.array_join(F.transform(words, to_code_point), "")), "UTF-32"
    )


def _within(left: Column, right: Column, max_edits: Column) -> Column:
    """Check that the Levenshtein distance between two strings is at most ``max_edits``."""
    return F.call_function("levenshtein", left, right, max_edits) >= 0
