"""I-Match fingerprints with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004).

A text is reduced to its distinct terms that are neither very common nor very rare in the corpus,
and the sorted terms are hashed. Changing a single term changes that hash, so hashes are also
computed over random subsets of the lexicon, some of which exclude the changed term.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_texts,
    filter_grouped_values,
    list_array,
    mix64,
    concat_ranges,
    sorted_unique_per_group,
    text_slices,
    hash_words,
)
from feedtide.llm.corpus import unique_column_name, text_or_empty
from feedtide.llm.workspace import materialize_shared, ship_package

#: Range of inverse document frequency, log(N / df) / log(N), for terms included in the lexicon.
IDF_BAND = (0.2, 0.8)
#: Fraction of the lexicon in each subset: the full lexicon, three subsets that tolerate an edit or
#: two, and small subsets that measure larger differences in texts of any length.
SHARES = (1.0, *[2 / 3] * 3, *np.geomspace(1 / 16, 1 / 1024, 60).tolist())
#: Texts with fewer lexicon terms than this fall back to hashing all their terms.
MIN_TERMS = 5
MAX_BROADCAST_TERMS = 4_000_000

_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


class IMatch:
    """Computes fingerprints using a stored ``lexicon`` of hashed terms.

    A term is a lowercased run of ASCII letters, digits and non-ASCII characters.
    """

    def __init__(self, lexicon: DataFrame, fractions: Sequence[float] = SHARES):
        ship_package(lexicon.sparkSession)
        self.lexicon = lexicon
        self._shares = tuple(fractions)
        self._shared = None
        if lexicon.count() <= MAX_BROADCAST_TERMS:
            terms = np.sort(lexicon.toArrow()["term"].to_numpy())
            self._shared = lexicon.sparkSession.sparkContext.broadcast(terms)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        idf_band: tuple[float, float] = IDF_BAND,
        fractions: Sequence[float] = SHARES,
    ) -> IMatch:
        """Build a lexicon of terms within ``idf_band``, counting all rows including duplicates."""
        ship_package(docs.sparkSession)
        max_docs, min_docs = (docs.count() ** (1 - idf) for idf in idf_band)
        frequencies = (
            docs.select(text_or_empty().alias("text"))
            .mapInArrow(_count_terms, "term long, n_docs long")
            .groupBy("term")
            .agg(F.sum("n_docs").alias("n_docs"))
        )
        return cls(
            materialize_shared(
                frequencies.filter(F.col("n_docs").between(min_docs, max_docs)),
                "lexicon",
            ),
            fractions,
        )

    def fingerprint(
        self, df: DataFrame, text_col: str = "text", name: str = "fingerprint"
    ) -> DataFrame:
        """Add column ``name`` with a hash of the text's terms per subset, or null if it has none.

        All rows are kept, and identical texts get identical fingerprints. Null or empty text gives
        an all-null fingerprint. A lexicon too large to broadcast is joined, with the same result.
        """
        lexicon_bc, fractions = self._shared, self._shares

        @F.arrow_udf("array<long>")
        def imatch(texts: pa.Array, known_terms: pa.Array) -> pa.Array:
            lexicon = (
                np.unique(known_terms.flatten().to_numpy())
                if lexicon_bc is None
                else lexicon_bc.value
            )
            chunks = [
                _compute_fingerprints(texts[text_slice], lexicon, fractions)
                for text_slice in text_slices(texts)
            ]
            return pa.concat_arrays(chunks)

        text = text_or_empty(text_col)
        if lexicon_bc is not None:
            return df.withColumn(name, imatch(text, F.array().cast("array<long>")))
        digest_col = unique_column_name(df, "digest")
        terms_col = unique_column_name(df, "known")
        terms_by_digest = self._known_terms(df.select(text.alias("text"))).toDF(
            digest_col, terms_col
        )
        joined = df.join(
            terms_by_digest, F.sha2(text, 256) == F.col(digest_col), "left"
        )
        return joined.withColumn(name, imatch(text, terms_col)).drop(
            digest_col, terms_col
        )

    def _known_terms(self, texts: DataFrame) -> DataFrame:
        """Return a lookup table from the digest of each distinct text to its lexicon terms."""

        @F.arrow_udf("array<long>")
        def extract_terms(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    list_array(*term_sets(texts[text_slice]))
                    for text_slice in text_slices(texts)
                ]
            )

        tokenized = texts.select(
            F.sha2("text", 256).alias("digest"), extract_terms("text").alias("terms")
        )
        matched = tokenized.select("digest", F.explode("terms").alias("term")).join(
            self.lexicon, "term"
        )
        return materialize_shared(
            matched.groupBy("digest").agg(F.collect_set("term").alias("terms")),
            "known-terms",
        )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching subset hashes, ignoring subsets where both are null.

    Identical fingerprints score 1, including those of two texts with no terms.
    """
    matches = F.zip_with(
        left, right, lambda a, b: F.when(F.coalesce(a, b).isNotNull(), a.eqNullSafe(b))
    )
    comparisons = F.array_compact(matches)
    return F.coalesce(
        F.try_divide(F.size(F.array_remove(comparisons, False)), F.size(comparisons)),
        F.lit(1.0),
    )


def term_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct term hashes of each text and their per-text bounds."""
    data, bounds = flatten_texts(pc.utf8_lower(texts))
    terms, bounds = hash_words(data, bounds, _IS_TERM_BYTE.take(data))
    return sorted_unique_per_group(terms.view(np.int64), bounds)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = np.concatenate(
            [
                term_sets(batch["text"][text_slice])[0]
                for text_slice in text_slices(batch["text"])
            ]
        )
        yield pa.record_batch(
            list(np.unique(terms, return_counts=True)), ["term", "n_docs"]
        )


def _compute_fingerprints(
    texts: pa.Array, lexicon: np.ndarray, fractions: Sequence[float]
) -> pa.Array:
    terms, bounds = term_sets(texts)
    in_lexicon = np.zeros(len(terms), bool)
    if len(lexicon):
        in_lexicon = lexicon.take(lexicon.searchsorted(terms), mode="clip") == terms
    use_all_terms = (
        np.diff(filter_grouped_values(terms, bounds, in_lexicon)[1]) < MIN_TERMS
    )
    terms, bounds = filter_grouped_values(
        terms.view(np.uint64),
        bounds,
        in_lexicon | use_all_terms.repeat(np.diff(bounds)),
    )
    hashes = np.zeros((len(texts), len(fractions)), np.uint64)
    seeds = (
        mix64(np.arange(1, len(fractions) + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
    )
    for subset, (seed, fraction) in enumerate(zip(seeds, fractions)):
        subset_terms, subset_bounds = filter_grouped_values(
            terms, bounds, terms * seed <= int(fraction * 2**64) - 1
        )
        ranks = concat_ranges(1, np.diff(subset_bounds)).view(np.uint64)
        prefix_sums = np.cumulative_sum(
            mix64(subset_terms + ranks * seed), include_initial=True
        )
        hashes[:, subset] = np.diff(prefix_sums[subset_bounds])
    flat = hashes.ravel().view(np.int64)
    return list_array(
        pa.array(flat, mask=flat == 0), np.arange(len(texts) + 1) * len(fractions)
    )
