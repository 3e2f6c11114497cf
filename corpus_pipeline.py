"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve the input columns. The first stage drops null and empty texts, which have no language, and
the second deduplicates by ``doc_id`` and drops rows where it is null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.llm.corpus import read_table
from feedtide.llm.decontamination import drop_contaminated
from feedtide.llm.jaccard_join import JaccardJoin
from feedtide.llm.language_id import LanguageIdentifier, is_held_out
from feedtide.llm.line_dedup import LineDedup
from feedtide.llm.packing import pack_documents
from feedtide.llm.workspace import Workspace, materialize_shared


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the ``lang`` column and drop texts in no known language."""
    return LanguageIdentifier.fit(docs.filter(~is_held_out())).drop_rejected(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents left with no words."""
    deduped_docs = LineDedup().drop_repeated_lines(docs)
    return deduped_docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return JaccardJoin().drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token sequences and add a checksum of their token ids."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", dedup_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage as Parquet."""
    *filter_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark, "corpus-pipeline") as workspace:
        for _, stage in filter_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return materialize_shared(last_stage(spark, docs, sf_dir), last_name)
