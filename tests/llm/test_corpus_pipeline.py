import random

from pyspark.sql import functions as F

import corpus_pipeline
from feedtide.llm.corpus import read_table
from feedtide.llm.workspace import materialize_shared
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    read_rows,
    with_clashing_columns,
    random_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_targeted_documents_and_keeps_clean_ones(spark, small_data):
    rows = read_rows(
        small_data, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    english_words = " ".join(row[1] for row in rows if row[2] == "en").split()
    original, other = (
        random.Random(seed).sample(english_words, 200) for seed in (1, 2)
    )
    (benchmark_text,), *_ = read_rows(small_data, "benchmark", "text")
    injected_docs = {
        9000: " ".join(original),
        9001: "1234 5678",
        9002: " ".join(original),
        9003: " ".join(original[:90]) + "\n" + " ".join(original[91:]),
        9004: " ".join(other + benchmark_text.split()),
    }
    docs = make_df(
        spark, rows + [*injected_docs.items(), *make_edge_case_rows()], DOCUMENTS_SCHEMA
    )
    docs = with_clashing_columns(docs)
    columns, dropped_ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage_input, docs = docs, materialize_shared(
            stage(spark, docs, small_data), name
        )
        dropped_ids_by_stage.append(
            {
                doc_id
                for (doc_id,) in stage_input.select("doc_id")
                .subtract(docs.select("doc_id"))
                .collect()
            }
        )
    assert [ids & injected_docs.keys() for ids in dropped_ids_by_stage] == [
        {9001},
        {9002},
        {9003},
        {9004},
        set(),
    ]
    assert stage_input.count() > 0.8 * len(rows)
    assert stage_input.filter(~F.length("text").eqNullSafe(F.col("n_chars"))).isEmpty()


def test_drops_near_duplicate_with_unchanged_and_edited_lines(spark, small_data):
    rng = random.Random(4)
    original = [random_words(rng, 30) for _ in range(9)]
    near_duplicate = [list(line) for line in original]
    for i, line in enumerate(near_duplicate):
        for pos in rng.sample(range(30), i % 3):
            line[pos] = "changed"
    texts = [
        "\n".join(map(" ".join, lines))
        for lines in (original, near_duplicate, [random_words(rng, 30)])
    ]
    docs = make_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)
    for stage in (corpus_pipeline.dedup_lines, corpus_pipeline.drop_near_duplicates):
        docs = materialize_shared(stage(spark, docs, small_data), "stage")
    assert sorted(row[:2] for row in docs.collect()) == [(0, texts[0]), (2, texts[2])]


def test_run_on_empty_tables(spark, small_data, tmp_path):
    for name in ("documents", "benchmark"):
        read_table(spark, small_data, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
