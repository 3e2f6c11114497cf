import random

from hypothesis import given, settings
from hypothesis import strategies as st

from feedtide.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    normalised,
)
from feedtide.llm.edit_search import EditSearch, Pattern, edit_budget
from feedtide.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    edit_distance,
    make_df,
    make_edge_case_rows,
    read_rows,
    with_clashing_columns,
    random_words,
)

ITEMS_SCHEMA = "item_id long, text string"
patterns = st.text("ab🙂", min_size=1, max_size=24)


@settings(deadline=None)
@given(patterns, st.text("ab🙂", max_size=40))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert Pattern(pattern).distance_in(text) == edit_distance(
        pattern, text, anywhere=True
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(patterns, max_size=5), st.text("ab🙂", max_size=60), st.floats(0, 0.6))
def test_search_finds_all_matches_within_edit_budget(search_patterns, text, error_rate):
    distances = enumerate(
        edit_distance(pattern, text, anywhere=True) for pattern in search_patterns
    )
    expected = {
        i: distance
        for i, distance in distances
        if distance <= edit_budget(search_patterns[i], error_rate)
    }
    assert EditSearch(search_patterns, error_rate).find(text) == expected


def test_fuzzy_matches_and_edge_cases_with_benchmark_split_into_blocks(spark):
    rng = random.Random(9)
    first, second = (" ".join(random_words(rng, 40))[:99] + "." for _ in range(2))

    def with_typos(n_typos):
        """Return the first item with ``n_typos`` characters replaced."""
        return "".join(
            "#" if i % 11 == 5 and i < 11 * n_typos else char
            for i, char in enumerate(first)
        )

    rows = [
        (1, f"x {second}{first}"),
        (2, first.upper().replace(" ", " \n")),
        (3, with_typos(8)),
    ]
    rows += [
        (4, with_typos(9)),
        (5, first[:60]),
        (None, second),
        *make_edge_case_rows(),
    ]
    items = make_df(
        spark,
        [(1, first), (1, first), (2, second), (3, None), (4, " "), (None, "qq")],
        ITEMS_SCHEMA,
    )
    docs = with_clashing_columns(make_df(spark, rows))
    result = find_contamination(docs, items, block_bytes=120).collect()
    assert len(result) == len(rows)
    assert {
        row.doc_id: list(map(tuple, row.matches)) for row in result if row.matches
    } == {
        1: [(1, False, 0), (2, False, 0)],
        2: [(1, False, 0)],
        3: [(1, False, 8)],
        None: [(2, False, 0)],
    }
    clean_docs = drop_contaminated(docs, items)
    assert (clean_docs.columns, clean_docs.count()) == (docs.columns, len(rows) - 4)


def test_item_with_missing_line_matches_on_long_lines(spark):
    rng = random.Random(9)
    long, middle, short = (" ".join(random_words(rng, n)) for n in (20, 20, 3))
    item = f"{long}\n{middle}\n{short}"
    docs = make_df(spark, [(1, item), (2, f"so {long}\n{short}"), (3, short)])
    result = find_contamination(
        docs, make_df(spark, [(7, item)], ITEMS_SCHEMA)
    ).collect()
    assert [row.matches for row in result] == [[(7, False, 0)], [(7, True, 0)], []]


def test_item_with_missing_inner_lines_matches_on_concatenated_outer_lines(spark):
    rng = random.Random(9)
    first, middle, last = (" ".join(random_words(rng, 20))[:39] + "." for _ in range(3))
    items = [(7, f"{first}\n{middle}\n{last}\n"), (8, f"so\n{middle}\non")]
    items += [(9, f"{last}\n{middle}\n{'-' * 20}\n{first}")]
    texts = [f"so {first}\n{last} on", f"{last}\n{'-' * 20}\n{first}", first, "so\non"]
    docs = make_df(spark, list(enumerate(texts)))
    result = find_contamination(docs, make_df(spark, items, ITEMS_SCHEMA)).collect()
    assert [row.matches for row in result] == [[(7, True, 0)], [(9, True, 0)], [], []]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_df(spark, [(1, "a")]), make_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            make_df(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_query_finds_exact_matches_in_sample_corpus(spark, medium_data):
    items = [
        normalised(text) for (text,) in read_rows(medium_data, "benchmark", "text")
    ]
    texts = {
        doc_id: normalised(text)
        for doc_id, text in read_rows(medium_data, "documents", "doc_id", "text")
    }
    expected = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result = benchmark_contamination(spark, medium_data).collect()
    assert len(result) == len(texts)
    assert {row.doc_id for row in result if row.min_distance == 0} == expected != set()
