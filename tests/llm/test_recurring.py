from collections import Counter, defaultdict

import numpy as np
import pytest

from feedtide.llm import recurring
from feedtide.llm.arrays import mix64
from feedtide.llm.workspace import ship_package
from tests.llm.corpora import make_df


@pytest.mark.parametrize("fan_bits", [2, recurring.FAN_BITS])
def test_finds_all_duplicates_and_flags_hot_keys_consistently(
    spark, monkeypatch, fan_bits
):
    monkeypatch.setattr(recurring, "FAN_BITS", fan_bits)
    ship_package(spark)
    values = np.random.default_rng(0).zipf(1.3, 20_000).tolist() + [-1] * 100
    rows = [(pos % 50 - 25, pos, value) for pos, value in enumerate([-1, *values])]

    def extract(batches):
        for batch in batches:
            doc_ids, positions, batch_values = (
                column.to_numpy() for column in batch.columns
            )
            hashes = mix64(batch_values.view(np.uint64))
            yield recurring.Occurrences(
                hashes, doc_ids, positions, checks=hashes & 0xFFFFFFFF
            )

    occurrences = make_df(spark, rows, "doc_id long, place long, value long")
    result_df = recurring.find_recurring_values(
        occurrences.repartitionByRange(4, "place"), extract, 1 << 24
    )
    by_flag = defaultdict(list)
    for doc_id, *position_lists in result_df.collect():
        for is_hot, positions in enumerate(position_lists):
            assert all(rows[pos][0] == doc_id for pos in positions)
            by_flag[is_hot] += positions
    counts = Counter(value for *_, value in rows)
    assert sorted(by_flag[0] + by_flag[1]) == [
        pos for _, pos, value in rows if counts[value] > 1
    ]
    rare_keys, hot_keys = ({rows[pos][2] for pos in by_flag[flag]} for flag in (0, 1))
    assert not rare_keys & hot_keys and {-1, 1} <= hot_keys
