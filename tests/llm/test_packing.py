import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedtide.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    build_sequences,
)
from feedtide.llm.queries import packed_pieces
from feedtide.llm.tokenizing import TOKEN_DTYPE, Encoder, default_tokenizer_file
from tests.llm.corpora import (
    make_df,
    make_edge_case_rows,
    read_rows,
    texts_by_id,
    with_clashing_columns,
    random_words,
)


def load_reference_tokenizer(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenize():
    return load_reference_tokenizer(default_tokenizer_file())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = Path(default_tokenizer_file()).with_name(name)
    fragments = [
        *"  \n\n\t\r\x1c\x85\xa0\u2003\u3000aZé汉🙂7.,'’",
        "'s",
        "'re",
        "word",
        "<|endoftext|>",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)]
    ids, offsets = Encoder(path.read_text(encoding="utf-8")).encode(pa.array(texts))
    expected = list(map(load_reference_tokenizer(path), texts))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == expected


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_optimal_cuts_minimize_cost(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def cost(cuts):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else np.inf
            for a, b in pairwise(cuts)
        )

    subsets = (
        subset for n in range(len(steps)) for subset in combinations(positions[1:-1], n)
    )
    cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert cost(cuts) == min(cost([0, *subset, positions[-1]]) for subset in subsets)


def test_sequences_preserve_all_document_tokens_in_order(spark, tokenize):
    rng = random.Random(5)
    rows = [
        (n * n, ". ".join(random_words(rng, n))) for n in range(150)
    ] + make_edge_case_rows()
    docs = with_clashing_columns(make_df(spark, rows))
    pieces = pack_documents(
        docs, packing=PackingConfig(length=64), run_bytes=5_000
    ).cache()
    packed_ids = []
    for row in sorted(build_sequences(pieces, length=64, padding=7).collect()):
        ids = np.frombuffer(row.token_ids, TOKEN_DTYPE).tolist()
        n_tokens = sum(row.piece_lengths)
        assert ids[n_tokens:] == [7] * (64 - n_tokens) and n_tokens <= 64
        packed_ids += ids[:n_tokens]
    assert packed_ids == [
        token for text in texts_by_id(rows).values() for token in [*tokenize(text), 0]
    ]
    repacked = pack_documents(
        docs.repartition(3), packing=PackingConfig(length=64), run_bytes=5_000
    )
    assert sorted(repacked.collect()) == sorted(pieces.collect())
    pieces.unpersist()


def test_cuts_prefer_sentence_boundaries(spark, tokenize):
    sentence = " This sentence has just seven tokens."
    pieces = pack_documents(
        make_df(spark, [(1, sentence * 100)]), packing=PackingConfig(length=64)
    ).collect()
    assert {piece.start % len(tokenize(sentence)) for piece in pieces} == {0}


def test_empty_table(spark):
    assert pack_documents(make_df(spark, [])).count() == 0


def test_query_packs_every_token_once_with_little_padding(spark, small_data, tokenize):
    texts = texts_by_id(read_rows(small_data, "documents", "doc_id", "text"))
    ids = {
        doc_id: np.array([*tokenize(text), 0], TOKEN_DTYPE)
        for doc_id, text in texts.items()
    }
    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in (
        packed_pieces(spark, small_data).orderBy("sequence_id", "offset").collect()
    ):
        tokens = ids[piece.doc_id]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            seq_lengths[piece.sequence_id],
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(tokens)
        doc_offsets[piece.doc_id] += piece.length
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert (
        max(seq_lengths.values()) <= 1024
        and np.mean(list(seq_lengths.values())) > 0.97 * 1024
    )
