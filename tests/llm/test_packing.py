import os
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgauge.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    padded_sequences,
)
from fleetgauge.llm.queries import packing_manifest, read_table
from fleetgauge.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    collect_and_check,
    make_documents_df,
    prose,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "the",
]
TEXT_FRAGMENTS += ["é", "😀", "。", "—", "12", ".", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.none(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets, _ = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(ids_of, texts)
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@given(st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), max_size=40))
def test_monotonic_queue_finds_minimum_cost_cuts(steps):
    positions = [0, *accumulate(step for step, _ in steps)]
    penalties = dict(zip(positions, [0, *(cost for _, cost in steps)]))
    min_costs = {0: 0}
    for end in positions[1:]:
        candidate_costs = (
            cost + 10 - (end - start)
            for start, cost in min_costs.items()
            if end - start <= 10
        )
        min_costs[end] = penalties[end] + min(candidate_costs)
    windows = list(pairwise(find_optimal_cuts(positions, list(penalties.values()), 10)))
    assert all(end - start <= 10 for start, end in windows)
    total_cost = sum(10 - (end - start) + penalties[end] for start, end in windows)
    assert total_cost == min_costs[positions[-1]]


def test_cuts_prefer_document_then_sentence_boundaries(spark):
    texts = "a b c.", "a b c d e. f g h i j k. l m n o p.", "a " * 13 + "a"
    docs_df = make_documents_df(spark, enumerate(texts, 1))
    config = PackingConfig(capacity=10, sentence_penalty=2, inner_step=5)
    pieces_df = pack_documents(docs_df, config).orderBy("sequence_id", "offset")
    actual = pieces_df.select("doc_id", "start", "length").collect()
    assert actual == [
        (1, 0, 5),
        (2, 0, 6),
        (2, 6, 7),
        (2, 13, 7),
        (3, 0, 10),
        (3, 10, 5),
    ]


def test_edge_case_rows_round_trip_in_order_regardless_of_partitioning(spark, ids_of):
    rows = EDGE_CASE_ROWS + [
        (doc_id, prose(doc_id, 5 + doc_id)) for doc_id in range(120)
    ]
    config = PackingConfig(capacity=64, end_id=50256, run_bytes=4000)
    pieces_df = pack_documents(make_documents_df(spark, rows), config)
    repacked_df = pack_documents(
        make_documents_df(spark, rows[::-1]).repartition(5), config
    )
    assert row_multiset(pieces_df, *pieces_df.columns) == row_multiset(
        repacked_df, *pieces_df.columns
    )

    token_stream = []
    for row in collect_and_check(
        padded_sequences(pieces_df, config).orderBy("sequence_id")
    ):
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        unpadded_length = sum(row["piece_lengths"])
        assert ids[unpadded_length:] == [50256] * (64 - unpadded_length)
        token_stream += ids[:unpadded_length]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    assert token_stream == [
        token for _, text in sorted_rows for token in [*ids_of(text), 50256]
    ]


def test_empty_input_produces_no_pieces(spark):
    assert not collect_and_check(pack_documents(make_documents_df(spark, [])))


def test_manifest_covers_all_tokens_with_low_padding(spark, sample_dir, ids_of):
    docs = collect_and_check(read_table(spark, sample_dir, "documents"))
    ids_by_doc = {
        row["doc_id"]: np.array([*ids_of(row["text"]), 0], "<u4") for row in docs
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    pieces = packing_manifest(spark, sample_dir).collect()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) <= 1024
        and np.mean(list(sequence_lengths.values())) > 0.97 * 1024
    )
