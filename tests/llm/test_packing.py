import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotacast.llm.jobs import packed_layout, read_vocabulary
from quotacast.llm.packing import (
    tokenize_and_chunk,
    first_fit,
    pack,
    build_padded_sequences,
)
from quotacast.llm.text_blocks import TextBlock
from quotacast.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import make_documents, random_text, read_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'",
    "a",
    "the",
    "É",
    "à",
    "7",
    "!",
    "漢",
    "\x1c",
    "\x85",
    "\xa0",
    "　",
    "\0",
]
TEXT_FRAGMENTS += [" " * 63, "<|endoftext|>", "\N{GRINNING FACE}"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(encoder, texts):
    token_ids, offsets = encoder.encode(TextBlock.of(texts))
    return [
        doc_token_ids.tolist() for doc_token_ids in np.split(token_ids, offsets[1:-1])
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_tokenizers_library(encoder, ids_of, texts):
    assert encode_to_lists(encoder, texts) == list(map(ids_of, texts))


def test_encodes_long_runs_of_one_character_class(encoder, ids_of):
    texts = [
        "a" * 300_000,
        " " * 1_200_000 + "x",
        "\n" * 300_000,
        "".join(random.Random(0).choices("acgt", k=300_000)),
    ]
    assert encode_to_lists(encoder, texts) == list(map(ids_of, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@given(st.lists(st.integers(1, 20)))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


def test_packs_each_token_exactly_once_with_low_padding(spark, sample_dir, ids_of):
    tokens_by_doc = {
        doc["doc_id"]: np.array([*ids_of(doc["text"]), 1], "<u4")
        for doc in read_rows(sample_dir, "documents")
    }
    chunks = packed_layout(spark, sample_dir).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks):
        token_ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)


def test_edge_case_documents_round_trip_through_padded_sequences(
    spark, vocabulary, ids_of
):
    rows = [
        (0, None),
        (1, ""),
        (2, " a" * 15),
        (3, " a" * 16),
        (4, random_text(1, 3000)),
        (5, "x"),
        (5, "x"),
        (None, "y"),
    ]
    chunks_df = tokenize_and_chunk(make_documents(spark, rows), vocabulary, capacity=16)
    packed_df = pack(chunks_df, capacity=16, group_pieces=50)
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(packed_df, capacity=16, pad_id=7).collect()
    }
    packed_chunks = packed_df.orderBy("start").collect()
    reconstructed = defaultdict(list)
    expected = defaultdict(list)
    for chunk in packed_chunks:
        sequence = sequences[chunk.sequence_id]
        end = chunk.offset + chunk.length
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert end in sequence.boundaries and token_ids[sequence.boundaries[-1] :] == [
            7
        ] * (16 - sequence.boundaries[-1])
        reconstructed[chunk.doc_id] += token_ids[chunk.offset : end]
    for doc_id, text in rows:
        expected[doc_id] += [*ids_of(text), 1]
    assert reconstructed == expected
    assert set(
        pack(chunks_df.repartition(5), capacity=16, group_pieces=50).collect()
    ) == set(packed_chunks)


def test_heavily_duplicated_chunk_does_not_skew_packing_groups(spark):
    columns = [
        "if(id % 3 = 0, 0, id) AS doc_id",
        "0L AS start",
        "1 + doc_id % 16 AS length",
        "0L AS ids_crc32",
    ]
    chunks_df = spark.range(6000).selectExpr(*columns)
    packed_pdf = (
        pack(chunks_df, capacity=16, group_pieces=200)
        .toArrow()
        .to_pandas()
        .sort_values("offset")
    )
    assert sorted(packed_pdf.doc_id) == sorted(
        row.doc_id for row in chunks_df.collect()
    )
    end_offsets = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (
        list(packed_pdf.offset + packed_pdf.length) == list(end_offsets)
        and end_offsets.max() == 16
    )
    assert (packed_pdf.sequence_id % 30).value_counts().max() < 2 * 200
