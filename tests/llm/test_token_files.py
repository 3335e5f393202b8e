import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwise.llm import queries
from reelwise.llm.huffman import CanonicalCode, code_lengths
from reelwise.llm.texts import lengths_to_bounds
from reelwise.llm.token_files import read_token_files, tokenize, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    load_document_texts,
    table,
)
from tests.support import rows


def encode_with_reference_tokenizer(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits)
    valid_lengths = [
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in candidate) <= 1
    ]
    assert tuple(lengths) in valid_lengths
    assert lengths @ counts == (np.array(valid_lengths) @ counts).min()


def test_code_lengths_raises_when_max_bits_is_too_small():
    with pytest.raises(ValueError):
        code_lengths(np.ones(9, int), 3)


def test_code_words_are_canonical():
    code = CanonicalCode(np.array([9, 4, 7, 5]), np.array([1, 3, 2, 3]), block=2)
    bits, checkpoints, _ = code.encode(np.array([9, 7, 4, 5]), np.array([0, 4]))
    assert list(bits) == [bytes([0b0_10_110_11, 0b1_0000000])]
    assert checkpoints.tolist() == [0, 3]


@pytest.fixture(scope="module")
def code():
    return CanonicalCode(np.arange(30), code_lengths(2 ** np.arange(30), 25), block=7)


@given(st.lists(st.lists(st.integers(0, 29), max_size=40), min_size=1, max_size=5))
def test_blocks_decode_independently(code, sequences):
    ids = np.array(sum(sequences, []), int)
    sizes = np.array([len(sequence) for sequence in sequences])
    bits, checkpoints, bounds = code.encode(ids, lengths_to_bounds(sizes))
    assert code.decode(bits, checkpoints, sizes).tolist() == ids.tolist()
    for sequence, data, first_block in zip(sequences, bits, bounds):
        for block_index, start in enumerate(range(0, len(sequence), 7)):
            block = sequence[start : start + 7]
            offset = checkpoints[[first_block + block_index]]
            decoded_block = code.decode_blocks(
                np.frombuffer(data, np.uint8), offset, np.array([len(block)])
            )
            assert decoded_block.tolist() == block


@pytest.mark.parametrize(
    "name, word_by_word", [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(spark, name, word_by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's ΟΔΟΣ e \u0301a\u0301 \u2003 İ\x1c1234",
        prose(20_000, 1),
    ]
    tokenized_df = tokenize(
        create_documents_df(spark, texts).selectExpr("*", "1 AS ids"),
        queries.tokenizer_file(name),
        2,
        word_by_word,
    )
    assert rows(tokenized_df, "doc_id", "ids") == list(
        enumerate(encode_with_reference_tokenizer(name, texts))
    )


def test_sample_corpus_round_trips_through_token_files(spark, small_data, tiny_tasks):
    texts = dict(sorted(load_document_texts(small_data).items()))
    encoded_docs = encode_with_reference_tokenizer(
        queries.WORD_TOKENIZER, texts.values()
    )
    token_counts = [len(packed_ids) // 4 for packed_ids in encoded_docs]
    actual = rows(queries.huffman_token_files(spark, small_data))
    assert [row[:4] for row in actual] == list(
        zip(
            texts,
            accumulate(token_counts, initial=0),
            token_counts,
            map(zlib.crc32, encoded_docs),
        )
    )
    assert sum(row[4] for row in actual) < 1.4 * sum(token_counts)


def test_files_are_sorted_and_preserve_nulls_and_duplicates(
    spark, tmp_path, tiny_tasks
):
    packed_ids = np.arange(5000, dtype="<u4").tobytes()
    input_rows = [(doc_id, packed_ids) for doc_id in (9, -4, 2**40, 9, None, 3)] + [
        (5, None)
    ]
    write_token_files(
        table(spark, input_rows, "doc_id long, ids binary"), str(tmp_path / "tokens")
    )
    doc_ids_by_file = [
        pq.read_table(part_file)["doc_id"].to_pylist()
        for part_file in sorted(Path(tmp_path, "tokens/data").glob("part-*"))
    ]
    assert len(doc_ids_by_file) > 1 and sum(doc_ids_by_file, []) == [
        None,
        -4,
        3,
        5,
        9,
        9,
        2**40,
    ]
    expected_offsets = [
        (None, 0),
        (-4, 5000),
        (3, 10_000),
        (5, 15_000),
        (9, 15_000),
        (9, 20_000),
        (2**40, 25_000),
    ]
    actual = rows(
        read_token_files(spark, str(tmp_path / "tokens")), "doc_id", "start", "ids"
    )
    assert actual == [
        (doc_id, start, b"" if doc_id == 5 else packed_ids)
        for doc_id, start in expected_offsets
    ]


@pytest.mark.parametrize("given", [[], [(1, b"\x02\0\0\0")]])
def test_empty_or_single_token_corpus_round_trips(spark, tmp_path, given):
    write_token_files(
        table(spark, given, "doc_id long, ids binary"), str(tmp_path / "tokens")
    )
    assert (
        rows(read_token_files(spark, str(tmp_path / "tokens")), "doc_id", "ids")
        == given
    )
