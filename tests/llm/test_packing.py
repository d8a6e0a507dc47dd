import zlib
from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    row_counts,
    create_dataframe,
    extra_columns_preserved,
    random_text,
)
from vendaval.llm import packing, queries, tokens

LENGTHS_SCHEMA = pa.schema({"length": pa.int64()})


def reference_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(str(tokens.tokenizer_file(tokenizer_name)))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def sequence_lengths(packed):
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length or 0
    return list(lengths.values())


@given(st.data(), st.integers(1, 40))
def test_best_fit_selects_tightest_bin(data, capacity):
    lengths = data.draw(st.lists(st.integers(0, capacity)))
    bin_loads = {}
    for length, (bin_id, offset) in zip(lengths, packing.best_fit(lengths, capacity)):
        candidate_loads = [
            load for load in bin_loads.values() if load + length <= capacity
        ]
        assert offset == bin_loads.get(bin_id, 0) == max(candidate_loads, default=0)
        assert (bin_id in bin_loads) == bool(candidate_loads)
        bin_loads[bin_id] = offset + length


@pytest.mark.parametrize(
    "name, word_by_word", [(queries.TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_pieces_match_full_text_tokenization(spark, name, word_by_word):
    texts = [
        "It's  O'Neil's 1234\x0bΟΔΟΣ ΟΔΟΣ. İ é ́x a\xa0b\x1cc\x85d   😀\0",
        "a<|endoftext|>b <|startoftext|> 's 'll",
        *("a " * length for length in (14, 15, 16, 31)),
        random_text(1, 20_000),
    ]
    rows = [*enumerate(texts), (1, texts[1]), *EDGE_CASE_DOCUMENTS]
    docs = create_dataframe(spark, DOCUMENTS_SCHEMA, rows)
    tokenizer_path = tokens.tokenizer_file(name)
    pieces = tokens.token_pieces(docs, tokenizer_path, 1, 16, word_by_word=word_by_word)
    assert row_counts(pieces.collect()) == row_counts(reference_pieces(rows, name, 16))


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = tokens.tokenizer_file(queries.TOKENIZER).read_text(
        encoding="utf-8"
    )
    with patch.object(tokens, "REMEMBERED_BYTES", 2_000):
        yield tokens._Encoder(tokenizer_json), tokens._WordEncoder(tokenizer_json)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text() | st.text(" \n'asİΣe\u0301\u0323\u0344\u1100\u1161\u2000\ufb2c.1"),
        min_size=1,
    )
)
def test_word_encoder_matches_text_encoder_across_cache_hits_and_evictions(
    encoders, texts
):
    by_text, by_word = (encoder.encode(pa.array(texts)) for encoder in encoders)
    assert [part.tolist() for part in by_word] == [part.tolist() for part in by_text]


def test_longest_first_packing_fills_all_sequences(spark):
    rows = [(length,) for length in [3, 3, 3, 7, 7, 7, 10, 0, None]]
    packed = packing.pack_pieces(
        create_dataframe(spark, LENGTHS_SCHEMA, rows), 10
    ).collect()
    assert sequence_lengths(packed) == [10] * 4
    assert len(packed) == len(rows) and extra_columns_preserved(packed)


def test_pieces_round_trip_through_sequences_across_packing_groups(spark):
    docs = create_dataframe(
        spark, DOCUMENTS_SCHEMA, [(n, random_text(n, n % 37)) for n in range(300)]
    )
    pieces = tokens.token_pieces(docs, tokens.tokenizer_file(queries.TOKENIZER), 1, 64)
    packed = packing.pack_pieces(pieces, 64, pieces_per_task=120)
    rows = packed.collect()
    sequences = packing.assemble_sequences(packed).collect()
    ids_by_sequence = {row.sequence_id: row.ids for row in sequences}
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in rows
    )
    lengths = sequence_lengths(rows)
    assert max(lengths) == 64 and sum(lengths) > 0.97 * 64 * len(sequences)


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert packing.pack_pieces(
        queries.training_pieces(create_dataframe(spark, DOCUMENTS_SCHEMA, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="does not fit"):
        packing.pack_pieces(create_dataframe(spark, LENGTHS_SCHEMA, [(11,)]), 10)


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark, sample_tables):
    docs = pq.read_table(sample_tables / "sf0.001/documents.parquet").to_pydict()
    pieces = reference_pieces(
        zip(docs["doc_id"], docs["text"]), queries.TOKENIZER, 4096
    )
    packed = queries.pack_documents(spark, str(sample_tables / "sf0.001")).collect()
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert row_counts(row[:5] for row in packed) == row_counts(expected)
    lengths = sequence_lengths(packed)
    assert max(lengths) <= 4096 and len(lengths) < sum(lengths) / 4096 + 2
