import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    pack_by_sum_of_squares,
)
from tallyhouse.llm.tokenizing import Encoder
from tests.llm.support import documents, generate_text
from tests.support import make_df, read_rows


def load(filename="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(pieces):
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding(name):
    rng, tokenizer = random.Random(1), load(name)
    parts = [
        *"ab ,.\n\t'é😀1\xa0\x85　 \x1c\x00",
        "  ",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4_000)]
    actual = []
    for _, ids, offsets in Encoder(tokenizer.to_str()).encode(
        [pa.record_batch({"text": texts})]
    ):
        actual += [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [get_token_ids(tokenizer, text) for text in texts]


def test_every_placement_minimises_the_sum_of_squares():
    def sum_of_squares(levels):
        return sum(
            count**2 for level, count in Counter(levels).items() if 0 < level < 20
        )

    lengths, levels = np.random.default_rng(1).integers(1, 21, 300), [0]
    for length, sequence_id, offset in zip(
        lengths, *pack_by_sum_of_squares(lengths, 20)
    ):
        candidates = [
            [*levels[:n], level + length, *levels[n + 1 :]]
            for n, level in enumerate(levels)
        ]
        assert offset == levels[sequence_id]
        levels = candidates[sequence_id]
        feasible = [
            packing for packing in candidates[:-1] if max(packing) <= 20
        ] or candidates[-1:]
        assert levels in feasible
        assert sum_of_squares(levels) == min(map(sum_of_squares, feasible))
        levels = levels + [0] * bool(levels[-1])
    assert max(levels) <= 20


def test_packing_round_trip_preserves_document_tokens(spark, as_if_large):
    rng, tokenizer = random.Random(1), load()
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, generate_text(rng, 3_000)),
    ]
    rows += [(None, "b"), (6, "twice"), (6, "twice")]
    rows += [(n, generate_text(rng, rng.randint(1, 9))) for n in range(10, 200)]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), 16), 16, pieces_per_shard=200
    )
    pieces = packed_df.collect()
    assert max(get_sequence_lengths(pieces)) == 16
    assert sorted((p.start, p.length) for p in pieces if p.doc_id == 4) == [
        (0, 1),
        (1, 16),
    ]

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    expected = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        restored[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    for doc_id, text in rows:
        expected[doc_id] += [*get_token_ids(tokenizer, text), 2]
    assert restored == expected


def test_rejects_piece_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(make_df(spark, [(9,)], "length long"), 8)


def test_query_packs_sample_data_near_optimally(spark, sample_dir):
    tokenizer = load()
    docs = read_rows(sample_dir("0.01"), "documents")
    ids = {
        row["doc_id"]: np.array([*get_token_ids(tokenizer, row["text"]), 2], "<u4")
        for row in docs
    }
    pieces = queries.packed_sequences(spark, sample_dir("0.01")).collect()
    for piece in pieces:
        piece_tokens = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(piece_tokens.tobytes())
        assert piece.piece == 0 or piece.length == 1024
    lengths = get_sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, ids.values()))
    assert max(lengths) <= 1024
    assert len(lengths) <= 1.005 * math.ceil(sum(lengths) / 1024)
