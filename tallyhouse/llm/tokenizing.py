"""Encode texts as token ids on executors, using a ``tokenizers`` definition file.

Most words repeat many times across batches. A byte-level tokenizer never merges tokens across the
end of a word, so texts are split there and each distinct fragment is encoded once. The ids are
identical to those from encoding each text whole, which is the fallback for other tokenizers.
"""

import itertools
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.arrays import counts_to_bounds, flatten_to_bytes, concat_ranges

FRAGMENTS_PER_CALL = 256
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class Encoder:
    """Encodes texts without adding special tokens, padding or truncating."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_fragment = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                re.fullmatch(r"<[\w|/]+>", token.content, re.ASCII)
                for token in added_tokens
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, batches: Sequence[pa.RecordBatch]):
        """Yield each batch with the concatenated token ids of its ``text`` and per-text offsets."""
        if not self._by_fragment:
            for batch in batches:
                ids_per_text = self._ids(
                    batch["text"].to_pylist(), is_pretokenized=False
                )
                yield batch, _concat_ids(ids_per_text), counts_to_bounds(
                    list(map(len, ids_per_text))
                )
            return

        fragments, text_bounds = zip(
            *(_split_into_fragments(batch["text"]) for batch in batches)
        )
        dict_encoded = pc.dictionary_encode(pa.chunked_array(fragments))
        ids, id_bounds = self._encode_fragments(dict_encoded.chunk(0).dictionary)
        for batch, chunk, bounds in zip(
            batches, dict_encoded.chunks, text_bounds, strict=True
        ):
            indices = chunk.indices.to_numpy()
            counts = id_bounds[indices + 1] - id_bounds[indices]
            yield batch, ids[
                concat_ranges(id_bounds[indices], counts)
            ], counts_to_bounds(counts)[bounds]

    def _encode_fragments(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            fragments.slice(start, FRAGMENTS_PER_CALL)
            .to_numpy(zero_copy_only=False)
            .tolist()
            for start in range(0, len(fragments), FRAGMENTS_PER_CALL)
        )
        ids = np.concatenate(
            [_concat_ids(self._ids([batch], is_pretokenized=True)) for batch in batches]
        )
        return ids, np.searchsorted(
            counts_to_bounds(self._token_bytes[ids]), flatten_to_bytes(fragments)[1]
        )

    def _ids(self, inputs: list, is_pretokenized: bool) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


def _concat_ids(ids: list[list[int]]) -> np.ndarray:
    return np.fromiter(itertools.chain.from_iterable(ids), "<u4")


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts after each word. Return the fragments (at least one per text) and text offsets."""
    data, bounds = flatten_to_bytes(texts)
    before_previous = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    after_ascii = previous < 0x80
    after_non_space = np.where(
        after_ascii, previous > ord(" "), ~np.isin(before_previous, WIDE_SPACE_BYTES)
    )
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(",")) | (current == ord("."))
    split_points = (
        np.flatnonzero((after_non_space & is_space) | (after_letter & is_punctuation))
        + 2
    )

    insert_positions = np.searchsorted(split_points, bounds)
    offsets = np.insert(split_points, insert_positions, bounds).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    fragments = pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)
    return fragments, insert_positions + np.arange(len(insert_positions))
