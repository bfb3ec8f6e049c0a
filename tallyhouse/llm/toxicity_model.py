"""Training and inference for a classifier that scores a text by its most toxic window of words.

Each word is fed to the recurrent network as two vectors: its word embedding and the sum of its
character n-gram embeddings, which also covers out-of-vocabulary spellings. Labels are per document,
so training alternates between selecting each document's highest-scoring window and fitting to those
windows. A few hundred toxic examples are too few to learn embeddings from scratch, so they are
initialized from an estimate of how much each word and n-gram contributes to the labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    counts_to_bounds,
    factorize,
    find_sorted,
    find_words,
    hash_words,
    get_parent_indices,
    get_local_positions,
    concat_ranges,
    read_blocks,
    find_run_starts,
    slice_batches,
)
from tallyhouse.llm.recurrent import (
    Adam,
    backward,
    forward,
    initialize_weights,
    sigmoid,
)

# Words are runs of letters and digits; every non-ASCII character counts as a letter.
IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
NGRAM_BYTES = 4
WINDOWS_PER_PASS = 256
# Minimum document frequency in the training set for a word or n-gram to get an embedding.
MIN_DOCUMENTS = 2
ATTRIBUTION_ITERATIONS = 8
ATTRIBUTION_DISCOUNT = 0.5
# A toxic text usually has several toxic words, so one of them should not explain away the rest.
CAUSES_PER_TEXT = 3
# Noisy-OR leak: the assumed probability that a text is labelled toxic regardless of its words.
LEAK_PROBABILITY = 0.002


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters.

    Windows of ``window`` words start every ``stride`` words; the last aligns with the text's end.
    """

    window: int = 32
    stride: int = 24
    vector_size: int = 8
    hidden_size: int = 12
    max_vocabulary: int = 100_000
    rounds: int = 3
    steps_per_round: int = 70
    batch_size: int = 64
    network_rate: float = 0.005
    vector_rate: float = 0.05
    seed: int = 0


class TokenizedTexts(NamedTuple):
    """A batch of texts as ``tokens`` indexing into the distinct ``words``, plus each word's n-grams."""

    tokens: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    gram_numbers: np.ndarray
    gram_bounds: np.ndarray


class EmbeddingTable(NamedTuple):
    """One embedding per sorted key, followed by a zero vector for out-of-vocabulary keys."""

    keys: np.ndarray
    table: np.ndarray


class Occurrences(NamedTuple):
    """Each key's document frequency in a batch, and the (text, key) index pairs of toxic texts."""

    keys: np.ndarray
    holders: np.ndarray
    toxic_text: np.ndarray
    toxic_item: np.ndarray


class Window(NamedTuple):
    """Embedding row indices of a window's words and n-grams, with each n-gram's time step."""

    words: np.ndarray
    grams: np.ndarray
    gram_steps: np.ndarray


class ToxicityModel:
    def __init__(
        self,
        texts: pa.Array,
        toxic: np.ndarray,
        settings: ToxicitySettings = ToxicitySettings(),
    ):
        """Fit the model. Unless both classes occur, it predicts the mean label for any text with words."""
        self.settings = settings
        self._constant = None if 0 < toxic.sum() < len(toxic) else float(toxic.any())
        if self._constant is not None:
            return
        rng = np.random.default_rng(settings.seed)
        tokenized_batches = [
            read(chunk["text"])
            for chunk in slice_batches([pa.record_batch({"text": texts})])
        ]
        labels = np.split(
            toxic,
            counts_to_bounds(
                [len(tokenized.bounds) - 1 for tokenized in tokenized_batches]
            )[1:-1],
        )
        dim = settings.vector_size
        self._words, self._grams = (
            _initialize_embeddings(keys, attributions, dim, rng)
            for keys, attributions in _estimate_attributions(
                list(map(_count_occurrences, tokenized_batches, labels)), settings
            )
        )
        self._weights = initialize_weights(
            2 * dim, settings.hidden_size, rng, telling=(0, dim)
        )

        optimizer = Adam(self._weights, settings.network_rate)
        for _ in range(settings.rounds):
            windows_by_label = [], []
            for tokenized, batch_labels in zip(tokenized_batches, labels):
                for text_id, window in self._worst_windows(tokenized):
                    windows_by_label[int(batch_labels[text_id])].append(window)
            present_labels = [
                label for label, windows in enumerate(windows_by_label) if windows
            ]
            for _ in range(settings.steps_per_round if present_labels else 0):
                targets = rng.choice(present_labels, settings.batch_size)
                batch = [
                    windows_by_label[label][rng.integers(len(windows_by_label[label]))]
                    for label in targets
                ]
                self._learn(batch, targets, optimizer)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum probability across its windows, or 0 if it has no words."""
        tokenized = read(texts)
        if self._constant is not None:
            return self._constant * (np.diff(tokenized.bounds) > 0)
        text_ids, _, _, logits = self._judge_windows(tokenized)
        scores = np.zeros(len(texts))
        np.maximum.at(scores, text_ids, sigmoid(logits.astype(float)))
        return scores

    def _judge_windows(self, reading: TokenizedTexts) -> tuple[np.ndarray, ...]:
        """Return the text index, start token offset, word count and logit of every window."""
        width = self.settings.window
        stride = self.settings.stride
        lengths = np.diff(reading.bounds)
        last_start = np.maximum(lengths - width, 0)
        window_counts = (-(-last_start // stride) + 1) * (lengths > 0)
        text_ids = get_parent_indices(counts_to_bounds(window_counts))
        starts = reading.bounds[text_ids] + np.minimum(
            get_local_positions(window_counts) * stride, last_start[text_ids]
        )
        sizes = np.minimum(lengths[text_ids], width)

        word_rows, gram_rows = self._rows(reading)
        subword_embeddings = np.add.reduceat(
            self._grams.table.take(gram_rows, axis=0), reading.gram_bounds[:-1]
        )
        embeddings = np.hstack(
            [self._words.table.take(word_rows, axis=0), subword_embeddings]
        )
        steps = np.arange(width)[:, None]
        logits = np.empty(len(text_ids), np.float32)
        for offset in range(0, len(text_ids), WINDOWS_PER_PASS):
            batch_slice = slice(offset, offset + WINDOWS_PER_PASS)
            inputs = embeddings.take(
                reading.tokens.take(starts[batch_slice] + steps, mode="clip"), axis=0
            )
            mask = steps < sizes[batch_slice]
            inputs[~mask] = 0
            logits[batch_slice] = forward(self._weights, inputs, mask).logits
        return text_ids, starts, sizes, logits

    def _rows(self, reading: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        gram_rows = find_sorted(self._grams.keys, reading.grams)[reading.gram_numbers]
        return find_sorted(self._words.keys, reading.words), gram_rows

    def _worst_windows(self, reading: TokenizedTexts):
        text_ids, starts, sizes, logits = self._judge_windows(reading)
        word_rows, gram_rows = self._rows(reading)
        gram_counts = np.diff(reading.gram_bounds)
        for top_index in np.lexsort((-logits, text_ids))[find_run_starts(text_ids)]:
            words = reading.tokens[
                starts[top_index] : starts[top_index] + sizes[top_index]
            ]
            grams = gram_rows[
                concat_ranges(reading.gram_bounds[words], gram_counts[words])
            ]
            gram_steps = get_parent_indices(counts_to_bounds(gram_counts[words]))
            in_vocab = grams < len(self._grams.keys)
            yield text_ids[top_index], Window(
                word_rows[words], grams[in_vocab], gram_steps[in_vocab]
            )

    def _learn(
        self, batch: Sequence[Window], targets: np.ndarray, optimizer: Adam
    ) -> None:
        """Run one training step on the log loss: Adam for the network, SGD for the embeddings used."""
        dim = self.settings.vector_size
        words, grams, gram_steps = (np.concatenate(arrays) for arrays in zip(*batch))
        lengths = np.array([len(window.words) for window in batch])
        word_positions = get_local_positions(lengths), get_parent_indices(
            counts_to_bounds(lengths)
        )
        gram_positions = gram_steps, get_parent_indices(
            counts_to_bounds([len(window.grams) for window in batch])
        )
        inputs = np.zeros((self.settings.window, len(batch), 2 * dim), np.float32)
        inputs[..., :dim][word_positions] = self._words.table[words]
        np.add.at(inputs[..., dim:], gram_positions, self._grams.table[grams])

        cache = forward(
            self._weights, inputs, np.arange(len(inputs))[:, None] < lengths
        )
        grad_logits = ((sigmoid(cache.logits) - targets) / len(batch)).astype(
            np.float32
        )
        gradients, grad_inputs = backward(self._weights, cache, grad_logits)
        optimizer.step(gradients)
        grad_inputs *= self.settings.vector_rate
        np.subtract.at(self._words.table, words, grad_inputs[..., :dim][word_positions])
        np.subtract.at(self._grams.table, grams, grad_inputs[..., dim:][gram_positions])
        self._words.table[-1] = self._grams.table[-1] = 0


def read(texts: pa.Array) -> TokenizedTexts:
    """Lowercase and tokenize the texts. Words are padded on both sides to extract distinct n-grams."""
    spans = find_words(pc.utf8_lower(texts), IS_WORD_BYTE)
    hashes = hash_words(spans)
    tokens, unique_word_indices = factorize(hashes)
    starts = spans.starts[unique_word_indices]
    lengths = (spans.ends - spans.starts)[unique_word_indices]
    remaining_bytes = np.repeat(lengths + 2, lengths) - get_local_positions(lengths)
    masked_bytes = spans.data * IS_WORD_BYTE[spans.data]
    grams = read_blocks(
        masked_bytes,
        concat_ranges(starts - 1, lengths),
        np.minimum(remaining_bytes, NGRAM_BYTES),
    )
    gram_ids, unique_gram_indices = factorize(grams)
    word_ids, gram_ids = _deduplicate_pairs(
        get_parent_indices(counts_to_bounds(lengths)), gram_ids
    )
    gram_fields = (
        grams[unique_gram_indices],
        gram_ids,
        np.append(find_run_starts(word_ids), len(word_ids)),
    )
    return TokenizedTexts(
        tokens, spans.bounds, hashes[unique_word_indices], *gram_fields
    )


def _deduplicate_pairs(
    parent_ids: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(parent_ids << 32 | item_ids)
    pairs = pairs[find_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_occurrences(
    reading: TokenizedTexts, toxic: np.ndarray
) -> tuple[Occurrences, Occurrences]:
    """Return the occurrence statistics for words and for n-grams."""

    def build_occurrences(
        keys: np.ndarray, text_ids: np.ndarray, key_ids: np.ndarray
    ) -> Occurrences:
        toxic_pairs = np.array([text_ids, key_ids], np.int32)[:, toxic[text_ids] == 1]
        return Occurrences(
            keys, np.bincount(key_ids, minlength=len(keys)), *toxic_pairs
        )

    text_ids, word_ids = _deduplicate_pairs(
        get_parent_indices(reading.bounds), reading.tokens
    )
    gram_counts = np.diff(reading.gram_bounds)[word_ids]
    gram_ids = reading.gram_numbers[
        concat_ranges(reading.gram_bounds[word_ids], gram_counts)
    ]
    text_gram_pairs = _deduplicate_pairs(np.repeat(text_ids, gram_counts), gram_ids)
    return build_occurrences(reading.words, text_ids, word_ids), build_occurrences(
        reading.grams, *text_gram_pairs
    )


def _build_vocabulary(
    batches: Sequence[Occurrences], max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent keys across batches, sorted, with their document frequencies."""
    keys, inverse = np.unique(
        np.concatenate([batch.keys for batch in batches]), return_inverse=True
    )
    doc_freqs = np.bincount(
        inverse, np.concatenate([batch.holders for batch in batches])
    )
    most_frequent = np.argsort(-doc_freqs, kind="stable")[:max_size]
    selected = np.sort(most_frequent[doc_freqs[most_frequent] >= MIN_DOCUMENTS])
    return keys[selected], doc_freqs[selected]


def _estimate_attributions(
    batches: Sequence[tuple[Occurrences, Occurrences]], settings: ToxicitySettings
):
    """Return the word and n-gram vocabularies, with the probability each key alone makes a text toxic.

    Uses expectation maximization for a noisy-OR model. A key that only occurs alongside a stronger
    predictor decays to zero over the iterations, so chance co-occurrence gets no attribution.
    """
    (words, word_doc_freqs), (grams, gram_doc_freqs) = (
        _build_vocabulary(occurrences, settings.max_vocabulary)
        for occurrences in zip(*batches)
    )
    doc_freqs = np.append(word_doc_freqs, gram_doc_freqs)

    def map_to_vocabulary(
        occurrences: Occurrences, keys: np.ndarray, offset: int
    ) -> np.ndarray:
        key_ids = find_sorted(keys, occurrences.keys)[occurrences.toxic_item]
        return np.array([occurrences.toxic_text, offset + key_ids], np.int32)[
            :, key_ids < len(keys)
        ]

    pairs = [
        np.hstack(
            [map_to_vocabulary(w, words, 0), map_to_vocabulary(g, grams, len(words))]
        )
        for w, g in batches
    ]
    expected_counts = sum(
        np.bincount(key_ids, minlength=len(doc_freqs)) for _, key_ids in pairs
    )
    for _ in range(ATTRIBUTION_ITERATIONS):
        attributions = np.maximum(expected_counts - ATTRIBUTION_DISCOUNT, 0) / (
            doc_freqs + 1
        )
        nontoxic_log_probs = np.log1p(-attributions) / CAUSES_PER_TEXT
        expected_counts = np.zeros(len(doc_freqs))
        for text_ids, key_ids in pairs:
            toxic_probs = 1 - (1 - LEAK_PROBABILITY) * np.exp(
                np.bincount(text_ids, nontoxic_log_probs[key_ids])
            )
            expected_counts += np.bincount(
                key_ids,
                np.minimum(attributions[key_ids] / toxic_probs[text_ids], 1),
                len(doc_freqs),
            )
    return zip((words, grams), np.split(attributions, [len(words)]))


def _initialize_embeddings(
    keys: np.ndarray, attributions: np.ndarray, dim: int, rng: np.random.Generator
) -> EmbeddingTable:
    """Return near-zero embeddings whose first component is the attribution on an additive log scale."""
    table = np.zeros((len(keys) + 1, dim), np.float32)
    table[:-1] = rng.normal(0, 0.01, table[:-1].shape)
    table[:-1, 0] = -np.log1p(-attributions)
    return EmbeddingTable(keys, table)
