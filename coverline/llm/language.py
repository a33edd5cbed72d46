"""Language identification with a byte-level bidirectional RNN.

The network predicts language probabilities for each byte, which are mean-pooled into document scores. Both directions
process the full text. To limit memory use, a first pass records only the hidden states at the boundaries of short
windows, vectorized across the texts in a block. Those states are then used to label thousands of windows in a single
array operation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverline.functions.numbers import uniform
from coverline.functions.sql import array, with_columns, literal
from coverline.llm.recurrent import PADDING, RecurrentNetwork, train
from coverline.llm.tables import pack_rows, make_block_udf, to_valid_utf8, unpack_rows
from coverline.llm.words import to_list_array, sizes_to_offsets, concat_ranges
from coverline.operators.relational import broadcast_if_small
from coverline.workspace import stored

UNDETERMINED = "und"

_HAS_LETTER = r"text RLIKE r'\p{L}'"
_WINDOWS_PER_BATCH = 1024
# The first pass takes one step per byte of the longest text, regardless of how many texts are processed together.
_BLOCK_BYTES = 16 * 2**20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the network, the training sample and the training loop.

    The sample contains one excerpt of ``excerpt_chars`` characters, taken at a random offset, from each of about
    ``docs_per_language`` random documents per language, up to ``max_docs`` in total. Eight units are enough to
    distinguish a handful of languages; time per byte grows slightly faster than linearly with ``units``.
    """

    docs_per_language: int = 1000
    max_docs: int = 50_000
    excerpt_chars: int = 512
    window_bytes: int = 64
    units: int = 8
    steps: int = 400
    batch_windows: int = 96
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels, sorted alphabetically. ``window_bytes`` does not affect results."""

    languages: tuple[str, ...]
    network: RecurrentNetwork
    window_bytes: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its ``score`` and the per-language ``lang_scores``, based only on the full ``text``.

        Text that is null or has no letters is labeled ``und`` with score 0. Ties resolve to the first language. Rows
        are scored independently, existing output columns are overwritten, and empty input produces empty output.
        """
        score_udf = make_block_udf(
            docs.sparkSession, self._pooled, "array<double>", _BLOCK_BYTES
        )
        packed_df = pack_rows(docs, f"{to_valid_utf8()} AS text")
        scored_df = with_columns(packed_df, {"has_letter": _HAS_LETTER}).withColumn(
            "scores", score_udf("text")
        )
        languages = array(map(literal, self.languages))
        top_language = (
            f"element_at({languages}, int(array_position(scores, array_max(scores))))"
        )
        output_cols = {
            "lang_pred": f"IF(has_letter, {top_language}, {literal(UNDETERMINED)})",
            "score": "IF(has_letter, array_max(scores), 0D)",
            "lang_scores": f"IF(has_letter, map_from_arrays({languages}, scores), NULL)",
        }
        return unpack_rows(scored_df, output_cols)

    def label_bytes(self, docs: DataFrame) -> DataFrame:
        """Add ``byte_langs``: the index in ``languages`` of the most likely language for each UTF-8 byte of ``text``.

        Texts are not truncated, and null or empty text has no labels. Otherwise behaves like :meth:`identify`.
        """
        label_udf = make_block_udf(
            docs.sparkSession, self._labels, "array<smallint>", _BLOCK_BYTES
        )
        labeled_df = pack_rows(docs, f"{to_valid_utf8()} AS text").withColumn(
            "labels", label_udf("text")
        )
        return unpack_rows(labeled_df, {"byte_langs": "labels"})

    def _pooled(self, texts: pa.Array) -> pa.Array:
        windows, text_indices, _ = _split_byte_windows(texts, self.window_bytes)
        totals = np.zeros((len(texts), len(self.languages)))
        for batch, probabilities in self._read(windows, text_indices):
            np.add.at(totals, text_indices[batch], probabilities.sum(axis=0).T)
        means = totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)
        return to_list_array(
            means.round(6).ravel(), np.arange(len(texts) + 1) * len(self.languages)
        )

    def _labels(self, texts: pa.Array) -> pa.Array:
        windows, text_indices, sizes = _split_byte_windows(texts, self.window_bytes)
        labels = np.zeros(windows.shape, np.int16)
        for batch, probabilities in self._read(windows, text_indices):
            labels[batch] = probabilities.argmax(axis=1).T
        return to_list_array(labels[windows != PADDING], sizes_to_offsets(sizes))

    def _read(
        self, windows: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        initial_states = self._entry_states(windows, np.bincount(text_indices))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            yield batch, self.network.probabilities(
                np.ascontiguousarray(windows[batch].T), initial_states[:, batch]
            )

    def _entry_states(
        self, windows: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each window's initial forward and backward hidden states, given the window count of each text."""
        initial_states = np.zeros(
            (2, len(windows), self.network.inputs.shape[-1]), self.network.inputs.dtype
        )
        offsets = sizes_to_offsets(window_counts)
        by_length = np.argsort(-window_counts)
        for start in range(0, len(window_counts), _WINDOWS_PER_BATCH):
            active_texts = by_length[start : start + _WINDOWS_PER_BATCH]
            for step in range(window_counts[active_texts[0]] - 1):
                active_texts = active_texts[window_counts[active_texts] > step + 1]
                forward_idx = offsets[active_texts] + step
                backward_idx = offsets[active_texts + 1] - 1 - step
                states = np.stack(
                    [initial_states[0, forward_idx], initial_states[1, backward_idx]]
                )
                states = self.network.advance(
                    windows[forward_idx].T, windows[backward_idx].T, states
                )
                (
                    initial_states[0, forward_idx + 1],
                    initial_states[1, backward_idx - 1],
                ) = states
        return initial_states


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on a bounded sample of the rows whose ``lang`` is not null and whose ``text`` contains a letter.

    Languages are sampled with equal probability. The result does not depend on input partitioning. With no training
    examples, the model predicts ``und`` for every text.
    """
    sample = _sample_training_data(docs, config)
    languages = tuple(sorted(set(sample["lang"].to_pylist()))) or (UNDETERMINED,)
    rng = np.random.default_rng(config.seed)
    network = RecurrentNetwork.random(config.units, len(languages), rng)
    if len(languages) > 1:
        windows, text_indices, _ = _split_byte_windows(
            sample["excerpt"].combine_chunks(), config.window_bytes
        )
        labels = np.searchsorted(languages, sample["lang"].to_pylist())[text_indices]
        weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels), (config.steps, config.batch_windows), p=weights / weights.sum()
        )
        train(
            network,
            ((windows[batch].T, labels[batch]) for batch in batches),
            config.steps,
            config.learning_rate,
        )
    return LanguageModel(languages, network, config.window_bytes)


def _sample_training_data(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Draw a sample stratified by language.

    Each row gets a random rank scaled by its language's row count, which avoids shuffling a language to one partition.
    """
    text_df = docs.selectExpr(
        "doc_id", "string(lang) AS lang", f"{to_valid_utf8()} AS text"
    )
    examples = text_df.filter(f"lang IS NOT NULL AND {_HAS_LETTER}")
    language_counts = stored(examples.groupBy("lang").count())
    max_start = f"greatest(1, length(text) - {config.excerpt_chars} + 1)"
    start = f"int(1 + {max_start} * {uniform(['doc_id', 'text'], config.seed + 1)})"
    ranked_df = examples.join(broadcast_if_small(language_counts), "lang").selectExpr(
        f"count * {uniform(['doc_id', 'text'], config.seed)} AS place",
        "lang",
        f"substring(text, {start}, {config.excerpt_chars}) AS excerpt",
    )
    sampled_df = ranked_df.filter(f"place < {config.docs_per_language}")
    return sampled_df.orderBy("place", "lang").limit(config.max_docs).toArrow()


def _split_byte_windows(
    texts: pa.Array, window_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded windows of ``window_bytes`` bytes, each window's text index, and each text's size in bytes."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    window_counts = -(-sizes // window_bytes)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    remaining = sizes[text_indices] - window_bytes * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    windows = np.full((len(text_indices), window_bytes), PADDING, np.int16)
    windows[np.arange(window_bytes) < remaining[:, None]] = np.frombuffer(
        b"".join(encoded), np.uint8
    )
    return windows, text_indices, sizes
