"""Language identification with a byte-level bidirectional recurrent network.

The network predicts language probabilities for every byte. A document's probabilities are the mean over its bytes,
so for multilingual text they give each language's proportion. Texts are lowercased and processed in consecutive
windows, so memory use does not depend on their length. Inference requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from pairwell.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    sliced_udf,
    utf8_bytes,
)
from pairwell.llm.columns import sanitize_text, expand_struct
from pairwell.llm.descent import minimize_with_adam
from pairwell.llm.gru import PADDING, Network
from pairwell.operators.lookup import Lookup, join_lookup

UNDETERMINED = "und"
LETTER = r"\p{L}"
WINDOW_BYTES = 128
WINDOWS_PER_BATCH = 512
SLICE_BYTES = 1 << 21
EXCERPT_CHARS = 192


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Increase ``n_units`` and ``n_steps`` for many or closely related languages.

    Training uses one excerpt from each of at most ``max_documents`` documents, balanced across languages.
    """

    max_documents: int = 20_000
    n_units: int = 8
    n_steps: int = 300
    batch_size: int = 96
    window_bytes: int = 64
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """The sorted language labels and the trained network; empty and ``None`` if there was no training data."""

    languages: list[str]
    network: Network | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return mean per-byte probabilities with shape (text, language); zeros for texts that cannot be scored."""
        totals = np.zeros((len(texts), len(self.languages)))
        for symbols, text_indices, probabilities in self._read(texts):
            np.add.at(
                totals,
                text_indices,
                (probabilities * (symbols != PADDING)[:, None]).sum(axis=0).T,
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def by_character(self, texts: pa.Array) -> list[np.ndarray]:
        """Return a (character, language) probability array per text, taken at each character's first byte."""
        rows = [np.zeros((0, len(self.languages)), np.float32)]
        lengths = np.zeros(len(texts), int)
        for symbols, text_indices, probabilities in self._read(texts):
            is_first_byte = (symbols != PADDING) & (symbols & 0xC0 != 0x80)
            rows.append(probabilities.transpose(2, 0, 1)[is_first_byte.T])
            np.add.at(lengths, text_indices, is_first_byte.sum(axis=0))
        return np.split(np.concatenate(rows), np.cumsum(lengths)[:-1])

    def _read(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the symbols, source text indices and predicted probabilities for each batch of windows."""
        is_scorable = pc.and_(
            pc.match_substring_regex(texts, LETTER), bool(self.languages)
        )
        windows, text_indices = _build_windows(
            pc.if_else(is_scorable, texts, ""), WINDOW_BYTES
        )
        for start in range(0, len(text_indices), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            yield windows[batch].T, text_indices[batch], self.network.probabilities(
                windows[batch].T
            )


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang``. Rows with no language or no letters are ignored, and duplicates count once."""
    sample = _sample_excerpts(labelled_docs, config).toArrow()
    if not len(sample):
        return LanguageModel([], None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, text_indices = _build_windows(
        sample["excerpt"].combine_chunks(), config.window_bytes
    )
    labels = labels[text_indices]
    cumulative_weights = np.cumsum(1 / np.bincount(labels)[labels])
    rng = np.random.default_rng(config.seed)
    network = Network.random(config.n_units, len(languages), rng)

    def compute_gradient() -> Network:
        batch = cumulative_weights.searchsorted(
            rng.uniform(0, cumulative_weights[-1], config.batch_size)
        )
        return network.gradient(windows[batch].T, labels[batch])

    minimize_with_adam(network, compute_gradient, config.n_steps, config.rate)
    return LanguageModel(languages.tolist(), network)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace the columns ``lang_pred``, ``score`` (its probability) and ``lang_scores`` (all probabilities).

    Uses the full text and no other column. Null texts and texts without letters get ``und`` with score 0, as do all
    texts if the model has no languages. Ties go to the first language. All rows are preserved, including duplicates.
    """
    schema = "lang_pred string, score double, lang_scores map<string, double>"
    identify_udf = sliced_udf(
        lambda texts: _identify_slice(texts, model), schema, SLICE_BYTES
    )
    return expand_struct(docs, identify_udf(sanitize_text(text)))


def find_language_spans(
    docs: DataFrame, model: LanguageModel, radius: int = 40, text: str = "text"
) -> DataFrame:
    """Add or replace ``lang_spans``, which segments the text into single-language ``(lang, start, end)`` spans.

    Predictions are smoothed over ``radius`` characters on either side. An ``und`` text has no spans.
    """

    def build_spans(probabilities: np.ndarray) -> list[dict]:
        sums = np.pad(probabilities, [(radius + 1, radius), (0, 0)]).cumsum(
            axis=0, dtype=float
        )
        labels = (
            (sums[2 * radius + 1 :] - sums[: len(probabilities)]).argmax(axis=1)
            if len(probabilities)
            else []
        )
        bounds = [*np.flatnonzero(np.diff(labels, prepend=-1)), len(labels)]
        return [
            {"lang": model.languages[labels[start]], "start": start, "end": end}
            for start, end in pairwise(bounds)
        ]

    spans_type = pa.list_(
        pa.struct({"lang": pa.string(), "start": pa.int32(), "end": pa.int32()})
    )
    spans_udf = sliced_udf(
        lambda texts: pa.array(map(build_spans, model.by_character(texts)), spans_type),
        "array<struct<lang: string, start: int, end: int>>",
    )
    return docs.withColumn("lang_spans", spans_udf(sanitize_text(text)))


def _sample_excerpts(labelled_docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Draw a stratified sample of excerpts from the distinct texts with the lowest hash-based rank per language."""
    valid_docs = labelled_docs.select(
        "lang", sanitize_text("text").alias("text")
    ).where(col("text").rlike(LETTER))
    text_hash = xxhash64("text", lit(config.seed))
    language_counts = Lookup.of(
        valid_docs.groupBy("lang").agg(count_distinct(text_hash).alias("n_texts"))
    )
    rank = shiftrightunsigned(text_hash, 12) / (1 << 52) * col("n_texts")
    start = (
        pmod(text_hash, greatest(length("text") - EXCERPT_CHARS + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    eligible = join_lookup(valid_docs, language_counts, "lang").where(
        rank < config.max_documents
    )
    excerpts = eligible.select(
        rank.alias("place"),
        "lang",
        substring("text", start, EXCERPT_CHARS).alias("excerpt"),
    )
    return excerpts.distinct().orderBy(excerpts.columns).limit(config.max_documents)


def _build_windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows. Return the (window, position) symbols and each window's source text index."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    counts = -(-np.diff(offsets) // width)
    text_indices = lengths_to_parent_indices(counts)
    n_remaining = (
        np.diff(offsets)[text_indices]
        - (np.arange(len(text_indices)) - lengths_to_offsets(counts)[text_indices])
        * width
    )
    windows = np.full((len(text_indices), width), PADDING, np.int16)
    windows[np.arange(width) < n_remaining[:, None]] = data
    return windows, text_indices


def _identify_slice(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    # Round off floating-point noise, which varies with a window's position in the matrix products.
    probabilities = model.probabilities(texts).round(6).tolist()
    scores = [
        dict(zip(model.languages, row)) if any(row) else {} for row in probabilities
    ]
    columns = {
        "lang_pred": pa.array(
            max(row, key=row.get, default=UNDETERMINED) for row in scores
        ),
        "score": pa.array(max(row.values(), default=0.0) for row in scores),
        "lang_scores": pa.array(scores, pa.map_(pa.string(), pa.float64())),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
