"""Language-independent features of a whole text, based on character, word and repetition statistics."""

import string

import numpy as np
import pyarrow as pa

from pairwell.llm.batches import (
    Tokens,
    lengths_to_offsets,
    lengths_to_parent_indices,
    utf8_bytes,
)

SENTENCE_PUNCTUATION = ".,;:'\"()-"
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": string.whitespace,
    "line_breaks": "\n",
    "sentence_marks": SENTENCE_PUNCTUATION,
    "symbols": "".join(sorted(set(string.punctuation) - set(SENTENCE_PUNCTUATION))),
}
SHORT_WORD, LONG_WORD = 3, 20
NGRAM_LENGTHS = (2, 5)
FEATURES = (
    *BYTE_CLASSES,
    "entropy",
    "short_words",
    "long_words",
    "words_without_letters",
    "stutters",
    *(f"repeated_phrases_{length}" for length in NGRAM_LENGTHS),
    "repeated_lines",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Per text, its number of words and then the FEATURES, each between 0 and 1. An empty text has only zeros."""
    data, offsets = utf8_bytes(texts)
    n_texts = len(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    byte_freqs = np.bincount(
        lengths_to_parent_indices(np.diff(offsets)) * 256 + data,
        minlength=n_texts * 256,
    ).reshape(-1, 256)
    byte_freqs = byte_freqs / n_bytes[:, None]
    columns = [
        byte_freqs[:, list(charset.encode())].sum(axis=1)
        for charset in BYTE_CLASSES.values()
    ]
    columns.append(
        -(
            byte_freqs
            * np.log2(byte_freqs, where=byte_freqs > 0, out=np.zeros_like(byte_freqs))
        ).sum(axis=1)
        / 8
    )

    words = Tokens.find(data, offsets, data > 0x20)
    n_words = np.diff(words.offsets)
    word_lengths = words.ends - words.starts
    cumulative_letters = lengths_to_offsets(
        (data > 0x7F) | ((data | 0x20) - np.uint8(ord("a")) < 26)
    )
    _, hashes = words.windows(1)
    word_selectors = [
        word_lengths <= SHORT_WORD,
        word_lengths >= LONG_WORD,
        cumulative_letters[words.ends] == cumulative_letters[words.starts],
        np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (words.owners[1:] == words.owners[:-1])
        ),
    ]
    counts = [
        np.bincount(words.owners[selector], minlength=n_texts)
        for selector in word_selectors
    ]
    counts += [_count_repeated_ngrams(words, length) for length in NGRAM_LENGTHS]
    columns += [count / np.maximum(n_words, 1) for count in counts]

    lines = Tokens.find(data, offsets, (data != ord("\n")) & (data != ord("\r")))
    columns.append(
        _count_repeated_ngrams(lines, 1) / np.maximum(np.diff(lines.offsets), 1)
    )
    return np.column_stack([n_words, *columns])


def _count_repeated_ngrams(tokens: Tokens, length: int) -> np.ndarray:
    """For each text, count the n-grams of ``length`` tokens that duplicate an earlier n-gram."""
    start_indices, hashes = tokens.windows(length)
    keys = np.sort(tokens.owners[start_indices] << 40 | (hashes >> 24).view(np.int64))
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(tokens.offsets) - 1
    )
