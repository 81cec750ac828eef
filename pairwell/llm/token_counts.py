"""Count greedy WordPiece tokens in linear time, without building the pieces.

The automaton is a count-only version of LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021). It is a trie
of the vocabulary in which each node stores the number of pieces completed on a character mismatch and a failure
link to the node where matching resumes. No character is read twice.
"""

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from pairwell.llm.batches import broadcast, lengths_to_offsets, sliced_udf
from pairwell.llm.columns import sanitize_text, expand_struct

# Prefix for word-initial pieces. Words are split on whitespace, so it never occurs inside a word.
WORD_START = " "
ROOT, DEAD_END, UNKNOWN = 0, -1, -1
# Each distinct word is processed once per slice, so larger slices avoid more repeated work.
SLICE_BYTES = 1 << 23


@dataclass(frozen=True)
class PieceAutomaton:
    """A trie storing each node's children, failure link and number of pieces popped when following that link."""

    children: list[dict[str, int]]
    links: list[int]
    pops: list[int]

    @classmethod
    def of(cls, pieces: Iterable[str]) -> "PieceAutomaton":
        """Build the trie, then compute failure links breadth-first, since each depends on those of shallower nodes."""
        children, terminal_nodes = [{}], set()
        for piece in pieces:
            node = ROOT
            for character in piece:
                if character not in children[node]:
                    children[node][character] = len(children)
                    children.append({})
                node = children[node][character]
            terminal_nodes.add(node)

        links = [DEAD_END] * len(children)
        pops = [0] * len(children)
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    links[node], pops[node] = ROOT, 1
                    continue
                link, n_popped = links[parent], pops[parent]
                while link != DEAD_END and character not in children[link]:
                    link, n_popped = links[link], n_popped + pops[link]
                if link != DEAD_END:
                    links[node], pops[node] = children[link][character], n_popped
        return cls(children, links, pops)

    def count(self, word: str) -> int:
        """Return the number of pieces under greedy longest-match-first tokenisation, or UNKNOWN if matching fails."""
        children = self.children
        links = self.links
        pops = self.pops
        node, total = ROOT, 0
        for character in WORD_START + word:
            while (child := children[node].get(character)) is None:
                node, total = links[node], total + pops[node]
                if node == DEAD_END:
                    return UNKNOWN
            node = child
        while node not in (ROOT, DEAD_END):
            node, total = links[node], total + pops[node]
        return total if node == ROOT else UNKNOWN


def read_vocabulary(path: str) -> list[str]:
    """Read pieces from a SentencePiece ``.model`` or a text file (one per line, ``##`` marking continuation pieces)."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = (
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_token_checks)
        )
        return [model.id_to_piece(i).replace("▁", WORD_START) for i in regular_ids]
    pieces = Path(path).read_text(encoding="utf-8").split()
    return [
        piece[2:] if piece.startswith("##") else WORD_START + piece for piece in pieces
    ]


def count_tokens(
    docs: DataFrame, vocabulary: Iterable[str], text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``n_words``, ``n_tokens`` and ``n_unknown`` columns, computed over each full text.

    Words are split on Unicode whitespace and have no length limit. A word that cannot be tokenised counts as one
    unknown token. Null or empty text has zero counts. All rows are kept, including duplicates, and no shuffle is
    needed. The broadcast automaton has at most one node per character in the vocabulary.
    """
    automaton = broadcast(docs.sparkSession, PieceAutomaton.of(vocabulary))
    count_udf = sliced_udf(
        lambda texts: _count_slice(texts, automaton.value),
        "n_words long, n_tokens long, n_unknown long",
        SLICE_BYTES,
    )
    return expand_struct(docs, count_udf(sanitize_text(text_col)))


def _count_slice(texts: pa.Array, automaton: PieceAutomaton) -> pa.StructArray:
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    # Leading or trailing whitespace produces an empty word.
    counts = np.array(
        [automaton.count(word) if word else 0 for word in words.dictionary.to_pylist()],
        np.int32,
    )
    counts = counts[words.indices.to_numpy()]
    is_unknown = counts == UNKNOWN
    word_metrics = {
        "n_words": counts != 0,
        "n_tokens": np.where(is_unknown, 1, counts),
        "n_unknown": is_unknown,
    }
    totals = [
        np.diff(lengths_to_offsets(values)[word_lists.offsets.to_numpy()])
        for values in word_metrics.values()
    ]
    return pa.StructArray.from_arrays(totals, list(word_metrics))
