"""Fuzzy word lookup by intersecting each word's Levenshtein automaton with a trie of the lexicon.

The automata are bit-parallel (Wu and Manber, 1992). Bit ``i`` of state row ``e`` is set if the input read so far is
within ``e`` edits of the word's first ``i`` characters. All words in a batch traverse the trie together,
breadth-first, and a branch is pruned as soon as its automaton has no active bits.

An edit is an insertion, deletion, substitution or adjacent transposition. Any of the ``MASK_CHARS`` in a word is a
single-character wildcard.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varve.llm.ragged import RaggedArray, sizes_to_bounds
from varve.llm.words import vocabulary_indices

MAX_EDITS = 2
MAX_TERM_LENGTH = 28
NO_MATCH = MAX_EDITS + 1
MASK_CHARS = "@$*"

# Minimum lengths at which one and two edits are allowed, respectively.
_EDIT_LENGTH_THRESHOLDS = (5, 7)
_MAX_ACTIVE_STATES = 2**18


def allowed_edits(lengths: np.ndarray) -> np.ndarray:
    """Return the maximum edit distance allowed between a word and a term, given the length of the longer one.

    Short words allow no edits because they are too similar to each other.
    """
    return np.searchsorted(_EDIT_LENGTH_THRESHOLDS, lengths, side="right")


class Lexicon:
    """A trie of terms with at most ``MAX_TERM_LENGTH`` characters each."""

    def __init__(self, terms: Sequence[str]) -> None:
        if any(not 0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LENGTH} characters")
        self.terms = sorted(set(terms))
        prefixes = sorted(
            {
                "",
                *(term[:end] for term in self.terms for end in range(1, len(term) + 1)),
            }
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array(
            [prefix_to_node[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self._children = RaggedArray(
            1 + np.argsort(parents),
            sizes_to_bounds(np.bincount(parents, minlength=len(prefixes))),
        )
        self._alphabet, letter_ids = np.unique(
            [ord(prefix[-1]) for prefix in prefixes[1:]], return_inverse=True
        )
        self._letter = np.append(0, letter_ids)
        self._term = np.full(len(prefixes), -1)
        self._term[[prefix_to_node[term] for term in self.terms]] = np.arange(
            len(self.terms)
        )
        # Edit budgets per node: one for its own prefix length, and one for the longest term in its subtree.
        self._budget = allowed_edits(np.array([len(prefix) for prefix in prefixes]))
        self._budget_below = self._budget.copy()
        for node in range(len(prefixes) - 1, 0, -1):
            parent = parents[node - 1]
            self._budget_below[parent] = max(
                self._budget_below[parent], self._budget_below[node]
            )

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's edit distance to its nearest term (or ``NO_MATCH``) and the index of that term.

        Ties resolve to the lowest index. Wildcards do not count against the edit budget, but only exact matches are
        reported with distance 0, so a wildcard match has a distance of at least 1.
        """
        best_matches = np.full(len(words), NO_MATCH * (len(self.terms) + 1))
        lengths = pc.utf8_length(words).to_numpy()
        candidate_rows = np.flatnonzero(
            (lengths > 0)
            & (lengths <= max(map(len, self.terms), default=-2) + MAX_EDITS)
        )
        # No level of the trie has more nodes than there are terms.
        batch_size = max(_MAX_ACTIVE_STATES * 8 // (len(self.terms) + 64), 1)
        for start in range(0, len(candidate_rows), batch_size):
            rows = candidate_rows[start : start + batch_size]
            for word_ids, edits, term_ids in self._walk(
                words.take(rows), lengths[rows]
            ):
                np.minimum.at(
                    best_matches,
                    rows[word_ids],
                    np.maximum(edits, 1) * (len(self.terms) + 1) + term_ids,
                )
        exact_matches = vocabulary_indices(words, pa.array(self.terms, pa.string()))
        return np.divmod(
            np.where(exact_matches >= 0, exact_matches, best_matches),
            len(self.terms) + 1,
        )

    def _walk(
        self, words: pa.Array, lengths: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse the trie breadth-first and return each level's matches as ``(word_ids, edits, term_ids)``."""
        match_masks = self._letter_places(words, lengths)
        edit_budget = allowed_edits(lengths)
        accept_bits = np.uint32(1) << lengths.astype(np.uint32)
        word_ids, nodes = np.arange(len(words)), np.zeros(len(words), np.int64)
        state = [
            np.full(len(words), (2 << edits) - 1, np.uint32)
            for edits in range(MAX_EDITS + 1)
        ]
        transpositions = [np.zeros(len(words), np.uint32)] * MAX_EDITS
        matches = []
        while word_ids.size:
            children = self._children.take(nodes)
            nodes, word_ids = children.values, np.repeat(word_ids, children.sizes)
            state, transpositions = (
                [np.repeat(row, children.sizes) for row in rows]
                for rows in (state, transpositions)
            )
            state, transpositions = _advance_state(
                state, transpositions, match_masks[word_ids, self._letter[nodes]]
            )
            max_edits = np.maximum(edit_budget[word_ids], self._budget_below[nodes])
            active = np.flatnonzero(
                np.choose(max_edits, state) & (2 * accept_bits[word_ids] - 1)
            )
            word_ids, nodes = word_ids[active], nodes[active]
            state, transpositions = (
                [row[active] for row in rows] for rows in (state, transpositions)
            )

            terminals = np.flatnonzero(self._term[nodes] >= 0)
            edits = sum(
                (row[terminals] & accept_bits[word_ids[terminals]]) == 0
                for row in state
            )
            is_match = edits <= np.maximum(
                edit_budget[word_ids[terminals]], self._budget[nodes[terminals]]
            )
            matches.append(
                (
                    word_ids[terminals[is_match]],
                    edits[is_match],
                    self._term[nodes[terminals[is_match]]],
                )
            )
        return matches

    def _letter_places(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Build a bitmask per word and alphabet letter, with bit ``i`` set if it matches the word's ith character."""
        fixed_width = words.to_numpy(zero_copy_only=False).astype(f"U{lengths.max()}")
        code_points = fixed_width.view(np.uint32).reshape(len(words), -1)
        letter_lookup = np.full(self._alphabet[-1] + 2, len(self._alphabet))
        letter_lookup[self._alphabet] = np.arange(len(self._alphabet))
        match_masks = np.zeros((len(words), len(self._alphabet) + 1), np.uint32)
        is_wildcard = np.isin(code_points, [*map(ord, MASK_CHARS)])
        for position in range(code_points.shape[1]):
            rows = np.flatnonzero(lengths > position)
            match_masks[
                rows, letter_lookup.take(code_points[rows, position], mode="clip")
            ] |= np.uint32(2 << position)
            match_masks[is_wildcard[:, position]] |= np.uint32(2 << position)
        return match_masks


def _advance_state(
    state: list[np.ndarray], transpositions: list[np.ndarray], match_masks: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Advance the automata by one character. A match shifts a bit within its row; an edit moves it to the next row.

    ``transpositions`` holds the bits that skipped a character of the word to match the previous input. They stay
    active only if the current input is the skipped character.
    """
    next_state = [(state[0] << 1) & match_masks]
    for prev_row, row, pending in zip(state, state[1:], transpositions):
        next_state.append(
            ((row << 1) & match_masks)
            | prev_row
            | ((prev_row | next_state[-1]) << 1)
            | (pending & (match_masks << 1))
        )
    return next_state, [(row << 2) & match_masks for row in state[:-1]]
