"""Compile BPE merges into a DFA whose transitions are tokens and whose paths are the correct tokenizations.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024. It
starts with one state that has a self-loop for every byte, then applies each merge of ``u`` and ``v`` in rank order:

- every state with a transition on ``u`` gains a transition on ``uv`` to the target state of ``v``;
- ``u`` is redirected to a copy of its previous target state with no transition on ``v``.

All transitions on a token share one target state. The transition table therefore stores one target per token, plus
one bit per state and token that indicates whether the transition is forbidden.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tallyhouse.llm.ragged import RaggedArray, lengths_to_offsets

_Table = np.ndarray | memoryview

_START = 0
# Transition table rows are split into blocks of this size, which copied states share with their originals.
_BLOCK_BYTES = 64
_BLOCK_BITS = 8 * _BLOCK_BYTES
# Vectorization only pays off with roughly this many words or more. The few longest words finish in a scalar loop.
_MIN_VECTORIZED_BATCH = 24


@dataclass(frozen=True)
class _SuffixTrie:
    """A trie of reversed symbol sequences, used to find the tokens that end at a given position in a word.

    Attributes:
        edges: ``node * len(shorter) + symbol`` for each edge. Edge ``i`` leads to node ``len(shorter) + i``;
            lower node ids represent the symbols themselves.
        node_tokens: The token id at each node, or -1 if there is none.
        shorter: For each token, the longest token that is a proper suffix of it.
    """

    edges: pd.Index
    node_tokens: np.ndarray
    shorter: np.ndarray

    @classmethod
    def of(cls, token_symbols: list[tuple[int, ...]]) -> _SuffixTrie:
        token_count = len(token_symbols)
        nodes: dict[int, int] = {}
        paths = []
        for symbols in token_symbols:
            path = [symbols[-1]]
            for symbol in symbols[-2::-1]:
                path.append(
                    nodes.setdefault(
                        path[-1] * token_count + symbol, token_count + len(nodes)
                    )
                )
            paths.append(path)
        token_by_node = {path[-1]: token for token, path in enumerate(paths)}
        node_tokens = [
            token_by_node.get(node, -1) for node in range(token_count + len(nodes))
        ]
        suffix_links = [
            next(
                (token_by_node[node] for node in path[-2::-1] if node in token_by_node),
                -1,
            )
            for path in paths
        ]
        return cls(
            pd.Index(nodes, np.int64),
            np.array(node_tokens, np.int32),
            np.array(suffix_links, np.int32),
        )

    def longest(self, symbols: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Return the longest token ending at each position, without crossing word boundaries."""
        longest_tokens = symbols.copy()
        token_count = len(self.shorter)
        ends = np.flatnonzero(~is_word_start)
        nodes, depth = symbols[ends].astype(np.int64), 1
        while len(ends):
            edges = self.edges.get_indexer(nodes * token_count + symbols[ends - depth])
            matched = np.flatnonzero(edges >= 0)
            ends = ends[matched]
            nodes = edges[matched] + token_count
            tokens = self.node_tokens[nodes]
            longest_tokens[ends] = np.where(tokens >= 0, tokens, longest_tokens[ends])
            within_word = np.flatnonzero(~is_word_start[ends - depth])
            ends = ends[within_word]
            nodes = nodes[within_word]
            depth = depth + 1
        return longest_tokens


class _TransitionTableBuilder:
    """Builds the transition table incrementally. ``after`` holds the row of each token's target state."""

    def __init__(self, token_count: int):
        self.after = np.zeros((token_count, token_count // _BLOCK_BITS + 1), np.int32)
        self._blocks = [0]

    def is_barred(self, token: int, column: int) -> bool:
        block_index, bit = divmod(column, _BLOCK_BITS)
        return self._blocks[self.after[token, block_index]] >> bit & 1 == 1

    def bar(self, token: int, column: int, count: int) -> None:
        """Forbid ``count`` consecutive transitions, starting at ``column``, from the token's target state only."""
        block_index, bit = divmod(column, _BLOCK_BITS)
        mask = ((1 << count) - 1) << bit
        while mask:
            self._blocks.append(
                self._blocks[self.after[token, block_index]]
                | mask & ((1 << _BLOCK_BITS) - 1)
            )
            self.after[token, block_index] = len(self._blocks) - 1
            block_index = block_index + 1
            mask = mask >> _BLOCK_BITS

    def finish(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's target state, the deduplicated state rows (start state first) and the blocks in use."""
        states = {bytes(self.after[0].nbytes): _START}
        targets = np.array(
            [states.setdefault(row.tobytes(), len(states)) for row in self.after],
            np.int32,
        )
        rows, used_block_ids = pd.factorize(np.frombuffer(b"".join(states), np.int32))
        blocks = np.frombuffer(
            b"".join(
                self._blocks[block_id].to_bytes(_BLOCK_BYTES, "little")
                for block_id in used_block_ids
            ),
            np.uint8,
        )
        return (
            targets,
            rows.astype(np.int32).reshape(len(states), -1),
            blocks.reshape(-1, _BLOCK_BYTES),
        )


@dataclass(frozen=True)
class TokenAutomaton:
    """The compiled lookup tables of a BPE tokenization DFA.

    Attributes:
        targets: The target state of each token's transitions.
        widths: The length of each token in symbols.
        columns: Each token's bit index within a transition table row.
        rows: The ids of the blocks that make up each state's row.
        blocks: The bitmap blocks. A set bit marks a forbidden transition.
    """

    targets: np.ndarray
    widths: np.ndarray
    columns: np.ndarray
    rows: np.ndarray
    blocks: np.ndarray
    endings: _SuffixTrie

    @classmethod
    def compile(cls, merges: np.ndarray, token_count: int) -> TokenAutomaton:
        """Build the DFA by applying the merges in order, each given as (left, right, merged) token ids."""
        merges = merges.tolist()
        columns, subtree_sizes = _assign_token_columns(merges, token_count)
        token_symbols = [(token,) for token in range(token_count)]
        builder = _TransitionTableBuilder(token_count)
        for left, right, merged in merges:
            # Skip pairs that can never be adjacent after earlier merges; their merged token gets no transition.
            if not builder.is_barred(left, columns[right]):
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
                builder.after[merged] = builder.after[right]
                builder.bar(left, columns[right], subtree_sizes[right])
            subtree_sizes[left] -= subtree_sizes[merged]

        targets, rows, blocks = builder.finish()
        widths = np.array(list(map(len, token_symbols)), np.int32)
        return cls(
            targets,
            widths,
            np.array(columns, np.int32),
            rows,
            blocks,
            _SuffixTrie.of(token_symbols),
        )

    def encode(self, words: RaggedArray) -> RaggedArray:
        """Tokenize each word by finding the unique path from the start state that matches its symbols."""
        is_word_start = np.zeros(len(words.values), bool)
        is_word_start[words.offsets[:-1]] = True
        last_tokens = self._last_arcs(words, is_word_start)

        on_path = np.zeros(len(last_tokens), bool)
        ends = words.offsets[1:] - 1
        while len(ends):
            on_path[ends] = True
            ends = ends - self.widths[last_tokens[ends]]
            ends = ends[~is_word_start[ends + 1]]
        return RaggedArray(
            last_tokens[on_path], lengths_to_offsets(on_path)[words.offsets]
        )

    def _last_arcs(self, words: RaggedArray, is_word_start: np.ndarray) -> np.ndarray:
        """Return the last token in the tokenization of each word prefix, vectorized across words.

        Of the tokens ending at a position, exactly one has a valid transition from the state at its start position.
        """
        last_tokens = self.endings.longest(words.values, is_word_start)
        state_before = np.full(len(last_tokens), _START, np.int32)
        is_word_end = np.roll(is_word_start, -1)
        positions = words.offsets[:-1]
        while len(positions) >= _MIN_VECTORIZED_BATCH:
            unresolved = positions
            while len(unresolved):
                tokens = last_tokens[unresolved]
                states = state_before[unresolved - self.widths[tokens] + 1]
                forbidden = np.flatnonzero(
                    _is_forbidden_transition(
                        self.rows, self.blocks, states, self.columns[tokens]
                    )
                )
                unresolved = unresolved[forbidden]
                last_tokens[unresolved] = self.endings.shorter[tokens[forbidden]]
            positions = positions[~is_word_end[positions]] + 1
            state_before[positions] = self.targets[last_tokens[positions - 1]]
        for remaining_positions in map(
            range,
            positions,
            words.offsets[np.searchsorted(words.offsets, positions, "right")],
        ):
            self._finish_word(
                remaining_positions, memoryview(last_tokens), memoryview(state_before)
            )
        return last_tokens

    def _finish_word(
        self,
        remaining_positions: range,
        last_tokens: memoryview,
        state_before: memoryview,
    ) -> None:
        tables = (
            self.targets,
            self.widths,
            self.columns,
            self.rows,
            self.blocks,
            self.endings.shorter,
        )
        targets, widths, columns, rows, blocks, suffix_links = map(memoryview, tables)
        state = state_before[remaining_positions.start]
        for position in remaining_positions:
            state_before[position], token = state, last_tokens[position]
            while _is_forbidden_transition(
                rows, blocks, state_before[position - widths[token] + 1], columns[token]
            ):
                token = suffix_links[token]
            last_tokens[position], state = token, targets[token]


def _is_forbidden_transition(
    rows: _Table, blocks: _Table, state: np.ndarray | int, column: np.ndarray | int
) -> np.ndarray | bool:
    """Return whether a transition is forbidden. Accepts scalars or arrays."""
    byte_index = column >> 3
    return (
        blocks[rows[state, byte_index // _BLOCK_BYTES], byte_index % _BLOCK_BYTES]
        >> (column & 7)
    ) & 1 == 1


def _assign_token_columns(
    merges: list[list[int]], token_count: int
) -> tuple[list[int], list[int]]:
    """Return each token's column index and subtree size, counting the token itself and its descendants.

    A token's descendants are formed by merges that extend it to the right. A transition on ``uv`` is forbidden
    wherever ``u`` is forbidden at the time of their merge. Descendants are placed directly after their token, latest
    merge first, so forbidding a token and its future descendants sets one contiguous bit range and no merge has to
    copy a column.
    """
    subtree_sizes = [1] * token_count
    column_offsets = {}
    for left, _, merged in reversed(merges):
        column_offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
    columns = lengths_to_offsets(
        [
            0 if token in column_offsets else size
            for token, size in enumerate(subtree_sizes)
        ]
    )[:-1].tolist()
    for left, _, merged in merges:
        columns[merged] = columns[left] + column_offsets[merged]
    return columns, subtree_sizes
