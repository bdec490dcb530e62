"""Array-packed suffix automata and vectorised greedy parsing of text batches against them."""

from collections.abc import Sequence

import numpy as np

from millrace.llm.batches import lengths_to_offsets, positions_in_runs

ALPHABET_SIZE = 256
CHUNK_BYTES = 1024


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build each state's byte-to-next-state map. Paths from state 0 match exactly the substrings of ``reference``."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last_state = 0
    for byte in reference:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last_state] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last_state] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions


def _assign_base_offsets(transitions: list[dict[int, int]]) -> list[int]:
    """Assign each state a unique base offset so that no two transitions collide at ``base + byte``.

    The start state gets base 0. The only state without transitions gets a base past all occupied cells.
    """
    bases = [0] * len(transitions)
    used_bases = set()
    occupied = bytearray(2 * ALPHABET_SIZE)
    fan_out = cursor = 0
    for state in sorted(
        range(len(transitions)), key=lambda state: -len(transitions[state])
    ):
        labels = sorted(transitions[state])
        if not labels:
            bases[state] = len(occupied)
            continue
        if len(labels) != fan_out:
            fan_out, cursor = len(labels), 0
        cursor = max(cursor, labels[0])
        while True:
            cursor = occupied.index(0, cursor)
            occupied.extend(bytes(max(0, cursor + 2 * ALPHABET_SIZE - len(occupied))))
            base = cursor - labels[0]
            if base not in used_bases and not any(
                occupied[base + byte] for byte in labels
            ):
                break
            cursor += 1
        bases[state] = base
        used_bases.add(base)
        for byte in labels:
            occupied[base + byte] = 1
    return bases


def build_automaton(reference: bytes) -> np.ndarray:
    """Build a packed suffix automaton with about three cells per byte. ``reference`` must not contain NUL bytes.

    Cell ``state + byte`` holds ``next_state * 256 + byte`` if that transition exists.
    """
    transitions = _build_transitions(reference)
    bases = _assign_base_offsets(transitions)
    cells = [0] * (max(bases) + ALPHABET_SIZE)
    for base, outgoing in zip(bases, transitions):
        for byte, target in outgoing.items():
            cells[base + byte] = bases[target] << 8 | byte
    return np.array(cells, np.int64)


class CrossParser:
    """Greedily splits texts into the longest phrases found in a reference, for several references at once."""

    def __init__(self, automata: Sequence[np.ndarray]):
        automaton_offsets = lengths_to_offsets([len(cells) for cells in automata])
        self._cells = np.concatenate(
            [
                cells + (offset << 8)
                for cells, offset in zip(automata, automaton_offsets)
            ]
        )
        self._stuck = automaton_offsets[1:, None] - ALPHABET_SIZE
        alphabet = np.arange(ALPHABET_SIZE)
        start_cells = self._cells[automaton_offsets[:-1, None] + alphabet]
        self._restart = np.where(
            start_cells & 255 == alphabet, start_cells >> 8, self._stuck
        )

    def count_phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count phrases for each text and reference. A byte missing from the reference counts as one phrase.

        Texts are split into chunks processed in lockstep, so a phrase also ends every ``CHUNK_BYTES`` bytes.
        """
        n_chunks = -(-np.diff(offsets) // CHUNK_BYTES)
        text_indices = np.repeat(np.arange(len(n_chunks)), n_chunks)
        starts = offsets[text_indices] + positions_in_runs(n_chunks) * CHUNK_BYTES
        lengths = np.minimum(offsets[text_indices + 1] - starts, CHUNK_BYTES)
        longest_first = np.argsort(-lengths, kind="stable")
        text_indices, starts, lengths = (
            text_indices[longest_first],
            starts[longest_first],
            lengths[longest_first],
        )

        states = np.repeat(self._stuck, len(starts), axis=1)
        phrase_counts = np.zeros(states.shape, np.int16)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            symbols = data[step:].take(starts[:n_active])
            cells = self._cells.take(states[:, :n_active] + symbols)
            is_mismatch = cells.astype(np.uint8) != symbols
            phrase_counts[:, :n_active] += is_mismatch
            states = np.where(
                is_mismatch, self._restart.take(symbols, axis=1), cells >> 8
            )
        return np.stack(
            [
                np.bincount(text_indices, counts, len(n_chunks))
                for counts in phrase_counts
            ],
            axis=1,
        )
