"""A suffix automaton over a text sample, laid out for vectorized matching of thousands of texts at once."""

from __future__ import annotations

import numpy as np

_N_BYTES = 256

# Marks a missing transition. This byte never occurs in valid UTF-8.
_NO_EDGE = 0xFF

# Row offsets of the first two states. The dead state has no transitions and represents an empty match.
_DEAD, _ROOT = 0, 1


def build_automaton(sample: bytes) -> np.ndarray:
    """Build the transition table of an automaton that accepts exactly the substrings of a UTF-8 sample.

    The table uses row displacement compression, and a state is identified by its row offset. The entry at
    `state + byte` is `target << 8 | byte` if that transition exists. Otherwise its low byte differs from `byte`.
    """
    transitions = _build_transitions(sample)
    row_offsets, occupied, offset = [], set(), _ROOT
    for outgoing in transitions:
        while any(offset + byte in occupied for byte in outgoing):
            offset += 1
        occupied.update(offset + byte for byte in outgoing)
        row_offsets.append(offset)
        offset += 1
    table = [_NO_EDGE] * (offset + _N_BYTES)
    for offset, outgoing in zip(row_offsets, transitions):
        for byte, target in outgoing.items():
            table[offset + byte] = row_offsets[target] << 8 | byte
    return np.array(table, np.int32)


def count_phrases(table: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Parse each column of `blocks` greedily into longest matches in the sample, and count them.

    A byte that does not occur in the sample counts as its own phrase.
    """
    root_entries = table[_ROOT : _ROOT + _N_BYTES]
    restart_entries = np.where(
        root_entries & 0xFF == np.arange(_N_BYTES), root_entries, _DEAD
    )
    states = np.full(blocks.shape[1], _DEAD, np.int32)
    n_phrases = np.zeros(blocks.shape[1], np.int32)
    for byte in blocks:
        entries = table.take(states + byte)
        is_mismatch = entries.astype(np.uint8) != byte
        n_phrases += is_mismatch
        states = (entries + is_mismatch * (restart_entries.take(byte) - entries)) >> 8
    return n_phrases


def _build_transitions(sample: bytes) -> list[dict[int, int]]:
    """Build each state's transitions with the online algorithm of Blumer et al. (1985). State 0 is the root."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last_state = 0
    for byte in sample:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last_state] = target = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last_state] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions
