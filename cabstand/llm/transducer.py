"""BPE tokenization as a deterministic finite-state transducer, run in parallel over chunks of text.

In the nondeterministic form, the current token may start at any position where the remaining bytes read so far form a
token prefix. No merge crosses that boundary, so each candidate start determines the tokens before it. A deterministic
state represents all active candidates and is identified by the bytes not yet emitted. A transition emits the longest
common prefix of the candidate token sequences, so lookahead is bounded by the vocabulary rather than the text. There
are too many states to enumerate, so each transition is compiled on first use.
"""

from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from cabstand.llm.vocabulary import Vocabulary, VocabularyFile, piece_end_mask
from cabstand.llm.workers import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    expand_run_lengths,
)

# An input symbol is a byte, a byte plus ENDS_PIECE, or PADDING, which is a no-op.
ENDS_PIECE, PADDING = 256, 512
START_STATE = 0
CHUNK_BYTES = 64
MAX_TRANSITIONS = 1_500_000

_SYMBOL_BITS = 10
_STATE_BITS = 32
_MERGE_CACHE_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Transducer:
    """A lazily compiled transducer. Each transition stores its target state, output tokens and token count.

    A state's lowest bit is set once its piece can no longer be a single token; the other bits index its pending bytes.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._beginnings = {
            token[:length]
            for token in vocabulary.ids
            for length in range(1, len(token) + 1)
        }
        self._lengths = {
            token_id: len(token) for token, token_id in vocabulary.ids.items()
        }
        self._merge = lru_cache(_MERGE_CACHE_SIZE)(vocabulary.merge)
        self.forget()

    def forget(self) -> None:
        """Clear the transition cache. Transitions are recompiled on demand."""
        self._pending, self._numbers = [b""], {b"": 0}
        self._keys, self._targets, self._counts = (
            array("q", [-1]),
            array("i", [START_STATE]),
            array("i", [0]),
        )
        self._token_starts, self._tokens = array("i", [0]), array("i")
        self._index = np.zeros(1 << 16, np.int32)

    def __len__(self) -> int:
        return len(self._keys) - 1

    def longest_lookahead(self) -> int:
        """Return the maximum number of pending bytes in any state compiled so far."""
        return max(map(len, self._pending))

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol. Return the transition ids and the next states."""
        if 3 * (len(self) + len(states)) > len(self._index):
            self._index = np.zeros(
                1 << (4 * (len(self) + len(states))).bit_length(), np.int32
            )
            self._reindex()
        keys = states.astype(np.int64) << _SYMBOL_BITS | symbols
        slots = self._home_slots(keys)
        transitions = self._index[slots]
        unresolved = np.flatnonzero(np.asarray(self._keys)[transitions] != keys)
        while unresolved.size:
            misses = unresolved[transitions[unresolved] == 0]
            slots[unresolved] = (
                slots[unresolved] + (transitions[unresolved] != 0)
            ) % len(self._index)
            if misses.size:
                free_slots, first_indices = np.unique(slots[misses], return_index=True)
                self._index[free_slots] = [
                    self._compile(key) for key in keys[misses[first_indices]].tolist()
                ]
            transitions[unresolved] = self._index[slots[unresolved]]
            unresolved = unresolved[
                np.asarray(self._keys)[transitions[unresolved]] != keys[unresolved]
            ]
        return transitions, np.asarray(self._targets)[transitions]

    def counts(self, transitions: np.ndarray) -> np.ndarray:
        """Return the number of tokens emitted by each transition."""
        return np.asarray(self._counts)[transitions]

    def tokens(self, transitions: np.ndarray) -> np.ndarray:
        """Return the token ids emitted by a sequence of transitions."""
        emitting = transitions[self.counts(transitions) > 0]
        run_ids, positions = expand_run_lengths(self.counts(emitting))
        return np.asarray(self._tokens)[
            np.asarray(self._token_starts)[emitting][run_ids] + positions
        ]

    def _compile(self, key: int) -> int:
        target, emitted = self._follow(*divmod(key, 1 << _SYMBOL_BITS))
        self._keys.append(key)
        self._targets.append(target)
        self._counts.append(len(emitted))
        self._token_starts.append(len(self._tokens))
        self._tokens.extend(emitted)
        return len(self._keys) - 1

    def _follow(self, state: int, symbol: int) -> tuple[int, tuple[int, ...]]:
        if symbol == PADDING:
            return state, ()
        buf = self._pending[state >> 1] + bytes([symbol % ENDS_PIECE])
        may_be_token = (
            self.vocabulary.pair_ranks is None
            and not state & 1
            and buf in self._beginnings
        )
        if symbol >= ENDS_PIECE:
            return START_STATE, (
                (self.vocabulary.ids[buf],)
                if may_be_token and buf in self.vocabulary.ids
                else self._merge(buf)
            )
        candidates = [
            self._merge(buf[:start])
            for start in range(len(buf))
            if buf[start:] in self._beginnings
        ]
        common_prefix = min(candidates)
        max_candidate = max(candidates)
        while common_prefix != max_candidate[: len(common_prefix)]:
            common_prefix = common_prefix[:-1]
        remainder = buf[sum(map(self._lengths.__getitem__, common_prefix)) :]
        pending_id = self._numbers.setdefault(remainder, len(self._pending))
        if pending_id == len(self._pending):
            self._pending.append(remainder)
        return pending_id << 1 | (not may_be_token), common_prefix

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's initial slot in the index, a linear-probing hash table where 0 marks an empty slot."""
        return (
            keys.view(np.uint64) * _HASH_MULTIPLIER
            >> np.uint64(65 - len(self._index).bit_length())
        ).view(np.int64)

    def _reindex(self) -> None:
        remaining = np.arange(1, len(self._keys))
        slots = self._home_slots(np.asarray(self._keys)[remaining])
        while remaining.size:
            is_free = self._index[slots] == 0
            self._index[slots[is_free]] = remaining[is_free]
            collided = self._index[slots] != remaining
            remaining = remaining[collided]
            slots = (slots[collided] + 1) % len(self._index)


@lru_cache(maxsize=1)
def transducer_for(file: VocabularyFile) -> Transducer:
    """Return this worker's cached transducer for a vocabulary, so later tasks reuse its compiled transitions."""
    return Transducer(file.parse())


@dataclass(frozen=True)
class TransducerResult:
    """The output of a run: each text's token offset followed by the total token count, and all transitions in order."""

    token_offsets: np.ndarray
    transitions: np.ndarray


def run_chunked(
    transducer: Transducer, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> TransducerResult:
    """Run the transducer over all text chunks in parallel. Chunk boundaries may fall inside pieces or tokens.

    Each chunk is converted to a map from its possible entry states to the corresponding exit state and number of
    emitted tokens. A prefix scan composes the maps.
    """
    if len(transducer) > MAX_TRANSITIONS:
        transducer.forget()
    chunks, chunk_offsets = _split_into_chunks(texts, chunk_bytes)
    if not len(chunks):
        return TransducerResult(chunk_offsets, np.zeros(0, np.int32))
    successors, traces = _build_state_maps(transducer, chunks)
    path, token_offsets = _prefix_scan(
        successors, transducer.counts(traces).sum(axis=1), len(chunks)
    )
    return TransducerResult(token_offsets[chunk_offsets], traces[path].ravel())


def _split_into_chunks(
    texts: pa.Array, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols in rows of `chunk_bytes`, with each text padded to whole rows, and the texts' row offsets."""
    content, offsets = to_bytes_and_offsets(texts)
    lengths = np.diff(offsets)
    padding = -lengths % chunk_bytes
    is_content = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([lengths, padding]).ravel(),
    )
    symbols = np.full(len(is_content), PADDING, np.int16)
    symbols[is_content] = content + piece_end_mask(texts) * np.int16(ENDS_PIECE)
    return symbols.reshape(-1, chunk_bytes), lengths_to_offsets(
        (lengths + padding) // chunk_bytes
    )


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the successor and transitions of each lane, where a lane is a (chunk, entry state) pair.

    Lanes are added until every exit state of a chunk has a matching lane in the next chunk.
    """
    entries, exits, traces = [], [], []
    frontier = np.arange(len(chunks)) << _STATE_BITS | np.append(
        START_STATE, _predict_exit_states(transducer, chunks[:-1])
    )
    while frontier.size:
        chunk_ids, states = np.divmod(frontier, 1 << _STATE_BITS)
        trace = np.empty((chunks.shape[1], len(frontier)), np.int32)
        for pos, symbols in enumerate(np.ascontiguousarray(chunks[chunk_ids].T)):
            trace[pos], states = transducer.step(states, symbols)
        entries.append(frontier)
        exits.append((chunk_ids + 1) << _STATE_BITS | states)
        traces.append(trace.T)
        visited = np.concatenate(entries)
        order = np.argsort(visited)
        next_lanes = exits[-1][chunk_ids + 1 < len(chunks)]
        frontier = next_lanes[
            visited[
                order.take(np.searchsorted(visited[order], next_lanes), mode="clip")
            ]
            != next_lanes
        ]
        if frontier.size:
            frontier = np.setdiff1d(_share_entry_states(frontier, chunks), visited)
    successors = np.append(order, len(order))[
        np.searchsorted(visited[order], np.concatenate(exits))
    ]
    return successors, np.concatenate(traces)


def _predict_exit_states(transducer: Transducer, chunks: np.ndarray) -> np.ndarray:
    """Predict each chunk's exit state from the bytes after its last piece boundary. Exact if it contains a boundary."""
    tail_starts = (
        (chunks >= ENDS_PIECE) * np.arange(1, chunks.shape[1] + 1, dtype=np.int16)
    ).max(axis=1)
    states = np.full(len(chunks), START_STATE, np.int32)
    for pos in range(tail_starts.min(initial=chunks.shape[1]), chunks.shape[1]):
        active = np.flatnonzero(tail_starts <= pos)
        _, states[active] = transducer.step(states[active], chunks[active, pos])
    return states


def _share_entry_states(lanes: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Propagate entry states to all identical chunks, so long repetitive input does not need one pass per chunk."""
    contents = chunks.view(f"V{chunks[0].nbytes}").ravel()
    _, group_ids, sizes = np.unique(contents, return_inverse=True, return_counts=True)
    chunk_ids, states = np.divmod(lanes, 1 << _STATE_BITS)
    lane_groups, states = np.divmod(
        np.unique(group_ids[chunk_ids] << _STATE_BITS | states), 1 << _STATE_BITS
    )
    run_ids, positions = expand_run_lengths(sizes[lane_groups])
    return (
        np.argsort(group_ids)[
            lengths_to_offsets(sizes)[lane_groups[run_ids]] + positions
        ]
        << _STATE_BITS
        | states[run_ids]
    )


def _prefix_scan(
    successors: np.ndarray, counts: np.ndarray, chunk_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lane taken through each chunk, and each chunk's token offset followed by the total token count.

    Uses pointer jumping: each round composes all maps with their successors, doubling their span and the known prefix.
    """
    successors = np.append(successors, len(successors))
    counts = np.append(counts, 0)
    path = np.zeros(1, np.int64)
    offsets = np.zeros(1, np.int64)
    while len(path) <= chunk_count:
        path, offsets = np.append(path, successors[path]), np.append(
            offsets, offsets + counts[path]
        )
        successors, counts = successors[successors], counts + counts[successors]
    return path[:chunk_count], offsets[: chunk_count + 1]
