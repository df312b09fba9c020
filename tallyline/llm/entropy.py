"""Entropy coding of token ids with a range asymmetric numeral system (rANS).

One static frequency table serves a whole data set.  A block of ids is coded by many
interleaved lanes: lane ``j`` of ``n`` holds ids ``j, j + n, j + 2n`` and so on, and all lanes
share one stream of 32-bit words.  Checkpoints keep the state of every lane at fixed steps, so
that the segments between them can be decoded independently.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20  # frequencies of a table sum to 2 ** SCALE_BITS
LANES = 2048
SEGMENT_STEPS = 256

_SCALE, _MASK = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
_LOW, _WORD = np.uint64(1 << 31), np.uint64(32)


class FrequencyTable:
    """Share of each id, scaled so that all of them sum to a power of two and none that occurs is 0."""

    def __init__(self, counts: np.ndarray):
        present, total = counts > 0, int(counts.sum())
        room = (1 << SCALE_BITS) - int(present.sum())
        if room < 0:
            raise ValueError(f"more than {1 << SCALE_BITS} different ids")
        share = present + np.floor(counts * (room / max(total, 1))).astype(np.int64)
        if total:
            share[np.argmax(share)] += (1 << SCALE_BITS) - share.sum()
        self.share = share.astype(np.uint64)
        self.first = np.cumsum(self.share) - self.share
        self.id_at = np.repeat(np.arange(len(share), dtype=np.uint32), share)


@dataclass
class Block:
    """``states[s]`` and ``positions[s]`` are where the decoder of segment ``s`` starts, and
    ``checksums[s]`` the CRC-32 of its ids as little-endian 32-bit integers."""

    tokens: int
    lanes: int
    words: np.ndarray
    states: np.ndarray
    positions: np.ndarray
    checksums: np.ndarray


def encode(ids: np.ndarray, table: FrequencyTable) -> Block:
    """Code at least one id; each must occur in the counts behind ``table``."""
    lanes = min(LANES, len(ids))
    steps = -(-len(ids) // lanes)
    filled = np.full(steps * lanes, ids[0], np.int64)
    filled[:len(ids)] = ids
    share, first = table.share[filled].reshape(steps, lanes), table.first[filled].reshape(steps, lanes)
    full = share << np.uint64(63 - SCALE_BITS)
    state = np.full(lanes, _LOW, np.uint64)
    words, written, states, behind = [], 0, [], []
    for step in range(steps - 1, -1, -1):  # backwards, so that decoding runs forwards
        out = np.flatnonzero(state >= full[step])
        words.append(state[out].astype(np.uint32))
        written += len(out)
        state[out] >>= _WORD
        turns = state // share[step]
        state = (turns << _SCALE) + (state - turns * share[step]) + first[step]
        if step % SEGMENT_STEPS == 0:
            states.append(state.copy())
            behind.append(written)
    plain, size = ids.astype("<u4"), SEGMENT_STEPS * lanes
    return Block(len(ids), lanes, np.concatenate(words[::-1]), np.stack(states[::-1]),
                 written - np.array(behind[::-1], np.int64),
                 np.array([zlib.crc32(plain[at:at + size]) for at in range(0, len(ids), size)], np.int64))


def decode_segment(block: Block, segment: int, table: FrequencyTable) -> np.ndarray:
    """The ids between two checkpoints; an error if they don't match their checksum."""
    lanes, begin = block.lanes, segment * SEGMENT_STEPS * block.lanes
    tokens = min(block.tokens - begin, SEGMENT_STEPS * lanes)
    state, at = block.states[segment].copy(), int(block.positions[segment])
    out = np.empty((-(-tokens // lanes), lanes), np.uint32)
    for step in range(len(out)):
        slot = state & _MASK
        ids = table.id_at[slot]
        out[step] = ids
        state = table.share[ids] * (state >> _SCALE) + slot - table.first[ids]
        low = np.flatnonzero(state < _LOW)
        state[low] = (state[low] << _WORD) | block.words[at:at + len(low)]
        at += len(low)
    ids = out.ravel()[:tokens]
    if zlib.crc32(ids.astype("<u4")) != block.checksums[segment]:
        raise ValueError(f"segment {segment} does not match its checksum")
    return ids


def decode(block: Block, table: FrequencyTable) -> np.ndarray:
    return np.concatenate([decode_segment(block, s, table) for s in range(len(block.positions))])
