"""Static range asymmetric numeral system for lists of token ids.

A message holds one frequency table and any number of blocks coded with it.
A block is 65,536 ids, dealt in turn to 256 interleaved coder states.  Each
block starts with a checkpoint (its states and the length of its stream) and
the checksum of its ids, so any block can be decoded, and checked, alone or
beside others.  NumPy advances all states of all blocks together.

Layout, little-endian: ``HEADER``; the table's ids and frequencies (uint32
each); per block its checksum and stream length (uint32 each); all states
(uint64); all streams (uint32 words).
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 256
BLOCK = 65_536
#: Magic, scale bits, ids in the message, ids in the table.
HEADER = struct.Struct("<4sIQI")
MAGIC = b"ANS1"
#: States stay at or above this between steps; a step moves at most one word.
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids that occur, their frequencies out of ``2 ** bits``, and ``bits``."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    bits = max(16, int(len(symbols)).bit_length() + 1)
    spare = (1 << bits) - len(symbols)
    frequencies = 1 + counts[symbols] * spare // len(ids)
    frequencies[np.argmax(frequencies)] += (1 << bits) - frequencies.sum()
    return symbols.astype("<u4"), frequencies.astype("<u4"), bits


def encode(ids: np.ndarray) -> bytes:
    """One message of ``ids``, an array of unsigned 32-bit integers."""
    n = len(ids)
    if not n:
        return HEADER.pack(MAGIC, 0, 0, 0)
    symbols, frequencies, bits = frequency_table(ids)
    slot_count, slot_start = np.zeros((2, int(symbols[-1]) + 1), np.uint64)
    slot_count[symbols] = frequencies
    slot_start[symbols] = np.cumsum(frequencies) - frequencies
    blocks = -(-n // BLOCK)
    filled = np.full(blocks * BLOCK, symbols[np.argmax(frequencies)], np.uint32)
    filled[:n] = ids
    steps = filled.reshape(blocks, BLOCK // LANES, LANES).swapaxes(0, 1)
    states = np.full((blocks, LANES), LOW)
    words = np.zeros(steps.shape, "<u4")
    moved = np.zeros(steps.shape, bool)
    for step in range(len(steps) - 1, -1, -1):  # decoding runs the other way
        count, start = slot_count[steps[step]], slot_start[steps[step]]
        full = moved[step] = states >= count << np.uint64(63 - bits)
        words[step] = states  # keeps the low word
        states = np.where(full, states >> WORD, states)
        whole = states // count
        states = (whole << np.uint64(bits)) + (states - whole * count) + start
    streams = [words[:, b][moved[:, b]] for b in range(blocks)]
    heads = np.array([(zlib.crc32(ids[b * BLOCK : (b + 1) * BLOCK]), len(s)) for b, s in enumerate(streams)], "<u4")
    return b"".join(
        [HEADER.pack(MAGIC, bits, n, len(symbols)), symbols.tobytes(), frequencies.tobytes(), heads.tobytes()]
        + [states.astype("<u8").tobytes(), *(s.tobytes() for s in streams)]
    )


def decode(message: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The message's ids, or those of some of its blocks (``last_block`` excluded).

    Raises ValueError when the message is not one, or fails a checksum.
    """
    magic, bits, n, n_symbols = HEADER.unpack_from(message)
    if magic != MAGIC:
        raise ValueError("not a token message")
    if not n:
        return np.zeros(0, "<u4")
    at = HEADER.size
    symbols, frequencies = np.frombuffer(message, "<u4", 2 * n_symbols, at).reshape(2, n_symbols)
    at += 8 * n_symbols
    blocks = -(-n // BLOCK)
    heads = np.frombuffer(message, "<u4", 2 * blocks, at).reshape(blocks, 2)
    at += 8 * blocks
    states = np.frombuffer(message, "<u8", blocks * LANES, at).reshape(blocks, LANES)
    at += 8 * blocks * LANES
    chosen = slice(first_block, blocks if last_block is None else min(last_block, blocks))
    ends = np.cumsum(heads[:, 1], dtype=np.int64)
    # One word of padding: states that need none still look at the next word.
    stream = np.append(np.frombuffer(message, "<u4", int(ends[-1]), at), np.uint32(0)).astype(np.uint64)
    position = (ends - heads[:, 1])[chosen, None]
    states = states[chosen].astype(np.uint64)
    starts = np.cumsum(frequencies) - frequencies
    symbol_at = np.repeat(np.arange(n_symbols), frequencies)
    slots, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    counts, starts = frequencies.astype(np.uint64), starts.astype(np.uint64)
    steps = np.empty((BLOCK // LANES, *states.shape), "<u4")
    for step in range(len(steps)):
        slot = states & mask
        symbol = symbol_at[slot]
        steps[step] = symbols[symbol]
        states = counts[symbol] * (states >> slots) + slot - starts[symbol]
        empty = states < LOW
        taken = np.cumsum(empty, axis=1)
        refill = stream[np.minimum(position + taken - empty, len(stream) - 1)]
        states = np.where(empty, states << WORD | refill, states)
        position = position + taken[:, -1:]
    ids = steps.swapaxes(0, 1).reshape(-1)[: n - chosen.start * BLOCK]
    for b, checksum in enumerate(heads[chosen, 0]):
        if zlib.crc32(ids[b * BLOCK : (b + 1) * BLOCK]) != checksum:
            raise ValueError(f"block {chosen.start + b} fails its checksum")
    return ids
