"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128; the last block is padded by repeating the last value. The block
layout is:

    minimum      4 bytes, little-endian; subtracted from every value
    width        1 byte: bit width of the block's 90th percentile
    exceptions   1 byte: number of values that exceed the width
    high bytes   1 byte: bytes needed for the high bits of the largest exception
    low bits     ``width`` bit planes of 16 bytes; plane b holds bit b of every value
    positions    1 byte per exception: its index in the block
    high bits    ``high bytes`` per exception, little-endian

Processing is vectorized across blocks: each is a row of a matrix sized for the largest possible
block, with a mask marking the bytes in use.
"""

import numpy as np

BLOCK_SIZE = 128
PERCENTILE = 90
MAX_EXCEPTIONS = BLOCK_SIZE * (100 - PERCENTILE) // 100
PLANE_BYTES = BLOCK_SIZE // 8
HEADER_BYTES = 7
SECTION_OFFSETS = np.cumsum([HEADER_BYTES, 32 * PLANE_BYTES, MAX_EXCEPTIONS])


def _bits_needed(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _used_bytes_mask(header: np.ndarray) -> np.ndarray:
    width, n_exceptions, high_bytes = (header[:, [i]].astype(int) for i in (4, 5, 6))
    byte_indices = np.arange(4 * MAX_EXCEPTIONS)
    return np.hstack(
        [
            np.ones_like(header, bool),
            np.arange(32 * PLANE_BYTES) < width * PLANE_BYTES,
            np.arange(MAX_EXCEPTIONS) < n_exceptions,
            (byte_indices // 4 < n_exceptions) & (byte_indices % 4 < high_bytes),
        ]
    )


def pack(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array. Return the payload and its block offsets, including the end offset."""
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    minimum = blocks.min(axis=1, keepdims=True)
    offsets = blocks - minimum
    width = _bits_needed(np.sort(offsets)[:, [BLOCK_SIZE - 1 - MAX_EXCEPTIONS]])

    planes = np.zeros((len(blocks), 32, PLANE_BYTES), np.uint8)
    for bit in range(width.max()):
        planes[:, bit] = np.packbits(offsets & (1 << bit) != 0, axis=1)

    overflow = offsets >> width
    rows, columns = np.nonzero(overflow)
    slots = np.arange(len(rows)) - np.searchsorted(rows, rows)
    positions = np.zeros((len(blocks), MAX_EXCEPTIONS), np.uint8)
    high_bits = np.zeros((len(blocks), MAX_EXCEPTIONS), "<u4")
    positions[rows, slots], high_bits[rows, slots] = columns, overflow[rows, columns]

    n_exceptions = np.count_nonzero(high_bits, axis=1, keepdims=True).astype(np.uint8)
    high_bytes = (_bits_needed(high_bits.max(axis=1, keepdims=True)) + 7) // 8
    header = np.hstack([minimum.view(np.uint8), width, n_exceptions, high_bytes])
    matrix = np.hstack(
        [header, planes.reshape(len(blocks), -1), positions, high_bits.view(np.uint8)]
    )
    used_mask = _used_bytes_mask(header)
    return matrix[used_mask].tobytes(), np.append(0, np.cumsum(used_mask.sum(axis=1)))


def unpack(
    payload: bytes, block_offsets: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Decode the non-empty range ``[start, end)``, reading only the blocks that overlap it."""
    first_block = start // BLOCK_SIZE
    bounds = block_offsets[first_block : (end - 1) // BLOCK_SIZE + 2]
    data = np.frombuffer(payload, np.uint8)
    used_mask = _used_bytes_mask(data[bounds[:-1, None] + np.arange(HEADER_BYTES)])
    matrix = np.zeros(used_mask.shape, np.uint8)
    matrix[used_mask] = data[bounds[0] : bounds[-1]]
    header, planes, positions, high_bits = np.hsplit(matrix, SECTION_OFFSETS)
    width = header[:, 4]

    blocks = np.zeros((len(matrix), BLOCK_SIZE), "<u4")
    for bit, plane in enumerate(np.hsplit(planes, 32)[: width.max()]):
        blocks |= np.unpackbits(plane, axis=1).astype("<u4") << bit
    high_bits = high_bits.copy().view("<u4")
    rows, slots = np.nonzero(high_bits)
    blocks[rows, positions[rows, slots]] |= high_bits[rows, slots] << width[rows]
    blocks += header[:, :4].copy().view("<u4")
    return blocks.ravel()[
        start - first_block * BLOCK_SIZE : end - first_block * BLOCK_SIZE
    ]
