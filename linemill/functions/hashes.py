"""Two standard hash functions over whole NumPy arrays of integers."""

import numpy as np

XX_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
MURMUR_FACTORS = np.array(
    [0x87C37B91114253D5, 0x4CF5AD432745937F, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53],
    np.uint64,
)


def xxhash64(*columns: np.ndarray) -> np.ndarray:
    """What the SQL function of this name gives for 32-bit and 64-bit integers, but unsigned."""
    one, two, three, four, five = XX_PRIMES
    state = np.array([42], np.uint64)
    for values in columns:
        state = state + five + values.itemsize
        if values.itemsize == 8:
            state = state ^ _rotate_left(values.view(np.uint64) * two, 31) * one
            state = _rotate_left(state, 27) * one + four
        else:
            state = state ^ values.view(np.uint32).astype(np.uint64) * one
            state = _rotate_left(state, 23) * two + three
        state = _xor_shift_right(
            _xor_shift_right(_xor_shift_right(state, 33) * two, 29) * three, 32
        )
    return state


def murmur3(values: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Both halves of the 128-bit MurmurHash3 of 64-bit integers."""
    one, two, three, four = MURMUR_FACTORS
    start = np.uint64(seed ^ values.itemsize)
    first = (_rotate_left(values.view(np.uint64) * one, 31) * two ^ start) + start
    first, second = (
        _xor_shift_right(
            _xor_shift_right(_xor_shift_right(half, 33) * three, 33) * four, 33
        )
        for half in (first, first + start)
    )
    return first + second, first + second + second


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _xor_shift_right(values: np.ndarray, bits: int) -> np.ndarray:
    return values ^ values >> bits
