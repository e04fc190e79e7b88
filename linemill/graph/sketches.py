"""HyperLogLog sketches for a block of nodes, register-compatible with `hll_sketch_agg`."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from linemill.functions.hashes import murmur3
from linemill.graph.blocks import Arrays

# As in Apache DataSketches, a *coupon* packs a register value above the address bits.
SEED, ADDRESS_BITS = 9001, 26
DENSE = -1
COUPON_BATCH_SIZE = 1 << 21
ROW_BATCH_SIZE = 1 << 10


@dataclass(frozen=True)
class Sketches:
    """A batch of sparse and dense HyperLogLog sketches.

    For a sparse sketch, `sizes` holds its number of `coupons`, which counts a small set exactly.
    A sketch whose size is `DENSE` has a row in `registers` instead.
    """

    sizes: np.ndarray
    coupons: np.ndarray
    registers: np.ndarray

    @staticmethod
    def of_each(members: np.ndarray, precision: int) -> "Sketches":
        """Create a single-element sketch for each 64-bit integer in `members`."""
        address_hash, rank_hash = murmur3(members, SEED)
        bit_lengths = (2 ** np.arange(64, dtype=np.uint64)).searchsorted(
            rank_hash, "right"
        )
        values = np.minimum(65 - bit_lengths, 63).astype(np.uint32)
        coupons = values << ADDRESS_BITS | address_hash.astype(np.uint32) % (
            1 << ADDRESS_BITS
        )
        empty_registers = np.empty((0, 1 << precision), np.uint8)
        return Sketches(np.ones(len(members), np.int32), coupons, empty_registers)

    @staticmethod
    def unions(
        count: int,
        precision: int,
        parts: Iterable[tuple[np.ndarray, np.ndarray, "Sketches"]],
    ) -> "Sketches":
        """Merge `parts` into `count` sketches.

        For each part `(target_indices, source_indices, sketches)`, the sketch at
        `source_indices[i]` is merged into the output sketch at `target_indices[i]`.
        """
        registers = np.zeros((count, 1 << precision), np.uint8)
        is_dense = np.zeros(count, bool)
        entry_batches = [np.empty(0, np.int64)]
        buffered_count = 0
        for target_indices, source_indices, sketches in parts:
            sizes = sketches.sizes[source_indices]
            is_source_dense = sizes == DENSE
            is_dense[target_indices[is_source_dense]] = True
            _scatter_max_rows(
                registers,
                target_indices[is_source_dense],
                sketches.registers,
                sketches._starts[source_indices[is_source_dense]],
            )
            sizes[is_source_dense] = 0
            offsets = np.repeat(
                sketches._starts[source_indices] - np.cumsum(sizes) + sizes, sizes
            )
            coupons = sketches.coupons[offsets + np.arange(len(offsets))]
            entry_batches.append(np.repeat(target_indices << 32, sizes) | coupons)
            if (buffered_count := buffered_count + len(coupons)) > COUPON_BATCH_SIZE:
                entry_batches = [_promote_to_dense(entry_batches, registers, is_dense)]
                buffered_count = 0
        entries = _promote_to_dense(entry_batches, registers, is_dense)
        sizes = np.where(is_dense, DENSE, np.bincount(entries >> 32, minlength=count))
        return Sketches(
            sizes.astype(np.int32), entries.astype(np.uint32), registers[is_dense]
        )

    def to_arrays(self) -> Arrays:
        """Encode the sketches as arrays that compress well.

        Registers are stored as offsets from their row minimum, with the low and high nibbles
        packed two per byte into separate arrays.
        """
        row_mins = self.registers.min(axis=1)
        left, right = np.hsplit(self.registers - row_mins[:, None], 2)
        return (
            self.sizes,
            self.coupons,
            row_mins,
            left & 15 | right << 4,
            left >> 4 | right & 240,
        )

    @staticmethod
    def from_arrays(arrays: Arrays, precision: int) -> "Sketches":
        """Decode sketches encoded by `to_arrays`."""
        sizes, coupons, row_mins, *nibble_arrays = arrays
        low, high = (
            nibbles.reshape(-1, 1 << (precision - 1)) for nibbles in nibble_arrays
        )
        registers = np.hstack([low & 15 | high << 4, low >> 4 | high & 240])
        return Sketches(sizes, coupons, registers + row_mins[:, None])

    def serialized(self) -> pa.Array:
        """Serialize dense sketches as HLL_8 for `hll_sketch_estimate`. Sparse ones become null."""
        count, num_registers = self.registers.shape
        header = [("preamble", "u1", 8), ("sums", "<f8", 3), ("zeros", "<i8")]
        records = np.zeros(count, [*header, ("registers", "u1", num_registers)])
        # Header length, version, family, precision, unused, union flag, minimum value, HLL_8.
        records["preamble"] = 10, 1, 7, num_registers.bit_length() - 1, 0, 16, 0, 10
        records["registers"] = self.registers
        values = np.arange(64)
        for start in range(0, count, ROW_BATCH_SIZE):
            batch = records[start : start + ROW_BATCH_SIZE]
            batch["zeros"] = np.count_nonzero(batch["registers"] == 0, axis=1)
            for column, mask in ((1, values < 32), (2, values >= 32)):
                batch["sums"][:, column] = (
                    (mask / 2.0**values).take(batch["registers"]).sum(1)
                )
        buffers = [None, pa.py_buffer(records.view(np.uint8))]
        dense_sketches = pa.Array.from_buffers(
            pa.binary(records.itemsize), count, buffers
        )
        return dense_sketches.cast(pa.binary()).take(
            pa.array(self._starts, mask=self.sizes != DENSE)
        )

    @cached_property
    def _starts(self) -> np.ndarray:
        """Each sketch's row index in `registers` if dense, or its offset in `coupons` if sparse."""
        is_dense = self.sizes == DENSE
        coupon_counts = np.maximum(self.sizes, 0)
        return np.where(
            is_dense, np.cumsum(is_dense) - 1, np.cumsum(coupon_counts) - coupon_counts
        )


def _scatter_max_rows(
    target: np.ndarray, target_indices: np.ndarray, source: np.ndarray, source_indices
) -> None:
    """Apply a row-wise `np.maximum.at`, in passes that each update a `target` row at most once."""
    order = np.argsort(target_indices)
    pass_ids = np.arange(len(target_indices)) - target_indices[order].searchsorted(
        target_indices[order]
    )
    for pass_indices in np.split(
        order[np.argsort(pass_ids)], np.cumsum(np.bincount(pass_ids))
    ):
        for start in range(0, len(pass_indices), ROW_BATCH_SIZE):
            batch = pass_indices[start : start + ROW_BATCH_SIZE]
            target[target_indices[batch]] = np.maximum(
                target[target_indices[batch]], source[source_indices[batch]]
            )


def _promote_to_dense(
    entry_batches: list[np.ndarray], registers: np.ndarray, is_dense: np.ndarray
) -> np.ndarray:
    """Move the coupons of large sets into registers and return the other entries, deduplicated.

    Each entry packs a sketch index above a 32-bit coupon.
    """
    count, num_registers = registers.shape
    entries = np.sort(np.concatenate(entry_batches))
    entries = entries[np.diff(entries, prepend=-1) > 0]
    is_dense |= np.bincount(entries >> 32, minlength=count) > max(
        7, 3 * num_registers // 32
    )
    should_promote = is_dense[entries >> 32]
    promoted = entries[should_promote]
    values = (promoted >> ADDRESS_BITS & 63).astype(np.uint8)
    np.maximum.at(
        registers.ravel(),
        (promoted >> 32) * num_registers + (promoted & num_registers - 1),
        values,
    )
    return entries[~should_promote]
