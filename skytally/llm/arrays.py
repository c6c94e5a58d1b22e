"""NumPy helpers for ragged arrays, represented as a flat array of values plus row offsets."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values."""
    values = values + _GOLDEN
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    values = left * _GOLDEN
    values += right
    values ^= values >> 32
    values *= _FIRST
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row indices of the elements at the given positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows. For boolean input, count the true values."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values[: offsets[-1]], offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any column differs from its previous value."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal elements."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers. Sorting packed (key, index) pairs is several times faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> (63 - index_bits):
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values in order of appearance. Return each distinct value's first index, and the codes."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.flatnonzero(run_starts(np.maximum.accumulate(codes))), codes


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open spans and merge overlapping ones. Adjacent spans are merged only within the same row."""
    order = stable_argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = run_starts(row_indices_at(offsets, starts))
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return an Arrow binary array containing the raw bytes of each row."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


class SortedHashes:
    """Distinct 64-bit hashes in ascending order, indexed by their leading bits so a lookup takes about one probe."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = len(hashes).bit_length() + 1
        self._shift = 64 - prefix_bits
        self._hashes = np.append(hashes, ~np.uint64(0))
        self._directory = np.zeros(1 << prefix_bits, np.int32)
        np.cumsum(
            np.bincount(self._slots(hashes), minlength=1 << prefix_bits)[:-1],
            out=self._directory[1:],
        )

    def __len__(self) -> int:
        return len(self._hashes) - 1

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query hash, or -1 if it is not found."""
        indices = self._directory[self._slots(queries)].astype(np.int64)
        pending = np.flatnonzero(self._hashes[indices] < queries)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._hashes[indices[pending]] < queries[pending]]
        return np.where(
            (self._hashes[indices] == queries) & (indices < len(self)), indices, -1
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)
