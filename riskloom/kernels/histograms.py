"""Gradient boosting histograms: residual sums by tree node and feature bin over the row blocks in one task.

Thresholds are indexed globally across features, and each bin takes the index of its lower threshold. A feature's lowest
bin is never stored, since it can be derived from the node total. Mutually exclusive features, such as the one-hot
indicators of a categorical column, can therefore be bundled into one column of small integer codes. Interpolated
indicators have too many bins to bundle, so the few rows above their lowest bin are stored sparsely instead.

Residuals are quantized to multiples of ``RESIDUAL_UNIT``, so their sums are exact however the blocks are partitioned.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from riskloom.kernels.arrays import iter_feature_columns
from riskloom.kernels.passes import whole
from riskloom.kernels.trees import ROOT, children

# A block's row count and residual sum (each residual is at most 4) are packed into one 64-bit accumulator.
BLOCK_ROWS = 2**16
RESIDUAL_UNIT = 2.0**-27
_COUNT_BITS = 17
# Up to this fraction of a block's rows, sparse entries are faster to aggregate than a dense column.
_LISTED_SHARE = 1 / 8

Block = dict
# Maps each split node to its threshold index and the last threshold index of the same feature.
Splits = Mapping[int, tuple[int, int]]
Leaves = Mapping[int, float]


def compute_bin_thresholds(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints between distinct values that define at most ``max_bins`` bins of roughly equal weight."""
    values, inverse = np.unique(values, return_inverse=True)
    weights = np.bincount(inverse, weights)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return midpoints
    steps = np.arange(1, max_bins)
    quantile_indices = np.searchsorted(
        weights.cumsum() - weights / 2, steps * weights.sum() / max_bins, side="right"
    )
    # Shift thresholds that would coincide at a frequent value to the following values.
    distinct_indices = (
        np.maximum.accumulate(np.maximum(quantile_indices - steps, 0)) + steps
    )
    return midpoints[distinct_indices[distinct_indices < len(values)] - 1]


def to_blocks(
    batches: Iterable[pa.RecordBatch], thresholds: Mapping[int, np.ndarray]
) -> Iterator[Block]:
    """Bin (``label``, ``vector``) rows into blocks of up to ``BLOCK_ROWS`` rows, regardless of input batch size."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= BLOCK_ROWS:
            table = pa.Table.from_batches(buffer)
            buffer = table.slice(BLOCK_ROWS).to_batches()
            yield _bin_features(table.slice(0, BLOCK_ROWS), thresholds)
    if sum(map(len, buffer)):
        yield _bin_features(pa.Table.from_batches(buffer), thresholds)


def next_residuals(
    block: Block,
    latest: Sequence[tuple[Splits, Leaves]],
    share: float,
    seed: Sequence[int],
) -> Block:
    """Add each model's latest tree to its margins, which determine the next residuals, and resample the rows."""
    full_block = whole(block)
    margins = [
        (
            block["margins"][model] + _predict_leaf_values(full_block, splits, leaves)
            if leaves
            else 0.0
        )
        for model, (splits, leaves) in enumerate(latest)
    ]
    sample_mask = (
        np.random.default_rng([*seed, *block["key"]]).random(
            len(full_block["labels"]), np.float32
        )
        < share
    )
    return {**block, "margins": margins, "drawn": np.packbits(sample_mask)}


def build_node_histograms(
    blocks: Iterable[Block],
    wanted: Mapping[int, tuple[Splits, Sequence[int]]],
    num_bins: int,
) -> np.ndarray:
    """Return sampled row counts and residual sums by node, class and bin for the ``wanted`` nodes, in model order.

    An extra final bin holds the node total.
    """
    histograms = np.zeros(
        (2, sum(len(nodes) for _, nodes in wanted.values()), 2, num_bins + 1), np.int64
    )
    for block in map(whole, blocks):
        packed_sums = np.concatenate(
            [
                _build_block_histograms(block, model, *tree)
                for model, tree in wanted.items()
            ]
        )
        histograms[0] += packed_sums & (2**_COUNT_BITS - 1)
        histograms[1] += packed_sums >> _COUNT_BITS
    return histograms


def _build_block_histograms(
    block: Block, model: int, splits: Splits, nodes: Sequence[int]
) -> np.ndarray:
    """Build a block's packed histograms, pairing columns whose joint histogram is small relative to the row count."""
    rows, group_ids, packed_stats = _get_node_rows(block, model, splits, nodes)
    flat_indices = np.empty(len(group_ids), np.intp)
    offsets_by_size = {}

    def get_codes(column: int) -> np.ndarray:
        return (
            block["codes"][column].take(rows, mode="clip")
            if splits
            else block["codes"][column]
        )

    def build_histogram(values: np.ndarray, size: int) -> np.ndarray:
        histogram = np.zeros((len(nodes), 2, size), np.int64)
        if size not in offsets_by_size:
            offsets_by_size[size] = (group_ids * size).astype(
                np.min_scalar_type(histogram.size)
            )
        flat_indices[:] = offsets_by_size[size] + values
        np.add.at(histogram.ravel(), flat_indices, packed_stats)
        return histogram

    histograms, sizes = [], block["sizes"]
    while (column := len(histograms)) < len(sizes):
        dims = sizes[column : column + 2]
        if len(dims) == 2 and 2 * len(nodes) * dims[0] * dims[1] < len(group_ids):
            joint = build_histogram(
                get_codes(column).astype(np.uint16) * dims[1] + get_codes(column + 1),
                dims[0] * dims[1],
            )
            histograms += [
                joint.reshape(len(nodes), 2, *dims).sum(axis=axis) for axis in (3, 2)
            ]
        else:
            histograms.append(build_histogram(get_codes(column), sizes[column]))
    bin_positions = np.cumsum([0, *sizes])[block["bin_columns"]] + block["bin_codes"]
    totals = histograms[0].sum(axis=-1)
    packed_sums = np.dstack([*histograms, np.zeros_like(totals), totals]).take(
        np.append(bin_positions, -1), axis=-1
    )
    if len(block["listed_rows"]):
        positions = np.full(len(block["labels"]), -1, np.int32)
        positions[rows] = np.arange(len(packed_stats), dtype=np.int32)
        positions = positions.take(block["listed_rows"])
        entries = np.flatnonzero(positions >= 0)
        positions = positions.take(entries)
        sparse_indices = group_ids.take(positions) * packed_sums.shape[-1] + block[
            "listed_bins"
        ].take(entries)
        np.add.at(packed_sums.ravel(), sparse_indices, packed_stats.take(positions))
    return packed_sums


def _get_node_rows(
    block: Block, model: int, splits: Splits, nodes: Sequence[int]
) -> tuple[np.ndarray | slice, np.ndarray, np.ndarray]:
    """Return the rows to aggregate, their (node, class) group IDs, and their packed (residual, count) values.

    Most rows are sampled, so at the root it is faster to give the rest zero weight than to filter them out.
    """
    sample_mask = np.unpackbits(block["drawn"], count=len(block["labels"])).view(bool)
    rows = slice(None)
    offsets = np.zeros(1, np.intp)
    counts = sample_mask
    if splits:
        node_masks = _iter_node_masks(block, splits, ROOT, sample_mask)
        rows_by_node = {
            number: np.flatnonzero(node_mask)
            for number, node_mask in node_masks
            if number in nodes
        }
        rows = np.concatenate([rows_by_node[number] for number in nodes])
        counts = 1
        offsets = np.repeat(
            2 * np.arange(len(nodes)), [len(rows_by_node[number]) for number in nodes]
        )
    return (
        rows,
        offsets + block["labels"][rows],
        ((_compute_residuals(block, model, rows) << _COUNT_BITS) + 1) * counts,
    )


def _compute_residuals(
    block: Block, model: int, rows: np.ndarray | slice
) -> np.ndarray:
    """Return residuals in units of ``RESIDUAL_UNIT``. A model's first tree has no margins yet and fits the labels."""
    signs = 2.0 * block["labels"][rows] - 1
    margins = block["margins"][model]
    residuals = (
        4 * signs / (1 + np.exp(signs * margins[rows])) if np.ndim(margins) else signs
    )
    return np.rint(residuals / RESIDUAL_UNIT).astype(np.int64)


def _predict_leaf_values(block: Block, splits: Splits, leaves: Leaves) -> np.ndarray:
    leaf_indices = np.zeros(len(block["labels"]), np.min_scalar_type(len(leaves)))
    values = []
    for number, node_mask in _iter_node_masks(
        block, splits, ROOT, np.ones(len(leaf_indices), bool)
    ):
        leaf_indices += node_mask.view(np.uint8) * np.array(
            [len(values)], leaf_indices.dtype
        )
        values.append(leaves[number])
    return np.take(values, leaf_indices)


def _bin_features(table: pa.Table, thresholds: Mapping[int, np.ndarray]) -> Block:
    """Bin each feature and assign it a code range in the first column that is unused in all rows above its lowest bin.

    A sparse feature with multiple thresholds gets column -1, and its row indices are stored sorted by bin.
    """
    dtype = np.min_scalar_type(max(map(len, thresholds.values()), default=0))
    capacity = np.iinfo(dtype).max + 1
    codes = [np.zeros(len(table), dtype)]
    last_codes = [0]
    bin_columns = []
    bin_codes = []
    sparse_rows = [np.zeros(0, np.uint16)]
    sparse_bins = [np.zeros(0, np.int32)]
    for edges, (rows, values) in zip(
        thresholds.values(),
        iter_feature_columns(table["vector"].combine_chunks(), thresholds),
        strict=True,
    ):
        bins = np.full(len(table), np.searchsorted(edges, 0.0), dtype)
        bins[rows] = np.searchsorted(edges, values)
        is_nonzero = bins > 0
        if len(edges) > 1 and np.count_nonzero(is_nonzero) <= _LISTED_SHARE * len(
            table
        ):
            nonzero_rows = np.flatnonzero(is_nonzero)
            sparse_rows.append(
                nonzero_rows[bins[nonzero_rows].argsort(kind="stable")].astype(
                    np.uint16
                )
            )
            sparse_bins.append(
                bins[sparse_rows[-1]].astype(np.int32) + len(bin_codes) - 1
            )
            bin_columns += [-1] * len(edges)
            bin_codes += [0] * len(edges)
            continue
        candidates = (
            column
            for column, last in enumerate(last_codes)
            if last + len(edges) < capacity
        )
        column = next(
            (column for column in candidates if not (codes[column] * is_nonzero).any()),
            len(codes),
        )
        if column == len(codes):
            codes.append(np.zeros(len(table), dtype))
            last_codes.append(0)
        codes[column] += (bins + last_codes[column]) * is_nonzero
        bin_columns += [column] * len(edges)
        bin_codes += range(last_codes[column] + 1, last_codes[column] + len(edges) + 1)
        last_codes[column] += len(edges)
    return {
        "codes": codes,
        "sizes": [last + 1 for last in last_codes],
        "bin_columns": np.array(bin_columns, np.int32),
        "bin_codes": np.array(bin_codes, np.int32),
        "listed_rows": np.concatenate(sparse_rows),
        "listed_bins": np.concatenate(sparse_bins),
        "labels": table["label"].to_numpy().astype(np.int8),
    }


def _iter_node_masks(
    block: Block, splits: Splits, number: int, node_mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    if number not in splits:
        yield number, node_mask
        return
    is_above = node_mask & _is_above(block, *splits[number])
    for child, child_mask in zip(
        children(number), (node_mask ^ is_above, is_above), strict=True
    ):
        yield from _iter_node_masks(block, splits, child, child_mask)


def _is_above(block: Block, threshold_idx: int, last: int) -> np.ndarray:
    if (column := block["bin_columns"][threshold_idx]) >= 0:
        # Codes are unsigned, so those below the threshold wrap around past the feature's code range.
        return (
            block["codes"][column] - int(block["bin_codes"][threshold_idx])
            <= last - threshold_idx
        )
    start, end = block["listed_bins"].searchsorted(
        np.array([threshold_idx, last + 1], np.int32)
    )
    is_above = np.zeros(len(block["labels"]), bool)
    is_above[block["listed_rows"][start:end]] = True
    return is_above
