"""Pairwise moments of the numeric columns of one partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PAIR_MOMENTS_SCHEMA = (
    "a bigint, b bigint, n double, mean_a double, mean_b double, squares_a double, squares_b double, "
    "products double, min_a double, max_a double, min_b double, max_b double"
)


def pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition to one ``PAIR_MOMENTS_SCHEMA`` row per column pair, over rows where both are present.

    Entry [i, j] of each matrix below describes column i over the rows where column j is also present. Values are
    centered on the first batch's median, which keeps the sums of squares numerically stable for columns far from zero.
    """
    shift = None
    sums = 0.0
    minima = np.inf
    maxima = -np.inf
    for batch in filter(len, batches):
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_present = ~np.isnan(values)
        if shift is None:
            shift = np.ma.median(
                np.ma.masked_array(values, ~is_present), axis=0
            ).filled(0.0)
        shifted = np.where(is_present, values - shift, 0.0)
        mask = is_present.astype(float)
        sums = sums + np.stack(
            [
                mask.T @ mask,
                shifted.T @ mask,
                (shifted**2).T @ mask,
                shifted.T @ shifted,
            ]
        )
        minima = np.fmin(minima, _pair_extremes(np.fmin, values, is_present))
        maxima = np.fmax(maxima, _pair_extremes(np.fmax, values, is_present))
    if shift is None:
        return

    counts, totals, squares, products = sums
    a, b = np.nonzero(np.triu(counts, 1))
    n = counts[a, b]
    total_a = totals[a, b]
    total_b = totals[b, a]
    yield pa.record_batch(
        {
            "a": a,
            "b": b,
            "n": n,
            "mean_a": shift[a] + total_a / n,
            "mean_b": shift[b] + total_b / n,
            "squares_a": squares[a, b] - total_a**2 / n,
            "squares_b": squares[b, a] - total_b**2 / n,
            "products": products[a, b] - total_a * total_b / n,
            "min_a": minima[a, b],
            "max_a": maxima[a, b],
            "min_b": minima[b, a],
            "max_b": maxima[b, a],
        }
    )


def _pair_extremes(
    reducer: np.ufunc, values: np.ndarray, is_present: np.ndarray
) -> np.ndarray:
    is_complete = is_present.all(axis=1)
    complete_extrema = reducer.reduce(values[is_complete], axis=0, initial=np.nan)
    incomplete_extrema = [
        reducer.reduce(values[~is_complete & mask], axis=0, initial=np.nan)
        for mask in is_present.T
    ]
    return reducer(complete_extrema[:, None], np.column_stack(incomplete_extrema))
