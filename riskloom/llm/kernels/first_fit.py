"""First-fit bin packing in logarithmic time per item."""

from collections.abc import Iterator, Sequence


def first_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each item to the first bin it fits in, and yield the bin index and the item's offset within that bin.

    The bins are the leaves of a tournament tree, in which each node stores the maximum free space in its subtree.
    """
    num_leaves = 1 << (len(lengths) - 1).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    for length in lengths:
        if not 0 <= length <= capacity:
            raise ValueError(
                f"A piece of length {length} does not fit a sequence of {capacity}."
            )
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        yield node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
