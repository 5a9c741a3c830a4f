"""Multiway number partitioning with the largest differencing method (Karmarkar and Karp, 1982)."""

import heapq
import math
from collections.abc import Mapping

Window = tuple[int, list[int]]  # (total load, item ids)
Part = tuple[int, int, int]  # a slice of an item: (item id, start offset, length)


def partition_by_differencing(sizes: Mapping[int, int], n_windows: int) -> list[Window]:
    """Partition items into at most ``n_windows`` windows with approximately equal loads.

    Each item starts as its own partial partition. The two partitions with the largest spread
    between maximum and minimum load are merged, pairing the fullest windows of one with the
    emptiest of the other, until one remains. Each partition is a min-heap of its non-empty windows.
    """
    heap = [(-size, item, size, [(size, [item])]) for item, size in sizes.items()]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, partition_id, max_load, larger = heapq.heappop(heap)
        _, _, other_max_load, smaller = heapq.heappop(heap)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort()
        for i in reversed(range(len(larger) + len(smaller) - n_windows)):
            load, items = heapq.heappop(larger)
            smaller[i] = (load + smaller[i][0], items + smaller[i][1])
        for window in smaller:
            heapq.heappush(larger, window)
        max_load = max(max_load, other_max_load, max(smaller)[0])
        min_load = larger[0][0] if len(larger) == n_windows else 0
        heapq.heappush(heap, (min_load - max_load, partition_id, max_load, larger))
    return heap[0][3] if heap else []


def pack_windows(sizes: list[int], capacity: int, slack: int) -> list[list[int]]:
    """Bin-pack items no larger than ``capacity`` and return the item indices for each window.

    Differencing starts with the minimum number of windows for the total size. If any overflow,
    the windows at most ``slack`` below capacity are kept and the other items are partitioned
    again. The number of windows increases whenever an attempt produces none to keep.
    """
    packed = [[item] for item, size in enumerate(sizes) if size == capacity]
    pending = {item: size for item, size in enumerate(sizes) if size < capacity}
    n_extra_windows = 0
    while pending:
        windows = partition_by_differencing(
            pending, math.ceil(sum(pending.values()) / capacity) + n_extra_windows
        )
        overflow = sum(max(0, load - capacity) for load, _ in windows)
        min_load = capacity - slack if overflow else 0
        accepted = [items for load, items in windows if min_load <= load <= capacity]
        n_extra_windows = (
            0 if accepted else n_extra_windows + math.ceil(overflow / capacity)
        )
        packed += accepted
        for items in accepted:
            for item in items:
                del pending[item]
    return packed


def compact_windows(
    windows: list[list[Part]], capacity: int, slack: int
) -> list[list[Part]]:
    """Remove the emptiest windows by splitting their items across gaps larger than ``slack``."""

    def get_free_space(window: list[Part]) -> int:
        return capacity - sum(length for _, _, length in window)

    full = [window for window in windows if get_free_space(window) <= slack]
    underfilled = sorted(
        (window for window in windows if get_free_space(window) > slack),
        key=get_free_space,
    )
    n_removable = sum(map(get_free_space, underfilled)) // capacity
    pending = [part for _ in range(n_removable) for part in underfilled.pop()]
    for window in reversed(underfilled):
        while pending and (free_space := get_free_space(window)):
            item, start, length = pending.pop()
            window.append((item, start, min(length, free_space)))
            if length > free_space:
                pending.append((item, start + free_space, length - free_space))
    return full + underfilled
