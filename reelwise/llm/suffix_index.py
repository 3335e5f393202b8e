"""A suffix array over one shard of training text, with vectorized binary search for batches of patterns."""

import numpy as np


class SuffixIndex:
    """A suffix array over a string of positive symbols, sorted by the first ``depth`` symbols of each suffix.

    The sentinel 0 ends any match and must terminate the string.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        size = len(symbols)
        keys = np.where(symbols > 0, symbols + size, np.arange(size))
        order = np.arange(size)
        rank = np.zeros(size, np.int64)
        unresolved = np.arange(size)
        prefix_length = 1
        # Sort by prefix doubling, skipping suffixes that already have a unique rank.
        while len(unresolved):
            sort_idx = np.argsort(keys)
            order[unresolved] = order[unresolved][sort_idx]
            is_run_start = np.diff(keys[sort_idx], prepend=-1) != 0
            rank[order[unresolved]] = np.maximum.accumulate(unresolved * is_run_start)
            unresolved = unresolved[
                ~(is_run_start & np.append(is_run_start[1:], True))
                & (prefix_length < depth)
            ]
            keys = (
                rank[order[unresolved]] * size + rank[order[unresolved] + prefix_length]
            )
            prefix_length = 2 * prefix_length
        self._symbols = symbols
        self.suffixes = order[np.count_nonzero(symbols == 0) :]

    def search(
        self,
        source: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        upper_bound: bool = False,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's insertion point and the length of its longest common prefix (LCP) with any suffix.

        Patterns are slices of ``source``. The insertion point is before the suffixes that start with the pattern, or
        after them if ``upper_bound`` is set.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.suffixes))
        low_lcp, high_lcp = np.zeros((2, len(starts)), np.int64)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            suffix = self.suffixes[middle]
            start = starts[active]
            length = lengths[active]
            # A prefix shared with both ends of the search interval is shared with every suffix in it, so skip it.
            lcp = np.minimum(low_lcp[active], high_lcp[active])
            matching = np.flatnonzero(lcp < length)
            while len(matching):
                matching = matching[
                    self._symbols[suffix[matching] + lcp[matching]]
                    == source[start[matching] + lcp[matching]]
                ]
                lcp[matching] += 1
                matching = matching[lcp[matching] < length[matching]]
            suffix_is_smaller = self._symbols[suffix + lcp] < source.take(
                start + lcp, mode="clip"
            )
            go_right = np.where(lcp == length, upper_bound, suffix_is_smaller)
            low[active[go_right]], low_lcp[active[go_right]] = (
                middle[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], high_lcp[active[~go_right]] = (
                middle[~go_right],
                lcp[~go_right],
            )
        return low, np.maximum(low_lcp, high_lcp)

    def intervals(
        self, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the interval of suffixes that start with each pattern.

        Return the starts and sizes of the distinct intervals, and each pattern's interval index.
        """
        bounds = np.stack(
            [self.search(source, starts, lengths, upper)[0] for upper in (False, True)],
            axis=1,
        )
        distinct, interval_idx = np.unique(bounds, axis=0, return_inverse=True)
        return distinct[:, 0], distinct[:, 1] - distinct[:, 0], interval_idx.ravel()
