"""Depth-limited deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Suffixes are bucketed by their first two bytes and sorted with multikey quicksort to a shallow
depth, which resolves most of them. The remaining ties share a long common prefix. Each tied group
is sorted with a blind trie, which inspects only the byte positions where its members branch.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from foliomill.llm.arrays import sliding_uint64_windows, lengths_to_offsets, run_offsets

SHALLOW_DEPTH = 16


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the indices into ``starts`` in
    sorted order, and the offsets within that order of the groups sharing a ``depth``-byte prefix.
    """
    if depth < SHALLOW_DEPTH:
        raise ValueError(f"Suffixes are sorted to a depth of {SHALLOW_DEPTH} at least")
    keys = sliding_uint64_windows(data)
    ranks = _compute_shallow_ranks(keys, starts)
    order = ranks.argsort()
    ranks, group_offsets = ranks[order], run_offsets(ranks[order])

    # Skip groups whose suffixes are all equal, since their trie would be a single leaf.
    tied = np.flatnonzero(ranks[1:] == ranks[:-1])
    left_starts = starts[order[tied]]
    right_starts = starts[order[tied + 1]]
    differs = np.zeros(len(tied), bool)
    for offset in [*range(SHALLOW_DEPTH, depth - 8, 8), depth - 8]:
        differs |= keys[left_starts + offset] != keys[right_starts + offset]
    unresolved = np.unique(group_offsets.searchsorted(tied[differs], "right"))

    text = data.tobytes()
    target_indices = []
    source_indices = []
    new_ranks = []
    for group_start, group_end in zip(
        group_offsets[unresolved - 1].tolist(), group_offsets[unresolved].tolist()
    ):
        tails = [
            text[start + SHALLOW_DEPTH : start + depth]
            for start in starts[order[group_start:group_end]].tolist()
        ]
        rank = group_start
        target_indices += range(group_start, group_end)
        for leaf in group_with_blind_trie(tails):
            source_indices += [group_start + index for index in leaf]
            new_ranks += [rank] * len(leaf)
            rank += len(leaf)
    order[target_indices], ranks[target_indices] = order[source_indices], new_ranks
    return order, run_offsets(ranks)


def group_with_blind_trie(strings: Sequence[bytes]) -> Iterator[list[int]]:
    """Yield the indices of each group of identical strings, in ascending string order.

    All strings must have the same length. An internal node is a tuple of its branch position and
    its children, keyed by the byte at that position. A leaf is a list of indices. Insertion
    descends by branch positions only, compares the string with the leaf it reaches, and adds a
    branch at the first mismatch.
    """
    root: dict = {None: [0]}
    for index, string in enumerate(strings[1:], 1):
        node = root[None]
        while type(node) is tuple:
            position, children = node
            node = children.get(string[position]) or next(iter(children.values()))
        leaf_string = strings[node[0]]
        if leaf_string == string:
            node.append(index)
            continue
        xor_bit_length = (
            int.from_bytes(string) ^ int.from_bytes(leaf_string)
        ).bit_length()
        mismatch_pos = len(string) - (xor_bit_length + 7) // 8
        parent, key = root, None
        while type(node := parent[key]) is tuple and node[0] < mismatch_pos:
            parent, key = node[1], string[node[0]]
        if type(node) is tuple and node[0] == mismatch_pos:
            node[1][string[mismatch_pos]] = [index]
        else:
            parent[key] = (
                mismatch_pos,
                {leaf_string[mismatch_pos]: node, string[mismatch_pos]: [index]},
            )

    stack = [root[None]]
    while stack:
        node = stack.pop()
        if type(node) is tuple:
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            yield node


def _compute_shallow_ranks(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each suffix, count the suffixes that sort before it on the first ``SHALLOW_DEPTH`` bytes.

    Uses multikey quicksort with eight-byte characters. Each pass three-way partitions all
    unresolved ranges at once; ``low`` holds the start of each suffix's range.
    """
    n = len(starts)
    ranks = np.empty(n, np.int64)
    pivots = np.empty(n, np.uint64)
    # Each range uses its last element as the pivot, so shuffle to randomize pivot selection.
    active = np.random.default_rng(0).permutation(n)
    key = keys[starts[active]].astype(np.uint64)
    depth = np.zeros(n, np.int8)
    bucket = (key >> np.uint64(48)).astype(np.int64)
    low = lengths_to_offsets(np.bincount(bucket))[bucket]
    while len(active):
        pivots[low] = key
        pivot = pivots[low]
        less, equal = key < pivot, key == pivot
        n_less = np.bincount(low[less], minlength=n)[low]
        n_equal = np.bincount(low[equal], minlength=n)[low]
        low += n_less * ~less + n_equal * ~(less | equal)
        depth += equal * np.int8(8)
        done = equal & ((n_equal == 1) | (depth >= SHALLOW_DEPTH))
        tied = np.flatnonzero(equal & ~done)
        key[tied] = keys[starts[active[tied]] + depth[tied]]
        ranks[active[done]] = low[done]
        remaining = np.flatnonzero(~done)
        active = active[remaining]
        key = key[remaining]
        depth = depth[remaining]
        low = low[remaining]
    return ranks
