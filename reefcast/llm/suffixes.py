"""Deep-shallow sorting of suffixes.

Suffixes are first ordered by their next eight bytes at a time, all tied groups in one pass,
down to a shallow depth (multikey quicksort with eight-byte characters). Groups that are
still tied there share a long prefix, where comparing byte by byte would go over it again
and again; each of these goes into a blind trie, which looks at branching bytes only and
compares a new suffix with a single stored one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHALLOW = 32


class _Trie:
    """Node of a blind trie: branches at byte `depth`, or holds equal suffixes."""

    __slots__ = ("depth", "branches", "members")

    def __init__(self, depth: int, members: list[int] | None = None):
        self.depth, self.members, self.branches = depth, members, {}


def _blind_order(texts: list[bytes]) -> Iterator[list[int]]:
    """Numbers of equal texts together, in order; all texts have one length."""
    length = len(texts[0])
    root = _Trie(length, [0])
    for i in range(1, len(texts)):
        new, path, node = texts[i], [], root
        while node.members is None:
            path.append(node)
            node = node.branches.get(new[node.depth]) or next(iter(node.branches.values()))
        old = texts[node.members[0]]
        if new == old:
            node.members.append(i)
            continue
        differ = int.from_bytes(new, "big") ^ int.from_bytes(old, "big")
        common = length - (differ.bit_length() + 7) // 8
        above = None
        for step in path:
            if step.depth >= common:
                break
            above = step
        below = above.branches[new[above.depth]] if above else root
        if below.members is None and below.depth == common:
            below.branches[new[common]] = _Trie(length, [i])
            continue
        fork = _Trie(common)
        fork.branches = {old[common]: below, new[common]: _Trie(length, [i])}
        if above:
            above.branches[new[above.depth]] = fork
        else:
            root = fork
    todo = [root]
    while todo:
        node = todo.pop()
        if node.members is not None:
            yield node.members
        else:
            todo += [node.branches[b] for b in sorted(node.branches, reverse=True)]


def sort_suffixes(text: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes of `text` that start at `at`, by their first `length` bytes.

    Returns the order and, for each place in it, the number of its group of equal ones.
    `text` holds at least `length` bytes after every start.
    """
    order, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    shallow = min(SHALLOW, length)
    for depth in range(0, shallow, 8):
        width = min(8, shallow - depth)
        word = np.zeros(len(at), np.uint64)
        for i in range(width):
            word = (word << np.uint64(8)) | text[at[order] + depth + i]
        sort = np.lexsort((word, group))
        order, group, word = order[sort], group[sort], word[sort]
        group = np.cumsum(np.concatenate(([0], (group[1:] != group[:-1]) | (word[1:] != word[:-1])))) if len(at) else group
    if length > shallow and len(at):
        data, first = text.tobytes(), np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        group = np.zeros(len(at), np.int64)
        group[first] = 1
        ends = np.append(first[1:], len(at))
        for a, b in zip(first[ends - first > 1].tolist(), ends[ends - first > 1].tolist()):
            own = order[a:b]
            starts = (at[own] + shallow).tolist()
            done, sorted_own = a, []
            for equal in _blind_order([data[s : s + length - shallow] for s in starts]):
                group[done] = 1
                done += len(equal)
                sorted_own += equal
            order[a:b] = own[sorted_own]
        group = np.cumsum(group) - 1
    return order, group
