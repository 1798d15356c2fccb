"""Finding equal substrings by sorting the suffixes of a byte buffer.

Deep-shallow sorting: a multikey quicksort, whose characters are eight bytes wide,
orders the suffixes to a shallow depth. Suffixes that still agree there have
long common prefixes; each such group is ordered by a blind trie, which looks
only at the bytes where its members part and compares one whole suffix per insertion.
"""

from __future__ import annotations

import numpy as np

SHALLOW_BYTES = 32


class BlindTrie:
    """Strings of one length by the places where they differ; equal strings share a leaf."""

    def __init__(self):
        self.root = None

    def insert(self, text: bytes, item: int) -> None:
        if self.root is None:
            self.root = (text, [item])
            return
        node = self.root
        while isinstance(node, list):  # a branch: [place, {byte: node}]
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[0] == text:
            node[1].append(item)
            return
        place = next(i for i, (a, b) in enumerate(zip(text, node[0])) if a != b)
        other = node[0][place]
        parent, node = None, self.root
        while isinstance(node, list) and node[0] < place:
            parent, node = node, node[1][text[node[0]]]
        if isinstance(node, list) and node[0] == place:
            node[1][text[place]] = (text, [item])
            return
        branch = [place, {other: node, text[place]: (text, [item])}]
        if parent is None:
            self.root = branch
        else:
            parent[1][text[parent[0]]] = branch

    def leaves(self) -> list[list[int]]:
        """The items of equal strings, in the order of the strings."""
        found, todo = [], [self.root] if self.root else []
        while todo:
            node = todo.pop()
            if isinstance(node, list):
                todo.extend(node[1][b] for b in sorted(node[1], reverse=True))
            else:
                found.append(node[1])
        return found


def _wide_characters(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    out = np.zeros(len(starts), dtype=np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | data[starts + k]
    return out


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int, shallow: int = SHALLOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Orders the suffixes at ``starts`` by their first ``length`` bytes.

    Returns the order and, for each place in it, the number of its group of equal strings. Every suffix must have
    ``length`` bytes, and ``length`` may not be below ``shallow``, a multiple of eight.
    """
    order = np.arange(len(starts))
    group = np.zeros(len(starts), dtype=np.int64)
    for depth in range(0, shallow, 8):
        size = np.bincount(group, minlength=1)
        open_ = np.flatnonzero(size[group] > 1)  # what stands alone is in place
        key = _wide_characters(data, starts[order[open_]] + depth)
        by = np.lexsort((key, group[open_]))
        order[open_], key = order[open_][by], key[by]
        new = np.ones(len(order), dtype=bool)
        new[1:] = group[1:] != group[:-1]
        same_key = np.zeros(len(order), dtype=bool)
        same_key[open_[1:]] = key[1:] == key[:-1]
        new[open_] |= ~same_key[open_]
        group = np.cumsum(new) - 1
    begin = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(group) else np.zeros(0, dtype=np.int64)
    end = np.append(begin[1:], len(group))
    buffer, split = data.tobytes(), np.zeros(len(order), dtype=bool)
    split[begin] = True
    for a, b in zip(begin[end - begin > 1].tolist(), end[end - begin > 1].tolist()):
        trie = BlindTrie()
        for item, at in zip(order[a:b].tolist(), starts[order[a:b]].tolist()):
            trie.insert(buffer[at + shallow : at + length], item)
        for leaf in trie.leaves():
            order[a : a + len(leaf)] = leaf
            split[a] = True
            a += len(leaf)
    return order, np.cumsum(split) - 1
