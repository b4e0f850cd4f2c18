"""A double-array trie with vectorized matching from every position in a text."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping

import numpy as np

NO_KEY = -1


class DoubleArrayTrie:
    """Maps non-empty strings to ids (Aoe, "An efficient digital search algorithm", 1989).

    State ``s`` has a child for label ``c`` if and only if ``check[base[s] + c] == s``. Characters are
    labelled from 1 by descending frequency, which keeps the arrays dense; label 0 has no transitions.
    """

    def __init__(self, ids: Mapping[str, int]):
        alphabet = [character for character, _ in Counter("".join(ids)).most_common()]
        char_to_label = {
            character: label for label, character in enumerate(alphabet, 1)
        }
        self.longest = max(map(len, ids))
        self._labels = np.zeros(ord(max(alphabet)) + 2, np.int32)
        self._labels[list(map(ord, alphabet))] = list(char_to_label.values())

        base, check, key_id = {}, {}, {}
        # Bit n is set if slot n is free. Slot 0 is reserved for the root.
        free_slots = ~1
        queue = deque([(0, 0, list(ids))])
        while queue:
            state, depth, keys = queue.popleft()
            branches = defaultdict(list)
            for key in keys:
                if len(key) == depth:
                    key_id[state] = ids[key]
                else:
                    branches[char_to_label[key[depth]]].append(key)
            valid_bases = -1
            for label in branches:
                valid_bases &= free_slots >> label
            base[state] = (valid_bases & -valid_bases).bit_length() - 1
            for label, child_keys in branches.items():
                child = base[state] + label
                free_slots ^= 1 << child
                check[child] = state
                queue.append((child, depth + 1, child_keys))

        n_slots = max(base) + len(alphabet) + 1
        self._base, self._check, self._key_id = (
            _as_array(slots, n_slots) for slots in (base, check, key_id)
        )

    def keys_ending(self, codes: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return a matrix of matching key ids, indexed by ``[end, length - 1]`` with ``end`` exclusive.

        Entries with no match are ``NO_KEY``. Matches never cross a boundary marked by ``is_start``.
        """
        labels = self._labels.take(codes, mode="clip")
        continuation_labels = np.append(np.where(is_start, 0, labels), 0)
        matches = np.full((len(codes) + 1, self.longest), NO_KEY, np.int32)
        positions = np.arange(len(codes))
        state = np.zeros(len(codes), np.int32)
        for depth in range(self.longest):
            child = (
                self._base[state]
                + (continuation_labels if depth else labels)[positions]
            )
            active = np.flatnonzero(self._check[child] == state)
            positions = positions[active] + 1
            state = child[active]
            matches[positions, depth] = self._key_id[state]
        return matches


def _as_array(slots: dict[int, int], n_slots: int) -> np.ndarray:
    array = np.full(n_slots, NO_KEY, np.int32)
    array[list(slots)] = list(slots.values())
    return array
