"""Word-level suffix automaton (Blumer et al.) for one shard of passages."""

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import zstandard

# A text of n words has at most 2n states and 3n transitions. This is an upper bound on their
# serialized size per word, excluding the words themselves.
PACKED_BYTES_PER_WORD = 96

# Words are never empty, so an empty separator prevents matches across passage boundaries.
_SEPARATOR = b""


class SuffixAutomaton(NamedTuple):
    """Accepts every word sequence in the passages and tracks the ``first`` document containing it.

    A state represents the sequences with the same set of end positions. Its suffix ``link`` points
    to their longest suffix that also ends elsewhere, and ``longest`` is their maximum length.

    Prefix states are stored first and in order, and ``onward`` holds the word that transitions from
    each to the next. Most have no other transition; only the rest need a table in ``branches``.
    """

    onward: list[bytes | None]
    branches: dict[int, dict[bytes, int]]
    link: list[int]
    first: list[int]
    longest: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, bytes]]) -> "SuffixAutomaton":
        """Build an automaton from (document rank, passage) pairs."""
        words, first, interned_words = [], [0], {}
        for rank, passage in sorted(passages):
            passage_words = [*passage.split(), _SEPARATOR]
            words += map(interned_words.setdefault, passage_words, passage_words)
            first += [rank] * len(passage_words)
        onward = [*words, None]
        branches = defaultdict(dict)
        link = [-1] + [0] * len(words)
        longest = list(range(len(onward)))
        for new_state, word in enumerate(words, 1):
            state = link[new_state - 1]
            while state >= 0:
                is_prefix_transition = onward[state] == word
                target = (
                    state + 1
                    if is_prefix_transition
                    else branches[state].setdefault(word, new_state)
                )
                if target != new_state:
                    link[new_state] = target
                    break
                state = link[state]
            if state >= 0 and longest[target] > longest[state] + 1:
                clone = len(link)
                branches[clone] = dict(branches.get(target, ()))
                if onward[target] is not None:
                    branches[clone][onward[target]] = target + 1
                onward.append(None)
                link.append(link[target])
                longest.append(longest[state] + 1)
                first.append(first[target])
                link[target] = link[new_state] = clone
                while state >= 0 and branches[state].get(word) == target:
                    branches[state][word] = clone
                    state = link[state]
        return cls(onward, dict(branches), link, first, longest)

    def pack(self) -> bytes:
        """Serialize and compress the automaton, omitting prefix lengths as they equal the state ids."""
        *tables, longest = self
        num_prefixes = self.onward.index(None) + 1
        return zstandard.compress(
            pickle.dumps((*tables, num_prefixes, longest[num_prefixes:]))
        )

    @classmethod
    def unpack(cls, packed: bytes) -> "SuffixAutomaton":
        *tables, num_prefixes, clone_lengths = pickle.loads(
            zstandard.decompress(packed)
        )
        return cls(*tables, [*range(num_prefixes), *clone_lengths])

    def matching_statistics(self, words: Iterable[bytes], rank: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, in documents before ``rank``."""
        onward, branches, link, first, longest = self
        state = length = 0
        for word in words:
            while (
                state >= 0
                and onward[state] != word
                and word not in branches.get(state, ())
            ):
                state = link[state]
                length = longest[state]
            if state < 0:
                state = length = 0
            else:
                state = state + 1 if onward[state] == word else branches[state][word]
                length += 1
            while state and first[state] >= rank:
                state = link[state]
                length = longest[state]
            yield length

    def matches(
        self, words: Iterable[bytes], rank: int, min_words: int
    ) -> list[list[int]]:
        """Return the maximal [start, stop) spans covered by matches of at least ``min_words`` words."""
        spans = []
        for stop, length in enumerate(self.matching_statistics(words, rank), 1):
            if length < min_words:
                continue
            if spans and stop - length <= spans[-1][1]:
                spans[-1][1] = stop
            else:
                spans.append([stop - length, stop])
        return spans
