"""A suffix automaton over words: how long a run of text is known at every word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every run of words that one of its passages contains."""

    def __init__(self, passages: Iterable[Sequence[bytes]]):
        # By state: the states that each next word leads to, the longest run that
        # ends here, and the state of the longest run that also ends elsewhere.
        self.next: list[dict] = [{}]
        self.longest, self.link = [0], [-1]
        last = 0
        for number, passage in enumerate(passages):
            for word in passage:
                last = self._add(last, word)
            last = self._add(last, number)  # no run crosses into the next passage

    def _add(self, last: int, word: object) -> int:
        following, longest, link = self.next, self.longest, self.link
        new = len(following)
        following.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while last >= 0 and word not in following[last]:
            following[last][word] = new
            last = link[last]
        if last < 0:
            return new
        old = following[last][word]
        if longest[old] == longest[last] + 1:
            link[new] = old
            return new
        copy = len(following)
        following.append(following[old].copy())
        longest.append(longest[last] + 1)
        link.append(link[old])
        link[old] = link[new] = copy
        while last >= 0 and following[last].get(word) == old:
            following[last][word] = copy
            last = link[last]
        return new

    def known_spans(self, words: Sequence[bytes], least: int) -> Iterator[tuple[int, int]]:
        """Start and end of the maximal runs of at least `least` known words, joined where they overlap."""
        state = length = 0
        start = end = -1
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length >= least:
                if i - length > end:
                    if end > 0:
                        yield start, end
                    start = i - length
                # A longer run may begin before the span that is open.
                start, end = min(start, i - length), i
        if end > 0:
            yield start, end
