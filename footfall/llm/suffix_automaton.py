"""A suffix automaton (Blumer et al., 1985) for finding repeated word sequences in passages."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

_END_OF_PASSAGE = None
_ROOT, _NO_STATE = 0, -1


class RepeatAutomaton:
    """Accepts every word sequence that occurs at least twice, counting all copies of a passage."""

    def __init__(
        self, passages: Iterable[Sequence[Hashable]], copies: Iterable[int]
    ) -> None:
        # Parallel lists indexed by state: transitions, suffix link, longest sequence length
        # and occurrence count.
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links = [_NO_STATE]
        self._lengths = [0]
        self._counts = [0]
        last = _ROOT
        for words, weight in zip(passages, copies, strict=True):
            last = self._extend(last, (*words, _END_OF_PASSAGE), weight)
        states_by_length = sorted(
            range(1, len(self._moves)), key=self._lengths.__getitem__
        )
        for state in reversed(states_by_length):
            self._counts[self._links[state]] += self._counts[state]

    def matching_statistics(self, words: Iterable[Hashable]) -> Iterator[int]:
        """Yield the length of the longest accepted sequence ending at each word."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        counts = self._counts
        state = match_length = _ROOT
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and counts[target] > 1:
                    state, match_length = target, match_length + 1
                    break
                if state == _ROOT:
                    break
                state = links[state]
                match_length = lengths[state]
            yield match_length

    def spans(self, words: Iterable[Hashable], min_words: int) -> list[tuple[int, int]]:
        """Return the maximal spans covered by accepted sequences of at least ``min_words``."""
        spans = []
        for end, match_length in enumerate(self.matching_statistics(words), start=1):
            if match_length >= min_words:
                extends_previous = spans and spans[-1][1] >= end - match_length
                spans.append(
                    (spans.pop()[0] if extends_previous else end - match_length, end)
                )
        return spans

    def _extend(self, last: int, words: Iterable[Hashable], weight: int) -> int:
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        counts = self._counts
        for word in words:
            state, last = last, len(transitions)
            transitions.append({})
            links.append(_ROOT)
            lengths.append(lengths[state] + 1)
            counts.append(weight)
            while (
                state != _NO_STATE
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state != _NO_STATE:
                is_solid = lengths[target] == lengths[state] + 1
                links[last] = target if is_solid else self._split(state, word, target)
        return last

    def _split(self, state: int, word: Hashable, target: int) -> int:
        """Clone ``target`` for the sequences that reach it via ``state``, and return the clone."""
        transitions, links = self._moves, self._links
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        self._lengths.append(self._lengths[state] + 1)
        self._counts.append(0)
        links[target] = clone
        while state != _NO_STATE and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
        return clone
