"""Words within a few edits of a lexicon, found in one pass over their letters.

The Levenshtein automata of all terms are run together over the trie of the
lexicon.  A state is the set of trie nodes that the letters read so far can
have reached, each with the edits it took.  States and their transitions are
made once, when first needed, so a word costs one lookup per letter, and
most words end after a few.
"""

from __future__ import annotations

from collections.abc import Iterable

#: Terms and stems of at least this many letters also match with one edit.
FUZZY_LETTERS = 5

_Node = tuple[str, int]


class FuzzyLexicon:
    """Matches words against ``terms``; a term that ends in ``*`` is a stem with any ending.

    Edits count within the stem, not in the ending.
    """

    def __init__(self, terms: Iterable[str], edits: int = 1) -> None:
        self.edits = edits
        self.terms = {term.rstrip("*"): term for term in sorted(terms) if term.rstrip("*")}
        self.children: dict[str, set[str]] = {}
        for word in self.terms:
            for i in range(len(word)):
                self.children.setdefault(word[:i], set()).add(word[i])
        self.letters = {c for nexts in self.children.values() for c in nexts}
        self.start = self._state({("", 0)})
        self.steps: dict[frozenset, dict[str, frozenset]] = {}

    def _state(self, nodes: set[_Node]) -> frozenset:
        """Add what letters missing from the word reach; of equal nodes keep the fewest edits."""
        best: dict[str, int] = {}
        waiting = sorted(nodes, key=lambda node: node[1])
        while waiting:
            prefix, used = waiting.pop(0)
            if best.get(prefix, self.edits + 1) <= used:
                continue
            best[prefix] = used
            if used < self.edits and not prefix.endswith("*"):
                waiting += [(prefix + c, used + 1) for c in self.children.get(prefix, ())]
        return frozenset(best.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        nodes: set[_Node] = set()
        for prefix, used in state:
            if prefix.endswith("*"):
                nodes.add((prefix, used))
                continue
            if self.terms.get(prefix, "").endswith("*") and (not used or len(prefix) >= FUZZY_LETTERS):
                nodes.add((self.terms[prefix], used))
            for c in self.children.get(prefix, ()):
                if c == letter:
                    nodes.add((prefix + c, used))
                elif used < self.edits:
                    nodes.add((prefix + c, used + 1))
            if used < self.edits:
                nodes.add((prefix, used + 1))
        return self._state(nodes)

    def match(self, word: str) -> tuple[str, int] | None:
        """The term nearest to ``word`` and the edits between them, or None."""
        state = self.start
        for letter in word:
            letter = letter if letter in self.letters else ""
            steps = self.steps.get(state)
            if steps is None:
                steps = self.steps[state] = {}
            following = steps.get(letter)
            if following is None:
                following = steps[letter] = self._step(state, letter)
            if not following:
                return None
            state = following
        found = []
        for prefix, used in state:
            term = prefix if prefix.endswith("*") else self.terms.get(prefix)
            if term and (not used or len(term.rstrip("*")) >= FUZZY_LETTERS):
                found.append((used, -len(term), term))
        return (min(found)[2], min(found)[0]) if found else None
