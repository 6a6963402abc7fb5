"""Match words against a lexicon, allowing for one misspelling.

The lexicon is a trie. A Levenshtein automaton runs over it while it reads a
word: its state is the set of trie nodes that the letters so far can stand for,
each with the number of edits spent. Sets and transitions are worked out when
first needed and then remembered, so most words are dismissed after two or three
letters at the cost of a dictionary lookup each.
"""

from __future__ import annotations

EXACT, MISSPELLED = 1, 2
FUZZY_LENGTH = 5  # shorter entries must match as they are


class FuzzyLexicon:
    """Entries that end with ``*`` are stems and match every word that begins with them."""

    def __init__(self, entries: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.whole: set[int] = set()
        self.stem: set[int] = set()
        self.long: set[int] = {0}  # nodes on the way to an entry that may be misspelled
        for entry in entries:
            letters, node = entry.rstrip("*"), 0
            for letter in letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
                if len(letters) >= FUZZY_LENGTH:
                    self.long.add(node)
            (self.stem if entry.endswith("*") else self.whole).add(node)
        self.start = self._closed({(0, 0)})
        self.steps: dict[frozenset, dict[str, frozenset]] = {}

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """Add the nodes reached by skipping a letter of an entry."""
        skipped = {(child, 1) for node, edits in states if not edits
                   for child in self.children[node].values() if child in self.long}
        return frozenset(states | {s for s in skipped if (s[0], 0) not in states})

    def _step(self, states: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in states:
            if node in self.stem:
                after.add((node, edits))  # the rest of the word is free
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits and node in self.long:
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values() if child in self.long)
        return self._closed(after)

    def match(self, word: str) -> int:
        """``EXACT``, ``MISSPELLED`` or 0."""
        states = self.start
        for letter in word:
            known = self.steps.setdefault(states, {})
            if letter not in known:
                known[letter] = self._step(states, letter)
            states = known[letter]
            if not states:
                return 0
        edits = [e for node, e in states if node in self.whole or node in self.stem]
        return 0 if not edits else EXACT if 0 in edits else MISSPELLED
