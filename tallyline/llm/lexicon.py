"""Fuzzy matching of words against a lexicon.

A word's Levenshtein automaton is intersected with the lexicon's trie (Schulz and Mihov, 2002). Each product
state holds the trie nodes reachable from the input read so far, with the minimum edit count for each.
Transitions are computed lazily and cached, so matching a word costs one lookup per character.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

# A term ending in this wildcard is a stem and matches any word with that prefix.
STEM_WILDCARD = "*"

# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")

_CACHE_SIZE = 2**17


class Match(NamedTuple):
    """A matched term and its edit distance from the input word."""

    edits: int
    term: str


@dataclass(eq=False)
class _TrieNode:
    """A node in the lexicon trie.

    ``budget`` is the largest edit limit of any term in this subtree. ``word`` holds the term that ends at this
    node, with its own edit limit.
    """

    children: dict[str, _TrieNode] = field(default_factory=dict)
    budget: int = 0
    word: Match | None = None
    stem: str | None = None

    def add(self, term: str, max_edits: int) -> None:
        node = self
        for char in term.removesuffix(STEM_WILDCARD).translate(LEETSPEAK_TABLE):
            node = node.children.setdefault(char, _TrieNode())
            node.budget = max(node.budget, max_edits)
        if term.endswith(STEM_WILDCARD):
            node.stem = term
        else:
            node.word = Match(max_edits, term)


# Entries are (trie node, edit count, next character required to reach the node or None if already reached).
_State = frozenset[tuple[_TrieNode, int, str | None]]


def max_edit_distance(term: str, same_start: bool = True) -> int:
    """Return the edit limit for a term: 1 for five to eight characters, and 2 for nine or more.

    Stems and short words allow no edits, since their close variants are mostly other words. Rhyming words differ
    in their first letter, so with ``same_start=False`` the limit is 1 for seven or more characters and 0 otherwise.
    """
    if term.endswith(STEM_WILDCARD):
        return 0
    return min((len(term) - 1) // 4, 2) if same_start else int(len(term) >= 7)


class Lexicon:
    """Fuzzy matcher that finds the closest term within ``max_edit_distance`` of a lowercase word.

    An edit is an insertion, deletion, substitution or transposition of adjacent characters.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        same_start_trie = _TrieNode()
        any_start_trie = _TrieNode(budget=1)
        for term in terms:
            same_start_trie.add(term, max_edit_distance(term))
            if max_edits := max_edit_distance(term, same_start=False):
                any_start_trie.add(term, max_edits)
        first_char_entries = {
            (child, 0, char) for char, child in same_start_trie.children.items()
        }
        self._start = _expand_deletions([(any_start_trie, 0)]) | first_char_entries
        self._step = lru_cache(_CACHE_SIZE)(self._step)
        self.match = lru_cache(_CACHE_SIZE)(self.match)

    def match(self, word: str) -> Match | None:
        """Return the match with the fewest edits, if any, breaking ties by the term's code point order."""
        state, matches = self._start, []
        for char in word.translate(LEETSPEAK_TABLE):
            state, stem_matches = self._step(state, char)
            matches += stem_matches
            if not state:
                break
        for node, edits, required_char in state:
            if node.word and not required_char and edits <= node.word.edits:
                matches.append(Match(edits, node.word.term))
        return min(matches) if matches else None

    def _step(self, state: _State, char: str) -> tuple[_State, tuple[Match, ...]]:
        """Consume one character and return the next state and any stem match it completes."""
        pending, transpositions = [], set()
        for node, edits, required_char in state:
            if required_char == char:
                pending.append((node, edits))
            elif required_char is None:
                pending.append((node, edits + 1))
                for expected, child in node.children.items():
                    pending.append((child, edits + (expected != char)))
                    if (
                        grandchild := child.children.get(char)
                    ) and edits < grandchild.budget:
                        transpositions.add((grandchild, edits + 1, expected))
        reachable = _expand_deletions(pending)
        stem_matches = tuple(
            Match(0, node.stem)
            for node, edits, _ in reachable
            if node.stem and not edits
        )
        return reachable | transpositions, stem_matches


def _expand_deletions(pending: list[tuple[_TrieNode, int]]) -> _State:
    """Return the given nodes and all nodes reachable by deleting term characters, within each node's edit budget."""
    min_edits: dict[_TrieNode, int] = {}
    while pending:
        node, edits = pending.pop()
        if edits < min_edits.get(node, node.budget + 1):
            min_edits[node] = edits
            pending += [(child, edits + 1) for child in node.children.values()]
    return frozenset((node, edits, None) for node, edits in min_edits.items())
