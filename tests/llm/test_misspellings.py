"""The misspelling automaton against all single edits of the terms, spelled out."""

from __future__ import annotations

import random

from meteolake.llm.toxicity import TermAutomaton, count_terms

# Made-up terms over few letters, so that random words often come near them.
TERMS = ["abcab", "abca", "cabba*", "bacbac*", "cab*", "bbaccb", "bacba"]
LETTERS = "abcd"


def _edited(term: str, stem: bool) -> set[str]:
    """Every spelling one edit away; the first letter stays, and so does a stem's last one unless swapped."""
    last = len(term) - 1 if stem else len(term)
    missing = {term[:i] + term[i + 1 :] for i in range(1, last)}
    wrong = {term[:i] + c + term[i + 1 :] for i in range(1, last) for c in LETTERS}
    added = {term[:i] + c + term[i:] for i in range(1, last + 1) for c in LETTERS}
    swapped = {term[:i] + term[i + 1] + term[i] + term[i + 2 :] for i in range(1, len(term) - 1)}
    return missing | wrong | added | swapped


def _verdict(word: str) -> int:
    stems, words = [t[:-1] for t in TERMS if t.endswith("*")], [t for t in TERMS if not t.endswith("*")]
    if word in words or word.startswith(tuple(stems)):
        return TermAutomaton.TERM
    near = any(word in _edited(t, False) for t in words if len(t) >= 5) or any(word.startswith(tuple(_edited(t, True))) for t in stems if len(t) >= 5)
    return TermAutomaton.MISSPELLED if near else TermAutomaton.NEITHER


def test_every_single_edit_is_found_and_nothing_else():
    automaton, pick = TermAutomaton(TERMS), random.Random(3)
    words = ["".join(pick.choices(LETTERS, k=pick.randint(1, 9))) for _ in range(20_000)]
    words += [w + end for t in TERMS for w in _edited(t.rstrip("*"), t.endswith("*")) for end in ("", "d", "ab")]
    found = {w: count_terms(automaton, [w])[0].tolist() for w in set(words)}
    expected = {w: {0: [0, 0, 0, 0], 1: [1, 0, 0, 0], 2: [0, 0, 1, 0]}[_verdict(w)] for w in found}
    wrong = {w: (found[w], expected[w]) for w in found if found[w] != expected[w]}
    assert not wrong, dict(list(wrong.items())[:10])


def test_swapped_letters_in_an_inflected_term():
    automaton = TermAutomaton(["vequor*"])
    assert count_terms(automaton, ["veqour veqourin vequon equor"])[0].tolist() == [0, 0, 2, 0]
