"""Restoring disguised words: a noisy channel of look-alike characters, spacing and repetition."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

# Letters that a character may stand for, besides itself if it is a letter.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g", "@": "a",
               "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l", "¡": "i", "2": "z"}
# Log probability of writing a letter as a look-alike or more often than the word has it.
DISGUISED, REPEATED = math.log(0.05), math.log(0.2)
# Letters and word borders that the character model looks at together, and the log cost of looking at one fewer.
ORDER, FEWER = 5, math.log(0.4)
# Longer stretches hardly come again, so they aren't remembered.
_REMEMBERED = 64

_LETTERS = re.compile(r"[^\W\d_]+")
_LOOKS = re.escape("".join(LOOK_ALIKES))
_SPACED = re.compile(rf"(?<!\S)(?:[^\W_]|[{_LOOKS}])(?:\s+(?:[^\W_]|[{_LOOKS}])){{3,}}(?!\S)")
_DOUBLED = re.compile(r"(.)\1")
_SPACERS = " \t\r\n.-_*"
# Marks around words; look-alikes at the end of a word are far more often marks than letters.
_MARKS = " \t\r\n.,;:?\"'()[]{}#%&*-_=/\\"
_END_MARKS = _MARKS + "!$@|+<"


class Restorer:
    """Finds the likeliest words behind a disguised stretch of text under a character model."""

    def __init__(self, words: Mapping[str, float]) -> None:
        """words: words of the language with their weights."""
        self.known = frozenset(words)
        self.strings, self.contexts = Counter(), Counter()
        for word, weight in words.items():
            padded = f" {word} "
            for k in range(1, len(padded)):
                for begin in range(max(k - ORDER + 1, 0), k + 1):
                    self.strings[padded[begin : k + 1]] += weight
                    self.contexts[padded[begin:k]] += weight
        self._remember()

    def _remember(self) -> None:
        self._cost = lru_cache(maxsize=1 << 18)(self._backoff)
        self._short = lru_cache(maxsize=1 << 16)(self._decode)

    def __getstate__(self) -> tuple:
        return self.known, self.strings, self.contexts

    def __setstate__(self, state: tuple) -> None:
        self.known, self.strings, self.contexts = state
        self._remember()

    def _backoff(self, before: str, letter: str) -> float:
        """Log probability of a letter or word border after those before it."""
        cost = 0.0
        while before and before + letter not in self.strings:
            before, cost = before[1:], cost + FEWER
        return cost + math.log((self.strings.get(before + letter, 0) or 0.02) / (self.contexts.get(before, 0) + 1))

    def restore(self, text: str) -> list[str]:
        """The words that a stretch of text most likely stands for."""
        return self._short(text) if len(text) <= _REMEMBERED else self._decode(text)

    def _decode(self, text: str) -> list[str]:
        """Viterbi search over the letters that each run of equal characters may stand for.

        Characters that space letters out may be word borders or nothing.
        """
        best: dict[str, tuple[float, tuple | None]] = {" ": (0.0, None)}
        spaced = False
        for char, same in groupby(text):
            if char in _SPACERS:
                spaced = True
                continue
            if spaced and " " not in best:
                best[" "] = max(((score + self._cost(before, " "), (path, " ")) for before, (score, path) in best.items()),
                                key=itemgetter(0))
            count, spaced = len(list(same)), False
            options = [(c, DISGUISED) for c in LOOK_ALIKES.get(char, "")] or [(char, 0.0)]
            following: dict[str, tuple[float, tuple | None]] = {}
            for before, (score, path) in best.items():
                for letter, cost in options:
                    once = score + cost + self._cost(before, letter)
                    ways = [(once + REPEATED * (count > 1), letter)]
                    if count > 1:
                        after = (before + letter)[1 - ORDER :]
                        ways.append((once + self._cost(after, letter) + REPEATED * (count > 2), letter * 2))
                    for total, letters in ways:
                        state = (before + letters)[1 - ORDER :]
                        if state not in following or total > following[state][0]:
                            following[state] = (total, (path, letters))
            best = following
        path = max(((score + self._cost(before, " "), path) for before, (score, path) in best.items()), key=itemgetter(0))[1]
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters)).split()

    def words(self, text: str) -> set[str]:
        """Lower-cased words of a text, disguised ones restored."""
        text = text.lower()
        tokens = text.split()
        distinct = set(tokens)
        found = set(filter(str.isalpha, distinct))
        for token in distinct - found:
            core = token.rstrip(_END_MARKS).lstrip(_MARKS)
            if core.isalpha():
                found.add(core)
            elif letters := _LETTERS.findall(core):
                found.update(letters)
                found.update(self.restore(core))
        for word in [w for w in found - self.known if _DOUBLED.search(w)]:
            found.update(self.restore(word))
        if sum(len(token) == 1 for token in tokens) > 3:
            for stretch in _SPACED.finditer(text):
                found.update(self.restore(stretch[0]))
        return found


def plain_words(text: str) -> set[str]:
    """Lower-cased words of a text as they stand."""
    return set(_LETTERS.findall(text.lower()))
