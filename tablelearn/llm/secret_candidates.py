"""Candidate detection and feature extraction for the secret classifier."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

MIN_WORD, MAX_WORD = 3, 12
CONTEXT_CHARS = 80

# Key and token prefixes used by well-known services.
KEY_PREFIXES = (
    *"AIza AKIA ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ pypi- sk- sk_live_".split(),
    *"xoxb- xoxp- -----BEGIN".split(),
)

_CANDIDATE_PATTERN = re.compile(
    r"""
      (-----BEGIN[A-Z ]{1,30}PRIVATE\ KEY-----      # a private key, with any header lines
        (?:\s++[\w-]++:[^\n]{0,99}+){0,4}+ [A-Za-z0-9+/=\s\\]*+
        -----END[A-Z ]{1,30}PRIVATE\ KEY-----)
    | ://[^\s:/@]++:([^\s/@]{3,}+)@                 # the password in a URL
    | [=:][ \t]*+["']([^\s"']{6,}+)["']             # a quoted value
    | =[ \t]*+([^\s"',;&=:]{8,}+=*+)                # a bare value
    | :[ \t]++(?=[^\s"',;:\d]*+\d)([^\s"',;:]{8,}+) # a bare value with a digit, after a colon
    | (?<![\w+/-])(?=[A-Za-z0-9+/_-]{16})           # a long token that is not a plain word
      (?!(?:[A-Z]?[a-z]++|[A-Z]++)(?![A-Za-z0-9+/_-]))
      ([A-Za-z0-9+/_-]++(?:\.[A-Za-z0-9_-]{16,}+){0,4}+(?:={1,2}+(?![\w"']))?)(?!\w)
    """,
    re.VERBOSE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LETTER_RUN = re.compile(rf"[a-z]{{{MIN_WORD},}}")
_ASSIGNMENT = re.compile(r"""[=:][ \t]*["']?$""")
_CHAR_CLASS_TABLE = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10
)


class Finding(NamedTuple):
    """A candidate ``value``, the ``path`` or source of its document, and the surrounding text."""

    path: str
    before: str
    value: str
    after: str

    def cues(self) -> tuple[list[str], list[str], list[str]]:
        """Return context words from the path, before the value (nearest first) and after it."""
        before = _NAME_WORD.findall(self.before[-CONTEXT_CHARS:])[::-1][:4]
        after = _NAME_WORD.findall(self.after[:CONTEXT_CHARS])[:2]
        return (
            [f"path:{word.lower()}" for word in _NAME_WORD.findall(self.path)],
            [f"before:{word.lower()}" for word in before],
            [f"after:{word.lower()}" for word in after],
        )


def find_candidates(text: str, path: str) -> Iterator[tuple[int, Finding]]:
    """Yield the start offset and finding for each candidate secret in ``text``."""
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, stop = match.span(match.lastindex)
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        yield start, Finding(
            path, before, text[start:stop], text[stop : stop + CONTEXT_CHARS]
        )


@dataclass(frozen=True)
class FeatureExtractor:
    """Converts findings to feature vectors using a word dictionary and context cue weights."""

    dictionary: frozenset[str]
    cue_weights: Mapping[str, float]

    def features(self, finding: Finding) -> list[float]:
        """Extract length, character statistics, dictionary coverage, path and context features."""
        value, length = finding.value, len(finding.value)
        char_classes = value.translate(_CHAR_CLASS_TABLE)
        path_weights, before_weights, after_weights = (
            [self.cue_weights.get(cue, 0.0) for cue in cues] or [0.0]
            for cues in finding.cues()
        )
        return [
            length,
            sum(a != b for a, b in pairwise(char_classes)) / length,
            sum(0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(value)) / length,
            sum(n * math.log2(length / n) for n in Counter(value).values()) / length,
            char_classes.count("0") / length,
            min(char_classes.count("a"), char_classes.count("A")) / length,
            sum(not character.isalnum() for character in value) / length,
            float(not value.strip(string.hexdigits + "-")),
            float(value.startswith(KEY_PREFIXES)),
            sum(map(self._covered, _LETTER_RUN.findall(value.lower()))) / length,
            min(path_weights),
            max(path_weights),
            float(bool(_ASSIGNMENT.search(finding.before))),
            float(finding.before.endswith(":") and finding.after.startswith("@")),
            before_weights[0],
            min(before_weights),
            max(before_weights),
            sum(after_weights),
        ]

    def _covered(self, letters: str) -> int:
        """Count letters covered by dictionary words, using greedy left-to-right longest match."""
        start = n_covered = 0
        while start < len(letters):
            sizes = range(min(MAX_WORD, len(letters) - start), MIN_WORD - 1, -1)
            size = next(
                (n for n in sizes if letters[start : start + n] in self.dictionary), 0
            )
            start, n_covered = start + max(size, 1), n_covered + size
        return n_covered
