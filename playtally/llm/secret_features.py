"""Candidate extraction and character-level features for secret scanning."""

import re
from collections import Counter
from itertools import pairwise, product
from math import log2

import pyarrow as pa
import pyarrow.compute as pc

# Published credential formats and common generic patterns, most specific first. Each has one
# capture group, the value, and uses only regex syntax supported by both Python and Arrow.
PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,})",
    "cloud_key": r"\b((?:AKIA|ASIA)[A-Z0-9]{16})\b",
    "service_token": r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k[-_]|AIza)[\w-]{16,})",
    "web_token": r"\b(eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]+)",
    "url_password": r"://[^\s:/@]+:([^\s/@]{4,})@",
    "assignment": r"""(?i:passw(?:or)?d|pwd|secret|token|key)["']? ?[:=] ?["']?([^\s"',;]{6,})""",
    "opaque": r"([\w+/-]{20,}={0,2})",
}
CANDIDATE_REGEX = re.compile("|".join(PATTERNS.values()), re.ASCII)
KIND_BY_GROUP = dict(enumerate(PATTERNS, start=1))
CONTEXT_CHARACTERS = 60

CHARACTER_CLASSES = "lower", "upper", "digit", "other"
DICTIONARY_WORD_LENGTHS = range(3, 13)


def extract_candidates(texts: pa.Array) -> list[list[tuple]]:
    """Return each text's candidate secrets as (start, end, kind, value, before, after)."""
    # Prefilter with Arrow's regex engine, which rules out non-matching texts several times faster.
    prefiltered = pc.if_else(
        pc.match_substring_regex(texts, CANDIDATE_REGEX.pattern), texts, ""
    )
    return [
        list(map(_match_to_candidate, CANDIDATE_REGEX.finditer(text)))
        for text in prefiltered.to_pylist()
    ]


def _match_to_candidate(found: re.Match) -> tuple:
    (start, end), text = found.span(found.lastindex), found.string
    before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
    after = text[end : end + CONTEXT_CHARACTERS]
    return start, end, KIND_BY_GROUP[found.lastindex], text[start:end], before, after


def extract_value_features(value: str, dictionary: frozenset[str]) -> list[float]:
    """Return a value's length, entropy, dictionary coverage and character transition rates.

    Transitions cover each pair of the four character classes, repeated characters (``xxxx``) and
    consecutive code points (``1234``).
    """
    length = max(len(value), 1)
    num_pairs = max(len(value) - 1, 1)
    entropy = -sum(
        count / length * log2(count / length) for count in Counter(value).values()
    )
    class_pair_counts = Counter(pairwise(map(_classify_character, value)))
    delta_counts = Counter(
        ord(current) - ord(previous) for previous, current in pairwise(value)
    )
    transitions = [
        *(
            class_pair_counts[pair]
            for pair in product(CHARACTER_CLASSES, CHARACTER_CLASSES)
        ),
        delta_counts[0],
        delta_counts[1],
    ]
    coverage = _count_dictionary_characters(value.lower(), dictionary) / length
    return [
        len(value),
        entropy,
        coverage,
        *(count / num_pairs for count in transitions),
    ]


def _classify_character(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "other"


def _count_dictionary_characters(value: str, dictionary: frozenset[str]) -> int:
    """Count the characters covered by dictionary words, using greedy longest-match."""
    covered = position = 0
    while position < len(value):
        prefixes = (
            value[position : position + size]
            for size in reversed(DICTIONARY_WORD_LENGTHS)
        )
        word = next((word for word in prefixes if word in dictionary), "")
        covered += len(word)
        position += len(word) or 1
    return covered
