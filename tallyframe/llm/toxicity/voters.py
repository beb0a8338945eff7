"""Voters: cheap, noisy labelling functions for toxicity. Each either fires on a text or abstains."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallyframe.llm.arrays import KeySet
from tallyframe.llm.texts import map_text_batches
from tallyframe.llm.toxicity.terms import (
    select_discriminative_terms,
    extract_terms,
    hash_words,
)

# Offensive English words by category. Many also have benign uses; the label model learns each lexicon's reliability.
LEXICONS = {
    "stupidity": "cretin dimwit dumb dumbass fool halfwit idiot idiotic idiots imbecile moron moronic morons stupid",
    "contempt": "clown clowns coward creep jerk loser losers pathetic useless worthless",
    "disgust": "disgusting filthy repulsive revolting sickening vile",
    "dehumanising": "filth garbage parasite parasites scum scumbag subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit fuck fucked fucker fucking shit shitty",
    "violence": "behead exterminate kill lynch murder slaughter strangle",
}

# RE2 patterns for phrasing associated with abuse.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a complete|an absolute|a total)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you|no one cares)\b",
    "threat": r"(?i)\b(?:(?:i|we)(?:'ll| will) (?:kill|hurt|find|destroy) you|kill yourself|hope you die)\b",
    "masked_word": r"[A-Za-z][*#$]+[A-Za-z]",
    "shouting": r"[A-Z]{3,}!* [A-Z]{3,}!* [A-Z]{3,}!",
}

# Each voter takes one bit, so this caps the number of distinct vote patterns at about a million.
MAX_VOTERS = 20

_NUM_LEARNED_LEXICONS = 6
_MAX_LEARNED_TERMS = 3000

# A learned lexicon looks perfect on its own training labels, so any spurious term in it would be trusted too.
# This threshold requires several occurrences in toxic texts and almost none in clean ones.
_MIN_EVIDENCE = 8


@dataclass(frozen=True)
class Voters:
    """Named labelling functions: lexicons (arrays of term hashes) followed by regex patterns."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    def __post_init__(self):
        if len(self.names) > MAX_VOTERS:
            raise ValueError(f"there may be {MAX_VOTERS} voters at most")

    @property
    def names(self) -> list[str]:
        """Voter names in bit order."""
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> np.ndarray:
        """Sorted, distinct terms across all lexicons."""
        return np.unique(
            np.concatenate([np.zeros(0, np.uint64), *self.lexicons.values()])
        )

    def votes(self, column: str = "text") -> Column:
        """Return a bitmask of the voters that fire anywhere in the text."""
        return map_text_batches(self._vote, "long", column)

    @cached_property
    def _index(self) -> tuple[KeySet, np.ndarray]:
        terms = self.terms
        bitmasks = np.zeros(len(terms), np.int64)
        for bit, lexicon in enumerate(self.lexicons.values()):
            bitmasks[np.isin(terms, lexicon)] |= 1 << bit
        return KeySet(terms), bitmasks

    def _vote(self, texts: pa.Array) -> pa.Array:
        (terms, bitmasks), votes = self._index, np.zeros(len(texts), np.int64)
        text_indices, term_indices = extract_terms(texts).among(terms)
        np.bitwise_or.at(votes, text_indices, bitmasks[term_indices])
        for bit, pattern in enumerate(self.patterns.values(), start=len(self.lexicons)):
            votes[
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            ] |= (1 << bit)
        return pa.array(votes)


def build_voters(
    examples: DataFrame,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
) -> Voters:
    """Combine the given voters with lexicons learned from the ``text`` and ``toxic`` columns of ``examples``.

    Learned lexicons extend coverage to other languages. Their terms are split by usefulness into tiers that double
    in size, so the label model can weight the top tiers above the noisier ones.
    """
    terms = select_discriminative_terms(
        examples,
        min_lift=20,
        min_evidence=_MIN_EVIDENCE,
        picks=2,
        limit=_MAX_LEARNED_TERMS,
    )
    tiers = np.split(
        terms,
        [-(-len(terms) >> shift) for shift in range(_NUM_LEARNED_LEXICONS - 1, 0, -1)],
    )
    predefined = {name: hash_words(words.split()) for name, words in lexicons.items()}
    return Voters(
        predefined | {f"learned_{i}": tier for i, tier in enumerate(tiers, start=1)},
        dict(patterns),
    )
