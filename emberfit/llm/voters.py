"""Lexicon and regex labeling functions for toxicity, and the term matching they use."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberfit.llm.words import segment_ids

# A term is either a whole word or a stem: the prefix of a longer word followed by "*".
STEM_LENGTH = 5

# Abusive English words by category. None is conclusive alone; the label model learns their weights.
_TERMS_BY_CATEGORY = {
    "dullness": "idiot idiots idiotic moron morons moronic imbecile cretin dimwit halfwit nitwit",
    "folly": "stupid dumb brainless clueless ignorant fool fools buffoon clown clowns",
    "failure": "loser losers pathetic worthless useless incompetent lowlife coward",
    "filth": "scum scumbag trash garbage filth vermin parasite parasites subhuman degenerate",
    "disgust": "disgusting repulsive revolting vile despicable loathsome hideous creep freak",
    "swearing": "fuck fucking fucked fucker motherfucker shit shitty bullshit goddamn stfu",
    "crudeness": "asshole bastard bitch cunt dickhead douchebag dumbass jackass twat wanker",
    "shaming": "slut whore skank pervert",
}
LEXICONS = {category: words.split() for category, words in _TERMS_BY_CATEGORY.items()}

# Abusive phrases, as RE2 patterns matched against lowercased text.
PATTERNS = {
    "name calling": (
        r"\byou(?: are|'re| look)? (?:such |so |nothing but )?(?:an? )?"
        r"(?:idiot|moron|loser|fool|joke|disgrace|stupid|pathetic|worthless|ugly)\b"
    ),
    "threat": r"\b(?:i|we)(?:'ll| will|'m going to| am going to) (?:kill|hurt|beat|destroy) you\b",
    "death wish": r"\b(?:kill yourself|go die|drop dead|hope you die|deserves? to die)\b",
    "dismissal": r"\b(?:shut (?:the \w+ )?up|go to hell|screw you|piss off|nobody likes you)\b",
    "contempt": r"\b(?:waste of (?:space|oxygen|air)|piece of (?:crap|filth|garbage|shit|trash))\b",
    "masked swearing": r"\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|idi0t|m0r[o0]n|l0ser)",
}

_PUNCTUATION = string.punctuation + "“”‘’«»¡¿…–—"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts; ``word_no`` indexes into ``distinct``."""

    lowered: pa.StringArray
    lengths: np.ndarray
    word_no: np.ndarray
    distinct: pa.StringArray

    @classmethod
    def of(cls, texts: pa.StringArray) -> TokenizedTexts:
        lowered = pc.utf8_lower(texts)
        word_lists = pc.ascii_split_whitespace(lowered)
        encoded = pc.dictionary_encode(word_lists.flatten())
        words = pc.utf8_trim(encoded.dictionary, _PUNCTUATION)
        return cls(
            lowered,
            word_lists.value_lengths().to_numpy(),
            encoded.indices.to_numpy(),
            words,
        )

    def spellings(self) -> tuple[pa.StringArray, pa.StringArray]:
        """Return the distinct words and their stems. The stem is null if the word is too short."""
        prefixes = pc.utf8_slice_codeunits(self.distinct, 0, STEM_LENGTH)
        stems = pc.binary_join_element_wise(prefixes, "*", "")
        return self.distinct, pc.if_else(
            pc.not_equal(prefixes, self.distinct), stems, None
        )

    def occurrences(
        self, terms: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse per-text counts of ``terms`` as (text indices, term indices, counts)."""
        text_indices = segment_ids(self.lengths)
        pair_keys = []
        for word_forms in self.spellings():
            term_indices = (
                pc.index_in(word_forms, terms).fill_null(-1).to_numpy()[self.word_no]
            )
            matched = np.flatnonzero(term_indices >= 0)
            pair_keys.append(text_indices[matched] << 32 | term_indices[matched])
        pair_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
        return pair_keys >> 32, pair_keys & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class LabelingFunctions:
    """Named lexicons and regex patterns. Each labeling function either fires or abstains."""

    lexicons: dict[str, list[str]]
    patterns: dict[str, str]

    @property
    def names(self) -> list[str]:
        """The labeling function names, in bit order."""
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        """The terms of all lexicons."""
        return [term for lexicon in self.lexicons.values() for term in lexicon]

    def votes(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return a bitmask per text indicating which labeling functions fire on it."""
        term_masks = {}
        for bit, lexicon in enumerate(self.lexicons.values()):
            term_masks |= {term: term_masks.get(term, 0) | 1 << bit for term in lexicon}
        text_indices, term_indices, _ = tokenized.occurrences(
            pa.array(list(term_masks), pa.string())
        )
        votes = np.zeros(len(tokenized.lengths), np.int64)
        np.bitwise_or.at(
            votes,
            text_indices,
            np.array(list(term_masks.values()), np.int64)[term_indices],
        )

        candidates = np.flatnonzero(self.any_pattern(tokenized))
        for bit, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            votes[
                candidates[_matches(tokenized.lowered.take(candidates), pattern)]
            ] |= (1 << bit)
        return votes

    def any_pattern(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return whether each text matches any pattern, using a single regex scan."""
        if not self.patterns:
            return np.zeros(len(tokenized.lengths), bool)
        return _matches(tokenized.lowered, "|".join(self.patterns.values()))


def _matches(texts: pa.StringArray, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
