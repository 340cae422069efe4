"""Cheap, noisy labeling functions (voters) for toxicity, based on word lists and regexes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.label_model import ABSTAIN, CLEAN, TOXIC
from tillhouse.llm.lexicon import BagOfWords

# Common abusive English terms, by category.
WORD_LISTS = {
    "insults": "bastard clown coward creep cretin dimwit dumbass fool freak halfwit idiot idiots "
    "imbecile jerk liar loser losers lunatic moron morons scumbag",
    "contempt": "brainless despicable disgusting dumb idiotic ignorant moronic pathetic repulsive "
    "stupid ugly useless vile worthless",
    "dehumanizing": "cockroaches filth garbage parasites scum subhuman trash vermin",
    "profanity": "asshole bitch bullshit crap damn dick fuck fucker fucking piss shit",
}
# Regexes for abusive phrases, plus one for polite phrases, each with the label it votes for.
PATTERNS = {
    "name_calling": (
        r"(?i)\byou(?:'re| are) (?:such |so )?(?:an? )?(?:idiot|stupid|joke)",
        TOXIC,
    ),
    "dismissal": (r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you)\b", TOXIC),
    "threat": (
        r"(?i)\b(?:(?:kill|hurt|destroy) you|kill yourself|hope you die)\b",
        TOXIC,
    ),
    "masked_swearing": (
        r"(?i)\b(?:f\*+c?k|sh[*!1]t|b[*!1]tch|a\$\$|[1i]d[1i]0t|st\*+pid)",
        TOXIC,
    ),
    "shouting": (r"(?:[A-Z]{3,} ){2,}[A-Z]{3,}!{2,}", TOXIC),
    "courtesy": (r"(?i)\b(?:thank you|kind regards|much appreciated)\b", CLEAN),
}
MINING_FOLDS = 4
DENSITY_THRESHOLD = 1 / 200


class WordListCounts:
    """Per-text match counts for the built-in word lists and a list of mined terms."""

    def __init__(self, texts: pa.Array, mined_terms: Sequence[str]) -> None:
        self.texts, self.words = texts, BagOfWords(texts)
        self.listed = {
            name: self.words.ranks_in(terms.split()) < len(terms.split())
            for name, terms in WORD_LISTS.items()
        }
        self.mined_rank = self.words.ranks_in(mined_terms)
        self.is_mined = self.mined_rank < len(mined_terms)
        self.is_listed = np.logical_or.reduce(list(self.listed.values()))

    def hits(self, vocab_mask: np.ndarray, distinct: bool = False) -> np.ndarray:
        """Count the words in each text that are selected by ``vocab_mask``."""
        words = self.words
        is_match = vocab_mask[words.word]
        weights = None if distinct else words.count[is_match]
        return np.bincount(words.document[is_match], weights, len(self.texts))

    def votes(self) -> dict[str, np.ndarray]:
        """Return the votes for each text, keyed by voter name."""
        fold_masks = {
            f"mined_{fold}": self.is_mined & (self.mined_rank % MINING_FOLDS == fold)
            for fold in range(MINING_FOLDS)
        }
        voters = {
            name: (self.hits(mask) > 0, TOXIC)
            for name, mask in (self.listed | fold_masks).items()
        }
        is_abusive = self.is_listed | self.is_mined
        hits = self.hits(is_abusive)
        voters["varied_abuse"] = self.hits(is_abusive, distinct=True) > 1, TOXIC
        voters["dense_abuse"] = hits > 1 + DENSITY_THRESHOLD * self.words.lengths, TOXIC
        voters["no_abuse"] = hits == 0, CLEAN
        for name, (pattern, vote) in PATTERNS.items():
            matches = pc.match_substring_regex(self.texts, pattern)
            voters[name] = matches.to_numpy(zero_copy_only=False), vote
        return {
            name: np.where(matched, vote, ABSTAIN)
            for name, (matched, vote) in voters.items()
        }


def voter_names() -> list[str]:
    """Return the voter names in the same order as ``WordListCounts.votes``."""
    return list(WordListCounts(pa.array([""]), []).votes())
