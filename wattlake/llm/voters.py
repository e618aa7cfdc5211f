"""Cheap, noisy labeling functions for toxicity: lexicons and regexes that match or abstain."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattlake.llm.linear import SparseRows
from wattlake.llm.words import LETTER_BYTES, TokenizedTexts

# Each word also yields prefix stems of these lengths, marked with an asterisk: 'idio*', 'idioti*'.
STEM_LENGTHS = (4, 6)

# Common English abusive terms, by category.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic imbecile stupid dumb cretin halfwit",
    "contempt": "loser losers pathetic worthless useless clown clowns coward creep jerk",
    "disgust": "disgusting revolting repulsive vile filthy sickening",
    "dehumanising": "scum scumbag trash garbage vermin parasite parasites subhuman filth",
    "profanity": "fuck* shit* bitch bitches asshole assholes bastard bastards bullshit",
}

# RE2 patterns for abusive language, matched against lowercased text.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such an?|nothing but|a (?:complete|total)|piece of)\b",
    "dismissal": r"\b(?:shut (?:up|your)|get lost|go to hell|nobody (?:likes|wants) you)\b",
    "threat": r"\b(?:(?:kill|hurt|beat|destroy) you(?:rself)?|hope you die|drop dead)\b",
    "masked_word": r"\b(?:f[*#@]+c?k|sh[*#@!1]+t|b[*#@!1]+tch|a[*$]{2}hole|id[1!]ot|idi0t)",
}


class TermMatrix:
    """A sparse document-term matrix of lowercased words and their stems.

    `counts` has one row per text and one column per distinct term in `names`.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.lowered = pc.utf8_lower(texts)
        # `TokenizedTexts` treats all non-ASCII characters as letters, so replace non-ASCII
        # non-letters with spaces first.
        cleaned = pc.replace_substring_regex(self.lowered, r"[^\x00-\x7F\pL\pM]", " ")
        tokens = TokenizedTexts(cleaned, LETTER_BYTES)
        encoded_tokens = tokens.strings().dictionary_encode()
        distinct_words = encoded_tokens.dictionary.cast(pa.string())
        stems = [
            pc.utf8_replace_slice(distinct_words, length, 2**31 - 1, "*")
            for length in STEM_LENGTHS
        ]
        terms = pa.concat_arrays([distinct_words, *stems]).dictionary_encode()

        term_ids_by_word = (
            terms.indices.to_numpy().reshape(1 + len(STEM_LENGTHS), -1).copy()
        )
        word_lengths = pc.utf8_length(distinct_words).to_numpy()
        term_ids_by_word[1:][np.greater.outer(STEM_LENGTHS, word_lengths)] = -1
        term_ids = term_ids_by_word[:, encoded_tokens.indices.to_numpy()]
        cell_keys, counts = np.unique(
            (tokens.rows << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        self.names = terms.dictionary
        self.counts = SparseRows(
            cell_keys >> 32, cell_keys & 0xFFFFFFFF, counts, len(texts)
        )

    def among(self, vocabulary: pa.Array) -> SparseRows:
        """Return counts for only the terms in `vocabulary`, with columns in vocabulary order."""
        rows, columns, counts, num_rows = self.counts
        vocab_indices = (
            pc.index_in(self.names, vocabulary).fill_null(-1).to_numpy()[columns]
        )
        matched = np.flatnonzero(vocab_indices >= 0)
        return SparseRows(
            rows[matched], vocab_indices[matched], counts[matched], num_rows
        )


@dataclass(frozen=True)
class VoterEnsemble:
    """A set of named voters. A lexicon fires on any of its terms, and a pattern on any match."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def hits(self, term_matrix: TermMatrix) -> np.ndarray:
        """Return a text-by-voter matrix of lexicon term counts and 0/1 pattern match flags."""
        vocabulary = sorted(set().union(*self.lexicons.values()))
        membership = np.zeros((len(vocabulary), len(self.lexicons)))
        for voter_index, lexicon in enumerate(self.lexicons.values()):
            membership[np.searchsorted(vocabulary, lexicon), voter_index] = 1
        lexicon_hits = term_matrix.among(pa.array(vocabulary, pa.string())).times(
            membership
        )

        pattern_hits = np.zeros((len(lexicon_hits), len(self.patterns)))
        has_match = _match_regex(term_matrix.lowered, "|".join(self.patterns.values()))
        for voter_index, pattern in enumerate(self.patterns.values()):
            pattern_hits[has_match, voter_index] = _match_regex(
                term_matrix.lowered.filter(has_match), pattern
            )
        return np.hstack([lexicon_hits, pattern_hits])


def _match_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


ENGLISH_VOTERS = VoterEnsemble(
    {name: words.split() for name, words in LEXICONS.items()}, PATTERNS
)
