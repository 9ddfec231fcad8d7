"""Lexicon and regex labeling functions (LFs) for toxicity, and term matching utilities.

A *term* is a lowercase word, or a stem ending in `*` that matches any word with that prefix.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    from_binary,
    split_words,
    to_binary,
    to_lists,
    to_structs,
)

# Common abusive words, by category and language.
LEXICONS = {
    "stupidity": "idiot* moron* imbecile* cretin* stupid dumb dumbass dimwit halfwit".split(),
    "contempt": "loser losers scum scumbag worthless pathetic disgusting vermin lowlife".split(),
    "profanity": "fuck* motherfuck* shit shitty bullshit bitch* asshole* bastard* cunt*".split(),
    "german": "arschloch dummkopf trottel vollidiot abschaum versager wichser scheiße".split(),
    "french": "connard connasse crétin imbécile abruti salaud salope ordure merde".split(),
    "spanish": "idiota imbécil estúpido estúpida gilipollas cabrón pendejo escoria mierda".split(),
}
# Abusive phrases, in RE2 syntax.
PATTERNS = {
    "threat": r"(?i)\b(will|gonna|going to) (kill|hurt|beat|destroy) you\b|\bkill yourself\b",
    "dismissal": r"(?i)\b(shut up|go to hell|get lost|drop dead|nobody (likes|wants) you)\b",
    "attack": r"(?i)\byou('re| are) (so |such )?(an? )?(fool|clown|freak|trash|useless|ugly)\b",
    "masked_profanity": r"(?i)\b(f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
}

MAX_LABELING_FUNCTIONS = 22

_STEM_LENGTHS = range(3, 9)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION = "«»‹›„“”‚‘’¿¡…–—"


@dataclass(frozen=True)
class LabelingFunctions:
    """A set of labeling functions, plus the `terms` to extract as features alongside their votes.

    Each entry in `lexicons` and `patterns` is one LF. The `learned` lexicons share the remaining LF
    slots and hash their words into them, so a text with more such words triggers more LFs.
    """

    terms: Sequence[str]
    learned: Mapping[str, Sequence[str]] = field(default_factory=dict)
    lexicons: Mapping[str, Sequence[str]] = field(default_factory=dict)
    patterns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (
            len(self.learned) + len(self.lexicons) + len(self.patterns)
            > MAX_LABELING_FUNCTIONS
        ):
            raise ValueError(
                f"there may be at most {MAX_LABELING_FUNCTIONS} lexicons and patterns"
            )

    @property
    def names(self) -> list[str]:
        """The LF names, ordered by bit position in `votes`."""
        slot_names = [
            f"{name}_{slot}"
            for name in self.learned
            for slot in range(self._seats_each)
        ]
        return [*self.lexicons, *self.patterns, *slot_names]

    @property
    def _seats_each(self) -> int:
        return (
            MAX_LABELING_FUNCTIONS - len(self.lexicons) - len(self.patterns)
        ) // max(len(self.learned), 1)

    @property
    def feature_count(self) -> int:
        return len(self.terms) + len(self.patterns)

    def examine(self, texts: pa.Array) -> pa.Array:
        """Return a `votes` bitmask and sparse `features` with their `values` for each text.

        Features are indexed with terms first, then patterns. A term's value is the square root of
        the number of distinct words it matches.
        """
        words = normalize_words(texts)
        vocab_idx, term_idx = _match_terms(words.vocabulary, self.terms)
        rows, match_idx = _find_occurrences(words, vocab_idx)
        votes = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(
            votes, rows, self._votes(words, vocab_idx, term_idx)[match_idx]
        )
        flat_idx = [rows * self.feature_count + term_idx[match_idx]]
        for i, pattern in enumerate(self.patterns.values()):
            matched_rows = np.flatnonzero(pc.match_substring_regex(texts, pattern))
            votes[matched_rows] |= 1 << (len(self.lexicons) + i)
            flat_idx.append(matched_rows * self.feature_count + len(self.terms) + i)

        flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
        rows, features = np.divmod(flat_idx, max(self.feature_count, 1))
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return to_structs(
            votes=votes,
            features=to_lists(features.astype(np.int32), offsets),
            values=to_lists(np.sqrt(counts, dtype=np.float32), offsets),
        )

    def _votes(
        self, words: TokenizedTexts, vocab_idx: np.ndarray, term_idx: np.ndarray
    ) -> np.ndarray:
        """Return a bitmask of the LFs triggered by each (vocabulary entry, term) match."""
        terms = pa.array(self.terms, pa.string()).take(term_idx)

        def is_in_lexicon(lexicon: Sequence[str]) -> np.ndarray:
            return np.asarray(pc.is_in(terms, pa.array(lexicon, pa.string()))).astype(
                np.int64
            )

        static_votes, learned_votes = np.zeros((2, len(term_idx)), np.int64)
        for slot, lexicon in enumerate(self.lexicons.values()):
            static_votes |= is_in_lexicon(lexicon) << slot
        hashes = words._replace(vocabulary=words.vocabulary.take(vocab_idx)).digests()[
            :, 0
        ]
        slots = (
            len(self.lexicons)
            + len(self.patterns)
            + (hashes % self._seats_each).astype(int)
        )
        for i, lexicon in enumerate(self.learned.values()):
            learned_votes |= is_in_lexicon(lexicon) << (slots + i * self._seats_each)
        # A word in any learned lexicon votes only for the first one, however many terms it matches.
        votes_by_word = np.zeros(len(words.vocabulary), np.int64)
        np.bitwise_or.at(votes_by_word, vocab_idx, learned_votes)
        learned_votes = votes_by_word[vocab_idx]
        return np.where(learned_votes, learned_votes & -learned_votes, static_votes)


def normalize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words without punctuation. `texts` must not contain nulls."""
    text_bytes, offsets = from_binary(texts, "u1")
    cleaned = np.frombuffer(
        text_bytes.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    words = split_words(to_binary(cleaned, offsets).view(pa.string()))
    vocab = pc.utf8_lower(
        pc.utf8_trim(words.vocabulary, _UNICODE_PUNCTUATION)
    ).dictionary_encode()
    return TokenizedTexts(
        vocab.dictionary, vocab.indices.to_numpy()[words.codes], words.bounds
    )


def count_terms(
    texts: pa.Array, labels: np.ndarray, keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the overall (`texts`) and `toxic` document frequencies of every word and stem.

    The `keys` column is the XOR of the matching toxic texts' keys, so terms that match the same
    toxic texts have the same value.
    """
    words = normalize_words(texts)
    rows, codes = _distinct_pairs(words.owners, words.codes)
    for length in (None, *_STEM_LENGTHS):
        encoded = _vocabulary_to_terms(words.vocabulary, length).dictionary_encode(
            null_encoding="encode"
        )
        term_rows, term_idx = _distinct_pairs(rows, encoded.indices.to_numpy()[codes])
        num_terms = len(encoded.dictionary)
        counts = {
            "term": encoded.dictionary,
            "texts": np.bincount(term_idx, minlength=num_terms),
            "toxic": np.bincount(term_idx[labels[term_rows] > 0], minlength=num_terms),
            "keys": np.zeros(num_terms, np.int64),
        }
        np.bitwise_xor.at(counts["keys"], term_idx, (keys * (labels > 0))[term_rows])
        yield pa.record_batch(counts).drop_null()


def _vocabulary_to_terms(vocabulary: pa.Array, stem_length: int | None) -> pa.Array:
    """Map each word to a whole-word term or a stem of `stem_length`, or to null if too short."""
    terms = vocabulary
    if stem_length is not None:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, stem_length)
        terms = pc.binary_join_element_wise(stems, "*", "")
    return pc.if_else(
        pc.greater_equal(pc.utf8_length(vocabulary), stem_length or 1), terms, None
    )


def _match_terms(
    vocabulary: pa.Array, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index and term index of every match, sorted by vocabulary index."""
    term_array = pa.array(terms, pa.string())
    lengths = [None, *{len(term) - 1 for term in terms if term.endswith("*")}]
    indices = [
        pc.index_in(_vocabulary_to_terms(vocabulary, n), term_array).fill_null(-1)
        for n in lengths
    ]
    match_matrix = np.stack(indices, axis=1)
    return np.nonzero(match_matrix >= 0)[0], match_matrix[match_matrix >= 0]


def _find_occurrences(
    words: TokenizedTexts, vocab_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, match index) pairs for the matched words in each text."""
    match_counts = np.bincount(vocab_idx, minlength=len(words.vocabulary))
    positions = np.flatnonzero(match_counts[words.codes])
    rows = words.bounds.searchsorted(positions, side="right") - 1
    rows, codes = _distinct_pairs(rows, words.codes[positions])
    repeats = match_counts[codes]
    shifts = lengths_to_offsets(match_counts)[codes] - lengths_to_offsets(repeats)[:-1]
    return np.repeat(rows, repeats), np.repeat(shifts, repeats) + np.arange(
        repeats.sum()
    )


def _distinct_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows.astype(np.int64) << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF
