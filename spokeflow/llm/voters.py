"""Lexicon and regex labeling functions for toxicity, and word features for batches of texts.

A *term* is a lower-case word, or a stem such as ``stupid*`` that matches words by prefix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokeflow.llm.sketches import hash_shingles
from spokeflow.llm.texts import (
    TokenizedTexts,
    distinct_pairs,
    normalize_letters,
    counts_to_text_indices,
)

# Abusive English words, by category.
LEXICONS = {
    "insults": """
        buffoon clown cretin dimwit dumb dumbass fool halfwit idiot idiotic idiots imbecile jerk
        loser losers moron moronic morons stupid
    """.split(),
    "contempt": """
        contemptible despicable disgusting loathsome pathetic repulsive revolting vile worthless
    """.split(),
    "dehumanising": """
        degenerate filth lowlife maggot scum scumbag subhuman trash vermin
    """.split(),
    "swearing": """
        arsehole asshole bastard bitch bullshit dickhead fuck fucker fucking motherfucker shit
        wanker
    """.split(),
}
# Abusive English phrases, as RE2 patterns over lower-case text.
PATTERNS = {
    "name_calling": r"\byou('re| are)? (such |so )?(an? )?\W?(dumb|fool|idiot|loser|moron|stupid)",
    "threat": r"\b(i|we)('ll| will| am going to| are going to) (beat|hurt|kill|shoot) you\b",
    "death_wish": r"\b(kill yourself|drop dead|hope you die|should all die|rot in hell)\b",
    "dismissal": r"\b(shut up|go to hell|screw you|piss off|nobody likes you|i hate you)\b",
    "masked_swearing": r"\b(f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d[i1]0t|m0r[o0]n)",
}

STEM_LENGTHS = (4, 6)
MINED_LEXICONS = 3
TERMS_TYPE = "terms array<string>, family bigint"

_SEED_TERMS = list(chain.from_iterable(LEXICONS.values()))
# A density of 1 means one match, plus one more per _WORDS_PER_HIT words of text.
_WORDS_PER_HIT = 100
_PASSAGE_WORDS = 200
_FAMILY_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class _WordOccurrences:
    """Word occurrences in a batch of texts. ``forms`` maps each word code to its matching terms."""

    forms: list[pa.Array]
    codes: np.ndarray
    owners: np.ndarray
    positions: np.ndarray
    text_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _WordOccurrences:
        words = TokenizedTexts.of(normalize_letters(texts))
        vocab = words.vocabulary.cast(pa.string())
        forms, lengths = [vocab], pc.utf8_length(vocab)
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(vocab, 0, length), "*", ""
            )
            forms.append(pc.if_else(pc.less(lengths, length), None, stems))
        positions = np.arange(len(words.codes))
        return cls(
            forms,
            words.codes,
            counts_to_text_indices(words.counts),
            positions,
            words.counts,
        )

    def only(self, terms: Sequence[str]) -> _WordOccurrences:
        """Filter to occurrences of words that match any of ``terms``."""
        vocab_mask = (self._places(terms) >= 0).any(axis=0)
        is_match = vocab_mask[self.codes]
        codes = (np.cumsum(vocab_mask) - 1)[self.codes[is_match]]
        forms = [form.filter(vocab_mask) for form in self.forms]
        return _WordOccurrences(
            forms,
            codes,
            self.owners[is_match],
            self.positions[is_match],
            self.text_words,
        )

    def variety(self) -> np.ndarray:
        """Count the distinct words in each text."""
        text_indices, _ = distinct_pairs(self.owners, self.codes)
        return np.bincount(text_indices, minlength=len(self.text_words))

    def density(self) -> np.ndarray:
        """Return each text's occurrence count, normalized by text length."""
        return (
            np.bincount(self.owners, minlength=len(self.text_words))
            * self._hit_density()
        )

    def peak(self) -> np.ndarray:
        """Return each text's maximum occurrence count in a sliding window of words.

        Unlike density, this is not diluted by the rest of the text.
        """
        padded = self.positions + self.owners * _PASSAGE_WORDS
        window_counts = np.searchsorted(padded, padded + _PASSAGE_WORDS) - np.arange(
            len(padded)
        )
        peaks = np.zeros(len(self.text_words), int)
        np.maximum.at(peaks, self.owners, window_counts)
        return peaks

    def term_densities(self, terms: Sequence[str]) -> np.ndarray:
        """Return a density matrix with one row per text and one column per term."""
        counts = np.zeros((len(self.text_words), len(terms) + 1))
        for term_indices in self._places(terms):
            np.add.at(counts, (self.owners, term_indices[self.codes]), 1)
        return counts[:, :-1] * self._hit_density()[:, None]

    def _hit_density(self) -> np.ndarray:
        return _WORDS_PER_HIT / (self.text_words + _WORDS_PER_HIT)

    def _places(self, terms: Sequence[str]) -> np.ndarray:
        """Return the index in ``terms`` of each form (row) of each word (column); -1 if absent."""
        lookup = pa.array(terms, pa.string())
        return np.stack(
            [pc.index_in(form, lookup).fill_null(-1).to_numpy() for form in self.forms]
        )


def get_broader_stems(term: str) -> set[str]:
    """Return the other stems that match every word matched by ``term``."""
    letters = term.removesuffix("*")
    return {
        f"{letters[:length]}*" for length in STEM_LENGTHS if length <= len(letters)
    } - {term}


def list_terms(texts: pa.Array) -> pa.StructArray:
    """Return each text's terms and a ``family`` hash shared by most of its near-duplicates.

    A term is listed once for each distinct word it matches in the text.
    """
    occurrences = _WordOccurrences.of(texts)
    terms = pa.concat_arrays(occurrences.forms).dictionary_encode()
    text_indices, word_codes = distinct_pairs(occurrences.owners, occurrences.codes)
    codes = (
        terms.indices.fill_null(-1)
        .to_numpy()
        .reshape(len(occurrences.forms), -1)
        .T[word_codes]
    )
    text_indices = np.repeat(text_indices, (codes >= 0).sum(axis=1))
    codes = codes[codes >= 0]
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    hashes, counts = hash_shingles(texts, _FAMILY_SHINGLE_WORDS)
    fingerprints = np.zeros(len(texts), np.uint64)
    np.maximum.at(fingerprints, counts_to_text_indices(counts), hashes)
    columns = {
        "terms": pa.ListArray.from_arrays(offsets, terms.dictionary.take(codes)),
        "family": fingerprints.view(np.int64),
    }
    return pa.record_batch(columns).to_struct_array()


@dataclass(frozen=True)
class LabelingFunctions:
    """The built-in lexicons and patterns, plus lexicons ``mined`` from labelled texts.

    Each lexicon and pattern votes toxic on the texts it matches. The full built-in and mined
    vocabularies each also vote on distinct word count, density, and clustering within a passage.
    """

    mined: tuple[str, ...] = ()

    def names(self) -> list[str]:
        """Return the labeling function names in bit order."""
        return list(self._votes(pa.array([""])))

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return each text's votes as an integer bitmask."""
        votes = enumerate(self._votes(texts).values())
        return pa.array(sum(vote.astype(np.int32) << bit for bit, vote in votes))

    def features(self, terms: Sequence[str], texts: pa.Array) -> np.ndarray:
        """Build a feature matrix with one row per text.

        The columns are density, diversity and clustering for both vocabularies, then per-term
        densities. All are capped so that a single repeated word cannot dominate.
        """
        occurrences = _WordOccurrences.of(texts).only(
            [*_SEED_TERMS, *self.mined, *terms]
        )
        vocab_features = []
        for vocabulary in (_SEED_TERMS, self.mined):
            matches = occurrences.only(vocabulary)
            peak = matches.peak()
            is_varied = matches.variety() > 1
            cluster_score = (peak - 1).clip(0, 2) / 2
            # Give an abusive passage the density it would have as a standalone text.
            passage_density = peak * _WORDS_PER_HIT / (_PASSAGE_WORDS + _WORDS_PER_HIT)
            density = np.maximum(
                matches.density(), passage_density * (is_varied & (peak > 2))
            )
            vocab_features += [
                density.clip(max=1.5),
                is_varied * density.clip(max=1),
                is_varied * cluster_score,
            ]
        return np.column_stack(
            [*vocab_features, np.minimum(occurrences.term_densities(terms), 0.5)]
        )

    def _votes(self, texts: pa.Array) -> dict[str, np.ndarray]:
        occurrences = _WordOccurrences.of(texts).only([*_SEED_TERMS, *self.mined])
        lowered = pc.ascii_lower(texts)
        mined = {
            f"mined_{n}": self.mined[n::MINED_LEXICONS] for n in range(MINED_LEXICONS)
        }
        votes = {
            name: occurrences.only(terms).density() > 0
            for name, terms in (LEXICONS | mined).items()
        }
        for name, vocabulary in (("built_in", _SEED_TERMS), ("mined", self.mined)):
            matches = occurrences.only(vocabulary)
            votes[f"{name}_varied"] = matches.variety() > 1
            votes[f"{name}_dense"] = matches.density() >= 1
            votes[f"{name}_clustered"] = matches.peak() > 2
        for name, pattern in PATTERNS.items():
            votes[name] = pc.match_substring_regex(lowered, pattern).to_numpy(
                zero_copy_only=False
            )
        return votes
