"""Dense features for the toxicity classifier, including lexicon term extraction and lookup."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyfold.llm.batches import as_bytes
from tallyfold.llm.words import Words, mix64

# Common insults in English, German, French and Spanish. These help when labeled data is scarce.
INSULTS = """
    asshole bastard bitch cretin disgusting dumb dumbass filth fool garbage idiot idiots imbecile
    jerk loser losers moron morons pathetic scum scumbag stupid trash ugly worthless
    abschaum arschloch dummkopf trottel versager vollidiot
    abruti connard crétin imbécile ordure salaud
    basura cabrón estúpido gilipollas idiota imbécil
"""

# Second-person pronouns in the same four languages.
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    du dich dir dein deine euch
    tu toi vous votre
    tú tus usted ustedes vosotros
"""

# Leetspeak characters and the letters they replace. An asterisk can mask any letter.
STAND_INS, MEANT = b"013457@$*", b"oieastas*"

LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
SEPARATORS = bytes(byte for byte in range(256) if byte not in LETTERS + STAND_INS)
NORMALIZATION_TABLE = bytes.maketrans(
    STAND_INS + SEPARATORS, MEANT + b" " * len(SEPARATORS)
)

# UTF-8 byte sequences for curly quotes, dashes, inverted marks and similar punctuation.
WIDE_PUNCTUATION = re.compile(rb"\xe2\x80.|\xc2[\xa0\xa1\xab\xbb\xbf]")

STEM_BYTES = (4, 5, 6, 7, 8)
STRENGTH_THRESHOLDS = (0.3, 0.5, 0.7, 0.85)
STRONGEST, NEARBY_WORDS = 3, 4

FEATURE_NAMES = (
    *(f"strongest_{rank + 1}" for rank in range(STRONGEST)),
    *(f"lexicon_density_{threshold}" for threshold in STRENGTH_THRESHOLDS),
    "words",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "stand_in_rate",
    "stretched_rate",
    "spaced_out_rate",
    "second_person_density",
    "second_person_proximity",
    "insult_density",
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted word and stem hashes with their toxicity strengths, from 0 to 1.

    ``strengths`` has one column per lexicon variant. Variant ``k`` is fitted with fold ``k`` held
    out, and the last variant is fitted on all training rows.
    """

    terms: np.ndarray
    strengths: np.ndarray

    def look_up(self, terms: np.ndarray) -> np.ndarray:
        """Return the maximum term strength for each row of ``terms`` and each lexicon variant."""
        max_strengths = np.zeros((len(terms), self.strengths.shape[1]), np.float32)
        for column in terms.T if len(self.terms) else ():
            indices = np.searchsorted(self.terms, column) % len(self.terms)
            hits = np.flatnonzero(self.terms[indices] == column)
            max_strengths[hits] = np.maximum(
                max_strengths[hits], self.strengths[indices[hits]]
            )
        return max_strengths


def normalize_words(texts: list[bytes]) -> Words:
    """Lowercase and tokenize the texts, mapping leetspeak characters back to letters."""
    lowercased = (text.decode(errors="replace").lower().encode() for text in texts)
    return Words(
        [WIDE_PUNCTUATION.sub(b" ", text) for text in lowercased], NORMALIZATION_TABLE
    )


def word_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary index and each entry's terms: word hash, then stem hashes.

    Stems are fixed-length prefixes. Words no longer than the prefix use their word hash instead.
    """
    encoded = pa.array(words.hashes()).dictionary_encode()
    vocab_ids = encoded.indices.to_numpy()
    hashes = encoded.dictionary.to_numpy()
    word_indices = np.zeros(len(hashes), np.int64)
    word_indices[vocab_ids] = np.arange(len(vocab_ids))
    prefixes = words.heads()[word_indices]
    lengths = words.lengths[word_indices]
    stems = [
        np.where(lengths > size, mix64(prefixes << (64 - 8 * size)), hashes)
        for size in STEM_BYTES
    ]
    return vocab_ids, np.stack([hashes, *stems], axis=1)


def dense_features(
    texts: pa.Array, variant_ids: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    """Compute one row of ``FEATURE_NAMES`` per text, using that text's lexicon variant."""
    raw_texts = as_bytes(texts)
    words = normalize_words(raw_texts)
    text_ids = words.owners()
    num_words = np.maximum(words.counts, 1)
    vocab_ids, terms = word_terms(words)
    is_insult, is_second_person = (
        _in_word_list(terms, word_list)[vocab_ids]
        for word_list in (INSULTS, SECOND_PERSON)
    )
    strengths = lexicon.look_up(terms)[vocab_ids, variant_ids[text_ids]]
    flagged = np.flatnonzero((strengths >= STRENGTH_THRESHOLDS[0]) | is_insult)

    def count_per_text(selection: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[selection], minlength=len(raw_texts))

    columns = [
        *_top_strengths(strengths[flagged], text_ids[flagged], len(raw_texts)),
        *(
            count_per_text(flagged[strengths[flagged] >= threshold]) / num_words
            for threshold in STRENGTH_THRESHOLDS
        ),
        words.counts,
        *(
            _byte_rate(raw_texts, chars)
            for chars in (string.ascii_uppercase, string.punctuation, "!?")
        ),
        *(counts / num_words for counts in _count_obfuscations(words, text_ids)),
        count_per_text(is_second_person) / num_words,
        count_per_text(flagged[_has_neighbour(flagged, is_second_person, text_ids)])
        / num_words,
        count_per_text(is_insult) / num_words,
    ]
    return np.stack(columns, axis=1, dtype=np.float64)


def _in_word_list(terms: np.ndarray, word_list: str) -> np.ndarray:
    return np.isin(terms[:, 0], normalize_words([word_list.encode()]).hashes())


def _byte_rate(texts: list[bytes], characters: str) -> np.ndarray:
    lengths = np.array([len(text) for text in texts])
    stripped_lengths = np.array(
        [len(text.translate(None, characters.encode())) for text in texts]
    )
    return (lengths - stripped_lengths) / np.maximum(lengths, 1)


def _count_obfuscations(words: Words, text_ids: np.ndarray) -> list[np.ndarray]:
    """Count in-word leetspeak, tripled letters and runs of three one-letter words per text."""
    class_table = bytes(
        (byte in LETTERS) + 2 * (byte in STAND_INS) for byte in range(256)
    )
    raw = words.raw
    char_class = np.frombuffer(words.raw.tobytes().translate(class_table), np.uint8)
    between_letters = (char_class[:-2] == 1) & (char_class[2:] == 1)
    is_leetspeak = between_letters & (char_class[1:-1] == 2)
    is_repeated = between_letters & (raw[:-2] == raw[1:-1]) & (raw[1:-1] == raw[2:])
    is_single = words.lengths == 1
    is_spaced = (
        is_single[:-2]
        & is_single[1:-1]
        & is_single[2:]
        & (text_ids[:-2] == text_ids[2:])
    )
    match_offsets = [
        np.flatnonzero(is_leetspeak),
        np.flatnonzero(is_repeated),
        words.starts[:-2][is_spaced],
    ]
    return [
        np.diff(np.searchsorted(offsets, words.offsets)) for offsets in match_offsets
    ]


def _has_neighbour(
    positions: np.ndarray, is_target: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Check each position for a target word within ``NEARBY_WORDS`` words in the same text."""
    windows = (positions[:, None] + np.arange(-NEARBY_WORDS, NEARBY_WORDS + 1)).clip(
        0, len(text_ids) - 1
    )
    return (is_target[windows] & (text_ids[windows] == text_ids[positions, None])).any(
        axis=1
    )


def _top_strengths(
    strengths: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return each text's top ``STRONGEST`` strengths, one row per rank. Text ids must be sorted."""
    descending = strengths[np.lexsort([-strengths, text_ids])]
    ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    top_k = np.zeros((STRONGEST, num_texts))
    in_top_k = ranks < STRONGEST
    top_k[ranks[in_top_k], text_ids[in_top_k]] = descending[in_top_k]
    return top_k
