"""Deobfuscation of split, masked or padded insults, applied before the string kernel.

A single gap removes few of a long word's subsequences but most of a short word's, and no
subsequence spans a space. If undoing a single edit yields one of the model's known insults, the
kernel therefore receives the restored word, unless the obfuscated form occurs in the clean examples.
"""

import re
import string
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snaplake.llm.words import Words

_NON_LETTER_PATTERN = re.compile(r"[\W\d_]+")
_STRIP_CHARS = string.punctuation.replace("*", "") + " "
_MASK_CHAR = "*"
# Don't merge two fragments expected to be adjacent by chance more often than this in clean examples.
_CHANCE_MATCH_RATE = 0.01


def letters_of(spelling: bytes) -> str:
    return _NON_LETTER_PATTERN.sub("", spelling.decode(errors="ignore").lower())


class ObfuscationMatcher:
    """Matches single-edit obfuscations of ``insults``, except those found in ``clean_texts``."""

    def __init__(
        self, insults: Iterable[str] = (), clean_texts: pa.Array | None = None
    ):
        self._insults = set(insults)
        self._outlines = {(word[0], word[-1], len(word) + 1) for word in self._insults}
        splits = [
            (word[:i], word[i:])
            for word in sorted(self._insults)
            for i in range(len(word))
        ]
        self._masked = {
            prefix + _MASK_CHAR + suffix[1:]: prefix + suffix
            for prefix, suffix in splits
        }

        fragments = sorted(
            {fragment for split in splits if split[0] for fragment in split}
        )
        fragment_to_id = {fragment: i for i, fragment in enumerate(fragments)}
        self._halves = pa.array(fragments, pa.large_string())
        self._breaks = {
            (fragment_to_id[prefix], fragment_to_id[suffix]): prefix + suffix
            for prefix, suffix in splits
            if prefix
        }

        token_ids, vocabulary = Words(
            pa.array([], pa.string()) if clean_texts is None else clean_texts
        ).encoded()
        clean_words = map(letters_of, vocabulary.to_pylist())
        self._harmless = {word for word in clean_words if self._unpadded(word) != word}
        fragment_ids = self._half_numbers(vocabulary)[token_ids]
        counts = np.bincount(fragment_ids[fragment_ids >= 0], minlength=len(fragments))
        clean_pairs = {pair for _, pair in self._adjacent(fragment_ids)}
        self._breaks = {
            pair: word
            for pair, word in self._breaks.items()
            if pair not in clean_pairs
            and counts[list(pair)].prod() <= _CHANCE_MATCH_RATE * len(token_ids)
        }

    def readings(self, tokens: Sequence[bytes]) -> list[str]:
        """Normalize tokens to lowercase letters, undoing one masked or inserted letter."""

        def normalize_token(spelling: bytes) -> str:
            word = spelling.decode(errors="ignore").lower().strip(_STRIP_CHARS)
            if not word.isalpha():
                masked = _NON_LETTER_PATTERN.sub(_MASK_CHAR, word)
                word = self._masked.get(masked) or masked.replace(_MASK_CHAR, "")
            return word if word in self._harmless else self._unpadded(word)

        return list(map(normalize_token, tokens))

    def broken(
        self, token_ids: np.ndarray, vocabulary: pa.Array
    ) -> list[tuple[int, str]]:
        """Return ``(position, insult)`` for each token that forms an insult with the next token.

        The arguments are the output of :meth:`Words.encoded`.
        """
        pairs = self._adjacent(self._half_numbers(vocabulary)[token_ids])
        return [(position, self._breaks[pair]) for position, pair in pairs]

    def _unpadded(self, word: str) -> str:
        if (word[:1], word[-1:], len(word)) not in self._outlines:
            return word
        deletions = (word[:i] + word[i + 1 :] for i in range(1, len(word) - 1))
        return next(filter(self._insults.__contains__, [word, *deletions]), word)

    def _half_numbers(self, vocabulary: pa.Array) -> np.ndarray:
        normalized = pc.ascii_trim(
            pc.ascii_lower(vocabulary.view(pa.large_string())), _STRIP_CHARS
        )
        return (
            pc.index_in(normalized, self._halves)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def _adjacent(self, fragment_ids: np.ndarray) -> list[tuple[int, tuple[int, int]]]:
        candidates = np.flatnonzero((fragment_ids[:-1] >= 0) & (fragment_ids[1:] >= 0))
        pair_keys = [
            prefix_id << 32 | suffix_id for prefix_id, suffix_id in self._breaks
        ]
        positions = candidates[
            np.isin(
                fragment_ids[candidates] << 32 | fragment_ids[candidates + 1], pair_keys
            )
        ].tolist()
        return [(i, tuple(fragment_ids[i : i + 2].tolist())) for i in positions]
