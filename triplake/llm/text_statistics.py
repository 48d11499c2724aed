"""Character class and repetition statistics shared by both quality filters."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

from triplake.llm.arrays import merge_windows, duplicate_mask, rolling_hashes
from triplake.llm.texts import ByteRanges, TextBatch

REPEAT_WINDOW = 5

# The ASCII characters in each class. Unlisted ASCII characters are "other". Non-ASCII characters
# count as "lower", since most of them are letters.
_CHAR_CLASSES = {
    "other": "",
    "space": " \t\n\v\f\r",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "symbol": "#*$%&|<>",
    "stop": ".,;:",
    "exclamation": "!?",
}


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words and lines."""

    texts: TextBatch
    words: ByteRanges
    word_hashes: np.ndarray
    lines: ByteRanges

    @classmethod
    def of(cls, texts: TextBatch) -> TokenizedTexts:
        words = texts.words()
        return cls(texts, words, texts.hashes(words), texts.lines())

    @property
    def words_by_line(self) -> ByteRanges:
        first_word_idx = np.searchsorted(self.words.starts, self.lines.starts)
        return ByteRanges(
            self.words.starts,
            self.words.ends,
            np.append(first_word_idx, len(self.word_hashes)),
        )

    def characters(self, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Count characters by class, plus a "visible" total, per range delimited by ``starts``."""
        num_bins = len(_CHAR_CLASSES) + 1
        class_ids = np.frombuffer(
            self.texts.content.translate(_build_char_class_table()), np.uint8
        )
        row_offsets = np.repeat(
            np.arange(len(starts)) * num_bins, np.diff(starts, append=len(class_ids))
        )
        histogram = np.bincount(
            row_offsets + class_ids, minlength=len(starts) * num_bins
        ).reshape(-1, num_bins)
        counts = dict(zip(_CHAR_CLASSES, histogram.T))
        return counts | {"visible": sum(counts.values()) - counts["space"]}

    def duplicate_lines(self) -> np.ndarray:
        """Return a mask of non-blank lines that duplicate an earlier line in the same text."""
        has_word = self.words_by_line.counts > 0
        return (
            duplicate_mask(self.texts.hashes(self.lines), self.lines.owners) & has_word
        )

    def stutters(self) -> np.ndarray:
        """Return a mask of words that repeat the previous word in the same text."""
        is_repeat = np.zeros(len(self.word_hashes), bool)
        is_repeat[1:] = (np.diff(self.word_hashes) == 0) & (
            np.diff(self.words.owners) == 0
        )
        return is_repeat

    def repeated_word_counts(self) -> np.ndarray:
        """Count the words in each text covered by a 5-gram that occurs more than once in it."""
        text_idx = self.words.owners
        window_hashes = rolling_hashes(self.word_hashes, REPEAT_WINDOW)
        valid_starts = np.flatnonzero(
            text_idx[: len(window_hashes)] == text_idx[REPEAT_WINDOW - 1 :]
        )
        repeat_starts = valid_starts[
            duplicate_mask(
                window_hashes[valid_starts], text_idx[valid_starts], first_too=True
            )
        ]
        starts, ends = merge_windows(
            repeat_starts + text_idx[repeat_starts], REPEAT_WINDOW
        )
        # Positions were offset by their text index so that ranges in adjacent texts do not merge.
        shifted_bounds = self.words.bounds + np.arange(len(self.words.bounds))
        return ByteRanges(starts, ends, np.searchsorted(starts, shifted_bounds)).totals(
            ends - starts
        )


def _build_char_class_table() -> bytes:
    """Build a byte-to-class lookup table. UTF-8 continuation bytes map past the last class ID."""
    lower_id = list(_CHAR_CLASSES).index("lower")
    table = bytearray([0] * 128 + [len(_CHAR_CLASSES)] * 64 + [lower_id] * 64)
    for class_id, chars in enumerate(_CHAR_CLASSES.values()):
        for byte in chars.encode():
            table[byte] = class_id
    return bytes(table)
