"""Per-text character, line and repetition statistics shared by the quality operators."""

import string
from collections.abc import Sequence

import numpy as np

from roadwatch.llm.texts import window_hashes

REPEAT_WINDOW = 8

# Character classes, defined by the leading byte of the UTF-8 encoding.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_break": b"\n\x0b\x0c\r",
    "punctuation": b".,;:'\"()-",
    "emphasis": b"!?",
    "symbol": b"#*$%&|<>",
    "other_ascii": b"+/=@[\\]^_`{}~",
    "control": bytes([*range(0x00, 0x09), *range(0x0E, 0x20), 0x7F]),
    "accented_latin": bytes(range(0xC3, 0xCE)),
    "other_alphabet": bytes(range(0xCE, 0xE2)),
    "typography": bytes([0xC2, 0xE2]),
    "east_asian": bytes(range(0xE3, 0xEE)),
    "emoji_or_special": bytes(range(0xEE, 0xF5)),
}

_CLASS_BYTES = np.frombuffer(b"".join(CHARACTER_CLASSES.values()), np.uint8).astype(
    np.intp
)
_CLASS_STARTS = np.cumsum([0, *map(len, CHARACTER_CLASSES.values())])[:-1]


def character_histogram(text: bytes) -> np.ndarray:
    """Count the code points in each of ``CHARACTER_CLASSES``."""
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return np.add.reduceat(byte_counts[_CLASS_BYTES], _CLASS_STARTS)


def count_duplicate_lines(text: bytes) -> tuple[int, int]:
    """Return the number of lines that duplicate an earlier line and the total line count, ignoring blank lines."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines)), len(lines)


def count_repeated_words(words: Sequence[bytes]) -> int:
    """Count the words covered by an n-gram of length ``REPEAT_WINDOW`` that occurs more than once."""
    ngram_hashes = window_hashes(words, REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(np.searchsorted(duplicates, ngram_hashes), mode="clip")
        == ngram_hashes
    )
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW
