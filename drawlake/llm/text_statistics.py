"""Per-text counts and the derived ratios used by quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from drawlake.llm.arrays import Tokens, mix64

REPEAT_WINDOW = 8

# Character classes counted within words.
_CHAR_CLASS_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^\pL\pM]",
    "n_capitals": r"\p{Lu}",
}

# Maps each rule statistic to its (numerator, denominator) counts.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "plain_word_share": ("n_plain_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "top_word_share": ("n_top_word_repeats", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}


def compute_text_counts(texts: pa.Array, words: Tokens) -> dict[str, np.ndarray]:
    """Compute the counts used by `RATIOS` for a batch of tokenized texts. All counts are 0 for a null text."""
    lines = Tokens.lines(texts)
    text_indices, _, frequencies = words.distinct()
    top_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_repeats, text_indices, frequencies - 1)
    is_adjacent_repeat = (np.diff(words.ids) == 0) & (np.diff(words.owners) == 0)
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        **{
            name: words.total(pc.count_substring_regex(words.vocabulary, regex))
            for name, regex in _CHAR_CLASS_PATTERNS.items()
        },
        "n_plain_words": words.total(pc.utf8_is_alpha(words.vocabulary)),
        "n_letterless_words": words.counts
        - words.total(pc.match_substring_regex(words.vocabulary, r"\pL")),
        "n_top_word_repeats": top_word_repeats,
        "n_echoes": np.bincount(
            words.owners[1:][is_adjacent_repeat], minlength=len(texts)
        ),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts
        - np.bincount(lines.distinct()[0], minlength=len(texts)),
    }
    return {name: values.astype(np.int64) for name, values in counts.items()}


def compute_text_ratios(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Compute one row of `RATIOS` per text. A ratio with a zero denominator is 0."""
    return np.column_stack(
        [
            counts[numer] / np.maximum(counts[denom], 1)
            for numer, denom in RATIOS.values()
        ]
    )


def _count_repeated_ngram_words(words: Tokens) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text.

    Candidate matches are found by hash, then compared word by word to rule out collisions.
    """
    starts = words.first_places(np.maximum(words.counts - REPEAT_WINDOW + 1, 0))
    salts = mix64(np.arange(len(words.counts), dtype=np.uint64))
    hashes = (words.window_hashes(REPEAT_WINDOW) + salts[words.owners])[starts]
    order = np.argsort(hashes)
    candidates = np.flatnonzero(np.diff(hashes[order]) == 0)
    first = starts[order[candidates]]
    second = starts[order[candidates + 1]]
    is_match = words.owners[first] == words.owners[second]
    covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_match &= words.ids[first + offset] == words.ids[second + offset]
    for offset in range(REPEAT_WINDOW):
        covered[first[is_match] + offset] = covered[second[is_match] + offset] = True
    return np.bincount(words.owners[covered], minlength=len(words.counts))
