"""Statistics of whole texts that tell prose from junk, computed a slice of texts at a time."""

from __future__ import annotations

import numpy as np

from weekpanel.llm.text import IS_WORD, Texts, in_row, span_hashes, window_hashes, words

WINDOW_WORDS = 8

_CODE_POINT = (np.arange(256) & 0xC0) != 0x80  # every byte but the continuation bytes of UTF-8


def _members(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = _members("#*$%&|<>")
_CLASSES = {
    "upper": _members("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "lower": _members("abcdefghijklmnopqrstuvwxyz"),
    "digits": _members("0123456789"),
    "stops": _members(".,;:?"),
    "bangs": _members("!"),
    "symbols": SYMBOLS,
}


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Per text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    eight-word windows that occur more than once), ``n_lines`` (with a word), ``n_distinct``
    words, and a count for each character class."""
    found = words(texts, fold_case=False)
    per_row, offsets, data = found.per_row, texts.offsets, texts.data
    row = np.repeat(np.arange(texts.rows), per_row)
    in_word = IS_WORD[data]
    out = {"n_words": per_row, "word_chars": _per_row(in_word & _CODE_POINT[data], offsets), "n_symbols": _per_row(SYMBOLS[data], offsets)}

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    line_row = np.repeat(np.arange(texts.rows), _per_row(data == 10, offsets) + 1)
    has_word = np.diff(np.concatenate([[0], np.cumsum(in_word)])[np.stack([starts, ends])], axis=0)[0] > 0
    lines = in_row(span_hashes(data, starts, ends), line_row)[has_word]
    line_row = line_row[has_word]
    out["n_lines"] = np.bincount(line_row, minlength=texts.rows)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(line_row[np.unique(lines, return_index=True)[1]], minlength=texts.rows)

    windows, whole = window_hashes(found, WINDOW_WORDS)
    at = np.flatnonzero(whole)
    windows = in_row(windows[at], row[at])
    in_order = np.sort(windows)
    twice = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    again = at[np.isin(windows, twice)] if len(twice) else at[:0]
    change = np.zeros(len(row) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + WINDOW_WORDS, -1)
    out["n_repeat_words"] = _per_row(np.cumsum(change)[:-1] > 0, found.of_row)

    distinct = np.unique(in_row(found.hashes, row), return_index=True)[1]
    out["n_distinct"] = np.bincount(row[distinct], minlength=texts.rows)
    return out | {name: _per_row(table[data], offsets) for name, table in _CLASSES.items()}
