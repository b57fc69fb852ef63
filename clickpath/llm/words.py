"""Numbering of the words of one text, for operators that look for repeats inside it."""

from __future__ import annotations

import re

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def number_words(words: list[str]) -> np.ndarray:
    """A number for each word of a text; equal words get the same one."""
    known: dict[str, int] = {}
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))


def join_numbers(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair; equal pairs get the same one, below the number of pairs."""
    if not len(left):
        return left
    return np.unique(left * (int(right.max()) + 1) + right, return_inverse=True)[1]
