"""Plain Python versions of corpus operators, and odd rows that every operator must bear."""

from __future__ import annotations

import re

import numpy as np
from xxhash import xxh64_intdigest

WORD = re.compile(r"[^\x20\x09-\x0D]+")

LINE = "The quick brown fox jumps over the lazy dog near the river bank today"
ODD_TEXTS = [
    (1, LINE),
    (2, LINE),
    (2, LINE),
    (3, None),
    (4, ""),
    (5, " \t\n"),
    (None, LINE.upper() + "!"),
    (None, "x"),
    (7, "one two three"),
    (7, "quite another text of the same id, é 全角 🙂"),
    (8, (LINE + "\n") * 3000),
    (9, "word " * 60),
    (10, "# $ % " * 40),
]


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def simhash(text, size=4):
    w = WORD.findall(lowered(text))
    shingles = [" ".join(w[i : i + size]) for i in range(max(1, len(w) - size + 1))] if w else []
    if not shingles:
        return 0
    h = np.array([xxh64_intdigest(s.encode(), 42) for s in shingles], dtype=np.uint64)
    return sum(1 << b for b in range(64) if 2 * int(((h >> np.uint64(b)) & np.uint64(1)).sum()) > len(h))


def components(prints, distance=4):
    """The group number of each fingerprint."""
    prints = np.array(prints, dtype=np.uint64)
    group = np.full(len(prints), -1)
    for i in range(len(prints)):
        if group[i] < 0:
            group[i], todo = i, [i]
            while todo:
                near = np.flatnonzero((np.bitwise_count(prints ^ prints[todo.pop()]) <= distance) & (group < 0))
                group[near] = i
                todo += near.tolist()
    return group


def quality(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    w = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    seen = {}
    for i in range(len(w) - 2):
        seen.setdefault(tuple(w[i : i + 3]), []).append(i)
    repeated = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(3)}
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)
