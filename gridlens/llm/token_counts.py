"""Token counts from a finite-state tokenizer.

Byte-pair encoding is compiled into a deterministic transducer over bytes.  A
state stands for everything that the rest of a word can still depend on: each
vocabulary entry that may be under way, the token before it and the count there.
A transition carries the change of the token count, which falls when a longer
token replaces shorter ones.  States are made by subset construction when a
text first needs them, and dropped together when they become too many, also
within a long run of text without spaces.

Texts are cut into chunks.  The state map of a chunk says how an entry state
becomes an exit state and a count.  Maps compose associatively, so chunks are
scanned on their own and then combined pairwise.  Pieces of text that a task has
met before are crossed in one step, as their count is already known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.llm.bpe import Vocabulary, pieces_of
from gridlens.llm.remembered import Remembered

#: Ends a piece of text; never part of UTF-8.
END = 0xFF
CHUNK = 1 << 20
#: Compiled states that a task keeps, checked after so many bytes.
MOST_STATES = 250_000
STRETCH = 1 << 12
#: New pieces that a task remembers before it forgets the unused ones before them.
MOST_PIECES = 400_000


class State(dict):
    """Transitions by byte: the next state and the change of the token count."""

    __slots__ = ("machine", "under_way")

    def __init__(self, machine: Transducer, under_way: tuple) -> None:
        self.machine, self.under_way = machine, under_way

    def __missing__(self, byte: int) -> tuple[State, int]:
        edge = self[byte] = self.machine.step(self, byte)
        return edge


class Transducer:
    """The tokenizer of a vocabulary as states that count tokens."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.child: dict[int, int] = {}  # by node * 256 + byte
        self.token_at: dict[int, int] = {}
        self.inner = {0}
        for token in vocabulary.usable:
            node = 0
            for byte in vocabulary.bytes_of[token]:
                self.inner.add(node)
                node = self.child.setdefault(node << 8 | byte, len(self.child) + 1)
            self.token_at[node] = token
        self.states: dict[tuple, State] = {}
        self.start = State(self, ((0, -1, 0),))

    def step(self, state: State, byte: int) -> tuple[State, int]:
        """Compile one transition."""
        if byte == END:
            return self.start, 0
        child, inner = self.child, self.inner
        moved, last, change = [], -1, 0
        for node, before, count in state.under_way:
            node = child.get(node << 8 | byte)
            if node is None:
                continue
            if last < 0:
                token = self.token_at.get(node)
                if token is not None and (before < 0 or self.vocabulary.fits(before, token)):
                    last, change = token, count + 1
            if node in inner:
                moved.append((node, before, count))
        under_way = (*[(node, before, count - change) for node, before, count in moved], (0, last, 0))
        known = self.states.get(under_way)
        if known is None:
            known = self.states[under_way] = State(self, under_way)
        return known, change

    def trimmed(self, state: State) -> State:
        """The same state; the compiled ones are forgotten when there are too many."""
        if len(self.states) <= MOST_STATES:
            return state
        self.states.clear()
        self.start.clear()
        return self.start if state is self.start else State(self, state.under_way)


def run(state: State, data: bytes) -> tuple[State, int]:
    """Exit state and change of the count over `data`."""
    total = 0
    for at in range(0, len(data), STRETCH):
        state = state.machine.trimmed(state)
        for byte in data[at : at + STRETCH]:
            state, change = state[byte]
            total += change
    return state, total


class Pieces(Remembered):
    """Token counts of whole pieces, which start and end in the start state."""

    def __init__(self, machine: Transducer) -> None:
        super().__init__(MOST_PIECES)
        self.machine = machine

    def compute(self, piece: bytes) -> int:
        """Tokens of one piece."""
        return run(self.machine.start, piece)[1]


class StateMap:
    """What a chunk does to any entry state: only the `head`, up to its first END, depends on it."""

    __slots__ = ("count", "head", "tail")

    def __init__(self, head: bytes, count: int, tail: bytes | None) -> None:
        self.head, self.count, self.tail = head, count, tail

    @classmethod
    def of(cls, pieces: Pieces, chunk: bytes) -> StateMap:
        head, *inner = chunk.split(b"\xff")
        tail = inner.pop() if inner else None
        return cls(head, sum(map(pieces.__getitem__, inner)), tail)

    def then(self, after: StateMap, pieces: Pieces) -> StateMap:
        """This chunk followed by `after`: the piece across the cut is counted once it is whole."""
        if self.tail is None:
            return StateMap(self.head + after.head, after.count, after.tail)
        if after.tail is None:
            return StateMap(self.head, self.count, self.tail + after.head)
        return StateMap(self.head, self.count + after.count + pieces[self.tail + after.head], after.tail)


def combine(maps: list[StateMap], pieces: Pieces) -> StateMap:
    """Compose neighbouring maps pairwise until one is left."""
    while len(maps) > 1:
        maps = [a.then(*b, pieces) if b else a for a, *b in (maps[i : i + 2] for i in range(0, len(maps), 2))]
    return maps[0]


def count_tokens(pieces: Pieces, text: str) -> int:
    """Tokens of a whole text."""
    for special in pieces.machine.vocabulary.special:
        if special in text:
            parts = text.split(special)
            return len(parts) - 1 + sum(count_tokens(pieces, part) for part in parts)
    data = "\udcff".join(["", *pieces_of(text), ""]).encode("utf-8", "surrogateescape")
    return combine([StateMap.of(pieces, data[i : i + CHUNK]) for i in range(0, len(data) or 1, CHUNK)], pieces).count


@lru_cache(1)
def counter(path: str) -> Pieces:
    """The token counts of a vocabulary file's pieces, one store in each Python process."""
    return Pieces(Transducer(Vocabulary(path)))


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens of each whole text by a byte-level BPE vocabulary file; 0 for a null or empty text."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = counter(vocabulary)
        for texts in batches:
            yield pa.array([count_tokens(pieces, x.as_py() or "") for x in texts], pa.int64())

    return count(text)
