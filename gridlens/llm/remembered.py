"""A bounded store of computed values that keeps those in use."""

from __future__ import annotations

from typing import Any

#: Longer keys are computed each time they are met.
LONGEST_KEY = 64


class Remembered(dict):
    """Values by text or bytes, computed when first needed.

    At most twice `most` values are held.  When `most` are new, the ones before
    them are forgotten, except for those used since.
    """

    def __init__(self, most: int) -> None:
        self.most = most
        self.older: dict = {}

    def compute(self, key: Any) -> Any:
        """The value of a key."""
        raise NotImplementedError

    def __missing__(self, key: Any) -> Any:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= LONGEST_KEY:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value
