"""Results kept per distinct fragment of text within one Python worker.

Most of a corpus consists of words seen before, so tokenizers do their work
once per distinct fragment and texts are put together from kept results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any

KEPT_FRAGMENTS = 600_000


class Memo(dict):
    """Fragment -> result. ``compute`` gets a list of new fragments at a time.
    When full it keeps only what the current texts use, which bounds its memory,
    holds on to frequent fragments and never changes a result."""

    def __init__(self, compute: Callable[[Sequence[str]], Iterable[Any]], limit: int = KEPT_FRAGMENTS):
        super().__init__()
        self.compute, self.limit = compute, limit

    def learn(self, texts: Iterable[Sequence[str]]) -> None:
        """Make sure that every fragment of these texts has its result."""
        wanted = set().union(*texts)
        new = wanted.difference(self)
        if len(self) + len(new) > self.limit:
            used = {w: self[w] for w in wanted - new}
            self.clear()
            self.update(used)
        new = list(new)
        self.update(zip(new, self.compute(new)))
