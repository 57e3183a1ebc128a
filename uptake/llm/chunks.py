"""Token ids of texts, put together from the ids of their chunks.

Tokenizers split a text before they merge letters, and most chunks, words for
the most part, come again and again. Encoding each chunk once and remembering its ids gives
the same ids as encoding whole texts, at a fraction of the time.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

#: Chunks a worker learns before those that weren't used since are forgotten.
REMEMBERED_CHUNKS = 600_000


class ChunkIds(dict):
    """Ids of chunks as bytes, 32 bits each, encoded when first asked for."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        if (ids := self.older.get(chunk)) is None:
            ids = array("I", self.encode(chunk)).tobytes()
        self[chunk] = ids
        return ids

    def learn(self, chunks: set[str], encode: Callable[[list[str]], Iterable[list[int]]]) -> None:
        """Encode all chunks that aren't known yet in one batch."""
        new = [c for c in chunks if c not in self and c not in self.older]
        self.update({c: array("I", ids).tobytes() for c, ids in zip(new, encode(new))})

    def of(self, chunks: list[str]) -> bytes:
        """The ids of a text given as chunks."""
        if len(self) > REMEMBERED_CHUNKS:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, chunks))
