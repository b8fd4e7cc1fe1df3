"""Token ids of words, remembered by each Python worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Words that a worker remembers; about 150 bytes each.
CACHE_WORDS = 150_000


class WordIds:
    """Ids of words for a tokenizer in which each word, with the space before
    it, is encoded on its own.

    ``encode`` gives the ids of a text as 32-bit numbers, ``opens`` says of
    each id whether its piece starts with a space.  New words are encoded
    together as one text, whose ids are then cut where words begin.
    """

    def __init__(self, encode: Callable[[str], np.ndarray], opens: np.ndarray) -> None:
        self.encode, self.opens = encode, opens
        self.known: dict[str, bytes] = {}

    def of(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text's words, which hold no space and aren't empty."""
        if len(self.known) > CACHE_WORDS:
            self.known.clear()
        new = list(set().union(*texts) - self.known.keys())
        if new:
            ids = self.encode(" " + " ".join(new))
            cuts = [*(np.flatnonzero(self.opens[ids]) * 4).tolist(), len(ids) * 4]
            data = ids.tobytes()
            self.known.update(zip(new, (data[a:b] for a, b in zip(cuts[:-1], cuts[1:]))))
        known = self.known.__getitem__
        return [b"".join(map(known, words)) for words in texts]
