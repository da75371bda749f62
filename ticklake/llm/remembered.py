"""What a worker process remembers about words, within a bound in bytes."""

from __future__ import annotations

import sys

MAX_BYTES = 100_000_000
#: Longer words rarely come again, and in scripts without spaces a word is a whole text.
MAX_CHARS = 64
#: A dictionary's own share of an entry.
ENTRY_BYTES = 100


class Remembered(dict):
    """A dictionary that begins anew once its words and results fill ``MAX_BYTES``."""

    used = 0

    def remember(self, word, result):
        """Keep ``result``, unless ``word`` is long, and return it."""
        if len(word) <= MAX_CHARS:
            size = sys.getsizeof(word) + sys.getsizeof(result) + ENTRY_BYTES
            if self.used + size > MAX_BYTES:
                self.clear()
                self.used = 0
            self.used += size
            self[word] = result
        return result
