"""Token ids of whole texts under a public SentencePiece vocabulary.

Words repeat, so each worker remembers the tokens of the words it has seen. A
piece never spans a single space or a line break, which makes the tokens of a text
those of its words, one after another.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

# Tokens that a worker remembers before it starts afresh (about 100 MB in all).
MAX_REMEMBERED = 4_000_000


def read_vocabulary(path: str | None = None) -> bytes:
    """The vocabulary file, to be sent to the tasks; by default the byte-fallback
    vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Tokens:
    """Encodes texts word by word with a memory of the words seen before."""

    def __init__(self, vocabulary: bytes) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        size = self.model.get_piece_size()
        self.is_byte = np.array([self.model.is_byte(i) for i in range(size)])
        for blank in ("<0x09>", "<0x0A>", "<0x0D>"):  # line breaks are no sign of an unknown script
            self.is_byte[self.model.piece_to_id(blank)] = False
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.empty(0, np.int32)
        self.size = np.empty(0, np.int64)
        self.start = np.empty(0, np.int64)

    def parts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For all parts of the texts, their number in the memory; parts per text."""
        if len(self.ids) > MAX_REMEMBERED:
            self.forget()
        parts: list[bytes] = []
        counts = np.empty(len(texts), np.int64)
        for i, text in enumerate(texts):
            lines = text.replace(b"\n", b" \n")
            # runs of spaces are pieces of their own, so such a text is encoded as a whole
            whole = b"  " in lines or lines[:1] == b" " or lines[-1:] == b" "
            own = [b" " + text] if whole else lines.split(b" ")
            parts += own
            counts[i] = len(own)
        new = [x for x in set(parts) if x not in self.known]
        if new:
            self.learn(new)
        return np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts)), counts

    def learn(self, new: list[bytes]) -> None:
        # the model puts a space before each text: right for a word, not for what follows a line
        # break, and already there before a whole text
        encoded = self.model.encode([x.decode("utf-8", "replace").removeprefix(" ") for x in new], num_threads=1)
        encoded = [ids[1:] if x[:1] == b"\n" else ids for x, ids in zip(new, encoded)]
        size = np.fromiter(map(len, encoded), np.int64, len(new))
        self.known.update(zip(new, range(len(self.size), len(self.size) + len(new))))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in encoded for i in x), np.int32, size.sum())])

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Tokens of each text."""
        at, counts = self.parts(texts)
        return np.add.reduceat(self.size[at], np.cumsum(counts) - counts) if len(texts) else counts

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, and the number of the text that each belongs to."""
        at, counts = self.parts(texts)
        size = self.size[at]
        place = np.repeat(self.start[at] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return self.ids[place], np.repeat(np.repeat(np.arange(len(texts)), counts), size)


@lru_cache(maxsize=1)
def tokens_for(vocabulary: bytes) -> Tokens:
    """One memory for each Python worker, kept from task to task."""
    return Tokens(vocabulary)
