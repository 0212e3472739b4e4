"""Byte-level BPE tokenizer as a value that travels with the tasks."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass

import numpy as np
import tiktoken

#: How a text is cut before pairs are merged; belongs to the vocabulary files.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_50k.tiktoken"


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of every token id; read once on the driver, a megabyte or so."""

    pieces: tuple[bytes, ...]

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Load a rank file; by default ``VOCABULARY`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
        with open(path, "rb") as lines:
            ranks = [line.split() for line in lines if line.strip()]
        return cls(tuple(base64.b64decode(p) for p, _ in sorted(ranks, key=lambda x: int(x[1]))))

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("rank-file", pat_str=PATTERN, special_tokens={},
                                 mergeable_ranks={p: i for i, p in enumerate(self.pieces)})

    def lengths(self) -> np.ndarray:
        """Bytes of each token."""
        return np.fromiter(map(len, self.pieces), np.int64, len(self.pieces))
