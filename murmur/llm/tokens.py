"""Token ids of whole texts from the rank file of a byte-level BPE vocabulary.

The ids equal those of the vocabulary's tokenizer file, which the tests check, but take less time.
"""

from __future__ import annotations

import base64
import functools
import os
import re

RANK_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 50256
END_OF_TEXT_NAME = "<|endoftext|>"  # becomes that id where a text contains it
# How texts are split before merging, as published with the vocabulary.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES = re.compile(r"\s\s")


def rank_file(path: str | None = None) -> str:
    """`path`, or the rank file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


class Encoder:
    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}

        def encoding(pieces: str):
            return tiktoken.Encoding("ranks", pat_str=pieces, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy

        self._encode = encoding(PIECES)
        # the look-ahead only matters between two white-space characters, and the pattern is faster without it
        self._encode_spaced = encoding(PIECES.replace(r"\s+(?!\S)|", ""))

    def encode(self, text: str | None) -> bytes:
        """The ids of one text as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        if END_OF_TEXT_NAME in text:
            return END_OF_TEXT.to_bytes(4, "little").join(map(self.encode, text.split(END_OF_TEXT_NAME)))
        encode = self._encode if _SPACES.search(text) else self._encode_spaced
        return encode(text).astype("<u4").tobytes()


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and rank file."""
    return Encoder(path)
