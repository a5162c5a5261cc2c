"""Byte-level BPE with a public vocabulary, given as a file of ranks."""

from __future__ import annotations

import base64
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    import tiktoken

# What the vocabulary's tokenizer takes as one piece; merges never cross pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their rank, which is also their id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """Encoder for the ranks at `path`; the end-of-text mark has the id after the last rank."""
    import tiktoken

    ranks = read_ranks(path)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
