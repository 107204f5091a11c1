"""Byte-level BPE vocabularies in tiktoken's file format."""

import base64
import os
from pathlib import Path
from typing import NamedTuple

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# GPT-2 style pre-tokenization regex. Matches contractions, then runs of letters, digits or
# symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary(NamedTuple):
    """BPE merge ranks, which are also the token IDs, and the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN


def read_vocabulary(
    path: str | Path | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a tiktoken rank file, defaulting to `DEFAULT_FILE` in `$TOKENIZER_DIR`.

    Only the driver needs the file, because the ranks are shipped to the executors with the tasks.
    """
    path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    entries = (line.split() for line in path.read_bytes().splitlines() if line)
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )
