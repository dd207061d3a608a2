"""Locate and parse vocabulary files of public tokenizers. Files are read on the driver and broadcast."""

from __future__ import annotations

import base64
import os
from pathlib import Path

MAX_FILE_BYTES = 64 * 2**20


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return ``path``, defaulting to ``default_name`` in ``TOKENIZER_DIR``. Reject oversized files."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a vocabulary file, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    vocab_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if vocab_path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{vocab_path} is too large to be a vocabulary")
    return vocab_path


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse the contents of a ``.tiktoken`` file into a mapping from token bytes to rank."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
