"""Vocabulary file lookup and pre-tokenization for byte-level vocabularies."""

import os
from collections.abc import Iterable
from itertools import chain
from pathlib import Path

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tillwater.errors import require_setting
from tillwater.llm.arrays import lengths_to_offsets

# GPT-2 pre-tokenization pattern: contractions, then runs of letters, digits or symbols with an
# optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the file's path in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(
        require_setting("TOKENIZER_DIR", folder or os.environ.get("TOKENIZER_DIR")),
        name,
    )


def bytes_to_unicode() -> list[str]:
    """Map bytes to JSON vocabulary characters: Latin-1 if visible, otherwise U+0100 onwards."""
    invisible = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]


def split_pre_tokens(texts: Iterable[str]) -> tuple[list[str], np.ndarray]:
    """Return a flat list of pre-tokens and each text's offsets into that list.

    The regex runs in the tokenizers library, so character classes follow its Unicode tables.
    """
    pre_tokenize = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
    pre_tokens = [[token for token, _ in pre_tokenize(text)] for text in texts]
    return list(chain.from_iterable(pre_tokens)), lengths_to_offsets(
        np.fromiter(map(len, pre_tokens), np.int64)
    )
