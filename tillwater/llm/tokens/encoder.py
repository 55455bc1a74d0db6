"""Document encoding with a Hugging Face `tokenizers` JSON file."""

import os
import re
import string
from collections.abc import Sequence
from functools import cached_property, partial
from itertools import chain, cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwater.llm.arrays import Ragged, factorize
from tillwater.llm.tokens.memo import EncodeFn, EncodingCache, encode_ids_by_words
from tillwater.llm.tokens.vocabulary import bytes_to_unicode

_TEXT_BATCH_SIZE = 256
# Precomposed Latin, Greek and Cyrillic letters with context-independent lowercase mappings.
_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΤ-ώЀ-џ]"
_PUNCTUATION = f"[{re.escape(string.punctuation)}]"
_PLAIN_WORD = rf"^[ \t-\r]*(?P<letters>{_LETTER}*)(?P<signs>{_PUNCTUATION}*)$"
_PRE_TOKEN = re.compile(f"{_LETTER}*+|{_PUNCTUATION}++")


class DocumentEncoder:
    """Encodes documents with a Hugging Face tokenizer and appends `end_id` (EOS) to each.

    Set `by_words` if no token crosses a word boundary and the tokenizer adds no prefix to a text.
    Each distinct word is then encoded once, which gives the same ids many times faster.
    """

    def __init__(self, tokenizer_file: str | Path, end_id: int, by_words: bool = False):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id
        self._by_words = by_words

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can represent every token id."""
        return np.min_scalar_type(
            max(self._end_id, *self._tokenizer.get_vocab().values())
        )

    def encode(self, texts: pa.Array) -> Ragged:
        if self._by_words:
            ids = encode_ids_by_words(texts, self._word_encoding)
        else:
            ids = _to_ragged(self._encode_fully(texts.to_pylist()))
        ids_with_eos = np.insert(ids.values, ids.offsets[1:], self._end_id)
        return Ragged.of_lengths(ids_with_eos, ids.lengths + 1)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_encoding(self) -> EncodeFn:
        """Use the fast path if it matches the full tokenizer on all supported letters and punctuation."""
        letters = re.findall(_LETTER, "".join(map(chr, range(0x500))))
        probe_parts = zip(
            cycle(["", " ", "\n", " \t\r"]), letters, cycle(["", *string.punctuation])
        )
        probes = [
            f"{space}{letter}n{letter}{punctuation * n}"
            for space, letter, punctuation in probe_parts
            for n in (1, 3)
        ]
        fast_path = partial(
            _encode_by_pre_tokens, encode=EncodingCache(self._encode_pre_tokens)
        )
        if fast_path(
            pa.array(probes, pa.large_string())
        ).to_pylist() == self._encode_fully(probes):
            return fast_path
        return EncodingCache(
            lambda words: _to_ragged(self._encode_fully(words)).to_lists()
        )

    def _encode_fully(self, texts: list[str]) -> list[list[int]]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        batches = (
            texts[start : start + _TEXT_BATCH_SIZE]
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        return [encoding.ids for batch in batches for encoding in encode(batch)]

    def _encode_pre_tokens(self, pieces: list[str]) -> pa.ListArray:
        """Encode pre-tokens directly with the model, and other words with the full pipeline.

        The pipeline spends most of its time tracking offsets in the normalizer and pre-tokenizer.
        """
        tokenize = self._tokenizer.model.tokenize
        byte_to_char = bytes_to_unicode()

        def encode_pre_token(pre_token: str) -> list[int]:
            byte_mapped = pre_token.encode().decode("latin-1").translate(byte_to_char)
            return [token.id for token in tokenize(byte_mapped)]

        pre_token_mask = list(map(bool, map(_PRE_TOKEN.fullmatch, pieces)))
        fallback_ids = iter(
            self._encode_fully(
                [
                    piece
                    for piece, is_pre_token in zip(pieces, pre_token_mask)
                    if not is_pre_token
                ]
            )
        )
        id_lists = [
            encode_pre_token(piece) if is_pre_token else next(fallback_ids)
            for piece, is_pre_token in zip(pieces, pre_token_mask)
        ]
        return _to_ragged(id_lists).to_lists()


def _encode_by_pre_tokens(words: pa.Array, encode: EncodeFn) -> pa.ListArray:
    """Encode plain words as lowercased letters plus trailing punctuation, and others unsplit."""
    letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
    pieces = pa.concat_arrays(
        [pc.coalesce(pc.utf8_lower(letters), words), punctuation.fill_null("")]
    )
    indices, distinct = factorize(pieces)
    ids = Ragged.of_lists(encode(distinct).take(indices.reshape(2, -1).T.ravel()))
    return Ragged(ids.values, ids.offsets[::2]).to_lists()


def _to_ragged(id_lists: Sequence[list[int]]) -> Ragged:
    ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
    return Ragged.of_lengths(ids, np.fromiter(map(len, id_lists), np.int64))
