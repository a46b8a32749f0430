"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dnsrollup.llm.arrays import counts_to_offsets
from dnsrollup.llm.words import NOT_SPACE, TextBlock

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 300_000
_MAX_CACHED_WORD_LENGTH = 48
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([.,;:!?#$%&*)]*)")


class Encoder:
    """Encodes texts without adding special tokens. The file is read once, and broadcast."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._loaded: Tokenizer | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and their offsets. A null text has no ids."""
        each = self._ids(texts.fill_null("").to_pylist())
        return np.concatenate([np.empty(0, ID_TYPE), *each]), counts_to_offsets(
            list(map(len, each))
        )

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer().encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE) for encoding in encodings]

    def _tokenizer(self) -> Tokenizer:
        if self._loaded is None:
            # A task owns one core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._loaded = Tokenizer.from_str(self._definition)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        return self._loaded


class WordEncoder(Encoder):
    """The same ids several times faster, for a vocabulary whose tokens lie within words.

    Such a vocabulary drops white space, and encodes a run of letters apart from the punctuation
    after it. Each distinct word is therefore encoded once and remembered by the worker process, up
    to a fixed number of words. Any other kind of vocabulary is refused.
    """

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self._remembered: dict[bytes, bytes] = {}
        self._spelling = {ord(letter): self._spell(letter) for letter in _LETTERS}
        sample = pa.array([f" It's 20 {_LETTERS},\t\n{' '.join(_LETTERS)}?! "])
        if not np.array_equal(self.encode(sample)[0], super().encode(sample)[0]):
            raise ValueError(
                f"the tokens of {path} do not lie within words; use Encoder for it"
            )
        self._loaded = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TextBlock.of(texts).words(NOT_SPACE)
        coded = words.spellings().dictionary_encode()
        if len(self._remembered) > _WORD_CACHE_SIZE:
            self._remembered.clear()
        recall, learn = self._remembered.get, self._learn
        distinct = [
            recall(word) or learn(word) for word in coded.dictionary.to_numpy(False)
        ]
        _, ends, ids = (
            pa.array(distinct, pa.large_binary()).take(coded.indices).buffers()
        )
        offsets = np.frombuffer(ends, np.int64)[words.offsets] // ID_TYPE.itemsize
        return np.frombuffer(ids, ID_TYPE, offsets[-1]), offsets

    def _learn(self, word: bytes) -> bytes:
        """The ids of a new word, as bytes. Plain letters go straight to the vocabulary's model."""
        text = word.decode()
        plain = _PLAIN_WORD.fullmatch(text)
        if not plain:
            ids = self._ids([text])[0].tobytes()
        elif plain[2]:
            parts = plain[1].encode(), plain[2].encode()
            ids = b"".join(
                [self._remembered.get(part) or self._learn(part) for part in parts]
            )
        else:
            tokens = self._tokenizer().model.tokenize(text.translate(self._spelling))
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._remembered[word] = ids
        return ids

    def _spell(self, letter: str) -> str:
        """A letter as the vocabulary's model gets to see it."""
        normalizer = self._tokenizer().normalizer
        splitter = self._tokenizer().pre_tokenizer
        if normalizer is not None:
            letter = normalizer.normalize_str(letter)
        if splitter is None:
            return letter
        return "".join(part for part, _ in splitter.pre_tokenize_str(letter))
