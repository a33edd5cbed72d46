"""Encode text as packed little-endian uint32 token ids, using a tokenizer file from the ``tokenizers`` library.

A tokenizer that discards whitespace and case encodes words independently of context, so their ids are cached per
worker. This is about ten times faster than encoding full texts, which is the fallback for all other tokenizers.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from coverline.llm.tables import make_batch_udf, to_valid_utf8
from coverline.llm.words import to_binary_array, to_byte_buffer, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_BYTES = 4

_MAX_CACHED_WORDS = 800_000
_MAX_CACHED_WORD_LENGTH = 32
# Latin letters, which normalisation only lowercases, followed by optional punctuation.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
_PROBE_TEXT = "  The cat's CAT, Élan... (a\tb\r\n\nc) straße?! it 's x1 12 3.5 New York ΟΔΟΣ 語 言 ́ <|endoftext|> end. "


def with_token_ids(
    docs: DataFrame, tokenizer_path: str | None = None, special_tokens: bool = True
) -> DataFrame:
    """Add or replace ``ids`` with the packed token ids of ``text``, without truncating or inserting special tokens.

    ``tokenizer_path`` defaults to a file in ``$TOKENIZER_DIR``. If ``special_tokens`` is false, special token strings
    in the input are encoded as ordinary text. Null or empty text produces no ids. Rows are encoded independently, and
    empty input produces empty output.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    # Workers retain broadcast values across tasks, so storing the encoder there preserves it and its word cache.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )

    def encode(texts: pa.Array) -> pa.Array:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(
                broadcast.value["definition"], special_tokens
            )
        return broadcast.value["encoder"].encode(texts)

    return docs.withColumn(
        "ids",
        make_batch_udf(docs.sparkSession, encode, "binary")(expr(to_valid_utf8())),
    )


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class CachingEncoder(dict):
    """A tokenizer wrapper that lazily caches the packed token ids of each word."""

    def __init__(self, definition: str, special_tokens: bool = True):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not special_tokens
        self._model = self._tokenizer.model
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._spellings = [
            pre_tokenize(chr(code_point))[0][0] for code_point in range(256)
        ]
        self.by_word = b"".join(
            self[word] for word in _PROBE_TEXT.split()
        ) == self._encode_text(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if not self.by_word:
            return pa.array(map(self._encode_text, texts.to_pylist()), pa.binary())
        if len(self) > _MAX_CACHED_WORDS:
            self.clear()
        words = split_words(texts)
        encoded = words.flatten().dictionary_encode()
        ids = pa.array(
            [self[word] for word in encoded.dictionary.to_numpy(zero_copy_only=False)],
            pa.large_binary(),
        )
        content, offsets = to_byte_buffer(ids.take(encoded.indices))
        return to_binary_array(content, offsets[words.offsets.to_numpy()])

    def __missing__(self, word: str) -> bytes:
        match = _PLAIN_WORD.fullmatch(word)
        if not match:
            ids = self._encode_text(word)
        elif word == match[1].lower():
            ids = pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(word.translate(self._spellings))
                ]
            )
        else:
            ids = self[match[1].lower()] + self[match[2]]
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _encode_text(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)
