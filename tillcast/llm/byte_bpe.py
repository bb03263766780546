"""Encode text to token ids from a ``tokenizers`` JSON file, using a word cache for speed."""

import json
import string
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tillcast.llm.texts import unflatten_bytes, flatten_bytes, sizes_to_offsets
from tillcast.llm.token_cache import MAX_CACHED_WORDS, ID_TYPE, WordEncoder

_BYTES = np.arange(256)
_ASCII_ALPHANUMERIC = np.isin(
    _BYTES, list((string.ascii_letters + string.digits).encode())
)
_OTHER_ASCII = (_BYTES < 128) & ~_ASCII_ALPHANUMERIC
# Bytes that are whitespace or can start a UTF-8 whitespace sequence.
_MAY_BE_SPACE = np.isin(_BYTES, [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Each tokenizer call costs as much as encoding a word, so words are batched into phrases of up to this many.
_PHRASE_WORDS = 32


def load_encoder(
    tokenizer_json: bytes, cached_words: int = MAX_CACHED_WORDS
) -> "WholeTextEncoder":
    """Return the fastest encoder that reproduces this tokenizer's output exactly."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_standard_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not (
            model.get("dropout")
            or model.get("continuing_subword_prefix")
            or model.get("end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in pre_tokenizers.ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", []))
    )
    return (
        ByteBpeEncoder
        if is_standard_byte_level and "merges" in model
        else WholeTextEncoder
    )(tokenizer_json, cached_words)


class WholeTextEncoder(WordEncoder):
    """Encoder of unsplit text for any tokenizer. Adds no special tokens and treats any in the input as plain text."""

    def __init__(self, tokenizer_json: bytes, cached_words: int = MAX_CACHED_WORDS):
        super().__init__(cached_words)
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def starts_word(self, data: np.ndarray) -> np.ndarray:
        return np.zeros(len(data), bool)

    def encode_words(self, words: pa.Array) -> list[bytes]:
        return [
            np.array(self._ids(word), ID_TYPE).tobytes() for word in words.to_pylist()
        ]

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids


class ByteBpeEncoder(WholeTextEncoder):
    """Byte-level BPE encoder for the standard pre-tokenization regex.

    The regex splits at a space before a non-whitespace character, and at the end of each run of letters or digits.
    """

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocab = self._tokenizer.get_vocab()
        return np.bincount(list(vocab.values()), list(map(len, vocab))).astype(np.int64)

    def starts_word(self, data: np.ndarray) -> np.ndarray:
        is_word_start = _find_spaces_before_words(data)
        is_word_start[1:] |= _ASCII_ALPHANUMERIC[data[:-1]] & _OTHER_ASCII[data[1:]]
        return is_word_start

    def encode_words(self, words: pa.Array) -> list[bytes]:
        data, offsets = flatten_bytes(words)
        continues_phrase = _find_spaces_before_words(data)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        continues_phrase[::_PHRASE_WORDS] = False
        text = data.tobytes()
        phrase_offsets = offsets[np.append(~continues_phrase, True)].tolist()
        ids = np.fromiter(
            chain.from_iterable(
                self._ids(text[start:end]) for start, end in pairwise(phrase_offsets)
            ),
            ID_TYPE,
        )
        id_offsets = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        return (
            unflatten_bytes(ids.view(np.uint8), id_offsets * ID_TYPE.itemsize)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def _find_spaces_before_words(data: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    mask[space_indices] = ~_MAY_BE_SPACE[data[space_indices + 1]]
    return mask
