"""Batch tokenization that encodes each distinct word only once."""

import os
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tillcast.llm.texts import unflatten_bytes, flatten_bytes

ID_TYPE = np.dtype("<u4")

# Each worker caches up to this many words of at most MAX_CACHED_WORD_BYTES. Other words are re-encoded as needed.
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 32


def read_tokenizer_file(
    spark: SparkSession, path: str | None, default_name: str
) -> bytes:
    """Read a file from a local path or Spark-readable URI, defaulting to ``default_name`` in $TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as file:
        return file.read()


class WordEncoder(ABC):
    """Base tokenizer that splits text at boundaries no token crosses. When broadcast, its cache persists across tasks."""

    def __init__(self, cached_words: int = MAX_CACHED_WORDS):
        self._cached_words = cached_words
        self._known: dict[bytes, bytes] = {}

    @abstractmethod
    def starts_word(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the UTF-8 bytes before which the text can be split without changing its token IDs."""

    @abstractmethod
    def encode_words(self, words: pa.Array) -> list[bytes]:
        """Return the token IDs of each UTF-8 word as packed ``ID_TYPE`` values."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and their start offsets followed by the final end offset."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.append(self.starts_word(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_array = unflatten_bytes(data, boundaries).dictionary_encode()
        words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses,
            self.encode_words(
                dict_array.dictionary.take(np.array(cache_misses, np.int64))
            ),
        ):
            encoded[i] = ids
            if (
                len(self._known) < self._cached_words
                and len(words[i]) <= MAX_CACHED_WORD_BYTES
            ):
                self._known[words[i]] = ids
        ids, id_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(dict_array.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )
