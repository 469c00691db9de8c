"""Byte-level BPE tokenization for chunks of texts, encoding each distinct word only once."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetgauge.llm.arrays import lengths_to_offsets
from fleetgauge.llm.tasks import WordCache
from fleetgauge.llm.words import unflatten_strings, flatten_strings

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_WORDS_PER_CALL = 4096

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def read_tokenizer(path: str | None = None) -> str:
    """Validate and return the JSON of a ``tokenizers`` file, by default from ``$TOKENIZER_DIR``."""
    source = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    config = json.loads(source)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not splits_words
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
    ):
        raise ValueError(
            "Only a byte-level tokenizer that leaves the text as it is can be used"
        )
    return source


def _word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Find offsets where the tokenizer also splits: before a leading space or around a newline."""
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bounds] = True
    spaces = spaces[~_MAY_BE_SPACE[data[spaces + 1]] & ~is_boundary[spaces + 1]]
    is_boundary[spaces] = True
    is_boundary[spaces[data[spaces] == ord("\n")] + 1] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Produces the same ids as tokenizing whole texts. Special tokens are treated as plain text."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a worker on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._ids_of = WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            strings = [word.decode(errors="replace") for word in batch]
            encoded = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids.append(pa.array([encoding.ids for encoding in encoded], ids[0].type))
        return pa.concat_arrays(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, text offsets and sentence end offsets (in tokens)."""
        data, text_bounds = flatten_strings(texts)
        data = np.frombuffer(data, np.uint8)
        word_bounds = _word_bounds(data, text_bounds)
        words = unflatten_strings(data, word_bounds).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        is_sentence_end = np.isin(
            data[word_bounds[1:] - 1], list(b".!?\n"), kind="sort"
        )
        return (
            ids.flatten().to_numpy(),
            token_offsets[np.searchsorted(word_bounds, text_bounds)],
            token_offsets[1:][is_sentence_end],
        )
