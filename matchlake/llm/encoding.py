"""Encode text to token ids with a ``tokenizers`` definition, caching repeated words."""

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from matchlake.llm.batches import flatten_binary_array
from matchlake.llm.fragments import FragmentCache

SENTENCE_MARKS = (".", "!", "?")

_SPACE_SYMBOL = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"

_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?"))
_IS_SPACE = np.isin(_BYTES, list(b" \t\n\r"))
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_INSIDE_WIDE_SPACE = np.isin(_BYTES, [0x80, 0x81, 0x9A, 0xC2])


class Encoder:
    """Caching equivalent of ``Tokenizer.encode`` without special tokens, padding or truncation.

    A byte-level tokenizer never merges across the start of whitespace or from a letter into
    punctuation, so its input is split at those boundaries. Other tokenizers get each text unsplit.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.by_word = _is_plain_byte_level(self.tokenizer)
        self.cache = FragmentCache(self._encode_fragment)
        tokens = [
            self.tokenizer.decode([i]) for i in range(self.tokenizer.get_vocab_size())
        ]
        self.ends_line = np.array([token.endswith("\n") for token in tokens])
        self.ends_in_mark = np.array(
            [token.endswith(SENTENCE_MARKS) for token in tokens]
        )
        self.opens_word = np.array([token.startswith(" ") for token in tokens])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 ``texts`` and the offsets of each text."""
        data, offsets = flatten_binary_array(texts)
        encoded, text_offsets = self.cache.look_up(
            data, offsets, _find_word_ends(data) & self.by_word
        )
        ids, fragment_offsets = flatten_binary_array(encoded)
        return ids.view(np.uint32), fragment_offsets[text_offsets] // 4

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the offsets after each newline and each sentence terminator followed by a space."""
        ends_sentence = self.ends_in_mark[ids[:-1]] & self.opens_word[ids[1:]]
        return np.flatnonzero(ends_sentence | self.ends_line[ids[:-1]]) + 1

    def _encode_fragment(self, fragment: bytes) -> bytes:
        text = fragment.decode(errors="replace")
        if self.by_word and fragment.removeprefix(b" ").isalpha():
            ids = [
                token.id
                for token in self.model.tokenize(text.replace(" ", _SPACE_SYMBOL))
            ]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker process's shared encoder, so that its cache is reused across tasks."""
    return Encoder(definition)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    current, following = data[:-1], data[1:]
    is_visible = (current > 32) & ~(
        (current > 127) & _INSIDE_WIDE_SPACE[np.roll(current, 1)]
    )
    return (
        is_visible & _IS_SPACE[following]
        | _IS_LETTER[current] & _IS_PUNCTUATION[following]
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    def is_split_safe(token: AddedToken) -> bool:
        content = np.frombuffer(f"a{token.content}".encode(), np.uint8)
        return not (
            token.lstrip
            or token.rstrip
            or token.single_word
            or _find_word_ends(content).any()
        )

    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(map(is_split_safe, tokenizer.get_added_tokens_decoder().values()))
    )
