"""Tokenize a batch of texts, representing tokens as offsets into a shared buffer."""

import string

import numpy as np
import pyarrow as pa

from wattlake.llm.arrays import sizes_to_offsets, hash_spans

# UTF-8 byte classes. Every byte of a non-ASCII character is treated as part of a letter.
ALL_BYTES = bytes(range(256))
NON_WHITESPACE_BYTES = ALL_BYTES.translate(None, string.whitespace.encode())
LETTER_BYTES = string.ascii_letters.encode() + ALL_BYTES[0x80:]


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty strings."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def count_bytes(texts: list[bytes], byte_class: bytes) -> np.ndarray:
    """Count the bytes in each text that belong to `byte_class`."""
    return np.array(
        [len(text) - len(text.translate(None, byte_class)) for text in texts], np.int64
    )


class TokenizedTexts:
    """A batch of texts split into tokens, which are maximal runs of `alphabet` bytes.

    Tokens are indexed across the whole batch. Token i is `data[starts[i]:ends[i]]` and belongs to
    text `rows[i]`. Text r has `counts[r]` tokens, starting at index `bounds[r]`.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = NON_WHITESPACE_BYTES) -> None:
        self.texts = encode_utf8(texts)
        self.data = b"\n".join([b"", *self.texts, b""])
        self.text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in self.texts])
        in_alphabet = np.zeros(256, bool)
        in_alphabet[np.frombuffer(alphabet, np.uint8)] = True
        self._in_word = np.frombuffer(self.data.translate(in_alphabet.tobytes()), bool)
        transitions = np.flatnonzero(self._in_word[1:] != self._in_word[:-1])
        self.starts = transitions[0::2] + 1
        self.ends = transitions[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.rows = np.repeat(np.arange(len(self.texts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def padded_hashes(self, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token hashes with `gap` zeros around each text, and each token's padded index."""
        token_indices = np.arange(len(self.starts)) + gap * (self.rows + 1)
        padded = np.zeros(len(token_indices) + gap * (len(self.texts) + 1), np.uint64)
        padded[token_indices] = self.hashes()
        return padded, token_indices

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` tokens that fits within one text."""
        window_end_rows = self.rows[width - 1 :]
        return np.flatnonzero(self.rows[: len(window_end_rows)] == window_end_rows)

    def strings(self) -> pa.LargeStringArray:
        token_bytes = np.frombuffer(self.data, np.uint8)[self._in_word]
        buffers = pa.py_buffer(sizes_to_offsets(self.ends - self.starts)), pa.py_buffer(
            token_bytes
        )
        return pa.LargeStringArray.from_buffers(len(self.starts), *buffers)

    def single_spaced(self) -> tuple[memoryview, np.ndarray]:
        """Return a buffer of all tokens, each followed by one space, and their offsets in it."""
        data = np.frombuffer(self.data, np.uint8).copy()
        keep_mask = self._in_word.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask].data, sizes_to_offsets(self.ends - self.starts + 1)
