"""Published tokenizers, and the places at which a text can be cut without changing its tokens."""

import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.batches import from_utf8, to_utf8_buffers

# Whether a byte is certain not to end a white-space character, of which U+3000 is the last.
_IS_NON_SPACE_END_BYTE = np.arange(256) > 0x20
_IS_NON_SPACE_END_BYTE[
    [chr(point).encode()[-1] for point in range(0x3001) if chr(point).isspace()]
] = False
# One character of each kind that pre-tokenizers tell apart.
_PROBE_CHARS = "aZ7.'é中"
# Punctuation of texts that go without spaces: minified code, tables, base64, Chinese and Japanese.
_PUNCTUATION = ',.;:/+"，。、'
# The UTF-8 of a letter or digit in any version of Unicode: ASCII, U+3041-307F or U+5000-8FFF.
_WORD_CHARACTER = rb"(?:[0-9A-Za-z]|\xe3\x81[\x81-\xbf]|[\xe5-\xe8][\x80-\xbf]{2})"
LONG_PIECE_BYTES = 1024
# Byte-level vocabularies spell visible Latin-1 bytes as themselves, and the rest from U+0100 on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + number): byte
    for number, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}
_BYTE_TO_CODEPOINT = np.array(
    [*map(ord, sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get))], "<u2"
)
# Long-established letters: Latin, Greek, Cyrillic, Hebrew, Arabic, kana, Han and Hangul.
LETTERS = "A-Za-zÀ-ÖØ-öø-ʯḀ-ỿΎ-ΡΣ-ϵ" "Ѐ-ҁא-תء-يぁ-ゖァ-ヺ一-龥가-힣"
# Where a text begins like this, a byte-level pre-tokenizer makes just one word of the middle part.
_FIRST_WORD = f"^(?P<before>[\n\t]?)(?P<word> ?[{LETTERS}]+)(?P<after>(?s:[\\x00-@\\[-`{{-~{_PUNCTUATION}].*)?)$"


class Vocabulary:
    """A tokenizer file's content. It is small enough to broadcast, and is parsed on first use."""

    separators: bytes
    """The white space before which a word can be cut from the next."""
    keeps_separator = True
    marks = ""
    """The punctuation that can be cut from a letter or digit before it."""

    def __init__(self, content: bytes):
        self.content = content

    def lengths(self, texts: pa.Array) -> pa.Array:
        """The number of tokens in each text."""
        raise NotImplementedError

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pieces whose tokens, end to end, are the texts', and the offsets of each text's pieces.

        A cut is safe before a separator that directly follows one word and precedes another.
        Pieces that this leaves long are cut again, between a word and one of ``marks``.
        """
        data, offsets = to_utf8_buffers(texts)
        at = np.flatnonzero(np.isin(data[1:-1], list(self.separators), kind="sort")) + 1
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[offsets] = True
        at = at[
            _IS_NON_SPACE_END_BYTE[data[at - 1]]
            & (data[at + 1] > 0x20)
            & ~is_edge[at]
            & ~is_edge[at + 1]
        ]
        is_edge[at] = True
        edges = np.flatnonzero(is_edge)
        if inner := list(self._cuts_at_marks(data, edges)):
            edges = np.insert(edges, np.searchsorted(edges, inner), inner)
        firsts = np.searchsorted(edges, offsets)
        if not self.keeps_separator:
            data = np.delete(data, at)
            edges = edges - np.searchsorted(at, edges)
        return from_utf8(data, edges), firsts

    def _cuts_at_marks(self, data: np.ndarray, edges: np.ndarray) -> Iterator[int]:
        long_pieces = np.flatnonzero(np.diff(edges) > LONG_PIECE_BYTES)
        if not (len(long_pieces) and self.marks):
            return
        marks = "|".join(map(re.escape, self.marks))
        word_end = re.compile(_WORD_CHARACTER + f"(?={marks})".encode())
        for at, end in zip(edges[long_pieces], edges[long_pieces + 1]):
            while match := word_end.search(data.data, at + LONG_PIECE_BYTES, end):
                yield (at := match.end())


class JsonVocabulary(Vocabulary):
    """A file of the ``tokenizers`` library."""

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _steps(self):
        return self.tokenizer.normalizer, self.tokenizer.pre_tokenizer

    def words(self, text: str) -> list[str]:
        """The normalised stretches of ``text`` inside which tokens are formed."""
        normalizer, splitter = self._steps
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [word for word, _ in splitter.pre_tokenize_str(text)]
        )

    @cached_property
    def separators(self) -> bytes:
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(token.rstrip or re.search(r"\S\s", token.content) for token in added):
            return b""
        return "".join(
            space for space in " \n\t" if self._starts_word(space, _PROBE_CHARS)
        ).encode()

    @cached_property
    def marks(self) -> str:
        added = self.tokenizer.get_added_tokens_decoder().values()
        free = [
            mark
            for mark in _PUNCTUATION
            if not any(mark in token.content for token in added)
        ]
        return "".join(mark for mark in free if self._starts_word(mark, "aZ7あ字"))

    def _starts_word(self, character: str, after: str) -> bool:
        return all(
            self.words(a + character + b) == self.words(a) + self.words(character + b)
            for a, b in product(after, _PROBE_CHARS)
        )

    @cached_property
    def _splits_plainly(self) -> bool:
        """Whether words are split as ``_FIRST_WORD`` says, and no added token can reach into it."""
        normalizer, splitter = self._steps
        if normalizer is not None or not isinstance(splitter, ByteLevel):
            return False
        reaches_in = any(
            token.single_word or re.match(rf"[\s{LETTERS}]", token.content)
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        return splitter.use_regex and not (splitter.add_prefix_space or reaches_in)

    def lengths(self, texts: pa.Array) -> pa.Array:
        """A text's first word goes straight to the tokenizer's model, where its ends are certain.

        For a short text, the steps before and after the model cost several times as much as it.
        """
        if not self._splits_plainly:
            return pa.array(self._encoded_lengths(texts))
        before, words, after = pc.extract_regex(texts, _FIRST_WORD).flatten()
        lengths = self._encoded_lengths(before.fill_null(""))
        lengths += self._encoded_lengths(pc.coalesce(after, texts))
        tokens = map(self.tokenizer.model.tokenize, _to_byte_level(words.drop_null()))
        lengths[np.asarray(words.is_valid())] += np.fromiter(map(len, tokens), np.int64)
        return pa.array(lengths)

    def _encoded_lengths(self, texts: pa.Array) -> np.ndarray:
        coded = texts.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        encodings = self.tokenizer.encode_batch_fast(distinct, add_special_tokens=False)
        return np.fromiter(map(len, encodings), np.int64)[coded.indices.to_numpy()]


def _to_byte_level(words: pa.Array) -> list[str]:
    data, offsets = to_utf8_buffers(words)
    spelled = np.insert(_BYTE_TO_CODEPOINT[data], offsets[1:], ord(" "))
    return spelled.tobytes().decode("utf-16-le").split(" ")[:-1]


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model. It puts a space before every text, which restores a dropped one."""

    keeps_separator = False

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def separators(self) -> bytes:
        encode = self._processor.encode
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        joins_words = any(re.search("[^▁]▁", piece) for piece in pieces) or any(
            encode(f"{a} {b}") != encode(a) + encode(b)
            for a, b in product(_PROBE_CHARS, repeat=2)
        )
        return b"" if joins_words else b" "

    def lengths(self, texts: pa.Array) -> pa.Array:
        encodings = self._processor.encode(texts.to_pylist(), num_threads=1)
        return pa.array(map(len, encodings), pa.int64())


def load_vocabulary(path: str) -> Vocabulary:
    """A ``.json`` or ``.model`` file, which only the submitting machine needs to have."""
    kind = {".json": JsonVocabulary, ".model": SentencePieceVocabulary}.get(
        Path(path).suffix
    )
    if kind is None:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    return kind(Path(path).read_bytes())
