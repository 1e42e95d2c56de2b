"""Tokenizing text chunk by chunk, so that repeated chunks are tokenized once.

A chunk is some white space and the other characters up to the next white space.
The tokenizers here never let a token cross from a chunk into the next, so a text's
ids are its chunks' ids joined. Every text is read with one space before it, which
piece tokenizers add themselves.
"""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from functools import lru_cache

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadflow.llm.wordhash import IS_SPACE, TextSlice

#: Stands for a space in the pieces of a piece tokenizer.
SPACE_MARK = "▁"
#: A chunk begins at one of these after a character that is no white space.
CHUNK_OPENERS = " \t\n"
#: White space outside ASCII, and the mark that piece tokenizers take for a space: no chunk begins right after them.
_WIDE_SPACES = "\x85\xa0                　▁"
_CHUNKS_PER_CALL = 1000

_OPENS = np.zeros(256, bool)
_OPENS[list(CHUNK_OPENERS.encode())] = True
_WIDE_ENDINGS = np.array([int.from_bytes(c.encode()[-3:], "big") for c in _WIDE_SPACES])


def with_leading_space(part: TextSlice) -> TextSlice:
    """The same texts with a space before each."""
    return TextSlice(part.first_row, np.insert(part.data, part.offsets[:-1], 32), part.offsets + np.arange(part.n_rows + 1))


def find_chunks(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every chunk of texts that begin with a space, and each text's first chunk (plus the total)."""
    data = part.data
    opens = _OPENS[data]
    opens[1:] &= ~IS_SPACE[data[:-1]]
    opens[part.offsets[:-1]] = True
    starts = np.flatnonzero(opens)
    wide = starts[(starts > 2) & (data[starts - 1] >= 0x80)]
    wide = wide[~np.isin(wide, part.offsets)]
    ending = (data[wide - 2].astype(np.int64) << 8) | data[wide - 1]
    joined = np.isin(ending, _WIDE_ENDINGS) | np.isin((data[wide - 3].astype(np.int64) << 16) | ending, _WIDE_ENDINGS)
    starts = np.setdiff1d(starts, wide[joined], assume_unique=True)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, part.offsets)


def spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices of runs that begin at `begins` and hold `counts` items, one run after the other."""
    return np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class KeptChunks:
    """Numbers that a worker process has found for chunks, so that each chunk is worked out once.

    All are forgotten when there are more than `limit`; they are then worked out again.
    """

    def __init__(self, width: int, limit: int = 1_000_000):
        self.width, self.limit = width, limit
        self.forget()

    def forget(self) -> None:
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros((0, self.width), np.int64)

    def missing(self, distinct: np.ndarray) -> np.ndarray:
        """Which of some distinct hashes, in ascending order, are not kept."""
        at = np.minimum(np.searchsorted(self.hashes, distinct), max(len(self.hashes) - 1, 0))
        return self.hashes[at] != distinct if len(self.hashes) else np.ones(len(distinct), bool)

    def add(self, hashes: np.ndarray, rows: np.ndarray) -> None:
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.rows = np.insert(self.hashes, at, hashes), np.insert(self.rows, at, rows, axis=0)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """One row of numbers for each hash; all must be kept."""
        return self.rows[np.searchsorted(self.hashes, hashes)]


class ChunkEncoder(ABC):
    """A tokenizer of chunks. `pieces` holds the bytes that each id stands for."""

    pieces: list[bytes]

    def _prepare(self) -> None:
        self.sizes = np.array([len(p) for p in self.pieces])

    @abstractmethod
    def ids(self, chunks: str) -> list[int]:
        """Ids of one or more chunks."""

    def encode(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of chunks: all ids, where each chunk's begin and how many they are, and whether they make up its bytes again.

        Many chunks are tokenized in one call. Those that end in white space go alone, as it would join the next chunk's.
        """
        texts = [c.decode() for c in chunks]
        begins, counts, exact = np.zeros(len(chunks), np.int64), np.zeros(len(chunks), np.int64), np.zeros(len(chunks), bool)
        plain = np.array([not (t[-1].isspace() or t[-1] == SPACE_MARK) for t in texts], bool).nonzero()[0]
        parts, total = [np.zeros(0, np.int32)], 0
        for start in range(0, len(plain), _CHUNKS_PER_CALL):
            group = plain[start:start + _CHUNKS_PER_CALL]
            members = group.tolist()
            ids = np.array(self.ids("".join([texts[k] for k in members])), np.int32)
            ends, wanted = np.cumsum(self.sizes[ids]), np.cumsum([len(chunks[k]) for k in members])
            cuts = np.minimum(np.searchsorted(ends, wanted), len(ids) - 1)
            if (ends[cuts] == wanted).all() and self._bytes(ids) == b"".join([chunks[k] for k in members]):
                counts[group], exact[group] = np.diff(cuts, prepend=-1), True
                begins[group] = total + cuts + 1 - counts[group]
                parts.append(ids)
                total += len(ids)
        for k in np.flatnonzero(~exact).tolist():
            ids = np.array(self.ids(texts[k]), np.int32)
            begins[k], counts[k], exact[k] = total, len(ids), self._bytes(ids) == chunks[k]
            parts.append(ids)
            total += len(ids)
        return np.concatenate(parts), begins, counts, exact

    def _bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


class PieceEncoder(ChunkEncoder):
    """A sentencepiece model that keeps text as it is and falls back to bytes."""

    #: Goes before the chunks, so that the space that the model adds isn't theirs.
    _LEAD = "a"

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        special = [processor.is_control(i) or processor.is_unknown(i) for i in range(len(pieces))]
        is_byte = [processor.is_byte(i) for i in range(len(pieces))]
        probe = " ﬁ  ① x"
        if not any(is_byte) or processor.decode(processor.encode(probe)) != probe:
            raise ValueError("The model changes texts before it tokenizes them, or has no byte pieces")
        self.pieces = [b"" if s else bytes([int(p[1:-1], 16)]) if b else p.replace(SPACE_MARK, " ").encode()
                       for p, s, b in zip(pieces, special, is_byte)]
        white = CHUNK_OPENERS + "\r\v\f"
        for piece, b in zip(self.pieces, is_byte):
            text = "" if b else piece.decode()
            if any(y in CHUNK_OPENERS and x not in white for x, y in zip(text, text[1:])):
                raise ValueError(f"The model has a piece that goes on after a white space: {text!r}")
        self.lead = len(processor.encode(self._LEAD))
        self._prepare()

    def ids(self, chunks: str) -> list[int]:
        return self.processor.encode(self._LEAD + chunks)[self.lead:]


class ByteEncoder(ChunkEncoder):
    """A byte-level BPE tokenizer, given as its JSON definition, that takes special tokens in texts for plain text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already, and each thread would keep memory
        parts = json.loads(definition)
        splitter = parts["pre_tokenizer"] or {}
        if parts["normalizer"] or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
            raise ValueError("Only byte-level tokenizers that keep text as it is are supported")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.pieces = [b""] * self.tokenizer.get_vocab_size()
        code = {c: b for b, c in enumerate(_byte_characters())}
        for piece, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.pieces[number] = bytes(map(code.get, piece)) if all(c in code for c in piece) else b""
        self._prepare()

    def ids(self, chunks: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([chunks], add_special_tokens=False)[0].ids


def _byte_characters() -> list[str]:
    """The character that a byte-level vocabulary writes for each byte: itself if visible, else the next free one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=2)
def byte_encoder(definition: str) -> ByteEncoder:
    return ByteEncoder(definition)
