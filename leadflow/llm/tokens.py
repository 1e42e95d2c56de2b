"""Token ids of whole text columns, computed once per distinct word.

For tokenizers that drop white space and never let a token cross it, a text's ids
are its words' ids joined. Each worker process keeps the ids of the words it has
seen, so a word is tokenized once per process instead of once per occurrence.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from leadflow.llm.wordhash import TextSlice, mix

#: A word by itself that separates others when many are tokenized in one call.
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 1000
#: The kept words are forgotten when there are more than this; they are then tokenized again.
_MAX_KEPT_WORDS = 1_000_000

_IS_ALNUM = np.zeros(256, bool)
_IS_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_IS_MARK = np.zeros(256, bool)
_IS_MARK[list(b".,")] = True


class WordTokenizer:
    """Tokenizes slices of texts with a tokenizer given as its JSON definition."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already, and each thread would keep memory
        self.tokenizer = Tokenizer.from_str(definition)
        self.separator = self.tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if self.tokenizer.encode("AZ", add_special_tokens=False).ids != self.tokenizer.encode("az", add_special_tokens=False).ids:
            raise ValueError("Only tokenizers that take upper and lower case for the same are supported")
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.where = np.zeros((0, 2), np.int64)  # start and length of each known word's ids
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word; words that could be taken for the separator or a special token go alone."""
        odd = [_SEPARATOR in w or any(s in w for s in self.special) for w in words]
        result: list = [None] * len(words)
        plain = [k for k, o in enumerate(odd) if not o]
        groups = [plain[k:k + _WORDS_PER_CALL] for k in range(0, len(plain), _WORDS_PER_CALL)]
        for group in groups:
            joined = f" {_SEPARATOR} ".join(words[k] for k in group)
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            cuts = np.flatnonzero(ids == self.separator[0])
            for k, start, end in zip(group, [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)]):
                result[k] = ids[start:end]
        for k in (k for k, o in enumerate(odd) if o):
            result[k] = np.array(self.tokenizer.encode(words[k], add_special_tokens=False).ids, np.uint32)
        return result

    def _hash(self, part: TextSlice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of words without regard to case, but for special tokens, which only count in their own case."""
        hashes = part.hash_spans(starts, ends, True)
        data = part.data.tobytes()
        for number, special in enumerate(self.special, 1):
            name, at = special.encode(), -1
            while (at := data.find(name, at + 1)) >= 0:
                word = int(np.searchsorted(starts, at, side="right")) - 1
                place = (at - int(starts[word])) * (len(self.special) + 1) + number
                hashes[word:word + 1] = mix(hashes[word:word + 1] + np.uint64(place))
        return hashes

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice's texts in order, and where each text's ids begin (plus the total)."""
        starts, ends, _ = part.words()
        # A full stop or comma after an ASCII letter or digit is always a token of its own.
        cut = (ends - starts > 1) & _IS_MARK[part.data[ends - 1]] & _IS_ALNUM[part.data[np.maximum(ends - 2, 0)]]
        starts, ends = np.sort(np.append(starts, ends[cut] - 1)), np.sort(np.append(ends, ends[cut] - 1))
        distinct, first_at, use = np.unique(self._hash(part, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > _MAX_KEPT_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if new.any():
            words = [part.data[a:b].tobytes().decode() for a, b in zip(starts[first_at[new]].tolist(), ends[first_at[new]].tolist())]
            found = self._encode(words)
            lengths = np.array([len(x) for x in found])
            begins = len(self.ids) + np.cumsum(lengths) - lengths
            self.ids = np.concatenate([self.ids, *found])
            self.where = np.insert(self.where, at[new], np.column_stack([begins, lengths]), axis=0)
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
        begins, lengths = self.where[np.searchsorted(self.hashes, distinct)].T if len(distinct) else np.zeros((2, 0), np.int64)
        lengths = lengths[use]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(begins[use] - totals[:-1], lengths) + np.arange(totals[-1])]
        return ids, totals[np.searchsorted(starts, part.offsets)]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer, with its known words, per worker process."""
    return WordTokenizer(definition)
