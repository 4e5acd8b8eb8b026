"""Encoding text columns with a tokenizer file of the ``tokenizers`` library.

The byte-level vocabularies used here never join characters across a space that is
followed by a visible character. A text can therefore be cut at such spaces, and
each distinct piece of a batch is encoded once. Where the tokenizer also keeps letters,
digits, marks and line ends apart, plain words are cut there too: their parts recur far
more often and only need the vocabulary's merges.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

_REMEMBERED = 150_000
#: Marks that no special token or contraction begins with.
_MARKS = r'[.,;:!?#*$%&()/@_+="-]+'
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PLAIN_WORD = rf"^(?:(?:{_LETTERS}|[0-9]+|{_MARKS})+\n?)+$"
_PARTS = re.compile(rf" ?{_LETTERS}| ?[0-9]+| ?{_MARKS}|\n")


def default_tokenizer() -> str:
    """The byte-level vocabulary of 50,257 ids in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_pieces() -> str:
    """The sentencepiece model of 32,000 ids in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shipped_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file's text for the executors, which need not see the file itself."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several runs, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class _Parts(dict):
    """Parts of words by number; a new one is merged when first asked for.

    Part k has the ids from ``ends[k]`` up to ``ends[k + 1]``; ``leads`` says whether it begins with a space.
    """

    def __init__(self, model: Any, written: dict[int, str]):
        self._merge, self._written, self._space = model.tokenize, written, written[ord(" ")]
        self.ids, self.ends, self.leads = array("I"), array("q", [0]), array("b")

    def __missing__(self, part: str) -> int:
        # The vocabulary writes some characters in its own way; in ASCII, only the space and the line end.
        spaced = part[0] == " "
        written = self._space + part[1:] if spaced and part.isascii() else part.translate(self._written)
        self.ids.extend([token.id for token in self._merge(written)])
        self.ends.append(len(self.ids))
        self.leads.append(spaced)
        self[part] = number = len(self)
        return number


class TextEncoder:
    """Encodes whole text columns; results equal those of encoding each text alone.

    Without ``special_tokens``, their strings in a text are plain text.
    """

    def __init__(self, definition: str, special_tokens: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = not special_tokens
        self._apart, self._written = self._keeps_parts_apart(), {}
        if self._apart:
            written = self._tokenizer.pre_tokenizer.pre_tokenize_str
            self._written = {ord(sign): written(sign)[0][0] for sign in " \n" + "".join(map(chr, range(192, 256)))}
        self.forget()

    def token_bytes(self) -> np.ndarray:
        """How many bytes of text each id stands for, in a byte-level vocabulary."""
        return np.array([len(self._tokenizer.id_to_token(k)) for k in range(self._tokenizer.get_vocab_size())])

    def _keeps_parts_apart(self) -> bool:
        """Whether the tokenizer itself cuts plain words where ``_PARTS`` does."""
        splitter = self._tokenizer.pre_tokenizer
        if self._tokenizer.normalizer is not None or splitter is None:
            return False
        found = [part for part, _ in splitter.pre_tokenize_str(" ab.#\nÉde12345\n-f 6")]
        return found == ["Ġab", ".#", "Ċ", "Ãīde", "12345", "Ċ", "-", "f", "Ġ6"]

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts as they are, and how many each has."""
        found = [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words, each with a space before it, and how many each has."""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if len(self._parts) > _REMEMBERED:
            self.forget()
        parts = _PARTS.findall(" " + " ".join(words))
        at = np.fromiter(map(self._parts.__getitem__, parts), np.int64, len(parts))
        ends, ids = np.array(self._parts.ends), np.array(self._parts.ids)
        sizes = ends[at + 1] - ends[at]
        # Only the first part of a word begins with a space.
        firsts = np.flatnonzero(np.array(self._parts.leads)[at])
        return ids[_places(ends[at], sizes)], np.add.reduceat(sizes, firsts)

    def forget(self) -> None:
        """Free what is remembered of earlier texts."""
        self._parts = _Parts(self._tokenizer.model, self._written) if self._apart else {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (unsigned 32-bit) and each row's bounds among them; null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        parts = pc.split_pattern(texts, " ")
        bounds = np.asarray(parts.offsets).astype(np.int64)
        coded = parts.flatten().dictionary_encode()
        distinct = coded.dictionary
        words = distinct.to_numpy(zero_copy_only=False)
        codes = np.asarray(coded.indices).astype(np.int64)
        bounds = bounds - bounds[0]
        # Spaces in a row, or before other white space, may join: such texts are encoded whole.
        joins = pc.or_(pc.equal(distinct, ""), pc.not_equal(distinct, pc.utf8_ltrim_whitespace(distinct)))
        unsafe = np.asarray(joins)[codes]
        unsafe[bounds[:-1]] = False
        whole = np.add.reduceat(unsafe, bounds[:-1], dtype=np.int64) > 0
        heads = words[codes[bounds[:-1]]].tolist()
        for row in np.flatnonzero(whole):
            heads[row] = texts[int(row)].as_py()
        plain = np.asarray(pc.match_substring_regex(distinct, _PLAIN_WORD)) & self._apart
        found = [self._plain(words[plain].tolist()), self._encoded([" " + word for word in words[~plain]]), self._encoded(heads)]
        # Units are the distinct words, then the heads, then nothing at all.
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain), len(words) + np.arange(len(heads))])
        ids, counts = np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])
        sizes, starts = np.zeros((2, len(order) + 1), np.int64)
        sizes[order], starts[order] = counts, np.cumsum(counts) - counts
        codes[np.repeat(whole, np.diff(bounds))] = len(order)
        codes[bounds[:-1]] = len(words) + np.arange(len(texts))
        return ids[_places(starts[codes], sizes[codes])], np.concatenate([[0], np.cumsum(sizes[codes])[bounds[1:] - 1]])


_encoders: dict[int, TextEncoder] = {}


def encoder(definition: Broadcast) -> TextEncoder:
    """This worker's encoder for a shipped tokenizer; built once and then reused."""
    key = hash(definition.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition.value)
    return _encoders[key]
