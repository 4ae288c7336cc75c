"""Token ids of whole texts, with the ids of repeated words remembered."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_SIGNS = string.punctuation.replace("'", "")  # an apostrophe belongs to the letters behind it
_LETTERS = "".join(x for x in map(chr, range(256)) if x.isalpha())  # of Latin-1: their lower case never depends on what is beside them


class _Remembered:
    """Ids of the words met before, kept in Arrow arrays, which take far less memory than a dictionary.

    Beyond ``most_bytes`` only the words of the last call are kept.
    """

    def __init__(self, find: Callable[[str], bytes], most_bytes: int):
        self.find, self.most_bytes = find, most_bytes
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def look_up(self, words: pa.Array) -> pa.Array:
        """The ids of each word; ``find`` is asked once for each word not known yet."""
        asked = words.dictionary_encode()
        different = asked.dictionary
        place = pc.index_in(different, value_set=self.words)
        new = different.filter(place.is_null())
        place = place.fill_null(-1).to_numpy().copy()
        place[place < 0] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, pa.array([self.find(x) for x in new.to_pylist()], pa.binary())])
        ids = self.ids.take(pa.array(place))
        if self.words.nbytes + self.ids.nbytes > self.most_bytes:
            self.words, self.ids = different, ids
        return ids.take(asked.indices)


class WordTokenizer:
    """Encodes texts word by word, for tokenizers that lower-case and take each run of letters by itself.

    The ids equal those of encoding the whole text, since such a tokenizer drops white space and
    never looks past the end of a run. Each different word of a call is looked up once, so calls
    with many texts are cheaper. Words of earlier calls are remembered, in about ``most_bytes``.
    """

    def __init__(self, tokenizer_json: str, most_bytes: int = 1 << 24):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        vocabulary = self.tokenizer.get_vocab_size()
        self.dtype = id_type(vocabulary)
        self.id_bytes = [k.to_bytes(self.dtype.itemsize, "little") for k in range(vocabulary)]
        self.letters, self.others = _Remembered(self._letter_ids, most_bytes), _Remembered(self._other_ids, most_bytes)
        self.symbols = str.maketrans({x: self.tokenizer.pre_tokenizer.pre_tokenize_str(x)[0][0] for x in _LETTERS})

    def _letter_ids(self, word: str) -> bytes:
        """Ids of lower-case Latin-1 letters, which go to the model directly."""
        return b"".join([self.id_bytes[x.id] for x in self.model.tokenize(word.translate(self.symbols))])

    def _other_ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian unsigned integers of type ``dtype``; a null text has none."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.string()))
        offsets, words = words.offsets, words.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Ids of each word: letters share theirs in any case, and signs behind them are looked up apart."""
        behind = pc.utf8_ltrim(words, characters=_LETTERS)
        plain = pc.equal(pc.utf8_rtrim(behind, characters=_SIGNS), "")
        letters = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words, characters=_SIGNS)), "")
        return pc.binary_join_element_wise(self.letters.look_up(letters), self.others.look_up(pc.if_else(plain, behind, words)), b"")


def id_type(vocabulary: int) -> np.dtype:
    """The smallest little-endian unsigned type that holds every id."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


@lru_cache(maxsize=1)
def word_tokenizer(tokenizer_json: str) -> WordTokenizer:
    """One tokenizer for each Python process, kept from task to task."""
    return WordTokenizer(tokenizer_json)
