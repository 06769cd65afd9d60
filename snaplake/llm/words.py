"""Words, as Spark expressions and as arrays over a batch of texts.

A word is a run of anything but ASCII white space, and a null text has none.
"""

import string
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from xxhash import xxh64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_SEED = 42
# Texts are worked on in slices of this many bytes, counting at least a kilobyte for each.
_SLICE_BYTES = 2**19
_MIN_TEXT_BYTES = 2**10


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def word_count(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.size(extract_words(text, pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower only A to Z. On text that is all ASCII, ``lower`` does that many times faster."""
    by_table = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        by_table
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of whole texts, small enough for arrays of one entry per byte."""
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), _MIN_TEXT_BYTES)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES)) + 1
    return map(slice, [0, *cuts.tolist()], [*cuts.tolist(), len(texts)])


def text_udf(
    compute: Callable[..., pa.Array], returns: DataType | str, *, once: bool = False
) -> Callable[..., Column]:
    """An Arrow UDF of a text column and any others, which ``compute`` sees slice by slice.

    ``once`` keeps Spark from copying the call into later filters, each with workers of its own.
    """

    def sliced(*columns: pa.Array) -> pa.Array:
        parts = iter_text_slices(columns[0])
        return pa.concat_arrays(
            [compute(*(column[part] for column in columns)) for part in parts]
        )

    sliced.__name__ = compute.__name__.lstrip("_")
    udf = F.arrow_udf(sliced, returns)
    return udf.asNondeterministic() if once else udf


class Words:
    """All words of some texts, numbered from 0 through all of them.

    Text ``t`` is ``texts[t]`` in UTF-8 and starts at byte ``text_begins[t]`` of ``data``. It has
    ``counts[t]`` words, from number ``first[t]`` on. Word ``w`` belongs to text ``owner[w]`` and
    takes up ``data[begins[w]:ends[w]]``.
    """

    def __init__(self, texts: pa.Array):
        self.texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.text_begins = np.cumsum([0, *(len(text) + 1 for text in self.texts)])
        self.data = np.frombuffer(b"\n".join([*self.texts, b""]), np.uint8)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.begins, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.begins, self.text_begins)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(self.texts)), self.counts)

        wanted = self.in_word.copy()
        wanted[self.ends] = True
        self._offsets = np.concatenate([[0], np.cumsum(self.ends - self.begins + 1)])
        spaced = self.data[wanted]
        spaced[self._offsets[1:] - 1] = 0x20
        self._spaced = spaced.tobytes()

    def __len__(self) -> int:
        return len(self.begins)

    def windows(self, length: int) -> np.ndarray:
        """The words that start ``length`` consecutive words of one text."""
        return np.flatnonzero(
            np.arange(len(self)) + length <= self.first[1:][self.owner]
        )

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Spark's ``xxhash64`` of each range of words joined by spaces, unsigned."""
        ranges = map(slice, self._offsets[starts].data, (self._offsets[stops] - 1).data)
        phrases = map(self._spaced.__getitem__, ranges)
        return np.fromiter(map(xxh64_intdigest, phrases, repeat(_HASH_SEED)), np.uint64)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """A number for each word, and the distinct words, each ending in a space, by number."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._spaced)]
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        return coded.indices.to_numpy(), coded.dictionary
