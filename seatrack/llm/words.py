"""Word, hash and batch helpers shared by the corpus operators.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. These six are exactly what
``bytes.split()`` splits on, and UTF-8 never uses their bytes inside a longer
character, so splitting the encoded text gives the same words much faster than
a regular expression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The same rule as a pattern, for expressions that run in Spark itself.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: ASCII capitals to small letters; all other characters stay as they are.
LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(32)


def utf8(text: str | None) -> bytes:
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def word_count(text: Column) -> Column:
    """Number of words of a text column, 0 for null, as a Spark expression."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; a shorter text is one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k:k + count]) * _GOLDEN
        out ^= out >> _SHIFT
    return out


def map_batches(schema: pa.Schema, rows_of: Callable[[dict], dict]) -> Callable[[Iterator], Iterator]:
    """A ``mapInArrow`` function: ``rows_of`` turns the columns of one batch,
    given as Python lists, into the columns of ``schema``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = rows_of(batch.to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in schema], schema=schema)
    return run
