"""Fuzzy matching of strings at Damerau-Levenshtein distance 1, in time linear in their length."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Odd base for a polynomial hash modulo 2^64, and its modular inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def deletion_hashes(text: Column | str) -> Column:
    """Return the distinct hashes of a non-null string and all of its single-character deletions.

    Two strings that are one edit apart share at least one hash.
    """

    @arrow_udf("array<bigint>")
    def hash_variants(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_deletion_hashes, texts.to_pylist()), pa.list_(pa.int64())
        )

    return hash_variants(text)


def is_one_edit_apart(left: Column | str, right: Column | str) -> Column:
    """Check whether non-null strings differ by one substitution, deletion, insertion or adjacent transposition."""

    @arrow_udf("boolean")
    def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_is_single_edit, left_texts.to_pylist(), right_texts.to_pylist()),
            pa.bool_(),
        )

    return compare(left, right)


def _compute_deletion_hashes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
    terms = np.append(
        codes * np.cumprod(np.full(len(codes), _HASH_BASE, np.uint64)), np.uint64(0)
    )
    sums = np.cumsum(terms)
    # For each deleted character, add the prefix hash to the suffix hash shifted left by one position.
    return np.unique(
        sums - terms + (sums[-1] - sums) * np.uint64(_HASH_BASE_INVERSE)
    ).view(np.int64)


def _is_single_edit(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    a, b = left[prefix_length:], right[prefix_length:]
    return a != b and (a[1:] in (b, b[1:]) or a in (b[1:], b[1::-1] + b[2:]))
