"""Fingerprints of texts that compare well between very unequal lengths.

A text's shingles are all its runs of ``WIDTH`` bytes. Its fingerprint keeps
every shingle hash below a fixed fraction of the hash range, so it grows with
the text, and the fingerprint of a union is the union of fingerprints. Short
texts keep their smallest hashes besides, so none is left without.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendflow.llm.textarrays import mix, powers, text_chunks

WIDTH = 9
FRACTION = 1 / 32
AT_LEAST = 32
_DIGITS = 12


def sketch(hashes: np.ndarray, fraction: float = FRACTION, at_least: int = AT_LEAST) -> np.ndarray:
    """Distinct hashes below ``fraction`` of the range, or the ``at_least`` smallest if those are more."""
    low = np.unique(hashes[hashes < np.uint64(int(fraction * 2.0**64))])
    if len(low) < at_least:
        low = np.unique(hashes)[:at_least]
    return low


def shingle_hashes(data: np.ndarray, bounds: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` bytes within texts, and per-text offsets; a shorter text is one shingle."""
    power = powers(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[0, : len(data)], out=prefix[1:])
    sizes = np.diff(bounds)
    made = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    offsets = np.concatenate([[0], np.cumsum(made)])
    first = np.repeat(bounds[:-1] - offsets[:-1], made) + np.arange(offsets[-1])
    last = np.minimum(first + width, np.repeat(bounds[1:], made))
    return mix((prefix[last] - prefix[first]) * power[1, first]), offsets


def add_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of text column ``k`` as column ``v`` for every ``k: v`` in ``columns``.

    A fingerprint is a string of ascending hexadecimal hashes of equal length.
    Equal texts have equal fingerprints; a null or empty text has the empty
    one. Columns named like an added one are replaced; other columns and
    repeated rows pass.
    """
    kept = rows.drop(*columns.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for name in columns:
                prints: list[str] = []
                for _, _, data, bounds in text_chunks(batch.column(name)):
                    hashes, offsets = shingle_hashes(data, bounds)
                    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                        prints.append(sketch(hashes[a:b]).astype(">u8").tobytes().hex())
                made.append(pa.array(["".join(p[i : i + _DIGITS] for i in range(0, len(p), 16)) for p in prints], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *columns.values()])

    return kept.mapInArrow(run, T.StructType([*kept.schema, *[T.StructField(c, T.StringType()) for c in columns.values()]]))


def likeness(one: str, other: str, fraction: float = FRACTION, at_least: int = AT_LEAST) -> tuple[float, float]:
    """Resemblance of two texts by their fingerprints, and the part of the smaller one that the larger contains.

    Both are estimated from the hashes below the limit up to which both
    fingerprints are complete. Two empty fingerprints are alike (1), an empty
    and another one are not (0).
    """
    if one == other:
        return 1.0, 1.0
    limit = f"{int(fraction * 16.0**_DIGITS):0{_DIGITS}x}".encode()
    sets, upto = [], b"g"
    for text in (one, other):
        hashes = np.frombuffer(text.encode(), f"S{_DIGITS}")
        sets.append(hashes)
        # A fingerprint of fewer hashes than it may keep holds all of the text's.
        if len(hashes) >= at_least:
            upto = min(upto, max(bytes(hashes[-1]), limit))
    a, b = (s[: np.searchsorted(s, np.bytes_(upto), "right")] for s in sets)
    if not len(a) or not len(b):
        return 0.0, 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common), common / min(len(a), len(b))


def compared(one: str, other: str) -> Column:
    """``likeness`` of two fingerprint columns, as a struct of resemblance and containment; null counts as empty."""

    @F.pandas_udf("resemblance double, containment double")
    def compare(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        found = [likeness(x or "", y or "") for x, y in zip(a, b, strict=True)]
        return pd.DataFrame(found, columns=["resemblance", "containment"])

    return compare(one, other)
