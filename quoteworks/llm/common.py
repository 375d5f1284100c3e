"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_folder

BROADCAST_ROWS = 200_000
LARGEST_COMPONENT = 1 << 26  # sums of squares and products of whole components fit in 64 bits


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared folder and return a
    frame that reads it, so later steps neither recompute it nor depend on
    the executors that made it."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored frame of narrow rows for broadcast if it has at most
    ``rows`` rows; a larger one is left to a shuffle join."""
    return F.broadcast(df) if df.count() <= rows else df


def text_key(text: Column) -> list[Column]:
    """Two independent 64-bit digests that stand for a text in joins."""
    return [F.xxhash64(text).alias("key_a"), F.xxhash64(F.lit(1), text).alias("key_b")]


def tidy(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Give the memory that a task has freed back to the system when it ends.
    Python workers live on between stages and would otherwise keep it."""

    def run(batches: Iterator) -> Iterator:
        try:
            yield from task(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
                trim(0)

    return run


def unused_name(df: DataFrame) -> str:
    """A column name longer than all others, and so equal to none."""
    return max(df.columns, key=len) + "_"


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """The components times ``scale``, rounded down to 32-bit whole numbers.
    Null for a vector that is null or holds a null or non-finite component; a
    component of ``LARGEST_COMPONENT`` or more is an error."""
    exact = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x: Column) -> Column:
        fits = F.abs(x * scale) < LARGEST_COMPONENT
        return F.when(fits, F.floor(x * scale).cast("int")).otherwise(F.raise_error(F.lit("vector component too large")).cast("int"))

    return F.when(usable, F.transform(exact, whole))


def whole_groups(frames: Iterable[pd.DataFrame], keys: Sequence[str], rows: int = 20_000) -> Iterator[pd.DataFrame]:
    """Regroup the sorted batches of one task into frames of about ``rows``
    rows that never cut a group of equal ``keys``."""
    held, n = [], 0
    for frame in frames:
        held.append(frame)
        n += len(frame)
        if n < rows:
            continue
        both = pd.concat(held, ignore_index=True)
        same = np.ones(len(both), bool)
        for key in keys:
            same &= (both[key] == both[key].iloc[-1]).to_numpy()
        cut = int(np.argmax(same))
        if cut:
            yield both.iloc[:cut].reset_index(drop=True)
        held, n = [both.iloc[cut:]], len(both) - cut
    if n:
        yield pd.concat(held, ignore_index=True)


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """First row of each run of equal keys."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
