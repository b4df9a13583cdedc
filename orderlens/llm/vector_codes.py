"""Compress vectors to short codes: each part of a vector is replaced by the nearest entry of a codebook.

The nearest entry is found by Orchard's search.  For every entry of a codebook the others are
listed by their distance from it.  A search holds the best entry so far and walks along that entry's list;
a better entry moves it to that one's list.  Entries seen before are marked and skipped.
It ends where the list passes twice the best distance, since nothing beyond can be nearer.
All searches of a batch walk together.

Components are scaled to whole numbers first, so distances, means and errors are exact and do
not depend on how rows are spread over tasks.  A pass over the data returns one sum per
codebook entry.

Edge cases: a vector that is null, or holds a null, a non-finite component or one beyond
``LARGEST``, whose squares would not fit a long, has no code and is left out, as is one whose length is
not that of the vector with the smallest id.  Equally near entries give the lower index.  With
fewer vectors than entries the codebooks are smaller; repeated rows each count; no vectors give no codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.corpus import private, save

LARGEST = 1_000_000.0
# Searches that walk together.
BATCH_ROWS = 4096


@dataclass(frozen=True)
class CodeSettings:
    """Parts of a vector, entries of each part's codebook, rounds of fitting, and the factor before rounding down."""

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256


class Codebooks:
    """The entries of all parts (part, entry, component) with each entry's list of the others, nearest first."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, :, None] - entries[:, None]) ** 2).sum(axis=3)
        self.lists = apart.argsort(axis=2, kind="stable")
        self.apart = np.take_along_axis(apart, self.lists, axis=2)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector (row, part, component) the nearest entry of each part and its squared distance."""
        rows, parts, width = vectors.shape
        count = self.entries.shape[1]
        points = vectors.reshape(-1, width)
        # Entries of all parts are numbered through; ``base`` is the first of a search's part.
        base = np.tile(np.arange(parts) * count, rows)
        entries, lists, apart = self.entries.reshape(-1, width), self.lists.reshape(-1), self.apart.reshape(-1)
        best = np.zeros(len(points), dtype=np.int64)
        least = ((points - entries[base]) ** 2).sum(axis=1)
        seen = np.zeros((len(points), count), dtype=bool)
        seen[:, 0] = True
        # Searches under way: which they are and their place in the list of their best entry.
        active, place = np.arange(len(points)), np.zeros(len(points), dtype=np.int64)
        while len(active):
            at = (base[active] + best[active]) * count + place
            # Distances are squared: twice the distance is four times the square.
            going = apart[at] <= 4 * least[active]
            active, place, at = active[going], place[going], at[going]
            other = lists[at]
            new = ~seen[active, other]
            search, entry = active[new], other[new]
            seen[search, entry] = True
            distance = ((points[search] - entries[base[search] + entry]) ** 2).sum(axis=1)
            nearer = distance < least[search]
            better = nearer | ((distance == least[search]) & (entry < best[search]))
            best[search[better]], least[search[better]] = entry[better], distance[better]
            place += 1
            place[np.flatnonzero(new)[better]] = 0
            left = place < count
            active, place = active[left], place[left]
        return best.reshape(rows, parts), least.reshape(rows, parts)


def usable(vector: Column) -> Column:
    """True for vectors whose components are all finite numbers within ``LARGEST``."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) <= LARGEST), F.lit(False))), F.lit(False))


def scaled(vectors: pa.Array, how: CodeSettings) -> np.ndarray:
    """Vectors (row, part, component) as whole numbers, rounded down."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(how.scale * values).astype(np.int64).reshape(len(vectors), how.parts, -1)


def first_codebooks(vectors: DataFrame, how: CodeSettings) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as (part, entry, component)."""
    rows = vectors.orderBy("id", "vector").limit(how.entries).collect()
    if not rows:
        return np.zeros((how.parts, 0, 1), dtype=np.int64)
    return scaled(pa.array([r["vector"] for r in rows], pa.list_(pa.float64())), how).transpose(1, 0, 2).copy()


def improved(vectors: DataFrame, entries: np.ndarray, how: CodeSettings) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    parts, count, width = entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = Codebooks(entries)
        total, used = np.zeros((parts * count, width), dtype=np.int64), np.zeros(parts * count, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = scaled(batch.column("vector").slice(at, BATCH_ROWS), how)
                entry = (books.nearest(part)[0] + np.arange(parts) * count).reshape(-1)
                np.add.at(total, entry, part.reshape(-1, width))
                used += np.bincount(entry, minlength=parts * count)
        hit = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(used[hit]), *map(pa.array, total[hit].T)], ["entry", "n", *names])

    names = [f"c{i}" for i in range(width)]
    found = vectors.select("vector").mapInArrow(sums, ", ".join(f"{c} long" for c in ["entry", "n", *names]))
    # One row for each entry at most.
    rows = found.groupBy("entry").agg(*[F.sum(c).alias(c) for c in ["n", *names]]).collect()
    out = entries.reshape(-1, width).copy()
    for r in rows:
        out[r["entry"]] = [r[c] // r["n"] for c in names]
    return out.reshape(entries.shape)


def fit_codebooks(vectors: DataFrame, how: CodeSettings = CodeSettings()) -> np.ndarray:
    """Codebooks for usable ``vectors`` (``id``, ``vector``), fitted on all of them."""
    entries = first_codebooks(vectors, how)
    for _ in range(how.rounds if entries.size else 0):
        entries = improved(vectors, entries, how)
    return entries


def encode(vector: Column, entries: np.ndarray, how: CodeSettings = CodeSettings()) -> Column:
    """``code``, two hex digits for each part, and ``error``, the squared distance from what the code stands for."""

    def run(vectors: pa.Array) -> pa.Array:
        books, codes, errors = Codebooks(entries), [], []
        for at in range(0, len(vectors), BATCH_ROWS):
            entry, distance = books.nearest(scaled(vectors.slice(at, BATCH_ROWS), how))
            codes += [row.tobytes().hex() for row in entry.astype(np.uint8)]
            errors.append(distance.sum(axis=1))
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(np.concatenate([[], *errors]).astype(np.int64))], ["code", "error"])

    return F.arrow_udf(run, "code string, error long")(vector)


def decode(code: Column, entries: np.ndarray, how: CodeSettings = CodeSettings()) -> Column:
    """The vector that a code stands for: the middle of the step that each component was rounded down to."""

    def run(codes: pa.Array) -> pa.Array:
        at = np.frombuffer(bytes.fromhex("".join(codes.to_pylist())), dtype=np.uint8).reshape(-1, how.parts)
        values = (entries[np.arange(how.parts), at].reshape(len(at), -1) + 0.5) / how.scale
        return pa.array(list(values), pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(code)


def digest(entries: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, entries.reshape(-1).tolist())).encode()).hexdigest()


def compress(docs: DataFrame, id_col: str, vector_col: str, group_col: str, how: CodeSettings = CodeSettings()) -> tuple[DataFrame, np.ndarray]:
    """Every usable row's ``id``, ``code``, ``error`` and ``group_error``, its group's errors together; and the codebooks."""
    named = docs.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(group_col).alias("group"))
    length = F.size("vector")
    vectors = named.filter(usable(F.col("vector")) & (length > 0) & (length % how.parts == 0))
    smallest = vectors.orderBy("id", "vector").select(length.alias("n")).first()
    vectors = vectors.filter(length == (smallest["n"] if smallest else 0))
    entries = fit_codebooks(vectors.select("id", "vector"), how)
    coded = save(vectors.select("id", "group", encode(F.col("vector"), entries, how).alias("c")).select("id", "group", "c.*"), "vector_codes")
    of, total = private("of", "total")
    errors = save(coded.groupBy(F.col("group").alias(of)).agg(F.sum("error").alias(total)), "vector_errors")
    return coded.join(errors, F.col("group").eqNullSafe(F.col(of))).select("id", "code", "error", F.col(total).alias("group_error")), entries
