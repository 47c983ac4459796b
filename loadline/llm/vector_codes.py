"""Short codes for vectors by product quantisation with dictionaries of values.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry of its codebook.
Components are whole numbers, and each dimension takes few different ones. So vectors are stored in
blocks that hold, per dimension, a dictionary of its values and the vectors as places in it. To compare
a block with the codebooks, the squared differences of every dictionary value to all entries are
tabulated once; the distance of a part is then a sum of table rows picked by its places. Codebooks
are improved in rounds: tasks return sums per entry, and only the new entries reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.context import checkpoint_dir
from loadline.llm.batches import batch, slices, small_batches
from loadline.operators.joins import join_small

PARTS = 16
ENTRIES = 64
ROUNDS = 2
BLOCK_ROWS = 4096
#: Largest value whose squared differences, summed over a part, surely fit 64 bits.
SAFE_VALUE = 1 << 28

BLOCK = "ids array<long>, labels array<int>, places binary, sizes array<int>, values binary"


def whole_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Rows (``vec_id``, ``label``, ``vector``) with floor(scale * x) of every component x as a double.

    Vectors that are null, empty or hold a null, infinite or undefined component are left out.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(values, lambda x: F.floor(x * F.lit(float(scale))).cast("long"))
    kept = vectors.where((F.size(values) > 0) & finite)
    return kept.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), whole.alias("vector"))


def _blocks(vectors: DataFrame, dims: int) -> DataFrame:
    """Blocks of vectors, each with a dictionary of values per dimension and the vectors as places in it."""
    lists = [("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int32()))]
    schema = pa.schema(lists + [("places", pa.binary()), ("sizes", pa.list_(pa.int32())), ("values", pa.binary())])

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        rows = table.column(2).combine_chunks().flatten().to_numpy().reshape(-1, dims)
        found = [np.unique(column, return_inverse=True) for column in rows.T]
        places = np.stack([p.astype(np.uint16) for _, p in found])
        return batch(
            schema,
            [table.column(0).to_pylist()],
            [table.column(1).to_pylist()],
            [places.tobytes()],
            [[len(v) for v, _ in found]],
            [np.concatenate([v for v, _ in found]).astype("<i8").tobytes()],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for cut in slices(batches, BLOCK_ROWS):
            if rows + cut.num_rows > BLOCK_ROWS:
                yield block(held)
                held, rows = [], 0
            held.append(cut)
            rows += cut.num_rows
        if rows:
            yield block(held)

    return vectors.where(F.size("vector") == dims).select("vec_id", "label", "vector").mapInArrow(run, BLOCK)


def _nearest_entries(values: list[np.ndarray], places: np.ndarray, books: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Per vector and part the nearest entry (the first, if several are) and the squared distance to it.

    ``places`` has a row per dimension; ``books`` has a row per entry and a column per dimension.
    """
    dims = len(values)
    largest = max(int(np.abs(books).max()), *(max(-int(v[0]), int(v[-1])) for v in values))
    kind = np.int64 if largest <= SAFE_VALUE and dims // parts <= 32 else object
    codes = np.empty((places.shape[1], parts), np.uint8 if len(books) <= 256 else np.int64)
    errors = np.empty((places.shape[1], parts), kind)
    rows = np.arange(places.shape[1])
    for part in range(parts):
        distance = 0
        for d in range(part * dims // parts, (part + 1) * dims // parts):
            table = (values[d].astype(kind)[:, None] - books[:, d].astype(kind)[None, :]) ** 2
            distance = distance + table[places[d]]
        codes[:, part] = best = distance.argmin(axis=1)
        errors[:, part] = distance[rows, best]
    return codes, errors


def _read(b: pa.RecordBatch, dims: int) -> Iterator[tuple[pa.Array, pa.Array, list[np.ndarray], np.ndarray]]:
    """The ids, labels, dictionaries and places of each block."""
    for i, (places, sizes, values) in enumerate(zip(*(b.column(k).to_pylist() for k in (2, 3, 4)))):
        cut = np.split(np.frombuffer(values, "<i8"), np.cumsum(sizes)[:-1])
        yield b.column(0)[i].values, b.column(1)[i].values, cut, np.frombuffer(places, np.uint16).reshape(dims, -1)


def _improved(blocks: DataFrame, books: np.ndarray, parts: int) -> np.ndarray:
    """The codebooks after replacing each used entry by the floored mean of the parts nearest to it."""
    dims = books.shape[1]
    schema = pa.schema([("dim", pa.int32()), ("entry", pa.int32()), ("total", pa.string()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, len(books)), object)
        n = np.zeros((dims, len(books)), np.int64)
        for b in batches:
            for _, _, values, places in _read(b, dims):
                codes, _ = _nearest_entries(values, places, books, parts)
                for d in range(dims):
                    code = codes[:, d * parts // dims].astype(np.int64)
                    # How often each entry meets each value of the dictionary.
                    met = np.bincount(code * len(values[d]) + places[d], minlength=len(books) * len(values[d]))
                    met = met.reshape(len(books), -1)
                    small = max(-int(values[d][0]), int(values[d][-1])) < 1 << 48
                    total[d] += (met @ values[d]) if small else (met.astype(object) @ values[d].astype(object))
                    n[d] += met.sum(axis=1)
        dim, entry = np.nonzero(n)
        yield batch(schema, dim.astype(np.int32), entry.astype(np.int32), [str(x) for x in total[dim, entry]], n[dim, entry])

    sums = blocks.mapInArrow(run, "dim int, entry int, total string, n long").groupBy("dim", "entry")
    better = books.copy()
    # One row per dimension and entry, whatever the number of vectors.
    for row in sums.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        better[row.entry, row.dim] = int(row.total) // row.n
    return better


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of whole-number vectors, and the codebooks they refer to.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of longs. Codebooks start with the vectors of the
    smallest ids (of repeated ids, the smaller vector first) and change over ``rounds``; an entry that no
    part is nearest to stays. Rows (``vec_id``, ``label``, ``code``, ``error``): one byte per part (up to 256 entries),
    and the squared distance to the coded vector, null if it exceeds 64 bits. Vectors with a null id are
    coded too, but start no entry while others can. All vectors must have the length of the first, and
    ``parts`` must divide it; others are left out. The codebooks have a row per entry and a column per
    dimension; without any vector, both results are empty.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    small_batches(spark)
    coded = "vec_id long, label int, code binary, error long"
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    dims = len(first[0].vector) if first else 0
    if not dims or dims % parts:
        return spark.createDataFrame([], coded), np.zeros((0, parts), np.int64)
    books = np.array([r.vector for r in first if len(r.vector) == dims], np.int64)
    blocks = _blocks(vectors, dims).checkpoint()
    for _ in range(rounds):
        books = _improved(blocks, books, parts)
    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.int32()), ("code", pa.binary()), ("error", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, labels, values, places in _read(b, dims):
                codes, errors = _nearest_entries(values, places, books, parts)
                error = [x if x < 1 << 63 else None for x in errors.sum(axis=1).tolist()]
                yield batch(schema, ids, labels, [c.tobytes() for c in codes], error)

    return blocks.mapInArrow(run, coded), books


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings, their errors alone and per label, and a digest of the codebooks."""
    codes, books = compress_vectors(whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), 256.0))
    codes = codes.checkpoint()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    found = join_small(codes, by_label, F.col("label").eqNullSafe(F.col("of")))
    by_part = np.split(books, PARTS, axis=1)
    listed = ",".join(str(x) for part in by_part for x in part.ravel().tolist())
    digest = hashlib.sha256(listed.encode()).hexdigest()
    return found.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
