"""Helpers for running Python over Arrow batches: shipping code to executors and bounding task memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

import statmart
from statmart.scratch import new_scratch_folder
from statmart.session import parse_schema, set_default
from statmart.sources.folders import resolve_hadoop_path

# Bytes of text that a task processes at once. Its temporary arrays use about twenty times as much memory.
BLOCK_BYTES = 6 << 20
# Spark's Arrow batch size limit, unless the session configures its own. Such a batch fits in one block.
_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains a dot."""
    return F.col("`{}`".format(name.replace("`", "``")))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column_named(name).cast("string"), F.lit("")))


def integer_id(name: str) -> Column:
    """Cast an id column to bigint and alias it as ``id``."""
    return column_named(name).cast("long").alias("id")


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only `integer_id` and `text_or_empty`, as ``id`` and ``text``, to avoid name collisions."""
    return docs.select(integer_id(id_column), text_or_empty(text_column).alias("text"))


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``step`` to each partition's batches. It must yield dicts of output columns keyed by name."""
    _prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(parse_schema(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in step(batch for batch in batches if len(batch)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            _release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    spark: SparkSession,
    text: Column,
    step: Callable[[pa.Array], pa.Array],
    dtype: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``step`` to a text column block by block, returning a column with one result per text."""
    _prepare_workers(spark)

    def process_blocks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            for block in text_blocks(texts, block_bytes):
                yield step(texts[block])
                _release_memory()

    return F.arrow_udf(process_blocks, dtype)(text)


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of similar size. None exceeds the limit by more than its last text."""
    return balanced_blocks(pc.binary_length(texts).to_numpy(), max_bytes)


def balanced_blocks(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Group items into slices of similar total size. None exceeds the limit by more than its last item."""
    offsets = sizes_to_offsets(sizes)
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // max_size + 1, endpoint=False
    )
    split_points = np.unique(
        np.append(np.searchsorted(offsets, target_offsets), len(sizes))
    )
    return (slice(*bounds) for bounds in pairwise(split_points.tolist()))


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by a numeric key so that rows with the same key are in the same batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_key_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered = []
        buffered.append(batch[last_key_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    context = spark.sparkContext
    root = Path(statmart.__file__).parent
    # If the library isn't a directory, it was submitted as an archive, which Spark has already shipped.
    if context in _contexts_with_library or not root.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(root.rglob("*.py")):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    file_system, path = resolve_hadoop_path(
        spark, new_scratch_folder(spark, "library") + ".zip"
    )
    stream = file_system.create(path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(file_system.makeQualified(path).toString())
    _contexts_with_library.add(context)


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the library and cap the batch size, since both Spark and the worker hold each batch off-heap."""
    ship_library(spark)
    set_default(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES))


def _release_memory() -> None:
    """Release unused Arrow memory, which reused workers would otherwise hold while Spark's stages need it."""
    pa.default_memory_pool().release_unused()
