"""Row-wise Arrow steps and files in shared storage, used by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from firmwatch.sources.store import checkpoint_dir

#: Rows handed to a worker function at once; long texts keep memory small.
ROWS_AT_ONCE = 512


def column(name: str) -> Column:
    """The top-level column of exactly this name, even if it holds dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def annotate(
    df: DataFrame,
    worker: Callable[[], Callable[[pa.StructArray], Sequence[Sequence]]],
    schema: str,
    keep: list[str] | None = None,
) -> DataFrame:
    """Compute new values for each row in Arrow batches, without a shuffle.

    ``worker()`` runs once per task and returns the function that maps a batch
    of rows (a struct array of ``df``'s columns) to one list per field of
    ``schema``.  The result has two struct columns, so no name can clash:
    ``row`` with the columns in ``keep`` (default: all) and ``result``.
    """
    kept = df.columns if keep is None else keep
    source = df.select(F.struct(*[column(c) for c in df.columns]).alias("row"))
    fields = {f.name: f for f in source.schema["row"].dataType.fields}
    result = T.StructType.fromDDL(schema)
    out = T.StructType([T.StructField("row", T.StructType([fields[c] for c in kept])), T.StructField("result", result)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [to_arrow_type(f.dataType) for f in result.fields]
        compute = worker()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.column(0).slice(start, ROWS_AT_ONCE)
                values = [pa.array(v, t) for v, t in zip(compute(rows), types, strict=True)]
                back = pa.StructArray.from_arrays([rows.field(c) for c in kept], names=kept)
                made = pa.StructArray.from_arrays(values, names=result.names)
                yield pa.RecordBatch.from_arrays([back, made], names=["row", "result"])

    return source.mapInArrow(run, out)


def utf8(rows: pa.StructArray, name: str = "text") -> list[bytes]:
    """A string column's values as UTF-8 bytes; null becomes empty."""
    return [v or b"" for v in rows.field(name).cast(pa.large_binary()).to_pylist()]


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name in the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and continue from there; smaller than a checkpoint for many short rows."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system of a path or URI and the path within it."""
    if "://" not in path and path.startswith("file:"):
        path = "file://" + path.removeprefix("file:")
    return pafs.FileSystem.from_uri(path)


def write_file(folder: str, name: str) -> tuple[str, pa.NativeFile]:
    """Open a new file under a name that no other attempt of the task uses."""
    fs, root = file_system(folder)
    fs.create_dir(root, recursive=True)
    path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
    return path, fs.open_output_stream(file_system(path)[1], compression=None)


def read_file(path: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    fs, inner = file_system(path)
    return fs.open_input_file(inner)
