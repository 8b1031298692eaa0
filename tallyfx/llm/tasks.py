"""Helpers for running this package's Python functions on Spark executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallyfx.llm.corpus import sanitize_text
from tallyfx.llm.words import CHUNK_BYTES, iter_text_chunks
from tallyfx.sinks.folders import new_work_folder, write_bytes

_PACKAGE_DIR = Path(__file__).parent.parent
_shipped_to = WeakSet()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in size-bounded chunks of whole, non-null texts."""
    ship_package(df.sparkSession)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([], return_type),
                *map(func, iter_text_chunks(texts, chunk_bytes)),
            ]
        )

    return F.arrow_udf(apply, from_arrow_type(return_type))(sanitize_text())


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.Table]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df`` and return the rows it yields."""
    ship_package(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in func(batch):
                yield from table.to_batches()

    return df.mapInArrow(apply, from_arrow_schema(schema))


def per_group(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must ensure that group sizes are bounded."""
    ship_package(df.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(apply, from_arrow_schema(schema))


def ship_package(spark: SparkSession) -> None:
    """Ship the package sources to the executors once per SparkContext.

    This is a no-op when running from an archive, which has already been distributed.
    """
    sc = spark.sparkContext
    if sc in _shipped_to or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_work_folder(spark, 'library')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_to.add(sc)
