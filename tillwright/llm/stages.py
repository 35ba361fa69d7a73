"""Steps that the text operators share: running a function over Arrow batches, and keeping a result."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwright.plans.storage import new_folder

#: Rows that are Python objects at one time; Arrow's own batches may hold more.
_ROWS = 1000


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_columns(
    df: DataFrame, columns: Sequence[str], rows: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Rows that `rows(*columns)` makes from each batch of values; other columns aren't read.

    `rows` gets one Python list per column and yields tuples in the order of `schema`.
    """
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, _ROWS) for whole in batches for k in range(0, whole.num_rows, _ROWS)):
            # One value may make very many rows.
            for made in batched(rows(*(column.to_pylist() for column in batch.columns)), _ROWS):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, f.type) for v, f in zip(zip(*made, strict=True), arrow, strict=True)], schema=arrow
                )

    return df.select(*columns).mapInArrow(run, schema)


def _write(df: DataFrame, path: str) -> None:
    """Write the rows; on their way to Python, Arrow batches hold no more rows than are Python objects at one time.

    Spark's own batches have room for ten thousand texts, and each task keeps one in the JVM and one in Python.
    """
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(name)
    if not 0 < int(before) <= _ROWS:
        conf.set(name, _ROWS)
    try:
        df.write.parquet(path)
    finally:
        conf.set(name, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read back.

    Later steps then start from files that outlive any executor.
    """
    path = new_folder(df.sparkSession, name)
    _write(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate results of one job, each removed as soon as no later step reads it."""

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, {}

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        """The rows, written to a new folder and read back."""
        path = new_folder(self._spark, name)
        _write(df, path)
        back = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(back)] = back, path
        return back

    def remove(self, *results: DataFrame) -> None:
        """Remove the folders of results that this job saved; others are left alone."""
        for result in results:
            if id(result) in self._paths:
                path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(result))[1])
                path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def remove_all_but(self, *results: DataFrame) -> None:
        kept = {id(result) for result in results}
        self.remove(*(back for key, (back, _) in list(self._paths.items()) if key not in kept))


def keep_rows(df: DataFrame, column: str, keep: Callable[[list], Sequence[bool]]) -> DataFrame:
    """The rows for which `keep`, given the values of one column, says true; all columns stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, _ROWS) for whole in batches for k in range(0, whole.num_rows, _ROWS)):
            yield batch.filter(pa.array([bool(x) for x in keep(batch.column(column).to_pylist())], pa.bool_()))

    return df.mapInArrow(run, df.schema)
