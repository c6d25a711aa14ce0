"""Work tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame

from cumulo.session import new_work_dir

# Python workers get texts in small batches, so that long documents do not fill their memory.
_WHILE_WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                  "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
                  "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


# What ``stored`` has written since the innermost ``keeps_last_table`` function began.
_written: ContextVar[list[tuple[DataFrame, str]] | None] = ContextVar("written", default=None)


def keeps_last_table(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For functions whose result is read from the last table they store, and no earlier one.

    The earlier ones are deleted when the function returns, so that work tables do not
    add up over a job of many steps.
    """
    @wraps(function)
    def run(*args, **kwargs) -> DataFrame:
        outer, made = _written.get(), []
        token = _written.set(made)
        try:
            result = function(*args, **kwargs)
        finally:
            _written.reset(token)
        for df, written in made[:-1]:
            path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(written)
            path.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        if outer is not None:
            outer += made[-1:]
        return result

    return run


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and return it read back.

    This cuts the lineage at a table that outlives any executor. Shuffle files of
    the write are freed when it ends, so a job of many steps needs the disk of
    its largest step only.
    """
    spark = df.sparkSession
    path, before = new_work_dir(spark, label), {name: spark.conf.get(name, None) for name in _WHILE_WRITING}
    for name, value in _WHILE_WRITING.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    if (made := _written.get()) is not None:
        made.append((df, path))
    return spark.read.schema(df.schema).parquet(path)
