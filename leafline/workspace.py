"""Where jobs keep progress records and lineage-cutting copies.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``, or a
folder of the warehouse where that is unset; a machine-local folder would vanish
with the executor that wrote it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, or else one in its warehouse, which is shared too."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    return path.rstrip("/")


_MADE_HERE: set[str] = set()


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name under the shared folder."""
    path = f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    _MADE_HERE.add(path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created with :func:`fresh_dir`.

    Only folders named by :func:`fresh_dir` in this process are accepted, so
    a path from an argument, a setting or the data is never removed.
    """
    if path not in _MADE_HERE:
        raise ValueError(f"{path!r} is not a folder made by fresh_dir in this process")
    _MADE_HERE.discard(path)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(target, True)
