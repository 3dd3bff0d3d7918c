"""Files that tasks write into the shared folder and later tasks read back.

Each attempt of a task writes under a name of its own, and readers open only
the files whose names reached the manifest, so a lost executor or a repeated
task does no harm.
"""

from __future__ import annotations

import gc
import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from padron.session import scratch_path


def new_folder(spark: SparkSession, name: str) -> str:
    """URI of a folder for this run, below the checkpoint folder that all executors share."""
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    return re.sub(r"^(file:)?/+", "file:///", path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there; the folder is made if it is missing."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path, recursive=True)
    return system, path


def release_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of jobs that nothing needs any more.

    Spark does so whenever the driver's JVM collects garbage, which can take long while tasks do all the work.
    It learns about a second later which queries Python has let go of, so a second call after some other work
    frees what the first one could not."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
