"""What a job needs of the running Spark application: the library on its workers, a shared folder."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_sent: dict[str, tempfile.TemporaryDirectory] = {}


def ship_library(spark: SparkSession) -> None:
    """Send the library to the Python workers once for each application, as one zip file."""
    context = spark.sparkContext
    if context.applicationId not in _sent:
        folder = tempfile.TemporaryDirectory(prefix="catchwise-zip-")
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        context.addPyFile(shutil.make_archive(os.path.join(folder.name, "catchwise"), "zip",
                                              os.path.dirname(package), os.path.basename(package)))
        _sent[context.applicationId] = folder


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, for lineage cuts and published tables.

    All executors must reach it.  Only a session that runs in this one process may leave it unset;
    it then gets a new temporary folder.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if context.master.split("[")[0] != "local":
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="catchwise-shared-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")
