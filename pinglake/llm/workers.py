"""Making this package importable for Python code on executors."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

ARCHIVE = "pinglake-package.zip"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's executors, once, so that functions
    which run there can import it without an installation."""
    context = spark.sparkContext
    if any(os.path.basename(path) == ARCHIVE for path in context._python_includes):
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    stem = os.path.join(tempfile.mkdtemp(), ARCHIVE.removesuffix(".zip"))
    context.addPyFile(shutil.make_archive(stem, "zip", os.path.dirname(package), os.path.basename(package)))
