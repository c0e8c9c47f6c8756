"""Making this package importable in Python workers."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package to the executors, once per application.

    Functions that run on executors are pickled by reference, so workers import
    this package.  Spark's own file distribution carries it there; nothing has to
    be installed on the machines beyond the libraries the operators use.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = shutil.make_archive(
        f"{tempfile.mkdtemp(prefix='package-')}/{package.name}", "zip", package.parent, package.name
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
