"""Distribute the package to the executors for the few steps that run Python on them."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from starloom.sources import filesystem
from starloom.sources.scratch import create_application_dir

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and add it to the executors' path, unless it was submitted as an archive."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        zip_path = f"{create_application_dir(spark)}/{_PACKAGE_DIR.name}.zip"
        filesystem.write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualify_path(spark, zip_path))
        _shipped_contexts.add(spark.sparkContext)
