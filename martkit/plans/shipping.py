"""Make this library importable on executors when it is installed only on the driver."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from martkit.sources import files

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIPPING_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source files and distribute them to the executors, once per application."""
    package_dir = Path(__file__).resolve().parents[1]
    with _SHIPPING_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{files.create_scratch_folder(spark)}/{package_dir.name}-library.zip"
        files.write_bytes(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(files.qualified_uri(spark, path))
        _SHIPPED_CONTEXTS.add(spark.sparkContext)
