"""Distribute this package to the executors so that Python workers can import it."""

import io
import zipfile
from importlib.resources import files
from threading import Lock

from pyspark.sql import SparkSession

from tunemart.sources.filesystem import TemporaryFolder
from tunemart.sources.scratch import get_checkpoint_dir

_shipping_lock = Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to all current and future executors, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, files(__package__), __package__)
        temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), "code")
        zip_path = f"{temp_dir.location}/{__package__}-sources.zip"
        temp_dir.write(zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def _add_sources(archive: zipfile.ZipFile, directory, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
