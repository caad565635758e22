"""Distribute this package to a cluster's Python workers."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from holdfast.sources.folders import qualify_path, write_bytes
from holdfast.sources.workspace import new_unique_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to all current and future executors, once per application.

    The archive is written to the shared folder. This is a no-op if the package was imported from
    an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        archive_path = new_unique_folder(spark, "modules") + ".zip"
        write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(qualify_path(spark, archive_path))
        _shipped_app_ids.add(sc.applicationId)
