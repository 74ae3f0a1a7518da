"""Distribute this package to executors for jobs that run Python code inside tasks."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from cardwarden.storage import files
from cardwarden.storage.scratch import create_app_scoped_folder

PACKAGE_DIR = Path(__file__).parent
ARCHIVE_NAME = f"{PACKAGE_DIR.name}-code.zip"

_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's source files to all current and future executors, once per application.

    Skipped if the package was imported from an archive, as `--py-files` has already distributed it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if not PACKAGE_DIR.is_dir() or any(
            name.endswith(ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{create_app_scoped_folder(spark, 'code')}/{ARCHIVE_NAME}"
        files.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
