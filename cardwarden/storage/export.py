"""Export a table to a single flat folder of Parquet files for external tools."""

import re
import uuid

from cardwarden.storage import files
from cardwarden.storage.parquet import create_writer
from cardwarden.storage.table import Table

RETIRED_FOLDER = "_retired"
_DATA_FILE_GLOB = "part-*"
_VERSION_MARKER_PATTERN = re.compile(r"_version-(\d+)-files-(\d+)")


def export_table(table: Table, folder: str, name: str) -> None:
    """Sync `folder/name` with the table's current rows and declared columns.

    If the table has had only appends since the last export, the export is incremental: only the new
    rows are written and their files moved in. Otherwise a full export replaces the previous one,
    which is moved to `folder/_retired` and left to the consumers' retention policy. In both cases
    rows are written to a staging folder first, so a failure leaves the previous export readable.
    Does nothing if the table is unchanged.
    """
    spark = table.spark
    target_path = f"{folder}/{name}"
    version = table.version()
    exported_version = _get_exported_version(table, target_path)
    if exported_version == version:
        return
    appended_df = (
        None if exported_version is None else table.appended_since(exported_version)
    )
    staging_folder = files.TemporaryFolder(spark, folder, "_draft")
    staging_path = f"{staging_folder.path}/{name}"
    try:
        create_writer(table.read() if appended_df is None else appended_df).parquet(
            staging_path
        )
        if appended_df is None:
            _swap_folders(
                table, staging_path, target_path, f"{folder}/{RETIRED_FOLDER}"
            )
        else:
            for file_name in files.list_file_names(
                spark, staging_path, _DATA_FILE_GLOB
            ):
                files.move(
                    spark, f"{staging_path}/{file_name}", f"{target_path}/{file_name}"
                )
    finally:
        staging_folder.discard()
    file_count = len(files.list_file_names(spark, target_path, _DATA_FILE_GLOB))
    files.write_text(
        spark, f"{target_path}/_version-{version:09d}-files-{file_count}", ""
    )


def _get_exported_version(table: Table, target_path: str) -> int | None:
    """Return the version exported to `target_path`, or None if the export is missing or partial."""
    markers = files.list_file_names(table.spark, target_path, "_version-*")
    if not markers:
        return None
    version, file_count = map(
        int, _VERSION_MARKER_PATTERN.fullmatch(markers[-1]).groups()
    )
    return (
        version
        if file_count
        == len(files.list_file_names(table.spark, target_path, _DATA_FILE_GLOB))
        else None
    )


def _swap_folders(
    table: Table, staging_path: str, target_path: str, retired_folder: str
) -> None:
    spark = table.spark
    if not files.exists(spark, target_path):
        files.move(spark, staging_path, target_path)
        return
    retired_path = (
        f"{retired_folder}/{target_path.rpartition('/')[2]}-{uuid.uuid4().hex}"
    )
    files.make_folder(spark, retired_folder)
    files.move(spark, target_path, retired_path)
    try:
        files.move(spark, staging_path, target_path)
    except Exception:
        files.move(spark, retired_path, target_path)
        raise
