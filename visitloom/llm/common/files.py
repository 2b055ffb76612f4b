"""Directories of binary files written by tasks and committed through a manifest.

Each task attempt writes to unique file names, and only those returned by successful attempts are
added to the manifest. A failed or retried task can leave an orphaned file, but readers never see a
corrupt or duplicate one. The manifest is renamed into place only once complete, so a failed run can
be retried in the same directory. Tasks access the directory through Arrow's filesystem API.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from visitloom.sources.folders import exists, commit_directory, qualify_path


def folder_uri(spark: SparkSession, directory: str) -> str:
    """Return a fully qualified URI that resolves to the same directory on every machine."""
    return quote(qualify_path(spark, directory), safe=":/@")


def has_manifest(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains a committed manifest."""
    return exists(spark, f"{directory}/manifest")


def require_no_manifest(spark: SparkSession, directory: str) -> None:
    """Fail fast if the directory already contains committed output."""
    if has_manifest(spark, directory):
        raise FileExistsError(
            f"{directory} already has a manifest; choose a new folder"
        )


def write_manifest(files: DataFrame, directory: str) -> DataFrame:
    """Commit the list of written files and return the stored manifest."""
    staging_path = f"{directory}/draft-{uuid.uuid4().hex}"
    files.write.parquet(staging_path)
    commit_directory(files.sparkSession, staging_path, f"{directory}/manifest")
    return read_manifest(files.sparkSession, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/manifest")


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file list to one task per file, as each row is small but costly to process."""
    return files.repartitionByRange(max(files.count(), 1), "file")


def create_file(uri: str, stem: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file under ``uri`` and return its name and output stream."""
    fs, directory = FileSystem.from_uri(uri)
    fs.create_dir(directory)
    name = f"{stem}-{uuid.uuid4().hex}{suffix}"
    return name, fs.open_output_stream(
        f"{directory}/{name}", compression=None, buffer_size=2**20
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)
