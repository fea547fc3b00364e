"""Streaming binary file I/O for tasks on a shared file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
_BUFFER_BYTES = 1 << 20


@contextmanager
def new_folder(path: str) -> Iterator[None]:
    """Create an output directory and write a success marker if the block succeeds. Fail if it is not empty."""
    filesystem, fs_path = _resolve_filesystem(path)
    if filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True)):
        raise FileExistsError(f"{path} is not empty")
    filesystem.create_dir(fs_path)
    yield
    filesystem.open_output_stream(f"{fs_path}/{SUCCESS_MARKER}").close()


def is_finished(directory: str) -> bool:
    filesystem, fs_path = _resolve_filesystem(directory)
    return filesystem.get_file_info(f"{fs_path}/{SUCCESS_MARKER}").is_file


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that failed or duplicate task attempts are safe."""
    filesystem, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as sink:
        yield sink
    filesystem.move(temp_path, fs_path)


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """List the ``path`` of each matching file, distributed across tasks by file size. No content is loaded."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
        .select("path")
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow file system and a path within it."""
    scheme, location = re.fullmatch(
        r"(?:([a-z][a-z0-9]*):)?(.*?)/*", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), re.sub("^/+", "/", location)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
