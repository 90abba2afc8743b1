"""File system utilities that work on both the driver and executors.

Locations are fully qualified URIs, as returned by :func:`resolve_uri`. Outputs are committed only
once complete, and a call only ever deletes the temporary files and folders that it created.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CAN_RENAME_FOLDERS = ("local", "hdfs")
STAGING_PREFIX = "_staging-"
_TEMP_PREFIX = ".draft-"


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path``, which may be relative or lack a scheme, to the URI Spark would use."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toString()


def safe_join(folder: str, name: str) -> str:
    """Join ``name`` to ``folder``, rejecting path traversal since names often come from data."""
    if any(part in ("", ".", "..") for part in name.split("/")):
        raise ValueError(f"{name!r} is not a plain relative path")
    return f"{folder}/{name}"


def generate_unique_name() -> str:
    """Generate a time-sortable name that is unique across runs and task attempts."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:16]}"


def file_size(location: str) -> int | None:
    """Return the size of a file in bytes, or ``None`` if there is no such file."""
    file_system, path = _resolve_file_system(location)
    return file_system.get_file_info(path).size


def list_folder(folder: str) -> list[str]:
    """List entry names, excluding temp files from failed tasks; empty if the folder is missing."""
    return [name for name, _ in list_entries(folder)]


def list_entries(folder: str) -> list[tuple[str, int | None]]:
    """List ``(name, size)`` pairs, excluding temp files. The size is ``None`` for folders."""
    file_system, path = _resolve_file_system(folder)
    entries = file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    sizes = {entry.base_name: entry.size for entry in entries}
    return [
        (name, sizes[name])
        for name in sorted(sizes)
        if not name.startswith(_TEMP_PREFIX)
    ]


def make_folder(folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(path)


def is_finished(folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed job."""
    return file_size(f"{folder}/{SUCCESS_MARKER}") is not None


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_file_system(location)
    return file_system.open_input_file(path)


def move_file(source: str, target: str, size: int) -> None:
    """Move a file of known size within one file system, creating the target's parent if needed."""
    file_system, path = _resolve_file_system(target)
    file_system.create_dir(path.rpartition("/")[0])
    try:
        file_system.move(_resolve_file_system(source)[1], path)
    except FileNotFoundError:
        # An earlier attempt of this task may have moved the file before failing.
        if file_size(target) != size:
            raise


def move_contents(source: str, target: str) -> None:
    """Recursively move a folder's files. Runs sequentially, so it only suits small file counts."""
    for name, size in list_entries(source):
        if size is None:
            move_contents(f"{source}/{name}", f"{target}/{name}")
        elif name != SUCCESS_MARKER:
            move_file(f"{source}/{name}", f"{target}/{name}", size)


@contextmanager
def replace_file(location: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temp file, and rename it to ``location`` on success."""
    file_system, path = _resolve_file_system(location)
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/{_TEMP_PREFIX}{generate_unique_name()}"
    file_system.create_dir(parent)
    try:
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        file_system.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


@contextmanager
def staging_folder(parent: str) -> Iterator[str]:
    """Create a hidden staging folder in ``parent`` and delete it on exit."""
    folder = f"{parent}/{STAGING_PREFIX}{generate_unique_name()}"
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(path)
    try:
        yield folder
    finally:
        with suppress(OSError):
            file_system.delete_dir(path)


@contextmanager
def publish_folder(
    folder: str,
    *,
    over_unfinished: bool = False,
    move: Callable[[str, str], None] = move_contents,
) -> Iterator[str]:
    """Yield a staging location, and commit it to ``folder`` if the block succeeds.

    Raises ``FileExistsError`` if ``folder`` is not empty or, with ``over_unfinished``, only if it
    has a success marker. If the staged folder cannot simply be renamed, ``move`` transfers
    everything except its success marker.
    """
    if is_finished(folder) or (list_folder(folder) and not over_unfinished):
        raise FileExistsError(f"{folder} already holds a result")
    parent, _, name = folder.rpartition("/")
    with staging_folder(parent) as staging:
        staged_output = f"{staging}/{name}"
        yield staged_output
        _write_success_marker(staged_output)
        file_system, path = _resolve_file_system(folder)
        is_new = file_system.get_file_info(path).type == fs.FileType.NotFound
        if is_new and file_system.type_name in _CAN_RENAME_FOLDERS:
            file_system.move(_resolve_file_system(staged_output)[1], path)
        else:
            move(staged_output, folder)
            _write_success_marker(folder)


def get_published_location(location: str) -> str:
    """Return the final location of a path staged by :func:`publish_folder`."""
    return re.sub(f"/{STAGING_PREFIX}[^/]*", "", location)


def _write_success_marker(folder: str) -> None:
    with replace_file(f"{folder}/{SUCCESS_MARKER}"):
        pass


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    uri = _URI_PATTERN.fullmatch(location)
    if uri is None:
        raise ValueError(f"{location!r} is not a full URI")
    file_system, root = _get_file_system(uri["scheme"], uri["host"] or "")
    return file_system, root.rstrip("/") + uri["path"]


@cache
def _get_file_system(scheme: str, host: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/")
