"""Plain files in the shared folder, opened by the driver and by tasks alike."""

from __future__ import annotations

from pyarrow import fs


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path or URI, and the path inside it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if "://" not in path else fs.FileSystem.from_uri(path)


def parquet_files(path: str) -> list[str]:
    """The Parquet files of a folder that Spark has written, in a fixed order."""
    system, folder = opened(path)
    return sorted(f.path for f in system.get_file_info(fs.FileSelector(folder, recursive=True)) if f.path.endswith(".parquet"))
