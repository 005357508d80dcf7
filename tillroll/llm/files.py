"""Reaching shared storage from inside a task."""

import re

import pyarrow.fs


def open_store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and the path that a Hadoop URI names."""
    return pyarrow.fs.FileSystem.from_uri(
        re.sub("^file:/+", "/", re.sub("^s3a:", "s3:", uri))
    )
