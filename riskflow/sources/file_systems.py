"""Resolve Spark paths to PyArrow file systems for use inside tasks."""

from urllib.parse import quote

from pyarrow import fs


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for an absolute path or a Hadoop URI."""
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    scheme, _, rest = location.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@%')}"
    )
