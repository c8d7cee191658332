"""Finding and opening single files from Python, on disk or in object storage."""

from __future__ import annotations

from pyarrow import fs


def locate(address: str) -> tuple[fs.FileSystem, str]:
    """The filesystem of an address as Spark writes it, and the path inside it.

    Takes plain paths, ``file:`` addresses with any number of slashes, and what Hadoop
    calls ``s3a`` and ``s3n``, besides every scheme that pyarrow knows.
    """
    if address.startswith("file:"):
        return fs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    scheme, mark, rest = address.partition("://")
    if not mark:
        return fs.LocalFileSystem(), address
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}")


def open_file(address: str):
    """A file opened for reading anywhere in it."""
    filesystem, path = locate(address)
    return filesystem.open_input_file(path)


def sizes(addresses: list[str]) -> list[tuple[str, int]]:
    """Each file with its size, asked of every filesystem at once."""
    if not addresses:
        return []
    filesystem = locate(addresses[0])[0]
    found = filesystem.get_file_info([locate(a)[1] for a in addresses])
    missing = [a for a, info in zip(addresses, found, strict=True) if info.type != fs.FileType.File]
    if missing:
        raise FileNotFoundError(f"{len(missing)} file(s) not found, the first at {missing[0]}")
    return [(a, info.size) for a, info in zip(addresses, found, strict=True)]


def find(root: str, suffix: str) -> list[str]:
    """Addresses of all files below ``root`` that end in ``suffix``."""
    filesystem, inner = locate(root)
    found = filesystem.get_file_info(fs.FileSelector(inner, recursive=True))
    prefix = "" if isinstance(filesystem, fs.LocalFileSystem) else f"{root.partition('://')[0]}://"
    return sorted(prefix + i.path for i in found if i.type == fs.FileType.File and i.path.endswith(suffix))


def request_bytes(address: str) -> int:
    """Bytes that take about as long to read as a request for another place in the file."""
    return 0 if isinstance(locate(address)[0], fs.LocalFileSystem) else 256 * 1024
