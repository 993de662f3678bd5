"""Write multi-member gzip files from Spark tasks and read members back by byte range."""

import gzip
import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import lru_cache

from pyarrow import fs

COMPRESSION_LEVEL = 3


def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow filesystem and path."""
    if folder.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class MemberWriter:
    """Appends gzip members to a hidden temporary file, renamed to its content hash on publish.

    Failed tasks leave no visible output, and task retries are idempotent.
    """

    def __init__(self, folder: str):
        self._system, self._folder = resolve_filesystem(folder)
        self._system.create_dir(self._folder)
        self._draft = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._stream = self._system.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Write one gzip member and return its offset and length."""
        member = gzip.compress(content, COMPRESSION_LEVEL, mtime=0)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self, suffix: str) -> str:
        """Close the file, move it to its final path and return the file name."""
        self._stream.close()
        name = self._digest.hexdigest()[:32] + suffix
        self._system.move(self._draft, f"{self._folder}/{name}")
        return name


@contextmanager
def member_reader(folder: str) -> Iterator[Callable[[str, int, int], bytes]]:
    """Yield a function that reads and decompresses a member by file name, offset and length.

    The most recent file handle and member are cached, so sorted reads are the most efficient.
    """
    filesystem, path = resolve_filesystem(folder)
    with ExitStack() as open_files:

        @lru_cache(maxsize=1)
        def open_file(name: str):
            open_files.close()
            return open_files.enter_context(
                filesystem.open_input_file(f"{path}/{name}")
            )

        @lru_cache(maxsize=1)
        def read_member(name: str, offset: int, length: int) -> bytes:
            return gzip.decompress(open_file(name).read_at(length, offset))

        yield read_member
