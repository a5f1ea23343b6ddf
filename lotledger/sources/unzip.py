"""Executor-side archive extraction. This module imports nothing from the rest of the package."""

import io
import lzma
import shutil
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

# Errors raised when an archive is truncated, corrupt, encrypted or uses unsupported compression.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Keep batches small: a Python worker holds several copies of each during input and output,
# and an executor runs one worker per core and step.
BATCH_BYTES = 2**20

ENTRY_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("position", pa.list_(pa.int32())),
        ("kind", pa.string()),
        ("content", pa.binary()),
        ("location", pa.string()),
        ("lines_before", pa.int64()),
    ]
)
FILE = "file"
ARCHIVE = "archive"
UNREADABLE = "unreadable"


class ArchiveEntry(NamedTuple):
    """A file, a file chunk, an archive, or a marker for an unreadable archive.

    An archive has either inline `content` or a storage `location`, and its `path` is the directory it extracts to.
    """

    path: str
    position: list[int]
    kind: str
    content: bytes | None = None
    location: str | None = None
    lines_before: int = 0


class ExtractionLimits(NamedTuple):
    """Memory limits for extraction. Above `entry_bytes`, files are chunked and archives are spilled to `scratch`."""

    scratch: str
    entry_bytes: int


class StorageError(Exception):
    """A file system failure. It does not imply a corrupt archive, so the task fails and is retried."""


class StoredFile(io.RawIOBase):
    """A file-like wrapper for a file of any size on a PyArrow-supported file system, opened by its Spark path."""

    def __init__(self, location: str, for_writing: bool = False):
        uri = quote(location.replace("s3a://", "s3://", 1), safe="/:@")
        fs, path = self._guarded(FileSystem.from_uri, uri)
        self._file = self._guarded(
            fs.open_output_stream if for_writing else fs.open_input_file, path
        )

    def readinto(self, buffer: memoryview) -> int:
        return self._guarded(self._file.readinto, buffer)

    def write(self, data: bytes) -> int:
        return self._guarded(self._file.write, data)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def tell(self) -> int:
        return self._file.tell()

    def seekable(self) -> bool:
        return self._file.seekable()

    def close(self) -> None:
        if hasattr(self, "_file"):
            self._guarded(self._file.close)
        super().close()

    @staticmethod
    def _guarded(action, *args):
        try:
            return action(*args)
        except (OSError, pa.ArrowException) as error:
            raise StorageError(str(error)) from error


def unpack_batches(
    batches: Iterator[pa.RecordBatch], nested: bool, limits: ExtractionLimits | None
) -> Iterator[pa.RecordBatch]:
    """Expand each archive row into its entries, passing through columns that are not in `ENTRY_SCHEMA`.

    Entries are yielded in size-bounded batches to avoid holding a fully extracted archive in memory.
    Corruption is therefore reported as an extra entry after those that were read successfully.
    """
    for batch in batches:
        passthrough_batch = batch.drop_columns(ENTRY_SCHEMA.names)
        entry_rows, size = [], 0
        for row_idx in range(batch.num_rows):
            for entry in _extract_archive(
                ArchiveEntry(
                    *(batch[name][row_idx].as_py() for name in ENTRY_SCHEMA.names)
                ),
                nested,
                limits,
            ):
                entry_rows.append((row_idx, *entry))
                size += len(entry.path) + len(entry.content or b"")
                if size >= BATCH_BYTES:
                    yield _to_record_batch(passthrough_batch, entry_rows)
                    entry_rows, size = [], 0
        if entry_rows:
            yield _to_record_batch(passthrough_batch, entry_rows)


def _extract_archive(
    root: ArchiveEntry, nested: bool, limits: ExtractionLimits | None
) -> Iterator[ArchiveEntry]:
    """Yield an archive's entries, descending into inner archives if `nested` is true.

    An explicit stack allows any nesting depth. It is keyed by size and checksum to detect cycles.
    """
    if root.kind != ARCHIVE:
        yield root
        return
    stack = {None: _members(root, limits)}
    try:
        while stack:
            fingerprint, entry = next(next(reversed(stack.values())), (None, None))
            if entry is None:
                stack.popitem()
            elif entry.kind != ARCHIVE or not nested:
                yield entry
            elif fingerprint in stack:
                raise zipfile.BadZipFile("The archive contains itself.")
            else:
                stack[fingerprint] = _members(entry, limits)
    except CORRUPT_ARCHIVE_ERRORS:
        yield ArchiveEntry(root.path, root.position, UNREADABLE)


def _members(
    parent: ArchiveEntry, limits: ExtractionLimits | None
) -> Iterator[tuple[tuple[int, int], ArchiveEntry]]:
    """Yield ((size, checksum), entry) pairs for an archive's direct members."""
    with ExitStack() as exit_stack:
        source = exit_stack.enter_context(
            StoredFile(parent.location)
            if parent.location
            else io.BytesIO(parent.content)
        )
        archive = exit_stack.enter_context(zipfile.ZipFile(source))
        for index, member in enumerate(archive.infolist()):
            if not member.is_dir():
                with archive.open(member) as stream:
                    member_limits = (
                        limits
                        if limits and member.file_size > limits.entry_bytes
                        else None
                    )
                    for entry in _read_member(
                        stream,
                        parent.path + member.filename,
                        [*parent.position, index],
                        member_limits,
                    ):
                        yield (member.file_size, member.CRC), entry


def _read_member(
    stream: BinaryIO, path: str, position: list[int], limits: ExtractionLimits | None
) -> Iterator[ArchiveEntry]:
    if not path.lower().endswith(".zip"):
        for lines_before, chunk in (
            _iter_line_chunks(stream, limits.entry_bytes)
            if limits
            else [(0, stream.read())]
        ):
            yield ArchiveEntry(path, position, FILE, chunk, lines_before=lines_before)
    elif limits:
        location = f"{limits.scratch}/{uuid.uuid4().hex}.zip"
        with StoredFile(location, for_writing=True) as spill_file:
            shutil.copyfileobj(stream, spill_file, limits.entry_bytes)
        yield ArchiveEntry(path[:-4] + "/", position, ARCHIVE, location=location)
    else:
        yield ArchiveEntry(path[:-4] + "/", position, ARCHIVE, stream.read())


def _iter_line_chunks(stream: BinaryIO, size: int) -> Iterator[tuple[int, bytes]]:
    """Split a stream at line boundaries, yielding (line offset, chunk) pairs. A CRLF is never split across chunks."""
    line_offset, buffer = 0, b""
    while block := stream.read(size):
        buffer += block
        split_idx = max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1
        if split_idx:
            chunk = buffer[:split_idx]
            buffer = buffer[split_idx:]
            yield line_offset, chunk
            line_offset += (
                chunk.count(b"\n") + chunk.count(b"\r") - chunk.count(b"\r\n")
            )
    if buffer:
        yield line_offset, buffer


def _to_record_batch(
    passthrough_batch: pa.RecordBatch, entry_rows: list[tuple]
) -> pa.RecordBatch:
    row_indices, *columns = zip(*entry_rows)
    batch = passthrough_batch.take(pa.array(row_indices))
    for field, values in zip(ENTRY_SCHEMA, columns):
        batch = batch.append_column(field, pa.array(values, field.type))
    return batch
