"""File operations that run inside Spark tasks, on batches of paths relative to a root URI.

Spark has no API to list empty files, read files named in a table, or copy, extract or delete
individual files, so these use Arrow filesystems. Each is idempotent and safe to retry after
executor loss. The module imports nothing from the package, so it can be shipped to executors.
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyarrow import fs

STAGING_FOLDER = ".staging"
_COPY_CHUNK_BYTES = 8 * 1024 * 1024
_HEAD_CHUNK_BYTES = 16 * 1024
_LINES_PER_BATCH = 20_000

Batches = Iterator[pa.RecordBatch]


class Folder:
    """A root directory whose files are accessed by relative path."""

    def __init__(self, uri: str):
        self._files, root = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
        self._prefix = root.rstrip("/") + "/"

    def entries(
        self, folder: str, kind: fs.FileType, deep: bool
    ) -> dict[str, fs.FileInfo]:
        """List the entries of type ``kind`` in ``folder``, recursively if ``deep`` is set."""
        listing = self._files.get_file_info(
            fs.FileSelector(self._prefix + folder, recursive=deep)
        )
        return {
            info.path[len(self._prefix) :]: info
            for info in listing
            if info.type == kind
        }

    def chunks(self, path: str, size: int) -> Iterator[bytes]:
        """Yield a file's contents in chunks of up to ``size`` bytes."""
        with self._files.open_input_stream(
            self._prefix + path, compression=None
        ) as stream:
            while chunk := stream.read(size):
                yield chunk

    def open(
        self, path: str, buffer_bytes: int = _HEAD_CHUNK_BYTES
    ) -> io.BufferedReader:
        """Open a file as a buffered, seekable binary reader."""
        return io.BufferedReader(
            self._files.open_input_file(self._prefix + path), buffer_bytes
        )

    def write(self, path: str, chunks: Iterable[bytes]) -> tuple[int, str]:
        """Write to a staging file, move it to ``path``, and return its size and SHA-256."""
        target = self._prefix + path
        staging_path = f"{self._prefix}{STAGING_FOLDER}/{uuid.uuid4().hex}"
        for file_path in (staging_path, target):
            self._files.create_dir(posixpath.dirname(file_path))
        size, digest = 0, hashlib.sha256()
        with self._files.open_output_stream(staging_path, compression=None) as stream:
            for chunk in chunks:
                size += stream.write(chunk)
                digest.update(chunk)
        self._files.move(staging_path, target)
        return size, digest.hexdigest()

    def create(self) -> None:
        """Create the root directory."""
        self._files.create_dir(self._prefix)


class ScratchFolder(Folder):
    """A newly created, randomly named directory. Only this folder type supports deleting files."""

    def __init__(self, parent_uri: str):
        self.name = f"landing_{uuid.uuid4().hex}"
        super().__init__(f"{parent_uri}/{self.name}")
        self.create()

    def remove(self, path: str) -> None:
        """Delete a file under the root, if it exists."""
        if ".." in path.split("/"):
            raise ValueError(f"{path!r} leads out of the working copy")
        with suppress(FileNotFoundError):
            self._files.delete_file(self._prefix + path)


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def list_files(root: Folder, folders: Batches) -> Batches:
    """Yield (path, size_bytes, modified_at) for the files under each (folder, deep) row."""
    for row in _rows(folders):
        listing = root.entries(row["folder"], fs.FileType.File, row["deep"])
        yield pa.record_batch(
            {
                "path": pa.array(list(listing), pa.string()),
                "size_bytes": pa.array(
                    [info.size for info in listing.values()], pa.int64()
                ),
                "modified_at": pa.array(
                    [i.mtime for i in listing.values()], pa.timestamp("us")
                ),
            }
        )


def _read_first_line(root: Folder, path: str) -> bytes | None:
    with root.open(path) as file:
        line = file.readline()
    return line.removesuffix(b"\n") if line else None


def read_first_lines(root: Folder, files: Batches) -> Batches:
    """Read only the first line of each ``path`` and append it as ``line``, null for empty files."""
    for batch in files:
        lines = [_read_first_line(root, path) for path in batch["path"].to_pylist()]
        yield batch.append_column("line", pa.array(lines, pa.binary()))


def find_bodies(root: Folder, skip: int, files: Batches) -> Batches:
    """Yield (path, start, size), the byte range following each file's first ``skip`` lines."""

    def get_body_range(path: str) -> dict:
        with root.open(path) as file:
            start = sum(len(file.readline()) for _ in range(skip))
            return {"path": path, "start": start, "size": file.seek(0, io.SEEK_END)}

    for batch in files:
        yield pa.RecordBatch.from_pylist(
            [get_body_range(path) for path in batch["path"].to_pylist()]
        )


def read_lines_in_range(file: io.BufferedReader, start: int, stop: int) -> list[bytes]:
    """Return the complete lines that begin in byte range ``[start, stop)``, without their LF."""
    if start:
        file.seek(start - 1)
        file.readline(stop - start + 1)
    if file.tell() >= stop:
        return []
    content = file.read(stop - file.tell() - 1) + file.readline()
    return content.removesuffix(b"\n").split(b"\n")


def read_ranges(root: Folder, ranges: Batches) -> Batches:
    """Yield (path, lines) batches of the lines that begin in each (path, start, stop) range."""
    for row in _rows(ranges):
        with root.open(row["path"]) as file:
            lines = read_lines_in_range(file, row["start"], row["stop"])
        for offset in range(0, len(lines), _LINES_PER_BATCH):
            chunk = pa.array(
                [lines[offset : offset + _LINES_PER_BATCH]], pa.list_(pa.binary())
            )
            yield pa.record_batch({"path": [row["path"]], "lines": chunk})


def _append_write_results(
    batch: pa.RecordBatch, results: list[tuple]
) -> pa.RecordBatch:
    sizes = pa.array([size for size, _ in results], pa.int64())
    digests = pa.array([digest for _, digest in results], pa.string())
    return batch.append_column("size_bytes", sizes).append_column("sha256", digests)


def copy_files(root: Folder, copies: Batches) -> Batches:
    """Copy each row's ``source``, if set, to its ``target`` and append (size_bytes, sha256)."""
    for batch in copies:
        results = [
            (
                root.write(target, root.chunks(source, _COPY_CHUNK_BYTES))
                if source
                else (None, None)
            )
            for source, target in zip(
                batch["source"].to_pylist(), batch["target"].to_pylist()
            )
        ]
        yield _append_write_results(batch, results)


def merge_files(root: Folder, charset: str, header: str, merges: Batches) -> Batches:
    """Merge the data lines of ``sources`` into ``target`` and append (size_bytes, sha256)."""

    def iter_merged_chunks(sources: list[str]) -> Iterator[bytes]:
        yield f"{header}\n".encode()
        for source in sources:
            with root.open(source, _COPY_CHUNK_BYTES) as file:
                file.readline()
                while lines := file.readlines(_COPY_CHUNK_BYTES):
                    stripped = (
                        line.removesuffix(b"\n").removesuffix(b"\r") for line in lines
                    )
                    decoded = (
                        line.decode(charset, "replace") for line in stripped if line
                    )
                    yield "".join(f"{text}\n" for text in decoded).encode()

    for batch in merges:
        results = [
            root.write(target, iter_merged_chunks(sources)) if sources else (None, None)
            for sources, target in zip(
                batch["sources"].to_pylist(), batch["target"].to_pylist()
            )
        ]
        yield _append_write_results(batch, results)


def write_files(root: ScratchFolder, files: Batches) -> Batches:
    """Write each (path, file_bytes) row to a file and yield the paths."""
    for batch in files:
        for path, content in zip(batch["path"].to_pylist(), batch["file_bytes"]):
            root.write(path, [content.as_py()])
        yield batch.select(["path"])


def remove_files(root: ScratchFolder, files: Batches) -> Batches:
    """Delete the file at each ``path`` and yield the paths."""
    for batch in files:
        for path in batch["path"].to_pylist():
            root.remove(path)
        yield batch
