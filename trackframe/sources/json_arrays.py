"""A writer of JSON array files, as a Spark data source.

Spark's own writer makes one JSON value for each line. This one makes files that are
one array each, of a bounded size, in the folder that each row names. Tasks write below
a folder of the run that readers pass over; only when all have succeeded do the files
move to their places, so a lost or repeated task leaves nothing behind.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    local = re.sub(r"^file:(//)?(?=/)", "", path)
    return (fs.LocalFileSystem(), local) if "://" not in local else fs.FileSystem.from_uri(local)


@dataclass
class Written(WriterCommitMessage):
    """The files of one task: where they are and where they belong."""

    moves: list[tuple[str, str]] = field(default_factory=list)


class ArrayWriter(DataSourceArrowWriter):
    def __init__(self, path: str, file_bytes: int):
        self.path, self.file_bytes, self.run = path, file_bytes, f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, root = file_system(self.path)
        task, done, out, folder, size = uuid.uuid4().hex[:16], Written(), None, None, 0
        for batch in iterator:
            for where, record in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if out is not None and (where != folder or size >= self.file_bytes):
                    out.write(b"\n]\n")
                    out.close()
                    out = None
                if out is None:
                    name = f"records-{task}-{len(done.moves):05d}.json"
                    hidden = posixpath.join(root, self.run, name)
                    files.create_dir(posixpath.dirname(hidden))
                    done.moves.append((hidden, posixpath.join(root, where, name)))
                    out, folder, size = files.open_output_stream(hidden), where, 0
                data = record.encode()
                out.write((b",\n" if size else b"[\n") + data)
                size += len(data) + 2
        if out is not None:
            out.write(b"\n]\n")
            out.close()
        return done

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, root = file_system(self.path)
        files.create_dir(root)
        for source, target in (move for m in messages if m is not None for move in m.moves):
            files.create_dir(posixpath.dirname(target))
            files.move(source, target)
        self._clear(files, root)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self._clear(*file_system(self.path))

    def _clear(self, files: fs.FileSystem, root: str) -> None:
        """Removes the run's own hidden folder."""
        folder = posixpath.join(root, self.run)
        if files.get_file_info(folder).type == fs.FileType.Directory:
            files.delete_dir(folder)


class JsonArrays(DataSource):
    """Writes rows of two texts, the folder below the path and the record."""

    @classmethod
    def name(cls) -> str:
        return "json_arrays"

    def writer(self, schema: StructType, overwrite: bool) -> ArrayWriter:
        if overwrite:
            raise ValueError("JSON array files are only added")
        return ArrayWriter(self.options["path"], int(self.options.get("fileBytes", 128 << 20)))


def write_json_arrays(df: DataFrame, path: str, folder: str, record: str, file_bytes: int = 128 << 20) -> None:
    """Writes the JSON texts of ``record`` as array files of about ``file_bytes``.

    Each goes to its ``folder`` below ``path``. Rows are dealt out by folder and record,
    so that small folders have few files and a large one is written by many tasks.
    """
    df.sparkSession.dataSource.register(JsonArrays)
    rows = df.select(F.col(folder).alias("folder"), F.col(record).alias("record"))
    dealt = rows.repartitionByRange("folder", F.xxhash64("record")).sortWithinPartitions("folder")
    dealt.write.format("json_arrays").mode("append").option("fileBytes", file_bytes).save(path)
