"""File and folder operations on the cluster's file system, through Spark's Hadoop FileSystem client."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_HADOOP_PATH = "org.apache.hadoop.fs.Path"
_MAX_CONCURRENT_MOVES = 8


@dataclass(frozen=True)
class Location:
    """A path or URI bound to a Spark session. ``location / "name"`` returns a child location."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        """The parent folder."""
        return Location(self.spark, self.path.rstrip("/").rpartition("/")[0] or ".")

    def absolute(self) -> Location:
        """Return this location as a fully qualified URI, usable by catalogs and other processes."""
        return Location(self.spark, self._files.makeQualified(self._handle).toString())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._handle)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._files.getFileStatus(self._handle).isDirectory()

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._handle)

    def written_before(self, epoch_seconds: float) -> bool:
        """Return whether this file exists and was last modified before the given time."""
        statuses = self._files.globStatus(self._handle) or ()
        return any(
            status.getModificationTime() < epoch_seconds * 1000 for status in statuses
        )

    def touch(self) -> None:
        """Set this file's modification time to now."""
        self._files.setTimes(self._handle, int(time.time() * 1000), -1)

    def files(self) -> Iterator[str]:
        """Recursively yield relative file paths under this folder, skipping hidden names as Spark does."""
        if self.exists():
            yield from self._files_below(self._handle)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern such as ``year=*/month=*``."""
        statuses = self._files.globStatus((self / pattern)._handle) or ()
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def count(self, pattern: str) -> int:
        """Count the paths matching a glob pattern."""
        return len(self._files.globStatus((self / pattern)._handle) or ())

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._handle).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_file = self.parent / f".{self.name}.{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._handle.getParent())
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def move_files(self, pattern: str, target: Location) -> None:
        """Move files matching a glob pattern into ``target``, which must not contain files with the same names."""

        def move_file(name: str) -> None:
            if not self._files.rename((self / name)._handle, (target / name)._handle):
                raise OSError(
                    f"could not move {name} from {self.path} to {target.path}"
                )

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(move_file, self.glob(pattern)))

    @contextmanager
    def claim(self) -> Iterator[bool]:
        """Hold an empty lock file at this path for the duration of the block; yield False if it is already held."""
        try:
            self._files.create(self._handle, False).close()
        except Py4JJavaError:
            if not self.exists():
                raise
        else:
            try:
                yield True
            finally:
                self._files.delete(self._handle, False)
            return
        yield False

    @contextmanager
    def scratch_folder(self) -> Iterator[Location]:
        """Yield a temporary subfolder that is deleted on success and retained if the block fails."""
        folder = self / uuid.uuid4().hex
        folder.make_folder()
        yield folder
        self._files.delete(folder._handle, True)

    def _files_below(self, folder: JavaObject) -> Iterator[str]:
        for status in self._files.listStatus(folder):
            entry = status.getPath()
            name = entry.getName()
            if name.startswith((".", "_")):
                continue
            if status.isDirectory():
                yield from (f"{name}/{subpath}" for subpath in self._files_below(entry))
            else:
                yield name

    @cached_property
    def _handle(self) -> JavaObject:
        return getattr(self.spark._jvm, _HADOOP_PATH)(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    A checkpoint directory is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="varve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Location(spark, path)


def allocate_workspace(spark: SparkSession) -> Location:
    """Return a unique location under the shared folder. Its name also serves as a catalog namespace."""
    return get_shared_folder(spark) / f"varve_{uuid.uuid4().hex[:16]}"
