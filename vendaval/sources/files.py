"""Marker and metadata files on any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession

# Folders created by this process. Only these may be moved or deleted.
_own_folders: set[str] = set()


class SharedPath:
    """A path resolved through the session's Hadoop configuration (HDFS, object store or local)."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = self._hadoop("Path")(location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves to the same location for every reader."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return getattr(self._spark._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write to a temp file and rename it, so no partial write is visible even after a crash."""
        file_system = self._file_system
        if file_system.getUri().getScheme() == "file":
            # Skip the local checksum file, which cannot be updated atomically with the data.
            file_system = file_system.getRawFileSystem()
        temp_path = self._hadoop("Path")(
            self._path.getParent(), f".draft-{uuid4().hex}"
        )
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, self._path):
            self._rename_over(temp_path)

    def make_own_folder(self) -> None:
        """Create a folder that this process owns and may delete. It must not exist yet."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._file_system.mkdirs(self._path)
        _own_folders.add(self.qualified())

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted when the application exits. It must not exist yet."""
        self.make_own_folder()
        self._file_system.deleteOnExit(self._path)

    def remove_if_own(self) -> None:
        """Delete the folder only if this process created it."""
        if (folder := self.qualified()) in _own_folders:
            _own_folders.remove(folder)
            self._file_system.delete(self._path, True)

    def move_out(self, name: str, target: "SharedPath") -> None:
        """Move an owned subfolder to a new owned `target`; if missing, create `target` empty."""
        source = self._hadoop("Path")(self._path, name)
        if self.qualified() not in _own_folders or target.exists():
            raise PermissionError(
                f"{source.toString()} cannot become {target.qualified()}"
            )
        if not self._file_system.exists(source):
            target.make_own_folder()
            return
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(source, target._path):
            raise OSError(f"Could not move {source.toString()} to {target.qualified()}")
        _own_folders.add(target.qualified())

    def _rename_over(self, temp_path: object) -> None:
        """Rename via FileContext, which HDFS and object stores require to overwrite a file."""
        rename_enum = self._hadoop("Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("FileContext").getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        file_context.rename(temp_path, self._path, options)

    def _hadoop(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")


def claim_subfolder(spark: SparkSession, folder: str, name: str) -> str:
    """Reserve `<folder>/<name>` for output that later writes will overwrite, and return its path.

    Raises FileExistsError if the path exists without this library's ownership marker.
    """
    path = f"{folder}/{name}"
    marker = SharedPath(spark, f"{folder}/_claimed/{name}")
    if not marker.exists():
        if SharedPath(spark, path).exists():
            raise FileExistsError(
                f"{path} was not written by this library and is left alone"
            )
        marker.write_text("")
    return path


def escape_glob_path(file_path: str) -> str:
    """Return a glob matching exactly one file, for readers that accept only folders or globs."""
    return re.sub(r"[^/]+$", r"{\g<0>}", file_path)
