"""Directory listings and small JSON metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Minimal wrapper around the Hadoop FileSystem API. Paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        hadoop = jvm.org.apache.hadoop
        self._path = hadoop.fs.Path
        self._paths_of = hadoop.fs.FileUtil.stat2Paths
        self._as_sequence = jvm.scala.Predef.genericWrapArray
        self._read_text = jvm.org.apache.commons.io.IOUtils.toString
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = root.rstrip("/")

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._resolve(name))

    def names(self, directory: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        path = self._resolve(directory)
        if not self._fs.exists(path):
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
        listing = self._as_sequence(self._paths_of(self._fs.listStatus(path))).mkString(
            "\n"
        )
        names = (line.rpartition("/")[2] for line in listing.splitlines())
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_note(self, name: str) -> Any:
        """Parse a JSON metadata file, or return None if it does not exist."""
        path = self._resolve(name)
        if not self._fs.exists(path):
            return None
        with closing(self._fs.open(path)) as stream:
            return json.loads(self._read_text(stream, "UTF-8"))

    def write_note(self, name: str, content: Any) -> None:
        """Atomically create a JSON metadata file, raising ``FileExistsError`` if it already exists."""
        path = self._resolve(name)
        if self._fs.exists(path):
            raise FileExistsError(f"{self.root}/{name}")
        temp_path = self._path(path.getParent(), f".draft-{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(content).encode())
        if not self._fs.rename(temp_path, path):
            raise OSError(f"Could not create {self.root}/{name}")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target already exists."""
        target_path = self._resolve(new_name)
        if self._fs.exists(target_path):
            raise FileExistsError(f"{self.root}/{new_name}")
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._resolve(name), target_path):
            raise OSError(f"Could not rename {self.root}/{name} to {new_name}")

    def _resolve(self, name: str):
        return self._path(f"{self.root}/{name}")
