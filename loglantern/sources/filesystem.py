"""Access small metadata files on any file system that Spark supports, using the session's credentials."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._location = self._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and host, as Spark resolves it."""
        return self._fs.makeQualified(self._location).toString()

    @property
    def mounted_path(self) -> str | None:
        """The OS path if the folder is on a local or mounted disk, otherwise ``None``."""
        uri = self._fs.makeQualified(self._location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._location, name)

    def names(self) -> list[str]:
        """Return the sorted names of the files and folders directly in this folder."""
        if not self._fs.exists(self._location):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each file directly in this folder, skipping those Spark treats as hidden."""
        statuses = self._fs.listStatus(self._location)
        return [
            status.getLen()
            for status in statuses
            if not status.getPath().getName().startswith(("_", "."))
        ]

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(content, indent=1).encode()))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} already exists")


class TemporaryFolder(Folder):
    """A new, randomly named folder under ``parent``. These are the only folders that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/loglantern-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._location)

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._fs.delete(self._location, True)


class CommitLog:
    """A log of versioned JSON entries under ``path``. The latest entry describes the folder's current state.

    Data is written to a new subfolder first and becomes visible only when an entry references it. A failed
    write therefore leaves the previous state intact, and nothing has to be overwritten.
    """

    FOLDER_NAME = "_commits"

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{str(path).rstrip('/')}/{self.FOLDER_NAME}")
        commit_files = [name for name in self._folder.names() if name.endswith(".json")]
        self._number = (
            int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        )
        self.latest: dict | None = (
            self._folder.read_json(commit_files[-1]) if commit_files else None
        )

    def add(self, entry: dict) -> None:
        """Append ``entry`` to the log. Fails if another writer has committed since this log was opened."""
        self._folder.publish_json(f"{self._number + 1:012d}.json", entry)
        self._number += 1
        self.latest = entry
