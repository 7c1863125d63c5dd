"""Folder access through the Hadoop FileSystem API: HDFS, an object store or a local disk."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder that holds a few subfolders or small JSON documents."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self._files.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_json(self, name: str) -> Any:
        """Read and parse the named JSON file."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document: Any) -> None:
        """Serialize a document as JSON and write it with :meth:`create`."""
        self.create(name, json.dumps(document, ensure_ascii=False).encode())

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Fails if it already exists."""
        target = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"another job has just written {target.toString()}")


class TemporaryFolder(Folder):
    """A uniquely named folder that is created immediately and deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/formbook-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder now rather than on exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


class VersionLog:
    """A log of numbered manifests in ``<folder>/versions``. Adding one commits a new version."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, f"{folder}/versions")

    def latest(self) -> dict | None:
        """Return the latest manifest, including its ``version`` number, or None if there is none."""
        names = self._folder.names()
        return self._folder.read_json(names[-1]) if names else None

    def publish(self, manifest: dict, after: dict | None) -> dict:
        """Commit the version following ``after``. Fails if another job has already committed it."""
        manifest = {**manifest, "version": after["version"] + 1 if after else 1}
        self._folder.create_json(f"{manifest['version']:010d}.json", manifest)
        return manifest
