"""A log of commits that tells readers which folders make up a set of tables.

Writers put their rows into folders of their own, which nobody reads yet, and then add one small numbered file that
names them. That file is the only step that readers see, and it works on object stores too, since nothing is renamed. A
writer that stops earlier leaves folders that no commit names; one that stops while it writes the file leaves half a
file, which readers pass over.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


class CommitLog:
    """Commits under one folder, oldest first."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        self._folder = self._jvm.org.apache.hadoop.fs.Path(folder)
        self._files = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self) -> list[str]:
        if not self._files.exists(self._folder):
            return []
        return sorted(f.getPath().getName() for f in self._files.listStatus(self._folder) if f.getPath().getName().endswith(".json"))

    def _text(self, name: str) -> str:
        stream = self._files.open(self._jvm.org.apache.hadoop.fs.Path(self._folder, name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def entries(self) -> list[dict]:
        """Every whole commit."""
        found = []
        for name in self._names():
            try:
                found.append(json.loads(self._text(name)))
            except json.JSONDecodeError:
                continue  # its writer stopped before the end of the file
        return found

    def add(self, entry: dict) -> None:
        """Commit ``entry``. If another writer took the next number in the meantime, this fails and changes nothing."""
        names = self._names()
        number = int(names[-1].removesuffix(".json")) + 1 if names else 1
        stream = self._files.create(self._jvm.org.apache.hadoop.fs.Path(self._folder, f"{number:012d}.json"), False)
        stream.write(bytearray(json.dumps(entry).encode()))
        stream.close()
