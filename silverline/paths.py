"""Locations: the shared working folder and file-system checks.

Intermediate tables and load targets without an explicit location live
under the folder the cluster names in ``spark.checkpoint.dir``; that folder
is shared by all executors, so a lost executor never loses staged data.
When no checkpoint folder is configured, the session's table warehouse
(``spark.sql.warehouse.dir``, the cluster's shared table location) is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


STAGING = "_silverline_staging"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for staged tables: the checkpoint folder, else the warehouse."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{STAGING}"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing location under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and full folder name, however it was written."""
    fs, jpath = _fs(spark, path)
    return str(fs.makeQualified(jpath).toString()).rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """True when anything is stored at ``path``."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one visible (not ``_``/``.``-prefixed) file, at any depth."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return False
    if fs.isFile(jpath):
        return True
    it = fs.listFiles(jpath, True)
    root = str(jpath.toUri().getPath()).rstrip("/")
    while it.hasNext():
        p = str(it.next().getPath().toUri().getPath())
        rel = p[len(root):].strip("/").split("/")
        if not any(part.startswith(("_", ".")) for part in rel):
            return True
    return False


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (a commit marker); fails if it already exists."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder within its file system; one that has already moved is left as it is."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, destination)
    if fs.exists(src):
        if not fs.rename(src, dst):
            raise OSError(f"cannot move {source} to {destination}")
    elif not fs.exists(dst):
        raise FileNotFoundError(f"neither {source} nor {destination} exists")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file (a commit marker)."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself in the same run (a staging table)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
