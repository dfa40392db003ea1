"""File-system access for small metadata files and named outputs (local paths or URIs)."""

from __future__ import annotations


def qualified(spark, path: str) -> str:
    """The path with its scheme; one without any is on the cluster's default file system."""
    if ":" in path.split("/")[0]:
        return path
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


def stored_bytes(spark, files: list[str]) -> int:
    """Total size of some files, given as ``DataFrame.inputFiles`` names them."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)) for f in files]
    return sum(p.getFileSystem(conf).getFileStatus(p).getLen() for p in paths)


def filesystem(path: str):
    """(Arrow file system, path inside it) for a local path, ``file:`` URI or object-store URI."""
    from pyarrow import fs

    if path.startswith("file:"):
        local = "/" + path[len("file:"):].lstrip("/")
        return fs.LocalFileSystem(), local
    if "://" in path:
        path = path.replace("s3a://", "s3://", 1)  # the scheme of Spark's own S3 file system
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path
