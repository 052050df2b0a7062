"""Spark writer options for efficiently writing many small files to a locally mounted disk.

Without its native library, which PySpark does not ship, Hadoop spawns a ``chmod`` process for each
file and directory it creates. That takes several times as long as writing a small daily partition
and cannot be disabled, so the writer uses a custom local file system that sets the same permissions
with a system call.
"""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import threading
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

_CLASS_NAME = "wickwork.DiskFileSystem"
_JAVA_SOURCE = """
package wickwork;

import java.nio.file.Files;
import java.nio.file.attribute.PosixFilePermissions;
import org.apache.hadoop.fs.Path;
import org.apache.hadoop.fs.permission.FsPermission;

public class DiskFileSystem extends org.apache.hadoop.fs.RawLocalFileSystem {
    public void setPermission(Path path, FsPermission mode) throws java.io.IOException {
        if (Path.WINDOWS || mode.getStickyBit()) {
            super.setPermission(path, mode);
        } else {
            Files.setPosixFilePermissions(pathToFile(path).toPath(), PosixFilePermissions.fromString(mode.toString()));
        }
    }
}
"""
# Streaming queries write from separate threads, and Spark rejects a second JAR with the same name.
_BUILD_LOCK = threading.Lock()


def prepare_writer_options(spark: SparkSession) -> dict[str, str]:
    """Register the custom file system with the session and return the options that enable it for one write.

    No checksum files are written, and the commit renames directories instead of recreating them.
    """
    with _BUILD_LOCK:
        jar_uri = _build_jar(spark.sparkContext)
    spark.sql(f"ADD JAR '{jar_uri}'")
    return {
        "fs.file.impl": _CLASS_NAME,
        "fs.file.impl.disable.cache": "true",
        "mapreduce.fileoutputcommitter.algorithm.version": "1",
    }


@functools.lru_cache(maxsize=1)
def _build_jar(context: SparkContext) -> str:
    """Build the JAR with Spark's Janino compiler, add it to the driver's Hadoop class loader and return its URI."""
    jvm = context._jvm
    hadoop_conf = context._jsc.hadoopConfiguration()
    compiler = jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(_JAVA_SOURCE)
    jar_path = Path(tempfile.mkdtemp(prefix="wickwork-"), "wickwork-disk.jar")
    atexit.register(shutil.rmtree, jar_path.parent, ignore_errors=True)
    with zipfile.ZipFile(jar_path, "w") as archive:
        archive.writestr(
            f"{_CLASS_NAME.replace('.', '/')}.class",
            bytes(compiler.getBytecodes()[_CLASS_NAME]),
        )
    urls = context._gateway.new_array(jvm.java.net.URL, 1)
    urls[0] = jvm.java.net.URL(jar_path.as_uri())
    hadoop_conf.setClassLoader(
        jvm.java.net.URLClassLoader(urls, hadoop_conf.getClassLoader())
    )
    return jar_path.as_uri()
