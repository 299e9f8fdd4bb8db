"""A store of materialized models: written tables in the shared checkpoint folder.

Models that many others read (staged panels, the share mart, ...) are written
once as Parquet and read back, as a warehouse materializes its staging tables.
Reading back turns a long lineage into a plain scan: plans stay small, a lost
executor recomputes nothing upstream, and builds over the same inputs with
the same code reuse the tables instead of recomputing them.

A model's folder is named by a fingerprint of the files of the tables it is made
from (path, size, modification time) and of the code that makes models. Changed
inputs or code so never read stale tables, and a change to one table rebuilds
only the models that depend on it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pricechain.session import checkpoint_dir

#: Marks a whole table. Spark's own marker can be switched off.
_DONE = "_DONE"

#: The parts of the library that make models.
_MODEL_CODE = ("functions", "operators", "sources", "plans/build.py")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table with data files is at `path`; success markers may be switched off."""
    fs, pattern = _hadoop_fs(spark, f"{path}/part-*")
    return bool(fs.globStatus(pattern))


def _input_signature(spark: SparkSession, root: str) -> list[str]:
    """(name, size, modification time) of every file under the input root."""
    fs, jpath = _hadoop_fs(spark, root)
    if not fs.exists(jpath):
        return [root]
    listing = fs.listFiles(jpath, True)
    entries = []
    while listing.hasNext():
        status = listing.next()
        entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return sorted(entries)


def files_version(spark: SparkSession, pattern: str) -> str:
    """Names the present state of all files that a glob finds: another one when a file is added, replaced or grown."""
    fs, jpath = _hadoop_fs(spark, pattern)
    entries = [entry for status in fs.globStatus(jpath) or [] for entry in _input_signature(spark, status.getPath().toString())]
    return hashlib.sha1("\n".join(sorted(entries)).encode("utf-8")).hexdigest()[:20]


@cache
def _code_signature() -> str:
    digest = hashlib.sha1()
    package = Path(__file__).resolve().parent.parent
    for part in _MODEL_CODE:
        for source in sorted((package / part).rglob("*.py")) or [package / part]:
            digest.update(source.read_bytes())
    return digest.hexdigest()


class ModelStore:
    """Materialized models, each under `<checkpoint dir>/models/<name>-<fingerprint>`.

    `inputs` has the path of each input table by its name, and `reads` the
    tables that a model depends on, by itself or through other models. A model
    that isn't in `reads` depends on all inputs. `variant` keeps builds apart
    that make other models from the same tables.
    """

    def __init__(self, spark: SparkSession, inputs: Mapping[str, str], reads: Mapping[str, Sequence[str]] | None = None,
                 variant: str = "", base: str | None = None):
        self.spark = spark
        self.reads = reads or {}
        self.variant = variant
        self.base = f"{(base or checkpoint_dir(spark)).rstrip('/')}/models"
        self._versions = {name: f"{path}|{files_version(spark, path)}" for name, path in inputs.items()}

    def folder(self, name: str) -> str:
        """Where the model `name` is kept for the present inputs."""
        versions = [self._versions[table] for table in sorted(self.reads.get(name, self._versions))]
        digest = hashlib.sha1("\n".join([_code_signature(), self.variant, *versions]).encode("utf-8"))
        return f"{self.base}/{name}-{digest.hexdigest()[:20]}"

    def materialize(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write the model `name` once (unless already written) and read it back.

        Each write goes to a fresh attempt folder and nothing is ever deleted:
        an attempt stopped half-way has no marker and is ignored, and readers
        take the first completed attempt.
        """
        folder = self.folder(name)
        done = self._completed(folder)
        if done is None:
            done = f"{folder}/attempt={uuid.uuid4().hex}"
            build().write.mode("errorifexists").parquet(done)
            fs, marker = _hadoop_fs(self.spark, f"{done}/{_DONE}")
            fs.create(marker).close()
        return self.spark.read.parquet(done)

    def _completed(self, folder: str) -> str | None:
        fs, pattern = _hadoop_fs(self.spark, f"{folder}/attempt=*/{_DONE}")
        found = fs.globStatus(pattern)
        if not found:
            return None
        return sorted(status.getPath().getParent().toString() for status in found)[0]
