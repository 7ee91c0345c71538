"""Shared working storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from closebook.sinks.folders import HadoopFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

PACKAGE_DIR = Path(__file__).parent

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. If none is set, use a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="closebook-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/closebook/{purpose}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output folder: ``output`` if given, otherwise a new shared folder for a one-off run."""
    if output is None:
        return new_shared_path(spark, "output")
    if not str(output).strip("/ "):
        raise ValueError("the output folder must be named")
    return str(output).rstrip("/")


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read the result back.

    This truncates lineage like ``checkpoint()``, and also gives downstream queries column pruning and
    accurate size statistics for join planning.
    """
    return _write_and_read(
        rows.sparkSession, rows, new_shared_path(rows.sparkSession, "step")
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so that Python workers can import it without installing it.

    Skipped if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if sc in _contexts_with_package or not PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = new_shared_path(spark, "code")
    name = f"closebook-{uuid.uuid4().hex}.zip"
    HadoopFolder(spark, folder).publish(name, buffer.getvalue())
    sc.addPyFile(f"{folder}/{name}")
    _contexts_with_package.add(sc)


class ScratchSpace:
    """Context manager for materializing temporary DataFrames.

    They are written to a dedicated folder, which is deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = HadoopFolder(spark, new_shared_path(spark, "scratch"))

    def materialize(self, rows: DataFrame) -> DataFrame:
        return _write_and_read(
            self._spark, rows, f"{self._folder.path}/{uuid.uuid4().hex}"
        )

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.files.delete(self._folder.location, True)
