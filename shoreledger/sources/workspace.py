"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shoreledger.sources.files import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session without separate executors may leave it unset. It gets a folder that goes when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = Folder(spark, tempfile.gettempdir()).make_temporary_folder(
            "shoreledger"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def generate_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for runs with no explicit output folder."""
    return posixpath.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a temporary subfolder of the shared folder, deleted on application exit."""
    return Folder(
        spark, Folder(spark, get_shared_folder(spark)).make_temporary_folder(prefix)
    )


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Checkpoint `df` immediately to avoid recomputation, preserving its partitioning and order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Materialize `df` as a temporary Parquet table, deleted on application exit.

    Unlike a checkpoint, a table gives Spark accurate size statistics. This lets small tables be broadcast and stops
    size estimates from compounding across loop iterations.
    """
    return written(df, create_scratch_folder(df.sparkSession, "staged") / "rows")


def written(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and return a DataFrame backed by the written files."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
