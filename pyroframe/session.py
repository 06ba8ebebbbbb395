"""Session-derived locations and small planning helpers shared by the jobs."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "pyroframe.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut long lineages (iterative clustering, streaming state) below this folder.
    It must be a location every executor can reach, so it is never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for the session")
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for written datasets and reports.

    ``pyroframe.output.dir`` when the session sets it, otherwise an ``outputs`` folder
    below the shared checkpoint folder.
    """
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_root(spark) + "/outputs"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's intermediate data."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for the few places that use Python file APIs on reports."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def side_by_side(spark: SparkSession, work: Callable, inputs: list, at_once: int = 4) -> list:
    """``work(*input)`` for each input, in order. Up to ``at_once`` run at a time, so that the jobs
    of one use the cores that those of another leave idle."""
    with ThreadPoolExecutor(at_once) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(work), *i) for i in inputs]]
