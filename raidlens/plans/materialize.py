"""Cutting lineage by writing intermediate tables to the shared folder.

Analysis plans are deep: every check repeats the canonical-report, roster
and fact subplans. Writing those shared tables once as Parquet under the
session's ``spark.checkpoint.dir`` and reading them back gives each check a
short plan over files, with column pruning and filter pushdown, and a lost
executor only costs the stage that reads them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import fields, replace
from typing import Callable, Iterable, TypeVar

from pyspark.sql import DataFrame

T = TypeVar("T")


#: Small tables written at the same time, so that the last tasks of one don't hold up the next.
SIDE_BY_SIDE = 4


def write_read(df: DataFrame, path: str, *by: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, in a folder per value of ``by``, and return a frame reading it back."""
    df.write.mode("overwrite").partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_fields(obj, root: str, skip: tuple[str, ...] = ()):
    """A copy of a dataclass of frames with every frame written under ``root``."""
    frames = {f.name: getattr(obj, f.name) for f in fields(obj) if f.name not in skip}
    frames = {name: df for name, df in frames.items() if isinstance(df, DataFrame)}
    read = side_by_side(lambda name: write_read(frames[name], f"{root}/{name}"), frames)
    return replace(obj, **dict(zip(frames, read)))


def side_by_side(job: Callable[[str], T], names: Iterable[str]) -> list[T]:
    """Run ``job`` for each name, several at a time; the first failure is raised once those begun have ended."""
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        return list(pool.map(job, names))
