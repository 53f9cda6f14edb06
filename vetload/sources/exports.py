"""Writers for report matrices.

A matrix has one row per centre and one column per period, so it is tiny whatever
the input size; each is written as a single file.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from vetload.functions.text import output_name_text

COUNT_SUFFIX = "_Contagem"
HOURS_SUFFIX = "_Horas"
OVERALL_COUNT_NAME = "Contagem_por_Periodo"
OVERALL_HOURS_NAME = "Horas_por_Periodo"
RUN_FOLDER_PREFIX = "relatorio_por_classificacao_"


class NameClashError(ValueError):
    """Two classes would be written under the same dataset name."""


def run_folder_name(run_time: dt.datetime | None = None) -> str:
    """``relatorio_por_classificacao_<YYYYmmdd_HHMMSS>`` for the run time."""
    return RUN_FOLDER_PREFIX + (run_time or dt.datetime.now()).strftime("%Y%m%d_%H%M%S")


def dataset_names(classes: list[str]) -> dict[str, tuple[str, str]]:
    """Count and hours dataset names for each class; a clash raises :class:`NameClashError`."""
    names: dict[str, tuple[str, str]] = {}
    owner: dict[str, str] = {}
    for label in classes:
        pair = (output_name_text(label, COUNT_SUFFIX), output_name_text(label, HOURS_SUFFIX))
        for n in pair:
            if n in owner and owner[n] != label:
                raise NameClashError(f"classes {owner[n]!r} and {label!r} both map to {n!r}")
            owner[n] = label
        names[label] = pair
    return names


def csv_names(classes: list[str], stamp: str) -> dict[str, tuple[str, str]]:
    """``<class>_contagem_<stamp>.csv`` and ``<class>_horas_<stamp>.csv`` for each class."""
    out: dict[str, tuple[str, str]] = {}
    seen: dict[str, str] = {}
    for label in classes:
        short = output_name_text(label, "")
        pair = (f"{short}_contagem_{stamp}.csv", f"{short}_horas_{stamp}.csv")
        for n in pair:
            if n in seen and seen[n] != label:
                raise NameClashError(f"classes {seen[n]!r} and {label!r} both map to {n!r}")
            seen[n] = label
        out[label] = pair
    return out


def read_matrix(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back a matrix written by :func:`write_matrix` (CSV cells come back as text)."""
    if fmt == "csv":
        return (spark.read.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
                .option("ignoreTrailingWhiteSpace", "false").csv(path))
    return spark.read.parquet(path)


def write_matrices(matrices: dict[str, DataFrame], run_dir: str, fmt: str = "parquet",
                   suffix: str = "", parallelism: int = 8) -> dict[str, str]:
    """Write several small matrices concurrently (one Spark job each, submitted from a
    thread pool so that their tasks share the cluster); return name -> path."""
    paths = {name: f"{run_dir.rstrip('/')}/{name}{suffix}" for name in matrices}
    if not matrices:
        return {}
    with ThreadPoolExecutor(max_workers=min(parallelism, len(matrices))) as pool:
        futures = [pool.submit(write_matrix, m, paths[name], fmt) for name, m in matrices.items()]
        for f in futures:
            f.result()
    return paths


def write_matrix(matrix: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write one matrix as a single Snappy Parquet file, or a CSV file with a header and
    no index column, into the folder ``path``."""
    # A matrix is a few dozen rows: one task sorts and writes it, with no range sampling.
    writer = matrix.coalesce(1).sortWithinPartitions(matrix.columns[0]).write.mode("errorifexists")
    if fmt == "csv":
        # Spark's CSV writer trims values unless told not to; centre codes keep their spaces.
        (writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").csv(path))
    elif fmt == "parquet":
        writer.option("compression", "snappy").parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path
