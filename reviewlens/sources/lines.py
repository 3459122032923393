"""Line tables: the raw records as a line reader sees them.

A line table has one row per line of a delivered text file: ``file`` (the
file's name), ``offset`` (byte offset of the line in that file, counted in
UTF-8 bytes with one byte per line end) and ``line`` (the text without its
end).  Every parser in this package starts from a line table, so the same
jobs run on lines stored as Parquet and on the original text files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from reviewlens.operators.joins import broadcast_if_small

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_line_table(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read a line table stored as Parquet (columns file, offset, line)."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(LINE_SCHEMA).parquet(*paths)


_BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("block_start", T.LongType()),
        T.StructField("in_block", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def _offsets_within_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Running byte position of each line inside its file block.

    A task reads the lines of a block in file order, so a running sum of the
    line sizes, carried across Arrow batches, is each line's distance from the
    first line of its block.
    """
    last_key = None
    carried = 0
    for pdf in batches:
        if pdf.empty:
            continue
        files = pdf["file"].to_numpy(dtype=object)
        blocks = pdf["block_start"].to_numpy(dtype=np.int64)
        sizes = pdf["n_bytes"].to_numpy(dtype=np.int64)
        starts = np.ones(len(pdf), dtype=bool)
        starts[1:] = (files[1:] != files[:-1]) | (blocks[1:] != blocks[:-1])
        group = np.cumsum(starts) - 1
        exclusive = np.cumsum(sizes) - sizes
        before = exclusive - exclusive[np.flatnonzero(starts)][group]
        if last_key == (files[0], blocks[0]):
            before[group == 0] += carried
        carried = int(before[-1] + sizes[-1])
        last_key = (files[-1], blocks[-1])
        yield pd.DataFrame(
            {
                "file": pdf["file"],
                "block_start": pdf["block_start"],
                "in_block": before,
                "line": pdf["line"],
            }
        )


def lines_with_offsets(
    raw: DataFrame,
    *,
    root: str | None = None,
    n_blocks: int | None = None,
    max_broadcast_blocks: int = 1_000_000,
) -> DataFrame:
    """Turn raw lines into a line table with exact byte offsets.

    ``raw`` has ``file``, ``block_start`` (the start of the file block the
    line was read from) and ``line``, in read order within each block, as a
    text scan gives them.  Each task numbers the bytes of the lines in its
    block (one pass, no shuffle); a small table with one row per block gives
    each block's starting byte in its file, and the two add up to the line's
    offset.  Every block of a file must be present, so pass whole files.
    ``root``, when given, is removed from the front of each file path, so
    names stay stable when the data moves.  ``n_blocks`` is an upper bound of
    the number of blocks; without one they are counted.
    """
    sized = raw.select(
        "file",
        "block_start",
        "line",
        (F.octet_length("line").cast("long") + F.lit(1)).alias("n_bytes"),
    )
    in_block = sized.mapInPandas(_offsets_within_block, _BLOCK_SCHEMA)

    block_sizes = sized.groupBy("file", "block_start").agg(F.sum("n_bytes").alias("block_bytes"))
    earlier = Window.partitionBy("file").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_base = block_sizes.select(
        "file",
        "block_start",
        F.coalesce(F.sum("block_bytes").over(earlier), F.lit(0)).alias("block_base"),
    )
    if n_blocks is None:
        block_base = broadcast_if_small(block_base, max_rows=max_broadcast_blocks)
    elif n_blocks <= max_broadcast_blocks:
        block_base = F.broadcast(block_base)
    lines = in_block.join(block_base, ["file", "block_start"]).select(
        "file", (F.col("block_base") + F.col("in_block")).alias("offset"), "line"
    )
    if root is not None:
        # File paths come back as URIs (file:/..., hdfs://host/...); drop the
        # scheme and the root so that only the name below the root is kept.
        prefix = root.rstrip("/")
        pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)?\Q" + prefix + r"\E/"
        lines = lines.withColumn("file", F.regexp_replace("file", pattern, ""))
    return lines


def text_scan_columns() -> list:
    """The columns ``lines_with_offsets`` needs, from a text scan's metadata."""
    return [
        # Paths come as URIs: only "%" sequences are encoded, "+" stands for itself.
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias(
            "file"
        ),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    ]


def _max_blocks(spark: SparkSession, scan: DataFrame) -> int:
    """Upper bound of the blocks of a text scan, from its file listing alone."""
    size = int(scan._jdf.queryExecution().analyzed().stats().sizeInBytes())
    conf = spark._jsparkSession.sessionState().conf()
    smallest = min(conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes())
    return len(scan.inputFiles()) + size // max(1, smallest)


def read_text_lines(
    spark: SparkSession,
    path: str | Sequence[str],
    *,
    root: str | None = None,
    max_broadcast_blocks: int = 1_000_000,
) -> DataFrame:
    """Read ``\\n``-separated text files into a line table with exact byte offsets.

    Files are split into blocks and read in parallel; see ``lines_with_offsets``.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(paths)
    )
    return lines_with_offsets(
        raw.select(*text_scan_columns()),
        root=root,
        n_blocks=_max_blocks(spark, raw),
        max_broadcast_blocks=max_broadcast_blocks,
    )
