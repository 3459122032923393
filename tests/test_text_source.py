"""Reading delivered text files gives the same line table a line reader would."""

from __future__ import annotations

import os

from reviewlens.sources.lines import read_text_lines


def _write(path: str, lines: list[str], trailing_newline: bool = True) -> list[tuple]:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "\n".join(lines) + ("\n" if trailing_newline else "")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(data)
    rows, offset = [], 0
    for line in lines:
        rows.append((line, offset))
        offset += len(line.encode("utf-8")) + 1
    return rows


def test_offsets_are_exact_across_blocks(spark, fresh_dir):
    # Made-up lines: multi-byte text, blank lines, a very long line, a trailing \r.
    lines_a = [f"id{i}^{i} Rue Émile Montréal^[Cafés]" for i in range(3000)]
    lines_a[10] = ""
    lines_a[500] = "x" * 20000
    lines_a[900] = "carriage^return\r"
    lines_b = ["only^line"]
    expected = {
        ("delivery/2025-01-01/a.txt", o, line) for line, o in _write(f"{fresh_dir}/delivery/2025-01-01/a.txt", lines_a)
    } | {
        ("delivery/2025-02-01/b.txt", o, line)
        for line, o in _write(f"{fresh_dir}/delivery/2025-02-01/b.txt", lines_b, trailing_newline=False)
    }
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_text_lines(spark, f"{fresh_dir}/delivery", root=fresh_dir)
        got = {(r.file, r.offset, r.line) for r in df.collect()}
        n_parts = (
            spark.read.option("recursiveFileLookup", "true").text(f"{fresh_dir}/delivery")
            .rdd.getNumPartitions()
        )
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert n_parts > 5  # the big file was read in many blocks
    assert got == expected
