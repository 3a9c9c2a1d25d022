"""Export files that are one JSON array each, read by many tasks however large they are.

Strict JSON has no line breaks inside strings, so every line of a file can be looked at on
its own: what it adds to the bracket depth, summed over the lines before it, tells how deep
a line starts. Lines that reach the array's own level are cut at its commas, everything else
belongs whole to one element. The pieces of an element are then put together again, so no
task holds more than an element and the lines it is cut from.

A delivery may mix such files with files of one record a line; :func:`records` reads both.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sequence import sums_before
from tillroll.session import shared_dir
from tillroll.sources.delivery import clean_record, get, is_blank, parse_one, parsed_once, spread, with_status

LINES_PER_TASK = 10_000

_CUT = "pieces array<string>, commas int, arrays int, stray boolean"


def _brackets(line: Column) -> tuple[Column, Column]:
    """Opening and closing brackets of a line, outside strings."""
    bare = F.regexp_replace(F.regexp_replace(line, r"\\.", ""), '"[^"]*"', "")
    count = lambda pair: F.length(bare) - F.length(F.translate(bare, pair, ""))
    return count("[{"), count("]}")


def _cut_lines():
    """UDF: the parts of a line that belong to different elements of the file's array.

    Takes a line and the depth it starts at. Gives one piece more than there are commas at
    depth 1, how many top-level arrays open, and whether anything else stands outside them.
    """

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        import re

        tokens = re.compile(r'"(?:[^"\\]|\\.)*"|[][{},]').finditer
        space = " \t\r\n"

        def cut(line, depth):
            pieces, start, commas, arrays, stray = [], 0, 0, 0, depth < 0
            for token in tokens(line):
                mark, at = token[0], token.start()
                if mark in "[{":
                    if depth == 0:
                        stray = stray or mark == "{" or bool(line[start:at].strip(space))
                        arrays, start = arrays + 1, at + 1
                    depth += 1
                elif mark in "]}":
                    depth -= 1
                    if depth == 0:
                        pieces.append(line[start:at])
                        stray, start = stray or mark == "}", at + 1
                    stray = stray or depth < 0
                elif mark == "," and depth == 1:
                    pieces.append(line[start:at])
                    commas, start = commas + 1, at + 1
            if depth > 0:
                pieces.append(line[start:])
            else:
                stray = stray or bool(line[start:].strip(space))
            return pieces, commas, arrays, stray

        for lines, depths in batches:
            rows = [(None,) * 4 if d != d or t is None else cut(t, int(d)) for t, d in zip(lines, depths)]
            yield pd.DataFrame(rows, columns=["pieces", "commas", "arrays", "stray"])

    return F.pandas_udf(run, _CUT)


def _cut_files(lines: DataFrame, lines_per_task: int) -> DataFrame:
    """Every line with its pieces and what it says about its file."""
    opened, closed = _brackets(F.col("line"))
    counted = spread(lines).select(
        "file_name", "line_no", "collection", "line", opened.alias("_opened"), closed.alias("_closed")
    ).withColumn("_net", F.col("_opened") - F.col("_closed"))
    placed = sums_before(counted, "file_name", "line_no", {"_depth": "_net"}, lines_per_task)
    deep = F.col("_depth") - F.col("_closed") > 1
    asked = placed.withColumn("_c", _cut_lines()(F.when(~deep, F.col("line")), F.when(~deep, F.col("_depth"))))
    zero, record = F.lit(0), (~is_blank("line")).cast("int")
    return asked.select(
        "file_name", "line_no", "collection", "line", "_net",
        F.when(deep, F.array("line")).otherwise(F.col("_c.pieces")).alias("_pieces"),
        F.coalesce("_c.commas", zero).alias("_commas"), F.coalesce("_c.arrays", zero).alias("_arrays"),
        F.coalesce("_c.stray", F.lit(False)).alias("_stray"), record.alias("_record"),
    )


def _elements(numbered: DataFrame, kind: str) -> DataFrame:
    """Elements of the files that are one array each: ``file_name, collection, element_no, record, doc``.

    ``doc`` is NULL for elements that are no JSON value of the given kind.
    """
    pieces = numbered.select(
        "file_name", "collection", "line_no", "_before", F.posexplode("_pieces").alias("_i", "_piece")
    ).filter(F.col("_piece").rlike(r"[^ \t\r\n]"))
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "_piece")))
    texts = pieces.groupBy("file_name", "collection", (F.col("_before") + F.col("_i")).alias("element_no")).agg(
        F.array_join(F.transform(in_order, lambda s: s["_piece"]), "\n").alias("record")
    )
    return texts.withColumn("doc", parsed_once(parse_one(F.trim("record"), kind)))


def _split(lines: DataFrame, lines_per_task: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Numbered lines, array elements and one row per file with ``is_array``.

    All are written to the checkpoint folder once, since the verdict on a file needs all its
    elements and decides what becomes of them.
    """
    shared_dir(lines.sparkSession)
    cut = _cut_files(lines, lines_per_task).checkpoint()
    numbered = sums_before(
        cut, "file_name", "line_no", {"_before": "_commas", "_records_before": "_record"}, lines_per_task
    )
    shape = cut.groupBy("file_name").agg(
        ((F.sum("_net") == 0) & (F.sum("_arrays") == 1) & ~F.bool_or("_stray")).alias("_one_array"),
        F.sum("_commas").alias("_commas"),
    )
    arrays = shape.filter("_one_array").select("file_name")
    elements = _elements(numbered.join(arrays, "file_name", "left_semi"), "").checkpoint()
    found = elements.groupBy("file_name").agg(
        F.count("*").alias("_found"), F.count_if(F.col("doc").isNull()).alias("_broken")
    )
    zero = F.lit(0)
    # One value more than commas, or nothing at all between the brackets.
    complete = (F.coalesce("_found", zero) == F.col("_commas") + 1) | (
        F.col("_found").isNull() & (F.col("_commas") == 0)
    )
    files = shape.join(found, "file_name", "left").select(
        "file_name", (F.col("_one_array") & complete & (F.coalesce("_broken", zero) == 0)).alias("is_array")
    )
    return numbered, elements, files


def scan_json_array(lines: DataFrame, lines_per_task: int = LINES_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """Elements of files that are one strict JSON array, and the files that are not.

    Returns ``(elements, rejected)``: elements as ``file_name, element_no, record_id``;
    rejected files as ``file_name``. A file is read whole or not at all.
    """
    _, elements, files = _split(lines, lines_per_task)
    kept = elements.join(files.filter("is_array"), "file_name", "left_semi")
    found = kept.select(
        "file_name", F.col("element_no").cast("long").alias("element_no"),
        get(F.col("doc"), "_id.$oid").alias("record_id"),
    )
    return found, files.filter(~F.col("is_array")).select("file_name")


def records(lines: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Every record of a delivery, however its files are framed.

    ``file_name, collection, line_no, record, doc, status, record_id``, where ``line_no``
    counts the records of a file from 1. In a file that is one JSON array the elements are
    the records, in any other every line that is neither blank nor a lone bracket.
    """
    numbered, elements, files = _split(lines, lines_per_task)
    arrays = files.filter("is_array")
    doc = F.col("doc")
    of_arrays = elements.join(arrays, "file_name", "left_semi").select(
        "file_name", "collection", (F.col("element_no") + 1).cast("long").alias("line_no"),
        F.trim("record").alias("record"),
        F.when(F.schema_of_variant(doc).startswith("OBJECT"), doc).alias("doc"),
    )
    by_line = numbered.filter("_record = 1").join(arrays, "file_name", "left_anti").select(
        "file_name", "collection", (F.col("_records_before") + 1).cast("long").alias("line_no"),
        clean_record("line").alias("record"),
    ).withColumn("doc", parsed_once(parse_one(F.col("record"))))
    return with_status(of_arrays.unionByName(by_line))
