"""Very large landed files, read by several tasks.

Spark can split a text file only at a separator, and a bundle may be one long
line. Every ``}`` ends a row here instead. Whether such a fragment starts inside a
string, and how deep in the document, follows from running totals over the
fragments before it. They are taken within each block of the file and carried from
block to block, so no task orders a whole file. The fragments of one entry are
then joined and wrapped as a small document of their own, which is parsed like any
other file.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from bundlelake.functions.fhir import parse, varr
from bundlelake.session import saved

BLOCK = ["file_path", "block"]
_TOKENS = re.compile(r'"(?:[^"\\]|\\.)*(?:"|$)|[\[\]{},:]', re.DOTALL)
_CLOSERS = {"{": "}", "[": "]"}


def last_opened(text: str, depth: int) -> tuple[str, str] | None:
    """How to open and close the last container that ``text`` opens directly below the top of the document.

    ``depth`` is the number of containers open before ``text``.
    """
    found = key = string = None
    for token in _TOKENS.findall(text):
        if token in _CLOSERS:
            if depth == 1:
                top = "{" if key else "["
                found = (f"{top}{key}:{token}" if key else top + token, _CLOSERS[token] + _CLOSERS[top])
            depth += 1
        elif token in "]}":
            depth -= 1
        elif depth == 1:
            key = string if token == ":" else None
            string = token
    return found


@F.pandas_udf(StructType([StructField("open", StringType()), StructField("close", StringType())]))
def _opened(texts: pd.Series, depths: pd.Series) -> pd.DataFrame:
    found = [last_opened(t, d) if t is not None else None for t, d in zip(texts, depths, strict=True)]
    return pd.DataFrame([f or (None, None) for f in found], columns=["open", "close"])


def fragments(spark: SparkSession, path: str, glob: str, larger_than: int) -> DataFrame:
    """The text before each ``}`` of files of more than ``larger_than`` bytes, in order of (block, n).

    ``odd`` is 1 if the fragment has an odd number of quotes. ``outside`` and ``inside`` tell by how
    much it changes the depth, its ``}`` included, if it starts outside or inside a string.
    """
    plain = F.regexp_replace("text", r"(?s)\\.", "")
    quotes = F.length(plain) - F.length(F.replace(plain, F.lit('"'), F.lit("")))

    def change(strings: str, closes: Column) -> Column:
        code = F.regexp_replace(plain, strings, "")
        return F.regexp_count(code, F.lit(r"[\[{]")) - F.regexp_count(code, F.lit(r"\]")) - closes.cast("int")

    return (spark.read.option("lineSep", "}").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
            .text(path).where(F.col("_metadata.file_size") > larger_than)
            .select("_metadata.file_path", "_metadata.file_size", F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("n"), F.col("value").alias("text"))
            .withColumn("odd", quotes % 2)
            .withColumn("outside", change(r'"[^"]*("|\z)', F.col("odd") == 0))
            .withColumn("inside", change(r'\A[^"]*("|\z)|"[^"]*("|\z)', F.col("odd") == 1)))


def with_earlier(rows: DataFrame, name: str, value: Column, total: Callable[[Column], Column],
                 both: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` with ``total`` of ``value`` over all earlier rows of the file as ``name``.

    ``both`` combines the total of earlier blocks with that of earlier rows in the block.
    """
    rows = saved(rows.withColumn("value", value), "large-files")
    in_block = Window.partitionBy(*BLOCK).orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(*BLOCK).agg(total(F.col("value")).alias("value"))
              .select(*BLOCK, total(F.col("value")).over(in_file).alias("carried")))
    return (rows.withColumn("within", total(F.col("value")).over(in_block)).join(blocks, BLOCK)
            .withColumn(name, both(F.col("carried"), F.col("within"))).drop("value", "carried", "within"))


def _sum_of_earlier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    return with_earlier(rows, name, value, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def _placed(parts: DataFrame) -> DataFrame:
    """Each fragment with its depth, and the number of the piece it belongs to.

    A piece ends where at most the document and one container in it are open.
    Files that end too early have ``whole`` false. What follows the end of a document
    is left out, as it is when a file is parsed whole.
    """
    numbers = parts.select(*BLOCK, "n", "file_size", "odd", "outside", "inside",
                           F.octet_length("text").alias("bytes"),
                           F.substring(F.regexp_replace("text", r"\A\s+|\s+\z", ""), 1, 2).alias("signs"))
    numbers = _sum_of_earlier(numbers, "quotes", F.col("odd")).withColumn("in_string", F.col("quotes") % 2 == 1)
    change = F.when(F.col("in_string"), F.col("inside")).otherwise(F.col("outside"))
    numbers = _sum_of_earlier(numbers.withColumn("change", change), "depth", F.col("change"))
    numbers = (numbers.withColumn("depth_after", F.col("depth") + F.col("change"))
               .withColumn("ends", ((F.col("quotes") + F.col("odd")) % 2 == 0) & (F.col("depth_after") <= 2)))
    numbers = _sum_of_earlier(numbers, "piece", F.col("ends").cast("int"))
    numbers = saved(numbers, "large-files")
    place = F.struct("block", "n")
    # The last fragment may be what follows the last brace. A byte order mark (3 bytes) isn't part of any text.
    open_end = (F.sum(F.col("bytes") + 1) - F.max("file_size")).isin(1, -2)
    files = (numbers.groupBy("file_path")
             .agg(open_end.alias("open_end"), F.min(F.struct(place, "signs")).alias("first"),
                  F.max(F.struct(place.alias("place"), "signs", "in_string", "depth")).alias("last"),
                  F.min(F.when(F.col("ends") & (F.col("depth_after") == 0), place)).alias("done"))
             .withColumn("done", F.when((F.col("done") < F.col("last.place")) | ~F.col("open_end"), F.col("done")))
             .withColumn("list", F.expr("open_end AND last.signs = ']' AND last.depth = 1 AND NOT last.in_string "
                                        "AND first.signs LIKE '[%'"))
             .select("file_path", "done", "last.place", (F.col("done").isNotNull() | F.col("list")).alias("whole")))
    return (numbers.join(files, "file_path")
            .where(~F.col("whole") | F.coalesce(place <= F.col("done"), place < F.col("place")))
            .select(*BLOCK, "n", "piece", "in_string", "depth", "depth_after", "whole"))


def entries_in_pieces(spark: SparkSession, path: str, glob: str = "*.json", larger_than: int = 0) -> DataFrame:
    """The entries of landed files of more than ``larger_than`` bytes, with the digits that parsing a small file keeps.

    Columns: file_path, pos, file_reason, entry (VARIANT). A file that isn't a JSON object or list of objects, or
    has no ``entry`` list, gives one row with its reason and no ``pos``, an empty list none. Compressed files aren't supported.
    If a document has several ``entry`` lists, their elements are numbered through.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parts = saved(fragments(spark, path, glob, larger_than), "large-files")
    placed = saved(_placed(parts), "large-files")
    broken = placed.where(~F.col("whole")).select("file_path").distinct()

    # Only fragments near the top of the document can open a container there.
    near_top = F.when(F.col("depth") <= 2, F.concat(F.when(F.col("in_string"), '"}').otherwise(""), "text"))
    place = F.struct("block", "n")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "n", "text"))), lambda p: p["text"]), "}")
    pieces = (placed.where("whole").join(parts.select(*BLOCK, "n", "text"), [*BLOCK, "n"])
              .withColumn("opened", _opened(near_top, F.col("depth")))
              .groupBy("file_path", "piece")
              .agg(F.max(place).alias("end"), F.concat(joined, F.lit("}")).alias("text"),
                   F.min_by("depth", place).alias("depth"), F.max_by("depth_after", place).alias("depth_after"),
                   F.max(F.when(F.col("opened.open").isNotNull(), F.struct("block", "n", "opened"))).alias("opened"))
              .select("file_path", "end.*", "piece", "text", "depth", "depth_after", "opened"))
    pieces = with_earlier(pieces, "around", F.col("opened"), F.max, lambda a, b: F.coalesce(b, a))

    start, end = F.col("around.opened.open"), F.coalesce("opened", "around")["opened"]["close"]
    separated = F.col("text").rlike(r"\A\s*(,(?!\s*[\]}])|[\]}])")
    document = F.concat(
        F.when(F.col("depth") == 2, start).when(F.col("depth") == 1, F.substring(start, 1, 1)).otherwise(""),
        F.when(F.col("depth") > 0, F.regexp_replace("text", r"\A\s*,", "")).otherwise(F.col("text")),
        F.when(F.col("depth_after") == 2, end).when(F.col("depth_after") == 1, F.substring(end, -1, 1)).otherwise(""))
    parsed = (pieces.withColumn("doc", F.when((F.col("piece") == 0) | ((F.col("depth") > 0) & separated), parse(document)))
              .select(*BLOCK, "n", F.col("doc").isNotNull().alias("valid"), varr("doc", "$.entry").alias("entries")))
    parsed = _sum_of_earlier(parsed, "first", F.coalesce(F.size("entries"), F.lit(0)))

    reason = (F.when(~F.bool_and("valid"), "malformed_json")
              .when(~F.bool_or(F.col("entries").isNotNull()), "no_entry"))
    files = saved(parsed.groupBy("file_path").agg(reason.alias("file_reason"))
                  .unionByName(broken.withColumn("file_reason", F.lit("malformed_json"))), "large-files")
    good = files.where("file_reason IS NULL").select("file_path")
    entries = (parsed.join(good, "file_path").select("file_path", "first", F.posexplode("entries").alias("i", "entry"))
               .select("file_path", (F.col("first") + F.col("i")).cast("int").alias("pos"),
                       F.lit(None).cast("string").alias("file_reason"), "entry"))
    return entries.unionByName(files.where("file_reason IS NOT NULL"), allowMissingColumns=True)
