"""Find benchmark items in documents, also with other numbers, names or units.

Numbers, names and units become typed placeholders. Windows of the resulting
template words are hashed and joined with those of the benchmark. Where a
document has most of an item's windows, the values in the placeholders are
compared: each value of the item must stand for one value in the document, so a
question with other parameters counts and an unrelated text of the same form doesn't.

Names show only by their capital letter, so each window is also hashed with its
names as plain words regardless of case. This finds copies in other capitals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.storage import broadcast_if_small, read_table, saved

WINDOW_WORDS = 5
SIMILARITY = 0.8
# Written after a number, these are units of measure or money.
UNITS = ["mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "cl", "l", "s", "min", "h", "hour", "hours",
         "minute", "minutes", "second", "seconds", "day", "days", "week", "weeks", "month", "months",
         "year", "years", "inch", "inches", "foot", "feet", "mile", "miles", "meter", "meters", "litre",
         "litres", "gram", "grams", "pound", "pounds", "dollar", "dollars", "euro", "euros", "cent", "cents",
         "percent"]
_WINDOW_BYTES = 32


def plain_words(text: Column) -> Column:
    """The words and numbers of ``text`` with one space between them; null has none."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}]+", " "))


def template(plain: Column, names: bool = True) -> Column:
    """``plain`` in lower case, word for word, with placeholders for numbers, units and, if ``names``, capitalised names."""
    # Upper case first, as it has one form for letters like ß and ss.
    form = F.regexp_replace(plain, r"\p{Lu}\p{Ll}+", "<name>") if names else F.upper(plain)
    form = F.regexp_replace(form, r"[0-9]+", "<number>")
    return F.regexp_replace(F.lower(form), rf"<number>( ?)(?:{'|'.join(UNITS)})(?![^ ])", "<number>$1<unit>")


def template_windows(texts: DataFrame, key: str, size: int, step: int = 1, with_words: bool = False) -> DataFrame:
    """(``key``, ``at``, ``h``): place and hash of every ``step``-th window of ``size`` template words.

    A window with names has a second row, for its template without name
    placeholders. ``with_words`` adds the words in upper case and the template
    of the row, ``own`` and ``form``, and ``window``, the hash with name placeholders.
    """
    plain = texts.select(key, plain_words(F.col("text")).alias("plain"))
    words = plain.select(key, F.split(template(F.col("plain")), " ").alias("named"),
                         F.split(template(F.col("plain"), names=False), " ").alias("unnamed"),
                         *([F.split(F.upper("plain"), " ").alias("own")] if with_words else []))

    def window(at: Column) -> Column:
        def row(form: str) -> Column:
            h = {c: F.xxhash64(*[F.get(c, at + i) for i in range(size)]) for c in ("named", "unnamed")}
            more = [F.slice("own", at + 1, size).alias("own"), F.slice(form, at + 1, size).alias("form"),
                    h["named"].alias("window")] if with_words else []
            return F.struct(at.alias("at"), h[form].alias("h"), *more)

        return F.array_distinct(F.array(row("named"), row("unnamed")))

    places = F.when(F.size("named") >= size, F.sequence(F.lit(0), F.size("named") - size, F.lit(step)))
    return words.select(key, F.inline(F.flatten(F.transform(places, window))))


def successive_windows(windows: int, similarity: float) -> int:
    """How many successive windows a text has at least, if it has this share of an item's ``windows``.

    The missing windows cut the item's into at most one more run than there are missing ones.
    """
    missing = int(windows * (1 - similarity) + 1e-9)
    return -(-(windows - missing) // (missing + 1))


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                 similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``similarity``, ``other_values``.

    Takes ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored. ``similarity`` is the share of the
    item's distinct windows found in the document with consistent values;
    ``other_values`` tells whether any number, name or unit differs. Case makes
    no difference, but other names are recognised only if capitalised. A decimal
    point separates two numbers. Null and empty texts, and items with fewer
    words than a window, match nothing. Rows repeated under one id count once.
    Documents without an item are left out.
    """
    items = saved(template_windows(benchmark.where("item_id IS NOT NULL"), "item_id", size, with_words=True),
                  "benchmark-windows")
    totals = items.groupBy("item_id").agg(F.countDistinct("window").alias("total"), F.countDistinct("at").alias("windows"))
    keys = broadcast_if_small(items.select("item_id", "h").distinct(), _WINDOW_BYTES)
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")

    # A copy has some windows in succession, so one in as many of the document's windows finds it.
    sizes = [r.windows for r in totals.select("windows").distinct().collect()]
    step = min((successive_windows(n, similarity) for n in sizes), default=1)
    pairs = saved(template_windows(docs, "doc_id", size, step).join(keys, "h").select("doc_id", "item_id").distinct(),
                  "benchmark-candidates")

    # Only candidate documents are read again, now with the values in their placeholders.
    suspects = broadcast_if_small(pairs.select("doc_id").distinct(), _WINDOW_BYTES)
    mine = template_windows(docs.join(suspects, "doc_id"), "doc_id", size, with_words=True).drop("window")
    theirs = items.select("item_id", "h", "window", F.col("at").alias("item_at"), F.col("own").alias("item_own"))
    aligned = saved(mine.join(broadcast_if_small(theirs, 16 * _WINDOW_BYTES), "h").join(pairs, ["doc_id", "item_id"])
                    .withColumn("shift", F.col("at") - F.col("item_at")), "benchmark-matches")
    slots = F.filter(F.arrays_zip("form", "item_own", "own"), lambda s: s["form"].startswith("<"))
    copy = ["doc_id", "item_id", "shift"]
    values = (aligned.select(*copy, F.explode(slots).alias("s"))
              .groupBy(*copy, "s.form", "s.item_own")
              .agg(F.min("s.own").alias("least"), F.max("s.own").alias("most")))
    checked = values.groupBy(copy).agg(F.bool_or(F.col("least") != F.col("most")).alias("mixed"),
                                       F.bool_or(F.col("least") != F.col("item_own")).alias("other"))
    return (aligned.join(checked, copy, "left").where("mixed IS NULL OR NOT mixed")
            .groupBy("doc_id", "item_id")
            .agg(F.countDistinct("window").alias("n"), F.coalesce(F.bool_or("other"), F.lit(False)).alias("other_values"))
            .join(totals, "item_id").where(F.col("n") >= similarity * F.col("total"))
            .select("doc_id", "item_id", (F.col("n") / F.col("total")).alias("similarity"), "other_values"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item, all columns as they were.

    Rows are judged by their text, so those without a doc_id, or with one that
    other texts have too, are checked like any other.
    """
    digest = F.xxhash64("text")
    texts = docs.select(digest.alias("doc_id"), "text")
    found = saved(contaminated(texts, benchmark).select(F.col("doc_id").alias("dropped_text")).distinct(),
                  "benchmark-documents")
    found = broadcast_if_small(found, _WINDOW_BYTES)
    return docs.join(found, digest == found["dropped_text"], "left_anti")


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
