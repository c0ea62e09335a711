"""Rearrange documents for fill-in-the-middle training.

A text is cut at two random borders between units (words of the letters A-Z and
a-z, and all other characters one by one), and its middle part moves to the end.

The borders are found in a wavelet matrix over the classes of the bytes: a unit
begins at each sign and at each first letter of a word, so the ranks of these two
classes add up to the number of units before any place. Bisection on that number
finds a border, and the rank of the bytes that continue a character turns its
place into characters. All texts of a batch share one matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.storage import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

# Classes of UTF-8 bytes.
SIGN, FIRST_LETTER, LATER_LETTER, CONTINUATION = range(4)
_MATRIX_BYTES = 8 << 20  # texts are gathered up to this size; a longer one has its own matrix


class BitVector:
    """Bits with the number of ones before each 64th."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self._words.view(np.uint8)[:len(packed)] = packed
        self._before = np.zeros(len(self._words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self._words), out=self._before[1:])
        self.ones = int(self._before[-1])

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Number of ones before each of ``places``."""
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & below)


class WaveletMatrix:
    """Answers how often a code occurs before a place; codes have two bits."""

    def __init__(self, codes: np.ndarray):
        self._size, self._levels = len(codes), []
        for level in (1, 0):
            ones = (codes >> level & 1).astype(bool)
            self._levels.append((level, BitVector(ones)))
            codes = np.concatenate((codes[~ones], codes[ones]))

    def rank(self, code: int, places: np.ndarray) -> np.ndarray:
        """Number of codes equal to ``code`` before each of ``places``."""
        first = np.zeros(1, np.int64)
        for level, bits in self._levels:
            if code >> level & 1:
                zeros = self._size - bits.ones
                first, places = zeros + bits.rank(first), zeros + bits.rank(places)
            else:
                first, places = first - bits.rank(first), places - bits.rank(places)
        return places - first


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each byte of texts that begin at ``starts``."""
    letter = ((data | 32) - np.uint8(97)) < 26
    follows = np.zeros(len(data), bool)
    follows[1:] = letter[:-1]
    follows[starts[starts < len(data)]] = False
    classes = np.where(letter, np.where(follows, LATER_LETTER, FIRST_LETTER), SIGN)
    classes[(data & 0xC0) == 0x80] = CONTINUATION
    return classes.astype(np.uint8)


def cut_texts(texts: list[bytes], first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Number of units of each text, and the characters before its two cuts.

    ``first`` and ``second`` are random integers; modulo the units plus one they
    say how many units are before each cut.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    matrix = WaveletMatrix(byte_classes(data, starts))

    def units(places: np.ndarray) -> np.ndarray:
        return matrix.rank(SIGN, places) + matrix.rank(FIRST_LETTER, places)

    before = units(starts)
    n = units(ends) - before

    def characters(wanted: np.ndarray) -> np.ndarray:
        """Characters of each text before the end of its first ``wanted`` units."""
        low, high = starts.copy(), ends.copy()  # the last place with at most that many units before it
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = units(middle) - before <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low - starts - (matrix.rank(CONTINUATION, low) - matrix.rank(CONTINUATION, starts))

    a, b = first % (n + 1), second % (n + 1)
    return n, characters(np.minimum(a, b)), characters(np.maximum(a, b))


def _cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    def groups() -> Iterator[slice]:
        at = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > _MATRIX_BYTES:
                yield slice(at, i)
                at, size = i, 0
            size += len(text)
        yield slice(at, len(texts))

    parts = [cut_texts(texts[g].tolist(), first[g].to_numpy(), second[g].to_numpy()) for g in groups() if g.stop > g.start]
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] or [np.empty(0, np.int64)] * 3
    return pd.DataFrame(dict(zip(("n", "first", "second"), columns, strict=True)))


def fill_in_middle(docs: DataFrame, seed: int = 1, rearranged_percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """Move the middle of documents behind their suffix.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns for each
    row ``doc_id``, its number of units ``n``, ``form``, ``prefix_chars``,
    ``middle_chars`` and the new text ``output``:

    * ``psm``: prefix, suffix and middle, each behind its mark;
    * ``spm``: suffix, prefix and middle, for ``spm_percent`` of the rearranged texts;
    * ``plain``: the text as it was, without character counts. This holds for all
      but ``rearranged_percent`` of the texts, for empty ones and for texts that
      contain a mark.

    Form and cuts depend only on ``seed`` and ``doc_id``, so rows repeated under
    one doc_id, and all rows without one, are drawn alike. Null texts count as
    empty. An empty table gives an empty result.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draws = F.sha2(key, 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring("draws", 8 * i + 1, 8), 16, 10).cast("long")

    cuts = F.pandas_udf(_cuts, "n long, first long, second long")
    text = F.col("text")
    plain = ((text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
             | (draw(2) % 100 >= rearranged_percent))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), draws.alias("draws"))
            .select("doc_id", "text",
                    F.when(plain, PLAIN).when(draw(3) % 100 < spm_percent, SPM).otherwise(PSM).alias("form"),
                    cuts(text.cast("binary"), draw(0), draw(1)).alias("cut")))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, second + 1, F.char_length(text)))
    moved = F.col("form") != PLAIN
    return rows.select(
        "doc_id", "cut.n", "form",
        F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == PSM, F.concat(prefix, suffix, middle))
        .when(F.col("form") == SPM, F.concat(suffix, prefix, middle)).otherwise(text).alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == PSM, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SPM, F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearranged_documents(spark, folder: str) -> DataFrame:
    """How each document is rearranged, with digests of the new text and of the text restored from it."""
    return (fill_in_middle(read_table(spark, folder, "documents"))
            .withColumn("output_sha256", F.sha2("output", 256))
            .withColumn("restored_sha256", F.sha2(restored_text(F.col("output"), F.col("form")), 256))
            .drop("output"))
