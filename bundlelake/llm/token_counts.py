"""Count word pieces by greedy longest match in linear time.

The vocabulary becomes a trie with failure links. A node also knows how many
pieces are complete when the match fails there, so a word is counted in one pass
over its bytes, without going back and without building the pieces.
"""

from __future__ import annotations

import base64
import os
from collections import deque

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.llm.storage import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
# Words with the space before them, numbers, signs and remaining white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED = 1 << 19


class PieceCounter(dict):
    """Number of pieces of each word; words are counted once and then remembered."""

    def __init__(self, pieces: list[bytes]):
        """``pieces`` must include all single bytes that words can have."""
        super().__init__()
        self._next: list[dict[int, int]] = [{}]
        whole = {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self._next[node]:
                    self._next[node][byte] = len(self._next)
                    self._next.append({})
                node = self._next[node][byte]
                whole.setdefault(node, False)
            whole[node] = bool(piece)
        if not all(whole[node] for node in self._next[0].values()):
            raise ValueError("the pieces must include each first byte alone")
        self._link, self._popped = [0] * len(self._next), [0] * len(self._next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self._next[parent].items():
                queue.append(node)
                if whole[node]:
                    self._popped[node] = 1
                else:
                    self._popped[node], self._link[node] = self._step(parent, byte)

    def _step(self, node: int, byte: int) -> tuple[int, int]:
        """Pieces completed, and the node reached, when ``byte`` follows the failing ``node``."""
        done = self._popped[node]
        node = self._link[node]
        while byte not in self._next[node]:
            if not node:
                raise ValueError(f"no piece for byte {byte}")
            done += self._popped[node]
            node = self._link[node]
        return done, self._next[node][byte]

    def __missing__(self, word: str) -> int:
        node = count = 0
        for byte in word.encode("utf-8", "surrogatepass"):
            after = self._next[node].get(byte)
            if after is None:
                done, after = self._step(node, byte)
                count += done
            node = after
        while node:
            count += self._popped[node]
            node = self._link[node]
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = count
        return count


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a vocabulary file with a Base64 piece and its rank on each line."""
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


def count_pieces(docs: DataFrame, vocabulary: str, words: str = WORDS) -> DataFrame:
    """(``doc_id``, ``n_words``, ``n_tokens``) for each row of ``docs``.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are the
    matches of the pattern ``words``. Null and empty texts have none.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(read_pieces(vocabulary)))

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        pieces, pattern, rows = counter.value, regex.compile(words), []
        for text in texts:
            found = tokens = 0
            for match in pattern.finditer(text or ""):
                found += 1
                tokens += pieces[match.group()]
            rows.append((found, tokens))
        return pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return docs.select("doc_id", count("text").alias("n")).select("doc_id", "n.n_words", "n.n_tokens")


def document_token_counts(spark, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The number of tokens of every document; the vocabulary comes from TOKENIZER_DIR by default."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_pieces(read_table(spark, folder, "documents"), path)
