"""Token counts of texts for a byte-level BPE tokenizer.

Byte-level BPE never merges across the start of a white-space run, so a text's
count is the sum over its *pieces*: a run of white space with the characters up
to the next one. Each piece is looked up in two tiers, all inside the task that
reads the text, so no piece is ever shuffled:

1. a table of frequent pieces and their token counts, broadcast once. It is
   taken from the tokenizer's own vocabulary, which lists the frequent pieces
   of the language, so its size is bounded by the vocabulary;
2. the worker's cache of pieces that the tokenizer has encoded before, with a
   fixed number of entries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space, which end a piece.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

# Pieces that a worker remembers beside the broadcast table, and the longest it remembers.
CACHE_ENTRIES = 600_000
CACHE_CHARS = 64


class PieceLengths(dict):
    """Token counts by piece; a missing piece is encoded and remembered."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        super().__init__(frequent)
        from tokenizers import Tokenizer

        self._encode = Tokenizer.from_str(tokenizer_json).encode
        self._frequent = frequent

    def __missing__(self, piece: str) -> int:
        n = len(self._encode(piece, add_special_tokens=False).ids)
        if len(piece) <= CACHE_CHARS:
            if len(self) >= len(self._frequent) + CACHE_ENTRIES:
                self.clear()
                self.update(self._frequent)
            self[piece] = n
        return n

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, PIECE.findall(text))) if text else 0


def frequent_lengths(tokenizer_json: str) -> dict[str, int]:
    """Token counts of the vocabulary entries that are whole pieces."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    entries = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=True)
    pieces = sorted({x for x in entries if "\ufffd" not in x and PIECE.fullmatch(x)})
    return {x: len(e.ids) for x, e in zip(pieces, tokenizer.encode_batch(pieces, add_special_tokens=False))}


def token_counter(spark: SparkSession, tokenizer_path: str):
    """A function from a text column to its number of tokens.

    ``tokenizer_path`` names a byte-level BPE file of the ``tokenizers``
    library. It is read once, where the job is started; tasks get its content.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        content = f.read()
    if '"ByteLevel"' not in content:
        raise ValueError(f"{tokenizer_path} is not a byte-level BPE tokenizer")
    shared = spark.sparkContext.broadcast((content, frequent_lengths(content)))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = PieceLengths(*shared.value)
        for texts in batches:
            yield pd.Series([lengths.count(x) for x in texts], dtype="int64")

    return n_tokens


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of each whole text, and whether it exceeds ``limit`` tokens.

    Counts equal the tokenizer library's, without added special tokens; a
    special token's string inside a text counts as that token. Null and empty
    texts have 0 bytes and 0 tokens. Repeated rows each get their own result.
    """
    text: Column = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        F.col(id_col),
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_counter(docs.sparkSession, tokenizer_path)(text).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
