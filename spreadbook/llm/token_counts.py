"""Token counts of whole texts."""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from spreadbook.llm.batches import bounded_runs

KNOWN_WORDS = 300_000
SPACES = str.maketrans("\n\t\r", "   ")


@lru_cache(maxsize=4)
def batch_encoder(path: str):
    """A function from a list of texts to their token counts, for a vocabulary file.

    ``.json`` files are read by tokenizers, ``.model`` files by sentencepiece. No
    special tokens are added; their strings inside a text are handled as the
    library does by default.
    """
    if path.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=4)
def known_words(path: str) -> dict[str, int]:
    return {}


def text_lengths(texts: list[str | None], path: str, split_words: bool) -> list[int]:
    """Token counts of ``texts``; null counts 0.

    With ``split_words`` every text is cut at white space and each distinct word
    is encoded once. Recent words stay known to the worker up to a fixed number.
    """
    encode, known, found = batch_encoder(path), known_words(path), []
    for run in bounded_runs(texts):
        part = [t or "" for t in texts[run]]
        if not split_words:
            found += encode(part)
            continue
        if len(known) > KNOWN_WORDS:
            known.clear()
        cut = [text.translate(SPACES).split(" ") for text in part]
        new = list({word for words in cut for word in words}.difference(known))
        known.update(zip(new, encode(new)))
        found += [sum(map(known.__getitem__, words)) for words in cut]
    return found


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", max_tokens: int = 2048,
                 split_words: bool = False) -> DataFrame:
    """``docs`` without its text, plus ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Texts are encoded in Arrow batches that return lengths only; nothing is
    truncated. ``split_words`` cuts texts at white space first, which is exact for
    vocabularies that drop white space and never join two words. A null or empty
    text has 0 bytes and 0 tokens. Input columns named like a new one are replaced.
    """
    @F.arrow_udf(returnType=LongType())
    def lengths(texts: pa.Array) -> pa.Array:
        return pa.array(text_lengths(texts.to_pylist(), tokenizer_path, split_words), pa.int64())

    whole = F.coalesce(F.col(text), F.lit(""))
    others = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens", "over_limit")]
    counted = docs.select(*others, F.octet_length(whole).cast("long").alias("n_bytes"),
                          lengths(whole).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
