"""Packing of tokenised documents into sequences of fixed size."""

from __future__ import annotations

import base64
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadbook.llm.batches import release_memory
from spreadbook.llm.storage import small_side, stored

SEQUENCE = 2048
END_OF_DOCUMENT = 0
ROWS_WITH_IDS = 500
RANKED_ROWS = 100_000
END_OF_TEXT = "<|endoftext|>"
# The split pattern published with the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that the pattern takes as one piece: a run up to the space that belongs to the next word.
LONG_SPACE = re.compile(r"([^\S\x1c-\x1f]{4096,}(?=[^\S\x1c-\x1f]|\Z))")


def byte_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, for the byte-level vocabulary at ``path`` (tiktoken's format)."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    words = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    whole = tiktoken.Encoding("byte-bpe-piece", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        try:
            return words.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # The pattern can't match about a million spaces in a row.
            parts = LONG_SPACE.split(text)
            return np.concatenate([whole.encode_to_numpy(part) if at % 2 else words.encode_to_numpy(part, allowed_special="all")
                                   for at, part in enumerate(parts)])

    return encode


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``size`` tokens: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document's ids end with id 0. Longer ones are cut so that only the first piece
    is shorter than ``size``. ``with_ids`` adds ``ids``, the piece's little-endian 32-bit
    ids. ``tokenizer_path`` is a byte-level vocabulary in tiktoken's format, whose end-of-text
    string counts as its special token inside texts. A null text counts as empty: one piece with the end id alone.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_encoder(tokenizer_path)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = encode(text or "").astype("<u4").tobytes() + end
                total = len(ids) // 4
                cuts = [0, *range(total % size or size, total + 1, size)] if total > size else [0, total]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    own = ids[4 * start:4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), own)[:len(columns)])
                if with_ids and len(rows) >= ROWS_WITH_IDS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)
        del encode
        release_memory()

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(pieces, schema)


class Placement:
    """Runs of equal pieces placed in runs of equal sequences."""

    def __init__(self, counts: dict[int, int], size: int):
        self.left, self.size = {n: c for n, c in counts.items() if c}, size
        self.placed: dict[int, int] = defaultdict(int)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0

    def put(self, length: int, count: int, first: int, offset: int) -> None:
        """Places the next ``count`` pieces of ``length`` at ``offset`` of the sequences from ``first`` on."""
        self.runs.append((length, self.placed[length], count, first, offset))
        self.placed[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def fix_dominating_sets(self) -> None:
        """Martello-Toth reduction: closes sequences that some best packing has.

        For a piece, take the longest other one that fits beside it. If the two fill
        the sequence, or if no two others fit beside the first, whatever could stand
        there fits in the place of its partner, so the pair is final. A piece that
        nothing fits beside is final alone. Repeats until no piece qualifies.
        """
        changed = True
        while changed:
            changed = False
            for length in sorted(self.left, reverse=True):
                while self.left.get(length):
                    room = self.size - length
                    others = sorted(n for n, c in self.left.items() if n <= room and c - (n == length) > 0)
                    if not others:
                        count = self.left[length] if 2 * length > self.size else 1
                        self.put(length, count, self.open(count), 0)
                        changed = True
                        continue
                    partner = others[-1]
                    second = others[0] if self.left[others[0]] - (others[0] == length) > 1 else (others[1:2] or [room])[0]
                    if partner != room and others[0] + second <= room:
                        break
                    same = partner == length
                    count = self.left[length] // 2 if same else min(self.left[length], self.left[partner])
                    if partner != room:
                        count = 1
                    first = self.open(count)
                    self.put(length, count, first, 0)
                    self.put(partner, count, first, length)
                    changed = True

    def best_fit(self) -> None:
        """Places what is left, longest first, where the least room remains."""
        free: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for length in sorted(self.left, reverse=True):
            while self.left.get(length):
                room = min((r for r, runs in free.items() if runs and r >= length), default=None)
                if room is None:
                    each = min(self.size // length, self.left[length])
                    count = self.left[length] // each
                    first, room = self.open(count), self.size
                    for _ in range(each):
                        self.put(length, count, first, self.size - room)
                        room -= length
                else:
                    first, open_ = free[room].pop()
                    count = min(open_, self.left[length])
                    if open_ > count:
                        free[room].append((first + count, open_ - count))
                    self.put(length, count, first, self.size - room)
                    room -= length
                free[room].append((first, count))


def place(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first rank, count, first sequence, offset) that place ``counts`` pieces of each length."""
    placement = Placement(counts, size)
    placement.fix_dominating_sets()
    placement.best_fit()
    return placement.runs


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``: gapless places in as few sequences as found.

    Pieces of one length are interchangeable, so the packing is worked out on the
    number of pieces of each length: a table of at most ``size`` rows, whatever the
    corpus. It comes back as runs, and every piece finds its own by its rank among the
    pieces of its length. Ranks are counted in parts of bounded size. Token ids stay out of
    the ranking and are joined to the places at the end. An empty table
    gives an empty one. ``pieces`` has ``doc_id``, ``piece`` and ``length``, which is 1 to
    ``size``; pieces that repeat all three may swap places.
    """
    if "ids" in pieces.columns:
        whole = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces-with-ids")
        places = stored(pack(whole.drop("ids"), size).select("_row", "sequence_id", "offset"), "places")
        return whole.join(small_side(places), "_row").drop("_row")
    pieces = stored(pieces, "pieces")
    parts = 1 + pieces.count() // RANKED_ROWS
    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = stored(pieces.groupBy("length", "_part").count(), "piece-lengths")
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = pieces.sparkSession.createDataFrame(
        place(counts, size), "length long, _first long, _count long, _sequence long, offset long")
    columns = [c for c in pieces.columns if c != "_part"]
    order = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", *[c for c in columns if c == "ids_crc32"])
    ranked = (pieces.withColumn("_rank", F.row_number().over(order) - 1).join(sizes, ["length", "_part"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    within = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_first") + F.col("_count"))
    return (ranked.join(F.broadcast(runs.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & within)
            .select(*columns, (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), "offset"))
