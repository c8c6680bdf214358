"""Packing documents into token sequences of fixed length, with proof of how few are needed.

Documents are tokenized and cut into pieces no longer than a sequence.  Groups of
pieces are packed by best-fit decreasing.  Dual feasible functions give each group a
lower bound on its number of sequences.  Where the packing meets it, the group is
done.  The others exchange the pieces of their unfilled sequences and pack again.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearth.llm.common import stored
from hearth.sources import read_table

#: How byte-level BPE splits a text before merging (the published pattern of its 50k vocabulary).
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces packed in one group; a group's memory and time don't depend on the input's size.
GROUP = 50_000


@cache
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """The encoder for a byte-level BPE ``tokenizer.json``; same ids as that file gives, several times as fast."""
    told = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    # Byte-level vocabularies write each byte as a printable character: those without one are numbered from 256.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of_char = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    ranks = {bytes(of_char[c] for c in token): i for token, i in told["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


@cache
def _plain_tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_str(vocabulary)


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The text's ids, special tokens in it included."""
    try:
        return encoder(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # the fast encoder's regex runs out of stack on about a million white-space characters in a row
        return np.array(_plain_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(documents: DataFrame, tokenizer: str, *, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Pieces of each document's ids, ``end_id`` included: doc_id, piece, start, length, ids_crc32.

    Documents longer than ``capacity`` are cut so that only the first piece is shorter.
    Null texts count as empty, so they give one piece holding just ``end_id``.  With ``keep_ids`` the
    ids follow as an array.  The tokenizer file is read where the query is built.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = file.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(token_ids(text or "", vocabulary), end_id).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    part = ids[start:end]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), *([part.astype(np.int32)] if keep_ids else [])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])])

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInPandas(cut, schema + ", ids array<int>" * keep_ids)


def fewest(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that the lengths need.

    For each limit up to half the capacity, count lengths over ``capacity - limit`` as full
    sequences and those under the limit as nothing: no packing can need fewer.
    """
    many = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    limit = np.arange(capacity // 2 + 1)[:, None]
    counted = np.where(size > capacity - limit, capacity, np.where(size < limit, 0, size))
    return int(-(-(counted @ many).max() // capacity))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each length, longest first into the fullest sequence with room; room left by sequence."""
    into, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0  # bit r of rooms: some sequence has room r
    room = []
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        if above := rooms >> length:
            free = length + (above & -above).bit_length() - 1
            at = with_room[free].pop()
            if not with_room[free]:
                rooms ^= 1 << free
        else:
            at, free, made = made, capacity, made + 1
            room.append(capacity)
        into[i], offset[i], room[at] = at, capacity - free, free - length
        with_room[room[at]].append(at)
        rooms |= 1 << room[at]
    return into, offset, np.array(room, np.int64)


def pack(spark: SparkSession, pieces: DataFrame, *, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Each round packs groups of at most about ``GROUP`` pieces.  Groups that meet their bound
    are final, and so are filled sequences.  The rest is dealt anew until no sequence is saved.
    """
    pieces = stored(spark, pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")

    def filler(turn: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def fill(rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows["length"].to_numpy()
            into, offset, room = best_fit(lengths, capacity)
            final = len(room) == fewest(lengths, capacity)
            name = (turn << 56) + (int(rows["_group"].iloc[0]) << 20)
            return pd.DataFrame({"_row": rows["_row"], "length": lengths, "sequence_id": name + into, "offset": offset, "_open": (room[into] > 0) & (not final)})

        return fill

    done = [pieces.where(F.col("length") == capacity).select("_row", (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    rest, before, turn = pieces.where(F.col("length") < capacity).select("_row", "length"), None, 0
    while True:
        groups = -(-rest.count() // GROUP)
        if not groups:
            break
        dealt = rest.select("_row", "length", F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(groups)).alias("_group"))
        filled = dealt.groupBy("_group").applyInPandas(filler(turn), "_row long, length long, sequence_id long, offset long, _open boolean")
        filled = stored(spark, filled, "packed")
        now = filled.where("_open").agg(F.count_distinct("sequence_id")).first()[0]
        last = not now or groups == 1 or (before is not None and now >= before)
        done.append((filled if last else filled.where("not _open")).select("_row", "sequence_id", "offset"))
        if last:
            break
        rest, before, turn = filled.where("_open").select("_row", "length"), now, turn + 1
    return pieces.join(reduce(DataFrame.unionByName, done), "_row").drop("_row")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token sequences themselves, from pieces that kept their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each document's pieces lie in sequences of 1,024 tokens.

    ``tokenizer`` is a byte-level BPE file, by default the 50k one in the folder ``TOKENIZER_DIR`` names.
    """
    return pack(spark, token_pieces(documents, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(spark, read_table(spark, sf_dir, "documents"))
