"""Packing tokenized documents into training sequences.

Documents are dealt at random into groups of bounded text size, and each group
is packed by itself: pieces, longest first, go into the first sequence with
room (first-fit decreasing), which a tournament tree over the sequences' free
room finds in logarithmic time. Whole sequences are cut off long documents
beforehand. What room is left is then filled by cutting up the emptiest
sequences, and the group's last tokens go into sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_BYTES = 4 << 20
ROW_BYTES = 200
SPECIAL_TOKEN = "<|endoftext|>"  # one token wherever a text spells it out; its id follows those of the ranks
# The vocabulary's rule for splitting text before byte pairs are merged, without needless backtracking.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

Piece = tuple[int, int, int]  # document, first token, number of tokens


@lru_cache(maxsize=1)  # built once in each Python worker
def byte_pair_encoder(ranks: str):
    """Function from a text to its token ids; ``ranks`` has lines of a base64 token and its id."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    ids = {base64.b64decode(t): int(i) for t, i in pairs}
    encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, special_tokens={SPECIAL_TOKEN: max(ids.values()) + 1},
                                 mergeable_ranks=ids)
    return partial(encoding.encode, allowed_special="all")


def first_fit_decreasing(pieces: list[Piece], room: int) -> list[list[Piece]]:
    """Sequences of pieces, none longer than ``room`` tokens."""
    leaves = 1 << max(len(pieces) - 1, 0).bit_length()
    free = [room] * (2 * leaves)  # free[i] is the larger of free[2i] and free[2i + 1]
    sequences: list[list[Piece]] = [[] for _ in pieces]
    for piece in sorted(pieces, key=lambda p: (-p[2], p[0], p[1])):
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < piece[2]:
                node += 1
        sequences[node - leaves].append(piece)
        free[node] -= piece[2]
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return [s for s in sequences if s]


def take(sequence: list[Piece], tokens: int) -> list[Piece]:
    """Remove up to ``tokens`` tokens from the end of a sequence, cutting its last piece if need be."""
    taken = []
    while tokens and sequence:
        doc, start, length = sequence.pop()
        cut = min(length, tokens)
        if cut < length:
            sequence.append((doc, start, length - cut))
        taken.append((doc, start + length - cut, cut))
        tokens -= cut
    return taken


def pack(lengths: list[int], room: int = SEQUENCE_TOKENS) -> list[list[Piece]]:
    """Sequences of exactly ``room`` tokens, then some whose lengths are powers of two."""
    full = [[(doc, start, room)] for doc, n in enumerate(lengths) for start in range(0, n - room + 1, room)]
    rest = [(doc, n - n % room, n % room) for doc, n in enumerate(lengths) if n % room]
    packed = sorted(first_fit_decreasing(rest, room), key=lambda s: -sum(p[2] for p in s))
    fill = [sum(p[2] for p in s) for s in packed]
    low, high = 0, len(packed) - 1
    while low < high:
        moved = min(room - fill[low], fill[high])
        packed[low] += take(packed[high], moved)
        fill[low] += moved
        fill[high] -= moved
        if fill[low] == room:
            low += 1
        if not fill[high]:
            high -= 1
    tail = packed[low] if packed else []
    left = fill[low] if packed else 0
    last = [take(tail, 1 << bit) for bit in range(left.bit_length()) if left >> bit & 1]
    return full + packed[:low] + last


def pack_documents(docs: DataFrame, ranks_path: str | None = None, room: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id, text``) into sequences of at most ``room`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before the
    piece), ``length``, ``ids`` (unsigned little-endian 32-bit token ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Every
    document ends with ``end_id``, so that a null or empty text is one token.
    Repeated rows are packed as documents of their own.
    ``ranks_path`` names a byte-level BPE vocabulary file in rank form and
    defaults to ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, encoding="utf-8") as file:
        ranks = file.read()  # travels with the tasks: executors need no file
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        encode = byte_pair_encoder(ranks)
        doc_ids = group["doc_id"].tolist()
        ids = [np.array([*encode(text), end_id], "<u4").tobytes() for text in group["text"]]
        rows = []
        for number, sequence in enumerate(pack([len(i) // 4 for i in ids], room)):
            offset = 0
            for doc, start, length in sequence:
                rows.append((doc_ids[doc], start, length, ids[doc][4 * start:4 * (start + length)],
                             len(ids[doc]) // 4, (int(key[0]) << 32) + number, offset))
                offset += length
        return pd.DataFrame(rows, columns=columns)

    # A row costs some memory besides its text.
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_BYTES)).first()[0] or 0
    groups = size // group_bytes + 1
    return (docs.select(F.coalesce("text", F.lit("")).alias("text"), "doc_id",
                        F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(groups)).alias("group"))
            .groupBy("group")
            .applyInPandas(pack_group, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                       "sequence_id bigint, offset bigint"))
