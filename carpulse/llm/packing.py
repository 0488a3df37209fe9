"""Packing by power-of-two decomposition.

Every document's token sequence is cut into pieces whose lengths are powers of
two, the longest first: whole windows of the maximum length, then the binary
digits of the rest. Each piece is a training sequence of its own, so no
sequence crosses documents and none needs padding. Batches are formed from one
length bucket at a time.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carpulse.llm.common import map_rows

# How the vocabulary's byte-level BPE splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space in runs that the pattern above cannot look through.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
END_OF_TEXT = "<|endoftext|>"
SEPARATOR_ID = 0


@lru_cache(maxsize=2)
def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """A byte-level BPE from a file of ranks, once for each Python worker."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def token_ids(path: str, text: str | None) -> np.ndarray:
    """The ids of a text by the vocabulary in ``path``, and the separator that ends it."""
    encoding, text, at, parts = load_encoding(path), text or "", 0, []
    for run in LONG_SPACE.finditer(text):
        # The last sign of a run belongs to the word behind it, all others are one piece.
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"), load_encoding(path, r"\s+").encode_to_numpy(text[run.start():end])]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], allowed_special="all"), [SEPARATOR_ID]]).astype("<u4")


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as whole windows of ``longest`` and falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, longest: int = 1024, with_ids: bool = True
) -> DataFrame:
    """Cut documents into sequences of power-of-two lengths.

    ``vocabulary`` is a file of BPE ranks (default: ``byte_bpe_50k.tiktoken`` in
    the folder ``TOKENIZER_DIR``), readable on every executor; ``longest`` is a
    power of two. Returns one row per piece: ``doc_id``, ``start`` and ``length``
    in the document's ids, ``ids_crc32``, ``doc_tokens``, ``bucket`` (the
    exponent of the length), ``ids`` unless ``with_ids`` is false, and
    ``sequence_id`` with ``offset``, which is always 0.

    A null or empty text is the separator alone. Null and repeated ids are
    packed like others, each row for itself. Sequence ids follow the input's
    file splits, so a task that runs again gives the same ones.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def cut(doc_ids: list, texts: list) -> list[list]:
        rows = []
        for doc_id, text in zip(doc_ids, texts, strict=True):
            ids, start = token_ids(path, text), 0
            for n in piece_lengths(len(ids), longest):
                piece = ids[start:start + n]
                rows.append((doc_id, start, n, zlib.crc32(piece), len(ids), n.bit_length() - 1, piece if with_ids else None))
                start += n
        return [list(c) for c in zip(*rows, strict=True)] if rows else [[]] * 7

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, bucket int, ids array<long>"
    pieces = map_rows(docs.select("doc_id", "text"), schema, cut)
    pieces = pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return pieces if with_ids else pieces.drop("ids")
