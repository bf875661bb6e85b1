"""Byte-level BPE encoding and decoding through a sentencepiece model made from a rank file.

A rank file lists one token per line: its bytes in base64 and its rank.  Each byte gets a
printable character of its own, so that tokens become pieces sentencepiece can hold, with the
negative rank as score.  Its BPE then joins the same neighbours in the same order.
"""

from __future__ import annotations

import base64
import functools
import io
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

# The pattern that cuts a text into the pieces that are encoded separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# How many pieces, and of which length, an encoder remembers within a task: some 50 MB.
_CACHED_PIECES = 250_000
_CACHED_LENGTH = 64


def byte_characters() -> list[str]:
    """A printable character for every byte: itself where it is printable Latin-1, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in the order of their ranks, which must run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranks[rank] for rank in range(len(ranks))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the tokens' ranks; the unknown piece comes last."""

    def field(number: int, value: int | bytes | float) -> bytes:
        if isinstance(value, float):
            return _varint(number << 3 | 5) + struct.pack("<f", value)
        if isinstance(value, int):
            return _varint(number << 3) + _varint(value)
        return _varint(number << 3 | 2) + _varint(len(value)) + value

    characters = byte_characters()
    out = io.BytesIO()
    for rank, token in enumerate(tokens):
        piece = "".join(characters[byte] for byte in token).encode()
        out.write(field(1, field(1, piece) + field(2, -float(rank))))
    unknown, bpe = 2, 2
    out.write(field(1, field(1, b"<unk>") + field(2, 0.0) + field(3, unknown)))
    out.write(field(2, field(3, bpe) + field(40, len(tokens))))
    # No dummy prefix, no removal of extra white space, no escaping of white space.
    out.write(field(3, field(1, b"identity") + field(3, 0) + field(4, 0) + field(5, 0)))
    return out.getvalue()


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


class ByteBpe:
    """Encodes texts to packed ids, little-endian unsigned 32-bit integers, and back to bytes."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        self.tokens = read_ranks(path)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))
        self.split = regex.compile(pattern).findall
        self.characters = dict(enumerate(byte_characters()))
        self.pieces: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        pieces = self.split(text or "")
        if len(self.pieces) > _CACHED_PIECES:
            self.pieces.clear()
        if new := [piece for piece in set(pieces) if piece not in self.pieces]:
            mapped = [piece.encode().decode("latin-1").translate(self.characters) for piece in new]
            ids = self.model.encode(mapped, num_threads=1)
            self.pieces.update((piece, np.array(own, "<u4").tobytes()) for piece, own in zip(new, ids, strict=True))
        ids = b"".join([self.pieces[piece] for piece in pieces])
        for piece in new:
            if len(piece) > _CACHED_LENGTH:
                del self.pieces[piece]
        return ids

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


@functools.lru_cache(maxsize=4)
def _loaded(path: str, pattern: str) -> ByteBpe:
    return ByteBpe(path, pattern)


def round_trip(text: Column | str, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Whole texts as token ids and back: a struct of ``ids`` and ``decoded``, both binary.

    ``ids`` packs little-endian unsigned 32-bit integers; ``decoded`` are the bytes that these ids stand
    for.  ``ranks_path`` is read by the workers.  Strings that look like special tokens are
    ordinary text.  A null text encodes like an empty one, to no ids.
    """

    @F.pandas_udf("ids binary, decoded binary")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = _loaded(ranks_path, pattern)
        try:
            for texts in batches:
                ids = [bpe.encode(value) for value in texts]
                yield pd.DataFrame({"ids": ids, "decoded": [bpe.decode(own) for own in ids]}, dtype=object)
        finally:
            # Workers outlive their tasks, and the next one may do something else.
            bpe.pieces.clear()

    return convert(text)


def token_count(ids: Column | str) -> Column:
    """The number of packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
