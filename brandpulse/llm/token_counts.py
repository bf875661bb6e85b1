"""Token counts from a byte-level BPE tokenizer compiled to a finite-state transducer.

The transducer reads a piece of text byte by byte.  After each byte it knows how many tokens
the bytes so far make.  A transition carries the change of that number, which is negative
when a byte completes a longer token in place of several short ones.

This works because a sequence of tokens is what BPE makes of its bytes exactly if that holds
for every two neighbours.  The last token after a byte is then the one token that ends there
and fits behind the last token before it.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse.llm.byte_bpe import SPLIT_PATTERN, byte_characters
from brandpulse.llm.hashing import text_slices

_CACHED = 500_000
START = 0


class TokenTransducer:
    """A deterministic transducer for one tokenizer file; states are compiled when first reached.

    A state holds, for every ending of the bytes so far that may still grow into a token, the
    token before that ending and the number of tokens since.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        split = config["pre_tokenizer"]
        plain = all(config["model"].get(key) in (None, False, "") for key in ("dropout", "end_of_word_suffix", "ignore_merges"))
        if config["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not plain:
            raise ValueError(f"{path}: only byte-level BPE without a normalizer or prefix space is supported")
        byte_of = {character: byte for byte, character in enumerate(byte_characters())}
        decode = lambda piece: bytes(byte_of[character] for character in piece)
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in config["model"]["merges"])
        self.merges = {(decode(a), decode(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.tokens = {bytes([byte]) for byte in range(256)} | {a + b for a, b in self.merges}
        self.beginnings = {token[:n] for token in self.tokens for n in range(1, len(token))}
        special = sorted((token["content"] for token in config["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.fits = functools.lru_cache(maxsize=_CACHED)(self._fits)
        self._forget()

    def _forget(self) -> None:
        self.states = [((b"", None, 0),)]
        self.numbers = {self.states[0]: START}
        self.moves: dict[int, tuple[int, int]] = {}
        self.pieces: dict[str, int] = {}

    def _fits(self, before: bytes | None, token: bytes) -> bool:
        """Whether BPE leaves ``token`` whole, and apart from ``before``, when they stand side by side."""
        parts = [bytes([byte]) for byte in (before or b"") + token]
        while len(parts) > 1:
            rank, at = min((self.merges.get(pair, len(self.merges)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.merges):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == ([token] if before is None else [before, token])

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the change in the number of tokens."""
        key = state << 8 | byte
        if move := self.moves.get(key):
            return move
        grown = [(ending + bytes([byte]), before, since) for ending, before, since in self.states[state]]
        last, change = next(
            (token, 1 - since) for token, before, since in grown if token in self.tokens and self.fits(before, token)
        )
        alive = [(ending, before, since + change) for ending, before, since in grown if ending in self.beginnings]
        following = (*alive, (b"", last, 0))
        if following not in self.numbers:
            self.numbers[following] = len(self.states)
            self.states.append(following)
        move = self.moves[key] = self.numbers[following], change
        return move

    def count_piece(self, piece: str) -> int:
        state, total = START, 0
        for byte in piece.encode():
            state, change = self.step(state, byte)
            total += change
        return total

    def count(self, texts: list) -> np.ndarray:
        """The number of tokens of each text.

        Between pieces the transducer is back at its start, so a piece's state map is a single number
        and maps compose by addition.  One prefix sum over the pieces of all texts gives every
        text's number as a difference.
        """
        pieces: list[str] = []
        specials, ends = np.zeros(len(texts), dtype=np.int64), [0]
        for i, text in enumerate(texts):
            if text and self.special and self.special.search(text):
                parts = self.special.split(text)
                specials[i] = len(parts) - 1
                for part in parts:
                    pieces += self.split(part)
            elif text:
                pieces += self.split(text)
            ends.append(len(pieces))
        if len(self.states) > _CACHED:
            self._forget()
        if len(self.pieces) > _CACHED:
            self.pieces.clear()
        for piece in set(pieces):
            if piece not in self.pieces:
                self.pieces[piece] = self.count_piece(piece)
        sums = np.concatenate([[0], np.cumsum(np.fromiter(map(self.pieces.__getitem__, pieces), np.int64, len(pieces)))])
        return np.diff(sums[ends]) + specials


@functools.lru_cache(maxsize=4)
def _compiled(path: str) -> TokenTransducer:
    return TokenTransducer(path)


def token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Size of every text: ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``tokenizer_path`` is a byte-level BPE file of the tokenizers library, read by the workers.
    A special token's string inside a text counts as that one token, which is the library's
    default; no tokens are added around the text.  A null text counts as empty.  Every row
    gives one row, in any order; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transducer = _compiled(tokenizer_path)
        for batch in batches:
            texts = batch["text"].tolist()
            tokens = [transducer.count(texts[part]) for part in text_slices(texts)]
            sizes = [len(text.encode()) if text else 0 for text in texts]
            yield pd.DataFrame({"id": batch["id"], "n_bytes": sizes, "n_tokens": np.concatenate(tokens or [[]])})

    long = T.LongType()
    schema = T.StructType([docs.schema["id"], T.StructField("n_bytes", long), T.StructField("n_tokens", long)])
    counted = docs.mapInPandas(count, schema).withColumnRenamed("id", id_col)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
