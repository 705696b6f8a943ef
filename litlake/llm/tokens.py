"""Token counts of whole texts under a byte-level BPE vocabulary.

Each batch of texts is cut into pre-tokens, and the ones not seen before are
laid end to end in one ragged numpy array of symbols. Every round finds the
lowest-ranked adjacent pair of each sequence and merges it in all sequences
at once, until no sequence has a pair left; the symbols that survive are the
tokens. Only counts are kept, so no token ids are ever built.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The usual split of byte-level BPE vocabularies into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in vocabulary files: printable
    Latin-1 characters stand for themselves, the rest follow from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def check_supported(tokenizer: dict) -> None:
    """Raise unless texts are cut and merged as here: byte-level BPE with the
    usual pre-tokens and no changes to the text before."""
    model, split = tokenizer["model"], tokenizer.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    altered = [k for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges") if model.get(k)]
    if model.get("type", "BPE") != "BPE" or tokenizer.get("normalizer") or not plain or altered:
        raise ValueError("only byte-level BPE vocabularies without a normalizer and with the usual pre-tokens are supported")


class PairRanks:
    """Merge ranks of a vocabulary file as sorted arrays, so that a whole
    array of symbol pairs is looked up at once."""

    NONE = np.iinfo(np.int32).max

    def __init__(self, tokenizer: dict):
        check_supported(tokenizer)
        vocab = tokenizer["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs = pairs[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.of_byte = np.array([vocab[c] for c in byte_alphabet()], dtype=np.int64)
        self.special = [t["content"] for t in tokenizer.get("added_tokens", [])]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], self.NONE)


def count_symbols(pre_tokens: list[bytes], ranks: PairRanks) -> np.ndarray:
    """Tokens of each non-empty pre-token, all merged in step."""
    lengths = np.fromiter(map(len, pre_tokens), dtype=np.int64, count=len(pre_tokens))
    symbols = ranks.of_byte[np.frombuffer(b"".join(pre_tokens), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(pre_tokens)), lengths)
    counts = np.zeros(len(pre_tokens), dtype=np.int64)
    while len(symbols):
        rank = np.full(len(symbols), PairRanks.NONE, dtype=np.int32)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inside] = ranks.rank(symbols[inside], symbols[inside + 1])
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        sizes = np.diff(np.r_[starts, len(owner)])
        lowest = np.minimum.reduceat(rank, starts)
        finished = lowest == PairRanks.NONE
        counts[owner[starts[finished]]] = sizes[finished]
        merge = (rank == np.repeat(lowest, sizes)) & (rank != PairRanks.NONE)
        # In a run such as "aaa" the pairs overlap: merge every other one, from the left.
        at = np.flatnonzero(merge)
        if len(at):
            run_start = np.r_[True, np.diff(at) != 1]
            first = np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
        symbols[at] = ranks.merged[rank[at]]
        keep = np.repeat(~finished, sizes)
        keep[at + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    return counts


class TokenCounter:
    """Counts tokens of texts; remembers the counts of words it has met, up
    to ``remembered`` of them, which bounds a worker's memory.

    A space before a visible character always starts a pre-token, so texts
    are first cut there into words with their leading space, and only words
    not seen before go through the pattern and the merges."""

    def __init__(self, ranks: PairRanks, remembered: int = 800_000):
        self.ranks, self.remembered = ranks, remembered
        self.known: dict[str, int] = {}
        self.split = regex.compile(PRE_TOKEN).findall
        self.special = regex.compile("|".join(map(regex.escape, ranks.special))) if ranks.special else None
        self.wide_space = re.compile(r"\s (?:\s|\Z)").search

    def words(self, text: str) -> list[str]:
        if self.wide_space(text):  # runs of white space are pre-tokens of their own
            return self.split(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)] if first else [*map(" ".__add__, rest)]

    def learn(self, words: list[str]) -> None:
        pieces = [self.split(w) for w in words]
        counts = count_symbols([p.encode() for own in pieces for p in own], self.ranks)
        ends = np.cumsum([len(own) for own in pieces])
        totals = np.diff(np.r_[0, np.r_[0, np.cumsum(counts)][ends]])
        self.known.update(zip(words, totals.tolist()))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; the unseen words of all are merged together."""
        totals, words = [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            totals.append(len(parts) - 1)
            words.append([w for part in parts if part for w in self.words(part)])
        used = set().union(*words)
        new = [*used.difference(self.known)]
        if len(self.known) + len(new) > self.remembered:
            self.known, new = {}, [*used]
        if new:
            self.learn(new)
        return [total + sum(map(self.known.__getitem__, w)) for total, w in zip(totals, words)]


def slices(texts: list[str], characters: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts, about ``characters`` at a time and at least one."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= characters:
            yield held
            held, size = [], 0
    if held:
        yield held


def count_tokens(texts: DataFrame, tokenizer_path: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text.

    ``tokenizer_path`` is a byte-level BPE vocabulary in the JSON format of
    the ``tokenizers`` library, read on the driver; others raise ValueError. No begin, end or padding
    tokens are counted; a special string inside a text is one token, as that
    library treats it. A null or empty text has 0 tokens. Other columns pass
    through; an existing column named ``output`` is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        ranks = texts.sparkSession.sparkContext.broadcast(PairRanks(json.load(file)))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(ranks.value)
        for batch in batches:
            values = batch.fillna("").tolist()
            yield pd.Series([n for part in slices(values) for n in counter.count(part)], dtype="int64")

    return texts.withColumn(output, counted(F.col(text)))
