"""Align the tokens that two tokenizers give for the same texts.

The tokens of both tokenizers are laid over the text's bytes.  Places where a token of each ends
are cuts, and the tokens between two cuts form a group.  Cuts are found by divide and conquer: a
common end near the middle of an interval is looked up by bisection, and both halves are split
in the same way.  An interval without a common end inside is a group.  All intervals of a block of
documents are split at once.

Two tokens are linked if their bytes overlap.  Each pair of token ids is counted by the number of
documents that hold it linked, over the whole corpus, which tells for every token its usual
counterpart.  To bring these counts back to the documents, each block lists its distinct pairs
once.  So the tables that are joined grow with the number of blocks and pairs, not of tokens.

NULL and empty texts have no tokens.  Neither have texts that one of the tokenizers changes, such
as by dropping white space.  Documents with repeated or missing ids count one by one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.common import read_table, small_batches, stored, utf8

#: Splits a text before byte pairs are merged.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_SPACE = "▁"
BLOCK_BYTES = 2_000_000

ALIGNED = (
    "block long, doc_id string, n_a long, n_b long, n_groups long, groups_sha256 string,"
    "links binary, pairs array<long>, pair_docs array<long>"
)
LINKED = "doc_id string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_of_letter() -> dict[str, int]:
    """Byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for the letters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(rest)}


def byte_level_tokens(vocabulary: str) -> dict[bytes, int]:
    """Bytes and id of every ordinary token in a byte-level tokenizer file (JSON)."""
    content = json.loads(vocabulary)
    special = {token["content"] for token in content["added_tokens"] if token["special"]}
    letters = byte_of_letter()
    return {bytes(map(letters.__getitem__, token)): n for token, n in content["model"]["vocab"].items() if token not in special}


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """Bytes of every piece; byte pieces such as <0x0A> stand for one byte."""
    pieces = [(n, model.id_to_piece(n)) for n in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(n) else p.replace(PIECE_SPACE, " ").encode() for n, p in pieces]


@dataclass
class Tokenizers:
    """What tasks need to build both tokenizers: the first one's tokens, the second one's model."""

    tokens: dict[bytes, int]
    model: bytes


def read_tokenizers(byte_level_file: str, piece_file: str) -> Tokenizers:
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        return Tokenizers(byte_level_tokens(a.read()), b.read())


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, last_a: np.ndarray) -> np.ndarray:
    """Tokens of A that end where a token of B ends, in ascending order.

    ``ends_a`` and ``ends_b`` hold the end of every token.  ``last_a`` lists tokens known to end
    together with one of B, the last token among them; the intervals between them are split.
    """
    cuts = [last_a]
    first, last = np.concatenate([[0], last_a[:-1] + 1]), last_a
    while len(first):
        middle = (first + last) // 2
        cut = np.full(len(first), -1)
        still, step = np.flatnonzero(first < last), 0
        while len(still):
            # Look at the ends next to the middle, then further away on both sides.
            for at in (middle[still] - step, middle[still] + step):
                inside = (cut[still] < 0) & (at >= first[still]) & (at < last[still])
                which, at = still[inside], at[inside]
                end = ends_a[at]
                common = ends_b[np.searchsorted(ends_b, end)] == end
                cut[which[common]] = at[common]
            step += 1
            still = still[(cut[still] < 0) & ((middle[still] - step >= first[still]) | (middle[still] + step < last[still]))]
        found = cut >= 0
        cut, first, last = cut[found], first[found], last[found]
        cuts.append(cut)
        # Both halves of each interval, in the order of the text, which bisection is fastest in.
        first, last = np.column_stack([first, cut + 1]).ravel(), np.column_stack([cut, last]).ravel()
        wide = first < last
        first, last = first[wide], last[wide]
    return np.sort(np.concatenate(cuts))


def overlapping(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a token of A and one of B that share bytes, by their positions."""
    starts = np.concatenate([[0], ends_a[:-1]])
    low, high = np.searchsorted(ends_b, starts, "right"), np.searchsorted(ends_b, ends_a)
    count = high - low + 1
    a = np.repeat(np.arange(len(ends_a)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)


class Aligner:
    """Both tokenizers, ready for use in one task."""

    def __init__(self, tokenizers: Tokenizers) -> None:
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=tokenizers.tokens, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=tokenizers.model)
        self.bytes_a = [b""] * (max(tokenizers.tokens.values()) + 1)
        for token, number in tokenizers.tokens.items():
            self.bytes_a[number] = token
        self.bytes_b = piece_bytes(self.b)
        self.sizes_a, self.sizes_b = (np.fromiter(map(len, table), np.int64) for table in (self.bytes_a, self.bytes_b))
        # A token's number with each sign that may follow it.
        self.written = [f"{n}{sign}" for n in range(max(len(self.bytes_a), len(self.bytes_b))) for sign in ",|;"]

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """Token ids of both tokenizers, or none if one of them does not keep the text."""
        if not text:
            return [], []
        a, b = self.a.encode_ordinary(f" {text}"), self.b.encode(text)
        expected = f" {text}".encode()
        kept = all(b"".join(map(table.__getitem__, ids)) == expected for table, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        return (a, b) if kept else ([], [])

    def align(self, texts: list[str]) -> pd.DataFrame:
        """The columns of ``ALIGNED`` that follow ``doc_id``, for a block of texts."""
        found = [self.tokens(text) for text in texts]
        n_a, n_b = (np.array([len(pair[side]) for pair in found], np.int64) for side in (0, 1))
        a, b = (np.concatenate([np.array(pair[side], np.int64) for pair in found]) for side in (0, 1))
        out = pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": 0, "groups_sha256": "", "links": b"", "pairs": None, "pair_docs": None})
        if not len(a):
            return out
        # Both tokenizers cover the same bytes, so the documents' ends are common ends.
        ends_a, ends_b = self.sizes_a[a].cumsum(), self.sizes_b[b].cumsum()
        doc_ends = n_a.cumsum()
        cut_a = common_ends(ends_a, ends_b, np.unique(doc_ends[n_a > 0]) - 1)
        cut_b = np.searchsorted(ends_b, ends_a[cut_a])
        out["n_groups"] = np.diff(np.searchsorted(cut_a, doc_ends), prepend=0)
        out["groups_sha256"] = self._digests(a, b, cut_a, cut_b, (n_a + n_b).cumsum())

        at_a, at_b = overlapping(ends_a, ends_b)
        pairs, links = np.unique(a[at_a] << 32 | b[at_b], return_inverse=True)
        link_ends = np.searchsorted(at_a, doc_ends)
        doc = np.repeat(np.arange(len(texts)), np.diff(link_ends, prepend=0))
        in_docs = np.bincount(np.unique(doc * len(pairs) + links) % len(pairs), minlength=len(pairs))
        out["links"] = [part.tobytes() for part in np.split(links.astype(np.int32), link_ends[:-1])]
        out["pairs"] = [pairs] + [None] * (len(texts) - 1)
        out["pair_docs"] = [in_docs] + [None] * (len(texts) - 1)
        return out

    def _digests(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, ends: np.ndarray) -> list[str]:
        """Hash of the groups of each document, written as ``a1,a2|b1;a3|b2,b3``."""
        signed_a, signed_b = a * 3, b * 3
        signed_a[cut_a] += 1
        signed_b[cut_b] += 2
        # In the written order, a group's tokens of A stand before its tokens of B.
        size_a, size_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(cut_b + 1 - size_b, size_a)] = signed_a
        order[np.arange(len(b)) + np.repeat(cut_a + 1, size_b)] = signed_b
        out, start = [], 0
        for end in ends.tolist():
            text = "".join(map(self.written.__getitem__, order[start:end].tolist()))
            out.append(sha256(text[:-1].encode()).hexdigest() if text else "")
            start = end
        return out


def aligned_blocks(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """One row with the columns of ``ALIGNED`` for each document.

    ``links`` holds a 32-bit number for each pair of overlapping tokens: its place in ``pairs``,
    the distinct pairs of the document's block, which stand in the block's first row.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizers.tokens, tokenizers.model))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(Tokenizers(*shared.value))
        block = TaskContext.get().partitionId() << 32
        for batch in small_batches(batches, "text", BLOCK_BYTES):
            found = aligner.align([text.decode("utf-8", "replace") for text in batch["text"]])
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            found.insert(0, "block", block)
            yield found
            block += 1

    return docs.select(F.col("doc_id").cast("string"), utf8("text").alias("text")).mapInPandas(align, ALIGNED)


def pair_counts(pairs: DataFrame) -> DataFrame:
    """For each ``pair``: in how many documents it is linked, and whether no other pair with the
    same token of A is in more.  ``pairs`` has ``pair`` and ``docs``."""
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def link_tokens(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Tokens, groups and links of every document, with the columns of ``LINKED``.

    ``n_best`` counts the links to a token's most frequent counterparts, and ``count_sum`` adds up
    in how many documents each link's pair of ids is linked.
    """
    blocks = stored(aligned_blocks(docs, tokenizers), "aligned-blocks")
    listed = blocks.filter("pairs is not null").select(
        F.col("block").alias("of_block"), F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("place", "found")
    )
    pairs = listed.select("of_block", "place", F.col("found.pairs").alias("pair"), F.col("found.pair_docs").alias("docs"))
    known = pairs.join(pair_counts(pairs), "pair").select("of_block", "place", "count", "best")

    def add_counts(rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        count, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
        count[counts["place"]], best[counts["place"]] = counts["count"], counts["best"]
        links = [np.frombuffer(part, np.int32) for part in rows["links"]]
        rows["n_links"] = [len(part) for part in links]
        rows["n_best"] = [best[part].sum() for part in links]
        rows["count_sum"] = [count[part].sum() for part in links]
        return rows[["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]]

    rows = blocks.drop("pairs", "pair_docs").groupBy("block").cogroup(known.groupBy("of_block"))
    return rows.applyInPandas(add_counts, LINKED).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def document_token_links(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align a byte-level and a piece tokenizer, from files in ``tokenizer_dir``, on every document.

    The folder defaults to the environment variable TOKENIZER_DIR; only Spark's driver reads it.
    """
    home = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = read_tokenizers(f"{home}/byte_bpe_50k.json", f"{home}/piece_bpe_32k.model")
    return link_tokens(read_table(spark, folder, "documents"), tokenizers)
