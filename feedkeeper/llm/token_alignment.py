"""How the tokens of two tokenizers correspond, over a whole corpus.

Every text is tokenised whole by both. Where both have a token that begins with a
space at the same byte, the tokens before it end together: such places cut the
text into short windows, most of them one word long. How a window's tokens overlap
depends on its token ids alone, so each different window is worked out once per
task and remembered. Counting in how many documents a pair of ids overlaps then
tells which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedkeeper.session import job_folder

# How byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED = 1 << 18  # Windows that a task remembers before it starts anew.
COMMON_PAIRS = 200_000  # Pairs of ids whose counts are sent to all tasks, 16 bytes each; the rest is joined.

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links array<struct<a: int, b: int, times: int>>")


def byte_level_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Each token's bytes and id, from a byte-level BPE vocabulary in JSON; special tokens are left out.

    Such files write printable bytes as themselves and the others as the
    characters from U+0100 on, in order.
    """
    content = json.loads(vocabulary)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, token)): number
            for token, number in content["model"]["vocab"].items() if token not in special}


class Aligner:
    """Cuts texts into windows and tells which tokens overlap in them."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        ranks = byte_level_ranks(byte_level)
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.bytes_a[number] = token
        self.bytes_b = [self._piece(number) for number in range(self.second.get_piece_size())]
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b)]
        self.spaced = [np.array([t[:1] == b" " for t in tokens]) for tokens in (self.bytes_a, self.bytes_b)]
        self.numbers = max(len(self.bytes_a), len(self.bytes_b))
        self.names = [f"{number}{sign}" for sign in ",|;" for number in range(self.numbers)]
        self.lengths = np.array([len(name) for name in self.names])
        self.windows: dict[bytes, tuple[bytes, bytes]] = {}

    def _piece(self, number: int) -> bytes:
        piece = self.second.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(number) else piece.replace("▁", " ").encode()

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Both token id arrays of a space and ``text``; none if the text is empty or a tokenizer changes it."""
        if text:
            a, b, whole = self.first.encode_ordinary(" " + text), self.second.encode(text), b" " + text.encode()
            if self.first.decode_bytes(a) == whole == b"".join([self.bytes_b[i] for i in b]):
                return np.array(a, np.int32), np.array(b, np.int32)
        return np.zeros(0, np.int32), np.zeros(0, np.int32)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[bytes, int, np.ndarray]:
        """The groups of ids between shared ends as text, their number, and the id pairs that overlap."""
        starts = []
        for ids, sizes, spaced in zip((a, b), self.sizes, self.spaced):
            marked = np.flatnonzero(spaced[ids])
            starts.append(((np.cumsum(sizes[ids]) - sizes[ids])[marked], marked))
        (at_a, marked_a), (at_b, marked_b) = starts
        _, in_a, in_b = np.intersect1d(at_a, at_b, assume_unique=True, return_indices=True)
        cuts_a, cuts_b = np.append(marked_a[in_a], len(a)), np.append(marked_b[in_b], len(b))
        # Both sides in one array, window by window: first a's ids, then b's as negative numbers.
        both = np.empty(len(a) + len(b), np.int32)
        both[np.arange(len(a)) + np.repeat(cuts_b[:-1], np.diff(cuts_a))] = a
        both[np.arange(len(b)) + np.repeat(cuts_a[1:], np.diff(cuts_b))] = ~b
        raw, cuts = both.tobytes(), ((cuts_a + cuts_b) * 4).tolist()
        ids = [raw[start:end] for start, end in zip(cuts, cuts[1:])]
        if len(self.windows) >= REMEMBERED:
            self.windows.clear()
        new = [window for window in dict.fromkeys(ids) if window not in self.windows]
        if new:
            self.windows.update(zip(new, self._work_out(new)))
        found = [self.windows[window] for window in ids]
        groups, links = b";".join([window[0] for window in found]), b"".join([window[1] for window in found])
        return groups, groups.count(b"|"), np.frombuffer(links, np.int32).reshape(-1, 2)

    def _work_out(self, windows: list[bytes]) -> list[tuple[bytes, bytes]]:
        """The groups and links of each window. Both sides of a window have equal bytes, so all are done in one go."""
        both = np.frombuffer(b"".join(windows), np.int32)
        a, b = both[both >= 0], ~both[both < 0]
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        # Every stretch between two ends lies in one token of either side.
        ends = np.union1d(ends_a, ends_b)
        links = np.stack([a[np.searchsorted(ends_a, ends)], b[np.searchsorted(ends_b, ends)]], 1).astype(np.int32).tobytes()
        last_a = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a
        last_b = ends_a[np.searchsorted(ends_a, ends_b)] == ends_b
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        count_a, count_b = np.bincount(group_a), np.bincount(group_b)
        # A group is written as a's ids, then b's; what follows an id depends on whether it is its side's last.
        written = np.empty(len(both), np.int64)
        place_b = np.arange(len(b)) + np.cumsum(count_a)[group_b]
        written[np.arange(len(a)) + (np.cumsum(count_b) - count_b)[group_a]] = a + last_a * self.numbers
        written[place_b] = b + last_b * 2 * self.numbers
        text = "".join(map(self.names.__getitem__, written.tolist())).encode()
        stops = np.cumsum([len(window) // 4 for window in windows]) - 1
        ends_text = np.cumsum(self.lengths[written])[stops].tolist()
        ends_links = (8 * (1 + np.searchsorted(ends, ends_b[np.searchsorted(place_b, stops)]))).tolist()
        return [(text[start:end - 1], links[first:last]) for start, end, first, last in
                zip([0, *ends_text], ends_text, [0, *ends_links], ends_links)]


@lru_cache(maxsize=1)
def aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """One for all tasks of a Python process."""
    return Aligner(byte_level, pieces)


def align(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Tokenise every text of ``docs`` both ways and align the tokens; stores the result and returns it.

    ``byte_level`` and ``pieces`` are the contents of a byte-level BPE vocabulary
    (JSON) and a SentencePiece model. One row per input row: the numbers of
    tokens, groups and overlapping token pairs, a hash of all groups written as
    ``a1,a2|b1;a3|b2``, and ``links``: the different id pairs with how often each
    overlaps. Null and empty texts, and texts that a tokenizer doesn't give back
    byte by byte, have no tokens. Repeated rows and null ids stay.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))
    pair = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])

    def aligned(batches):
        both = aligner(*files.value)
        for batch in filter(len, batches):
            rows, links = [], []
            for text in batch.column("text"):
                a, b = both.tokens(text.as_py())
                groups, n_groups, pairs = both.align(a, b)
                rows.append((len(a), len(b), n_groups, len(pairs), hashlib.sha256(groups).hexdigest() if len(a) else ""))
                codes, times = np.unique(np.ascontiguousarray(pairs).view(np.int64), return_counts=True)
                links.append((codes.view(np.int32).reshape(-1, 2), times))
            ids = np.concatenate([ids for ids, _ in links])
            times = np.concatenate([times for _, times in links])
            offsets = np.cumsum([0, *(len(times) for _, times in links)])
            found = pa.StructArray.from_arrays(
                [pa.array(column.astype(np.int32)) for column in (ids[:, 0], ids[:, 1], times)], fields=list(pair))
            counts = [pa.array(column) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), *counts, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    path = job_folder(docs.sparkSession, "token-alignment")
    rows.mapInArrow(aligned, ALIGNED).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def id_pairs(aligned: DataFrame) -> DataFrame:
    """(a, b, documents, best): in how many documents two ids overlap, and whether no other b does more often with that a."""
    pairs = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("documents"))
    return pairs.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def with_pair_counts(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``n_best``, how many overlaps are with their a's best b, and ``count_sum``, the documents of all overlaps' pairs.

    The commonest pairs, of a fixed number, go to all tasks. They make up most
    links, so few rows are left for the join with the others.
    """
    common = F.broadcast(pairs.orderBy(F.desc("documents"), "a", "b").limit(COMMON_PAIRS))
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum")]
    frequent = links.join(common, ["a", "b"]).groupBy("row").agg(*sums)
    rare = links.join(common, ["a", "b"], "left_anti").join(pairs, ["a", "b"]).groupBy("row").agg(*sums)
    total = frequent.unionByName(rare).groupBy("row").agg(*[F.sum(name).alias(name) for name in ("n_best", "count_sum")])
    return aligned.drop("links").join(total, "row", "left").na.fill(0, ["n_best", "count_sum"])
