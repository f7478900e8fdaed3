"""Removes passages that an earlier document already has, by suffix arrays.

Documents are dealt into shards.  A suffix array needs all copies of a passage in one
place, yet most text has no copy, so only text that may repeat is brought together:

1. Every window of ``min_bytes`` bytes is represented by its anchor, the smallest hash of
   the shorter strings inside it.  Equal windows have equal anchors, and neighbouring
   windows mostly share theirs, so a shard lists only about one anchor in 14 bytes.
2. Anchors that only one document has are dropped.  The rest of the text goes, in
   pieces of consecutive windows with one anchor, to the bucket of that anchor.
   Equal pieces of a shard are sent once.
3. A bucket sorts all suffixes of its pieces that hold a window.  Scanning the lengths
   of their common prefixes with a stack yields the tree of common-prefix intervals.
   An interval whose suffixes differ in the character before them is a maximal repeat;
   the others are part of a longer one.  All occurrences of a maximal repeat but those
   of its smallest document are to be removed.  A repeat longer than a piece is found
   in parts, one for each of its pieces.
4. Each shard applies that to its documents.

An anchor in a very common passage borders on ever new text.  If it has more than
``HOT_CONTEXTS`` different pieces, these are sent window by window, and each window goes to
a bucket of its own choice, so that no bucket receives all documents with the passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashing import chunks, powers
from .tables import read_corpus

MIN_BYTES = 50
MORE_WINDOWS = 30  # a piece has at most so many windows besides its first
HOT_CONTEXTS = 4096
BATCH_BYTES = 1 << 20  # pieces whose suffixes are sorted at once, as long as their anchors allow
LAST = 2**63 - 1

_MIX = np.uint64(0xD6E8FEB86659FD93)
_KEY = np.uint64(2**48 - 1)


class Pieces:
    """Runs of consecutive windows with one anchor, of a shard's documents; arrays of equal length.

    ``document`` is the place of the document in the shard and ``start`` the first byte in it.
    With ``wanted``, a sorted array of anchors, others are left out and the ``text`` is kept;
    pieces of ``hot`` anchors have one window each.
    """

    def __init__(self, bodies: list[bytes], size: int, wanted: np.ndarray | None = None, hot: np.ndarray | None = None):
        parts, texts, first = [], [], 0
        for chunk in chunks(bodies):
            found, text = self._find(chunk, size, wanted, hot)
            found[1] += first
            parts.append(found)
            texts.append(text)
            first += len(chunk)
        none = [np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, np.uint64)]
        self.anchor, self.document, self.start, self.length, self.digest = map(np.concatenate, zip(none, *parts, strict=True))
        self.text = np.concatenate([np.empty(0, np.uint8), *texts])

    @staticmethod
    def _find(bodies: list[bytes], size: int, wanted, hot) -> tuple[list[np.ndarray], np.ndarray]:
        text = np.frombuffer(b"".join(bodies) + bytes(size), np.uint8)
        up, down = powers(len(text) + 1)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text + np.uint64(1)) * up[:-1], out=sums[1:])
        inner = size // 2 - 1
        least = (sums[inner:] - sums[:-inner]) * down[:len(sums) - inner]
        least = (least ^ least >> np.uint64(32)) * _MIX
        width, windows = 1, size - inner + 1
        while width < windows:
            step = min(width, windows - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        lengths = np.array([len(body) for body in bodies])
        begins = np.cumsum(lengths) - lengths
        counts = np.maximum(0, lengths - size + 1)
        document = np.repeat(np.arange(len(bodies)), counts)
        at = np.arange(counts.sum()) + (begins - (np.cumsum(counts) - counts))[document]
        least = least[at]
        new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (document[1:] != document[:-1])])[:len(at)])
        run = np.diff(np.append(new, len(at)))
        anchor = (least[new] * _MIX ^ least[new] >> np.uint64(32)) & _KEY
        limit = np.full(len(new), MORE_WINDOWS + 1)
        if wanted is not None:
            chosen = is_in(anchor, wanted)
            new, run, anchor = new[chosen], run[chosen], anchor[chosen]
            limit = np.where(is_in(anchor, hot), 1, MORE_WINDOWS + 1)
        count = -(-run // limit)
        part = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        new, run, limit, anchor = (np.repeat(x, count) for x in (new, run, limit, anchor))
        begin = at[new] + part * limit
        length = np.minimum(limit, run - part * limit) + size - 1
        digest = (sums[begin + length] - sums[begin]) * down[begin]
        own = text[spread(begin, length)] if wanted is not None else text[:0]
        return [anchor, document[new], begin - begins[document[new]], length, digest], own


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value occurs in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...``, ``count`` of them for each start."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def groups(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins, and how long it is."""
    starts = np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])[:len(sorted_values)])
    return starts, np.diff(np.append(starts, len(sorted_values)))


def dealt(name: str, to: np.ndarray, columns: dict[str, np.ndarray], **more) -> pd.DataFrame:
    """One row for each value of ``to``, holding its part of each array compressed; ``anchor``s take six bytes each."""
    order = np.argsort(to, kind="stable")
    starts, counts = groups(to[order])
    out = {name: to[order][starts], **{key: np.full(len(starts), value) for key, value in more.items()}}
    for key, values in columns.items():
        values = values[order]
        if key == "anchor":
            values = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
        out[key] = packed(values[a:a + n] for a, n in zip(starts, counts, strict=True))
    return pd.DataFrame(out)


def packed(parts: Iterable[np.ndarray]) -> list[bytes]:
    import zstandard

    compressor = zstandard.ZstdCompressor(3)
    return [compressor.compress(part.tobytes()) for part in parts]


def unpacked(parts: pd.Series) -> list[bytes]:
    import zstandard

    decompressor = zstandard.ZstdDecompressor()
    return [decompressor.decompress(part) if part is not None else b"" for part in parts]


def gathered(parts: pd.Series, dtype: str) -> np.ndarray:
    joined = b"".join(unpacked(parts))
    if dtype != "anchor":
        return np.frombuffer(joined, dtype)
    out = np.zeros((len(joined) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(joined, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def digests(text: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The digest of each stretch of ``text``, as ``Pieces`` has it; ``begins`` must not decrease."""
    out = [np.empty(0, np.uint64)]
    low = 0
    while low < len(begins):
        high = max(low + 1, int(np.searchsorted(begins, begins[low] + BATCH_BYTES)))
        first, last = int(begins[low]), int((begins[low:high] + lengths[low:high]).max())
        up, down = powers(last - first + 1)
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum((text[first:last] + np.uint64(1)) * up[:-1], out=sums[1:])
        begin = begins[low:high] - first
        out.append((sums[begin + lengths[low:high]] - sums[begin]) * down[begin])
        low = high
    return np.concatenate(out)


def batches(anchor: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of the strings, sorted by anchor, with about ``BATCH_BYTES`` of text each and no anchor in two of them."""
    starts, many = groups(anchor)
    ends, size, low = np.cumsum(lengths), 0, 0
    for high in (starts + many).tolist():
        if ends[high - 1] - size >= BATCH_BYTES or high == len(anchor):
            yield low, high
            low, size = high, ends[high - 1]


def common_prefix_intervals(common: np.ndarray, least: int) -> np.ndarray:
    """The intervals ``(first, last, depth)`` of sorted suffixes that share ``depth >= least`` characters, none being extendable.

    ``common[i]`` is the length of the common prefix of suffixes ``i`` and ``i + 1``.
    """
    found, depths, firsts = [], [], []
    deep = common >= least
    scanned = np.flatnonzero(np.append(deep, False) | np.concatenate([[False], deep]))
    for at, depth in zip(scanned.tolist(), np.where(deep, common, 0)[np.minimum(scanned, max(0, len(common) - 1))].tolist(), strict=True):
        depth = 0 if at == len(common) else depth
        first = at
        while depths and depths[-1] > depth:
            first = firsts.pop()
            found.append((first, at, depths.pop()))
        if depth and (not depths or depths[-1] < depth):
            depths.append(depth)
            firsts.append(first)
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def maximal_repeats(text: np.ndarray, lengths: np.ndarray, owner: np.ndarray, size: int,
                    copied: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """All occurrences of the maximal repeats of ``size`` bytes or more in distinct strings.

    ``text`` holds the strings one after the other, and ``owner`` the smallest document of
    each.  Returns for every occurrence the string, first and last byte (exclusive), and
    the smallest document that has the repeat.

    ``copied`` marks strings that occur several times.  Of a copy, only the suffix from
    its start enters the array: it makes the whole string a repeat, and before all
    others stands the same character as in the string itself.  An occurrence in a
    string stands for those in all its copies.
    """
    width = -(-(size + MORE_WINDOWS) // 8) * 8
    count = lengths - size + 1
    string, offset = np.repeat(np.arange(len(lengths)), count), spread(np.zeros(len(lengths), np.int64), count)
    # A suffix whose first window is unique shares no interval, so it need not be sorted.
    windows = digests(text, (np.cumsum(lengths) - lengths)[string] + offset, np.full(len(string), size))
    copies = np.empty(0, np.int64) if copied is None else np.flatnonzero(copied)
    windows = np.concatenate([windows, windows[(np.cumsum(count) - count)[copies]]])
    is_copy = np.arange(len(windows)) >= len(string)
    string, offset = np.concatenate([string, copies]), np.concatenate([offset, 0 * copies])
    order = np.argsort(windows, kind="stable")
    starts, many = groups(windows[order])
    chosen = np.sort(order[np.repeat(many > 1, many)])
    string, offset, is_copy = string[chosen], offset[chosen], is_copy[chosen]
    if not len(string):
        return tuple(np.empty(0, np.int64) for _ in range(4))
    padded = np.zeros((len(lengths), 2 * width), np.uint8)
    padded[np.repeat(np.arange(len(lengths)), lengths), spread(np.zeros(len(lengths), np.int64), lengths)] = text
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)[string, offset]
    rest = lengths[string] - offset
    order = np.lexsort((rest, *suffixes.view(">u8").astype(np.uint64).T[::-1]))
    suffixes, string, offset, rest, is_copy = suffixes[order], string[order], offset[order], rest[order], is_copy[order]
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    first, last, depth = common_prefix_intervals(np.minimum(common, np.minimum(rest[1:], rest[:-1])), size).T
    before = np.where(offset > 0, padded[string, offset - 1].astype(np.int64), -1 - np.arange(len(offset)))  # a string's start is like no other
    changes = np.cumsum(np.concatenate([[0], before[1:] != before[:-1]]))
    diverse = changes[last] > changes[first]
    first, last, depth = first[diverse], last[diverse], depth[diverse]
    if not len(first):
        return tuple(np.empty(0, np.int64) for _ in range(4))
    earliest = np.minimum.reduceat(np.append(owner[string], LAST), np.stack([first, last + 1], axis=1).ravel())[::2]
    occurs, many = spread(first, last - first + 1), last - first + 1
    depth, earliest = np.repeat(depth, many)[~is_copy[occurs]], np.repeat(earliest, many)[~is_copy[occurs]]
    occurs = occurs[~is_copy[occurs]]
    return string[occurs], offset[occurs], offset[occurs] + depth, earliest


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``removed`` (spans of bytes) and ``kept``, the bytes outside them.

    Removed is every byte inside a string of ``min_bytes`` (16 or more) that also lies in a document
    with a smaller ``doc_id``, as judged on the input.  Equal ids never remove each other's
    text.  A NULL text is empty; a NULL id counts as larger than all others.
    """
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = (docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("body"))
              .withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(2 * count)).cast("int")))

    def list_anchors(rows: pd.DataFrame) -> pd.DataFrame:
        pieces = Pieces(rows["body"].tolist(), min_bytes)
        order = np.lexsort((pieces.digest, pieces.anchor))
        anchor, digest, document = pieces.anchor[order], pieces.digest[order], pieces.document[order]
        starts, _ = groups(anchor)
        new = np.concatenate([[1], (digest[1:] != digest[:-1]) | (anchor[1:] != anchor[:-1])])[:len(anchor)]
        if len(starts):
            contexts = np.minimum(127, np.add.reduceat(new, starts))
            shared = np.minimum.reduceat(document, starts) < np.maximum.reduceat(document, starts)
        else:
            contexts = shared = np.empty(0, np.int64)
        return dealt("bucket", (anchor[starts] % np.uint64(count)).astype(np.int32),
                     {"anchor": anchor[starts], "state": (contexts + 128 * shared).astype(np.uint8)},
                     shard=int(rows["shard"].iloc[0]))

    def select_anchors(rows: pd.DataFrame) -> pd.DataFrame:
        anchor, state = gathered(rows["anchor"], "anchor"), gathered(rows["state"], "u1")
        shard = np.repeat(rows["shard"].to_numpy(), [len(part) for part in unpacked(rows["state"])])
        order = np.argsort(anchor, kind="stable")
        anchor, state, shard = anchor[order], state[order].astype(np.int64), shard[order]
        starts, many = groups(anchor)
        repeats = np.repeat((many > 1) | (np.maximum.reduceat(state, starts) > 127), many)
        hot = np.repeat(np.add.reduceat(state & 127, starts) > HOT_CONTEXTS, many)
        return dealt("shard", shard[repeats], {"anchor": anchor[repeats], "hot": hot[repeats].astype(np.uint8)})

    def cut_pieces(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        rows, (wanted, hot) = rows.sort_values("doc_id"), known_anchors(anchors)
        pieces, ids = Pieces(rows["body"].tolist(), min_bytes, wanted, hot), rows["doc_id"].to_numpy()
        order = np.argsort(pieces.digest, kind="stable")  # of equal pieces that of the smallest document comes first
        starts, many = groups(pieces.digest[order])
        chosen, last = order[starts], order[starts + many - 1]
        is_hot = is_in(pieces.anchor[chosen], hot)
        bucket = np.where(is_hot, pieces.digest[chosen] * _MIX >> np.uint64(20), pieces.anchor[chosen]) % np.uint64(count)
        by = np.argsort(bucket, kind="stable")
        chosen, last, is_hot, bucket = chosen[by], last[by], is_hot[by], bucket[by].astype(np.int32)
        length, begins = pieces.length[chosen], np.cumsum(pieces.length) - pieces.length
        several = ids[pieces.document[last]] > ids[pieces.document[chosen]]
        out = dealt("bucket", bucket, {
            "anchor": pieces.anchor[chosen], "doc": ids[pieces.document[chosen]],
            "state": (length + (several * 1 + is_hot * 2 << 12)).astype("<u2")}, shard=int(rows["shard"].iloc[0]) if len(rows) else 0)
        text, ends = pieces.text[spread(begins[chosen], length)], np.append(0, np.cumsum(length))
        starts, many = groups(bucket)
        out["text"] = packed(text[ends[a]:ends[a + n]] for a, n in zip(starts, many, strict=True))
        return out

    def find_repeats(rows: pd.DataFrame) -> pd.DataFrame:
        anchor, doc = gathered(rows["anchor"], "anchor"), gathered(rows["doc"], "<i8")
        state, text = gathered(rows["state"], "<u2").astype(np.int64), gathered(rows["text"], "u1")
        shard = np.repeat(rows["shard"].to_numpy(), [len(part) // 2 for part in unpacked(rows["state"])])
        length, latest = state & 4095, np.where(state >> 12 & 1, LAST, doc)  # some document of the shard is later than doc
        begins = np.cumsum(length) - length
        digest = digests(text, begins, length)
        order = np.lexsort((doc, digest, anchor))
        starts, many = groups(digest[order])
        one, owner = order[starts], doc[order[starts]]
        copied = (many > 1) | (latest[one] > owner)
        found = [np.empty(0, np.int64)] * 4
        for a, b in batches(anchor[one], length[one]):  # equal windows have one anchor, so batches share no repeats
            part = maximal_repeats(text[spread(begins[one[a:b]], length[one[a:b]])], length[one[a:b]], owner[a:b], min_bytes, copied[a:b])
            found = [np.concatenate(x) for x in zip(found, (part[0] + a, *part[1:]), strict=True)]
        copies = order[spread(starts[found[0]], many[found[0]])]
        first, end, earliest = (np.repeat(x, many[found[0]]) for x in found[1:])
        removes = earliest < latest[copies]
        copies, first, end, earliest = copies[removes], first[removes], end[removes], earliest[removes]
        return dealt("shard", shard[copies], {
            "anchor": anchor[copies], "hot": (state[copies] >> 13).astype(np.uint8), "digest": digest[copies],
            "span": np.stack([first, end], axis=1).astype("<u2").reshape(-1, 2), "earliest": earliest.astype("<i8")})

    def cut_repeats(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        bodies, ids = rows["body"].tolist(), rows["doc_id"].to_numpy()
        pieces = Pieces(bodies, min_bytes, *known_anchors(found))
        digest, span, earliest = gathered(found["digest"], "<u8"), gathered(found["span"], "<u2").reshape(-1, 2), gathered(found["earliest"], "<i8")
        order = np.argsort(digest)
        low, high = (np.searchsorted(digest[order], pieces.digest, side) for side in ("left", "right"))
        piece, hit = np.repeat(np.arange(len(low)), high - low), order[spread(low, high - low)]
        removes = earliest[hit] < ids[pieces.document[piece]]
        piece, hit = piece[removes], hit[removes]
        document = pieces.document[piece]
        begins = np.cumsum([0] + [len(body) + 1 for body in bodies])  # the gap keeps spans of neighbours apart
        first, end = (begins[document] + pieces.start[piece] + span[hit, side] for side in (0, 1))
        order = np.argsort(first)
        first, end, document = first[order], np.maximum.accumulate(end[order]), document[order]
        new = np.flatnonzero(np.concatenate([[True], first[1:] > end[:-1]])[:len(first)])
        spans: list[list] = [[] for _ in bodies]
        for doc, a, b in zip(document[new], first[new], end[np.append(new[1:], len(end))[:len(new)] - 1], strict=True):
            spans[doc].append({"start": int(a - begins[doc]), "end": int(b - begins[doc])})
        kept = [b"".join(body[a["end"]:b["start"]] for a, b in zip([{"end": 0}, *gone], [*gone, {"start": len(body)}], strict=True))
                for body, gone in zip(bodies, spans, strict=True)]
        return pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64").mask(rows["doc_id"] == LAST), "n_bytes": [len(b) for b in bodies],
                             "removed": spans, "kept": kept})

    def known_anchors(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        anchor, hot = gathered(rows["anchor"], "anchor"), gathered(rows["hot"], "u1").astype(bool)
        return np.unique(anchor), np.unique(anchor[hot])

    anchors = shards.groupBy("shard").applyInPandas(list_anchors, "bucket int, shard int, anchor binary, state binary")
    repeated = anchors.groupBy("bucket").applyInPandas(select_anchors, "shard int, anchor binary, hot binary")
    pieces = shards.groupBy("shard").cogroup(repeated.groupBy("shard")).applyInPandas(
        cut_pieces, "bucket int, shard int, anchor binary, doc binary, state binary, text binary")
    found = pieces.groupBy("bucket").applyInPandas(
        find_repeats, "shard int, anchor binary, hot binary, digest binary, span binary, earliest binary")
    return shards.groupBy("shard").cogroup(found.groupBy("shard")).applyInPandas(
        cut_repeats, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document earlier documents already have, and a digest of what is left."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start)
    return remove_repeats(read_corpus(spark, root, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
