"""Removal of long passages that repeat anywhere in a corpus, by sorting suffixes.

A byte is removed if it lies in a string of LENGTH bytes that also starts at another place, in the same
text or in any other. Texts are UTF-8 bytes; matches never cross texts.

1. Each place's string of LENGTH bytes has a minimizer, its 64 consecutive bytes with the smallest hash.
   Neighbouring places that share one form a run; equal strings have equal minimizers, so only runs with
   the same minimizer need to meet. Runs with equal content are repeats as a whole and are counted, not
   compared.
2. Where runs of one minimizer differ, as at the edges of a repeated passage, their suffixes are sorted:
   by multikey sorting, eight bytes at a time, to a shallow depth. Suffixes that still agree there share long
   prefixes as a rule; blind tries order them, which look at the text only where suffixes part. What is left
   in a group at LENGTH bytes repeats.
3. A minimizer with more than SORT_RUNS different runs is too much for one task. Its strings are dealt out by
   where the minimizer lies in them and by the bytes around it that they then have in common, in ever
   narrower parts, until each part is small enough to be sorted. Equal strings always share a part.

Null and empty texts have nothing to remove. Repeated rows are each other's repeats.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch
from salesmart.llm.textbytes import mix, prefix_sums, slices, span_hashes
from salesmart.llm.workers import map_batches

LENGTH = 200
SEED_BYTES = 64
SHALLOW_BYTES = 32
SORT_RUNS = 5000
TASK_RUNS = 20_000
# A string holds its minimizer at one of so many places.
SEED_PLACES = LENGTH - SEED_BYTES + 1
_RUN = "text_key binary, minimizer long, content long, start long, places long"


def shared_prefixes(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of `starts` whose next `length` bytes (a multiple of 8) recur, in sorted order, with group numbers."""
    eight = np.ndarray((max(0, len(data) - 7),), ">u8", np.ascontiguousarray(data), strides=(1,))
    active, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, min(SHALLOW_BYTES, length), 8):
        active, group = _branch(active, group, eight[starts[active] + depth])
    return _blind_tries(eight, starts, active, group, SHALLOW_BYTES, length)


def _branch(active: np.ndarray, group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The members of each group sorted and grouped by `key`, without those that are alone.

    A group's number is the place of its first member in the sorted order of all suffixes.
    """
    order = np.lexsort((key.astype(np.uint64), group))
    active, group, key = active[order], group[order], key[order]
    outer = np.append(True, group[1:] != group[:-1])[: len(group)]
    new = outer | np.append(True, key[1:] != key[:-1])[: len(group)]
    at = np.arange(len(group))
    group = group + at - np.maximum.accumulate(np.where(outer, at, 0))
    group = group[np.maximum.accumulate(np.where(new, at, 0))]
    alone = new & np.append(new[1:], True)[: len(group)]
    return active[~alone], group[~alone]


def _blind_tries(eight: np.ndarray, starts: np.ndarray, active: np.ndarray, group: np.ndarray, depth: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that agree for `length` bytes, from groups that agree for `depth` bytes.

    Each group becomes a trie, and all tries grow together, one node a turn. A node holds how far its suffixes
    agree and the eight bytes that tell its branches apart; the bytes in between are compared with a single
    suffix of the node and are not part of the trie.
    """
    ended = [(active[:0], group[:0])]
    while len(active):
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        size = np.diff(np.append(first, len(group)))
        own, leaf = starts[active], np.repeat(starts[active[first]], size)
        agreed, rest = np.full(len(active), length), np.arange(len(active))
        for at in range(depth, length, 8):
            same = eight[own[rest] + at] == eight[leaf[rest] + at]
            agreed[rest[~same]] = at
            rest = rest[same]
        node = np.repeat(np.minimum.reduceat(agreed, first), size)
        inner = node < length
        ended.append((active[~inner], group[~inner]))
        active, group, node = active[inner], group[inner], node[inner]
        if len(active):
            depth = int(node.min()) + 8
            active, group = _branch(active, group, eight[starts[active] + node])
    active, group = (np.concatenate(parts) for parts in zip(*ended, strict=True))
    order = np.argsort(group, kind="stable")
    return active[order], group[order]


def _runs(batches):
    window = SEED_PLACES
    for batch in batches:
        for first, data, offsets in slices(batch.column("text")):
            n = len(data)
            if n < LENGTH:
                continue
            sums = prefix_sums(data)
            at = np.arange(n - SEED_BYTES + 1)
            seeds = (span_hashes(sums, at, at + SEED_BYTES) & np.uint64(0xFFFFFFFFF0000000)) | at.astype(np.uint64)
            padded = np.full(-(-len(seeds) // window) * window, np.iinfo(np.uint64).max)
            padded[: len(seeds)] = seeds
            blocks = padded.reshape(-1, window)
            ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
            behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
            places = n - LENGTH + 1
            least = np.minimum(behind[:places], ahead[window - 1 : window - 1 + places]) & np.uint64(0xFFFFFFF)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:places]
            inside = np.arange(places) + LENGTH <= offsets[row + 1]
            new = np.append(True, (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]) & inside
            start = np.flatnonzero(new)
            end = np.append(start[1:], places)
            end = np.minimum(end, offsets[row[start] + 1] - LENGTH + 1)
            seed = least[start].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("text_key").take(pa.array(first + row[start])),
                    pa.array(span_hashes(sums, seed, seed + SEED_BYTES).view(np.int64)),
                    pa.array(span_hashes(sums, start, end + LENGTH - 1).view(np.int64)),
                    pa.array(start - offsets[row[start]]),
                    pa.array(end - start),
                ],
                ["text_key", "minimizer", "content", "start", "places"],
            )


def _cut(batches):
    """The bytes of the wanted runs of each text."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for i, wanted in enumerate(batch.column("wanted").to_pylist()):
            text = texts[i].as_py()
            rows = [{**run, "text_key": batch.column("text_key")[i].as_py(), "piece": text[run["start"] : run["start"] + run["places"] + LENGTH - 1]} for run in wanted]
            yield pa.RecordBatch.from_pylist(rows, _PIECE)


_PIECE = pa.schema([("minimizer", pa.int64()), ("runs", pa.int64()), ("text_key", pa.binary()), ("start", pa.int64()), ("places", pa.int64()), ("piece", pa.binary())])
_SPAN = "text_key binary, start long, end long"


def _places(pieces: pa.Array, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the pieces, every place of `length` bytes in them, the piece that holds it and its position there."""
    pieces = pieces.to_pylist()
    sizes = np.array([len(p) for p in pieces])
    begin, count = np.cumsum(sizes) - sizes, sizes - length + 1
    owner = np.repeat(np.arange(len(pieces)), count)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return np.frombuffer(b"".join(pieces), np.uint8), begin[owner] + inner, owner, inner


def _sorted_repeats(group: pa.Table) -> pa.Table:
    """The spans of bytes in repeated strings, for a share of the minimizers."""
    group = group.combine_chunks()
    data, starts, owner, inner = _places(group.column("piece"))
    found = np.sort(shared_prefixes(data, starts)[0])
    owner, inner = owner[found], inner[found]
    new = np.append(True, (owner[1:] != owner[:-1]) | (inner[1:] != inner[:-1] + 1))[: len(found)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(found))[: len(first)] - 1
    base = group.column("start").to_numpy()[owner[first]]
    return pa.table({"text_key": group.column("text_key").take(pa.array(owner[first])), "start": base + inner[first], "end": base + inner[last] + LENGTH})


_PART = "minimizer long, part long, content long, text_key binary, start long, places long, piece binary"


def _parts(batches, bits: int):
    """Each piece cut by where its strings hold the minimizer, in 2**bits ranges.

    The strings of a range have all but a range's width of their bytes in the same places around the
    minimizer; `part` is a hash of these.
    """
    for whole in batches:
        for row in range(0, len(whole), 2000):
            batch = whole.slice(row, 2000)
            data, starts, owner, inner = _places(batch.column("piece"), SEED_BYTES)
            sums = prefix_sums(data)
            minimizer = batch.column("minimizer").to_numpy().view(np.uint64)
            found = np.flatnonzero(span_hashes(sums, starts, starts + SEED_BYTES) == minimizer[owner])
            # A string's minimizer is the leftmost of equal ones, and so is that of the whole piece.
            found = found[np.unique(owner[found], return_index=True)[1]]
            seed, place = inner[found], starts[found]
            least = seed - batch.column("places").to_numpy() + 1
            lowest, highest = (least << bits) // SEED_PLACES, (seed << bits) // SEED_PLACES
            count = highest - lowest + 1
            i = np.repeat(np.arange(len(batch)), count)
            part = np.arange(len(i)) - np.repeat(np.cumsum(count) - count - lowest, count)
            low, high = -((-part * SEED_PLACES) >> bits), -((-(part + 1) * SEED_PLACES) >> bits) - 1
            some = np.flatnonzero(np.minimum(high, seed[i]) >= np.maximum(low, least[i]))
            i, part, low, high = i[some], part[some], low[some], high[some]
            common = span_hashes(sums, place[i] - low, place[i] - high + LENGTH)
            before, after = np.minimum(high, seed[i]), np.maximum(low, least[i])
            start, end = place[i] - before, place[i] - after + LENGTH
            text = data.tobytes()
            columns = {
                "minimizer": batch.column("minimizer").take(pa.array(i)),
                "part": pa.array(mix(common + part.astype(np.uint64)).view(np.int64)),
                "content": pa.array(span_hashes(sums, start, end).view(np.int64)),
                "text_key": batch.column("text_key").take(pa.array(i)),
                "start": pa.array(batch.column("start").to_numpy()[i] + seed[i] - before),
                "places": pa.array(before - after + 1),
                "piece": pa.array([text[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary()),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _divided(pieces: DataFrame, scratch: Scratch) -> tuple[list[DataFrame], list[DataFrame]]:
    """Pieces in parts of at most SORT_RUNS, and the spans found to repeat as a whole on the way."""
    small, spans = [], []
    # With eight bits, a range is one place and the strings of a part are equal.
    for bits in (2, 4, 6, 8):
        small.append(pieces.where(F.col("runs") <= SORT_RUNS))
        large = pieces.where(F.col("runs") > SORT_RUNS)
        if large.isEmpty():
            break
        parts = scratch.keep(map_batches(large, partial(_parts, bits=bits), _PART), "parts")
        contents = scratch.keep(parts.groupBy("part", "content").agg(F.count("*").alias("n")), "contents")
        spans.append(_ends(parts.join(contents.where("n > 1"), ["part", "content"])))
        several = contents.groupBy("part").agg(F.count("*").alias("runs")).where("runs > 1")
        pieces = scratch.keep(parts.join(several, "part").dropDuplicates(["part", "content"]).select(*pieces.columns), "pieces")
    return small, spans


def _ends(runs: DataFrame) -> DataFrame:
    """The bytes that the strings of each run cover."""
    return runs.select("text_key", "start", (F.col("start") + F.col("places") + LENGTH - 1).alias("end"))


def repeated_spans(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """(text_key, spans) for the texts of `docs` (text_key, text) that hold repeats; spans may overlap."""
    runs = scratch.keep(map_batches(docs.where(F.octet_length("text") >= LENGTH), _runs, _RUN), "runs")
    contents = runs.groupBy("minimizer", "content").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "start", "places")).alias("one"))
    contents = scratch.keep(contents, "contents")
    whole = runs.join(contents.where("n > 1").select("minimizer", "content"), ["minimizer", "content"])
    several = contents.groupBy("minimizer").agg(F.count("*").alias("runs")).where("runs > 1")
    apart = contents.join(several, "minimizer").select("minimizer", "runs", "one.*")
    wanted = apart.groupBy("text_key").agg(F.collect_list(F.struct("minimizer", "runs", "start", "places")).alias("wanted"))
    texts = docs.join(wanted, "text_key").select("text_key", "text", "wanted")
    pieces = map_batches(texts, _cut, "minimizer long, runs long, text_key binary, start long, places long, piece binary")
    # Rows with one text bring its runs once each.
    pieces = scratch.keep(pieces.dropDuplicates(["minimizer", "text_key", "start"]).withColumn("part", F.col("minimizer")), "pieces")
    small, spans = _divided(pieces, scratch)
    small = reduce(DataFrame.union, small)
    shares = max(1, small.count() // TASK_RUNS)
    sorted_ = small.withColumn("share", F.pmod(F.xxhash64("part"), F.lit(shares))).groupBy("share").applyInArrow(_sorted_repeats, _SPAN)
    return reduce(DataFrame.union, [_ends(whole), *spans, sorted_]).groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for every row of `docs` (doc_id, text).

    `removed` is an array of (start, end) byte positions, sorted and apart from each other; `kept` holds
    the other bytes, which need not be valid UTF-8 where a passage ends inside a character.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("text_key", F.unhex(F.md5("text")))
    spans = scratch.keep(repeated_spans(rows.select("text_key", "text"), scratch), "spans")
    joined = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "text_key").join(spans, "text_key", "left").drop("text_key")
    return map_batches(joined, _without, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def _without(batches):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
            merged: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            edges = [0, *[x for span in merged for x in span], len(text)]
            sizes.append(len(text))
            removed.append([{"start": a, "end": b} for a, b in merged])
            kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])
