"""Cut passages that an earlier document has as well, however they are placed, by suffix arrays.

Two equal passages share their windows of ``least`` bytes. Each window goes by the least hash
among the shorter strings in it, so equal windows go by the same key wherever they lie,
and neighbours mostly share one. Only keys that several documents hold are
followed up: the pieces of text around them are dealt out by key and sorted in suffix arrays.

The arrays are built in two stages. Suffixes smaller than their successor are sorted directly. A
scan over the buckets of first bytes then places the others: each stands in the order of
its successor. Where neighbours in the array have a window in common, the
smallest document holding it keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.components import written

#: Bytes of the strings whose hashes make a window's key.
KEY_BYTES = 24
#: Windows of a piece at most, and bytes of text that are hashed or sorted together.
PIECE_WINDOWS, BLOCK_BYTES = 64, 2_000_000
#: Keys, and pieces of text, that a task gathers before it deals them out.
DEALT_KEYS, DEALT_PIECES = 1_000_000, 150_000
#: Texts with one key from which its windows go by themselves, each by its own hash.
CROWDED = 100_000
#: Bits of a text's hash that stand for it, and of a key within its bucket.
MARK_BITS, SHORT_BITS = 48, 32


def numbers_at(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each position on as a number."""
    out = np.empty(max(0, len(data) - 7), np.uint64)
    for k in range(min(8, len(out))):
        out[k::8] = data[k : k + (len(data) - k) // 8 * 8].view(f"{order}u8")[: len(out[k::8])]
    return out


def window_keys(data: np.ndarray, least: int) -> np.ndarray:
    """For each window of ``least`` bytes the smallest hash of the strings in it."""
    if len(data) < least:
        return np.zeros(0, np.uint64)
    eight = numbers_at(data)
    n = len(data) - KEY_BYTES + 1
    hashes = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
    for k, factor in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9)):
        hashes ^= hashes >> np.uint64(29)
        hashes += eight[k : k + n]
        hashes *= np.uint64(factor)
    hashes ^= hashes >> np.uint64(32)
    width, done = least - KEY_BYTES + 1, 1
    while done * 2 <= width:
        hashes, done = np.minimum(hashes[:-done], hashes[done:]), done * 2
    return np.minimum(hashes[: len(hashes) - width + done], hashes[width - done :])


def key_runs(texts: list[bytes], least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows with one key, block by block: ``(text, start, windows, key)``; windows never leave their text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    for first in range(0, len(data), BLOCK_BYTES):
        keys = window_keys(data[first : first + BLOCK_BYTES + least - 1], least)
        if not len(keys):
            continue
        inside = np.ones(len(keys) + 1, bool)
        inside[-1] = False
        low, high = np.searchsorted(ends, [first, first + len(keys) + least], "right")
        for end in ends[low : high + 1].tolist():
            inside[max(0, end - least + 1 - first) : max(0, end - first)] = False
        change = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (inside[1:-1] != inside[:-2]), True])
        start, windows = change[:-1], np.diff(change)
        start, windows = start[inside[start]], windows[inside[start]]
        pieces = -(-windows // PIECE_WINDOWS)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        windows = np.minimum(np.repeat(windows, pieces) - nth * PIECE_WINDOWS, PIECE_WINDOWS)
        start = np.repeat(start, pieces) + nth * PIECE_WINDOWS
        text = np.searchsorted(ends, start + first, "right")
        yield text, start + first - np.r_[0, ends][text], windows, keys[start].view(np.int64)


def bucket_bits(parts: int) -> int:
    """Leading bits of a key that name its bucket: some sixteen buckets for each partition."""
    return (16 * parts - 1).bit_length()


def short_keys(keys: np.ndarray, parts: int) -> np.ndarray:
    """Bucket and some further bits: enough to tell keys apart; a rare confusion only adds pieces to be compared."""
    return (keys.view(np.uint64) >> np.uint64(64 - bucket_bits(parts) - SHORT_BITS)).view(np.int64)


def _by_text(marks: np.ndarray, keys: np.ndarray) -> pd.DataFrame:
    order = np.argsort(marks, kind="stable")
    cuts = np.flatnonzero(marks[order][1:] != marks[order][:-1]) + 1
    return pd.DataFrame({"mark": marks[order][np.append(0, cuts)], "keys": np.split(keys[order], cuts)})


def _held_by_several(keys: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort by key; whether two or more texts hold the key, and which row is the first of its key."""
    order = np.lexsort((marks, keys))
    keys, marks = keys[order], marks[order]
    first = np.append(True, keys[1:] != keys[:-1])
    starts = np.flatnonzero(first)
    last = np.append(starts[1:], len(keys)) - 1
    return np.repeat(marks[starts] != marks[last], last - starts + 1), keys, marks, first


def shared_keys(texts: DataFrame, least: int) -> DataFrame:
    """Short keys that two or more different texts hold, for each of these: ``(mark, keys)``.

    A task already knows the keys that several of its own texts hold. It hands on each
    key once, with one text, so that a passage of very many documents stays small.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(keys: np.ndarray, marks: np.ndarray, known: bool) -> pd.DataFrame:
        buckets = keys >> SHORT_BITS
        cuts = np.append(np.flatnonzero(np.diff(buckets, prepend=-1)), len(keys)).tolist()
        low, six = keys.astype(np.uint32), marks.view(np.uint8).reshape(-1, 8)[:, : MARK_BITS // 8]
        spans = list(zip(cuts[:-1], cuts[1:]))
        return pd.DataFrame({
            "bucket": buckets[cuts[:-1]], "known": known,
            "keys": [low[a:b].tobytes() for a, b in spans], "marks": [six[a:b].tobytes() for a, b in spans],
        })

    def unpacked(bucket: int, keys: bytes, marks: bytes) -> tuple[np.ndarray, np.ndarray]:
        six = np.frombuffer(marks, np.uint8).reshape(-1, MARK_BITS // 8)
        whole = np.pad(six, ((0, 0), (0, 8 - MARK_BITS // 8)))
        return np.frombuffer(keys, np.uint32).astype(np.int64) | (bucket << SHORT_BITS), whole.view(np.int64)[:, 0]

    def deal(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
        shared, keys, marks, first = _held_by_several(*(np.concatenate(x) for x in zip(*held)))
        yield packed(keys[shared], marks[shared], True)
        yield packed(keys[first], marks[first], False)

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            own = batch["mark"].to_numpy(np.int64)
            for text, _, _, keys in key_runs(batch["data"].tolist(), least):
                held.append((short_keys(keys, parts), own[text]))
                size += len(keys)
                if size >= DEALT_KEYS:
                    yield from deal(held)
                    held, size = [], 0
        if held:
            yield from deal(held)

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def settle(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
            shared, keys, marks, _ = _held_by_several(*(np.concatenate(x) for x in zip(*held)))
            if shared.any():
                yield _by_text(marks[shared], keys[shared])

        held, bucket = [], None
        for batch in batches:
            for b, known, *packs in batch.itertuples(index=False):
                keys, marks = unpacked(b, *packs)
                if known:
                    yield _by_text(marks, keys)
                    continue
                if b != bucket and held:
                    yield from settle(held)
                    held = []
                bucket = b
                held.append((keys, marks))
        if held:
            yield from settle(held)

    dealt = texts.select("mark", "data").mapInPandas(anchors, "bucket long, known boolean, keys binary, marks binary")
    found = dealt.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInPandas(meet, "mark long, keys array<long>")
    return found.groupBy("mark").agg(F.array_distinct(F.flatten(F.collect_list("keys"))).alias("keys"))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes, sorted by their first ``depth`` bytes; the order of equal ones is open."""
    n = len(data)
    change = np.append(data[1:] != data[:-1], True)
    following = np.flatnonzero(change)[np.cumsum(change) - change]  # where the run of one byte ends
    smaller = np.append(data, np.uint8(0))[following + 1] > data
    smaller[following == n - 1] = False

    padded = np.concatenate([data, np.zeros(depth + 8, np.uint8)])
    eight = numbers_at(padded, ">")
    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(eight[direct])]
    tied, group = np.arange(len(direct)), eight[direct]
    for k in range(8, depth, 8):  # settle what earlier bytes leave open
        new = np.r_[True, group[1:] != group[:-1]] if len(group) else np.zeros(0, bool)
        alone = new & np.r_[new[1:], True] if len(new) else new
        tied, group = tied[~alone], np.cumsum(new)[~alone]
        if not len(tied):
            break
        value = eight[direct[tied] + k]
        order = np.lexsort((value, group))
        direct[tied] = direct[tied][order]
        pair = np.r_[True, (group[1:] != group[:-1]) | (value[order][1:] != value[order][:-1])]
        group = np.cumsum(pair)

    cuts = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n:
        waiting[data[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[data[before] == byte]
        bucket = np.concatenate([*bucket, direct[cuts[byte] : cuts[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        first = data[before]
        before = before[np.argsort(first, kind="stable")]
        ends = np.cumsum(np.bincount(first, minlength=256))
        for b in np.unique(first).tolist():
            waiting[b].append(before[ends[b - 1] : ends[b]])
    return np.concatenate(out)


def common_windows(data: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """Whether each suffix after the first has at least ``least`` bytes in common with the one before it."""
    eight = numbers_at(np.concatenate([data, np.zeros(8, np.uint8)]))
    same = np.ones(max(0, len(order) - 1), bool)
    for k in [*range(0, least - 7, 8), least - 8]:
        at = np.flatnonzero(same)
        same[at] = eight[order[at] + k] == eight[order[at + 1] + k]
    return same


def earlier_windows(pieces: list[bytes], firsts: np.ndarray, least: int) -> list[list[int]]:
    """For each piece the byte ranges ``[from, to, from, to...]`` that a piece of a smaller document has too."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    ends = np.cumsum(sizes)
    of = np.repeat(np.arange(len(pieces)), sizes)
    whole = np.arange(len(data)) + least <= ends[of]
    order = suffix_array(data, least)
    order = order[whole[order]]
    start = np.flatnonzero(np.append(True, ~common_windows(data, order, least)))
    lowest = np.repeat(np.minimum.reduceat(firsts[of[order]], start), np.diff(np.append(start, len(order))))
    earlier = np.zeros(len(data) + 1, bool)
    earlier[order] = lowest < firsts[of[order]]
    edges = np.flatnonzero(np.diff(np.append(False, earlier)))
    found: list[list[int]] = [[] for _ in pieces]
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        begin = int(ends[of[a]] - sizes[of[a]])
        found[of[a]] += [a - begin, b - begin + least - 1]
    return found


def first_pieces(pieces: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal pieces alike, and give the smallest document of each number."""
    number = pd.factorize(np.array(pieces, object))[0]
    lowest = np.full(number.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, number, docs)
    return number, lowest


def _pieces(texts: DataFrame, keys: DataFrame, crowded: np.ndarray, least: int) -> DataFrame:
    """The text around every shared key: ``(doc, mark, start, size, key, piece)``.

    Of equal pieces that a task finds, only those of the smallest document need to be
    compared any further; the others come without text, as repeats.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def single_windows(data: bytes, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        for at in range(start, end - least + 1):
            yield at, at + least, xxhash.xxh64_intdigest(data[at : at + least]) - (1 << 63)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            ids, marks, data = batch["doc"].to_numpy(np.int64), batch["mark"].to_numpy(np.int64), batch["data"].tolist()
            wanted = np.unique(np.concatenate(batch["keys"].tolist()))
            for text, start, windows, keys in key_runs(data, least):
                short = short_keys(keys, parts)
                at = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, short), len(wanted) - 1)] == short)
                many = np.isin(short[at], crowded)
                spans = zip(text[at].tolist(), start[at].tolist(), (start + windows + least - 1)[at].tolist(), keys[at].tolist(), many.tolist())
                rows = [(t, *part) for t, a, b, k, each in spans for part in (single_windows(data[t], a, b) if each else ((a, b, k),))]
                if rows:
                    text, start, end, keys = np.array(rows, np.int64).T
                    held.append(pd.DataFrame({
                        "doc": ids[text], "mark": marks[text], "start": start, "size": end - start, "key": keys,
                        "piece": [data[t][a:b] for t, a, b, _ in rows],
                    }))
                    size += len(rows)
                if size >= DEALT_PIECES:
                    yield without_repeats(held)
                    held, size = [], 0
        if held:
            yield without_repeats(held)

    def without_repeats(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held, ignore_index=True)
        number, lowest = first_pieces(rows["piece"].tolist(), rows["doc"].to_numpy())
        return rows.assign(piece=rows["piece"].where(rows["doc"] == lowest[number], None))

    found = texts.join(keys, ["doc", "mark"]).select("doc", "mark", "data", "keys")
    return found.mapInPandas(cut, "doc long, mark long, start long, size long, key long, piece binary")


def _repeats(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """Ranges of documents that smaller ones have too, from pieces that hold all rows of their keys."""
    open_rows = rows[rows["piece"].notna()]
    ranges = [np.array([0, n]) for n in rows["size"].tolist()]
    wanted = rows["piece"].isna().to_numpy()
    if len(open_rows):
        at, docs = np.flatnonzero(~wanted), open_rows["doc"].to_numpy()
        number, lowest = first_pieces(open_rows["piece"].tolist(), docs)
        distinct = np.unique(number, return_index=True)[1]
        keys = open_rows["key"].to_numpy()[distinct]
        # A piece that is alone with its key has no window in common with others.
        several = pd.Series(keys).duplicated(keep=False).to_numpy()
        compared = np.flatnonzero(several)
        earlier: dict[int, np.ndarray] = {}
        if len(compared):
            pieces = [open_rows["piece"].iat[i] for i in distinct[compared].tolist()]
            found = earlier_windows(pieces, lowest[compared], least)
            earlier = {int(c): np.array(r) for c, r in zip(compared, found) if r}
        wanted[at[docs > lowest[number]]] = True
        for i in np.flatnonzero((docs == lowest[number]) & np.isin(number, list(earlier))).tolist():
            ranges[at[i]], wanted[at[i]] = earlier[int(number[i])], True
    kept = rows[wanted]
    found = [ranges[i] + s for i, s in zip(np.flatnonzero(wanted).tolist(), kept["start"].tolist())]
    # As objects even where nothing is found: an empty column of numbers is no column of lists.
    return kept[["doc", "mark"]].assign(ranges=pd.Series(found, kept.index, object))


def repeated_ranges(texts: DataFrame, originals: DataFrame, least: int, crowded: int = CROWDED) -> DataFrame:
    """Byte ranges of the originals that smaller documents have too: ``(doc, mark, ranges)``, as flat lists of from and to."""
    keys = written(shared_keys(texts, least).join(originals, "mark"), "shared-keys", free_shuffles=True)
    counts = keys.select(F.explode("keys").alias("key")).groupBy("key").count().where(F.col("count") > crowded)
    many = np.array([r["key"] for r in counts.select("key").collect()], np.int64)  # at most one for each ``crowded`` keys

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch["size"].sum())
            if size < BLOCK_BYTES:
                continue
            rows = pd.concat(held, ignore_index=True)
            last = rows["key"] == rows["key"].iloc[-1]
            if not last.all():
                yield _repeats(rows[~last], least)
            held, size = [rows[last]], int(rows["size"][last].sum())
        if held and len(rows := pd.concat(held, ignore_index=True)):
            yield _repeats(rows, least)

    dealt = _pieces(texts, keys, many, least).repartition("key").sortWithinPartitions("key")
    found = dealt.mapInPandas(search, "doc long, mark long, ranges array<long>")
    return written(found.groupBy("doc", "mark").agg(F.flatten(F.collect_list("ranges")).alias("ranges")), "repeated-ranges", free_shuffles=True)


def _without(data: bytes, ranges: np.ndarray) -> tuple[bytes, int]:
    """The bytes outside the ranges, and how many separate runs the ranges cover."""
    depth = np.zeros(len(data) + 1, np.int64)
    np.add.at(depth, ranges[::2], 1)
    np.add.at(depth, ranges[1::2], -1)
    cut = np.cumsum(depth) > 0
    return np.frombuffer(data, np.uint8)[~cut[:-1]].tobytes(), int((cut[:-1] & ~np.append(False, cut[:-2])).sum()) if len(data) else 0


def cut_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = 50, crowded: int = CROWDED) -> DataFrame:
    """Remove every byte of a passage of ``least`` bytes or more that also starts in a document with a smaller id.

    Texts count as UTF-8 bytes and are compared as they came, not as they are left. Returns a row
    per document: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (separate runs removed) and ``kept``, the remaining bytes,
    which may begin or end inside a character. Null texts count as empty. Ids are whole numbers; rows that share one
    count as one document and keep what they repeat of each other; rows without an id stay whole and
    take nothing from others. ``least`` is at least 32. An empty table gives no rows.
    """
    data = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.xxhash64(data).bitwiseAND((1 << MARK_BITS) - 1).alias("mark"), data.alias("data"))
    long = rows.where(F.col("doc").isNotNull() & (F.octet_length("data") >= least))
    # Copies of a whole text are known by its digest and need no search.
    originals = written(
        long.select("doc", "mark", F.unhex(F.sha2("data", 256)).alias("digest"))
        .groupBy("digest").agg(F.min("doc").alias("doc"), F.min("mark").alias("mark")).select("doc", "mark"),
        "original-texts",
    )
    ranges = originals.join(repeated_ranges(long, originals, least, crowded), ["doc", "mark"], "left").withColumn("original", F.lit(True))
    whole = F.array(F.lit(0).cast("long"), F.octet_length("data").cast("long"))
    copy = F.col("original").isNull() & F.col("doc").isNotNull() & (F.octet_length("data") >= least)

    @F.pandas_udf("kept binary, spans long")
    def cut(data: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        found = [(d, 0) if r is None else _without(d, r) for d, r in zip(data, ranges)]
        return pd.DataFrame(found, columns=["kept", "spans"])

    done = rows.join(ranges, ["doc", "mark"], "left").select("doc", "data", cut("data", F.when(copy, whole).otherwise(F.col("ranges"))).alias("cut"))
    return done.select(
        F.col("doc").cast(docs.schema[id_column].dataType).alias(id_column), F.octet_length("data").cast("long").alias("n_bytes"),
        (F.octet_length("data") - F.octet_length("cut.kept")).cast("long").alias("n_removed"), F.col("cut.spans").alias("n_spans"), F.col("cut.kept").alias("kept"),
    )
