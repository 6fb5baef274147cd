"""Groups of similar sets: MinHash banding, verification and connected components.

Items are sets named by a 64-bit id that is a hash of their content, so equal
sets are one item however often they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.components import connected_components
from candlelake.llm.words import mix
from candlelake.session import brief_shuffles, new_run_dir

_CHUNK = 1 << 16
_BLOCK = 1024
#: Buckets are searched in up to so many parts, one after the other, each of at least so many members.
#: Only one part's shuffles are on disk at a time.
_PARTS, _PART_MEMBERS = 4, 2_000_000


def hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and summands of ``count`` universal hash functions ``a * x + b`` modulo 2^32."""
    draw = np.random.default_rng(20_011)
    factors = draw.integers(0, 1 << 32, count, dtype=np.uint32) | np.uint32(1)
    return factors, draw.integers(0, 1 << 32, count, dtype=np.uint32)


def hash_minima(elements: np.ndarray, limits: np.ndarray, count: int) -> np.ndarray:
    """The least value of each of ``count`` hash functions over each set, one row per set.

    Set ``i`` is ``elements[limits[i]:limits[i + 1]]`` (32-bit hashes; repeats do no
    harm). An empty set has the greatest value throughout.
    """
    factors, summands = hash_functions(count)
    out = np.full((len(limits) - 1, count), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(elements), _CHUNK):  # chunks stay in the processor's cache
        part = elements[at : at + _CHUNK]
        first = int(np.searchsorted(limits, at, side="right")) - 1
        last = int(np.searchsorted(limits, at + len(part), side="left"))
        begins = np.maximum(limits[first:last], at) - at
        full = np.flatnonzero(np.diff(np.append(begins, len(part))) > 0)
        rows = first + full
        for k in range(count):
            least = np.minimum.reduceat(part * factors[k] + summands[k], begins[full])
            out[rows, k] = np.minimum(out[rows, k], least)
    return out


def band_keys(minima: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every band of ``rows`` minima; the band's number is part of the key."""
    bands = minima.reshape(len(minima), -1, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for k in range(rows):
        keys = mix(keys * np.uint64(0x100000001B3) + bands[:, :, k] + np.uint64(1))
    return keys.view(np.int64)


def pack_signatures(minima: np.ndarray) -> list[bytes]:
    """The low four bits of each of an even number of minima, two to a byte."""
    low, half = (minima & np.uint32(15)).astype(np.uint8), minima.shape[1] // 2
    return [row.tobytes() for row in low[:, :half] | low[:, half:] << 4]


class SetTest:
    """Whether two sets are similar: by their signatures first, then exactly.

    ``to_set`` makes the sorted distinct elements of an item's stored facts. Sets
    are similar when 100 times the intersection is at least ``percent`` times the
    union. With several percentages, ``to_set`` makes a list of as many sets, and all of them must be similar.
    Signatures hold the low bits of some minima, 16 of each or, if ``packed``, four (``pack_signatures``). Those of similar sets
    agree in a share of ``least_share`` or more.
    """

    def __init__(self, to_set: Callable[[bytes], np.ndarray | list[np.ndarray]], percent: int | list[int], least_share: float, packed: bool = False):
        self.to_set, self.percent, self.least_share, self.packed = to_set, percent, least_share, packed

    def signatures(self, column: pa.Array | list[bytes]) -> np.ndarray:
        """A column of signatures as a matrix, one row per item."""
        rows = column if isinstance(column, list) else column.to_pylist()
        numbers = np.frombuffer(b"".join(rows), dtype="u1" if self.packed else "<u2").reshape(len(rows), -1)
        return np.hstack([numbers & 15, numbers >> 4]) if self.packed else numbers

    def maybe(self, signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Which of the ``others``' signatures agree with ``signatures`` in enough places, row by row."""
        return (others == signatures).mean(axis=1) >= self.least_share

    def similar(self, a: np.ndarray | list[np.ndarray], b: np.ndarray | list[np.ndarray]) -> bool:
        """The exact test."""
        if isinstance(self.percent, list):
            return all(self._alike(x, y, percent) for x, y, percent in zip(a, b, self.percent))
        return self._alike(a, b, self.percent)

    @staticmethod
    def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
        if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * shared >= percent * (len(a) + len(b) - shared)


def shared_buckets(banded: DataFrame) -> DataFrame:
    """``key`` and ``id`` of the items in band buckets that hold at least two different items.

    Rows are sorted over all tasks, so the members of a bucket are neighbours and each row only needs
    a look at those beside it. A large bucket can spread over several tasks. The first and the last row of a task
    always stay, as their neighbours are elsewhere; alone in a bucket they do no harm.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each batch waits for the next one, as its last row's fate depends on it."""
        keys, ids, before = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), None

        def shared(after: int | None) -> pa.RecordBatch:
            same = keys[1:] == keys[:-1]
            stays = np.append(before is None or before == keys[0], same) | np.append(same, after is None or after == keys[-1])
            return pa.RecordBatch.from_arrays([pa.array(keys[stays]), pa.array(ids[stays])], names=["key", "id"])

        for batch in batches:
            new_keys, new_ids = (column.to_numpy() for column in batch.columns)
            new = np.append(True, (np.diff(new_keys) != 0) | (np.diff(new_ids) != 0))[: len(new_keys)]
            if len(keys) and len(new_keys):
                new[0] = new_keys[0] != keys[-1] or new_ids[0] != ids[-1]
            new_keys, new_ids = new_keys[new], new_ids[new]
            if not len(new_keys):
                continue
            if len(keys):
                yield shared(int(new_keys[0]))
                before = int(keys[-1])
            keys, ids = new_keys, new_ids
        if len(keys):
            yield shared(None)

    rows = banded.select(F.explode("keys").alias("key"), "id")
    return rows.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(pick, "key long, id long")


def pack_buckets(keys: np.ndarray, ids: np.ndarray, cells: int) -> pa.RecordBatch:
    """Different items' band keys, one row per item, packed for the search for shared buckets (``shared_in_cells``).

    The keys are cut to 32 bits and the number of their cell, one of ``cells`` (a power of two), and each cell
    gets one row of 12 bytes for each key. Of items that share a bucket here already, only one is sent to its cell, so a
    bucket that holds a large part of all items costs its cell one entry from each batch. The rest goes out as
    found, in rows with a ``place`` below 0 that spread over all tasks.
    """
    buckets = _cut_keys(keys, cells).ravel()
    order = np.argsort(buckets)
    buckets, ids = buckets[order], np.repeat(ids, keys.shape[1])[order]
    new = np.append(True, buckets[1:] != buckets[:-1])[: len(buckets)]
    shared = ~new | ~np.append(new[1:], True)[: len(buckets)]
    places, data = [], []
    for found, chosen in ((False, new), (True, shared)):
        some, its_ids = buckets[chosen], ids[chosen]
        limits = np.flatnonzero(np.append(True, np.diff(some >> np.uint64(32)) != 0)) if len(some) else []
        for first, last in zip(limits, np.append(limits[1:], len(some)).astype(int)):
            cell = int(some[first] >> np.uint64(32))
            places.append(-1 - cell if found else cell)
            data.append(some[first:last].astype("<u4").tobytes() + its_ids[first:last].astype("<i8").tobytes())
    return pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(data, pa.binary())], names=["place", "data"])


def _cut_keys(keys: np.ndarray, cells: int) -> np.ndarray:
    return keys.view(np.uint64) >> np.uint64(32 - (cells.bit_length() - 1))


def cut_keys(keys: np.ndarray, cells: int) -> np.ndarray:
    """Band keys as ``shared_in_cells`` returns them."""
    return _cut_keys(keys, cells).view(np.int64)


def shared_in_cells(packed: DataFrame) -> DataFrame:
    """``key`` and ``id`` of the items in buckets that hold at least two different items, from rows of ``pack_buckets``."""

    def members(place: int, parts: list[bytes]) -> pa.RecordBatch:
        sizes = [len(part) // 12 for part in parts]
        low = np.concatenate([np.frombuffer(part, dtype="<u4", count=n) for part, n in zip(parts, sizes)])
        ids = np.concatenate([np.frombuffer(part, dtype="<i8", offset=4 * n) for part, n in zip(parts, sizes)])
        if place >= 0:
            order = np.lexsort((ids, low))
            low, ids = low[order], ids[order]
            other = np.append(True, (low[1:] != low[:-1]) | (ids[1:] != ids[:-1]))
            low, ids = low[other], ids[other]
            same = low[1:] == low[:-1]
            stays = np.append(False, same) | np.append(same, False)
            low, ids = low[stays], ids[stays]
        keys = low.astype(np.int64) | (place if place >= 0 else -1 - place) << 32
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids)], names=["key", "id"])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for place, group in groupby(rows, key=lambda row: row[0]):
            if place < 0:
                yield from (members(place, [data]) for _, data in group)
            else:
                yield members(place, [data for _, data in group])

    dealt = packed.repartition("place").sortWithinPartitions("place")
    return dealt.mapInArrow(pick, "key long, id long").distinct()


def _meetings(members: DataFrame) -> DataFrame:
    """How many others each item meets over all its buckets (``met``), buckets of two left out."""
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 2")
    return members.join(sizes, "key").groupBy("id").agg(F.sum("n").alias("met"))


def _central_pairs(members: DataFrame, meetings: DataFrame) -> DataFrame:
    """Every member of a bucket with the bucket's most central item, the one that meets most others over all buckets."""
    sizes = members.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("u"), F.min("id").alias("v"))
    larger = members.join(sizes.where("n > 2").select("key"), "key")
    centres = larger.join(meetings, "id").groupBy("key").agg(F.max(F.struct("met", "id"))["id"].alias("centre"))
    pairs = members.join(centres, "key").where("id <> centre")
    pairs = pairs.select(F.greatest("id", "centre").alias("u"), F.least("id", "centre").alias("v"))
    return pairs.unionByName(sizes.where("n = 2 AND u <> v").select("u", "v")).distinct()


def _with_both(pairs: DataFrame, items: DataFrame, column: str) -> DataFrame:
    """The pairs with ``column`` of both items as ``a`` and ``b``."""
    for node, side in (("u", "a"), ("v", "b")):
        pairs = pairs.join(items.select(F.col("id").alias(node), F.col(column).alias(side)), node)
    return pairs.select("u", "v", "a", "b")


def _likely_pairs(pairs: DataFrame, signed: DataFrame, test: SetTest) -> DataFrame:
    """The pairs whose signatures agree well enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = test.maybe(test.signatures(batch.column("a")), test.signatures(batch.column("b")))
                yield batch.select(["u", "v"]).filter(pa.array(near))

    return _with_both(pairs, signed, "signature").mapInArrow(check, "u long, v long")


def _similar_pairs(pairs: DataFrame, items: DataFrame, test: SetTest) -> DataFrame:
    """The pairs whose items pass the exact test."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts = zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())
            near = [bool(test.similar(test.to_set(a), test.to_set(b))) for a, b in facts]
            yield batch.select(["u", "v"]).filter(pa.array(near, pa.bool_()))

    return _with_both(pairs, items, "facts").mapInArrow(check, "u long, v long")


def _blocks_to_test(members: DataFrame, found: DataFrame, least: int) -> DataFrame:
    """Members of buckets that still hold several components, as blocks that have to be compared.

    Every member outside its bucket's largest component asks (``asks``) all others. Both
    sides are cut into blocks of about a thousand, and each row goes to every block
    it has to meet: ``key``, ``block``, ``id``, ``component``, ``asks``, ``outside``. Buckets of fewer than ``least`` are left out.
    """
    members = members.join(found, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    parts = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("key").agg(
        F.sum("n").alias("n"), F.max("n").alias("most"), F.max(F.struct("n", "component"))["component"].alias("largest")
    )
    mixed = largest.where((F.col("n") > F.col("most")) & (F.col("n") >= least)).select(
        "key", "largest", F.ceil(F.col("n") / _BLOCK).alias("rows"), F.ceil((F.col("n") - F.col("most")) / _BLOCK).alias("columns")
    )
    members = members.join(mixed, "key").withColumn("outside", F.col("component") != F.col("largest"))
    place = F.pmod(F.xxhash64("id"), F.col("rows"))
    asked = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: F.struct(place.alias("r"), c.alias("c"), F.lit(False).alias("asks")))
    column = F.pmod(F.xxhash64("id"), F.col("columns"))
    asking = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: F.struct(r.alias("r"), column.alias("c"), F.lit(True).alias("asks")))
    where = F.explode(F.when(F.col("outside"), F.concat(asked, asking)).otherwise(asked))
    rows = members.select("key", "id", "component", "outside", where.alias("at"))
    return rows.select("key", F.struct("at.r", "at.c").alias("block"), "id", "component", "outside", "at.asks")


def _likely_members(blocks: DataFrame, signed: DataFrame, test: SetTest) -> DataFrame:
    """``key`` and ``id`` of the members whose signature agrees with that of one from another component in their block.

    Most buckets hold unlike items that share a few shingles. This spares those the exact test, and the way of their facts to it.
    """

    def near(batch: pa.Table) -> pa.RecordBatch:
        """Compares each row with the first, second, third ... one after it in its block, all rows at a time."""
        keys, r, c, ids, components, asks = (batch.column(n).to_numpy() for n in ("key", "r", "c", "id", "component", "asks"))
        signatures = test.signatures(batch.column("signature"))
        block = np.cumsum(np.append(False, (np.diff(keys) != 0) | (np.diff(r) != 0) | (np.diff(c) != 0)))
        stays, at, step = np.zeros(len(keys), dtype=bool), np.arange(len(keys)), 1
        while len(at := at[at + step < len(keys)]) and len(at := at[block[at] == block[at + step]]):
            apart = at[(components[at] != components[at + step]) & (asks[at] != asks[at + step])]
            for k in range(0, len(apart), _CHUNK):
                some = apart[k : k + _CHUNK]
                some = some[test.maybe(signatures[some], signatures[some + step])]
                stays[some] = stays[some + step] = True
            step += 1
        return pa.RecordBatch.from_arrays([pa.array(keys[stays]), pa.array(ids[stays])], names=["key", "id"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A batch's last block waits for the next batch, which may hold more of it."""
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            last = np.ones(len(rows), dtype=bool)
            for name in ("key", "r", "c"):
                values = rows.column(name).to_numpy()
                last &= values == values[-1]
            whole = len(rows) - int(last.sum())
            if whole:
                yield near(rows.slice(0, whole))
            rest = rows.slice(whole)
        if rest is not None:
            yield near(rest)

    rows = blocks.select("key", "block.r", "block.c", "id", "component", "asks").join(signed.select("id", "signature"), "id")
    dealt = rows.repartition("key", "r", "c").sortWithinPartitions("key", "r", "c")
    return dealt.mapInArrow(check, "key long, id long").distinct()


def _links_in_blocks(blocks: DataFrame, items: DataFrame, test: SetTest) -> DataFrame:
    """Links between different components within each block, no more than connect them."""

    def check(rows: list[dict]) -> Iterator[tuple[int, int]]:
        """Test one block. A pair that met in an earlier band is left to that band's bucket."""
        asking, others = [x for x in rows if x["asks"]], [x for x in rows if not x["asks"]]
        if not asking or not others:
            return
        joined = {x["component"]: x["component"] for x in rows}

        def top(c: int) -> int:
            while joined[c] != c:
                c = joined[c]
            return c

        keys = np.array([x["keys"] for x in others])
        signatures = test.signatures([x["signature"] for x in others])
        sets: dict[int, np.ndarray] = {}
        for x in asking:
            band = x["keys"].index(x["key"])
            near = test.maybe(test.signatures([x["signature"]]), signatures)
            near &= ~(keys[:, :band] == np.array(x["keys"][:band])).any(axis=1)
            for k in np.flatnonzero(near).tolist():
                y = others[k]
                a, b = top(x["component"]), top(y["component"])
                if a == b or y["outside"] and y["id"] < x["id"]:  # the other one asks, too
                    continue
                for z in (x, y):
                    if z["id"] not in sets:
                        sets[z["id"]] = test.to_set(z["facts"])
                if test.similar(sets[x["id"]], sets[y["id"]]):
                    joined[a] = b
                    yield max(x["id"], y["id"]), min(x["id"], y["id"])

    def check_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, len(batch), 500) for row in batch.slice(at, 500).to_pylist())
        for _, block in groupby(rows, key=lambda x: (x["key"], x["block"]["r"], x["block"]["c"])):
            links = list(check(list(block)))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["u", "v"])

    dealt = blocks.join(items, "id").repartition("key", "block").sortWithinPartitions("key", "block")
    return dealt.mapInArrow(check_all, "u long, v long")


def similar_groups(members: DataFrame, signed: DataFrame, contents: Callable[[DataFrame], DataFrame], test: SetTest) -> DataFrame:
    """Connected components of the items that are similar by ``test``.

    ``members`` has ``key`` and ``id`` of the items in shared band buckets and ``signed`` the ``id`` and ``signature`` of each item, once;
    both must be stored tables, as they are read several times. ``contents`` returns ``id``, all band ``keys``, ``signature``
    and ``facts`` (binary) of the ids asked for. Returns ``id`` and ``component`` of every item that is linked to a smaller one.

    Any two items that share a bucket are either tested or connected otherwise. First, every
    item is tested against the most central item of its buckets, which settles most of a
    large group of near copies at one test per item. Where a bucket then still holds several
    components, the items outside the largest are compared with the others in blocks, and only
    links that join components leave a task. Both times signatures are compared first, and only the facts of items that may be similar are read.
    """
    spark = members.sparkSession
    base = new_run_dir(spark, "similarity")

    def stored(name: str, *frames: DataFrame) -> DataFrame:
        """The frames' rows as one table; the frames are computed one after the other."""
        with brief_shuffles(spark):
            for frame in frames:
                frame.write.mode("append").parquet(f"{base}/{name}")
        return spark.read.schema(frames[0].schema).parquet(f"{base}/{name}")

    def items(ids: DataFrame, name: str) -> DataFrame:
        return stored(f"{name}-items", contents(stored(f"{name}-ids", ids.distinct())).dropDuplicates(["id"]))

    count = min(_PARTS, 1 + members.count() // _PART_MEMBERS)
    parts = [members.where(F.pmod(F.xxhash64("key"), F.lit(count)) == k) for k in range(count)] if count > 1 else [members]
    meetings = stored("meetings", _meetings(members))
    likely = stored("central-pairs", *[_likely_pairs(_central_pairs(part, meetings), signed, test) for part in parts]).distinct()
    both = items(likely.select(F.explode(F.array("u", "v")).alias("id")), "central")
    found = connected_components(_similar_pairs(likely, both, test))
    # A bucket of two has had its one pair tested already.
    open_members = stored("open-members", *[_likely_members(_blocks_to_test(part, found, 3), signed, test) for part in parts])
    if open_members.isEmpty():
        return found
    blocks = _blocks_to_test(open_members, found, 2)
    more = stored("block-links", _links_in_blocks(blocks, items(open_members.select("id"), "open"), test))
    if more.isEmpty():
        return found
    return connected_components(found.select(F.col("id").alias("u"), F.col("component").alias("v")).unionByName(more))
