"""A manifest of digests over a dataset, and proofs that single documents belong to it.

Every document is a leaf. The leaves of each language, in order of their ids, are hashed in runs
into the next level until one digest remains, and the languages' digests likewise give
the root. Whoever trusts the root can check a document by the digests beside its way up.

Documents are proved by parts of neighbouring leaves. A part first names the least set of nodes that
its leaves need and cannot derive, fetches these once, derives the nodes between them and
reads all proofs off this small tree.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.session import new_run_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree over the languages' digests. Languages' own trees have other names.
_CROWN = "*"
_NODES = "tree string, level int, index long, width long, digest string"
_PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def _digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_digest(fields: list[Column]) -> Column:
    """The SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` if NULL."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def _sorted_leaves(docs: DataFrame, received: dict[str, str], part_leaves: int, path: str) -> DataFrame:
    """Stored leaves in order of language and id, cut into parts: ``part``, ``row``, ``tree``, ``doc_id``, ``digest``, ``received``."""
    spark = docs.sparkSession
    published = [F.col(name) for name in FIELDS]
    arrived = [F.col(received.get(name, name)) for name in FIELDS]
    same = F.forall(F.array(*[a.eqNullSafe(b) for a, b in zip(published, arrived)]), lambda x: x)
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest(published).alias("digest"),
        F.when(~same, leaf_digest(arrived)).alias("received"),
    )
    leaves.write.parquet(f"{path}/digests")
    leaves = spark.read.schema(leaves.schema).parquet(f"{path}/digests")
    # The row's number comes last, so that any number of equal rows can be cut apart.
    order = ["tree", "doc_id", "digest", "tie"]
    parts = leaves.count() // part_leaves + 1
    leaves = leaves.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    leaves = leaves.select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"), *leaves.columns).drop("tie")
    leaves.write.parquet(f"{path}/leaves")
    return spark.read.schema(leaves.schema).parquet(f"{path}/leaves")


def _segments(leaves: DataFrame) -> DataFrame:
    """One row for each part and tree in it.

    ``row`` and ``first`` are the segment's first row and its place in the tree, ``n`` is its size, ``width`` the tree's;
    ``place`` is the tree's own place among the ``trees`` trees.
    """
    counts = leaves.groupBy("part", "tree").agg(F.min("row").alias("row"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("part")
    counts = counts.withColumn("first", F.sum("n").over(before) - F.col("n"))
    trees = counts.groupBy("tree").agg(F.sum("n").alias("width"))  # as many rows as there are languages
    everything = Window.partitionBy(F.lit(0))
    trees = trees.withColumn("place", F.row_number().over(everything.orderBy("tree")).cast("long") - 1)
    return counts.join(trees.withColumn("trees", F.count("*").over(everything)), "tree")


def _grow(leaves: DataFrame, arity: int, path: str, levels: int = 12) -> DataFrame:
    """All nodes of the trees whose lowest level is ``leaves``; a tree's top has ``width`` 1.

    Each pass cuts the nodes into subtrees of ``levels`` levels and hashes every one of them in one go.
    """
    spark, found, lowest, number = leaves.sparkSession, leaves, leaves, 0

    def hash_up(part: pa.Table) -> pa.Table:
        part = part.sort_by("index")
        tree, level, first, width = (part[name][0].as_py() for name in ("tree", "level", "index", "width"))
        digests, rows = part["digest"].to_pylist(), []
        for _ in range(levels):
            if width == 1:
                break
            digests = [_digest(*digests[k : k + arity]) for k in range(0, len(digests), arity)]
            level, first, width = level + 1, first // arity, -(-width // arity)
            rows += [(tree, level, first + k, width, digest) for k, digest in enumerate(digests)]
        kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string())
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.Table.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=part.column_names)

    while not lowest.where("width > 1").isEmpty():
        chunk = F.floor(F.col("index") / arity**levels)
        lowest.where("width > 1").groupBy("tree", chunk).applyInArrow(hash_up, _NODES).write.parquet(f"{path}/{number}")
        grown = spark.read.schema(_NODES).parquet(f"{path}/{number}")
        found, number = found.unionByName(grown), number + 1
        lowest = grown.where(F.col("level") == number * levels)
    return found


def missing_nodes(first: int, last: int, width: int, arity: int) -> Iterator[tuple[int, int]]:
    """Level and index of the nodes that the leaves ``first`` to ``last`` of a tree need beside those that they derive."""
    level = 0
    while width > 1:
        yield from ((level, k) for k in range(first - first % arity, first))
        yield from ((level, k) for k in range(last + 1, min(width, last - last % arity + arity)))
        level, first, last, width = level + 1, first // arity, last // arity, -(-width // arity)


def _coordinates(segments: DataFrame, arity: int) -> DataFrame:
    """The nodes that each part has to fetch: ``part``, ``tree``, ``level`` and ``index``."""
    own = segments.select("part", "tree", "first", (F.col("first") + F.col("n") - 1).alias("last"), "width")
    # Parts follow the order of trees, so a part's trees are neighbours in the tree over them.
    above = segments.groupBy("part").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.max("trees").alias("width"))
    ranges = own.unionByName(above.withColumn("tree", F.lit(_CROWN)))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (part, tree, *node)
                for part, tree, *span in zip(*(column.to_pylist() for column in batch.columns))
                for node in missing_nodes(*span, arity)
            ]
            if rows:
                kinds = (pa.int32(), pa.string(), pa.int32(), pa.int64())
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "tree", "level", "index"])

    return ranges.mapInArrow(name, "part int, tree string, level int, index long")


class _Branch:
    """The part of a tree above neighbouring leaves: what they derive together with the fetched nodes."""

    def __init__(self, digests: list[str], first: int, width: int, arity: int, fetched: dict[int, dict[int, str]]):
        self.arity, self.levels, self.spans, self.widths = arity, [], [], []
        last = first + len(digests) - 1
        while True:
            known = dict(zip(range(first, last + 1), digests)) | fetched.get(len(self.levels), {})
            self.levels.append(known)
            self.spans.append(range(first, last + 1))
            self.widths.append(width)
            if width == 1:
                break
            first, last = first // arity, last // arity
            digests = [_digest(*(known[k] for k in self._run(len(self.levels) - 1, parent))) for parent in range(first, last + 1)]
            width = -(-width // arity)
        self.top = self.levels[-1][0]

    def _run(self, level: int, parent: int) -> range:
        return range(parent * self.arity, min(self.widths[level], (parent + 1) * self.arity))

    def _beside(self, level: int, index: int) -> str:
        return "".join([self.levels[level][k] for k in self._run(level, index // self.arity) if k != index])

    def proofs(self, above: str) -> Iterator[str]:
        """For each leaf in order, the joined digests beside its way to the top, followed by ``above``."""
        ways = {0: above}
        for level in range(len(self.levels) - 2, 0, -1):
            ways = {k: self._beside(level, k) + ways[k // self.arity] for k in self.spans[level]}
        if len(self.levels) == 1:
            return iter([above])
        return (self._beside(0, k) + ways[k // self.arity] for k in self.spans[0])

    def fold(self, digest: str, index: int) -> str:
        """The top as it comes out if the leaf at ``index`` has another digest."""
        for level, known in enumerate(self.levels[:-1]):
            digest = _digest(*(digest if k == index else known[k] for k in self._run(level, index // self.arity)))
            index //= self.arity
        return digest


def prove_documents(docs: DataFrame, received: dict[str, str] | None = None, arity: int = 2, part_leaves: int = 1 << 15) -> DataFrame:
    """Check every document, as a reader received it, against the root of the published dataset.

    Needs the columns ``FIELDS`` of ``docs``; other columns are ignored. ``received`` names, for fields that may have changed
    on their way, the columns with the values that arrived. Returns one row per input row: ``doc_id``, ``leaf`` (the published
    row's digest), ``subroot`` (of its language), ``root``, ``proof_sha256`` (of the joined digests
    beside its way from leaf to root), ``folded_root`` (what the received row and the proof amount to) and ``verified``
    (that this is the root).

    Runs of ``arity`` nodes become one of the next level, shorter last runs too. Rows without ``lang`` are a tree of their
    own, the first one. Rows without ``doc_id`` come first in theirs, and those that share an id are in order of their digests.
    Each task proves about ``part_leaves`` documents at a time, whatever their language.
    """
    path = new_run_dir(docs.sparkSession, "manifest")
    rows = _sorted_leaves(docs, received or {}, part_leaves, path)
    segments = _segments(rows)
    segments.write.parquet(f"{path}/segments")
    segments = docs.sparkSession.read.schema(segments.schema).parquet(f"{path}/segments")
    placed = segments.select("part", "tree", F.col("row").alias("begin"), "first", "width", "place", "trees")
    leaves = rows.join(placed, ["part", "tree"]).withColumn("index", F.col("row") - F.col("begin") + F.col("first"))

    nodes = _grow(leaves.select("tree", F.lit(0).alias("level"), "index", "width", "digest"), arity, f"{path}/nodes")
    trees = segments.select("tree", "place", "trees").distinct()
    subroots = nodes.where("width = 1").join(trees, "tree")
    subroots = subroots.select(F.lit(_CROWN).alias("tree"), F.lit(0).alias("level"), F.col("place").alias("index"), F.col("trees").alias("width"), "digest")
    crown = _grow(subroots, arity, f"{path}/crown")
    root = crown.where("width = 1").select("digest").first()
    root = root and root["digest"]
    fetched = _coordinates(segments, arity).join(nodes.unionByName(crown).drop("width"), ["tree", "level", "index"])
    fetched.write.parquet(f"{path}/fetched")
    fetched = docs.sparkSession.read.schema(fetched.schema).parquet(f"{path}/fetched")

    def prove(part: pa.Table, beside: pa.Table) -> pa.Table:
        known = defaultdict(lambda: defaultdict(dict))
        for tree, level, index, digest in zip(*(beside[name].to_pylist() for name in ("tree", "level", "index", "digest"))):
            known[tree][level][index] = digest
        part = part.sort_by([("place", "ascending"), ("index", "ascending")])
        places = part["place"].to_numpy()
        segments, at = [], 0
        while at < len(part):
            end = int(places.searchsorted(places[at], side="right"))
            segments.append(part.slice(at, end - at))
            at = end
        branches = []
        for own in segments:
            first, width = own["index"][0].as_py(), own["width"][0].as_py()
            branches.append(_Branch(own["digest"].to_pylist(), first, width, arity, known[own["tree"][0].as_py()]))
        low = int(places[0])
        top = _Branch([x.top for x in branches], low, part["trees"][0].as_py(), arity, known[_CROWN])
        proofs, folded, subroots = [], [], []
        for place, own, branch, above in zip(range(low, low + len(branches)), segments, branches, top.proofs("")):
            proofs += [_digest(proof) for proof in branch.proofs(above)]
            first = own["index"][0].as_py()
            for k, digest in enumerate(own["received"].to_pylist()):
                folded.append(top.top if digest is None else top.fold(branch.fold(digest, first + k), place))
            subroots += [branch.top] * len(own)
        texts = [subroots, [root] * len(part), proofs, folded]
        columns = [part["doc_id"], part["digest"], *(pa.array(x, pa.string()) for x in texts)]
        return pa.Table.from_arrays(columns, names=[field.split()[0] for field in _PROOFS.split(", ")])

    proved = leaves.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(prove, _PROOFS)
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
