"""Near-duplicate documents by a token-group matrix over word shingles.

Two documents are linked when their sets of distinct five-word shingles have a Jaccard
similarity of 0.8 or more; classes follow chains of links.

1. Documents with equal sets become one node.
2. Similar sets are partitioned into groups.  Each set's tokens are dealt by hash into
   small blocks, and each block is hashed whole.  Sets that are 0.8 similar leave many
   blocks untouched, so they share such signatures; with fewer than `TINY` shingles
   every token is a signature.  Nodes that share one end up in one group.
3. Within a group, members are packed into packs of similar sets.  A token-group matrix
   holds the union of each pack's tokens.  A query's overlap with the union bounds its
   similarity to every member, so only packs that can reach 0.8 are opened and compared
   token by token.  No task holds more than two units of `UNIT` members.
4. In a group larger than a unit, some members drawn by hash are compared with all
   others first.  That ties a large group of copies together, and only members outside
   the group's largest class are then compared with the rest.

Steps 3 and 4 are exact.  In step 2, two sets of exactly 0.8 similarity fail to share any of
their signatures with a probability below one in a million.

Null and empty texts have no shingles and are linked with nothing.  Rows without a
doc_id take no part in links and have no class.  Rows that share a doc_id are linked.
Folders for intermediate tables are made under the session's shared work folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointwatch.llm.shingles import mix, shingle_sets
from pointwatch.llm.tables import read_table
from pointwatch.operators.graph import connected_components
from pointwatch.session import job_dir, materialize

PERCENT = 80  # link when 100 * intersection >= PERCENT * union
TINY = 24  # sets below this size use every token as a signature
SIGNATURES = 64
UNIT = 2048  # members compared in one task
PACK = 32  # members whose token union one matrix column holds
FILTER_IDS = 5_000_000  # ids broadcast to pick out texts (8 bytes each)

LEAST = 3  # tokens in a block that makes a signature; smaller ones match by chance
_PARTS = {8: 8, 16: 5, 32: 3}  # how often small sets are dealt anew, by number of blocks


def _deal(tokens: np.ndarray, blocks: int) -> np.ndarray:
    """Signatures of one set: the hashed contents of its larger blocks."""
    out = []
    for part in range(_PARTS.get(blocks, 1)):
        dealt = mix(tokens + np.uint64(part * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        block = (dealt >> np.uint64(40)) & np.uint64(blocks - 1)
        if blocks > SIGNATURES:
            dealt, block = dealt[block < SIGNATURES], block[block < SIGNATURES]
        block = block.astype(np.int64)
        sums = np.bincount(block, dealt & np.uint64(0xFFFFFFFF), SIGNATURES)
        sums2 = np.bincount(block, dealt >> np.uint64(32), SIGNATURES)
        filled = np.flatnonzero(np.bincount(block, minlength=SIGNATURES) >= LEAST)
        content = sums.astype(np.uint64)[filled] * np.uint64(0xD6E8FEB86659FD93) + sums2.astype(np.uint64)[filled]
        out.append(mix(content + (filled + part * SIGNATURES + blocks * 4096).astype(np.uint64)))
    return np.concatenate(out)


def signatures(tokens: np.ndarray) -> np.ndarray:
    """Hashes of which sets at least 0.8 similar share some.

    The number of blocks follows the size.  A set that a smaller one with fewer blocks
    could match is dealt both ways.
    """
    n = len(tokens)
    if n < TINY:
        return tokens
    blocks = 8
    while n >= 6 * blocks:
        blocks *= 2
    out = [_deal(tokens, blocks)]
    if n * PERCENT < 100 * 3 * blocks:
        out.append(tokens if blocks == 8 else _deal(tokens, blocks // 2))
    return np.concatenate(out)


def _arrays(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.uint64), *rows]).view(np.int64))


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(t.as_py() for t in batch["text"]))
        keys = [hashlib.md5(s.tobytes(), usedforsecurity=False).digest() for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), _arrays([signatures(s) for s in sets])],
            ["doc_id", "n_shingles", "set_key", "signatures"],
        )


def _leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within a batch, tie nodes that share a signature; pass each signature on once.

    Ties name the `other` node; a signature row leaves it null.
    """
    for batch in batches:
        nodes = batch["node"].to_numpy()
        lists = batch["signatures"]
        signs = lists.flatten().to_numpy()
        owner = np.repeat(nodes, lists.value_lengths().to_numpy())
        order = np.lexsort((owner, signs))
        signs, owner = signs[order], owner[order]
        first = np.ones(len(signs), bool)
        first[1:] = signs[1:] != signs[:-1]
        lead = owner[first][np.cumsum(first) - 1]
        ties = np.unique(np.stack([owner[~first], lead[~first]], 1), axis=0)
        ties = ties[ties[:, 0] != ties[:, 1]]
        none = np.arange(len(ties) + first.sum()) >= len(ties)
        sign = pa.array(np.concatenate([ties[:, 0], signs[first]]))
        node = pa.array(np.concatenate([ties[:, 0], owner[first]]))
        other = pa.array(np.concatenate([ties[:, 1], owner[first]]), mask=none)
        yield pa.RecordBatch.from_arrays([sign, node, other], ["sign", "node", "other"])


def _tie_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature, tie every node to the first one of its run; pass ties on."""
    last_sign, last_lead = None, None
    for batch in batches:
        found = batch.filter(batch["other"].is_valid())
        yield found.select(["node", "other"])
        batch = batch.filter(batch["other"].is_null())
        signs, nodes = batch["sign"].to_numpy(), batch["node"].to_numpy()
        if not len(signs):
            continue
        first = np.ones(len(signs), bool)
        first[1:] = signs[1:] != signs[:-1]
        leads = nodes[first]
        if last_sign is not None and signs[0] == last_sign:
            leads[0] = last_lead
        lead = leads[np.cumsum(first) - 1]
        last_sign, last_lead = signs[-1], lead[-1]
        tied = np.unique(np.stack([nodes, lead], 1)[nodes != lead], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(tied[:, 0]), pa.array(tied[:, 1])], ["node", "other"])


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def link_members(sets: list[np.ndarray], queries: int | None = None) -> np.ndarray:
    """For each set the index of a linked set that stands for its class.

    With `queries`, only the first so many sets are compared with the rest.
    """
    n = len(sets)
    parent = np.arange(n)
    sizes = np.array([len(s) for s in sets])
    # Similar sets next to each other make packs with small unions.
    order = np.argsort([s[0] if len(s) else 0 for s in sets], kind="stable")
    pack_of = np.empty(n, np.int64)
    pack_of[order] = np.arange(n) // PACK
    packs = [order[i : i + PACK] for i in range(0, n, PACK)]
    smallest = np.array([sizes[p].min() for p in packs])
    tokens, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    by_token = np.argsort(at, kind="stable")
    holders = owner[by_token]
    edge = np.concatenate(([0], np.cumsum(np.bincount(at, minlength=len(tokens)))))
    # The token-group matrix: for each token, the packs whose union holds it.
    cells = np.unique(at * len(packs) + pack_of[owner])
    in_packs, pack_edge = cells % len(packs), np.searchsorted(cells, np.arange(len(tokens) + 1) * len(packs))

    def gather(values: np.ndarray, edges: np.ndarray, rows: np.ndarray) -> np.ndarray:
        lengths = edges[rows + 1] - edges[rows]
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return values[np.repeat(edges[rows], lengths) + steps]

    for q in range(n if queries is None else queries):
        mine = at[starts[q] : starts[q + 1]]
        bound = np.bincount(gather(in_packs, pack_edge, mine), minlength=len(packs))
        # An overlap o with a set of s tokens gives o / (|q| + s - o) at most.
        can = np.flatnonzero(bound * (100 + PERCENT) >= PERCENT * (sizes[q] + np.maximum(smallest, bound)))
        root = _root(parent, q)
        closed = [p for p in can if any(_root(parent, m) != root for m in packs[p])]
        if not closed:
            continue
        opened = np.zeros(n, bool)
        opened[np.concatenate([packs[p] for p in closed])] = True
        overlap = np.bincount(gather(holders, edge, mine), minlength=n)
        linked = np.flatnonzero(opened & (100 * overlap >= PERCENT * (sizes[q] + sizes - overlap)))
        for other in linked:
            a, b = _root(parent, q), _root(parent, other)
            parent[max(a, b)] = min(a, b)
    return np.array([_root(parent, i) for i in range(n)], np.int64)


def _link_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each unit; rows come sorted by (grp, one, two, side)."""

    def links(nodes: list[int], sides: list[int], sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        queries = sides.count(0) if 1 in sides else None
        ids = np.array(nodes)
        return ids, ids[link_members(sets, queries)]

    key, nodes, sides, sets = None, [], [], []
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        a, b = (np.concatenate([np.zeros(0, np.int64), *(f[k] for f in found)]) for k in (0, 1))
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["node", "other"])

    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("grp", "one", "two", "side", "node", "tokens"))
        for grp, one, two, side, node, tokens in zip(*columns):
            if (grp, one, two) != key:
                if len(nodes) > 1:
                    found.append(links(nodes, sides, sets))
                key, nodes, sides, sets = (grp, one, two), [], [], []
            nodes.append(node)
            sides.append(side)
            sets.append(np.frombuffer(tokens, np.uint64))
        yield flush()
    if len(nodes) > 1:
        found.append(links(nodes, sides, sets))
    yield flush()


def _token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(t.as_py() for t in batch["text"])
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "tokens"])


def _units(members: DataFrame) -> DataFrame:
    """Deal members (grp, node, open) into units and name the pairs of units to compare.

    Open members meet everyone in their group, the others only the open ones.
    """
    sizes = members.groupBy("grp").agg(F.count_if("open").alias("opened"), F.count_if(~F.col("open")).alias("closed"))
    first, rest = (F.ceil(F.col(c) / UNIT).cast("int") for c in ("opened", "closed"))
    dealt = members.join(sizes.where("opened > 0").select("grp", first.alias("first"), rest.alias("rest")), "grp")
    turn = F.xxhash64("node")
    mine = F.when(F.col("open"), F.pmod(turn, "first")).otherwise(F.col("first") + F.pmod(turn, F.greatest("rest", F.lit(1))))
    meets = F.col("first") + F.when(F.col("open"), F.col("rest")).otherwise(0)
    return dealt.withColumn("mine", mine.cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), meets - 1))).select(
        "grp",
        F.least("mine", "with").alias("one"),
        F.greatest("mine", "with").alias("two"),
        (F.col("mine") > F.col("with")).cast("int").alias("side"),
        "node",
    )


def _links(texts: DataFrame, members: DataFrame, folder: str) -> DataFrame:
    """Compare members (grp, node, open) within their groups; node, other: ties between linked ones."""
    units = materialize(_units(members), f"{folder}/units")
    wanted = units.select("node").distinct()
    if wanted.count() <= FILTER_IDS:
        wanted = F.broadcast(wanted)
    # A document whose set another one stands for has its tokens read there.
    picked = texts.select(F.col("doc_id").alias("node"), "text").join(wanted, "node", "left_semi")
    sets = picked.mapInArrow(_token_sets, "node long, tokens binary")
    found = (
        units.join(sets, "node")
        .repartition("grp", "one", "two")
        .sortWithinPartitions("grp", "one", "two", "side")
        .mapInArrow(_link_units, "node long, other long")
    )
    return materialize(found, f"{folder}/links")


def _not_yet_tied(large: DataFrame, links: DataFrame) -> DataFrame:
    """Members of large groups that were not drawn, open where outside the group's largest class."""
    tied = connected_components(links.join(large, "node", "left_semi"), "node", "other")
    classes = large.join(tied, "node", "left").withColumn("class", F.coalesce("component", "node"))
    counts = classes.groupBy("grp", "class").agg(F.count("*").alias("n"))
    main = counts.groupBy("grp").agg(F.max_by("class", F.struct("n", "class")).alias("main"))
    return classes.where("NOT open").join(main, "grp").select("grp", "node", (F.col("class") != F.col("main")).alias("open"))


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): its number of shingles and the smallest doc_id of its class."""
    spark = docs.sparkSession
    folder = job_dir(spark, "jaccard_join")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = materialize(
        texts.mapInArrow(_profile, "doc_id long, n_shingles long, set_key binary, signatures array<long>"), f"{folder}/profile"
    )
    known = profile.where("doc_id IS NOT NULL AND n_shingles > 0")
    nodes = known.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.min_by("signatures", "doc_id").alias("signatures"))
    ties = (
        nodes.select("node", "signatures")
        .mapInArrow(_leaders, "sign long, node long, other long")
        .repartition("sign")
        .sortWithinPartitions("sign", "node")
        .mapInArrow(_tie_runs, "node long, other long")
    )
    candidates = connected_components(ties, "node", "other")
    members = materialize(candidates.select(F.col("component").alias("grp"), "node"), f"{folder}/groups")
    sizes = members.groupBy("grp").agg(F.count("*").alias("size"))
    # About half a unit of each large group is drawn, and all of a small one.
    drawn = F.pmod(F.xxhash64("node", F.lit(1)), F.ceil(F.col("size") * 2 / UNIT)) == 0
    opened = members.join(sizes, "grp").withColumn("open", (F.col("size") <= UNIT) | drawn)
    links = _links(texts, opened.select("grp", "node", "open"), f"{folder}/drawn")
    large = opened.where(F.col("size") > UNIT).select("grp", "node", "open")
    if not large.isEmpty():
        links = links.unionByName(_links(texts, _not_yet_tied(large, links), f"{folder}/rest"))
    classes = connected_components(links, "node", "other")
    stands = nodes.select("set_key", "node").join(classes, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("class")
    )
    return profile.join(stands, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when((F.col("n_shingles") == 0) | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("class")).alias("component_id"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest doc_id; columns unchanged.

    Rows without a doc_id stay.
    """
    gone = near_copy_classes(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the class of its near copies."""
    return near_copy_classes(read_table(spark, sf_dir, "documents"))
