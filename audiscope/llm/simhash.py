"""Near-duplicate groups by SimHash and a generalised pigeonhole search.

A document's 64-bit fingerprint holds the majority of the hash bits of its
word shingles.  Two fingerprints within ``distance`` bits must agree closely
in at least one part of their bits: if part i may differ in t_i bits and the
sum of t_i + 1 is distance + 1, no pair is missed.  Correlated bits are put
in the same part, and the thresholds, equal or not, are those with the least
estimated work.  Each fingerprint is sent to the values it may meet in each
part, and what meets there is verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiscope.llm.common import in_chunks, read_documents, stored, utf8_bytes
from audiscope.llm.components import connected_components

SHINGLE_WORDS = 3
DISTANCE = 3
HASH_SEED = 42
BITS = 64
#: Work of sending a fingerprint to one value, in units of comparing one pair.
_SEND_COST = 20
#: Fingerprints that meet at one value are compared pair by pair up to this number, else by graph search.
_FEW = 16

#: For each byte, its eight bits as eight one-byte counters in one word.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(texts: Sequence[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each UTF-8 text; a text without words has fingerprint zero.

    A-Z count as a-z.  A text with fewer words than a shingle is one shingle.
    """
    hashes, sizes = [], []
    for text in texts:
        words = text.lower().split()
        if len(words) >= shingle_words:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            sizes.append(len(words) - shingle_words + 1)
        else:
            shingles = [b" ".join(words)] if words else []
            sizes.append(len(shingles))
        hashes.extend(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)))
    counts = np.zeros((len(texts), BITS), np.int64)
    sizes = np.array(sizes, np.int64)
    if hashes:
        spread = _SPREAD[np.array(hashes, np.uint64).view(np.uint8)].reshape(-1, 8)
        # One-byte counters hold sums of 255 shingles at most.
        blocks = -(-sizes // 255)
        owner = np.repeat(np.arange(len(texts)), blocks)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = (np.cumsum(sizes) - sizes)[owner] + within * 255
        np.add.at(counts, owner, np.add.reduceat(spread, starts, axis=0).view(np.uint8).reshape(-1, BITS))
    majority = (counts * 2 > sizes[:, None]).astype(np.uint8)
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprint_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a bigint) of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprints(texts, shingle_words) for texts in in_chunks((t.as_py() for t in batch["_text"]), empty=b"")]
            values = np.concatenate(found) if found else np.empty(0, np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", utf8_bytes(F.col("text")).alias("_text")).mapInArrow(
        run, f"doc_id {kind}, fingerprint bigint")


def bit_statistics(values: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and in how many each two bits are set together (64 x 64)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        n = 0
        for batch in batches:
            own = batch["fingerprint"].to_numpy(zero_copy_only=False).copy()
            bits = np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(own)
        together = np.append(total.ravel(), n).astype(np.int64)
        yield pa.record_batch([pa.array(np.arange(len(together))), pa.array(together)], names=["cell", "n"])

    cells = {r.cell: r.n for r in values.select("fingerprint").mapInArrow(run, "cell bigint, n bigint")
             .groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    matrix = np.array([cells.get(i, 0) for i in range(BITS * BITS)], float).reshape(BITS, BITS)
    return cells.get(BITS * BITS, 0), matrix


def group_bits(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of equal size, correlated bits together."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free = list(range(BITS))
    groups = []
    for i in range(parts):
        size = -(-len(free) // (parts - i))
        group = [free.pop(0)]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(related[np.ix_(free, group)].sum(axis=1)))))
        groups.append(sorted(group))
    return groups


def allot_thresholds(n: int, share: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds of the groups and their estimated work, by dynamic programming.

    A threshold of -1 leaves the group out of the search.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        differ = np.array([1.0])
        for bit in group:
            p = 2 * share[bit] * (1 - share[bit])
            differ = np.convolve(differ, [1 - p, p])
        work, sent = [0.0], 0.0
        for t in range(distance + 1):
            sent += comb(len(group), t) / (2 if t else 1)
            work.append(n * sent * _SEND_COST + n * n / 2 * differ[:t + 1].sum())
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for spent in range(distance + 2 - used):
                option = (cost + work[spent], [*chosen, spent - 1])
                if used + spent not in following or option < following[used + spent]:
                    following[used + spent] = option
        best = following
    return best[distance + 1]


def plan_search(values: DataFrame, distance: int = DISTANCE) -> list[tuple[int, int, list[int]]]:
    """(part, mask, flips) of the cheapest complete search for pairs within ``distance`` bits.

    ``mask`` selects the part's bits and ``flips`` are the bit patterns by
    which a fingerprint may differ there.
    """
    n, together = bit_statistics(values)
    share = np.diag(together) / max(n, 1)
    plans = []
    for parts in range(1, distance + 2):
        groups = group_bits(n, together, parts)
        plans.append((*allot_thresholds(n, share, groups, distance), groups))
    _, thresholds, groups = min(plans)
    return [(i, sum(1 << b for b in group), [sum(1 << b for b in flip) for k in range(t + 1) for flip in combinations(group, k)])
            for i, (group, t) in enumerate(zip(groups, thresholds)) if t >= 0]


def _near_links(key: np.ndarray, value: np.ndarray, name: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all rows of equal key whose values are connected within ``distance`` bits."""
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, len(key)])
    links = []
    few = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= _FEW), sizes))
    for ahead in range(1, _FEW):
        left, right = few[:-ahead], few[ahead:]
        near = (key[left] == key[right]) & (np.bitwise_count(value[left] ^ value[right]) <= distance)
        links.append((name[left[near]], name[right[near]]))
    for start, size in zip(starts[sizes > _FEW], sizes[sizes > _FEW]):
        rest = np.arange(start, start + size)
        while len(rest):
            found, rest = [rest[0]], rest[1:]
            while found and len(rest):
                node = found.pop()
                near = np.bitwise_count(value[rest] ^ value[node]) <= distance
                if near.any():
                    links.append((np.full(near.sum(), name[node]), name[rest[near]]))
                    found.extend(rest[near])
                    rest = rest[~near]
    return links


def link_fingerprints(values: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all rows of ``values`` within ``distance`` bits of each other.

    ``values`` has distinct fingerprints and an integer ``name``.  A dense
    cluster gives a spanning tree for each value it meets at, not all of its
    pairs.
    """
    plan = plan_search(values, distance)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            for part, mask, flips in plan:
                held = own & np.uint64(mask)
                for flip in flips:
                    key = held ^ np.uint64(flip)
                    # Of two different values, only the smaller one visits the other.
                    goes = np.flatnonzero(key >= held)
                    yield pa.record_batch([pa.array(np.full(len(goes), part, np.int32)), pa.array(key[goes].view(np.int64)),
                                           *(batch[c].take(pa.array(goes)) for c in ("fingerprint", "name"))],
                                          names=["part", "key", "fingerprint", "name"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), np.int64)
        for batch in _with_end(batches):
            if batch is None:
                ready, held = held, held[:, :0]
            else:
                rows = np.concatenate([held, [c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]], axis=1)
                if not rows.shape[1]:
                    continue
                last = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])
                ready, held = rows[:, ~last], rows[:, last]
            if not ready.shape[1]:
                continue
            part, key, value, name = ready
            group = np.cumsum(np.r_[True, (part[1:] != part[:-1]) | (key[1:] != key[:-1])])
            for a, b in _near_links(group, value.view(np.uint64), name, distance):
                if len(a):
                    yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    sent = values.select("fingerprint", "name").mapInArrow(send, "part int, key bigint, fingerprint bigint, name bigint")
    return (sent.repartition("part", "key").sortWithinPartitions("part", "key")
            .mapInArrow(verify, "a bigint, b bigint").distinct())


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs`` (doc_id, text, ...).

    Rows are linked when their fingerprints differ in ``distance`` bits at
    most; component_id is the smallest doc_id that links lead to, the row's
    own included.  doc_id is an integer.  A null text is empty, and all texts
    without words are linked.  Rows with a null doc_id join a component but
    never name it.  An empty table gives an empty result.
    """
    prints = stored(fingerprint_documents(docs, shingle_words))
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").cast("bigint").alias("name")))
    links = link_fingerprints(groups.where("name IS NOT NULL"), distance)
    found = connected_components(links)
    named = groups.join(found, F.col("name") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "name").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest doc_id of each near-duplicate group; columns stay as they are.

    Where rows share a doc_id, they go only if each of them belongs to another id's group.
    """
    dropped = (near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("_least"), F.max(
        F.expr("doc_id = component_id")).alias("_kept")).where("_least IS NOT NULL AND NOT _kept").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
