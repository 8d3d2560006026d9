"""Sampled SentencePiece segmentations, distinct and seeded by the row.

A text's segmentations are the paths through a lattice of vocabulary
pieces.  Gumbel top-k draws k different ones with the chances of sampling
without replacement: every set of paths gets the largest perturbed
log-probability of its members, and a best-first search always opens the
set with the largest one.  Opening a set yields one path and splits the
rest by where they leave it.  As that value is exact, not an estimate, each
step of the search completes one sample.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from audiscope.llm.common import in_chunks, read_documents
from audiscope.llm.token_counts import PairRanks
from audiscope.llm.vocabulary import tokenizer_file

TOKENIZER = "piece_bpe_32k.model"
SAMPLES = 2
SEED = 43
_SPACE = "▁"
#: Characters of text whose lattices are held at one time.
LATTICE_CHARS = 400_000
_WORDS = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
#: Pieces are taken to follow Zipf's law in the order of the vocabulary, shifted by this many ranks.
_ZIPF_SHIFT = 2.7


_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0x632BE59BD9B4E019)
_BEGUN_BITS = 19
_BEGUN = np.uint64((1 << _BEGUN_BITS) - 1)


def _extend(hashes: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Hashes of strings that are one character longer."""
    mixed = (hashes ^ code + np.uint64(1)) * _FACTOR
    return mixed ^ mixed >> np.uint64(29)


def _hashes(pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each piece, and the hashes of all strings that a piece begins with, itself included."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    code = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts, values, begun = np.cumsum(sizes) - sizes, np.zeros(len(pieces), np.uint64), []
    for i in range(sizes.max(initial=0)):
        on = np.flatnonzero(sizes > i)
        values[on] = _extend(values[on], code[starts[on] + i])
        begun.append(values[on])
    return values, np.concatenate(begun)


def _placed(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    out = np.empty_like(values)
    out[places] = values
    return out


@dataclass
class Sample:
    """One segmentation: its ids, log-probability, and the log-probability that it is among the samples."""

    ids: np.ndarray
    log_prob: float
    log_inclusion: float


#: Asks for paths from nodes, with a seed each; is sent edges and the index of the node each came from.
Search = Generator[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray], list[Sample]]


class PieceLattice:
    """Lattices of words under one SentencePiece model, compiled into arrays.

    Pieces never reach over a word border, so the lattice of a text is that
    of its words in a row.  The edges of a node are neighbours in the arrays,
    with the running total of their chances in ``total``.
    """

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.processor.get_piece_size())
        self.texts = [self.processor.id_to_piece(i) for i in ids]
        self.bytes = {int(self.texts[i][3:5], 16): i for i in ids if self.processor.is_byte(i)}
        plain = [i for i in ids if not (self.processor.is_byte(i) or self.processor.is_control(i)
                                        or self.processor.is_unknown(i) or self.processor.is_unused(i))]
        chance = 1 / (np.argsort(np.argsort([-self.processor.get_score(i) for i in plain])) + _ZIPF_SHIFT)
        self.pieces = {self.texts[i]: (i, p) for i, p in zip(plain, (chance / chance.sum()).tolist())}
        self.longest = max(map(len, self.pieces))
        self.raw = np.array([bytes([int(t[3:5], 16)]) if self.processor.is_byte(i) else t.encode()
                             for i, t in enumerate(self.texts)], object)
        self.ids = np.array([i for i, _ in self.pieces.values()])
        self.odds = np.array([p for _, p in self.pieces.values()])
        self.ascii = np.array([self.bytes[i] for i in range(128)])
        hashes, begun = _hashes(list(self.pieces))
        self.table = PairRanks((hashes >> np.uint64(1)).view(np.int64))
        # Where a string's last hash bits are not marked, no piece begins with it.
        self.begun = np.zeros(1 << _BEGUN_BITS, bool)
        self.begun[begun & _BEGUN] = True
        self.compile([])

    def compile(self, words: list[str]) -> None:
        """Build the lattices of distinct ``words``, all of them together; they replace the earlier ones.

        Every character is a node.  A character without a piece gets one edge:
        the id of its byte, or past the vocabulary an id that names the character.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        code = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        ends = np.cumsum(sizes)
        self.starts = dict(zip(words, (ends - sizes).tolist()))
        left = np.repeat(ends, sizes) - np.arange(len(code))
        hashes, at = np.zeros(len(code), np.uint64), np.arange(len(code))
        edges = []
        for length in range(1, self.longest + 1):
            if length > 1:
                longer = left[at] >= length
                at, hashes = at[longer], hashes[longer]
            hashes = _extend(hashes, code[at + length - 1])
            # Only where a piece begins like this can this one or a longer one follow.
            on = np.flatnonzero(self.begun[hashes & _BEGUN])
            at, hashes = at[on], hashes[on]
            rank = self.table.rank((hashes >> np.uint64(1)).view(np.int64))
            hit = rank < len(self.ids)
            own, rank = at[hit], rank[hit]
            edges.append((own, np.full(len(own), length), self.ids[rank], self.odds[rank]))
            if length == 1:
                without = np.ones(len(code), bool)
                without[own] = False
                alone = np.flatnonzero(without)
                letter = code[alone].astype(np.int64)
                edges.append((alone, np.ones(len(alone), np.int64), np.where(
                    letter < 128, self.ascii[np.minimum(letter, 127)], letter + len(self.texts)), np.ones(len(alone))))
        # Nodes near the end of their word come first, and the edges of each node lie together, the longest first.
        degree = sum((np.bincount(own, minlength=len(code)) for own, *_ in edges), np.zeros(len(code), np.int64))
        by_left = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
        free = np.empty(len(code), np.int64)
        free[by_left] = np.cumsum(degree[by_left]) - degree[by_left]
        places = []
        for own, *_ in reversed(edges):
            places.append(free[own])
            free[own] += 1
        node, length, self.piece, odds = (
            _placed(np.concatenate(x), np.concatenate(places)) for x in zip(*reversed(edges)))
        self.owner, last = node, length == left[node]
        self.to = np.where(last, -1, node + length)
        self.chance, self.total = np.empty(len(node)), np.empty(len(node))
        begins = np.flatnonzero(np.r_[True, node[1:] != node[:-1]]) if len(node) else np.empty(0, np.int64)
        self.first, self.degree = np.zeros(len(code), np.int64), np.zeros(len(code), np.int64)
        self.first[node[begins]] = begins
        self.degree[node[begins]] = np.diff(np.r_[begins, len(node)])
        # From the ends of all words backwards: the summed chance of what follows each node.
        reach = np.ones(len(code) + 1)
        steps = np.r_[0, np.cumsum(np.bincount(left[node[begins]])[1:])] if len(node) else [0]
        bounds = np.r_[begins, len(node)]
        for a, b in zip(steps[:-1], steps[1:]):
            own = slice(bounds[a], bounds[b])
            weight = odds[own] * np.where(last[own], 1.0, reach[node[own] + length[own]])
            total = np.add.reduceat(weight, begins[a:b] - bounds[a]) if b > a else weight
            here, degree = node[begins[a:b]], self.degree[node[begins[a:b]]]
            reach[here] = total
            self.chance[own] = weight / np.repeat(total, degree)
            for i in here[total < 1e-150]:
                # Only ratios matter; rescaled so that very long words do not underflow.
                reach[i:i + min(left[i], self.longest)] *= 1e150
        self.log_chance = np.log(self.chance)
        # How many edges leave the node of each edge.
        self.options = self.degree[node]
        running = np.cumsum(self.chance)
        self.total = running - np.repeat(np.r_[0.0, running][begins], np.diff(bounds))

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path from each node to the end of its word: edges in order, and which node each came from.

        Every path has a seed of its own (unsigned 64-bit), so it does not matter which ones are walked together.
        """
        active, at, steps = np.arange(len(nodes)), nodes, []
        while len(active):
            seeds = _extend(seeds, _STEP)
            draw, edge = (seeds >> np.uint64(11)) * 2.0**-53, self.first[at]
            final = edge + self.degree[at] - 1
            on = np.flatnonzero((draw >= self.total[edge]) & (edge < final))
            while len(on):
                edge[on] += 1
                on = on[(draw[on] >= self.total[edge[on]]) & (edge[on] < final[on])]
            steps.append((active, edge))
            at = self.to[edge]
            goes = at >= 0
            active, at, seeds = active[goes], at[goes], seeds[goes]
        lengths = np.zeros(len(nodes), np.int64)
        for own, _ in steps:
            lengths[own] += 1
        places = np.cumsum(lengths) - lengths
        edges = np.empty(lengths.sum(), np.int64)
        for k, (own, edge) in enumerate(steps):
            edges[places[own] + k] = edge
        return edges, np.repeat(np.arange(len(nodes)), lengths)

    def spelled(self, edges: np.ndarray) -> np.ndarray:
        """The ids of a path; characters without a piece are spelled in bytes."""
        ids = self.piece[edges]
        if not len(ids) or ids.max() < len(self.texts):
            return ids
        return np.array([j for i in ids.tolist() for j in (
            (i,) if i < len(self.texts) else map(self.bytes.__getitem__, chr(i - len(self.texts)).encode()))])

    def sample(self, words: list[str], k: int, random: np.random.Generator) -> list[Sample]:
        """``k`` different segmentations of the words in a row, or all if there are fewer."""
        return self.run_searches([self.search(words, k, random)])[0]

    def run_searches(self, searches: list[Search]) -> list[list[Sample]]:
        """Run searches side by side: the paths that they ask for in one step are walked together."""
        found: list[list[Sample]] = [[] for _ in searches]
        asked = {i: next(search) for i, search in enumerate(searches)}
        while asked:
            ends = np.cumsum([len(nodes) for nodes, _ in asked.values()])
            edges, word = self.walk(*map(np.concatenate, zip(*asked.values())))
            cuts = np.searchsorted(word, ends)
            step, asked, begin, cut = list(asked), {}, 0, 0
            for i, end, next_cut in zip(step, ends.tolist(), cuts.tolist()):
                try:
                    asked[i] = searches[i].send((edges[cut:next_cut], word[cut:next_cut] - begin))
                except StopIteration as done:
                    found[i] = done.value
                begin, cut = end, next_cut
        return found

    def search(self, words: list[str], k: int, random: np.random.Generator) -> Search:
        """The search for ``k`` segmentations; it yields nodes with seeds and is sent their paths, as from ``walk``."""
        def seeds(n: int) -> np.ndarray:
            return random.integers(0, 2**64, n, np.uint64)

        starts = np.fromiter(map(self.starts.__getitem__, words), np.int64, len(words))
        none = np.empty(0, np.int64)
        # Sets of paths: (-value, order, shared edges, their log-probability, node, edges left out, words begun).
        sets = [(-random.gumbel(), 0, none, 0.0, None, (), 0)]
        found: list[tuple[np.ndarray, float]] = []
        order = 1
        while sets and len(found) < k:
            value, _, shared, log_shared, node, left_out, begun = heapq.heappop(sets)
            value = -value
            ahead = starts[begun:]
            if node is None:
                edges, word = yield ahead, seeds(len(ahead))
            else:
                choices = np.array([e for e in range(self.first[node], self.first[node] + self.degree[node]) if e not in left_out])
                odds = np.cumsum(self.chance[choices])
                edge = choices[min(np.searchsorted(odds, random.random() * odds[-1], side="right"), len(choices) - 1)]
                inside = self.to[edge] >= 0
                nodes = np.concatenate([[self.to[edge]], ahead]) if inside else ahead
                more, word = yield nodes, seeds(len(nodes))
                edges, word = np.concatenate([[edge], more]), np.concatenate([[begun - 1], word + (begun - inside)])
            chances = self.chance[edges]
            logs = self.log_chance[edges]
            before = log_shared + np.cumsum(logs) - logs
            others = 1 - chances
            if left_out:
                others[0] -= self.chance[list(left_out)].sum()
            # What leaves the path at each of its nodes, if anything does.
            options = self.options[edges]
            if left_out and len(edges):
                options[0] -= len(left_out)
            splits = np.flatnonzero((options > 1) & (others > 0))
            mass = before[splits] + np.log(others[splits])
            with np.errstate(over="ignore"):
                values = mass - np.log(np.exp(mass - value) - np.log(random.random(len(splits))))
            needed = k - len(found)
            for s in np.argpartition(-values, needed)[:needed] if len(values) > needed else range(len(values)):
                i = splits[s]
                out = (*(left_out if i == 0 else ()), int(edges[i]))
                heapq.heappush(sets, (-values[s], order, np.concatenate([shared, edges[:i]]), before[i],
                                      int(self.owner[edges[i]]), out, int(word[i]) + 1))
                order += 1
            found.append((np.concatenate([shared, edges]), log_shared + logs.sum()))
        # The best value left outside decides how likely each sample was to get in.
        limit = -sets[0][0] if sets else -np.inf
        return [Sample(self.spelled(edges), log_prob, _log_inclusion(log_prob - limit)) for edges, log_prob in found]

    def sample_batch(self, texts: list[str], keys: list, k: int, seed: int) -> list[list[Sample]]:
        """``k`` segmentations of each text, drawn with a generator seeded by its key."""
        words = [_WORDS.findall(self.processor.normalize(text)) for text in texts]
        self.compile(list(set().union(*words)))
        return self.run_searches([
            self.search(own, k, np.random.Generator(np.random.SFC64([seed, zlib.crc32(str(key).encode())])))
            for own, key in zip(words, keys)])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell, without the space that encoding puts first."""
        text = b"".join(self.raw.take(ids).tolist()).decode("utf-8", "replace").replace(_SPACE, " ")
        return text[1:] if text[:1] == " " else text


def _log_inclusion(ahead: float) -> float:
    """log(1 - exp(-exp(ahead))), which is ``ahead`` itself where that is very small."""
    return float(ahead if ahead < -30 else np.log(-np.expm1(-np.exp(min(ahead, 50.0)))))


_lattices: dict[str, PieceLattice] = {}


def sample_segmentations(docs: DataFrame, tokenizer: str, k: int = SAMPLES, seed: int = SEED,
                         carried: Sequence[str] = ()) -> DataFrame:
    """Up to ``k`` different segmentations of every row of ``docs`` (doc_id, text, ...).

    Returns doc_id, sample (0-based), ids, log_prob, log_inclusion (the
    log-probability of being among the samples) and restored: whether the ids
    decode to the text.  A null or empty text has one segmentation without
    ids.  Equal texts with equal doc_id get equal samples.  The columns
    ``carried`` are added to each sample of their row, and samples come in the
    order of the rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattices.get(tokenizer) or _lattices.setdefault(tokenizer, PieceLattice(tokenizer))
        for batch in batches:
            at = 0
            for texts in in_chunks((t.as_py() for t in batch["text"]), LATTICE_CHARS):
                names, *others = (batch[c].slice(at, len(texts)) for c in ("doc_id", *carried))
                at += len(texts)
                found = lattice.sample_batch(texts, names.to_pylist(), k, seed)
                flat = [sample for samples in found for sample in samples]
                owner = np.repeat(np.arange(len(texts)), [len(samples) for samples in found])
                ends = np.cumsum([0, *(len(s.ids) for s in flat)])
                ids = np.concatenate([s.ids for s in flat]).astype(np.int32)
                yield pa.record_batch([
                    names.take(pa.array(owner)), pa.array([i for samples in found for i in range(len(samples))], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                    pa.array([s.log_prob for s in flat], pa.float64()), pa.array([s.log_inclusion for s in flat], pa.float64()),
                    pa.array([lattice.decode(s.ids) == texts[i] for s, i in zip(flat, owner)]),
                    *(other.take(pa.array(owner)) for other in others)],
                    names=["doc_id", "sample", "ids", "log_prob", "log_inclusion", "restored", *carried])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"doc_id {kind}, sample int, ids array<int>, log_prob double, log_inclusion double, restored boolean")
    return docs.select("doc_id", "text", *carried).mapInArrow(
        run, StructType([*schema.fields, *(docs.schema[c] for c in carried)]))


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return sample_segmentations(read_documents(spark, tables_dir), tokenizer_file(TOKENIZER))
