"""N-gram Jaccard join: which documents share at least three quarters of their five-word shingles.

A document is the set of its distinct shingles. Equal sets count once. Two sets link when
``100 * shared >= 75 * union``; every link counts, and a component is what links connect.

* Shingles are counted over the whole corpus. One that no other set holds can be in no intersection, so a set
  with more than a quarter of such shingles has no link and leaves the join early.
* The others enter an index by their rarest shingles. Its lists are cut into blocks by set size, and how far
  into a set a block reaches depends on the sizes in it: blocks and places that cannot meet the threshold are skipped.
* Sets that meet in the index form groups. In a group a pivot set is compared with all others, and
  their answers derive from the pivot's. Sets close to it are linked through it. By the triangle
  inequality of the Jaccard distance they need no comparison with each other, nor with sets far from the pivot.
  Groups too large for a task take their first pivots as distributed joins, as long as each pivot settles half of what
  is open. The rest is cut into blocks, and every two blocks meet in a task of their own.

Letters A to Z count as a to z. A text of one to four words has its whole word sequence as its only shingle. Null
and blank texts have none and link with nothing, not even each other. Ids may repeat or be null; a null id is
never the smallest of a component unless there is no other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidewater.llm.components import components
from tidewater.llm.store import free_name, shuffle_width, stored
from tidewater.llm.words import chunks, mix, shingle_sets, word_hashes

SHARE = 0.75
#: Shingles of a group that one task compares.
GROUP_SHINGLES = 4_000_000
_SLICE_BYTES = 2 << 20


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, shingles, row offsets and set signatures of each slice."""
    for begin, _, data, offsets in chunks(texts, _SLICE_BYTES):
        tokens, first = shingle_sets(*word_hashes(data, offsets, lower=True))
        sums = np.r_[np.uint64(0), np.cumsum(mix(tokens + np.uint64(1)), dtype=np.uint64)]
        yield begin, tokens, first, mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The id as it is, the signature of the set and its size."""
    for batch in batches:
        found = [(signs, np.diff(first)) for _, _, first, signs in _sets(batch.column(1))]
        signs, sizes = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signs), pa.array(sizes)], names=["id", "sign", "n"])


def _pack(parts: int):
    """Shingles for the tasks that count them: 40 bits each, after the signature and size of their set."""
    names = ["part", "signs", "sizes", "counts", "low", "high"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, first, signs in _sets(batch.column(0)):
                sizes = np.diff(first)
                once = np.zeros(len(signs), bool)
                once[np.unique(signs, return_index=True)[1]] = True
                rows = np.repeat(np.arange(len(signs)), sizes)
                tokens, rows = tokens[once[rows]], rows[once[rows]]
                if not len(tokens):
                    continue
                part = ((tokens >> np.uint64(16)) * np.uint64(parts)) >> np.uint64(32)
                order = np.argsort(part.astype(np.int32), kind="stable")
                part, tokens, rows = part[order], tokens[order], rows[order]
                heads = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (rows[1:] != rows[:-1])])
                cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
                own, ends, stops = np.searchsorted(heads, cuts), np.r_[cuts[1:], len(part)], np.r_[np.searchsorted(heads, cuts)[1:], len(heads)]
                counts = np.diff(np.r_[heads, len(part)]).astype(np.uint32)
                columns = [[x[a:b].tobytes() for a, b in zip(own, stops)] for x in (signs[rows[heads]], sizes[rows[heads]].astype(np.uint32), counts)]
                low, high = tokens.astype(np.uint32), (tokens >> np.uint64(32)).astype(np.uint8)
                columns += [[x[a:b].tobytes() for a, b in zip(cuts, ends)] for x in (low, high)]
                yield pa.RecordBatch.from_arrays([pa.array(part[cuts].astype(np.int32)), *(pa.array(c, pa.binary()) for c in columns)], names=names)

    return pack


def _shared(tokens: np.ndarray, own: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles that several sets hold: shingle, owner and number of sets, once for each of these sets."""
    order = np.argsort(tokens)
    tokens, own = tokens[order], own[order]
    heads = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])[: len(tokens)]
    if len(heads):
        low, high = np.minimum.reduceat(signs[own], heads), np.maximum.reduceat(signs[own], heads)
        shared = np.repeat(low != high, np.diff(np.r_[heads, len(tokens)]))
        tokens, own = tokens[shared], own[shared]
    # A set may arrive from several slices; it holds a shingle once.
    order = np.lexsort((signs[own], tokens))
    tokens, own = tokens[order], own[order]
    new = np.r_[True, (tokens[1:] != tokens[:-1]) | (signs[own][1:] != signs[own][:-1])][: len(tokens)]
    tokens, own = tokens[new], own[new]
    _, which, sets = np.unique(tokens, return_inverse=True, return_counts=True)
    return tokens, own, sets[which].astype(np.uint32)


_COUNTED = "part int, top long, signs binary, sizes binary, counts binary, low binary, high binary, sets binary"


def _count(parts: int):
    """For each set, its shingles in this part that another set has too, and how many sets have them.

    They leave packed again, for the task that puts the set together.
    """
    kinds, names = [np.int64, np.uint32, np.uint32, np.uint32, np.uint8], [c.split()[0] for c in _COUNTED.split(", ")]

    def count_part(top: int, packed: list[list[np.ndarray]]) -> pa.RecordBatch:
        signs, sizes, counts, low, high = (np.concatenate(x) for x in zip(*packed))
        packed.clear()
        rows, found = np.repeat(np.arange(len(signs), dtype=np.int32), counts), []
        # Sorted in eight pieces, so that what a task holds stays near the packed shingles themselves.
        for piece in range(8):
            some = np.flatnonzero(high & 7 == piece)
            found.append(_shared((high[some].astype(np.uint64) << np.uint64(32)) | low[some], rows[some], signs))
        tokens, own, sets = (np.concatenate(x) for x in zip(*found))
        part = (signs.view(np.uint64) % np.uint64(parts)).astype(np.int32)
        order = np.lexsort((signs[own], part[own]))
        tokens, own, sets = tokens[order], own[order], sets[order]
        heads = np.flatnonzero(np.r_[True, signs[own][1:] != signs[own][:-1]])[: len(own)]
        counts, lead = np.diff(np.r_[heads, len(own)]).astype(np.uint32), own[heads]
        first = np.flatnonzero(np.r_[True, part[lead][1:] != part[lead][:-1]])[: len(lead)]
        by_set = [slice(x, y) for x, y in zip(first, np.r_[first[1:], len(heads)])]
        by_shingle = [slice(x, y) for x, y in zip(heads[first], np.r_[heads[first[1:]], len(own)])]
        columns = [[x[c].tobytes() for c in by_set] for x in (signs[lead], sizes[lead], counts)]
        columns += [[x[c].tobytes() for c in by_shingle] for x in (tokens.astype(np.uint32), (tokens >> np.uint64(32)).astype(np.uint8), sets)]
        return pa.RecordBatch.from_arrays([pa.array(part[lead[first]]), pa.array(np.full(len(first), top)), *(pa.array(c, pa.binary()) for c in columns)], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed: dict[int, list] = {}
        for batch in batches:
            for top, *row in zip(*(c.to_pylist() for c in batch.columns)):
                packed.setdefault(top, []).append([np.frombuffer(x, k) for x, k in zip(row, kinds)])
        for top, rows in packed.items():
            yield count_part(top, rows)

    return count


def _band(n: np.ndarray | int, share: float) -> np.ndarray:
    """Size classes so wide that a set can only link with its own class and the next ones."""
    return np.floor(np.log(n) / -np.log(share) + 1e-9).astype(np.int64)


def index_keys(n: int, tokens: np.ndarray, share: float = SHARE) -> np.ndarray:
    """The index lists that a set of ``n`` shingles enters, given those it has in common with others, rarest first."""
    own, keys = int(_band(n, share)), []
    for band in (own, own + 1):
        least = max(n, int(np.floor(share**-band))) if band > own else n * share
        need = int(np.ceil(share / (1 + share) * (n + least) - 1e-6)) if band > own else int(np.ceil(share * n - 1e-6))
        reach = n - need + 1 - (n - len(tokens))
        keys.append(mix(mix(tokens[: max(0, reach)]) + np.uint64(band)))
    return np.concatenate(keys).view(np.int64)


def _index(share: float):
    """Put sets together from what the parts counted; those that can link get their lists in the index."""
    kinds = [np.int64, np.uint32, np.uint32, np.uint32, np.uint8, np.uint32]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = []
        for batch in batches:
            for top, *row in zip(*(c.to_pylist() for c in batch.columns[1:])):
                signs, sizes, counts, low, high, sets = (np.frombuffer(x, k) for x, k in zip(row, kinds))
                packed.append((signs, sizes, counts, (np.uint64(top) << np.uint64(40)) | (high.astype(np.uint64) << np.uint64(32)) | low, sets))
        if not packed:
            return
        signs, sizes, counts, tokens, sets = (np.concatenate(x) for x in zip(*packed))
        packed.clear()
        first, order = np.cumsum(counts, dtype=np.int64) - counts, np.argsort(signs, kind="stable")
        heads = np.flatnonzero(np.r_[True, signs[order][1:] != signs[order][:-1]])[: len(order)]
        common = np.add.reduceat(counts[order].astype(np.int64), heads) if len(heads) else heads
        lasts = np.r_[heads[1:], len(order)]
        able = np.flatnonzero(common >= share * sizes[order[heads]])
        for begin in range(0, len(able), 1000):
            lists, own = [], []
            for i in able[begin : begin + 1000]:
                runs = [slice(first[r], first[r] + counts[r]) for r in order[heads[i] : lasts[i]]]
                held, often = (np.concatenate([x[r] for r in runs]) for x in (tokens, sets))
                lists.append(index_keys(int(sizes[order[heads[i]]]), held[np.lexsort((held, often))], share))
                own.append(np.sort(held).view(np.int64))
            chosen = order[heads[able[begin : begin + 1000]]]
            yield pa.RecordBatch.from_arrays([pa.array(signs[chosen]), pa.array(sizes[chosen].astype(np.int64)), pa.array(lists, pa.list_(pa.int64())),
                                              pa.array(own, pa.list_(pa.int64()))], names=["sign", "n", "lists", "tokens"])

    return index


def link_group(signs: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, first: np.ndarray, share: float = SHARE) -> list[tuple[int, int]]:
    """Links that connect the sets of one group just as all links between them would.

    A pivot is compared only with sets that have a shingle in common with it; all others are at distance 1.
    """
    count = len(signs)
    root, links, alive = np.arange(count), [], np.ones(count, bool)
    members, left = {i: [i] for i in range(count)}, np.ones(count, np.int64)
    _, tokens = np.unique(tokens, return_inverse=True)
    owners = np.repeat(np.arange(count), np.diff(first))
    queue, open_groups, indexed = [(1, i) for i in range(count)], count, 0
    while open_groups > 1:
        # Each pivot comes from the smallest component still open, whose sets have most to learn.
        size, label = heapq.heappop(queue)
        if label not in members or size != left[label]:
            continue
        while not alive[members[label][-1]]:
            members[label].pop()
        pivot = members[label][-1]
        if 2 * alive.sum() <= indexed or not indexed:
            held = np.flatnonzero(alive[owners])
            held = held[np.argsort(tokens[held], kind="stable")]
            starts, lists, indexed = np.searchsorted(tokens[held], np.arange(tokens.max(initial=0) + 2)), owners[held], int(alive.sum())
        own = tokens[first[pivot] : first[pivot + 1]]
        met, shared = np.unique(np.concatenate([lists[starts[t] : starts[t + 1]] for t in own]), return_counts=True)
        met, shared = met[alive[met]], shared[alive[met]]
        union = sizes[met] + sizes[pivot] - shared
        for y in met[100 * shared >= round(100 * share) * union]:
            other = int(root[y])
            if other != label:
                links.append((int(signs[pivot]), int(signs[y])))
                small, label = sorted((label, other), key=lambda x: len(members[x]))
                root[members[small]] = label
                members[label] += members.pop(small)
                left[label] += left[small]
                open_groups -= 1
        far, others = 1 - shared / union, root[met] != label
        # Whatever a set near the pivot links with is near enough to the pivot to be of its component.
        done = met[~others & (far < far[others].min(initial=1.0) - (1 - share) - 1e-9)]
        alive[done] = alive[pivot] = False
        left[label] -= len(np.union1d(done, pivot))
        if left[label]:
            heapq.heappush(queue, (int(left[label]), label))
        else:
            del members[label]
            open_groups -= 1
    return links


def _link(share: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def solve():
            sizes = np.array([len(x[3]) for x in held])
            found = link_group(np.array([x[1] for x in held]), np.array([x[2] for x in held]), np.concatenate([x[3] for x in held]), np.r_[0, np.cumsum(sizes)], share)
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            groups, signs, sizes = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            lists = batch.column(3)
            values, offsets = lists.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]
            for i in range(len(batch)):
                if held and held[0][0] != groups[i]:
                    yield solve()
                    held = []
                held.append((groups[i], signs[i], sizes[i], values[offsets[i] : offsets[i + 1]].copy()))
        if held:
            yield solve()

    return link


def _pivot_round(waiting: DataFrame, share: float) -> tuple[DataFrame, DataFrame]:
    """Compare each large group with one pivot: the links found, and the sets that still need comparing."""
    pivots = waiting.groupBy("grp").agg(F.min(F.struct("sign", "n", "tokens")).alias("pivot"))
    met = waiting.join(pivots, "grp").withColumn("shared", F.size(F.array_intersect("tokens", "pivot.tokens")))
    met = met.withColumn("union", F.col("n") + F.col("pivot.n") - F.col("shared"))
    met = stored(met.select("grp", "weight", "sign", "n", "tokens", F.col("pivot.sign").alias("pivot"), (1 - F.col("shared") / F.col("union")).alias("far"),
                            (100 * F.col("shared") >= round(100 * share) * F.col("union")).alias("linked")), "jaccard-pivots")
    nearest = met.filter("not linked").groupBy("grp").agg(F.min("far").alias("nearest"))
    left = met.join(nearest, "grp").filter((F.col("sign") != F.col("pivot")) & (~F.col("linked") | (F.col("far") >= F.col("nearest") - (1 - share) - 1e-9)))
    return met.filter("linked and sign <> pivot").select("pivot", "sign"), left.select("grp", "weight", "sign", "n", "tokens")


def _in_blocks(sets: DataFrame, group_shingles: int) -> DataFrame:
    """Groups as they are, and those above ``group_shingles`` as blocks of half that size of which every two meet."""
    blocks = F.when(F.col("weight") > group_shingles, F.ceil(2 * F.col("weight") / group_shingles)).otherwise(1).cast("int")
    own = F.pmod(F.xxhash64("sign"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda k: (k != own) | (blocks == 1))
    dealt = sets.withColumn("own", own).withColumn("other", F.explode(others))
    return dealt.select(F.xxhash64("grp", F.least("own", "other"), F.greatest("own", "other")).alias("grp"), "sign", "n", "tokens")


def similar_sets(docs: DataFrame, text: str = "text", share: float = SHARE, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """``node`` and ``component`` for the signatures of all sets that link with a different set."""
    # Packed shingles are small, and the fewer the parts, the less often a set's signature travels.
    parts = -(-shuffle_width(docs.sparkSession) // 2)
    packed = docs.select(text).mapInArrow(_pack(parts), "part int, signs binary, sizes binary, counts binary, low binary, high binary")
    common = packed.repartitionById(parts, "part").mapInArrow(_count(parts), _COUNTED)
    whole = common.repartitionById(parts, "part").mapInArrow(_index(share), "sign long, n long, lists array<long>, tokens array<long>")
    sets = stored(whole.withColumn("held", F.size("tokens")), "jaccard-sets")
    lists = sets.select("sign", F.explode("lists").alias("key"))
    leads = lists.groupBy("key").agg(F.min("sign").alias("lead"), F.max("sign").alias("last")).filter("lead <> last").select("key", "lead")
    groups = components(lists.join(leads, "key").select("sign", "lead").distinct())
    placed = sets.select("sign", "held").join(groups, F.col("sign") == F.col("node"))
    large = stored(placed.groupBy(F.col("component").alias("grp")).agg(F.sum("held").alias("weight")).filter(F.col("weight") > group_shingles), "jaccard-large")
    sets = sets.join(groups, sets["sign"] == groups["node"]).select(F.col("component").alias("grp"), "sign", "n", "tokens")
    links = docs.sparkSession.createDataFrame([], "a long, b long")
    if large.head():
        waiting, sets = sets.join(large, "grp"), sets.join(large, "grp", "left_anti")
        while waiting.head():
            found, left = _pivot_round(waiting, share)
            now = left.groupBy("grp").agg(F.sum(F.size("tokens")).alias("now"))
            left = stored(left.join(now, "grp").withColumn("again", (F.col("now") > group_shingles) & (2 * F.col("now") <= F.col("weight"))).select(
                "grp", F.col("now").alias("weight"), "sign", "n", "tokens", "again"), "jaccard-left")
            # A pivot that leaves most of a group open shows that the group is loose: the rest of it is compared block by block.
            links, sets = links.unionAll(found), sets.unionAll(_in_blocks(left.filter("not again"), group_shingles))
            waiting = left.filter("again").drop("again")
    ordered = sets.repartition(2 * parts, "grp").sortWithinPartitions("grp")
    return components(links.unionAll(ordered.mapInArrow(_link(share), "a long, b long")))


def join_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", share: float = SHARE, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
    schema = StructType([StructField("id", docs.schema[doc_id].dataType)]).add("sign", "long").add("n", "long")
    members = stored(docs.select(doc_id, text).mapInArrow(_signatures, schema), "jaccard-members")
    similar = similar_sets(docs, text, share, group_shingles)
    placed = members.join(similar, members["sign"] == similar["node"], "left").select(
        "id", "n", F.coalesce("component", "sign").alias("component"))
    least = placed.filter("n > 0").groupBy("component").agg(F.min("id").alias("least"))
    return placed.join(least, "component", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", share: float = SHARE, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """The documents without near copies: of each component the one of smallest id stays, whole as it came.

    Equal ids go by a hash of the text; of rows with the same id and text one stays. Documents without words all stay.
    """
    own, mark, place = (free_name(docs, f"copy_{c}") for c in ("id", "hash", "place"))
    schema = StructType([StructField("id", docs.schema[doc_id].dataType)]).add("hash", "long").add("sign", "long").add("n", "long")

    def sign_texts(batches):
        for batch in batches:
            for found in _signatures(iter([batch.select([0, 2])])):
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *found.columns[1:]], names=schema.names)

    members = stored(docs.select(doc_id, F.xxhash64(text), text).mapInArrow(sign_texts, schema), "jaccard-members").filter("n > 0")
    placed = members.join(similar_sets(docs, text, share, group_shingles), F.col("sign") == F.col("node"), "left")
    best = F.min(F.struct(F.col("id").isNull(), F.col("id").alias(own), F.col("hash").alias(mark)))
    kept = placed.groupBy(F.coalesce("component", "sign").alias("component")).agg(best.alias("best")).select(f"best.{own}", f"best.{mark}")
    keyed = docs.withColumn(place, F.xxhash64(text))
    wordless = ~F.coalesce(F.rlike(F.col(text), F.lit(r"[^\x20\x09-\x0D]")), F.lit(False))
    chosen = keyed.join(kept, keyed[doc_id].eqNullSafe(kept[own]) & (keyed[place] == kept[mark]), "left").filter(kept[mark].isNotNull() | wordless)
    first = F.row_number().over(Window.partitionBy(doc_id, place).orderBy(F.lit(0)))
    return chosen.withColumn(own, first).filter((F.col(own) == 1) | wordless).select(*docs.columns)
