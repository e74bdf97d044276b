"""Linking documents whose word shingles overlap, with prefixes of token combinations.

Two sets that overlap enough must share an element among the first few of
each, in any order that all sets use.  Here rare shingles come first and are
indexed one by one.  A set with too few of them also indexes its frequent
shingles, but as combinations of two that are neighbours in the order, which
far fewer sets share than either alone.

Documents with equal sets are one *class* and are compared once.  The classes
of an index entry, cut where sizes differ too much for a link, are gathered
under the smallest of them, their *leader*.  What one leader gathers is dealt
into tiles of bounded size, such that any two members meet in one.  There short
*sketches* of the sets show which of them cannot be linked.  The others are
compared as whole sets, and return only the links that their components need.
So texts are moved only where a link is likely, no link between components is
lost, and no step makes a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covisit.llm.common import NO_KEY, dealt, gathered, keyed, keys_of, mixed, row_keys, runs, saved, table, text_batches, text_parts, word_hashes
from covisit.llm.components import connected_components

#: Words per shingle, and the least overlap (intersection by union) in hundredths.
WORDS, PERCENT = 5, 75
#: At most this many shingles count as frequent, those in the most documents; every task holds them.
FREQUENT = 2_000_000
#: A shingle in no more documents than this is never frequent.
RARE = 4
#: Shingles or index entries that a task holds before it sends them.
HELD = 1_000_000
#: Sets in half a tile.  Beyond 1,800 sets under one leader, tiles grow with the root of their number,
#: as each set is sent to as many tiles as there are halves.
TILE = 128
#: Bits that mark the documents whose texts are compared, for each of them and at most; every task holds them.
MARKS, MOST_MARKS = 16, 1 << 28

_FACTORS = mixed(np.arange(11, 11 + WORDS, dtype=np.uint64)) | np.uint64(1)


def shingles(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles; one for the whole text if it has fewer words."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total += hashes[i:len(hashes) - size + 1 + i] * _FACTORS[i]
    return np.unique(mixed(total))


def _set_class(found: np.ndarray) -> int:
    """One number for a whole set: equal sets have equal ones."""
    return int(np.sum(mixed(found + np.uint64(1)), dtype=np.uint64).view(np.int64)) if len(found) else 0


def sketch(found: np.ndarray) -> bytes:
    """Bits that tell for each remainder of the hashes whether an odd number has it; at least as many as hashes.

    Two sets differ in at least as many elements as their sketches do in bits.
    """
    if not len(found):
        return b""
    bits = max(64, 1 << (len(found) - 1).bit_length())
    return np.packbits((np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def _short(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def index_entries(found: np.ndarray, frequent: np.ndarray, often: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The index entries of a set: any two sets that overlap by ``percent`` or more share one.

    ``frequent`` holds the sorted upper halves of the frequent shingles'
    hashes, ``often`` their counts.
    """
    spare = len(found) * (100 - percent) // 100  # elements that a similar set may lack
    if len(frequent):
        short = _short(found)
        at = np.minimum(np.searchsorted(frequent, short), len(frequent) - 1)
        common = frequent[at] == short
    else:
        at, common = np.zeros(len(found), np.int64), np.zeros(len(found), bool)
    single = found[~common][:spare + 1]
    if len(single) > spare or not common.any():
        return single
    # Of n elements in the union at most (100 - percent) % differ, and each breaks one neighbourhood
    # besides its own.  If no rare element is shared, all of them are among those that differ, and break none.
    # So this many pairs of neighbours are shared.
    rest, count = found[common], often[at[common]]
    pairs = mixed(rest[:-1] * _FACTORS[0] + rest[1:] * _FACTORS[1])
    pairs = pairs[np.lexsort((pairs, np.minimum(count[:-1], count[1:])))]  # the rarest first
    shared = max(1, -(-len(found) * (2 * percent - 100) // 100) - 1 + len(single))
    return np.concatenate([single, pairs[:max(0, len(pairs) - shared + 1)]])


def _steps(values: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as the steps between them, high bytes apart from low ones, so that they compress well."""
    return np.diff(values, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_steps(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
    return np.cumsum(steps, dtype=np.uint32)


def _count(parts: int):
    """A batch function: all shingles, packed by ranges of their hashes, to be counted."""
    bounds = np.array([(i << 32) // parts for i in range(1, parts)], np.uint32)

    def pack(held: list[np.ndarray]) -> pd.DataFrame:
        found = np.sort(np.concatenate(held))
        packed = [(i, _steps(x)) for i, x in enumerate(np.split(found, np.searchsorted(found, bounds))) if len(x)]
        return pd.DataFrame(packed, columns=["part", "steps"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(_short(shingles(text)))
                n += len(held[-1])
                if n >= HELD:
                    yield pack(held)
                    held, n = [], 0
        if n:
            yield pack(held)
    return count


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """The shingles that are in more than ``RARE`` documents, and in how many."""
    found = np.sort(np.concatenate([_from_steps(x) for x in rows["steps"]]))
    begins = runs(found)
    n = np.diff(np.append(begins, len(found)))
    return pd.DataFrame({"short": found[begins[n > RARE]].astype(np.int64), "n": n[n > RARE]})


def most_frequent(counts: DataFrame, most: int = FREQUENT) -> DataFrame:
    """The rows of ``counts`` with the largest ``n``: all above a level that at most ``most`` rows reach."""
    level = F.floor(4 * F.log2("n"))
    least, rows = float("inf"), 0
    for at, n in sorted(counts.groupBy(level).count().collect(), reverse=True):  # four levels for each doubling
        rows += n
        if rows > most:
            break
        least = at
    return counts.where(level >= least)


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The size, class and sketch of every row's set."""
    for batch in batches:
        sets = [shingles(text) for text in batch["text"]]
        yield pd.DataFrame({"doc": batch["doc"], "tie": batch["tie"], "size": [len(x) for x in sets], "class": [_set_class(x) for x in sets],
                            "sketch": [sketch(x) for x in sets]})


def _index(sent, parts: int, percent: int):
    """A batch function: the index entries of every set with its class and size, packed."""
    def pack(entries: list[np.ndarray], classes: list[int], sizes: list[int]) -> pd.DataFrame:
        n = [len(x) for x in entries]
        entry = np.concatenate(entries)
        return dealt(entry % np.uint64(parts), {
            "entry": _short(entry), "class": np.repeat(np.array(classes, np.int64), n), "size": np.repeat(np.array(sizes, np.uint32), n)})

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries, classes, sizes, known, n = [], [], [], set(), 0
        for batch in batches:
            for text in batch["text"]:
                found = shingles(text)
                kind = _set_class(found)
                if len(found) and kind not in known:
                    known.add(kind)
                    classes.append(kind)
                    sizes.append(len(found))
                    entries.append(index_entries(found, *sent.value, percent))
                    n += len(entries[-1])
                if n >= HELD:
                    yield pack(entries, classes, sizes)
                    entries, classes, sizes, known, n = [], [], [], set(), 0
        if n:
            yield pack(entries, classes, sizes)
    return index


def _members(parts: int, percent: int):
    """A group function: the classes that share an index entry and have near enough sizes, packed by their leaders."""
    def members(rows: pd.DataFrame) -> pd.DataFrame:
        x = gathered(rows, {"entry": np.uint32, "class": np.int64, "size": np.uint32})
        order = np.lexsort((x["class"], x["size"], x["entry"]))
        entry, kind, size = x["entry"][order], x["class"][order], x["size"][order].astype(np.int64)
        new = np.ones(len(entry), bool)
        new[1:] = (entry[1:] != entry[:-1]) | (kind[1:] != kind[:-1])
        entry, kind, size = entry[new], kind[new], size[new]
        apart = np.ones(len(entry), bool)
        apart[1:] = (entry[1:] != entry[:-1]) | (100 * size[:-1] < percent * size[1:])
        begins = np.flatnonzero(apart)
        sizes = np.diff(np.append(begins, len(entry)))
        leader = np.repeat(np.minimum.reduceat(kind, begins), sizes)
        several = np.repeat(sizes > 1, sizes)
        found = np.unique(np.stack([leader[several], kind[several]], axis=1), axis=0)
        return dealt(found[:, 0].view(np.uint64) % np.uint64(parts), {"leader": found[:, 0], "class": found[:, 1]})
    return members


def _once(rows: pd.DataFrame) -> pd.DataFrame:
    """A group function: each leader with each of its classes, which mostly share several index entries, once."""
    x = gathered(rows, {"leader": np.int64, "class": np.int64})
    return pd.DataFrame(np.unique(np.stack([x["leader"], x["class"]], axis=1), axis=0), columns=["leader", "class"])


def _tiles(members: DataFrame) -> DataFrame:
    """``tile`` and ``class``, such that any two classes of one leader share a tile."""
    n = F.count("*")
    halves = members.groupBy("leader").agg(F.ceil(F.least(n / TILE, F.sqrt(n) * (3 / TILE ** 0.5))).cast("int").alias("halves")).where("halves > 1")
    own = F.pmod(F.xxhash64("class"), F.col("halves")).cast("int")
    spread = members.join(saved(halves, "tile-halves"), "leader", "left").withColumn("halves", F.coalesce("halves", F.lit(1))).select(
        "leader", "class", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("halves") - 1)).alias("other"))
    return spread.select(F.xxhash64("leader", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "class")


def _folded(sketches: np.ndarray, width: int) -> np.ndarray:
    """Sketches (rows of bytes) of the same sets with ``width`` bytes, the same number or half as many."""
    return sketches if sketches.shape[-1] == width else sketches[..., :width] ^ sketches[..., width:]


def likely_groups(sizes: np.ndarray, sketches: list[bytes], percent: int = PERCENT) -> np.ndarray:
    """A group number for every set: sets of different groups are not linked, as their sketches differ too much."""
    width, group = np.array([len(x) for x in sketches]), np.full(len(sketches), -1)
    alike = {w: (at := np.flatnonzero(width == w), np.frombuffer(b"".join(sketches[i] for i in at), np.uint8).reshape(-1, w)) for w in np.unique(width).tolist()}
    for first in range(len(sketches)):
        if group[first] >= 0:
            continue
        group[first], queue = first, [first]
        while queue:
            one = queue.pop()
            own = np.frombuffer(sketches[one], np.uint8)
            for w in (len(own) // 2, len(own), len(own) * 2):  # linked sets have sizes within a factor of 4/3
                if w not in alike:
                    continue
                at, others = alike[w]
                left = group[at] < 0
                if not left.any():
                    continue
                at, least = at[left], min(w, len(own))
                differ = np.bitwise_count(_folded(others[left], least) ^ _folded(own, least)).sum(axis=1, dtype=np.int64)
                near = at[(100 + percent) * differ <= (100 - percent) * (sizes[one] + sizes[at])]
                group[near] = first
                queue += near.tolist()
    return group


def _likely(percent: int):
    """A batch function over rows sorted by tile: the sets that may have links there, under tiles named by the sets in them."""
    names = ["tile", "class", "doc", "tie"]

    def likely_in(rows: pd.DataFrame) -> pd.DataFrame:
        group = likely_groups(rows["size"].to_numpy(), rows["sketch"].tolist(), percent)
        several = np.bincount(group, minlength=len(group))[group] > 1
        kind = mixed(rows["class"].to_numpy().view(np.uint64))
        total = np.zeros(len(group), np.uint64)
        np.add.at(total, group, kind)
        return rows.assign(tile=mixed(total[group]).view(np.int64))[several][names]

    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if not len(rows):
                continue
            begins = runs(rows["tile"].to_numpy())
            found = [likely_in(rows.iloc[a:b]) for a, b in zip(begins, begins[1:])]
            rest = rows.iloc[begins[-1]:]
            if found:
                yield pd.concat(found)
        if rest is not None:
            yield likely_in(rest)
    return likely


def _marked_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``doc`` and ``tie`` are not in ``wanted``, so that their texts stay where they are."""
    bits = min(MOST_MARKS, max(1 << 15, 1 << (MARKS * wanted.count()).bit_length()))
    at = F.pmod(F.xxhash64("doc", "tie"), F.lit(bits))
    place, bit = F.shiftright(at, 15), at.bitwiseAND((1 << 15) - 1)
    marks = wanted.groupBy(place.alias("place")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return rows.withColumn("place", place).join(F.broadcast(marks), "place").where(F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1).select(rows.columns)


def spanning_links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Positions of linked sets: enough links to join each component of the given sets, and no more."""
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([len(x) for x in sets])
    parts = np.split(element, ends[:-1])
    sizes = np.array([len(x) for x in sets])
    marked = np.zeros(element.max() + 1, bool)
    links, queue, left = [], [], np.arange(len(sets))
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
            elements, begins = None, None
        one = queue.pop()
        if not len(left):
            break
        if elements is None:
            elements = np.concatenate([parts[i] for i in left])
            begins = np.cumsum(sizes[left]) - sizes[left]
        marked[parts[one]] = True
        shared = np.add.reduceat(marked[elements], begins, dtype=np.int64)
        marked[parts[one]] = False
        near = 100 * shared >= percent * (sizes[one] + sizes[left] - shared)
        if near.any():
            links += [(one, int(i)) for i in left[near]]
            queue += left[near].tolist()
            left, elements = left[~near], None
    return links


def _compare(percent: int):
    """A batch function over rows sorted by tile: the links that the components of each tile need."""
    def links_of(classes: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
        return [(classes[i], classes[j]) for i, j in spanning_links(sets, percent)] if len(sets) > 1 else []

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, classes, sets = None, [], []
        for batch in batches:
            links = []
            for now, kind, text in zip(batch["tile"], batch["class"], batch["text"]):
                if now != tile:
                    links += links_of(classes, sets)
                    tile, classes, sets = now, [], []
                classes.append(kind)
                sets.append(shingles(text))
            yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)
        yield pd.DataFrame(links_of(classes, sets), columns=["a", "b"], dtype=np.int64)
    return compare


def _linked(rows: DataFrame, percent: int) -> DataFrame:
    """``doc``, ``tie``, ``size`` and the ``first`` row of the component for rows of ``doc``, ``tie`` and ``text``."""
    if not 75 <= percent <= 100:
        raise ValueError(f"percent must be from 75 to 100, not {percent}")
    spark = rows.sparkSession
    text_batches(spark)
    parts = text_parts(rows)
    described = saved(rows.mapInPandas(_describe, "doc long, tie long, size long, class long, sketch binary"), "shingle-sets")
    counts = saved(rows.mapInPandas(_count(parts), "part int, steps binary").groupBy("part").applyInPandas(
        _repeated, "short long, n long"), "shingle-counts")
    often = most_frequent(counts).toArrow().sort_by("short")
    sent = spark.sparkContext.broadcast((often["short"].to_numpy().astype(np.uint32), often["n"].to_numpy()))
    members = saved(rows.mapInPandas(_index(sent, parts, percent), "part int, entry binary, class binary, size binary")
                    .groupBy("part").applyInPandas(_members(parts, percent), "part int, leader binary, class binary")
                    .groupBy("part").applyInPandas(_once, "leader long, class long"), "index-members")
    first = saved(described.where("size > 0").groupBy("class").agg(F.min(F.struct("doc", "tie", "size", "sketch")).alias("x")).select(
        "class", F.struct("x.doc", "x.tie").alias("first"), "x.size", "x.sketch"), "set-classes")
    tiles = _tiles(members).join(first, "class").select("tile", "class", "first.doc", "first.tie", "size", "sketch")
    wanted = saved(tiles.repartition("tile").sortWithinPartitions("tile").mapInPandas(
        _likely(percent), "tile long, class long, doc long, tie long").distinct(), "tiles")
    # A repeated row is one class with itself, so it may stand in a tile twice without harm.
    links = saved(_marked_rows(rows, wanted).join(wanted, ["doc", "tie"]).select("tile", "class", "text").repartition(parts, "tile")
                  .sortWithinPartitions("tile").mapInPandas(_compare(percent), "a long, b long"), "links")
    grouped = connected_components(links)
    placed = saved(first.join(grouped, first["class"] == grouped["node"], "left").select(
        "class", F.coalesce("component", "class").alias("component"), "first"), "components")
    smallest = saved(placed.groupBy("component").agg(F.min("first").alias("first")), "component-rows")
    least = placed.drop("first").join(smallest, "component").select("class", "first")
    return described.join(least, "class", "left").select(
        "doc", "tie", "size", F.when(F.col("size") > 0, F.col("first")).otherwise(F.struct("doc", "tie")).alias("first"))


def link_documents(docs: DataFrame, key: str, text: str, percent: int = PERCENT) -> DataFrame:
    """The component of every row among links of overlapping shingle sets.

    Words are what ASCII white space separates, with A-Z lower-cased; a set
    holds the distinct shingles of five words, or a shorter text as a whole.
    Rows are linked when intersection by union is at least ``percent``
    hundredths (from 75).  Returns ``key``, ``n_shingles`` and ``component``,
    the smallest key that links reach.  Null and wordless texts have no
    shingles and no links.  ``key`` is an integer; null keys sort first.
    """
    found = _linked(row_keys(docs, key, text), percent)
    return found.select(F.nullif("doc", F.lit(NO_KEY)).alias(key), F.col("size").alias("n_shingles"),
                        F.nullif("first.doc", F.lit(NO_KEY)).alias("component"))


def keep_one_of_each(docs: DataFrame, key: str, text: str, percent: int = PERCENT) -> DataFrame:
    """``docs`` with only the row of the smallest key of each component, and all rows without words.

    Of rows that are equal in key and text one stays.
    """
    marked, repeated = keyed(docs, key, text)
    others = _linked(keys_of(marked, text), percent).where("first != struct(doc, tie)").select("doc", "tie")
    kept = marked.join(others, ["doc", "tie"], "left_anti")
    if repeated:
        same = Window.partitionBy("doc", "tie").orderBy("doc")
        worded = F.coalesce(F.col(f"row.`{text}`").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
        kept = kept.withColumn("n", F.row_number().over(same)).where((F.col("n") == 1) | ~worded)
    return kept.select("row.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest document that links reach."""
    return link_documents(table(spark, data_dir, "documents"), "doc_id", "text").withColumnRenamed("component", "component_id")
