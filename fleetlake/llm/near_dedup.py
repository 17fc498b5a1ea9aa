"""Find near copies by their weighted word shingles.

A text is the multiset of its five-word shingles. ProbMinHash draws for each
shingle random arrival times at a rate equal to its weight; a signature slot
holds the shingle that arrives there first, and a shingle stops when it can no
longer be first anywhere. Two texts agree in a slot with a probability equal to
their probability Jaccard similarity. Texts that agree in a whole band of slots
are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from fleetlake.llm.batches import in_batches, slices, text_bytes
from fleetlake.llm.bitmaps import among, bit_map
from fleetlake.llm.components import components
from fleetlake.llm.groups import with_group
from fleetlake.llm.stored import stamp, stored, without_dropped
from fleetlake.llm.words import find_words, mix, shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 25 bands of 5 slots miss a pair of similarity 0.8 once in 20,000 times.
BANDS, BAND_SLOTS = 25, 5
#: Texts of a band bucket up to this size are all compared at once, those of a larger one with two leaders first.
SMALL_BUCKET = 8
#: Shingles of a large bucket that are compared with as many others at a time, in bytes.
BLOCK_BYTES = 1 << 20


def weighted(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 32-bit hash and count of each text's distinct shingles, in this order."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = np.sort(text << np.uint64(32) | hashes >> np.uint64(32))
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    counts = np.diff(np.append(starts, len(keys)))
    keys = keys[starts]
    return (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32), counts


def signatures(text: np.ndarray, elements: np.ndarray, weights: np.ndarray, texts: int, slots: int = BANDS * BAND_SLOTS) -> np.ndarray:
    """For each text and slot the element that arrives first there; texts without elements have none.

    A slot's entry holds the arrival time in its upper half (positive floats
    order like integers) and the element in its lower half.
    """
    nothing = np.uint64(0xFFFFFFFFFFFFFFFF)
    first = np.full(texts * slots, nothing, np.uint64)
    seed, time = mix(elements.astype(np.uint64) + np.uint64(1)), np.zeros(len(elements))
    rates = weights.astype(float)
    while len(text):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((seed >> np.uint64(32)) + 0.5) / 2**32) / rates
        slot = (seed & np.uint64(0xFFFFFFFF)) * np.uint64(slots) >> np.uint64(32)
        entry = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | elements
        np.minimum.at(first, text * slots + slot.astype(np.int64), entry)
        latest = first.reshape(texts, slots).max(axis=1)
        going = entry < latest[text]
        text, elements, rates, seed, time = text[going], elements[going], rates[going], seed[going], time[going]
    return first.reshape(texts, slots).astype(np.uint32)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles, content hash and band keys of each text."""
    for batch in slices(batches, 2):
        words = find_words(*text_bytes(batch.column(2)))
        hashes, first = shingles(words, SHINGLE_WORDS)
        text, elements, counts = weighted(hashes, first)
        signed = signatures(text, elements, counts, batch.num_rows).astype(np.uint64)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (batch.num_rows, 1))
        for k in range(BAND_SLOTS):
            keys = mix(keys * np.uint64(0x100000001B3) + signed[:, k::BAND_SLOTS])
        full = np.diff(first) > 0
        sizes = np.where(full, BANDS, 0)
        bands = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), keys[full].ravel().view(np.int64))
        order = (hashes >> np.uint64(32)).astype(np.uint32)
        parts = [np.sort(order[a:b]) for a, b in zip(first[:-1], first[1:])]
        total = np.concatenate(([0], np.cumsum(mix(hashes), dtype=np.uint64)))
        content = (total[first[1:]] - total[first[:-1]]).view(np.int64)
        columns = [batch.column(0), batch.column(1), pa.array(content), pa.array([x.tobytes() for x in parts], pa.binary()), bands]
        yield pa.RecordBatch.from_arrays(columns, ["id", "stamp", "content", "shingles", "bands"])


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Probability Jaccard similarity of two multisets: the chance that both put the same element first."""
    elements = np.union1d(a, b)
    left = np.searchsorted(a, elements, side="right") - np.searchsorted(a, elements)
    right = np.searchsorted(b, elements, side="right") - np.searchsorted(b, elements)
    both = (left > 0) & (right > 0)
    total = 0.0
    for (x, y), n in zip(*np.unique(np.stack((left[both], right[both]), 1), axis=0, return_counts=True)):
        total += n / np.maximum(left / x, right / y).sum()
    return total


def _verified(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([np.frombuffer(x, np.uint32) for x in batch.column(i).to_pylist()] for i in (2, 3))
            near = pa.array([similarity(x, y) >= least for x, y in zip(a, b)], pa.bool_())
            yield batch.select([0, 1]).filter(near)

    return run


def _buckets(texts: DataFrame) -> DataFrame:
    """``text``, its ``bytes`` of shingles, ``key`` and ``n`` for each band key that ``n`` texts share."""
    bands = texts.select("text", "bytes", F.explode("bands").alias("key"))
    buckets = stored(bands.groupBy(F.col("key").alias("group")).agg(F.count("*").alias("size")).where("size > 1"), "near-keys")
    repeated = among(bands, bit_map(buckets.select(F.col("group").alias("key")))).where("shared").drop("shared")
    return with_group(repeated, buckets, "key", "text").select("text", "bytes", "key", F.col("size").alias("n"))


def _candidates(shared: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of texts: all of each small bucket, and those with a leader of a large one."""
    small = shared.where(F.col("n") <= SMALL_BUCKET).groupBy("key").agg(F.sort_array(F.collect_list("text")).alias("texts"))
    small = small.select(F.explode("texts").alias("a"), "texts").select("a", F.explode("texts").alias("b")).where("a < b")

    large = shared.where(F.col("n") > SMALL_BUCKET)
    reach = large.groupBy(F.col("text").alias("other")).agg(F.sum("n").alias("reach"))
    ranked = large.join(reach, F.col("text") == F.col("other"))
    leaders = ranked.groupBy(F.col("key").alias("group")).agg(
        F.count("*").alias("size"), F.max(F.struct("reach", "text"))["text"].alias("widest"), F.min(F.struct(F.xxhash64("text", "key"), "text"))["text"].alias("drawn")
    )
    led = with_group(large, leaders, "key", "text").select(F.col("text").alias("a"), F.explode(F.array("widest", "drawn")).alias("b"))
    pairs = small.unionByName(led.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    return pairs.distinct()


def _linked(least: float):
    def run(block: pa.Table) -> pa.Table:
        """Links between the outside texts of a block and its other texts, where no earlier band has both.

        The share of each text that the other lacks bounds their similarity;
        only pairs that it leaves open are compared exactly.
        """
        outside = block.column("outside").to_numpy()
        text, group, main = (block.column(x).to_numpy() for x in ("text", "class", "main"))
        bands = np.array(block.column("bands").to_pylist(), np.int64)
        parts = [np.frombuffer(x, np.uint32) for x in block.column("shingles").to_pylist()]
        links, others = [], np.flatnonzero(~outside)
        if len(others) and outside.any():
            earlier = bands[:, : np.flatnonzero(bands[0] == block.column("key")[0].as_py())[0]]
            sizes = np.array([len(parts[i]) for i in others])
            known, codes = np.unique(np.concatenate([parts[i] for i in others]), return_inverse=True)
            owner = np.repeat(np.arange(len(others)), sizes)
            new = np.flatnonzero(np.concatenate(([True], (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1]))))
            codes, counts, first = codes[new], np.diff(np.append(new, len(codes))), np.searchsorted(owner[new], np.arange(len(others)))
        for i in np.flatnonzero(outside) if len(others) else ():
            open_pairs = (group[others] != group[i]) & ((group[others] == main[i]) | (text[others] > text[i]))
            open_pairs &= ~(earlier[others] == earlier[i]).any(axis=1)
            if not open_pairs.any():
                continue
            elements, weights = np.unique(parts[i], return_counts=True)
            at = np.minimum(np.searchsorted(known, elements), len(known) - 1)
            held = np.zeros(len(known), np.int64)
            held[at[known[at] == elements]] = weights[known[at] == elements]
            shared = held[codes]
            mine = np.maximum(np.add.reduceat(shared, first), 1e-9)
            theirs = np.maximum(np.add.reduceat(counts * (shared > 0), first), 1e-9)
            open_pairs &= len(parts[i]) / mine + sizes / theirs - 1 <= 1 / least + 1e-9
            links += [(text[i], text[k]) for k in others[open_pairs] if similarity(parts[i], parts[k]) >= least]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return run


def _later_links(shared: DataFrame, roots: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (``a``, ``b``) between texts that share a large bucket but aren't in one class yet.

    Texts outside the largest class of a bucket meet all others there, block by block.
    """
    large = shared.where(F.col("n") > SMALL_BUCKET).join(roots, F.col("text") == F.col("node"), "left")
    large = large.select("text", "key", "bytes", F.coalesce("root", "text").alias("class"))
    classes = large.groupBy(F.col("key").alias("bucket"), "class").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    mixed = classes.groupBy(F.col("bucket").alias("group")).agg(
        F.max(F.struct("n", "class", "bytes")).alias("most"), F.count("*").alias("classes"), F.sum("n").alias("size"), F.sum("bytes").alias("bytes")
    )
    blocks = lambda size: F.ceil(size / BLOCK_BYTES)
    mixed = mixed.where("classes > 1").select(
        "group", "size", F.col("most.class").alias("main"), blocks(F.col("bytes") - F.col("most.bytes")).alias("rows"), blocks(F.col("bytes")).alias("columns")
    )
    members = stored(with_group(large, mixed, "key", "text").drop("group", "size", "bytes"), "near-unsettled")

    def dealt(rows: DataFrame, outside: bool, own: str, across: str) -> DataFrame:
        """Each text in its own block of one side, once for each block of the other."""
        rows = rows.withColumn("own", F.pmod(F.xxhash64("text"), own) + 1).withColumn("across", F.explode(F.sequence(F.lit(1).cast("long"), across)))
        places = ("own", "across") if outside else ("across", "own")
        return rows.select("text", "key", "class", "main", F.lit(outside).alias("outside"), *(F.col(x).alias(y) for x, y in zip(places, "xy")))

    both = dealt(members.where("class <> main"), True, "rows", "columns").unionByName(dealt(members, False, "columns", "rows"))
    full = both.join(texts.select(F.col("text").alias("same"), "bands", "shingles"), F.col("text") == F.col("same")).drop("same")
    return full.groupBy("key", "x", "y").applyInArrow(_linked(least), "a bigint, b bigint")


def _links(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those of the pairs whose shingles are similar enough."""
    full = pairs.join(texts.select(F.col("text").alias("a"), F.col("shingles").alias("left")), "a")
    full = full.join(texts.select(F.col("text").alias("b"), F.col("shingles").alias("right")), "b").select("a", "b", "left", "right")
    return in_batches(full).mapInArrow(_verified(least), "a bigint, b bigint")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = SIMILARITY) -> DataFrame:
    """One row per document: ``id``, ``class_id``, ``class_size``, ``kept`` and ``stamp``.

    Words are runs of ASCII letters and digits and of all characters outside
    ASCII, with A to Z in lower case; a text of one to four words is one
    shingle. Texts whose similarity is ``least`` or more are linked, and linked
    texts form a class. ``class_id`` is its smallest id, that of the row kept;
    of repeated rows with that id one is kept. NULL ids come first. NULL texts
    and texts without words have no near copies and are all kept. ``stamp``
    hashes the text as it is. Other columns are ignored.

    Texts with equal shingles count once in the search, and only texts that share
    a bucket are moved with their shingles. In a bucket of more than
    ``SMALL_BUCKET`` different texts each is first compared with two leaders, the
    one with the most company in all its buckets and one drawn at random. That
    joins most copies; then only texts still in different classes are compared.
    """
    rows = docs.select(F.col(id_column).alias("id"), stamp(F.col(text_column)).alias("stamp"), F.col(text_column).alias("text"))
    schema = T.StructType([rows.schema["id"]]).add("stamp", T.LongType()).add("content", T.LongType()).add("shingles", T.BinaryType())
    schema = schema.add("bands", T.ArrayType(T.LongType()))
    signed = in_batches(rows).mapInArrow(_signed, schema)
    signed = stored(signed.withColumn("row", F.monotonically_increasing_id()), "near-signatures")

    worded = signed.where(F.size("bands") > 0)
    one = F.min(F.struct(F.col("row").alias("text"), F.length("shingles").alias("bytes"), "bands"))
    texts = worded.groupBy(F.col("content").alias("same")).agg(one.alias("one"), F.count("*").alias("copies"))
    texts = stored(texts.select("same", "copies", "one.*"), "near-texts")
    shared = stored(_buckets(texts), "near-buckets")
    met = stored(shared.select(F.col("text").alias("key")).distinct(), "near-met")
    rows = among(worded.select(F.col("row").alias("key"), "shingles", "bands"), bit_map(met)).where("shared")
    chosen, texts = texts.select("same", "copies", "text"), stored(rows.join(met, "key").select(F.col("key").alias("text"), "shingles", "bands"), "near-shingles")
    roots = components(_links(stored(_candidates(shared), "near-pairs"), texts, least))
    later = stored(_later_links(shared, roots, texts, least), "near-links")
    if not later.isEmpty():
        roots = components(later.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    named = chosen.join(roots, F.col("text") == F.col("node"), "left").select(
        F.col("same").alias("group"), F.col("copies").alias("size"), F.coalesce("root", "text").alias("class")
    )
    placed = signed.select("id", "stamp", "row", F.when(F.size("bands") > 0, F.col("content")).alias("content"))
    placed = with_group(placed.where("content is not null"), named, "content", "row").select("id", "stamp", "row", "class")
    placed = placed.unionByName(signed.where(F.size("bands") == 0).select("id", "stamp", "row", F.col("row").alias("class")))
    placed = stored(placed, "near-classes")
    best = placed.groupBy(F.col("class").alias("group")).agg(F.min(F.struct("id", "row")).alias("keep"), F.count("*").alias("size"))
    return with_group(placed, best, "class", "row").select(
        "id", F.col("keep.id").alias("class_id"), F.col("size").alias("class_size"), (F.col("row") == F.col("keep.row")).alias("kept"), "stamp"
    )


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = SIMILARITY) -> DataFrame:
    """Rows of ``docs``, all columns: one of each class of near copies."""
    decided = stored(near_copies(docs, id_column, text_column, least).where("class_size > 1"), "near-decided")
    return without_dropped(docs, decided, id_column, text_column)
