"""Near-duplicate join on word shingles by exact set similarity.

Shingles are hashed into segments, so many for each band of set sizes that
two sets similar enough must agree on a whole segment (pigeonhole). Of its
segments a set probes only as many as that needs, largest first: a small
segment is more likely to hold nothing but a common phrase, which would
match half the corpus. If a set has too few filled segments, it also probes
a few reserved segments with one shingle deleted, which every set indexes.

All sets that meet in a bucket are listed under the bucket's smallest
member. A phrase that many texts share makes long lists of sets that have
nothing else in common, so the sets of long lists are dealt anew, by their
rarest shingles: similar sets must share one of those as well. Every list is
then verified exactly, in blocks, and only between sets not yet connected; it
yields a spanning tree of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.hashing import LOWER, mix, prefix_hash, span_hash, text_chunks, word_spans
from revlens.operators.components import connected_components
from revlens.session import materialize

SHINGLE_WORDS = 5
PERCENT = 75
SMALL_SET = 48
MEAN_SEGMENT = 0.98  # shingles a segment at the low end of a band, 2.6 at its widest probe
RESERVED = 2
BLOCK_BYTES = 4 << 20
LONG_LIST_BYTES = 256 << 10
COMMON_SHINGLES = 1 << 17
SAMPLE_BYTES = 64 << 20


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(distinct shingle hashes, set sizes) for runs of texts, A-Z lower-cased.

    Hashes are in text order. A text of fewer words is one shingle; one
    without words has none.
    """
    for _, data, offsets in text_chunks(column):
        data = LOWER[data]
        start, end, first = word_spans(data, offsets)
        sums = prefix_hash(data)
        each = span_hash(sums, start, end)
        count = np.diff(first)
        rolled = np.zeros(max(0, len(each) - words + 1), dtype=np.uint64)
        for k in range(words if len(rolled) else 0):
            rolled = mix(rolled + each[k:len(each) - words + 1 + k] + np.uint64(k + 1))
        owner = np.repeat(np.arange(len(count)), count)
        whole = owner[:len(rolled)] == owner[words - 1:]
        rolled, owner = rolled[whole], owner[:len(whole)][whole]
        short = np.flatnonzero((count > 0) & (count < words))
        if len(short):
            brief = np.zeros(len(short), dtype=np.uint64)
            for k in range(words - 1):
                more = count[short] > k
                brief[more] = mix(brief[more] + each[first[:-1][short][more] + k] + np.uint64(k + 1))
            rolled, owner = np.r_[rolled, mix(brief)], np.r_[owner, short]
        order = np.argsort((owner.astype(np.uint64) << np.uint64(44)) | (rolled >> np.uint64(20)))
        rolled, owner = rolled[order], owner[order]
        new = np.ones(len(rolled), dtype=bool)
        new[1:] = (rolled[1:] != rolled[:-1]) | (owner[1:] != owner[:-1])
        yield rolled[new], np.bincount(owner[new], minlength=len(count))


def signatures(shingles: np.ndarray, sizes: np.ndarray, percent: int = PERCENT,
               mean_segment: float = MEAN_SEGMENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket keys, number of the set, whether it probes there) of many sets."""
    band = np.zeros(len(sizes), dtype=np.int64)
    large = sizes >= SMALL_SET
    band[large] = np.log2(sizes[large] / SMALL_SET).astype(np.int64) + 1
    low = np.where(large, SMALL_SET << np.maximum(band - 1, 0), 0)
    below = np.flatnonzero(large & (sizes * percent < low * 100))
    filled = np.flatnonzero(sizes)
    sets, scheme = np.r_[filled, below], np.r_[band[filled], band[below] - 1]
    own = np.arange(len(sets)) < len(filled)
    need = (100 - percent) * 2 * sizes[sets] // (100 + percent) + 1

    view = np.repeat(np.arange(len(sets)), sizes[sets])
    place = np.arange(len(view)) - np.repeat(np.cumsum(sizes[sets]) - sizes[sets], sizes[sets])
    value = shingles[np.repeat((np.cumsum(sizes) - sizes)[sets], sizes[sets]) + place]
    segments = np.maximum((SMALL_SET << np.maximum(scheme - 1, 0)) / mean_segment, 1).astype(np.uint64)
    segment = np.where(scheme[view] == 0, place.astype(np.uint64), (mix(value) >> np.uint64(20)) % segments[view])
    order = np.argsort((view.astype(np.uint64) << np.uint64(40)) | segment)
    view, segment, value = view[order], segment[order], value[order]
    at = np.flatnonzero(np.r_[True, (view[1:] != view[:-1]) | (segment[1:] != segment[:-1])][:len(view)])
    if not len(at):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool)
    held, among = np.diff(np.r_[at, len(view)]), view[at]
    value = mix(value + np.uint64(77))
    total = np.add.reduceat(value, at)
    tag = np.where(scheme[among] == 0, np.uint64(0), mix(segment[at] * np.uint64(64) + scheme[among].astype(np.uint64)))
    first = np.flatnonzero(np.r_[True, among[1:] != among[:-1]])
    filled_segments = np.diff(np.r_[first, len(among)])
    ranked = np.argsort((among << 24) + (1 << 23) - held, kind="stable")
    probe = np.zeros(len(among), dtype=bool)
    probe[ranked] = np.arange(len(among)) - np.repeat(first, filled_segments) < need[among]
    kept = probe | own[among]
    keys, owners, probes = [mix(total + tag)[kept]], [sets[among[kept]]], [probe[kept]]

    short = filled_segments < need
    spare = (segment[at] < RESERVED) & (scheme[among] > 0) & (own[among] | short[among])
    of = np.repeat(np.arange(len(at)), held)
    shorter = spare[of] & (held[of] > 1)
    for key, which in ((total[spare], np.flatnonzero(spare)), (total[of[shorter]] - value[shorter], of[shorter])):
        keys.append(mix(key + tag[which] + np.uint64(9)))
        owners.append(sets[among[which]])
        probes.append(short[among[which]])
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(probes)


def _signature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, first = batch.column("text_id").to_numpy(), 0
        for shingles, sizes in shingle_sets(batch.column("text")):
            keys, owners, probes = signatures(shingles, sizes)
            owners = ids[first + owners] | probes
            first += len(sizes)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(owners)], ["key", "owner"])


def _size_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [sizes for _, sizes in shingle_sets(batch.column("text"))]
        sizes = pa.array(np.concatenate(sizes or [np.empty(0, np.int64)]))
        yield pa.record_batch([batch.column("doc_id"), batch.column("text_id"), sizes], ["doc_id", "text_id", "n_shingles"])


def rarest_shingles(shingles: np.ndarray, sizes: np.ndarray, common: np.ndarray, times: np.ndarray,
                    percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, number of the set): of each set so many that similar sets share one.

    Rare shingles come first. ``common`` has frequent ones in ascending order
    and ``times`` how often each was seen; any other counts as rare. Whatever
    these two hold, similar sets share a shingle, since one order serves all.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    seen = np.zeros(len(shingles), dtype=np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        seen = np.where(common[at] == shingles, times[at], 0)
    order = np.lexsort((shingles, seen, owner))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = place <= (sizes * (100 - percent) // 100)[owner]
    return shingles[order][kept], owner[kept]


def spanning_links(shingles: np.ndarray, sizes: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect whatever all similar pairs of the sets connect.

    Sets already connected are not compared again, and no member of the
    largest component is a starting point once others are left.
    """
    names, flat = np.unique(shingles, return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes)]
    root, links, done = np.arange(len(sizes)), [], np.zeros(len(sizes), dtype=bool)
    marked = np.zeros(len(names), dtype=bool)
    k = 0
    while True:
        done[k] = True
        fits = (root != root[k]) & (100 * np.minimum(sizes, sizes[k]) >= percent * np.maximum(sizes, sizes[k]))
        if fits.any():
            own = flat[starts[k]:starts[k + 1]]
            marked[own] = True
            common = np.add.reduceat(marked[flat], starts[:-1], dtype=np.int64)
            marked[own] = False
            for other in np.flatnonzero(fits & (100 * common >= percent * (sizes + sizes[k] - common))):
                if root[other] != root[k]:
                    links.append((k, int(other)))
                    root[root == root[other]] = root[k]
        todo = np.flatnonzero(~done & (root != np.bincount(root).argmax()))
        if not len(todo):
            return links
        k = int(todo[0])


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column("members")
        ids, texts = members.values.field("member").to_numpy(), members.values.field("text")
        ends, found = members.offsets.to_numpy(), []
        for a, b in zip(ends[:-1], ends[1:]):
            sets = list(shingle_sets(texts[a:b]))
            links = spanning_links(np.concatenate([x for x, _ in sets]), np.concatenate([n for _, n in sets]))
            found += [(ids[a + i], ids[a + j]) for i, j in links]
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shingles, _ in shingle_sets(batch.column("text")):
            yield pa.record_batch([pa.array(shingles.view(np.int64))], ["shingle"])


def _met(entries: DataFrame) -> DataFrame:
    """``hub, member`` of all members that share a ``key``, if one of them probes there."""
    bucket = Window.partitionBy("key")
    return (entries.select("member", F.min("member").over(bucket).alias("hub"), F.max("member").over(bucket).alias("last"),
                           F.max("probe").over(bucket).alias("probed"))
            .where("hub <> last and probed = 1").select("hub", "member").distinct())


def _dealt_by_rarest(texts: DataFrame, size: int) -> DataFrame:
    """``hub, member`` lists that hold every similar pair of ``texts`` (``member, text``; ``size`` bytes in all).

    How common a shingle is is judged by a sample of at most about
    ``SAMPLE_BYTES``. That decides how short the lists are, not what they miss.
    """
    sample = texts.where(F.pmod(F.xxhash64("member"), F.lit(1 << 20)) < max(1, int(min(1.0, SAMPLE_BYTES / size) * (1 << 20))))
    found = (sample.mapInArrow(_shingle_batches, "shingle long").groupBy("shingle").agg(F.count("*").alias("times"))
             .where("times > 2").orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES).toArrow())
    common = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    shared = texts.sparkSession.sparkContext.broadcast((common[order], found["times"].to_numpy()[order]))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first = batch.column("member").to_numpy(), 0
            for shingles, sizes in shingle_sets(batch.column("text")):
                keys, owners = rarest_shingles(shingles, sizes, *shared.value)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(ids[first + owners])], ["key", "member"])
                first += len(sizes)

    return _met(texts.select("member", "text").mapInArrow(rarest, "key long, member long").withColumn("probe", F.lit(1)))


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    Two texts link when their sets of five-word shingles have a Jaccard
    similarity of 0.75 or more; ``component_id`` is the smallest doc_id that a
    chain of links reaches. Null texts and texts without words have no
    shingles and link with nothing. Repeated rows stay and share a component;
    a null doc_id is kept but never names a component unless all are null.
    Other columns are ignored.
    """
    docs = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.shiftleft(F.xxhash64("text"), 1).alias("text_id"))
    rows = docs.withColumn("row_id", F.xxhash64("doc_id", "text"))
    met = materialize(_met(
        docs.select("text_id", "text").mapInArrow(_signature_batches, "key long, owner long")
        .select("key", F.col("owner").bitwiseAND(F.lit(-2)).alias("member"), F.col("owner").bitwiseAND(F.lit(1)).alias("probe"))))
    first_rows = rows.where("text is not null").groupBy("text_id").agg(F.min("row_id").alias("row_id"))
    wanted = met.select(F.col("member").alias("text_id")).distinct().join(first_rows, "text_id")
    texts = materialize(
        wanted.join(rows.select("row_id", "text"), "row_id").dropDuplicates(["row_id"])
        .select(F.col("text_id").alias("member"), "text", F.octet_length("text").alias("bytes")))
    listed = met.join(texts.select("member", "bytes"), "member")
    long = materialize(listed.groupBy("hub").agg(F.sum("bytes").alias("held")).where(F.col("held") > LONG_LIST_BYTES).select("hub"))
    crowd = texts.join(listed.join(long, "hub").select("member").distinct(), "member")
    size = crowd.agg(F.sum("bytes")).first()[0]
    if size:
        met = materialize(met.join(long, "hub", "left_anti").unionByName(_dealt_by_rarest(crowd, size)).distinct())
        listed = met.join(texts.select("member", "bytes"), "member")
    blocks = listed.groupBy("hub").agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).cast("int").alias("blocks"))
    placed = (
        listed.join(blocks, "hub")
        .withColumn("own", F.expr("cast(pmod(xxhash64(member, hub), blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("hub", "member", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    links = (
        placed.join(texts.select("member", "text"), "member").groupBy("hub", "i", "j")
        .agg(F.collect_list(F.struct("member", "text")).alias("members"))
        .select("members").mapInArrow(_link_batches, "a long, b long"))
    roots = connected_components(links)
    sized = docs.mapInArrow(_size_batches, "doc_id long, text_id long, n_shingles long")
    grouped = sized.join(roots.withColumnRenamed("node", "text_id"), "text_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "text_id")).alias("group_id"))
    grouped = materialize(grouped)
    least = grouped.where("group_id is not null").groupBy("group_id").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
    return grouped.join(least.where("n > 1"), "group_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
