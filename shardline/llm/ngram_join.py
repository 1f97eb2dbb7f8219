"""Groups of near-duplicate documents, by an exact similarity join on word n-grams.

Two documents link when the shared part of their n-gram sets is at least `percent` of the union. Documents
with equal sets are one node. For the others:

- *Rare-first prefixes.* N-grams are ordered by the number of documents that hold them. Similar documents
  share one among their first few, and one held by a single document can't be shared, so most documents drop
  out with their own n-grams. What is left is joined on the shared n-grams of the prefixes.
- *Length.* Within an n-gram's documents, ordered by size, a gap wider than the threshold ends a chain.
- *Position and suffix.* Documents chained by such n-grams make a candidate group. Inside it, pairs go on to
  an exact count only if the rest of both sets, from the shared n-gram on, and the counts of n-grams per
  hash class leave room for enough overlap. A pair already connected is not counted again.

A group beyond a task's size is cut into blocks and all pairs of blocks are compared, so nothing is capped.
Only links that hold a component together are written, not all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardline.llm.components import connected_components
from shardline.llm.words import NULL_KEY, byte_class, mix, shingles_of, slices, words_of
from shardline.session import cut_lineage, scratch_path
from shardline.sources.tables import read_table

WORDS = 5
PERCENT = 80
BLOCK_DOCUMENTS = 2_000
BLOCK_NGRAMS = 2_000_000
HASH_CLASSES = 64

_IN_WORD = ~byte_class((9, 13), (32, 32))
_HASH_BITS = 48
_MOST_COUNTED = (1 << 15) - 1


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: the documents' keys and set sizes, then document position and hash of each distinct n-gram."""
    for part in slices(batches, "doc_id", "text"):
        doc, value = shingles_of(words_of(part, _IN_WORD), len(part.keys), words)
        order = np.lexsort((value, doc))
        doc, value = doc[order], value[order]
        fresh = np.ones(len(doc), dtype=bool)
        fresh[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
        doc, value = doc[fresh], value[fresh]
        yield part.keys, np.bincount(doc, minlength=len(part.keys)), doc, value


def _set_digests(doc: np.ndarray, value: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Two sums per document that are equal for equal sets."""
    sums = []
    for salt in (1, 2):
        out = np.zeros(n_docs, dtype=np.uint64)
        np.add.at(out, doc, mix(value + np.uint64(salt)))
        sums.append(out.view(np.int64))
    return sums[0], sums[1]


def set_table(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, n (distinct n-grams) and a digest of the set in d1 and d2."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n, doc, value in _sets(batches, words):
            d1, d2 = _set_digests(doc, value, len(keys))
            yield pa.record_batch({"doc_id": pa.array(keys, pa.int64()), "n": pa.array(n, pa.int64()), "d1": pa.array(d1), "d2": pa.array(d2)})

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, "doc_id long, n long, d1 long, d2 long")


def _with_key(rows: DataFrame, differing: DataFrame) -> DataFrame:
    """`rows` with a key for their sets: the doc_id, or null where its rows differ and the set's d1 has to tell them apart."""
    return rows.join(differing, "doc_id", "left").withColumn("key", F.when(F.col("differs").isNull(), F.nullif("doc_id", F.lit(NULL_KEY)))).drop("differs")


def ngram_table(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """ngram (48 bits of its hash) and key, for a null one the set's d1; of documents with equal sets, a task passes on the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for keys, _, doc, value in _sets(batches, words):
            d1, d2 = _set_digests(doc, value, len(keys))
            keys = np.where(keys == NULL_KEY, d1, keys)
            digests = list(zip(d1.tolist(), d2.tolist(), strict=True))
            fresh = np.zeros(len(keys), dtype=bool)
            for at, digest in enumerate(digests):
                fresh[at] = digest not in seen
                seen.add(digest)
            if len(seen) > 1_000_000:
                seen.clear()
            taken = fresh[doc]
            yield pa.record_batch({"ngram": pa.array((value[taken] >> np.uint64(64 - _HASH_BITS)).view(np.int64)), "key": pa.array(keys[doc[taken]], pa.int64())})

    return docs.select(F.col("key").alias("doc_id"), "text").mapInArrow(run, "ngram long, key long")


def candidates(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Sets that could link to another: node, n, d1, shared n-grams rarest first, and how many belong to the prefix."""
    counted = ngram_table(docs, words).withColumn("df", F.count("*").over(Window.partitionBy("ngram"))).where("df > 1")
    ranked = F.shiftleft(F.least("df", F.lit(_MOST_COUNTED)), _HASH_BITS).bitwiseOR(F.col("ngram"))
    # A row that occurs in several tasks has sent its n-grams from each.
    shared = counted.groupBy("key").agg(F.sort_array(F.array_distinct(F.collect_list(ranked))).alias("ngrams"))
    sets = members.where("n > 0").groupBy("key").agg(*[F.min(name).alias(name) for name in ("node", "n", "d1")])
    room = F.expr(f"n - cast(ceil(n * {percent} / 100) as long) + 1 - (n - size(ngrams))")
    return shared.join(sets, "key").withColumn("prefix", room).where("prefix > 0") \
        .groupBy("node", "n", "d1").agg(F.min_by(F.struct("ngrams", "prefix"), "key").alias("s")).select("node", "n", "d1", "s.*")


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect the similar documents of one block or pair of blocks."""
    nodes, n, prefix = (table.column(c).to_numpy() for c in ("node", "n", "prefix"))
    order = np.lexsort((nodes, n))
    nodes, n, prefix = nodes[order], n[order], prefix[order]
    lists = table.column("ngrams").combine_chunks()
    at = lists.offsets.to_numpy()
    grams = lists.values.to_numpy()
    sets = [grams[at[k]:at[k + 1]] for k in order]
    size = len(nodes)
    needed = np.ceil(percent * (n[:, None] + n[None, :]) / (100 + percent) - 1e-9)
    ends = np.cumsum([0, *map(len, sets)])
    every, column = np.unique(np.concatenate(sets), return_inverse=True)
    columns = [column[ends[k]:ends[k + 1]] for k in range(size)]

    # Pairs that share an n-gram of both prefixes and have enough n-grams from there on.
    owner = np.repeat(np.arange(size), prefix)
    place = np.concatenate([n[k] - len(sets[k]) + np.arange(prefix[k]) for k in range(size)])
    gram = np.concatenate([columns[k][:prefix[k]] for k in range(size)])
    by = np.argsort(gram, kind="stable")
    gram, owner, left = gram[by], owner[by], (n[owner] - place)[by]
    cuts = np.flatnonzero(np.diff(gram)) + 1
    possible = np.zeros((size, size), dtype=bool)
    for first, last in zip(np.r_[0, cuts], np.r_[cuts, len(gram)], strict=True):
        if last - first > 1:
            who, rest = owner[first:last], left[first:last]
            possible[np.ix_(who, who)] |= np.minimum(rest[:, None], rest[None, :]) >= needed[np.ix_(who, who)]
    possible &= np.minimum(n[:, None], n[None, :]) * 100 >= percent * np.maximum(n[:, None], n[None, :])

    classes = np.zeros((size, HASH_CLASSES), dtype=np.int32)
    np.add.at(classes, (np.repeat(np.arange(size), np.diff(ends)), np.concatenate(sets) % HASH_CLASSES), 1)
    group = np.arange(size)
    marked = np.zeros(len(every), dtype=bool)
    for k in range(size - 1):
        others = k + 1 + np.flatnonzero(possible[k, k + 1:] & (group[k + 1:] != group[k]))
        others = others[np.minimum(classes[k], classes[others]).sum(axis=1) >= needed[k, others]]
        if len(others) == 0:
            continue
        marked[columns[k]] = True
        both = np.array([np.count_nonzero(marked[columns[j]]) for j in others])
        marked[columns[k]] = False
        for other in np.unique(group[others[100 * both >= percent * (n[k] + n[others] - both)]]):
            group[group == other] = group[k]
    least = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(least, group, nodes)
    root = least[group]
    return pa.table({"a": pa.array(nodes[root != nodes], pa.int64()), "b": pa.array(root[root != nodes], pa.int64())})


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to; one row per row of `docs`.

    Words are runs of bytes other than ASCII white space, with A-Z taken as a-z. A text of fewer than `words`
    words has one n-gram, all of it; a null text or one without words has none and links with nothing. Rows
    with a null doc_id are left out. If a doc_id repeats, its rows are compared as separate texts, and share a
    component.
    """
    table = cut_lineage(set_table(docs, words))
    classes = table.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("doc_id").alias("node"))
    # Written first, so that Spark knows their size and sends them to the documents if they are few.
    path = scratch_path(docs.sparkSession, "differing-rows")
    table.groupBy("doc_id").agg(F.min("d1").alias("least"), F.max("d1").alias("most")).where("least <> most").select("doc_id", F.lit(True).alias("differs")).write.parquet(path)
    differing = docs.sparkSession.read.parquet(path)
    members = cut_lineage(_with_key(table.join(classes, ["n", "d1", "d2"], "left"), differing)
                          .select("doc_id", "n", "d1", F.coalesce("key", "d1").alias("key"), F.coalesce("node", "doc_id").alias("node")))
    found = cut_lineage(candidates(_with_key(docs.select("doc_id", "text").where("doc_id is not null"), differing), members, words, percent))

    same = Window.partitionBy("ngram").orderBy("n", "node")
    chained = found.select("node", "n", F.explode(F.slice("ngrams", F.lit(1), F.col("prefix").cast("int"))).alias("ngram")) \
        .select("node", "n", F.lag("node").over(same).alias("before"), F.lag("n").over(same).alias("m")).where(f"100 * m >= {percent} * n")
    groups = connected_components(chained.select(F.col("node").alias("a"), F.col("before").alias("b")))
    groups = groups.union(groups.select("root", "root").distinct())

    sized = found.join(groups, "node")
    blocks = sized.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum(F.size("ngrams")) / BLOCK_NGRAMS)).alias("blocks"))
    mine = F.pmod(F.xxhash64("node", "d1"), F.col("blocks"))
    dealt = sized.join(blocks, "root").withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("node", "n", "ngrams", "prefix", "root", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
    links = dealt.groupBy("root", "i", "j").applyInArrow(lambda rows: _linked(rows, percent), "a long, b long")
    repeated = members.join(differing, "doc_id", "left_semi").select(F.col("node").alias("a"), F.min("node").over(Window.partitionBy("doc_id")).alias("b")).where("a <> b")
    joined = connected_components(links.union(repeated))
    return members.join(joined, "node", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "node").alias("component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word n-grams, similarity of 0.8 or more."""
    return similar_documents(read_table(spark, base_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep of each near-duplicate group the document with the smallest doc_id; `base_dir` isn't needed.

    All rows of that doc_id stay, and so do rows with a null one. The ids to drop are written first: Spark
    then knows their size, and sends them to the documents if they are few.
    """
    later = scratch_path(spark, "later-copies")
    similar_documents(docs).where("doc_id <> component_id").select("doc_id").distinct().write.parquet(later)
    return docs.join(spark.read.parquet(later), "doc_id", "left_anti").select(docs.columns)
