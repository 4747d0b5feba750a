"""Exact similarity join of texts on word shingles, through a token-group matrix.

Texts with equal shingle sets form one class.  Classes that share a token among
their rarest ones may be similar; all others can't be.  First each class is
compared with the most typical holder of its rare tokens, mostly the text that a
family of near copies derives from, so a large family comes together in steps that
grow with its members, not with their pairs.  The
linked classes form groups.  Then a class is compared with the token union of each
other group it shares rare tokens with, and only groups whose union overlaps it
enough are opened and compared member by member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm.components import connected_components, sent, written
from monthend.llm.shingles import shingle_sets

#: Two texts link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Common tokens remembered for the token order.  The order decides the speed, never the result.
COMMON_TOKENS = 1 << 20
#: Tokens counted together when common ones are looked for.
COUNTED_AT_ONCE = 1 << 21
#: Texts whose sets a task holds at once.
TEXTS_AT_ONCE = 1_000
#: Classes in one group of the token-group matrix; a larger one is split.
GROUP_SIZE = 64


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task's results stay small."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document the size of its set and a digest of the set."""
    salt = np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        n, digest = [], []
        for s in shingle_sets(batch.column("text")):
            n.append(len(s))
            digest.append(int(((s ^ (s >> np.uint64(29))) * (s | np.uint64(1)) + salt).sum().view(np.int64)) if len(s) else 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(digest, pa.int64())],
            names=["doc_id", "n_shingles", "class"],
        )


def repeated_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens that several documents read together share; a common token repeats in some task."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        tokens, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(tokens[n > 1].view(np.int64)), pa.array(n[n > 1].astype(np.int64))], names=["token", "n"]
        )

    for batch in batches:
        for s in shingle_sets(batch.column("text")):
            held.append(s)
            size += len(s)
            if size >= COUNTED_AT_ONCE:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def common_tokens(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common tokens, sorted, with the magnitude of their counts; a fixed number at most."""
    rows = (
        docs.select("text").mapInArrow(repeated_tokens, "token long, n long")
        .groupBy("token").agg(F.sum("n").alias("n")).where("n >= 4")
        .orderBy(F.desc("n"), "token").limit(COMMON_TOKENS).toPandas()
    )
    tokens = rows["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.log2(rows["n"].to_numpy(np.float64)[order] + 1).astype(np.int8)


def rare_tokens(common: Broadcast[tuple[np.ndarray, np.ndarray]]):
    """Per document the rarest tokens, so many that two linked documents share at least one, and their places by rarity.

    ``own`` is the part of a set, in thousandths, that no common token covers; it is
    least for the text that many near copies derive from.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, level = common.value
        for batch in in_slices(batches):
            ids = batch.column("class").to_numpy(zero_copy_only=False)
            tokens, owners, sizes, own_parts, places = [], [], [], [], []
            for label, s in zip(ids, shingle_sets(batch.column("text")), strict=True):
                if not len(s):
                    continue
                keep = len(s) - -(-PERCENT * len(s) // 100) + 1
                n_own = len(s)
                if len(known):
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    rank = np.where(known[at] == s, level[at], 0)
                    n_own -= np.count_nonzero(rank)
                    if rank.any():
                        s = s[np.argsort(rank, kind="stable")]
                tokens.append(s[:keep])
                owners.append(np.full(keep, label, np.int64))
                sizes.append(np.full(keep, len(s), np.int32))
                own_parts.append(np.full(keep, 1000 * n_own // len(s), np.int32))
                places.append(np.arange(keep, dtype=np.int32))
            if tokens:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).view(np.int64)), *(pa.array(np.concatenate(x)) for x in (owners, sizes, own_parts, places))],
                    names=["token", "class", "n", "own", "place"],
                )

    return run


def class_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole shingle set of each document, under its class."""
    for batch in in_slices(batches):
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        flat = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("class"), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names=["class", "tokens"]
        )


def sets_of(docs: DataFrame, classes: DataFrame, wanted: DataFrame) -> DataFrame:
    """(class, tokens) of the wanted classes only, computed anew from one document of each."""
    some = classes.join(wanted.distinct(), "class", "left_semi")
    return with_class(docs, some).mapInArrow(class_sets, "class long, tokens array<long>")


def linked(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes that are similar enough, by their whole sets.

    Sets of ``a`` meet their pairs where they are computed, so each pair moves one set once.
    """
    pairs = written(pairs, "pairs")
    left = sets_of(docs, classes, pairs.select(F.col("a").alias("class"))).toDF("a", "ta")
    right = sets_of(docs, classes, pairs.select(F.col("b").alias("class"))).toDF("b", "tb")
    both = F.size(F.array_intersect("ta", "tb"))
    return (
        left.join(sent(pairs), "a").join(right, "b")
        .where(100 * both >= PERCENT * (F.size("ta") + F.size("tb") - both))
        .select("a", "b")
    )


def jaccard_components(docs: DataFrame) -> DataFrame:
    """Components of documents linked by similar shingle sets.

    ``docs`` has doc_id (unique) and text; more columns may be there.  Returns one
    row per document: doc_id, n_shingles (size of its set), component_id (smallest
    doc_id that links lead to, itself included) and n_copies (documents with an
    equal set).  A NULL, empty or blank text has an empty set and stands alone.
    No link is lost: sizes and groups only order the work.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    described = written(docs.mapInArrow(describe, "doc_id long, n_shingles long, class long"), "described")
    # One document speaks for its class from here on.
    classes = written(
        described.where("n_shingles > 0").groupBy("class").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies")
        ),
        "classes",
    )
    speakers = with_class(docs, classes)
    common = spark.sparkContext.broadcast(common_tokens(docs))
    rare = speakers.mapInArrow(rare_tokens(common), "token long, class long, n int, own int, place int")
    # A class has a token once, so tokens that occur twice are shared.
    twice = rare.groupBy("token").agg(F.count("*").alias("held")).where("held > 1").select("token")
    shared = written(rare.join(twice, "token", "left_semi"), "shared")

    # Near copies find each other through the most typical holder of their rare tokens, then through any other.
    apart = shared.withColumn("part", F.col("class"))
    links, parts = None, None
    for hub in (F.min(F.struct("own", "class", "part", "n")), F.max(F.struct("class", "part", "n"))):
        found = written(linked(docs, classes, hub_pairs(apart, hub)), "links")
        links = found if links is None else links.unionByName(found)
        parts = connected_components(links)
        part = written(
            classes.join(parts.withColumnRenamed("id", "class"), "class", "left").select(
                "class", F.coalesce("component", "class").alias("part")
            ),
            "parts",
        )
        apart = written(shared_tokens(shared.join(sent(part), "class"), "part"), "apart")

    # The token-group matrix settles what is still apart.
    part = part.withColumn("salt", F.pmod(F.xxhash64("class"), F.lit(1 << 20)))
    sizes = part.groupBy("part").agg(F.ceil(F.count("*") / GROUP_SIZE).alias("splits"))
    part = written(part.join(sizes, "part").select("class", "part", F.xxhash64("part", F.col("salt") % F.col("splits")).alias("group")), "groups")
    probes = written(group_probes(apart.join(sent(part.select("class", "group")), "class")), "probes")
    rows = written(part.join(probes.select("group").distinct(), "group", "left_semi").select("class", "group"), "members")
    wanted = rows.select("class").unionByName(probes.select(F.col("a").alias("class")))
    sets = written(sets_of(docs, classes, wanted), "sets")
    members = sets.join(sent(rows), "class")
    unions = members.select("group", F.explode("tokens").alias("t")).groupBy("group").agg(F.collect_set("t").alias("union"))
    bound = F.size(F.array_intersect("tokens", "union"))
    opened = (
        sets.withColumnRenamed("class", "a").join(sent(probes), "a").join(unions, "group")
        .where(100 * bound >= PERCENT * F.size("tokens"))
        .select("a", "group")
    )
    pairs = opened.join(part.select("group", F.col("class").alias("b")), "group").select("a", "b")
    links = links.unionByName(written(linked(docs, classes, pairs), "links"))

    # Classes carry the smallest document of their component.
    parts = connected_components(links)
    whole = classes.join(parts.withColumnRenamed("id", "class"), "class", "left").select(
        "class", "doc_id", "n_copies", F.coalesce("component", "class").alias("part")
    )
    named = whole.join(whole.groupBy("part").agg(F.min("doc_id").alias("component_id")), "part")
    alone = F.col("n_shingles") == 0
    return described.join(named.select("class", "component_id", "n_copies"), "class", "left").select(
        "doc_id", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("n_copies")).cast("long").alias("n_copies"),
    )


def with_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(class, text) of the documents that speak for a class; texts are shuffled only beyond a checked size."""
    return docs.join(sent(classes.select("doc_id", "class")), "doc_id").select("class", "text")


def shared_tokens(postings: DataFrame, by: str) -> DataFrame:
    """The postings of tokens that occur under more than one value of ``by``."""
    ends = postings.groupBy("token").agg(F.min(by).alias("low"), F.max(by).alias("high")).where("low != high")
    return postings.join(ends.select("token"), "token", "left_semi")


def hub_pairs(postings: DataFrame, hub: Column) -> DataFrame:
    """Pairs of each class with the holder of its tokens that ``hub`` picks, if they share enough of them.

    Each posting gives one row at most, however many classes hold its token.
    """
    hubs = postings.groupBy("token").agg(hub.alias("hub"))
    pairs = (
        postings.join(hubs, "token").where("part != hub.part")
        .groupBy(F.col("class").alias("a"), F.col("hub.class").alias("b"), F.col("n").alias("na"), F.col("hub.n").alias("nb"))
        .agg(F.count("*").alias("shared"))
    )
    fits = 100 * F.least("na", "nb") >= PERCENT * F.greatest("na", "nb")
    return pairs.where(fits & (F.col("shared") >= least_shared("na", "nb"))).select("a", "b")


def group_probes(postings: DataFrame) -> DataFrame:
    """(a, group): classes and the groups of other parts that may hold a set similar to theirs.

    The rarest token that two linked sets share comes early in both: at most
    ``size - overlap`` tokens stand before it.  So only early tokens are matched, and
    a set whose early tokens are all its own meets no group, however large its family.
    """
    share = PERCENT / (100 + PERCENT)
    queries = postings.select("token", F.col("class").alias("a"), F.col("part").alias("part_a"), F.col("n").alias("n_a"), "place")
    matrix = postings.groupBy("token", "group", "part").agg(
        F.min("n").alias("low"), F.max("n").alias("high"), F.max((1 - share) * F.col("n") - F.col("place")).alias("room")
    )
    return (
        queries.join(matrix, "token")
        .where(F.col("part_a") < F.col("part"))
        .where((100 * F.col("high") >= PERCENT * F.col("n_a")) & (100 * F.col("n_a") >= PERCENT * F.col("low")))
        .where(F.col("place") <= F.col("n_a") - share * (F.col("n_a") + F.col("low")) + 1e-6)
        .where(F.col("room") >= share * F.col("n_a") - 1e-6)
        .select("a", "group")
        .distinct()
    )


def least_shared(na: str, nb: str) -> Column:
    """Rare tokens that two linked sets of these sizes share at least.

    Links need an overlap of PERCENT / (100 + PERCENT) of both sizes together.  Of the
    set whose rare tokens end first, all common ones among them are rare in the other
    set too, so what they don't give must come from the rest of one set.
    """
    overlap = F.ceil(PERCENT * (F.col(na) + F.col(nb)) / (100 + PERCENT) - 1e-6)
    rest = F.ceil(PERCENT * F.greatest(na, nb) / 100 + 1e-6) - 1
    return F.greatest(overlap - rest, F.lit(1))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of every document of the ``documents`` table."""
    return jaccard_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
