"""Identifies the language of texts with bit-sliced Bloom filters over character n-grams.

One table holds a bit mask of languages in each slot, in as many 64-bit words as the
languages need; bit i of all slots together is language i's Bloom filter.  Combining the masks in an n-gram's slots gives all
languages that contain it at once.  A text's hits per language, corrected for
the filter's expected false positives, decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthend.llm.components import sent, written
from monthend.llm.shingles import mix

GRAM = 3
SLOT_BITS = 20
HASHES = 2
#: Learning uses at most about so many texts of each language, whole.
TEXTS_PER_LANGUAGE = 2_000
#: An n-gram belongs to a language if it makes up at least this share of the language's own...
LEAST_SHARE = 2e-5
#: ...and its share there is at least this part of its largest share in any language.
LEAST_RATIO = 0.25
UNKNOWN = "und"
CHUNK_CHARS = 1 << 20


@dataclass(frozen=True)
class LanguageFilters:
    """The slots' language masks, the languages by bit, and each filter's chance of a false positive."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_rate: np.ndarray

    def scores(self, grams: np.ndarray) -> np.ndarray:
        """Corrected share of the n-grams in each language: (observed - false rate) / (1 - false rate)."""
        bits = np.zeros(len(self.languages))
        places = slots_of(grams)
        for word, mask in enumerate(self.masks):
            found = np.full(len(grams), ~np.uint64(0))
            for slots in places:
                found &= mask[slots]
            for i in range(64 * word, min(64 * word + 64, len(bits))):
                bits[i] = np.count_nonzero(found & np.uint64(1 << i % 64))
        return np.clip((bits / max(len(grams), 1) - self.false_rate) / (1 - self.false_rate + 1e-9), 0, 1)

    def decide(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of the whole text and its share of all languages' scores."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for grams in gram_chunks(text):
            total += self.scores(grams) * len(grams)
            n += len(grams)
        share = total / max(n, 1)
        best = int(np.argmax(share))
        return self.languages[best], float((share[best] + 1e-9) / (share.sum() + len(share) * 1e-9))


def grams_of(text: str) -> np.ndarray:
    """Codes of the character n-grams of a text in lower case that don't lie between words only."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    points[points < 65] = 32  # digits, signs and white space all end a word
    code = points[: len(points) - GRAM + 1].copy()
    for k in range(1, GRAM):
        code = (code << np.uint64(21)) | points[k : len(points) - GRAM + 1 + k]
    return code[points[1 : len(points) - GRAM + 2] != 32]


def gram_chunks(text: str) -> Iterator[np.ndarray]:
    """The n-grams of a text of any length, part by part."""
    for start in range(0, len(text), CHUNK_CHARS):
        yield grams_of(text[start : start + CHUNK_CHARS + GRAM - 1])


def slots_of(grams: np.ndarray) -> list[np.ndarray]:
    """The slots of each n-gram, one array per hash function."""
    mixed = mix(grams * np.uint64(0x9E3779B97F4A7C15))
    return [((mixed >> np.uint64(SLOT_BITS * k)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for k in range(HASHES)]


def build_filters(kept: dict[str, np.ndarray]) -> LanguageFilters:
    """Bloom filters of each language's own n-grams."""
    languages = tuple(sorted(kept))
    masks = np.zeros((-(-len(languages) // 64), 1 << SLOT_BITS), np.uint64)
    rates = np.zeros(len(languages))
    for i, language in enumerate(languages):
        mask, bit = masks[i // 64], np.uint64(1 << i % 64)
        for slots in slots_of(kept[language]):
            mask[slots] |= bit
        rates[i] = (np.count_nonzero(mask & bit) / len(mask)) ** HASHES
    return LanguageFilters(languages, masks, rates)


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of the texts of each language in a task, added up in parts of bounded size."""
    waiting: dict[str, list[str]] = {}
    sizes: Counter = Counter()

    def counted(language: str) -> Iterator[pa.RecordBatch]:
        for codes in gram_chunks(" ".join(waiting.pop(language))):
            grams, n = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n.astype(np.int64))],
                names=["lang", "gram", "n"],
            )
        del sizes[language]

    for batch in batches:
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            waiting.setdefault(language, []).append(text.as_py())
            sizes[language] += len(waiting[language][-1])
            if sizes[language] >= CHUNK_CHARS:
                yield from counted(language)
            elif sizes.total() >= 8 * CHUNK_CHARS:
                yield from counted(sizes.most_common(1)[0][0])
    for language in list(waiting):
        yield from counted(language)


def learn_filters(docs: DataFrame) -> LanguageFilters:
    """Filters from ``docs`` (doc_id, text, lang) for every language there; a bounded sample of each by a hash of the id.

    An n-gram belongs to a language if it is common there, also compared with the others.
    """
    known = docs.where("lang is not null and text is not null and text != ''")
    totals = known.groupBy(F.col("lang").alias("known_lang")).agg(F.count("*").alias("texts"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000.0
    sample = known.join(sent(totals), F.col("lang") == F.col("known_lang")).where(chance < TEXTS_PER_LANGUAGE / F.col("texts"))
    counted = sample.select("lang", "text").mapInArrow(count_grams, "lang string, gram long, n long")
    counted = written(counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams")
    sizes = counted.groupBy("lang").agg(F.sum("n").alias("grams"))
    highest = F.max("share").over(Window.partitionBy("gram"))
    # Shares below the least can't be kept, so at most 1 / LEAST_SHARE rows per language arrive.
    own = counted.join(sent(sizes), "lang").withColumn("share", F.col("n") / F.col("grams")).where(F.col("share") >= LEAST_SHARE).withColumn("highest", highest)
    rows = own.where(F.col("share") >= LEAST_RATIO * F.col("highest")).select("lang", "gram").toPandas()
    kept = {lang: part["gram"].to_numpy(np.int64).view(np.uint64) for lang, part in rows.groupby("lang")}
    return build_filters(kept)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """(doc_id, lang_pred, score) of every text; ``und`` with score 0 for NULL and texts without a letter."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.decide(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(decide, "doc_id long, lang_pred string, score double")


def held_out(column: str) -> Column:
    """Whether a document belongs to the third kept for measuring."""
    return F.crc32(F.col(column).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out third."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_language(docs, learn_filters(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
