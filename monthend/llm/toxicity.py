"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words are tagged as insults (words and word stems weighed on labelled texts),
threats, targets, negations or reporting verbs.  Five transducers rewrite the tags
of a clause, one for each kind: an insult near a target counts more than a mere
mention, a threat needs a speaker and someone it is made to, and what is negated or
reported counts less.
They are composed into one machine, whose best path gives the clause's weight.  A
text's score grows with its clauses' weights; two parameters fitted on the same
labelled texts turn it into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm.components import written

#: Labelled texts that a grammar is learned from, at most; chosen by a hash of the id.
TRAINING_TEXTS = 12_000
PREDICTED_FROM = 0.7

#: English, German, French and Spanish words of each closed class.
TARGETS = "you your yourself they them he she him her people du ihr sie tu ils elles tú usted ustedes ellos ellas"
#: Targets in a case that only the one something is done to has; they may stand before the verb.
OBJECTS = "dich dir euch ihn toi te vous os"
SPEAKERS = "i i'll i'm i'd we we'll we're ich wir je nous yo nosotros voy vamos"
NEGATIONS = "not no never nobody isn't aren't wasn't don't nicht kein keine nie niemals ne pas jamais aucun no nunca jamás ningún"
REPORTING = "said says called calls quoted wrote writes claimed sagte sagt nannte schrieb dit disait appelle écrit dijo dice llamó escribió"
THREATS = "kill hurt destroy burn shoot stab töten umbringen tuer frapper brûler matar golpear quemar"

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
#: A clause ends with its sentence, but a quote stays whole and with the words around it.
CLAUSE = re.compile(
    r"""(?:[^.!?;\n\r"“”„«»]+|"[^"\n\r]*"|“[^“”\n\r]*”|„[^„“”\n\r]*[“”]|«[^«»\n\r]*»|»[^«»\n\r]*«|["“”„«»])+"""
)
STEM = (3, 7)
#: Weight of a threat, and factors of insults and threats by what stands around them.
THREAT, NEAR_TARGET, MENTIONED, NEGATED, REPORTED = 0.8, 3.0, 0.6, 0.5, 0.6
#: Words between which a target, and after which a negation, has effect.
REACH, NEGATION_REACH = 4, 2
#: Words up to which a threat follows its speaker, and the one threatened follows the threat.
SPEAKER_REACH, THREATENED_REACH = 5, 1
#: Words whose weights, and different words whose counts, a task holds at once.
KNOWN_WORDS, COUNTED_WORDS = 100_000, 50_000


@dataclass(frozen=True)
class Grammar:
    """Weights of insult words and stems, and the two calibration parameters."""

    words: dict[str, float]
    stems: dict[str, float]
    threats: dict[str, float] = field(default_factory=lambda: dict.fromkeys(THREATS.split(), THREAT))
    slope: float = 1.0
    offset: float = -3.0
    #: Weights of words met so far.
    known: dict[str, float] = field(default_factory=dict, compare=False, repr=False)

    def insult(self, word: str) -> float:
        """Weight that the insult transducer emits for a word: the word's own, or its longest known stem's."""
        if word in self.words:
            return self.words[word]
        for n in range(min(len(word), STEM[1]), STEM[0] - 1, -1):
            if word[:n] in self.stems:
                return self.stems[word[:n]]
        return 0.0

    def weight(self, text: str) -> float:
        """Sum of the clause weights of a text."""
        text = text.lower()
        values = {}
        for word in set(WORD.findall(text)):
            value = self.known.get(word)
            if value is None:
                if len(self.known) > KNOWN_WORDS:
                    self.known.clear()
                value = self.known[word] = self.threats.get(word) or self.insult(word)
            if value:
                values[word] = value
        if not values:
            return 0.0
        total = 0.0
        for clause in CLAUSE.findall(text):
            words = WORD.findall(clause)
            found = [(i, w, values[w]) for i, w in enumerate(words) if w in values]
            if found:
                total += clause_weight(words, found)
        return total

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; a NULL or empty text gets the one of no match."""
        z = self.slope * math.log1p(self.weight(text or "")) + self.offset
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


_THREATS = frozenset(THREATS.split())
_KINDS = {
    word: tag
    for tag, words in (
        ("report", REPORTING), ("negation", NEGATIONS), ("target", TARGETS), ("object", OBJECTS), ("speaker", SPEAKERS)
    )
    for word in words.split()
}
TAGS = (
    "other", "target", "object", "speaker", "negation", "report", "insult", "threat", "aimed insult", "aimed threat", "harm"
)

#: (written tag, factor of the word's weight, next state)
Arc = tuple[str, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """Rewrites the tags of a clause; ``arcs`` lists the ways on from a state by the tag read."""

    starts: tuple[Hashable, ...]
    ends: frozenset[Hashable]
    arcs: dict[tuple[Hashable, str], list[Arc]]

    def then(self, second: Transducer) -> Transducer:
        """The composition: ``second`` reads what this one writes, and factors multiply."""
        starts = tuple((a, b) for a in self.starts for b in second.starts)
        arcs, waiting, met = {}, list(starts), set(starts)
        while waiting:
            a, b = state = waiting.pop()
            for tag in TAGS:
                ways = [
                    (written, f * g, (next_a, next_b))
                    for between, f, next_a in self.arcs.get((a, tag), ())
                    for written, g, next_b in second.arcs.get((b, between), ())
                ]
                if ways:
                    arcs[state, tag] = ways
                new = {way[2] for way in ways} - met
                met |= new
                waiting.extend(new)
        return Transducer(starts, frozenset(s for s in met if s[0] in self.ends and s[1] in second.ends), arcs)

    def weigh(self, tags: Iterable[str], weights: Iterable[float]) -> float:
        """Largest sum of weighted factors on any path through the clause."""
        best = dict.fromkeys(self.starts, 0.0)
        for tag, weight in zip(tags, weights, strict=True):
            reached: dict[Hashable, float] = {}
            for state, total in best.items():
                for _, factor, after in self.arcs.get((state, tag), ()):
                    reached[after] = max(reached.get(after, 0.0), total + factor * weight)
            best = reached
        return max((total for state, total in best.items() if state in self.ends), default=0.0)


def transducer(starts: Iterable, ends: Iterable, states: Iterable, ways: Callable[[Hashable, str], list[Arc]]) -> Transducer:
    return Transducer(tuple(starts), frozenset(ends), {(s, t): found for s in states for t in TAGS if (found := ways(s, t))})


def threatened(state: tuple[int, bool, int], tag: str) -> list[Arc]:
    """Marks threats that a speaker makes to someone: "I will burn you", but neither "you burn wood" nor "they hurt you".

    The state holds how far the last speaker still reaches, whether an object has come
    since, and within how many words an object must follow.
    """
    speaker, met, awaited = state
    if tag in ("target", "object"):
        # A new subject ends the speaker's reach.
        return [(tag, 1.0, (0 if tag == "target" else max(speaker - 1, 0), tag == "object" and speaker > 0, 0))]
    if awaited == 1:
        return []
    after = (SPEAKER_REACH, False, max(awaited - 1, 0)) if tag == "speaker" else (max(speaker - 1, 0), met and speaker > 1, max(awaited - 1, 0))
    if tag != "threat" or not speaker:
        return [(tag, 1.0, after)]
    if met:
        return [("aimed threat", 1.0, after)]
    return [(tag, 1.0, after), ("aimed threat", 1.0, (*after[:2], THREATENED_REACH))]


def near_target(left: int, tag: str) -> list[Arc]:
    """Marks insults near a target.  The last target reaches ``left`` words on; below 0, one must follow in time."""
    if tag in ("target", "object"):
        return [(tag, 1.0, REACH)]
    if left == -1:
        return []
    after = left - 1 if left > 0 else left + 1 if left < 0 else 0
    if tag != "insult":
        return [(tag, 1.0, after)]
    return [("aimed insult", 1.0, after)] if left else [(tag, 1.0, 0), ("aimed insult", 1.0, -REACH)]


def harm_of(kind: str, mentioned: float) -> Transducer:
    """Weighs one kind of harm by whether it is aimed at someone."""
    factors = {kind: mentioned, f"aimed {kind}": NEAR_TARGET}
    return transducer([0], [0], [0], lambda _, tag: [("harm", factors[tag], 0) if tag in factors else (tag, 1.0, 0)])


def negated(left: int, tag: str) -> list[Arc]:
    """Discounts harm up to ``left`` words after a negation."""
    after = NEGATION_REACH if tag == "negation" else max(left - 1, 0)
    return [(tag, NEGATED if tag == "harm" and left else 1.0, after)]


def reported(state: str, tag: str) -> list[Arc]:
    """Discounts all harm of a clause with a reporting verb, wherever the verb stands."""
    if tag == "report":
        return [] if state == "plain" else [(tag, 1.0, "reported")]
    return [(tag, REPORTED if tag == "harm" and state != "plain" else 1.0, state)]


_SPOKEN = [(s, m, w) for s in range(SPEAKER_REACH + 1) for m in (False, True) for w in range(THREATENED_REACH + 1)]
CLAUSES = (
    transducer([(0, False, 0)], [s for s in _SPOKEN if not s[2]], _SPOKEN, threatened)
    .then(transducer([0], range(REACH + 1), range(-REACH, REACH + 1), near_target))
    .then(harm_of("insult", MENTIONED))
    .then(harm_of("threat", 0.0))  # a threat needs someone it is made to
    .then(transducer([0], range(NEGATION_REACH + 1), range(NEGATION_REACH + 1), negated))
    .then(transducer(["plain", "awaited"], ["plain", "reported"], ["plain", "awaited", "reported"], reported))
)


def clause_weight(words: list[str], found: list[tuple[int, str, float]]) -> float:
    """Weight of one clause from its insults and threats (place, word, weight) and what stands around them."""
    tags, weights = [_KINDS.get(w, "other") for w in words], [0.0] * len(words)
    for i, word, weight in found:
        tags[i], weights[i] = "threat" if word in _THREATS else "insult", weight
    return CLAUSES.weigh(tags, weights)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, toxic, texts) of the labelled texts of a task, added up in part."""
    counts: Counter = Counter()

    def counted() -> pa.RecordBatch:
        words, toxic = zip(*counts, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(toxic, pa.int32()), pa.array(list(counts.values()), pa.int64())], names=["word", "toxic", "texts"])

    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            counts.update((word, toxic) for word in set(WORD.findall(text.as_py().lower())))
            if len(counts) > COUNTED_WORDS:
                yield counted()
                counts.clear()
    if counts:
        yield counted()


def list_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, before, after) for each different use of a word in a text."""
    for batch in batches:
        for text in batch.column("text"):
            words = WORD.findall(text.as_py().lower())
            uses = sorted(set(zip(words, ["", *words], [*words[1:], ""], strict=False)))
            for start in range(0, len(uses), COUNTED_WORDS):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*uses[start : start + COUNTED_WORDS], strict=True)], names=["word", "before", "after"])


def learn_grammar(sample: DataFrame) -> Grammar:
    """Learn from labelled texts (text, toxic 0 or 1): keep words and stems that mark toxic ones, then fit the calibration.

    A word is kept if its share of toxic texts is many times its share of clean ones
    and it stands between different neighbours; in copies of one text it doesn't.  A
    stem is kept where several such words share it, so that new forms are recognised.
    Threats weigh more the more of their texts are toxic.  Words are counted in Spark;
    only those kept, and one number for each text, come back.
    """
    totals = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not totals.get(0) or not totals.get(1):
        return Grammar({}, {})
    ratio = totals[1] / totals[0]
    seen, clean = (F.coalesce(F.sum(F.when(F.col("toxic") == label, F.col("texts"))), F.lit(0)).alias(name) for label, name in ((1, "seen"), (0, "clean")))
    counts = written(sample.mapInArrow(count_words, "word string, toxic int, texts long").groupBy("word").agg(seen, clean), "words")
    uses = sample.where("toxic = 1").select("text").mapInArrow(list_uses, "word string, before string, after string")
    contexts = uses.distinct().groupBy("word").agg(F.count("*").alias("contexts"))
    kept = (
        counts.where(F.col("seen") > 20 * ratio * (F.col("clean") + 0.2)).join(contexts, "word")
        .where((F.col("contexts") >= max(3, 0.006 * totals[1])) & (F.col("contexts") >= 0.7 * F.col("seen")))
    )
    words = {r["word"]: 1.0 for r in kept.select("word").collect()}

    forms = Counter(w[:k] for w in words for k in range(STEM[0], min(len(w), STEM[1]) + 1))
    stems = {stem for stem, n in forms.items() if n >= 4}
    start = F.explode(F.transform(F.sequence(F.lit(STEM[0]), F.lit(STEM[1])), lambda k: F.substring("word", F.lit(1), k)))
    used = counts.where("clean > 0").select(start.alias("stem")).where(F.col("stem").isin(*stems)).distinct().collect() if stems else []
    stems -= {r["stem"] for r in used}

    shares = {r["word"]: (r["seen"], r["clean"] * ratio) for r in counts.where(F.col("word").isin(*_THREATS)).collect()}
    threats = {w: THREAT * (shares.get(w, (0, 0))[0] + 1) / (sum(shares.get(w, (0, 0))) + 1) for w in _THREATS}
    grammar = Grammar(words, dict.fromkeys(stems, 1.0), threats)

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return texts.map(grammar.weight).astype(float)

    weighed = sample.select(weigh("text").alias("weight"), "toxic").toPandas()
    slope, offset = fit_logistic(np.log1p(weighed["weight"].to_numpy()), weighed["toxic"].to_numpy(float))
    return replace(grammar, slope=slope, offset=offset)


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve with a small penalty, by Newton's method."""
    design, w = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (y - p) - 0.01 * w
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), gradient)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(w[0]), 0.0), float(w[1])


def learn_from(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> Grammar:
    """Learn a grammar from labelled documents outside the held-out third; at most ``limit`` of them, whole.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic; more columns may be there.
    Rows that lack any of these are left out, and of differing labels the higher counts.
    Without both toxic and clean texts, the grammar knows no insults.
    """
    marked = labels.where("toxic is not null").groupBy(F.col("doc_id").alias("marked_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    marked = marked.where(~held_out("marked_id")).orderBy(F.xxhash64("marked_id"), "marked_id").limit(limit)
    texts = docs.where("text is not null").select("doc_id", "text")
    return learn_grammar(written(texts.join(F.broadcast(marked), F.col("doc_id") == F.col("marked_id")).select("text", "toxic"), "labelled"))


def held_out(column: str):
    """Whether a document belongs to the third kept for measuring."""
    return F.crc32(F.col(column).cast("string")) % 3 == 1


def score_toxicity(docs: DataFrame, grammar: Grammar, column: str = "toxicity") -> DataFrame:
    """The documents with the grammar's score of the whole text (0 to 1) in ``column``, which replaces one of that name.

    A NULL or empty text gets the score of a text without any match.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(grammar.score, na_action=None).astype(float)

    return docs.withColumn(column, score("text"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out third."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    grammar = learn_from(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, grammar).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= PREDICTED_FROM).cast("int").alias("predicted"),
    )
