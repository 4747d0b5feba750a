"""Finds secrets in texts: known key forms, and strings whose characters look random.

Everything runs as Spark SQL expressions.  A string looks random if some window
of it has a high Shannon entropy for its class of characters.  The window slides
one character at a time; counts of the entering and leaving characters update
the sum, so no window is counted anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.llm.components import unused_name

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE = 12
#: Kinds without a value of their own need so many characters in all.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Base kinds in the order that ties follow.
KINDS = ("assign", "access", "hex")

#: Strings that may be keys: long and without a break.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
#: The characters of such strings.
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Least entropy in bits of a random-looking window, by the characters of the string.
HEX_BITS, ALNUM_BITS, MIXED_BITS = 2.8, 3.7, 3.9
#: Strings that look random but are none: identifiers, paths, plain words, repeated examples.
ALLOWED = (
    r"^[A-Za-z]+$",  # letters only
    r"^[0-9_/+-]+$",  # numbers, dates, phone numbers
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUID
    r"^(?!.*//)[A-Za-z_/-]+[0-9]*$",  # paths and compound names
    r"(?i)example|sample|placeholder|x{6}",
)


SPANS = "array<struct<start:long,end:long,rank:int,kind:string>>"


def match_spans(text: Column, pattern: str, kind: str, keep=None, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, end, rank, kind); positions count code points.

    ``split`` cuts the text at the same matches that ``regexp_extract_all`` lists,
    so the lengths of both give the places.  ``keep`` tells by the text of a match, or of
    a ``group`` of it, whether it counts.
    """
    rank = F.lit(KINDS.index(kind) if kind in KINDS else len(KINDS))
    matches = {"before": F.split(text, pattern, -1), "match": F.regexp_extract_all(text, F.lit(pattern), F.lit(0))}
    if group:
        matches["value"] = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["before"])
        end = begin + F.length(pair["match"])
        found = F.array(F.struct(begin.alias("start"), end.alias("end"), rank.alias("rank"), F.lit(kind).alias("kind")))
        spans = F.concat(state["spans"], found)
        if keep is not None:
            spans = F.when(keep(pair["value" if group else "match"]), spans).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.filter(F.arrays_zip(*(c.alias(name) for name, c in matches.items())), lambda p: p["match"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step, lambda s: s["spans"])).otherwise(F.array().cast(SPANS))


def assigned(text: Column) -> Column:
    """Assignments whose value is long enough."""
    return match_spans(text, ASSIGN, "assign", lambda value: F.length(value) >= ASSIGN_VALUE, group=2)


def peak_entropy(value: Column, width: int = WINDOW) -> Column:
    """Highest Shannon entropy in bits of any ``width`` characters in a row; shorter strings count whole.

    With counts c of the characters in a window of w, the entropy is
    log2(w) - sum(c * log2(c)) / w.  The fold carries the counts and the sum along; a step
    changes them only by the character that enters and the one that leaves.  Counts are
    packed, so many to a number.
    """
    bits = width.bit_length()
    packed = 62 // bits
    words = -(-len(SYMBOLS) // packed)
    unit = F.array(*(F.lit(1 << bits * k) for k in range(packed)))

    def coded(char: Column) -> Column:
        code = F.greatest(F.instr(F.lit(SYMBOLS), char) - 1, F.lit(0))
        return F.struct(F.floor(code / packed).cast("int").alias("word"), F.get(unit, code % packed).cast("long").alias("unit"))

    def count(words: Column, char: Column) -> Column:
        return F.floor(F.get(words, char["word"]) / char["unit"]) % (1 << bits)

    def term(c: Column) -> Column:
        return F.when(c > 1, c * F.log2(c)).otherwise(0.0)

    def changed(counts: Column, char: Column, by: int) -> Column:
        return F.transform(counts, lambda n, k: F.when(k == char["word"], n + by * char["unit"]).otherwise(n))

    def slide(state: Column, pair: Column) -> Column:
        leaves, enters = pair["leaves"], pair["enters"]
        full = leaves.isNotNull()
        before = count(state["counts"], leaves)
        fewer = F.when(full, changed(state["counts"], leaves, -1)).otherwise(state["counts"])
        total = state["sum"] - F.when(full, term(before) - term(before - 1)).otherwise(0.0)
        same = count(state["counts"], enters) - F.when(full & (leaves == enters), 1).otherwise(0)
        total = total + term(same + 1) - term(same)
        size = F.least(state["n"] + 1, F.lit(width))
        whole = (state["n"] + 1 >= width) | pair["last"]
        height = F.when(whole, F.log2(size) - total / size).otherwise(0.0)
        return F.struct(
            (state["n"] + 1).alias("n"), changed(fewer, enters, 1).alias("counts"), total.alias("sum"),
            F.greatest(state["peak"], height).alias("peak"),
        )

    def peak(chars: Column) -> Column:
        pairs = F.transform(chars, lambda c, i: F.struct(
            c.alias("enters"), F.when(i >= width, F.get(chars, i - width)).alias("leaves"), (i == F.size(chars) - 1).alias("last")
        ))
        zero = F.struct(
            F.lit(0).alias("n"), F.array_repeat(F.lit(0).cast("long"), words).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("peak")
        )
        return F.aggregate(pairs, zero, slide, lambda s: s["peak"])

    # Inside a lambda, the array of characters is made once.
    chars = F.array(F.transform(F.split(value, ""), coded))
    return F.when(F.length(value) > 0, F.get(F.transform(chars, peak), F.lit(0))).otherwise(0.0)


def looks_random(value: Column) -> Column:
    """Whether a string's characters are as mixed as those of a key, and no allowed form explains it."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    bits = (
        F.when(value.rlike("^[0-9a-fA-F]+$"), HEX_BITS)
        .when(value.rlike("^[0-9A-Za-z]+$"), ALNUM_BITS)
        .otherwise(MIXED_BITS)
    )
    return ~allowed & (peak_entropy(value) >= bits)


def random_strings(text: Column) -> Column:
    """Spans of random-looking strings."""
    return match_spans(text, CANDIDATE, "random", looks_random)


def covered(span: Column, known: Column) -> Column:
    """Whether the known spans, sorted by start, together cover all of a span."""
    reached = F.aggregate(
        known, span["start"], lambda at, s: F.when(s["start"] <= at, F.greatest(at, s["end"])).otherwise(at)
    )
    return reached >= span["end"]


def find_secrets(docs: DataFrame, column: str = "secrets") -> DataFrame:
    """The documents with the spans (start, end, rank, kind) of each text by start, then kind.

    They are in ``column``, which replaces one of that name.  A random-looking string is
    left out only where known forms cover all of it.  A NULL or empty text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(assigned(text), match_spans(text, ACCESS, "access"), match_spans(text, HEX, "hex"))
    # Written as one column first, so the patterns run once.
    docs = docs.withColumn(column, F.array_sort(known))
    others = F.filter(random_strings(text), lambda r: ~covered(r, F.col(column)))
    return docs.withColumn(column, F.array_sort(F.concat(column, others)))


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mask``; other texts and all other columns stay."""
    name = unused_name(docs, "secrets")
    found = find_secrets(docs, name)
    # Overlapping spans are cut away together: each piece of text begins after all spans before it.
    start = F.struct(F.array().cast("array<string>").alias("pieces"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substr("text", (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        pieces = F.when(s["start"] >= state["at"], F.concat(state["pieces"], F.array(gap, F.lit(mask)))).otherwise(state["pieces"])
        return F.struct(pieces.alias("pieces"), F.greatest(state["at"], s["end"]).alias("at"))

    clean = F.aggregate(
        name, start, step, lambda s: F.concat(F.array_join(s["pieces"], ""), F.substr("text", (s["at"] + 1).cast("int")))
    )
    return found.withColumn("text", F.when(F.size(name) > 0, clean).otherwise(F.col("text"))).select(docs.columns)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: how many of each known kind, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(k) for k in KINDS),
        F.sha2(listed(F.filter("secrets", lambda s: s["rank"] < len(KINDS))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
