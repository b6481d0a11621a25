"""Secrets in texts: known patterns, and strings that look like random keys.

Known kinds are assignments to names such as ``password``, access key ids and long
hexadecimal runs. A test battery adds other strings: each long run of key characters gets
an encoding, and its letters are tested for uniformity (chi-squared over pooled letters), runs
and serial correlation. A string that passes all three gets the chance that an ordinary one
looks as random. Strings are reported only as far as the expected share of false reports among
those of their encoding and length stays under a limit (Benjamini-Hochberg over the whole
corpus). Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}+"
#: Runs of key characters long enough for the tests to tell anything.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<start:int,kind:int,stop:int>>"
GAPS = "array<struct<start:int,stop:int>>"

ENCODINGS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Letters that the chi-squared test counts together, as short strings hold too few of each:
#: a pattern and its share of the alphabet's letters.
POOLED = {
    "hex": [("[0-4]", 5 / 16), ("[5-9]", 5 / 16), ("[a-f]", 6 / 16)],
    "base32": [("[ETAOINSHRDLCU]", 13 / 32), ("[MWFGYPBVKJXQZ]", 13 / 32), ("[2-7]", 6 / 32)],
    "base64": [("[etaoinshrdlcu]", 13 / 64), ("[mwfgypbvkjxqz]", 13 / 64), ("[ETAOINSHRDLCU]", 13 / 64), ("[MWFGYPBVKJXQZ]", 13 / 64), ("[0-9+/]", 12 / 64)],
}
#: Chi-squared values that one random string in a thousand exceeds, by degrees of freedom.
CRITICAL = {2: 13.8, 4: 18.5}
#: Letters of English words, in percent.
FREQUENT = dict(zip("etaoinshrdlcumwfgypbvkjxqz", (
    12.7, 9.1, 8.2, 7.5, 7.0, 6.7, 6.3, 6.1, 6.0, 4.3, 4.0, 2.8, 2.8, 2.4, 2.4, 2.2, 2.0, 2.0, 1.9, 1.5, 1.0, 0.8, 0.15, 0.15, 0.1, 0.07)))
#: Chance that an ordinary string changes between small letters, capitals and digits after a
#: character, and its share of other characters.
CHANGE, OTHER = 0.1, 0.06
#: Standard deviations from chance at which the runs and correlation tests reject randomness.
REJECT = 3.3
#: Ordinary strings are taken to spread so many times as widely in all three tests.
SPREAD = 3
LEAST = 20
#: Lengths at which a new class begins; false reports are limited in each class by itself.
LENGTHS = (24, 32, 48, 96)
#: Items of an array that are worked on together. Appending to an array copies it, so long ones
#: are built in slices.
SLICE = 256
#: p-values are counted in steps of a tenth of a power of ten, down to 10 ** -30.
STEPS = 300


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sliced(items: Column) -> Column:
    """An array cut into arrays of up to SLICE items."""
    return _with(items, lambda held: F.when(F.size(held) > 0, F.transform(
        F.sequence(F.lit(0), F.floor((F.size(held) - 1) / SLICE).cast("int")), lambda i: F.slice(held, i * SLICE + 1, SLICE))).otherwise(F.array()))


def _scan(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Pass over ``items`` with a place in the text: ``step(place, item)`` gives the next place and an array of type ``kind``; returns all arrays joined."""
    none = F.array().cast(kind)

    def one(state: Column, x: Column) -> Column:
        at, out = step(state["at"], x)
        return F.struct(at.cast("int").alias("at"), F.concat(state["out"], out).alias("out"))

    def several(state: Column, part: Column) -> Column:
        done = F.aggregate(part, F.struct(state["at"].alias("at"), none.alias("out")), one)
        return _with(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["parts"], F.array(d["out"])).alias("parts")))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("parts"))
    return F.aggregate(_sliced(items), begin, several, lambda s: F.flatten(s["parts"]))


def _found(text: Column, pattern: str, kind: int, passes=None, value_group: int = 0) -> Column:
    """Spans of a pattern's matches, in order; ``passes`` tests the text of ``value_group``."""
    none = F.array().cast(SPANS)
    cut = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"))

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + F.length(x["before"])
        stop = start + F.coalesce(F.length(x["whole"]), F.lit(0))
        good = x["whole"].isNotNull() if passes is None else x["whole"].isNotNull() & passes(x["value"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"))).cast(SPANS)
        return stop, F.when(good, span).otherwise(none)

    return F.when(text.rlike(pattern), _scan(cut, SPANS, step)).otherwise(none)


def _surprise(alphabet: str) -> list[float]:
    """Log of how much likelier each letter is in a random string than in an ordinary one at a place of its class."""
    def weight(c: str) -> float:
        return 0.95 * FREQUENT[c.lower()] / 100 + 0.05 / 26 if c.isalpha() else 1

    def group(c: str) -> tuple[bool, bool, bool]:
        return c.islower(), c.isupper(), c.isdigit()

    other = OTHER if "+" in alphabet else 0
    return [-log(len(alphabet) * weight(c) / sum(weight(x) for x in alphabet if group(x) == group(c)) * (1 - other if c.isalnum() else other))
            for c in alphabet]


def _encoding(token: Column) -> Column:
    """Place in ENCODINGS of the smallest alphabet that holds the token."""
    plain = F.rtrim(token, F.lit("="))
    return F.when(plain.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 0).when(plain.rlike("^[A-Z2-7]+$"), 1).otherwise(2)


def _class(token: Column) -> Column:
    """Number of the token's encoding and length class."""
    size = F.length(F.rtrim(token, F.lit("=")))
    return _encoding(token) * (len(LENGTHS) + 1) + sum((size >= least).cast("int") for least in LENGTHS)


def chance_of_ordinary(token: Column) -> Column:
    """Upper bound of the chance that an ordinary string looks as random as ``token``; 1 if it fails a randomness test.

    Ordinary strings have the letters of words and seldom change between small letters, capitals
    and digits. The likelihood ratio of random letters to them exceeds x with a chance of at most 1 / x.
    """
    plain = F.rtrim(token, F.lit("="))

    def tested(value: Column, encoding: str) -> Column:
        alphabet = ENCODINGS[encoding]
        k, size = len(alphabet), F.length(value).cast("double")
        places = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.instr(F.lit(alphabet), c))
        uniform = F.aggregate(places, F.lit(0.0), lambda s, x: s + F.element_at(F.array(*map(F.lit, _surprise(alphabet))), x))
        alike = F.regexp_replace(value, "[+/]", "")
        groups = 2 if alphabet == ENCODINGS["base64"] else 1  # classes to change to
        changes = F.length(F.regexp_replace(alike, "[a-z]+|[A-Z]+|[0-9]+", "x")) - 1
        uniform = uniform - changes * log(CHANGE / groups) - (F.length(alike) - 1 - changes) * log(1 - CHANGE) + log(groups + 1)
        if alphabet == ENCODINGS["base64"]:
            # Identifiers in groups of hexadecimal digits are ordinary, too.
            uniform = F.when(value.rlike("^[0-9a-fA-F]+([+][0-9a-fA-F]+)+$"), 0.0).otherwise(uniform)
        # Chi-squared distance of the pooled letters from equal use of the alphabet.
        freedom = len(POOLED[encoding]) - 1
        chi = sum(F.pow(F.regexp_count(value, F.lit(cell)), F.lit(2.0)) / (size * share) for cell, share in POOLED[encoding]) - size
        # Runs of letters from one half of the alphabet.
        halves = F.translate(value, alphabet, "0" * (k // 2) + "1" * (k // 2))
        runs = F.length(F.regexp_replace(halves, "0+|1+", "x")) - 1
        runs_z = (runs - (size - 1) / 2) / F.sqrt((size - 1) / 4)
        # Correlation of neighbouring letters' places in the alphabet.
        centre, variance = (k + 1) / 2, (k * k - 1) / 12
        start = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("sum"))
        serial = F.aggregate(places, start, lambda s, x: F.struct(
            (x - centre).cast("double").alias("last"), (s["sum"] + s["last"] * (x - centre)).alias("sum")), lambda s: s["sum"])
        serial_z = serial / variance / F.sqrt(size - 1)

        def against(squares: Column, degrees: int = 1) -> Column:
            return F.greatest(F.lit(0.0), squares / 2 * (1 - SPREAD ** -2) - degrees * log(SPREAD))

        return (F.when((chi > CRITICAL[freedom]) | (F.abs(runs_z) > REJECT) | (F.abs(serial_z) > REJECT), 1.0)
                .otherwise(F.least(F.lit(1.0), F.exp(
                    against(chi, freedom) + against(runs_z * runs_z) + against(serial_z * serial_z) - uniform))))

    encoding = _encoding(token)
    return (F.when(F.length(plain) < LEAST, 1.0)
            .when(encoding == 0, tested(F.lower(plain), "hex"))
            .when(encoding == 1, tested(plain, "base32"))
            .otherwise(tested(F.translate(plain, "-_", "++"), "base64")))


def _step(token: Column) -> Column:
    """The p-value's place on the counting scale, rounded towards 1."""
    return F.least(F.lit(STEPS), F.floor(-10 * F.log10(F.greatest(chance_of_ordinary(token), F.lit(1e-300))))).cast("int")


def random_limits(docs: DataFrame, false_share: float = 0.01) -> list[int]:
    """For each class of encoding and length, the first step of the p-value scale that is reported.

    Counts every distinct candidate of ``docs`` (text) that is of no known kind; only counts by
    class and step, at most a few thousand rows, reach the driver.
    """
    tokens = docs.select(F.explode(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(CANDIDATE), F.lit(0))).alias("token"))
    token = F.col("token")
    rows = (tokens.where(~token.rlike(f"{ACCESS}|{HEX}")).distinct()
            .groupBy(_class(token).alias("class"), _step(token).alias("step")).count().collect())
    limits = []
    for number in range(len(ENCODINGS) * (len(LENGTHS) + 1)):
        counts = {row["step"]: row["count"] for row in rows if row["class"] == number}
        total, above, limit = sum(counts.values()), 0, STEPS + 1
        for step in sorted(counts, reverse=True):
            above += counts[step]
            if 10 ** (-step / 10) * total <= false_share * above:
                limit = step
        limits.append(limit)
    return limits


def secret_spans(text: Column, limits: list[int]) -> Column:
    """All secrets of a text as an array of (start, kind, stop) in code points, sorted.

    ``kind`` counts in KINDS. Known kinds are found independently of each other and may
    overlap; random strings are added where no known kind is. Null texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    base = F.concat(
        _found(text, ASSIGN, 0, lambda value: F.length(value) >= 6, 2), _found(text, ACCESS, 1), _found(text, HEX, 2))

    def passes(token: Column) -> Column:
        limit = F.element_at(F.array(*map(F.lit, limits)), _class(token) + 1)
        return _step(token) >= limit

    def meet(a: Column, b: Column) -> Column:
        return (a["start"] < b["stop"]) & (b["start"] < a["stop"])

    def added(known: Column) -> Column:
        # A random string is compared with the known spans of those slices that reach it.
        slices = F.transform(_sliced(known), lambda part: F.struct(
            part[0]["start"].alias("start"), F.array_max(F.transform(part, lambda b: b["stop"])).alias("stop"), part.alias("part")))
        apart = _with(slices, lambda held: F.filter(_found(text, CANDIDATE, 3, passes), lambda r: ~F.exists(
            held, lambda h: meet(h, r) & F.exists(h["part"], lambda b: meet(b, r)))))
        return F.array_sort(F.concat(known, apart))

    return _with(F.array_sort(base), added)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Secrets of every text of ``docs`` (doc_id, text).

    One row per row: doc_id, n_assign, n_access, n_hex, n_random, base_spans (known kinds
    alone) and spans (all), each span as kind:start:end. Null and empty texts have none.
    """
    held = docs.select("doc_id", secret_spans(F.col("text"), random_limits(docs, false_share)).alias("found"))

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return held.select("doc_id", *map(count, range(4)), _listed(F.filter("found", lambda s: s["kind"] < 3)).alias("base_spans"),
                       _listed(F.col("found")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]", false_share: float = 0.01) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; n_chars follows where it exists.

    Overlapping secrets become one mask. Texts without secrets, nulls included, stay as they are.
    """
    text, secrets = F.col("text"), F.col("_secrets")

    def step(at: Column, s: Column) -> tuple[Column, Column]:
        gap = F.array(F.struct(at.alias("start"), s["start"].alias("stop"))).cast(GAPS)
        return F.greatest(at, s["stop"]), F.when(s["start"] < at, F.array().cast(GAPS)).otherwise(gap)

    def replaced(gaps: Column) -> Column:
        # Finding a place in a text means reading up to it, so a slice's part of the text is cut out first.
        first = gaps[0]["start"]
        part = F.substring(text, first + 1, F.element_at(gaps, -1)["stop"] - first)
        return _with(part, lambda held: F.array_join(F.transform(
            gaps, lambda g: F.concat(F.substring(held, g["start"] - first + 1, g["stop"] - g["start"]), F.lit(mask))), ""))

    end = F.array_max(F.transform(secrets, lambda s: s["stop"]))
    masked = F.concat(F.array_join(F.transform(_sliced(_scan(secrets, GAPS, step)), replaced), ""), F.substring(text, end + 1, F.length(text)))
    found = docs.withColumn("_secrets", secret_spans(text, random_limits(docs, false_share)))
    out = found.withColumn("text", F.when(F.size("_secrets") > 0, masked).otherwise(text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("_secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
