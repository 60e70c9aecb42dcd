"""Secrets in texts: exact patterns, and a battery of randomness tests for the rest.

Patterns find assigned passwords and tokens, access key ids and long hexadecimal strings. What
lies between them is searched for other strings without a blank that look drawn at random:

1. The encoding is inferred as the smallest alphabet that has all symbols of the string, such as
   hexadecimal digits or base 64.
2. Three tests ask whether the symbols could be uniform draws from that alphabet: a chi-squared
   test of their frequencies, a runs test of symbols from the lower and upper half of the
   alphabet, and a test for correlation of neighbours. A string that fails one is no secret.
3. Short strings pass such tests by chance. So each string also gets the probability that
   ordinary writing, which favours a few letters, repeats its symbols as rarely as it does. This
   falls with the length. Among all strings of like length in all texts, those are reported for which
   the expected share of false discoveries stays within a limit (Benjamini and Hochberg).

Everything is done with Spark's own functions. Texts are read once; what is counted for step 3
are a few hundred numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.llm.common import let, stored, table, text_or_empty, written_spans

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex")
# A string without a blank that could be a key in any encoding.
STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = {
    r"[0-9a-f]+": DIGITS + LOWER[:6],
    r"[0-9A-F]+": DIGITS + LOWER[:6].upper(),
    r"[A-Z2-7]+": LOWER.upper() + DIGITS[2:8],
    r"[0-9a-z]+": DIGITS + LOWER,
    r"[0-9A-Z]+": DIGITS + LOWER.upper(),
    r"[A-Za-z0-9]+": LOWER.upper() + LOWER + DIGITS,
    r"[A-Za-z0-9+/]+": LOWER.upper() + LOWER + DIGITS + "+/",
    r"[A-Za-z0-9_-]+": LOWER.upper() + LOWER + DIGITS + "-_",
}
# Below this probability, a test finds that symbols are no uniform draws.
LEAST_PROBABILITY = 0.001
# Share of pairs of letters that are equal in ordinary writing.
EQUAL_LETTERS = 0.065
FALSE_DISCOVERIES = 0.01
# Probabilities are counted by tenths of powers of ten, down to this many.
LOWEST_BIN = 300
BLOCK = 256


def running_totals(values: Column) -> Column:
    """For each number of an array the sum up to it; blocks keep the work from growing with the square."""

    def within(block: Column) -> Column:
        return F.aggregate(
            block, F.array().cast("array<long>"), lambda done, x: F.concat(done, F.array(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + x))
        )

    def joined(blocks: Column) -> Column:
        ends = within(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
        return let(
            ends,
            lambda upto: F.flatten(
                F.transform(blocks, lambda b, k: F.transform(b, lambda x: x + F.coalesce(F.get(upto, k - 1), F.lit(0))))
            ),
        )

    def split(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK))
        return let(F.transform(starts, lambda s: within(F.slice(whole, s, BLOCK))), joined)

    return F.when(F.size(values) > 0, let(values, split)).otherwise(F.array().cast("array<long>"))


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches as structs of ``start``, ``end`` (exclusive, in code points) and ``value`` (the text of a group)."""

    def placed(found: Column, between: Column) -> Column:
        # A match ends after all matches so far and the texts before each of them.
        lengths = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda a, b: (F.length(a) + F.length(b)).cast("long"))
        values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        return let(
            F.arrays_zip(running_totals(lengths).alias("end"), found.alias("match"), values.alias("value")),
            lambda rows: F.transform(
                rows, lambda r: F.struct((r["end"] - F.length(r["match"])).alias("start"), r["end"].alias("end"), r["value"].alias("value"))
            ),
        )

    every = let(
        F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between")),
        lambda s: placed(s["found"], s["between"]),
    )
    return F.when(text.rlike(pattern), every).otherwise(F.array().cast("array<struct<start: long, end: long, value: string>>"))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def base_spans(text: Column) -> Column:
    """What the patterns find, by start and then by kind as listed in ``KINDS``."""
    assigned = F.filter(located(text, ASSIGN, group=2), lambda s: F.length(s["value"]) >= 8)
    by_kind = (assigned, located(text, ACCESS), located(text, HEX))
    found = F.concat(*(_of_kind(spans, kind) for kind, spans in zip(KINDS, by_kind, strict=True)))
    place = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(
        F.transform(found, lambda s: F.struct(s["start"], F.array_position(place, s["kind"]).alias("place"), s["end"], s["kind"]))
    )
    return F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def candidates(text: Column) -> Column:
    """Strings between the patterns' matches that could be keys, as structs like those of ``located``."""
    taken = f"{ASSIGN}|(?-i:{ACCESS}|{HEX})"

    def between(ends: Column) -> Column:
        pieces = F.split(text, taken, -1)
        return F.flatten(
            F.transform(
                pieces,
                lambda piece, k: F.transform(
                    located(piece, STRING),
                    lambda s: F.struct(
                        (s["start"] + F.coalesce(F.get(ends, k - 1), F.lit(0))).alias("start"),
                        (s["end"] + F.coalesce(F.get(ends, k - 1), F.lit(0))).alias("end"),
                        s["value"].alias("value"),
                    ),
                ),
            )
        )

    ends = F.transform(located(text, taken), lambda s: s["end"])
    return F.when(text.rlike(STRING), let(ends, between)).otherwise(
        F.array().cast("array<struct<start: long, end: long, value: string>>")
    )


def _tail(z: Column) -> Column:
    """An upper bound of the probability that a normal variable exceeds ``z``; 1 below zero."""
    return F.when(z > 0, F.exp(-z * z / 2) / 2).otherwise(1.0)


def _alphabet(value: Column) -> Column:
    """The smallest alphabet that has all symbols of a string; the last one also for mixed base-64 variants."""
    chosen = F.lit(LOWER.upper() + LOWER + DIGITS + "+/-_")
    for pattern, alphabet in reversed(ALPHABETS.items()):
        chosen = F.when(value.rlike(f"^{pattern}$"), alphabet).otherwise(chosen)
    return chosen


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda done, x: done + x)


def _counts(s: Column) -> Column:
    """What the tests need to know of a string's ``symbols`` and their ``places`` in its ``alphabet``."""
    places, half = s["places"], F.length(s["alphabet"]) / 2
    middle = half - 0.5
    neighbours = F.zip_with(
        F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )
    times = F.transform(
        F.array_distinct(F.split(s["symbols"], "")), lambda c: F.length(s["symbols"]) - F.length(F.replace(s["symbols"], c, F.lit("")))
    )
    return F.struct(
        F.size(places).cast("double").alias("n"),
        F.length(s["alphabet"]).cast("double").alias("k"),
        _sum(F.transform(times, lambda c: F.pow(c, 2))).alias("squares"),
        F.size(F.filter(places, lambda p: p >= half)).cast("double").alias("upper"),
        F.size(F.filter(neighbours, lambda x: (x["a"] >= half) != (x["b"] >= half))).cast("double").alias("changes"),
        _sum(F.transform(neighbours, lambda x: (x["a"] - middle) * (x["b"] - middle))).alias("along"),
    )


def _verdict(s: Column) -> Column:
    """The outcome of the three tests, and the probability of so few repeated symbols in ordinary writing."""
    n, k = s["n"], s["k"]
    uneven = (s["squares"] * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    # Expected number of changes between the halves, given how many symbols each half has.
    expected = 2 * s["upper"] * (n - s["upper"]) / n
    spread = F.sqrt(expected * F.greatest(expected - 1, F.lit(0.0)) / (n - 1))
    changes = F.when(spread > 0, F.abs(s["changes"] - expected) / spread).otherwise(float("inf"))
    correlated = F.abs(s["along"]) / (F.sqrt(n - 1) * (k * k - 1) / 12)
    least = F.least(_tail(uneven), 2 * _tail(changes), 2 * _tail(correlated))
    equal, pairs = (s["squares"] - n) / 2, n * (n - 1) / 2
    # Equal pairs share symbols, so their number varies more than that of independent events.
    fewer = (pairs * EQUAL_LETTERS - equal) / F.sqrt(1.5 * pairs * EQUAL_LETTERS)
    return F.struct((3 * least >= LEAST_PROBABILITY).alias("random"), _tail(fewer).alias("ordinary"))


def randomness(value: Column) -> Column:
    """Whether a string passes the tests (``random``), and how likely ``ordinary`` writing is so even."""

    def placed(symbols: Column, alphabet: Column) -> Column:
        places = F.transform(F.split(symbols, ""), lambda c: F.instr(alphabet, c) - 1)
        return F.struct(symbols.alias("symbols"), alphabet.alias("alphabet"), places.alias("places"))

    symbols = F.regexp_replace(value, "=+$", "")
    inferred = let(symbols, lambda s: F.struct(s.alias("symbols"), _alphabet(s).alias("alphabet")))
    return let(let(let(inferred, lambda s: placed(s["symbols"], s["alphabet"])), _counts), _verdict)


def _length_class(span: Column) -> Column:
    """Strings of 20 to 31 symbols, 32 to 63, and so on."""
    return F.floor(F.log2(span["end"] - span["start"])).cast("int")


def _bin(probability: Column) -> Column:
    return F.least(F.floor(-10 * F.log10(F.greatest(probability, F.lit(1e-300)))), F.lit(LOWEST_BIN)).cast("int")


def accepted_bins(found: DataFrame, share: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """For each class of lengths the bin from which on strings are secrets.

    All strings count, also those that failed a test. With m strings in a class, a bin is
    accepted if its probability times m is at most ``share`` of the secrets it would give.
    """
    strings = found.select(F.explode("strings").alias("s")).select(
        _length_class(F.col("s")).alias("length"), F.when(F.col("s.random"), _bin(F.col("s.ordinary"))).alias("bin")
    )
    counted = strings.groupBy("length", "bin").count()
    # A few hundred rows at most: one for each class and bin.
    own = Window.partitionBy("length")
    chosen = (
        counted.withColumn("all", F.sum("count").over(own))
        .withColumn("secrets", F.sum(F.when(F.col("bin").isNotNull(), F.col("count"))).over(own.orderBy(F.desc_nulls_last("bin"))))
        .where(F.pow(F.lit(10.0), -F.col("bin") / 10) * F.col("all") <= share * F.col("secrets"))
        .groupBy("length")
        .agg(F.min("bin").alias("bin"))
    )
    return {row["length"]: row["bin"] for row in chosen.collect()}


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` spans and all ``spans`` of every row; a null text counts as empty.

    Spans are structs of ``kind``, ``start`` and ``end`` in code points. Those that the tests
    add have the kind ``random``.
    """

    def tested(strings: Column) -> Column:
        return F.transform(
            strings,
            lambda s: let(
                randomness(s["value"]),
                lambda r: F.struct(s["start"].alias("start"), s["end"].alias("end"), r["random"].alias("random"), r["ordinary"].alias("ordinary")),
            ),
        )

    text = text_or_empty()
    found = stored(docs.select("doc_id", base_spans(text).alias("base"), tested(candidates(text)).alias("strings")), "secrets")
    bins = accepted_bins(found)
    least = F.create_map(*(F.lit(x) for pair in bins.items() for x in pair)) if bins else F.create_map().cast("map<int, int>")
    secrets = F.filter("strings", lambda s: s["random"] & (_bin(s["ordinary"]) >= F.coalesce(F.element_at(least, _length_class(s)), F.lit(LOWEST_BIN + 1))))
    every = F.concat("base", _of_kind(secrets, "random"))
    # The sort keeps the order of kinds, as base spans come first.
    by_start = F.array_sort(
        F.transform(every, lambda s, i: F.struct(s["start"].alias("start"), i.alias("place"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    return found.select(
        "doc_id", "base", F.transform(by_start, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by kind, a digest of the spans found by patterns, and all spans of every document."""
    found = find_secrets(table(spark, folder, "documents"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written_spans("base"), 256).alias("base_sha256"), written_spans("spans").alias("spans"))
