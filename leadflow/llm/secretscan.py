"""Find secrets in documents with patterns and with character Markov models, in built-in Spark expressions only.

Three patterns find assigned secrets, access-key ids and long hexadecimal strings.
All further strings of 16 or more such characters are judged by two first-order Markov
models of characters, one of random strings and one of ordinary words, names and numbers. A
string is reported when the first explains it much better than the second. The models are
trained from labelled samples: `labelled_strings` draws them from the documents and adds
random keys, numbers, UUIDs and names of the kind that programs use.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEXADECIMAL = r"[0-9a-f]+"
#: Kind, pattern, the group whose length counts, that length, and patterns that a text with a long enough match holds, cheapest first.
PATTERNS = (
    ("assign", ASSIGNMENT, 2, 6, ("[:=]", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]")),
    ("access", ACCESS_KEY, 0, 20, (r"AKIA[A-Z0-9]{16}",)),
    ("hex", HEXADECIMAL, 0, 24, (r"(?<![0-9a-f])[0-9a-f]{24}",)),
)
#: A whole run of 16 or more characters that secrets are made of.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z]{12,}"
#: Common parts of the names in programs, paths and addresses.
NAME_PARTS = ("user order item count index value config session request response service account data file path name list "
              "table column report version update backup image static public source target default test build main").split()
#: Made-up strings of each kind to learn from.
SAMPLES = 5000
#: Each kind of sample weighs as much as this many pairs of characters, however many there are.
KIND_PAIRS = 100_000
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


@dataclass(frozen=True)
class RatioLimits:
    """A string is random when its log-likelihood ratio (natural log) exceeds both limits, in total and per character pair."""

    total: float = 20.0
    per_pair: float = 1.0


def _holds(text: Column, tests: tuple[str, ...]) -> Column:
    return reduce(and_, (text.rlike(test) for test in tests))


def _found(text: Column, pattern: str, tests: tuple[str, ...]) -> Column:
    """Leftmost non-overlapping matches as structs of start, end (code points, exclusive) and value.

    The pieces between matches and the matches themselves alternate, so their lengths add up to the places.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        entry = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(piece["value"].isNull(), state["out"]).otherwise(F.array_append(state["out"], entry)).alias("out"))

    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("out")), step, lambda s: s["out"])
    return F.when(_holds(text, tests), spans).otherwise(nothing)


def _kind_spans(text: Column, rank: int, kind: str, pattern: str, group: int, length: int, tests: tuple[str, ...]) -> Column:
    """Matches of one pattern whose counted group is long enough."""
    long_enough = F.filter(_found(text, pattern, tests), lambda m: F.length(
        F.regexp_extract(m["value"], pattern, group) if group else m["value"]) >= length)
    return F.transform(long_enough, lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["end"], F.lit(kind).alias("kind"), m["value"]))


def pattern_spans(text: Column) -> Column:
    """Spans of the three patterns, ordered by start and then kind: structs of start, rank, end, kind, value."""
    kinds = [_kind_spans(text, rank, *rule) for rank, rule in enumerate(PATTERNS)]
    return F.array_sort(F.concat(*kinds))


def sample_strings(spark: SparkSession, first: int = 0) -> DataFrame:
    """Made-up strings of known kinds: columns value, kind, random. Another first number gives other strings."""
    digest = F.sha2(F.concat(F.lit("sample "), F.col("id").cast("string")), 256)
    draw = lambda k, n: F.conv(F.substring(digest, k, 6), 16, 10).cast("long") % n
    part = lambda k: F.element_at(F.array(*map(F.lit, NAME_PARTS)), (draw(k, len(NAME_PARTS)) + 1).cast("int"))
    joined = F.array_join(F.array(part(7), part(13), part(19), draw(25, 1000).cast("string"), part(31)), "_")
    name = F.when(draw(1, 3) == 0, F.translate(joined, "_", "-")).when(draw(1, 3) == 1, F.translate(joined, "_", "/")).otherwise(joined)
    digits = F.translate(digest, "abcdef", "183650")
    uuid = F.concat_ws("-", *(F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    kinds = F.array(*(F.struct(value.alias("value"), F.lit(kind).alias("kind"), F.lit(random).alias("random")) for value, kind, random in (
        (F.substring(F.base64(F.unhex(digest)), 1, 40), "key", True),
        (F.substring(digits, 1, 20), "number", False),
        (F.concat_ws("-", *(F.substring(digits, k, 4) for k in (1, 5, 9, 13))), "grouped number", False),
        (uuid, "uuid", False),
        (name, "name", False))))
    return spark.range(first, first + SAMPLES).select(F.inline(kinds))


def labelled_strings(docs: DataFrame, text: str = "text") -> DataFrame:
    """Samples to train from: columns value, kind, random.

    From the documents, values that the patterns find are random, and long words of letters alone are not. `sample_strings` adds the rest.
    """
    content = F.col(text)
    secrets = docs.where(reduce(or_, (_holds(content, tests) for *_, tests in PATTERNS))).select(F.explode(pattern_spans(content)).alias("s"))
    value = F.when(F.col("s.kind") == "assign", F.regexp_extract("s.value", ASSIGNMENT, 2)).otherwise(F.col("s.value"))
    words = docs.select(F.explode(F.regexp_extract_all(content, F.lit(ORDINARY), F.lit(0))).alias("value"))
    return (secrets.select(value.alias("value"), F.lit("found").alias("kind"), F.lit(True).alias("random"))
            .unionByName(words.select("value", F.lit("word").alias("kind"), F.lit(False).alias("random")))
            .unionByName(sample_strings(docs.sparkSession)))


def train_ratios(labelled: DataFrame) -> dict[str, float]:
    """Log-likelihood ratio of each pair of characters, from columns value, kind and random.

    All kinds of samples weigh the same, so a common kind can't hide a rare one. Transitions are
    smoothed towards equal chances. The alphabet bounds what is collected to 67 * 67 pairs of each kind.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, F.lit(2)))
    counted = (labelled.where(F.length("value") > 1).select("random", "kind", F.explode(pairs).alias("pair"))
               .where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).groupBy("random", "kind", "pair").count().collect())
    sizes, counts, totals = Counter(), Counter(), Counter()
    for r in counted:
        sizes[r["random"], r["kind"]] += r["count"]
    for r in counted:
        share = KIND_PAIRS * r["count"] / sizes[r["random"], r["kind"]]
        counts[r["random"], r["pair"]] += share
        totals[r["random"], r["pair"][0]] += share
    chance = lambda random, pair: (counts[random, pair] + 0.5) / (totals[random, pair[0]] + 0.5 * len(ALPHABET))
    return {a + b: math.log(chance(True, a + b) / chance(False, a + b)) for a in ALPHABET for b in ALPHABET}


def log_ratio(value: Column, ratios: dict[str, float]) -> Column:
    """How much better (natural log) the model of random strings explains a value than the model of ordinary strings."""
    cells = ["0"] * 128 * 128
    for pair, ratio in ratios.items():
        cells[ord(pair[0]) * 128 + ord(pair[1])] = f"{ratio:.4f}"
    table = F.split(F.lit(",".join(cells)), ",").cast("array<double>")
    code = lambda i: F.ascii(F.substring(value, i, F.lit(1)))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(value) - 1, F.lit(1))), F.lit(0.0),
                       lambda total, i: total + F.coalesce(F.get(table, code(i) * 128 + code(i + 1)), F.lit(0.0)))


def find_secrets(docs: DataFrame, ratios: dict[str, float], limits: RatioLimits = RatioLimits(), text: str = "text") -> DataFrame:
    """Add two columns of spans, `pattern_secrets` and `random_secrets`: arrays of structs of start, rank, end, kind, value.

    Starts and ends are code points, ends exclusive. Strings that overlap a pattern's match are not
    reported again. A null or empty text has no secrets. All rows stay; earlier columns of these names are replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    based = docs.withColumn("pattern_secrets", pattern_spans(content))
    judged = F.filter(_found(content, CANDIDATE, (CANDIDATE,)), lambda m: log_ratio(m["value"], ratios) > F.greatest(
        F.lit(limits.total), limits.per_pair * (m["end"] - m["start"])))
    labelled = F.transform(judged, lambda m: F.struct(m["start"], F.lit(len(PATTERNS)).alias("rank"), m["end"], F.lit("random").alias("kind"), m["value"]))
    return based.withColumn("random_secrets", F.filter(labelled, lambda m: ~F.exists(
        F.col("pattern_secrets"), lambda b: (b["start"] < m["end"]) & (b["end"] > m["start"]))))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
