"""Secrets in documents: known shapes, and strings too random to be words.

Known shapes are password-like assignments, access keys and long hexadecimal
strings. On top of those, every long run of key characters is a candidate: a
window slides over it, and the window's Shannon entropy is kept up to date from
the counts of the entering and the leaving character alone. A candidate counts
when some window exceeds the limit of its character class and no allow-list
pattern explains it. Where a pattern explains only a label or a date beside a
key, the key is judged on its own. Runs without digits count only if they mix
capitals and small letters more evenly than names do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.columns import bind

KINDS = ("assign", "access", "hex", "entropy")

PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "entropy": r"[A-Za-z0-9+/_=-]{20,}",
}
MIN_ASSIGNED = 12

WINDOW = 20
#: Least entropy of a window, in bits for each character, by the characters that the candidate consists of.
CLASS_LIMITS = ((r"^[0-9]+$", 9.0), (r"^[0-9a-fA-F]+$", 3.0), (r"^[0-9a-z_-]+$|^[0-9A-Z_-]+$", 3.4),
                (r"^[^0-9]+$", 3.4), (r"", 3.7))
#: Share of capitals among the letters of a random run without digits; names and words have fewer, or hardly any small letters.
MIXED_CAPITALS = (1 / 3, 4 / 5)

#: Candidates that are not secrets: UUIDs, time stamps, documentation examples, alphabets and counting.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}",
    r"(?i)example|abcdefgh|01234567|12345678|xxxx",
)
#: What separates a key from its surroundings in a run: a name's equals sign, a date or time stamp, a label with an allowed word.
BESIDE_KEYS = (r"=+(?=[^=])|^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[0-9TZ+_-]*$)?"
               r"|(?<![A-Za-z0-9])(?:[A-Za-z]*(?i:example|abcdefgh|xxxx)[A-Za-z]*|[0-9]*(?:01234567|12345678)[0-9]*)(?=[/_=-])")


def _weight(count: Column) -> Column:
    """``c * log2(c)``, the part of a character that occurs ``c`` times in the entropy's sum."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)


def highest_entropy(text: Column) -> Column:
    """Highest Shannon entropy of any ``WINDOW`` neighbouring characters, in bits for each."""
    return bind(F.split(text, ""), _highest_entropy)


def _highest_entropy(characters: Column) -> Column:
    def slide(state: Column, at: Column) -> Column:
        entering, leaving = F.get(characters, at - 1), F.get(characters, at - 1 - WINDOW)
        around = F.slice(characters, F.greatest(F.lit(1), at - WINDOW), F.least(at, F.lit(WINDOW + 1)))
        came = F.size(F.filter(around, lambda c: c == entering))
        left = F.size(F.filter(around, lambda c: c == leaving))
        total = (state["sum"] + _weight(came) - _weight(came - 1)
                 + F.when(at > WINDOW, _weight(left - 1) - _weight(left)).otherwise(0.0))
        entropy = F.when(at >= WINDOW, F.log2(F.lit(float(WINDOW))) - total / WINDOW).otherwise(0.0)
        return F.struct(total.alias("sum"), F.greatest(state["best"], entropy).alias("best"))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.size(characters)), start, slide, lambda state: state["best"])


def _allowed(candidate: Column) -> Column:
    return reduce(lambda a, b: a | b, [candidate.rlike(p) for p in ALLOWED])


def _worded(candidate: Column) -> Column:
    """Whether a candidate has no digits and the capitals of names or words."""
    capitals, letters = (F.char_length(F.regexp_replace(candidate, other, "")) for other in ("[^A-Z]", "[^A-Za-z]"))
    least, most = MIXED_CAPITALS
    return ~candidate.rlike("[0-9]") & ((capitals <= letters * least) | (capitals >= letters * most))


def _random(candidate: Column) -> Column:
    """Whether a candidate, or a part of it beside what the allow-list explains, is too random for its character class."""
    def exceeds(part: Column) -> Column:
        limit = reduce(lambda rest, rule: F.when(part.rlike(rule[0]), rule[1]).otherwise(rest),
                       reversed(CLASS_LIMITS[:-1]), F.lit(CLASS_LIMITS[-1][1]))
        return F.when((F.char_length(part) < WINDOW) | _allowed(part) | _worded(part), False).otherwise(highest_entropy(part) >= limit)

    return F.exists(F.when(_allowed(candidate), F.split(candidate, BESIDE_KEYS)).otherwise(F.array(candidate)), exceeds)


def _pieces(text: Column, kind: str) -> Column:
    """Every match of a kind's pattern: its place, the length of the gap before it, and its text."""
    gaps = F.split(text, PATTERNS[kind], -1)
    matches = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    pieces = F.zip_with(matches, F.slice(gaps, 1, F.size(gaps) - 1), lambda m, g: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), F.char_length(g).alias("gap"), m.alias("match")))
    pieces = F.transform(pieces, lambda p, i: F.struct(i.alias("place"), p["kind"].alias("kind"), p["gap"].alias("gap"),
                                                       p["match"].alias("match")))
    return F.when(text.rlike(PATTERNS[kind]), pieces)


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All spans of secrets in each document.

    Returns one row per row of ``documents``: ``key`` and ``spans``, an array
    of (start, kind, end) in code points, the end exclusive, ordered by start
    and then by kind as in ``KINDS``. Texts that are null or hold no secret
    have an empty array.
    """
    whole = documents.select(F.col(key), F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    none = F.array().cast("array<struct<place:int,kind:int,gap:int,match:string>>")
    found = F.concat(*[F.coalesce(_pieces(F.col("text"), kind), none) for kind in KINDS])
    pieces = whole.select(key, "row", F.explode_outer(found).alias("piece")).select(key, "row", "piece.*")
    end = F.sum(F.col("gap") + F.char_length("match")).over(Window.partitionBy("row", "kind").orderBy("place"))
    assigned = F.char_length(F.regexp_extract("match", PATTERNS["assign"], 1)) >= MIN_ASSIGNED
    kept = (F.when(F.col("kind") == KINDS.index("assign"), assigned)
            .when(F.col("kind") == KINDS.index("entropy"), _random(F.col("match"))).otherwise(F.col("kind").isNotNull()))
    span = F.struct((F.col("end") - F.char_length("match")).alias("start"), "kind", "end")
    return (pieces.withColumn("end", end).select(key, "row", F.when(kept, span).alias("span"))
            .groupBy("row", key).agg(F.sort_array(F.collect_list("span")).alias("spans")).drop("row"))


def describe_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
