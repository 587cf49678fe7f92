"""Secret scan: known credential forms, and tokens that pass a battery of randomness tests.

The known forms are assignments to names such as ``password``, access keys
and long hexadecimal runs.  Every other long token is tested as a string of
symbols of its inferred encoding: chi-squared for a uniform alphabet, runs
above and below the middle symbol, and serial correlation of neighbours.  For
a token that passes, the evidence is how much likelier its symbols are under
that uniform alphabet than under the neighbour frequencies of the corpus's own
words.  It grows with the length, and a false-discovery rate over all tokens of
the corpus sets how much of it is needed.  A token may hold a name or a path
before its secret, so the likeliest stretches between separators are reported.

Spans are in code points, with exclusive ends.  Everything runs as Spark
expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.text import folded_before, let
from riskpanel.session import materialize

#: Known forms in reporting order: kind, pattern, least length, and the group that the length applies to.
KNOWN = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 1),
    ("access", r"AKIA[A-Z0-9]+", 16, 0),
    ("hex", r"[0-9a-f]{32,}", 32, 0),
)
#: As long as the shortest assigned secret; how much evidence a short token needs is left to the false-discovery rate.
TOKEN = r"[A-Za-z0-9+/_-]{8,}={0,2}"

#: Encodings from the narrowest: symbols in order of their value.
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (
    (r"^[0-9]+$", DIGITS),
    (r"^[0-9a-f]+$", DIGITS + "abcdef"),
    (r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    (r"^[A-Z]+$", UPPER),
    (r"^[a-z]+$", LOWER),
    (r"^[A-Z2-7]+$", UPPER + "234567"),
    (r"^[0-9A-Z]+$", DIGITS + UPPER),
    (r"^[0-9a-z]+$", DIGITS + LOWER),
    (r"^[0-9A-Za-z]+$", DIGITS + UPPER + LOWER),
    (r"^[0-9A-Za-z+/]+$", UPPER + LOWER + DIGITS + "+/"),
)
URL_SAFE = UPPER + LOWER + DIGITS + "-_"

#: Words and the parts of tokens consist of these; a blank stands for either end.
WORD, SYMBOLS = "[A-Za-z0-9]+", DIGITS + UPPER + LOWER + " "
SEPARATOR = "[^A-Za-z0-9]"

#: Nats that a stretch may lose on the parts after its best end before it is closed; an ordinary word loses more.
DROP = 6.0

SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string,found:string>>"

STRETCHES = "array<struct<start:bigint,end:bigint,nats:double>>"
FOUND = "array<struct<span:struct<start:bigint,rank:int,end:bigint,kind:string>,steps:int>>"

#: Evidence is counted in steps of a quarter nat, up to 100 nats.
STEPS, MOST = 4, 400


def _matches(text: Column, pattern: str, each, kind: str) -> Column:
    """``each(match, start)`` of all leftmost, non-overlapping matches, as an array of type ``kind``.

    Their places follow from the lengths of the matches and of the text between.
    """
    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"))

    def place(parts: Column) -> Column:
        gap = lambda i: F.length(F.get(parts.gaps, i))
        lengths = F.transform(parts.hits, lambda hit, i: (gap(i) + F.length(hit)).cast("bigint"))
        before = folded_before(lengths, F.lit(0).cast("bigint"), lambda a, b: a + b)
        return let(before, lambda before: F.transform(parts.hits, lambda hit, i: each(hit, F.get(before, i) + gap(i))))

    return F.when(text.rlike(pattern), let(parts, place)).otherwise(F.array().cast(kind))


def _spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """The matches of a known form with their places."""
    return _matches(text, pattern, lambda found, start: F.struct(
        start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(found)).alias("end"), F.lit(kind).alias("kind"), found.alias("found")), SPAN)


def known_spans(text: Column) -> Column:
    """Spans of the known forms, by start and then in their reporting order."""

    def found(rank: int, kind: str, pattern: str, least: int, group: int) -> Column:
        return F.filter(_spans(text, pattern, kind, rank), lambda s: F.length(F.regexp_extract(s.found, pattern, group)) >= least)

    return F.sort_array(F.concat(*[found(rank, *form) for rank, form in enumerate(KNOWN)]))


def neighbour_costs(docs: DataFrame, change_rate: float = 0.1, least: float = 1000.0, share: float = 0.1) -> list[float]:
    """Nats that each symbol costs after each other one in the words of the corpus, by place in ``SYMBOLS``.

    The counts are blended with a plain guess: words end, or change between
    digit, capital and small letter, with a chance of ``change_rate`` each.
    The guess weighs ``share`` of the counts, which bounds what one odd pair
    can prove, and at least ``least`` pairs, which keeps a small corpus from
    learning its own secrets.
    """
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word")).groupBy("word").count()
    pairs = let(F.split(F.concat(F.lit(" "), "word", F.lit(" ")), ""), lambda c: F.zip_with(
        F.slice(c, 1, F.length("word") + 1), F.slice(c, 2, F.length("word") + 1), lambda a, b: F.concat(a, b)))
    counted = words.select("count", F.explode(pairs).alias("pair")).groupBy("pair").agg(F.sum("count").alias("n")).collect()
    counts = {r.pair: r.n for r in counted}
    costs = []
    for a in SYMBOLS:
        like = next((c for c in (DIGITS, UPPER + LOWER if a in UPPER else LOWER) if a in c), SYMBOLS[:-1])
        other = len(SYMBOLS) - 1 - len(like)
        total = sum(counts.get(a + b, 0) for b in SYMBOLS)
        weight = max(least, share * total)
        for b in SYMBOLS:
            guess = change_rate if b == " " else (1 - 2 * change_rate) / len(like) if b in like else change_rate / other
            costs.append(-math.log((counts.get(a + b, 0) + weight * guess) / (total + weight)))
    return costs


def _encoding(token: Column) -> Column:
    """Symbols of the narrowest encoding that holds the token."""
    chosen = F.lit(URL_SAFE)
    for pattern, listed in reversed(ENCODINGS):
        chosen = F.when(token.rlike(pattern), F.lit(listed)).otherwise(chosen)
    return chosen


def looks_random(token: Column, uniform_level: float = 0.001) -> Column:
    """False where a uniformity test rejects the token.

    The three tests share ``uniform_level``; tails are bounded by
    ``exp(-z * z / 2)``.
    """

    def tests(x: Column) -> Column:
        n, k = F.size(x.v).cast("double"), x.k.cast("double")
        pairs = F.sequence(F.lit(1), F.size(x.v) - 1)
        squares = F.aggregate(F.array_distinct(x.v), F.lit(0.0), lambda a, s: a + F.pow(F.size(F.filter(x.v, lambda v: v == s)), F.lit(2.0)))
        chi = (k * squares / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        high = lambda i: F.get(x.v, i) * 2 >= x.k
        changes = F.size(F.filter(pairs, lambda i: high(i) != high(i - 1)))
        runs = (changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        middle = (k - 1) / 2
        products = F.aggregate(pairs, F.lit(0.0), lambda a, i: a + (F.get(x.v, i) - middle) * (F.get(x.v, i - 1) - middle))
        serial = products / ((k * k - 1) / 12) / F.sqrt(n - 1)
        worst = F.greatest(F.abs(chi), F.abs(runs), F.abs(serial))
        return F.when(n > 2, 3 * F.exp(-worst * worst / 2) >= uniform_level).otherwise(False)

    symbols = lambda b: let(_encoding(b), lambda a: let(
        F.struct(F.transform(F.split(b, ""), lambda c: F.position(c, a) - 1).alias("v"), F.length(a).alias("k")), tests))
    return let(F.rtrim(token, F.lit("=")), symbols)


def gain(part: Column, costs: list[float]) -> Column:
    """Nats by which a part without separators is likelier as uniform symbols of its encoding than as a word.

    A random part ends at each symbol with the chance 1/32 of a separator in
    base64.  The choice among the encodings is paid for.
    """
    table, size = F.split(F.lit(",".join(f"{c:.4f}" for c in costs)), ",").cast("array<double>"), len(SYMBOLS)
    start = F.struct(F.lit(size - 1).alias("last"), F.lit(0.0).alias("spent"))

    def step(done: Column, c: Column) -> Column:
        return let(F.position(c, F.lit(SYMBOLS)) - 1, lambda v: F.struct(v.alias("last"), (done.spent + F.get(table, done.last * size + v)).alias("spent")))

    word = F.aggregate(F.split(part, ""), start, step, lambda done: done.spent + F.get(table, done.last * size + size - 1))
    uniform = F.length(part) * (F.log(F.length(_encoding(part))) - math.log(31 / 32)) + math.log(32 * (len(ENCODINGS) + 1))
    return F.when(F.length(part) > 0, word - uniform).otherwise(0.0)


def stretches(token: Column, costs: list[float]) -> Column:
    """Runs of neighbouring parts that are likelier random than text: place in the token, and nats.

    One pass over the parts adds up their gains.  A run starts anew where its
    sum is used up or far below its peak, and ends at its peak.
    """
    start = F.struct(
        F.lit(0).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("start"), F.lit(0).cast("bigint").alias("end"),
        F.lit(0.0).alias("sum"), F.lit(0.0).alias("peak"), F.array().cast(STRETCHES).alias("closed"),
    )
    close = lambda run: F.when(
        run.peak > 0, F.concat(run.closed, F.array(F.struct(run.start.alias("start"), run.end.alias("end"), run.peak.alias("nats"))))
    ).otherwise(run.closed)

    def step(run: Column, part: Column) -> Column:
        anew = (run["sum"] <= 0) | (run["sum"] < run.peak - DROP)
        total = gain(part, costs) + F.when(anew, 0.0).otherwise(run["sum"])
        stop = run["at"] + F.length(part)
        return let(total, lambda t: F.struct(
            (stop + 1).alias("at"), F.when(anew, run["at"]).otherwise(run.start).alias("start"),
            F.when(anew | (t > run.peak), stop).otherwise(run.end).alias("end"), t.alias("sum"),
            F.when(anew | (t > run.peak), t).otherwise(run.peak).alias("peak"), F.when(anew, close(run)).otherwise(run.closed).alias("closed"),
        ))

    return F.aggregate(F.split(token, SEPARATOR), start, step, close)


def random_spans(text: Column, costs: list[float]) -> Column:
    """The number of tokens ``tested``, and the stretches ``found`` in them that look random, with their steps of evidence.

    Every part of a token may start a stretch, which is paid for.
    """
    def judged(token: Column, begin: Column) -> Column:
        bare = F.rtrim(token, F.lit("="))
        tries = F.log(F.size(F.split(bare, SEPARATOR)))
        kept = F.filter(stretches(bare, costs), lambda s: (s.nats - tries >= 1 / STEPS) & looks_random(
            F.substring(token, (s.start + 1).cast("int"), (s.end - s.start).cast("int"))))
        end = lambda s: begin + F.when(s.end == F.length(bare), F.length(token)).otherwise(s.end)
        return F.transform(kept, lambda s: F.struct(
            F.struct((begin + s.start).alias("start"), F.lit(len(KNOWN)).alias("rank"), end(s).alias("end"), F.lit("random").alias("kind")).alias("span"),
            F.least(F.floor((s.nats - tries) * STEPS), F.lit(MOST)).cast("int").alias("steps"),
        ))

    found = _matches(text, TOKEN, judged, f"array<{FOUND}>")
    return let(found, lambda f: F.struct(F.size(f).alias("tested"), F.flatten(f).alias("found")))


def _outside(span: Column, known: Column) -> Column:
    return ~F.exists(known, lambda k: (k.start < span.end) & (span.start < k.end))


def scan(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the named columns, ``known`` spans, and ``tokens``: how many were tested, and what looks random outside the known spans.

    A null text has no spans.  The result is written once, without texts.
    """
    costs = neighbour_costs(docs)
    spans = docs.select(*columns, F.coalesce("text", F.lit("")).alias("body")).select(
        *columns, known_spans(F.col("body")).alias("known"), random_spans(F.col("body"), costs).alias("tokens")
    )
    bare = lambda s: F.struct(s.start.alias("start"), s.rank.alias("rank"), s.end.alias("end"), s.kind.alias("kind"))
    outside = F.filter("tokens.found", lambda t: _outside(t.span, F.col("known")))
    tokens = F.struct(F.col("tokens.tested").alias("tested"), outside.alias("found"))
    return materialize(spans.select(*columns, F.transform("known", bare).alias("known"), tokens.alias("tokens")), "secret-scan")


def needed_evidence(scanned: DataFrame, false_discoveries: float = 0.01) -> int:
    """Fewest steps at which the share of ordinary text among the reported tokens stays below ``false_discoveries``.

    The step-up rule of Benjamini and Hochberg over the counts by evidence.
    """
    total = scanned.agg(F.sum("tokens.tested")).first()[0] or 0
    counts = scanned.select(F.explode("tokens.found.steps").alias("steps")).groupBy("steps").count().collect()
    above, needed = 0, MOST + 1
    for row in sorted(counts, key=lambda r: -r.steps):
        above += row["count"]
        if math.exp(-row.steps / STEPS) * total <= false_discoveries * above:
            needed = row.steps
    return needed


def secret_spans(scanned: DataFrame, false_discoveries: float = 0.01) -> DataFrame:
    """Replaces ``tokens`` by ``spans``: the known spans and the random tokens that the whole corpus supports."""
    needed = needed_evidence(scanned, false_discoveries)
    chosen = F.transform(F.filter("tokens.found", lambda t: t.steps >= needed), lambda t: t.span)
    return scanned.withColumn("spans", F.sort_array(F.concat("known", chosen))).drop("tokens")


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def find_secrets(docs: DataFrame, false_discoveries: float = 0.01) -> DataFrame:
    """One row per document: doc_id, counts by known kind, a digest of the known spans, and all spans as text.

    Reads ``doc_id`` and ``text``; other columns are ignored.
    """
    found = secret_spans(scan(docs), false_discoveries)
    count = lambda kind: F.size(F.filter("known", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    extra = F.size("spans") - F.size("known")
    return found.select(
        "doc_id", *[count(kind) for kind, *_ in KNOWN], F.sha2(written(F.col("known")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
        extra.cast("long").alias("n_random"),
    )


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans give one mask."""
    furthest = lambda a, b: F.greatest(a, b)
    reach = folded_before(F.transform(spans, lambda s: s.end), F.lit(0).cast("bigint"), furthest)

    def cut(reach: Column) -> Column:
        def before(s: Column, i: Column) -> Column:
            done = F.get(reach, i)
            return F.when(s.start >= done, F.concat(F.substring(text, (done + 1).cast("int"), (s.start - done).cast("int")), F.lit(mask))).otherwise("")

        last = F.array_max(F.transform(spans, lambda s: s.end))
        return F.concat(F.array_join(F.transform(spans, before), ""), F.substring(text, (last + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, let(reach, cut)).otherwise(text)


def mask_secrets(docs: DataFrame, false_discoveries: float = 0.01, mask: str = "[SECRET]") -> DataFrame:
    """The same documents with their secrets masked; ``n_chars`` follows the text where the column exists.

    The false-discovery rule needs all tokens first, so the spans found are
    kept beside each document in the written scan.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    found = secret_spans(scan(packed, ("row",)), false_discoveries)
    found = found.select("row", masked(F.col("row.text"), F.col("spans"), mask).alias("masked"))
    fresh = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        fresh["n_chars"] = F.length("masked").cast(docs.schema["n_chars"].dataType)
    return found.select(*[fresh.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
