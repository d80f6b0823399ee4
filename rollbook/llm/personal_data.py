"""Personal data in documents: known formats, and identifiers found by their context.

Addresses and numbers of known formats are the seeds.  The words in front of them become patterns;
a pattern is trusted by the share of seeds among what follows it, and what follows trusted
patterns counts as a seed for others.  After a few rounds, identifiers of unknown format behind
trusted patterns are reported too.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common import count_of, joined_spans, stored
from rollbook.operators.relational import broadcast_if_small
from rollbook.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "context")

# Matches begin where a run of allowed characters begins or the last match ended; possessive
# repeats keep long runs from being tried again at every character.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
# A number up to 255 with any leading zeros, which may be all of it.
BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# Digits with single spaces or hyphens between them, 14 to 19 in all and none before or after.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# A word with a digit.  Its context is the two words before it on the same line, or the only one with
# the line break before that; words with digits are all alike there.
IDENTIFIER = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
CONTEXT = r"((?:\n[ \t]*+|\S++[ \t]++)\S++)[ \t]++$"
NUMBER = r"[^\s0-9]*+[0-9]\S*+"
# The end of a text from its last but one word or line break on, which is all that a context can hold.
TAIL = r"(?:\n[ \t]*+|(?<!\S)\S++[ \t]++)\S*+[ \t]*+$"
# Stands for every character but the first of a known span while words are searched.
HIDDEN = "\0"

ROUNDS = 3
MIN_SEEDS = 3
MIN_TRUST = 0.8
# Patterns and values are sent to all tasks up to this many; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def in_parts(items: Column, root: int = 2) -> Column:
    """An array cut into parts, as many as the ``root``-th root of its size.

    Spark copies an array or text whenever something is added to it.  Adding to short ones, and then
    adding those up, keeps the work for a very long text small.
    """

    def cut(held: Column) -> Column:
        size = F.size(held["items"])
        width = F.ceil(size / F.ceil(F.pow(size, F.lit(1 / root)))).cast("int")
        return F.when(size > 0, F.transform(F.sequence(F.lit(1), size, width), lambda i: F.slice(held["items"], i, width))).otherwise(F.array())

    return bound(F.struct(items.alias("items")), cut)


def add_all(items: Column, first: Column, add: Callable[[Column, Column], Column], levels: int = 2) -> Column:
    """The array ``first`` with an element for each item, which ``add`` appends knowing only the last one."""
    if not levels:
        return F.aggregate(items, first, add)

    def add_part(found: Column, part: Column) -> Column:
        return F.concat(found, F.slice(add_all(part, F.slice(found, -1, 1), add, levels - 1), 2, F.size(part)))

    return F.aggregate(in_parts(items, levels + 1), first, add_part)


def find_spans(text: Column, pattern: str) -> Column:
    """Every match of a pattern with its position: structs of start, end (code points), value and the text before it.

    The text before a match is its :data:`TAIL` and may hold earlier matches; a line break stands
    before the whole text.
    """
    span = "struct<start:int,end:int,value:string,before:string>"
    none = F.array().cast(f"array<{span}>")

    def steps(found: Column) -> Column:
        gaps = F.slice(found["gaps"], 1, F.size(found["matches"]))
        return F.zip_with(gaps, found["matches"], lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def add(found: Column, step: Column) -> Column:
        # The last match and what stood before it, followed by the gap, are the text before this one.
        last = F.element_at(found, -1)
        start = last["end"] + F.char_length(step["gap"])
        before = F.regexp_extract(F.concat(last["before"], last["value"], step["gap"]), TAIL, 0)
        new = F.struct(start.alias("start"), (start + F.char_length(step["value"])).alias("end"), step["value"].alias("value"), before.alias("before"))
        return F.concat(found, F.array(new.cast(span)))

    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"), F.split(text, pattern, -1).alias("gaps"))
    first = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("value"), F.lit("\n").alias("before")).cast(span))
    spans = bound(add_all(bound(found, steps), first, add), lambda all_spans: F.slice(all_spans, 2, F.size(all_spans)))
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(none)


def passes_luhn(digits: Column) -> Column:
    """True where the check digit of a string of digits is right."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.try_to_number(c, F.lit("9")).cast("int") * (1 + i % 2))
    return F.aggregate(places, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0)) - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["value"], "[^0-9]", "")


def _ranked(spans: Column, rank: int) -> Column:
    """Spans as structs of start, rank in ``KINDS``, end, value and the text before."""
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["value"].alias("value"), s["before"].alias("before")),
    )


def known_spans(text: Column) -> Column:
    """Spans of the four known formats in order of position."""
    in_range = F.lit(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    emails = find_spans(text, EMAIL)
    ips = F.filter(find_spans(text, IP), lambda s: F.regexp_like(s["value"], in_range))
    cards = F.filter(find_spans(text, CARD), lambda s: passes_luhn(_digits(s)))
    phones = F.filter(find_spans(text, PHONE), lambda s: F.char_length(_digits(s)).between(10, 15))
    return F.array_sort(F.concat(*[_ranked(spans, rank) for rank, spans in enumerate((emails, ips, cards, phones))]))


def trusted_patterns(mentions: DataFrame, rounds: int = ROUNDS, min_seeds: int = MIN_SEEDS, min_trust: float = MIN_TRUST) -> DataFrame:
    """Contexts (``pattern``) that personal data follows, from ``pattern``, ``value`` and ``seed`` rows.

    A pattern's trust is the mean score of the different values behind it.  Seeds score 1; any other value
    scores the share of trusted patterns among its other patterns, so no pattern vouches for
    itself and what one round finds leads to new patterns in the next.  Only patterns whose
    values score ``min_seeds`` or more in all can be trusted, so one chance neighbour proves nothing.
    """
    pairs = mentions.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    pairs = stored(pairs, "context-pairs")
    scored = pairs.withColumn("score", F.col("seed"))
    for last in [False] * (rounds - 1) + [True]:
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("trust"), F.sum("score").alias("seeds"))
        trusted = patterns.where((F.col("seeds") >= min_seeds) & (F.col("trust") >= min_trust)).select("pattern")
        trusted = stored(trusted, "trusted-patterns")
        if last:
            return trusted
        known = broadcast_if_small(trusted.withColumn("known", F.lit(1)), MAX_BROADCAST_ROWS)
        marked = pairs.join(known, "pattern", "left").withColumn("known", F.coalesce("known", F.lit(0)))
        values = marked.groupBy("value").agg(F.count("*").alias("n"), F.sum("known").alias("n_known")).where("n > 1 AND n_known > 0")
        others = (F.col("n_known") - F.col("known")) / (F.col("n") - 1)
        values = broadcast_if_small(stored(values, "context-values"), MAX_BROADCAST_ROWS)
        scored = marked.join(values, "value", "left").withColumn("score", F.greatest("seed", F.coalesce(others, F.lit(0.0))))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data`` to each document: structs of start, rank in ``KINDS`` and end, in order.

    Known formats are always reported; words with a digit behind a trusted pattern are reported
    as ``context`` unless they overlap a known format.  Positions are code points, ends exclusive.
    Null and empty texts have no spans; repeated rows are treated alike; a column of ``docs``
    named ``personal_data`` is replaced.  The text column is kept.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "personal_data")]
    scanned = docs.select(
        *columns, F.col(text), F.monotonically_increasing_id().alias("__row"), known_spans(value).alias("__known")
    )
    # Known spans stay in the text as words with a digit, so they are context but no new identifiers.
    hidden = replace_spans(value, F.col("__known"), lambda s: F.rpad(F.lit("0"), s["end"] - s["start"], HIDDEN))
    words = F.filter(find_spans(hidden, IDENTIFIER), lambda w: ~F.contains(w["value"], F.lit(HIDDEN)))
    scanned = stored(scanned.withColumn("__words", F.when(F.regexp_like(value, F.lit("[0-9]")), words)), "personal-data")

    known = F.transform("__known", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), s["before"].alias("before"), F.lit(True).alias("seed")))
    words = F.transform("__words", lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"), w["value"].alias("value"), w["before"].alias("before"), F.lit(False).alias("seed")))
    mentions = scanned.select("__row", F.explode(F.concat(known, F.coalesce(words, F.array()))).alias("m")).select("__row", "m.*")
    context = F.regexp_replace(F.lower(F.regexp_extract("before", CONTEXT, 1)), r"\n[ \t]+", "\n")
    mentions = mentions.withColumn("pattern", F.regexp_replace(context, NUMBER, "0")).where("pattern != ''")
    found = mentions.where("NOT seed").join(trusted_patterns(mentions), "pattern")
    found = found.groupBy("__row").agg(F.collect_list(F.struct("start", F.lit(4).alias("rank"), "end")).alias("__new"))

    plain = F.transform("__known", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))
    spans = F.array_sort(F.concat(plain, F.coalesce("__new", F.array())))
    return scanned.join(found, "__row", "left").withColumn("personal_data", spans).drop("__row", "__known", "__words", "__new")


def replace_spans(text: Column, spans: Column, replacement: Callable[[Column], Column]) -> Column:
    """The text with each span replaced; of overlapping spans only the first is, and the others vanish."""
    longest = 2**31 - 1

    def add(done: Column, span: Column) -> Column:
        between = F.substring(done["rest"], F.lit(1), F.greatest(span["start"] - done["end"], F.lit(0)))
        mark = F.when(span["start"] >= done["end"], replacement(span)).otherwise("")
        end = F.greatest(done["end"], span["end"])
        rest = F.substring(done["rest"], end - done["end"] + 1, F.lit(longest))
        return F.struct(end.alias("end"), rest.alias("rest"), F.concat(done["out"], between, mark).alias("out"))

    def add_part(done: Column, part: Column) -> Column:
        end = F.greatest(done["end"], F.array_max(F.transform(part, lambda s: s["end"])))
        piece = F.substring(done["rest"], F.lit(1), end - done["end"])
        out = F.aggregate(part, F.struct(done["end"].alias("end"), piece.alias("rest"), F.lit("").alias("out")), add)["out"]
        rest = F.substring(done["rest"], end - done["end"] + 1, F.lit(longest))
        return F.struct(end.alias("end"), rest.alias("rest"), F.concat(done["out"], F.array(out)).alias("out"))

    start = F.struct(F.lit(0).alias("end"), text.alias("rest"), F.array().cast("array<string>").alias("out"))
    replaced = F.aggregate(in_parts(spans), start, add_part, lambda done: F.concat(F.array_join(done["out"], ""), done["rest"]))
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def mask_spans(text: Column, spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are masked as one."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in kinds])
    return replace_spans(text, spans, lambda span: F.element_at(names, span["rank"] + 1))


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by known format, a digest of their spans, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    ranks = F.transform("personal_data", lambda s: s["rank"])
    counts = [count_of(ranks, rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS[:4])]
    known = joined_spans(F.filter("personal_data", lambda s: s["rank"] < 4), KINDS)
    return found.select(
        "doc_id", *counts, F.sha2(known.cast("binary"), 256).alias("base_sha256"), joined_spans(F.col("personal_data"), KINDS).alias("spans")
    )
