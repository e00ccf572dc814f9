"""Personal data in texts: mail and network addresses, card and phone numbers.

Strict patterns with checks (number of digits, check digit, ranges) find what
is certain.  Looser patterns propose more spans, overlapping ones too:
addresses written to escape machines, numbers with a digit mistyped or grouped
in other ways.  Boosted trees judge the proposals by their format and by the
characters and words around them.  They learn from the corpus itself, where
strict findings are the positive examples, mail addresses also as they would
be written to escape machines; the thresholds, one for addresses and one for
numbers, are set on documents that were left out of the training.

Everything is an expression over the text column.  Training needs only a table
of counts, with at most one row for each combination of features.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.expressions import let

# A match may begin where the last one ended or where no character that could belong to it comes before.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){7,}+",
}
AT_MOST_255 = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CONTEXT = r"(?i)(?:tel|phone|call|mobil|fon|fax|card|carte|karte|tarjeta|visa|mail|kontakt|contact)[^\n]{0,12}$"
CONTEXT_CHARS = 24
MARK = "\x01"

TREES = 20
LEARNING_RATE = 0.4
MIN_PRECISION = 0.97
MIN_EXAMPLES = 50
HELD_OUT = 5

SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches from left to right: place, value and the characters around; an array of ``SPAN``."""
    def placed(parts: Column) -> Column:
        ends = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.lit(0).alias("n"), F.array().cast("array<int>").alias("starts")),
                           lambda state, part: F.struct(
                               (state["at"] + F.length(part)).alias("at"), (state["n"] + 1).alias("n"),
                               F.when(state["n"] % 2 == 1, F.concat(state["starts"], F.array(state["at"])))
                               .otherwise(state["starts"]).alias("starts")), lambda state: state["starts"])
        return F.transform(ends, lambda start, i: let(F.get(parts, 2 * i + 1), lambda value: F.struct(
            start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"),
            F.right(F.get(parts, 2 * i), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.get(parts, 2 * i + 2), F.lit(1)).alias("after"))))

    return let(F.split(F.regexp_replace(text, F.lit(pattern), F.lit(f"{MARK}$0{MARK}")), MARK, -1), placed).cast(SPAN)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _certain(kind: str, value: Column) -> Column:
    """Whether a match of the strict pattern passes the checks of its kind."""
    if kind == "ip":
        return value.rlike(rf"^{AT_MOST_255}(?:\.{AT_MOST_255}){{3}}$")
    if kind == "card":
        return let(_digits(value), lambda d: F.length(d).between(13, 19) & F.call_function("luhn_check", d))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def strict_spans(text: Column) -> Column:
    """A struct with an array of certain spans for each kind."""
    none = F.array().cast(SPAN)
    return F.struct(*(F.when(text.contains("@") if kind == "email" else text.rlike("[0-9]"), F.filter(
        _matches(text, pattern), lambda span: _certain(kind, span["value"]))).otherwise(none).alias(kind)
        for kind, pattern in STRICT.items()))


# Feature: the values it takes.
LEVELS = {"generator": 2, "digits": 6, "plus": 2, "separator": 6, "before": 4, "after": 4, "context": 2}


def _features(generator: int, span: Column) -> Column:
    """The format and context of a proposal, each feature a small number below its ``LEVELS``."""
    def level(*conditions: Column) -> Column:
        return reduce(lambda rest, x: F.when(x[1], x[0]).otherwise(rest), reversed(list(enumerate(conditions))), F.lit(len(conditions)))

    value, last = span["value"], F.right(span["before"], F.lit(1))
    digits = F.length(_digits(value))
    return F.struct(
        F.lit(generator).alias("generator"),
        level(digits < 9, digits <= 12, digits <= 15, digits == 16, digits <= 19).alias("digits"),
        value.startswith("+").cast("int").alias("plus"),
        level(value.rlike("[@]"), value.rlike("^[0-9]+$"), value.rlike("^[0-9]+(?:[ -][0-9]+)+$"), value.rlike("^[0-9]+(?:[.][0-9]+)+$"),
              value.rlike(r"[(\[]at[)\]]") & ~value.rlike(r"\x20\.|\.\x20")).alias("separator"),
        level((last == "") | last.rlike(r"^\s"), last.rlike(r"^\p{L}"), last.rlike("^[=:\"'#/_-]")).alias("before"),
        level((span["after"] == "") | span["after"].rlike(r"^[\s.,;]"), span["after"].rlike(r"^\p{L}"), span["after"].rlike("^[\"'/_=-]")).alias("after"),
        span["before"].rlike(CONTEXT).cast("int").alias("context"))


def proposals(text: Column, strict: Column) -> Column:
    """Loose spans with their kind, their features and whether a certain span overlaps them."""
    certain = F.concat(*(strict[kind] for kind in STRICT))

    def judged(generator: int, spans: Column) -> Column:
        def kind(span: Column) -> Column:
            if generator == 0:
                return F.lit("email")
            return F.when(~span["value"].startswith("+") & (F.length(_digits(span["value"])) >= 13), "card").otherwise("phone")
        return F.transform(spans, lambda span: F.struct(
            kind(span).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), _features(generator, span).alias("features"),
            F.exists(certain, lambda c: (c["start"] < span["end"]) & (span["start"] < c["end"])).alias("known")))

    none = F.array().cast(SPAN)
    return F.concat(
        judged(0, F.when(text.rlike(r"@|[(\[]at[)\]]"), _matches(text, LOOSE["address"])).otherwise(none)),
        judged(1, F.when(text.rlike("[0-9]"), _matches(text, LOOSE["number"])).otherwise(none)))


Tree = list[tuple[dict[str, tuple[int, bool]], float]]
"""Leaves: conditions (feature is or is not a level) and the value added to the log odds."""


def boosted_trees(examples: list[tuple[dict[str, int], float, float]], trees: int = TREES) -> list[Tree]:
    """Trees of two levels that predict the log odds of a positive, from features with counts of positives and all."""
    odds, found = [0.0] * len(examples), []
    questions = [(name, value) for name, size in LEVELS.items() for value in range(size)]

    def split(rows: list[int], depth: int, path: dict) -> Tree:
        chances = {i: 1 / (1 + math.exp(-odds[i])) for i in rows}
        slope = {i: examples[i][1] - examples[i][2] * chances[i] for i in rows}
        curve = {i: examples[i][2] * chances[i] * (1 - chances[i]) for i in rows}
        value = lambda part: sum(slope[i] for i in part) / (sum(curve[i] for i in part) + 1)
        gain = lambda part: value(part) * sum(slope[i] for i in part)
        best, chosen = gain(rows) + 1e-6, None
        for name, level in questions if depth else []:
            sides = [i for i in rows if examples[i][0][name] == level], [i for i in rows if examples[i][0][name] != level]
            if all(sides) and (total := sum(map(gain, sides))) > best:
                best, chosen = total, (name, level, sides)
        if chosen is None:
            step = LEARNING_RATE * value(rows)
            leaves.append((rows, step))
            return [(path, step)]
        name, level, sides = chosen
        return [leaf for side, same in zip(sides, (True, False)) for leaf in split(side, depth - 1, path | {(name, level): same})]

    for _ in range(trees if examples else 0):
        leaves: list[tuple[list[int], float]] = []
        found.append(split(list(range(len(examples))), 2, {}))
        for rows, step in leaves:
            for i in rows:
                odds[i] += step
    return found


def log_odds(trees: list[Tree], features: dict[str, int]) -> float:
    return sum(step for tree in trees for path, step in tree
               if all((features[name] == level) == same for (name, level), same in path.items()))


# The level of "separator" for addresses without "@" whose dots do not look like the end of a sentence.
ESCAPED = 4


def _escaped(strict: Column) -> Column:
    """Features of the certain mail addresses, had they been written with ``(at)`` and ``(dot)``."""
    def rewritten(span: Column) -> Column:
        host = F.replace(F.substring_index(span["value"], "@", -1), F.lit("."), F.lit(" (dot) "))
        value = F.concat(F.substring_index(span["value"], "@", 1), F.lit(" (at) "), host)
        return let(F.struct(value.alias("value"), span["before"].alias("before"), span["after"].alias("after")), lambda s: _features(0, s))
    return F.transform(strict["email"], lambda span: F.struct(rewritten(span).alias("features"), F.lit(1).alias("known"), F.lit(1).alias("n")))


def accepted_formats(docs: DataFrame) -> list[dict[str, int]]:
    """The combinations of features for which a proposal is taken as personal data.

    Trees are trained on four fifths of the documents; the threshold on the log
    odds is, for addresses and for numbers, the lowest at which, in the rest,
    ``MIN_PRECISION`` of the proposals above it overlap a certain finding.  No
    combination is accepted where there are too few examples to tell.  Escaped
    addresses cannot overlap one, so they are no examples; certain addresses
    written in that way stand for them.
    """
    def examples(strict: Column, found: Column) -> Column:
        return F.concat(_escaped(strict), F.transform(found, lambda p: F.struct(
            p["features"].alias("features"), p["known"].cast("int").alias("known"),
            (p["known"] | (p["features"]["separator"] != ESCAPED)).cast("int").alias("n"))))

    found = docs.select((F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0).alias("held_out"), F.explode(
        let(_searched("text"), lambda t: let(strict_spans(t), lambda s: examples(s, proposals(t, s))))).alias("p"))
    counts = found.groupBy("held_out", "p.features").agg(F.sum("p.known").alias("known"), F.sum("p.n").alias("n")).collect()
    trees = boosted_trees([(r.features.asDict(), r.known, r.n) for r in counts if not r.held_out])
    thresholds = [math.inf] * LEVELS["generator"]
    for generator in range(len(thresholds)):
        known = total = 0
        for odds, positive, n in sorted(((log_odds(trees, r.features.asDict()), r.known, r.n) for r in counts
                                         if r.held_out and r.features.generator == generator), reverse=True):
            known, total = known + positive, total + n
            if total >= MIN_EXAMPLES and known >= MIN_PRECISION * total:
                thresholds[generator] = odds
    seen = {tuple(r.features) for r in counts}
    return [f for f in (dict(zip(LEVELS, values)) for values in product(*map(range, LEVELS.values())))
            if tuple(f.values()) in seen and log_odds(trees, f) >= thresholds[f["generator"]]]


def _searched(text: str) -> Column:
    """The text as it is searched: null as empty, and free of the character that marks matches."""
    return F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), MARK, "\x02")


def spans(text: Column, accepted: list[dict[str, int]]) -> Column:
    """``strict`` spans by kind and ``added`` ones, for a text."""
    code = lambda f: reduce(lambda sum_, name: sum_ * 8 + f[name], LEVELS, F.lit(0) if isinstance(f, Column) else 0)
    codes = [int(code(f)) for f in accepted]
    plain = "array<struct<kind:string,start:int,end:int>>"

    def added(t: Column, strict: Column) -> Column:
        if not codes:
            return F.array().cast(plain)
        chosen = F.filter(proposals(t, strict), lambda p: ~p["known"] & code(p["features"]).isin(codes))
        return F.transform(chosen, lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end"))).cast(plain)

    return let(text, lambda t: let(strict_spans(t), lambda strict: F.struct(
        F.struct(*(F.transform(strict[kind], lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).cast(plain).alias(kind) for kind in STRICT)).alias("strict"),
        added(t, strict).alias("added"))))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find(docs: DataFrame) -> DataFrame:
    """The spans of each row of ``docs``: ``doc_id``, counts and lists of ``kind:start:end``.

    Places count code points, the end is exclusive.  ``n_*`` and
    ``base_sha256`` cover the certain spans, ``spans`` the added ones too.  Null
    and empty texts have none; every row, repeated ones too, gives one row.
    """
    found = docs.select(F.col("doc_id").cast("long"), spans(_searched("text"), accepted_formats(docs)).alias("found"))
    strict = F.concat(*(F.col(f"found.strict.{kind}") for kind in STRICT))
    every = F.concat(*(F.array_sort(F.concat(f"found.strict.{kind}", F.filter("found.added", lambda s: s["kind"] == kind)))
                       for kind in STRICT))
    return found.select("doc_id", *(F.size(f"found.strict.{kind}").cast("long").alias(f"n_{kind}") for kind in STRICT),
                        F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(every).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind, such as ``[EMAIL]``; overlapping spans become one.

    Other columns stay, but ``n_chars`` follows the new text.
    """
    text = F.col("text").cast("string")

    def replaced(found: Column) -> Column:
        every = F.array_sort(F.transform(F.concat(*(found["strict"][kind] for kind in STRICT), found["added"]),
                                         lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(every, state, lambda done, s: F.when(s["start"] >= done["at"], F.struct(
            s["end"].alias("at"), F.concat(done["parts"], F.array(
                F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))).alias("parts")))
            .otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["parts"].alias("parts"))),
            lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))

    changed = F.when(text.rlike(r"[0-9@]|[(\[]at[)\]]"), let(spans(_searched("text"), accepted_formats(docs)), replaced)).otherwise(text)
    docs = docs.withColumn("text", changed)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents of the folder."""
    return find(spark.read.parquet(f"{tables_dir}/documents.parquet"))
