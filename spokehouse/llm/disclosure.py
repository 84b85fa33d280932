"""Personal data in texts, and the words that give it away, in DataFrame functions only.

Emails, addresses, card and phone numbers are found by their form. Removing them is not enough if the
words around them still tell whose they are: a name that stands next to one phone number in text after
text reveals the number. How much a term reveals is measured by information theory. An entity carries
-log2 p(entity) bits; a term that comes with it gives away log2 p(entity, term) / (p(entity) p(term)) of them,
with all probabilities taken from the corpus. Terms that give away too large a share are removed, or
replaced by the kind of thing they are, wherever they stand beside the entity.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from spokehouse.session import new_run_folder

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and the look-behinds keep matching linear in the text. Each pattern matches
# what its plain form (in the comment) does from left to right.
_MAILBOX = "A-Za-z0-9._%+-"
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": rf"(?:\G|(?<![{_MAILBOX}]))[{_MAILBOX}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ where it has 13 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character that every match of a kind has; texts without it are not searched.
SIGNS = {"email": "@", "ip": ".", "phone": "+"}
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
TERM = r"[\p{L}\p{N}]+"
# A word, or personal data as one piece, so that its words are not taken for terms.
PIECE = "|".join([*PATTERNS.values(), TERM])
BESIDE = 6  # words on either side of an entity that may give it away
GROUP = 128


def running_totals(sizes: Column) -> Column:
    """What comes before each element of an array of numbers: the sum of all earlier ones.

    Spark copies an array to append to it, so sums are taken in groups of ``GROUP``, which keeps
    the copies short in arrays of any length.
    """
    def totals(values: Column) -> Column:
        start = F.array(F.lit(0))
        return F.aggregate(values, start, lambda found, x: F.concat(found, F.array(F.element_at(found, -1) + x)))

    numbers = F.sequence(F.lit(0), F.greatest(F.floor((F.size(sizes) - 1) / GROUP), F.lit(0)).cast("int"))
    groups = F.transform(numbers, lambda n: F.slice(sizes, n * GROUP + 1, GROUP))
    within = F.transform(groups, totals)
    before = totals(F.transform(within, lambda sums: F.element_at(sums, -1)))
    shifted = F.zip_with(within, F.slice(before, 1, F.size(within)), lambda sums, base: F.transform(
        F.slice(sums, 1, F.size(sums) - 1), lambda x: x + base))
    return F.when(F.size(sizes) > 0, F.flatten(shifted)).otherwise(F.array().cast("array<int>"))


def matches(text: Column, pattern: str) -> Column:
    """What a pattern matches in a text, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def locate(rows: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Turn each column of matches in ``text`` into an array of (start, end, value, before, after).

    Places are in characters. ``before`` and ``after`` are the texts up to the matches on either side. Without
    matches the array is NULL. The steps are columns of their own, because an expression inside a
    lambda is computed for every element.
    """
    names, others = list(patterns), [c for c in rows.columns if c not in patterns]
    parts = rows.select("*", *[F.when(F.size(name) > 0, F.split("text", patterns[name], -1)).alias(f"{name}_parts")
                               for name in names])
    sized = parts.select("*", *[F.zip_with(F.slice(f"{name}_parts", 1, F.size(name)), name, lambda part, value: (
        F.length(part) + F.length(value))).alias(f"{name}_sizes") for name in names])
    summed = sized.select("*", *[F.when(F.size(name) > 0, running_totals(F.col(f"{name}_sizes"))).alias(f"{name}_totals")
                                 for name in names])

    def span(s: Column) -> Column:
        start = s["total"] + F.length(s["before"])
        return F.struct(start.alias("start"), (start + F.length(s["value"])).alias("end"), s["value"].alias("value"),
                        s["before"].alias("before"), s["after"].alias("after"))

    return summed.select(*others, *[F.transform(F.arrays_zip(
        F.col(f"{name}_totals").alias("total"), F.col(name).alias("value"),
        F.slice(f"{name}_parts", 1, F.size(name)).alias("before"), F.slice(f"{name}_parts", 2, F.size(name)).alias("after")),
        span).alias(name) for name in names])


def luhn(number: Column) -> Column:
    """Whether the digits of a number, spaces and hyphens left out, pass the Luhn check."""
    digits = F.split(F.reverse(F.regexp_replace(number, r"[\x20-]", "")), "")
    added = F.transform(digits, lambda d, at: F.when(at % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(added, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0


def digit_count(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


SOUND = {"email": lambda value: F.lit(True), "ip": lambda value: value.rlike(IP_PARTS), "card": luhn,
         "phone": lambda value: digit_count(value).between(9, 15)}


def sound_matches(kind: str, array_type: DataType) -> Column:
    """The matches of a kind that hold up to its check; an empty array if there are none."""
    sound = F.filter(kind, lambda s: SOUND[kind](s["value"]))
    return F.coalesce(sound, F.array().cast(array_type)).alias(kind)


def as_spans(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def as_mentions(kind: str) -> Column:
    """Entities as they are written most plainly, with the terms beside them."""
    def entity(value: Column) -> Column:
        plain = F.lower(value) if kind in ("email", "ip") else F.regexp_replace(value, "[^0-9]", "")
        return F.concat(F.lit(kind + ":"), plain)

    return F.transform(kind, lambda s: F.struct(entity(s["value"]).alias("entity"), neighbours(s).alias("terms")))


def terms_of(text: Column) -> Column:
    """The terms of a text, in lower case; the parts beside the first and the last may be empty."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def neighbours(span: Column) -> Column:
    """The terms near a match, at most ``BESIDE`` words away."""
    def spaced(text: Column) -> Column:
        return F.translate(text, "\t\n\x0b\f\r", "     ")

    near = F.concat_ws(" ", F.substring_index(spaced(span["before"]), " ", -BESIDE - 1),
                       F.substring_index(spaced(span["after"]), " ", BESIDE + 1))
    return F.filter(F.array_distinct(terms_of(near)), lambda term: F.length(term) > 2)


def find_entities(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, spans, mentions) of every row.

    ``spans`` is an array of (kind, start, end) by kind, then place; ``mentions`` are the same matches as
    (entity, terms).
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    searched = rows.select("*", *[
        (F.when(F.contains("text", F.lit(SIGNS[kind])), matches(F.col("text"), PATTERNS[kind])) if kind in SIGNS
         else matches(F.col("text"), PATTERNS[kind])).alias(kind) for kind in KINDS])
    placed = locate(searched.withColumn("text_key", F.xxhash64("text")), PATTERNS)
    sound = placed.select("doc_id", "text_key", *[sound_matches(kind, placed.schema[kind].dataType) for kind in KINDS])
    spans, mentions = [as_spans(kind) for kind in KINDS], [as_mentions(kind) for kind in KINDS]
    return sound.select("doc_id", "text_key", F.concat(*spans).alias("spans"), F.concat(*mentions).alias("mentions"))


def revealing_terms(docs: DataFrame, found: DataFrame, folder: str, min_texts: int, bits_left: float) -> DataFrame:
    """(text_key, terms): the terms that give away an entity of a text.

    All counts are of different texts, so copies of one text are no evidence. A term reveals an entity if
    it stands beside it in ``min_texts`` texts or more, and if a reader who knows the term lacks no more than
    ``bits_left`` bits of the entity: its information, -log2 p(entity), less what both have in common.
    """
    mentions = found.select("text_key", F.explode("mentions").alias("m")).select("text_key", "m.entity", "m.terms")
    beside = mentions.select("text_key", "entity", F.explode("terms").alias("term")).distinct()
    joint = beside.groupBy("entity", "term").agg(F.count("*").alias("both")).where(F.col("both") >= min_texts)
    joint.write.parquet(f"{folder}/joint")
    joint = docs.sparkSession.read.parquet(f"{folder}/joint")
    # Texts are counted over the whole corpus, for the terms in question only.
    used = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), F.explode(terms_of(F.col("text"))).alias("term"))
    per_term = used.join(joint.select("term").distinct(), "term", "left_semi").distinct().groupBy("term").agg(
        F.count("*").alias("with_term"))
    texts = found.select("text_key").distinct().agg(F.count("*").cast("double")).scalar()
    per_entity = mentions.select("text_key", "entity").distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))
    information = -F.log2(F.col("with_entity") / texts)
    shared = F.log2(F.col("both") * texts / (F.col("with_entity") * F.col("with_term")))
    telling = joint.join(per_term, "term").join(per_entity, "entity").where(information - shared <= bits_left)
    return mentions.select("text_key", "entity").distinct().join(telling.select("entity", "term"), "entity").groupBy(
        "text_key").agg(F.collect_set("term").alias("terms"))


def find_personal_data(docs: DataFrame, min_texts: int = 3, bits_left: float = 0.5) -> DataFrame:
    """(doc_id, text_key, spans) of every row: personal data, and terms that reveal it.

    ``spans`` is an array of (kind, start, end) in characters, the end exclusive, by kind (email, ip, card,
    phone, term), then place. Terms are reported wherever they occur in a text with the entity that they
    reveal, outside of what looks like personal data. ``text_key`` is a hash of the text. NULL texts count as empty and have
    no spans. Rows that share an id or a text are searched one by one. Other columns are not used.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "personal")
    find_entities(docs).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    revealing_terms(docs, found, folder, min_texts, bits_left).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")

    texts = docs.select("text", F.xxhash64("text").alias("text_key")).join(terms, "text_key").dropDuplicates(["text_key"])
    words = locate(texts.withColumn("words", matches(F.col("text"), PIECE)), {"words": PIECE})
    hidden = words.select("text_key", F.filter("words", lambda s: F.array_contains("terms", F.lower(s["value"]))).alias("words"))
    with_data = found.where(F.size("spans") > 0).join(hidden, "text_key", "left")
    extra = F.transform("words", lambda w: F.struct(F.lit("term").alias("kind"), w["start"].alias("start"), w["end"].alias("end")))
    both = F.when(F.col("words").isNull(), F.col("spans")).otherwise(F.concat("spans", extra))
    return with_data.select("doc_id", "text_key", both.alias("spans")).unionByName(
        found.where(F.size("spans") == 0).select("doc_id", "text_key", "spans"))


def sanitised(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` with personal data taken out of ``text``; all other columns stay.

    ``found`` is the result of ``find_personal_data``. Personal data become a mark of their kind, such as
    ``<EMAIL>``. Terms become ``<NUMBER>`` if they hold a digit and ``<NAME>`` if they begin with a capital; others are
    removed.
    """
    spans = found.where(F.size("spans") > 0).select(F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
    rows = docs.join(spans.dropDuplicates(["_key"]), F.xxhash64(docs["text"]) == F.col("_key"), "left")

    def general(kind: Column, value: Column) -> Column:
        term = F.when(value.rlike(r"\p{N}"), "<NUMBER>").when(value.rlike(r"^\p{Lu}"), "<NAME>").otherwise("")
        return F.when(kind == "term", term).otherwise(F.concat(F.lit("<"), F.upper(kind), F.lit(">")))

    def replaced(done: Column, span: Column) -> Column:
        size = F.least(span["end"], done["at"]) - span["start"]  # the rest belongs to a later, overlapping span
        value = F.substring(done["text"], span["start"] + 1, size)
        return F.struct(F.overlay(done["text"], general(span["kind"], value), span["start"] + 1, size).alias("text"),
                        span["start"].alias("at"))

    from_the_end = F.reverse(F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"], s["end"], s["kind"]))))
    text = F.aggregate(from_the_end, F.struct(docs["text"].alias("text"), F.length(docs["text"]).alias("at")), replaced)["text"]
    return rows.select(*[F.when(F.col("_spans").isNull(), docs[name]).otherwise(text).alias(name) if name == "text"
                         else docs[name] for name in docs.columns])
