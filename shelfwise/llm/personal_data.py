"""Finds personal data: by fixed formats, and by contexts learned from what those find.

Emails, IP addresses, payment cards and phone numbers have formats that can be
checked. They seed a bootstrapped extraction of identifiers that follow no such
format. The words before identifiers and the shapes of identifiers are the nodes
of a graph, and identifiers link them. Where a word introduces known identifiers,
those of a new shape become known too; they then vouch for their shape after other
words, and these words for further shapes, until nothing new is found.

Only DataFrame expressions are used. The regular expressions give nothing back
once matched, so long runs of digits or letters take linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

#: Per kind, in the order of results: its format, what a text must hold for it, and the check of a match ``value``.
KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "true"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
           r"forall(split(value, '[.]'), part -> part rlike '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$')"),
    "card": (r"[0-9](?:[\x20-]?+[0-9])++", r"[0-9][\x20-]?[0-9]", "length(digits) between 13 and 19 and luhn_check(digits)"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", "length(digits) between 9 and 15"),
}

#: Words and codes with at least five digits, and account numbers in groups of four: what contexts are tried on.
IDENTIFIER = (r"(?<![A-Za-z0-9._/+@-])(?:[A-Z]{2}[0-9]{2}(?:\x20[A-Z0-9]{4}(?![A-Za-z0-9])){2,7}+(?:\x20[0-9]{1,3}(?![A-Za-z0-9]))?+"
              r"|[A-Za-z._/+@-]*+(?:[0-9][A-Za-z._/+@-]*+){5,}+)")

#: Unknown identifiers become known by so many different known ones at least, which are this share of both together.
SUPPORT, SHARE = 3, 0.25

#: Least share of known identifiers after a word in one shape; for new ones, the mean share that their
#: word and their shape would have with them.
CONFIDENCE = 0.6

#: Characters between words.
WHITE = " \t\n\v\f\r"

_SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


def matches(text: str, kind: str, pattern: str, needed: str) -> Column:
    """All leftmost matches of a pattern in column ``text``: kind, start, end, value and the word before.

    Positions count code points. They are running sums over the gaps between
    matches and the matches. A string gathers the sums, as it is cheaper to
    extend than an array.
    """
    pattern, needed = (p.replace("\\", "\\\\").replace("'", "\\'") for p in (pattern, needed))
    return F.expr(f"""
        if({text} rlike '{needed}', transform(
            array(zip_with(split({text}, '{pattern}', -1), regexp_extract_all({text}, '{pattern}', 0),
                           (gap, value) -> named_struct('gap', gap, 'value', value))),
            parts -> filter(zip_with(parts, split(aggregate(parts, named_struct('at', 0, 'starts', ''),
                (sum, x) -> named_struct('at', sum.at + length(x.gap) + coalesce(length(x.value), 0),
                                         'starts', concat(sum.starts, sum.at + length(x.gap), ' ')),
                sum -> rtrim(sum.starts)), ' '),
                (x, start) -> named_struct(
                    'kind', '{kind}', 'start', int(start), 'end', int(start) + length(x.value), 'value', x.value,
                    'before', lower(substring_index(translate(
                        trim(trailing '{WHITE}' from x.gap), '{WHITE}', repeat(' ', {len(WHITE)})), ' ', -1)))),
                x -> x.value is not null))[0], cast(array() as {_SPANS}))""")


def find_formats(docs: DataFrame) -> DataFrame:
    """Add ``base``, the checked spans of all kinds by kind and start, and ``others``, all identifier-like spans."""
    parts = []
    for kind, (pattern, needed, check) in KINDS.items():
        name = f"_{kind}"
        docs = docs.withColumn(name, matches("text", kind, pattern, needed))
        check = check.replace("digits", "regexp_replace(value, '[^0-9]', '')").replace("value", "span.value")
        parts.append(f"filter({name}, span -> {check})")
    docs = docs.withColumn("base", F.expr(f"concat({', '.join(parts)})")).drop(*[f"_{kind}" for kind in KINDS])
    return docs.withColumn("others", matches("text", "id", IDENTIFIER, "[0-9]")).withColumn("others", F.expr("""
        filter(others, span -> not exists(base, known -> known.start < span.end and span.start < known.end))"""))


def _shape(span: str) -> Column:
    """An identifier's shape: runs of digits and letters by their kind."""
    return F.expr(f"regexp_replace(regexp_replace({span}.value, '[A-Za-z]+', 'a'), '[0-9]+', '0')")


def trusted_patterns(found: DataFrame) -> DataFrame:
    """Pairs (``before``, ``shape``) that mark personal data, from rows with ``base`` and ``others``.

    A pair is trusted if most of its own identifiers are known. It also is if
    enough known ones share its word or its shape, and few unknown ones do.
    A shape that is common after other words, like that of plain numbers, thus stays unknown.
    Formats don't vouch for a shape: what has it and is unknown has failed their check.
    Each identifier counts once in a pair.
    """
    spans = found.select(F.explode(F.concat("base", "others")).alias("span"))
    values = spans.groupBy(F.col("span.before").alias("before"), _shape("span").alias("shape"), F.col("span.value").alias("value")).agg(
        F.max((F.col("span.kind") != "id").cast("long")).alias("known"))
    pairs = reliable_checkpoint(values.groupBy("before", "shape").agg(
        F.sum("known").alias("known"), F.sum(1 - F.col("known")).alias("new"), F.count("*").alias("size")).withColumn(
        "trusted", F.expr(f"known >= {SUPPORT} and known >= {CONFIDENCE} * size")))
    count = pairs.where("trusted").count()
    while True:  # what is trusted stays so, and there are only so many pairs
        words = pairs.groupBy("before").agg(
            F.sum(F.expr("if(trusted, size, known)")).alias("word_known"), F.sum("size").alias("word_size"))
        shapes = pairs.groupBy("shape").agg(
            F.sum(F.expr("if(trusted, new, 0)")).alias("shape_known"), F.sum("new").alias("shape_size"))
        judged = pairs.join(words, "before").join(shapes, "shape").withColumn("support", F.expr("word_known + shape_known"))
        pairs = reliable_checkpoint(judged.select("before", "shape", "known", "new", "size", F.expr(f"""
                trusted or new > 0 and support >= {SUPPORT} and support >= {SHARE} * (support + new) and
                (word_known + new) / word_size + (shape_known + new) / shape_size >= 2 * {CONFIDENCE}""").alias("trusted")))
        before, count = count, pairs.where("trusted").count()
        if count == before:
            return pairs.where("trusted").select("before", "shape")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text_digest, base, spans) for all documents (``doc_id``, ``text``).

    ``base`` holds the spans found by format, ``spans`` also those found by context
    (kind ``id``), each with kind, start, end, value and the word before. A null
    text has none. Equal texts have the same spans, so rows are told apart by digest.
    """
    found = find_formats(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    found = reliable_checkpoint(found.withColumn("text_digest", F.md5("text")).drop("text"))
    unknown = found.select("text_digest", F.explode("others").alias("span")).distinct()
    added = unknown.select("*", "span.before", _shape("span").alias("shape")).join(trusted_patterns(found), ["before", "shape"]).groupBy(
        "text_digest").agg(F.array_sort(F.collect_list("span"), lambda a, b: a.start - b.start).alias("added"))
    return found.join(added, "text_digest", "left").select(
        "doc_id", "text_digest", "base", F.concat("base", F.coalesce("added", F.array().cast(_SPANS))).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each found span in ``text`` replaced by its kind in brackets; all columns stay."""
    found = find_personal_data(docs).where("size(spans) > 0").groupBy("text_digest").agg(F.first("spans").alias("_spans"))
    found = found.select(F.col("text_digest").alias("_digest"), F.array_sort(
        "_spans", lambda a, b: F.when(a.start == b.start, b.end - a.end).otherwise(a.start - b.start)).alias("_spans"))
    clean = F.expr("""
        aggregate(_spans, named_struct('at', 0, 'out', ''), (sum, x) -> if(x.start < sum.at, sum, named_struct(
            'at', x.end, 'out', concat(sum.out, substring(text, sum.at + 1, x.start - sum.at), '[', x.kind, ']'))),
            sum -> concat(sum.out, substring(text, sum.at + 1)))""")
    return docs.join(found, F.md5("text") == F.col("_digest"), "left").withColumn(
        "text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean)).select(docs.columns)
