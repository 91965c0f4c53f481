"""Finds listed phrases in texts that disguise them with look-alike characters.

Texts and phrases are brought to one form in which disguises are undone. Phrases are then
found by joining on their first word, so the time hardly depends on how many there are.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Signs, digits and Cyrillic letters read as the Latin letters that they look like.
LOOK_ALIKES = {"0": "o", "1": "i", "l": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t",
               "а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x"}

#: Characters without width: soft hyphen, zero-width spaces and joiners, word joiner, byte order mark.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"


def _letters() -> dict[str, str]:
    """Each character that folding changes, mapped to what it becomes: accents go, then look-alikes are replaced."""
    found = dict(LOOK_ALIKES)
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        if not 0xD800 <= ord(char) < 0xE000:
            plain = "".join(c for c in unicodedata.normalize("NFD", char) if not unicodedata.category(c).startswith("M"))
            if len(plain) == 1 and plain != char:
                found[char] = LOOK_ALIKES.get(plain, plain)
    return found


def folded(text: Column) -> Column:
    """``text`` in lower case, without accents and invisible characters, and with look-alikes replaced.

    Korean syllables are kept whole.
    """
    wide = "".join(map(chr, range(0xFF01, 0xFF5F)))
    narrow = "".join(map(chr, range(0x21, 0x7F)))
    letters = _letters()
    lowered = F.lower(F.translate(text, wide, narrow))
    same = F.translate(lowered, "".join(letters) + INVISIBLE, "".join(letters.values()))  # what has no counterpart is dropped
    return F.regexp_replace(same, r"\p{M}+", "")


def folded_words(text: Column) -> Column:
    """Runs of letters and digits of the folded text."""
    return F.array_remove(F.split(folded(text), r"[^\p{L}\p{Nd}]+"), "")


def flag_disguised(texts: DataFrame, key: str, columns: list[str], phrases: DataFrame) -> DataFrame:
    """Rows of ``texts`` with the ``phrases`` (``phrase``) found in any of ``columns``.

    A phrase is found where its words stand side by side as whole words of one column. Returns ``key``, flagged and
    matched: the phrases as given, distinct and sorted. Nulls and phrases without words never match.
    """
    wanted = phrases.select("phrase", folded_words(F.col("phrase")).alias("_words")).where("size(_words) > 0").withColumn(
        "_first", F.col("_words")[0])
    longest = wanted.agg(F.coalesce(F.max(F.size("_words")), F.lit(1))).first()[0]
    fields = texts.select(key, F.explode(F.array(*columns)).alias("_text")).where("_text is not null")
    places = fields.select(key, folded_words(F.col("_text")).alias("_all")).where("size(_all) > 0").select(
        key, "_all", F.explode(F.expr("sequence(1, size(_all))")).alias("_at")).select(
        key, F.col("_all")[F.col("_at") - 1].alias("_first"), F.slice("_all", F.col("_at"), longest).alias("_next"))
    found = places.join(wanted, "_first").where("slice(_next, 1, size(_words)) = _words").groupBy(key).agg(
        F.sort_array(F.collect_set("phrase")).alias("matched"))
    matched = F.coalesce("matched", F.array().cast("array<string>"))
    return texts.select(key).join(found, key, "left").select(key, (F.size(matched) > 0).alias("flagged"), matched.alias("matched"))
