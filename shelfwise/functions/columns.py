"""Column functions shared by the jobs.

All of them are built from Spark SQL functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end, by Unicode's white-space property.
_EDGE_WS = r"(?U)^\s+|\s+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line ends, Unicode spaces)."""
    return F.regexp_replace(col_(c), _EDGE_WS, "")


def is_blank(c) -> Column:
    """True for null text and text that is empty after stripping white space."""
    c = col_(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def round8(c) -> Column:
    """Round half-up to 8 decimals, the precision every score is stored with."""
    return F.round(col_(c), 8)


def clamp01(c) -> Column:
    """Clamp to [0, 1]."""
    return F.least(F.greatest(col_(c), F.lit(0.0)), F.lit(1.0))


def softmax3(a, b, c) -> tuple[Column, Column, Column]:
    """Softmax of three logits, shifted by their maximum for numerical safety."""
    a, b, c = col_(a), col_(b), col_(c)
    m = F.greatest(a, b, c)
    ea, eb, ec = F.exp(a - m), F.exp(b - m), F.exp(c - m)
    total = ea + eb + ec
    return ea / total, eb / total, ec / total


def combined_score(sim, trust) -> Column:
    """Similarity plus trust score, a missing trust score counting as 0, 8 decimals."""
    return round8(col_(sim) + F.coalesce(col_(trust), F.lit(0.0)))


def contains_any(text, phrases: list[str]) -> Column:
    """Sorted phrases of a short list found in the lower-cased text (empty when none)."""
    low = F.lower(col_(text))
    arr = F.array(*[F.lit(p) for p in phrases]) if phrases else F.array().cast("array<string>")
    return F.array_sort(F.filter(arr, lambda p: F.coalesce(F.contains(low, p), F.lit(False))))


def sentiment_from_logits(neg, neu, pos) -> Column:
    """Sentiment in [-1, 1]: -p_neg + 0.5*p_neu + p_pos of the softmax, 8 decimals."""
    p_neg, p_neu, p_pos = softmax3(neg, neu, pos)
    return round8(-p_neg + F.lit(0.5) * p_neu + p_pos)


def review_document(title, text) -> Column:
    """Text scored for a review: title, a blank line, then the body; null parts empty."""
    return F.concat(F.coalesce(col_(title), F.lit("")), F.lit("\n\n"),
                    F.coalesce(col_(text), F.lit("")))


def main_image(image) -> Column:
    """Main image URL of a JSON image list: the first image's hi_res, else its large URL.

    Only strings count as URLs; with neither the result is null. Null stays
    null. Text that is not a JSON array with an object first (bare URLs,
    '[]', broken JSON, JSON followed by other text) stays exactly as it was.
    """
    image = col_(image)
    # parsers stop after the first value; inside both kinds of brackets any further text shows
    parsed = F.try_parse_json(F.concat(F.lit('{"list":'), image, F.lit("}")))
    alone = F.json_array_length(F.concat(F.lit("["), image, F.lit("]"))) == 1

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))

    def text(path: str) -> Column:
        return F.when(kind(path) == "STRING", F.try_variant_get(parsed, path, "string"))

    is_list_with_object = alone & kind("$.list[0]").startswith("OBJECT")
    return F.when(F.coalesce(is_list_with_object, F.lit(False)), F.coalesce(
        text("$.list[0].hi_res"), text("$.list[0].large"))).otherwise(image)


def url_extension(url, default: str = ".png") -> Column:
    """File extension of the last path segment of a URL, dot included, else ``default``.

    Query and fragment are not part of the path. A segment whose only dot is
    its first character has no extension.
    """
    path = F.regexp_extract(col_(url), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    segment = F.regexp_extract(path, r"([^/]*)$", 1)
    has_ext = F.instr(F.substring(segment, 2, 1 << 30), ".") > 0
    return F.when(has_ext, F.regexp_extract(segment, r"(\.[^.]*)$", 1)).otherwise(F.lit(default))


# Emoji code points that lead summary sentences, as the display splits them.
EMOJI_RANGES = [
    ("1F300", "1F64F"), ("1F680", "1F6FF"), ("1F900", "1F9FF"),
    ("2600", "26FF"), ("2700", "27BF"), ("200D", "200D"), ("FE0F", "FE0F"),
]
# Gender and similar signs dropped before splitting.
DROPPED_SIGNS = ["2640", "2642", "26A7"]


def _emoji_class() -> str:
    return "".join(f"\\x{{{a}}}-\\x{{{b}}}" if a != b else f"\\x{{{a}}}" for a, b in EMOJI_RANGES)


def emoji_segments(text) -> Column:
    """Array of display sentences: each emoji run with the text up to the next run.

    Text before the first run is a segment of its own; segments are stripped
    of white space and blank ones are dropped.
    """
    cls = _emoji_class()
    signs = "".join(f"\\x{{{s}}}" for s in DROPPED_SIGNS)
    cleaned = F.regexp_replace(col_(text), f"[{signs}]", "")
    raw = F.regexp_extract_all(cleaned, F.lit(f"([{cls}]+[^{cls}]*|[^{cls}]+)"), 1)
    stripped = F.transform(raw, lambda s: strip_ws(s))
    return F.filter(stripped, lambda s: s != F.lit(""))


def sections(text, marker: str = "@@@", count: int = 3) -> list[Column]:
    """The first ``count`` marker-led sections of a reply, stripped; missing ones are ''.

    Text before the first marker is ignored.
    """
    parts = F.split(F.coalesce(col_(text), F.lit("")), F.lit(marker), -1)
    return [F.coalesce(strip_ws(F.get(parts, i)), F.lit("")) for i in range(1, count + 1)]


def histogram_quantile(cumulative: list[Column], bounds: list[float], q: float,
                       inf_value: float) -> Column:
    """Quantile from cumulative bucket counts, interpolated linearly inside a bucket.

    ``cumulative[i]`` counts observations <= ``bounds[i]``; the last entry is
    the +Inf bucket (total count). The first bucket reaching rank q*n gives
    lower + (upper - lower) * (rank - below) / in_bucket; the +Inf bucket gives
    ``inf_value``.
    """
    total = cumulative[-1]
    rank = F.lit(q) * total
    expr = F.lit(inf_value)
    for i in reversed(range(len(bounds))):
        lower = 0.0 if i == 0 else bounds[i - 1]
        below = F.lit(0) if i == 0 else cumulative[i - 1]
        in_bucket = cumulative[i] - below
        value = F.lit(lower) + F.lit(bounds[i] - lower) * (rank - below) / in_bucket
        expr = F.when(cumulative[i] >= rank, value).otherwise(expr)
    return F.when(total > 0, expr)


def null_mask(columns: list[str]) -> Column:
    """Bit mask of which columns are null, so fingerprints tell (a, null) from (null, a)."""
    mask = F.lit(0)
    for i, c in enumerate(columns):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return mask


def row_fingerprint(columns: list[str]) -> list[Column]:
    """Two independent hashes plus a null mask identifying a row's values.

    Used to find exact repeated rows without shuffling wide text columns:
    a repeat has the same key columns and the same fingerprint.
    """
    return [F.xxhash64(*[F.col(c) for c in columns]).alias("_fp1"),
            F.xxhash64(*[F.col(c) for c in reversed(columns)]).alias("_fp2"),
            null_mask(columns).alias("_fp_nulls")]
