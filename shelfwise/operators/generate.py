"""New-product generation from users' rating history.

A completer is asked, per user, to invent a product that suits the user's
rated products; its reply marks the title, summary and description with
'@@@'. Replies are parsed into columns, checked against column limits and
appended to the generated-products table with fresh 12-character ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import sections, strip_ws
from .positions import with_positions
from .relational import enforce_lengths
from .sampling import draw_for_each

# Column limits of the generated-products table, in characters.
LIMITS = {"summary": 1024, "description": 2048}
ID_LENGTH = 12


def parse_concepts(replies: DataFrame) -> DataFrame:
    """Title, summary and description from each reply's '@@@' sections ('' when missing)."""
    title, summary, description = sections(F.col("reply"))
    return replies.select("user_id", "attempt", "created_at", title.alias("title"),
                          summary.alias("summary"), description.alias("description"))


def new_products(parsed: DataFrame, existing: DataFrame | None = None,
                 id_prefix: str = "G") -> tuple[DataFrame, DataFrame]:
    """(accepted new product rows, rejected rows with reason).

    Candidates are parsed replies with a non-empty title. A value over its
    column limit rejects the row (values are never cut). Accepted rows get
    ids of exactly 12 characters: ``id_prefix`` then a base-36 sequence
    number. Numbers go on after the highest one that ``existing`` (``productid``)
    holds with that prefix, so later runs repeat no id.
    """
    cands = parsed.filter(F.col("title") != "")
    accepted, rejected = enforce_lengths(cands, LIMITS)
    numbered = with_positions(accepted, ["created_at", "user_id", "attempt", "title",
                                         "summary", "description"], pos_col="_n")
    width = ID_LENGTH - len(id_prefix)
    used = 0
    if existing is not None:
        number = F.conv(F.substring("productid", len(id_prefix) + 1, width), 36, 10).cast("long")
        ours = F.col("productid").rlike(f"^{re.escape(id_prefix)}[0-9A-Z]{{{width}}}$")
        used = existing.where(ours).agg(F.coalesce(F.max(number) + 1, F.lit(0))).first()[0]
    pid = F.concat(F.lit(id_prefix), F.lpad(F.upper(F.conv((F.col("_n") + used).cast("string"), 10, 36)),
                                             width, "0"))
    rows = numbered.select(pid.alias("productid"), "user_id", "created_at", "title", "summary",
                           "description", F.lit(None).cast("string").alias("image_url"))
    return rows, rejected


def _rated_line(c: Column) -> Column:
    """One rated product as stars, name and text, with tabs between."""
    def flat(value: Column) -> Column:
        return F.regexp_replace(F.coalesce(value, F.lit("")), r"\s+", " ")

    return F.concat_ws("\t", F.coalesce(c["rating"].cast("string"), F.lit("?")), flat(c["title"]),
                       flat(F.coalesce(c["summary"], c["description"])))


def drawn_domains(users: DataFrame, domains: DataFrame, k: int, seed: int) -> DataFrame:
    """Per ``user_id``, up to ``k`` distinct values of ``domain``, drawn for each user and reproducible for ``seed``."""
    named = domains.select(strip_ws(F.col("domain")).alias("domain")).where("domain <> ''")
    drawn = draw_for_each(users, "user_id", named, "domain", k, seed)
    picked = drawn.groupBy("user_id").agg(F.array_join(F.sort_array(F.collect_list("domain")), ", ").alias("domains"))
    return users.select("user_id").join(picked, "user_id", "left").select("user_id", F.coalesce("domains", F.lit("")).alias("domains"))


def concept_prompts(history_sample: DataFrame, domains: DataFrame, k_domains: int = 4,
                    seed: int = 0) -> DataFrame:
    """One prompt per user from the user's sampled history and randomly drawn domains.

    ``domains`` has a column ``domain``, for instance the catalogue's categories.
    The sample is bounded (a few rows per user), so gathering it per user is safe.
    """
    per_user = history_sample.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct(
        "rank", "title", "rating", "summary", "description"))).alias("_h"))
    lines = F.array_join(F.transform(F.col("_h"), _rated_line), "\n")
    per_user = per_user.join(drawn_domains(per_user, domains, k_domains, seed), "user_id")
    prompt = F.concat(
        F.lit("A shop wants to add one article that a certain customer would love and cannot buy yet. It belongs to one of "
              "these departments: "), F.col("domains"),
        F.lit(".\n\nThe customer's ratings, one per line (stars, article, about it):\n"), lines,
        F.lit(f"\n\nReply with exactly three parts. Put @@@ before each: the article's name; a teaser of up to {LIMITS['summary']} "
              f"characters; the text for its page, of up to {LIMITS['description']} characters."))
    return per_user.select("user_id", prompt.alias("prompt"), "domains")


REPLY_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()),
                             T.StructField("attempt", T.IntegerType()),
                             T.StructField("reply", T.StringType()),
                             T.StructField("created_at", T.TimestampType())])


def generate_concepts(prompts: DataFrame, completer: Callable[[pd.Series], pd.Series],
                      attempts: int = 1, batch_size: int = 5) -> DataFrame:
    """Ask the completer ``attempts`` times per user prompt; one reply row per call.

    A failed batch yields empty replies, which parse to no candidate.
    """
    calls = prompts.select("user_id", "prompt", F.explode(
        F.sequence(F.lit(1), F.lit(attempts))).alias("attempt"))

    def call(batches):
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start:start + batch_size]
                try:
                    replies = list(completer(part["prompt"].reset_index(drop=True)))
                except Exception:
                    replies = [""] * len(part)
                yield pd.DataFrame({
                    "user_id": part["user_id"].to_numpy(),
                    "attempt": part["attempt"].astype("int32").to_numpy(),
                    "reply": [r if r is not None else "" for r in replies],
                    "created_at": pd.Timestamp.now(tz="UTC").tz_localize(None)})

    return calls.mapInPandas(call, REPLY_SCHEMA)


def echo_concept_completer(prompts: pd.Series) -> pd.Series:
    """Offline completer: builds a three-section reply from the prompt's first history item."""
    out = []
    for text in prompts:
        rated = [line.split("\t") for line in str(text).split("\n") if "\t" in line]
        first = rated[0][1].strip() if rated else ""
        name = f"New {first}".strip() if first else "New Game"
        out.append(f"@@@ {name}\n@@@ A fresh take on {first or 'play'}.\n"
                   f"@@@ Ages 8+, 2-4 players.")
    return pd.Series(out, dtype=object)
