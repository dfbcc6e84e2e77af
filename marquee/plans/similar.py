"""Near-duplicate registered names: case, spacing and small spelling variants of one title.

Names are compared on their normalised form (edge white space trimmed, fully
case-folded) by the Jaccard similarity of their sets of 3-character
substrings.  Comparing every pair is quadratic, so only forms that share two of
their rarest grams are compared: similar sets have so many grams in common that
two of those must stand among the first few of either set, in any fixed order of
grams.  No pair at the threshold is missed, and ordering by rarity keeps apart
the many titles that only share common grams.

Names sharing one normalised form are identical for this measure; they are
paired directly, and the search works on distinct forms only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import casefold, strip_unicode
from marquee.sources.files import read_table
from marquee.workspace import materialize

GRAM = 3


def gram_set(form) -> F.Column:
    """Distinct 3-character substrings of ``form``, or the whole form when it is shorter."""
    n = F.char_length(form)
    starts = F.sequence(F.lit(1), F.greatest(n - GRAM + 1, F.lit(1)))
    grams = F.array_distinct(F.transform(starts, lambda i: F.substring(form, i, GRAM)))
    return F.when(n < GRAM, F.array(form)).otherwise(grams)


def jaccard(a, b) -> F.Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def rare_gram_pairs(forms: DataFrame, threshold: float) -> DataFrame:
    """``(id, size, pair)``: hashes of all pairs among the rarest grams of each form.

    A set of n grams shares at least ``threshold * n`` with any similar one, so it
    can lack at most the rest: that many grams and two more hold two common ones.
    A single gram pairs with itself.
    """
    grams = forms.select("id", F.explode("grams").alias("gram"))
    counts = grams.groupBy("gram").count()
    by_rarity = F.array_sort(F.collect_list(F.struct("count", "gram")))["gram"]
    ordered = grams.join(counts, "gram").groupBy("id").agg(by_rarity.alias("grams"))
    n = F.size("grams")
    # The small term keeps rounding from asking for one common gram too many.
    first = F.slice("grams", F.lit(1), (n - F.ceil(n * F.lit(threshold) - F.lit(1e-6)) + 2).cast("int"))
    pairs = F.flatten(
        F.transform(first, lambda g, i: F.transform(F.slice(first, i + 2, F.size(first)), lambda h: F.xxhash64(g, h)))
    )
    alone = F.array(F.xxhash64(F.get("grams", F.lit(0))))
    return ordered.select("id", n.alias("size"), F.explode(F.when(n == 1, alone).otherwise(pairs)).alias("pair"))


def near_duplicate_pairs(names: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All pairs ``name_a < name_b`` of distinct names whose gram-set similarity is at least ``threshold``."""
    if not 0.5 < threshold <= 1:
        raise ValueError("the threshold must be above 0.5 and at most 1")
    named = names.where(F.col("name").isNotNull()).select("name").distinct()
    named = named.withColumn("form", casefold(strip_unicode("name")))
    # Pinned, so that the ids stay the same wherever the forms are read.
    forms = materialize(
        named.select("form").distinct().select(F.monotonically_increasing_id().alias("id"), "form", gram_set(F.col("form")).alias("grams"))
    )
    keys = materialize(rare_gram_pairs(forms, threshold))
    left = keys.select(F.col("id").alias("id_a"), F.col("size").alias("size_a"), "pair")
    right = keys.select(F.col("id").alias("id_b"), F.col("size").alias("size_b"), "pair")
    close_sizes = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * F.lit(threshold) - F.lit(1e-6)
    candidates = (
        left.join(right, "pair").where((F.col("id_a") < F.col("id_b")) & close_sizes).select("id_a", "id_b").distinct()
    )
    form_a, form_b = (forms.select(*(F.col(c).alias(f"{c}_{side}") for c in forms.columns)) for side in "ab")
    similar_forms = (
        candidates.join(form_a, "id_a")
        .join(form_b, "id_b")
        .select("form_a", "form_b", jaccard(F.col("grams_a"), F.col("grams_b")).alias("similarity"))
        .where(F.col("similarity") >= F.lit(threshold))
    )

    a = named.select(F.col("name").alias("name_a"), F.col("form").alias("form_a"))
    b = named.select(F.col("name").alias("name_b"), F.col("form").alias("form_b"))
    across = similar_forms.join(a, "form_a").join(b, "form_b").select("name_a", "name_b", "similarity")
    same = (
        a.join(b, F.col("form_a") == F.col("form_b"))
        .where(F.col("name_a") < F.col("name_b"))
        .select("name_a", "name_b", F.lit(1.0).alias("similarity"))
    )
    across = across.select(
        F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"), "similarity"
    )
    return across.unionByName(same)


def title_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate pairs among the distinct registered names (similarity at least 0.8)."""
    return near_duplicate_pairs(read_table(spark, root, "name_registry"))
