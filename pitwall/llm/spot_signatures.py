"""Document fingerprints from spot signatures, with DataFrame functions only.

Very common words mark spots in a text. A spot's signature is the common word
and the chain of the next two content words, skipping other common words. The
signatures of a text are its fingerprint: they stay with the prose when menus or
notices around it change. The start of a line also marks a spot, so that lists
and other texts without common words have signatures too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.llm.common_words import COMMON_WORDS

#: So many of each language's common words mark spots.
ANCHORS_PER_LANGUAGE = 8


def with_signatures(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add column `name`: hashes of the distinct spot signatures of a text, ascending.

    A text without two words in a row has one signature of the whole text; null
    counts as empty.
    """
    anchors = sorted({w for words in COMMON_WORDS.values() for w in words[:ANCHORS_PER_LANGUAGE]})
    anchor = "(" + "|".join(anchors) + r"|\^)"
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.concat(F.lit("^ "), F.replace(F.translate(F.lower(whole), "^", " "), F.lit("\n"), F.lit(" ^ ")))
    words = F.regexp_replace(lines, r"[^\p{L}\p{N}^]+", " ")
    # A run of common words becomes a mark on the content word after it: "of the house" is "the|house".
    # The possessive repeat keeps the matcher from recursing over long runs.
    marked = F.regexp_replace(words, rf"(?<![^ ])(?:{anchor} )++", "$1|")
    spots = F.regexp_extract_all(marked, F.lit(r"(?<![^ |])(?=([^ |]+\|[^ |]+ [^ ]+))"), F.lit(1))
    hashed = F.transform(spots, lambda spot: F.hash(F.regexp_replace(spot, r" [^ |]+\|", " ")))
    rows = rows.withColumn(name, F.array_sort(F.array_distinct(hashed)))
    return rows.withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(F.array(F.hash(whole))))


def fingerprint(signature: Column) -> Column:
    """The signatures as a string."""
    return F.array_join(signature.cast("array<string>"), " ")


def length_class(signature: Column, least: float = 0.8) -> Column:
    """Number of the set's length class. Sets with a likeness of `least` are in the same or in neighbouring classes."""
    return F.floor(F.log(F.size(signature)) / -F.log(F.lit(least))).cast("int")


def likeness(left: Column, right: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 without comparing them if their sizes rule out `least`."""
    small, large = F.least(F.size(left), F.size(right)), F.greatest(F.size(left), F.size(right))
    shared = F.size(F.array_intersect(left, right))
    return F.when(small < large * least, F.lit(0.0)).otherwise(shared / (F.size(left) + F.size(right) - shared))


def similar_sets(rows: DataFrame, key: str, signature: str, least: float = 0.8) -> DataFrame:
    """Pairs of different signature sets with a likeness of at least `least`: left, right, likeness.

    Rows with equal sets are one, under their smallest key; `left` is smaller than
    `right`. Rows without a key or a set take no part.

    Two sets so alike are in the same or in neighbouring length classes, and share one
    of the few signatures that are rarest in each of them. Only sets that meet so, and
    whose sizes allow the likeness, are compared.
    """
    sets = rows.where(F.col(key).isNotNull() & F.col(signature).isNotNull())
    sets = sets.groupBy(F.col(signature).alias("own")).agg(F.min(key).alias("id"))
    spots = sets.select("id", F.size("own").alias("size"), length_class(F.col("own"), least).alias("class"), F.explode("own").alias("spot"))
    common = spots.groupBy("spot").agg(F.count("*").alias("sets"))
    rarest = F.row_number().over(Window.partitionBy("id").orderBy("sets", "spot"))
    # As many signatures as one set may lack of the other, and one more. Rounding must not cost one.
    needed = F.col("size") - F.ceil(F.col("size") * F.lit(least) - F.lit(1e-9)) + 1
    index = spots.join(common, "spot").withColumn("place", rarest).where(F.col("place") <= needed)
    smaller = index.select("spot", "class", F.col("id").alias("a"), F.col("size").alias("a_size"))
    larger = index.select(
        "spot", F.explode(F.array(F.col("class"), F.col("class") - 1)).alias("class"), F.col("id").alias("b"), F.col("size").alias("b_size")
    )
    fits = (F.col("a_size") >= F.col("b_size") * F.lit(least) - F.lit(1e-9)) & (
        (F.col("a_size") < F.col("b_size")) | ((F.col("a_size") == F.col("b_size")) & (F.col("a") < F.col("b")))
    )
    met = smaller.join(larger, ["spot", "class"]).where(fits).select("a", "b").distinct()
    met = met.join(sets.select(F.col("id").alias("a"), F.col("own").alias("a_own")), "a")
    met = met.join(sets.select(F.col("id").alias("b"), F.col("own").alias("b_own")), "b")
    compared = met.withColumn("likeness", likeness(F.col("a_own"), F.col("b_own"))).where(F.col("likeness") >= least)
    return compared.select(F.least("a", "b").alias("left"), F.greatest("a", "b").alias("right"), "likeness")


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add `next_<column>`: the value in the row with the next larger key, and in the last row that of the first.

    Rows are dealt into ranges of the key, and each range also gets the first
    row of the next one, so no task sees more than one range. Rows without a key
    come first.
    """
    spark = rows.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [n / ranges for n in range(ranges)]
    known = rows.select(key).where(F.col(key).isNotNull())
    found = known.agg(F.min(key), F.percentile_approx(key, shares, 100 * ranges)).first()
    starts = sorted({found[0], *(found[1] or [])} - {None})
    if not starts:
        return rows.withColumns({f"next_{c}": F.col(c) for c in columns})
    # Find the range in two steps, so that a row is compared with few of the bounds.
    step = max(1, int(len(starts) ** 0.5))

    def below(bounds: Column) -> Column:
        return F.size(F.filter(bounds, lambda bound: bound <= F.col(key)))

    every = F.array(*[F.lit(b).cast("long") for b in starts])
    coarse = F.greatest(below(F.array(*[F.lit(b).cast("long") for b in starts[::step]])) - 1, F.lit(0)) * step
    own = rows.withColumn("_from", coarse)
    own = own.withColumn("_range", F.col("_from") + F.greatest(below(F.slice(every, F.col("_from") + 1, step)), F.lit(1)))
    own = own.withColumn("_range", F.coalesce("_range", F.lit(1))).drop("_from").withColumn("_extra", F.lit(False))
    heads = own.where(F.col(key).isin(starts)).withColumn("_extra", F.lit(True))
    heads = heads.withColumn("_range", F.when(F.col("_range") == 1, len(starts)).otherwise(F.col("_range") - 1))
    order = Window.partitionBy("_range").orderBy("_extra", F.asc_nulls_first(key), *columns)
    both = own.unionByName(heads).withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return both.where(~F.col("_extra")).drop("_range", "_extra")
