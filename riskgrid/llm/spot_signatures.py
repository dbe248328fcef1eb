"""Spot signatures: fingerprints from the words that follow common words.

Common words are spread evenly over prose and rare in menus and lists.  Each one anchors a
chain of the next content words, up to three; the set of chains is the text's fingerprint.
Everything here is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Frequent function words of English, French, German and Spanish.
COMMON = """
a an and are as at be by for from in is it of on or that the this to was with
au aux ce dans de des du en et est la le les par pas pour que qui sur un une
auf das dem den der die ein eine für im ist mit nicht sich und von zu
al como con del el es las lo los no para por se su una y
""".split()


def one_of(words: list[str]) -> str:
    """A pattern for any of ``words`` that tries only those with the right first letter."""
    rest: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        rest.setdefault(word[0], []).append(word[1:])
    return "|".join(f"{letter}(?:{'|'.join(ends)})" for letter, ends in rest.items())


def spots(text: Column) -> Column:
    """The sorted set of hashed chains; a text without any has its own hash as its only member.
    Which kind of white space parts two words does not matter."""
    common = rf"(?:{one_of(COMMON)})(?![^ \t-\r])"
    chain = rf"(?<![^ \t-\r]){common}(?:[ \t-\r]++(?!{common})[^ \t-\r]++){{1,3}}+"
    chains = F.regexp_extract_all(F.lower(text), F.lit(chain), F.lit(0))
    found = F.transform(chains, lambda c: F.hash(F.translate(c, "\t\n\x0b\x0c\r", "     ")))
    # Named once through a lambda, the set is worked out once a row, not once a use.
    named = F.transform(F.array(F.sort_array(F.array_distinct(found))), lambda s: F.when(F.size(s) > 0, s).otherwise(F.array(F.hash(text))))
    return F.get(named, F.lit(0))


def fingerprint(members: Column) -> Column:
    """The set as a string: its number of members, a colon and the members in order."""
    return F.concat(F.size(members).cast("string"), F.lit(":"), F.array_join(members.cast("array<string>"), " "))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets.  Where the set lengths alone keep it below ``least``, the
    members are not compared and the result is 0."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(shorter < least * longer, 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def with_following(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``_next_text`` and ``_next_spots``: those of the next row in descending ``key``, and for
    the last row those of the first.  Rows without a key come last; equal keys follow a hash
    of the text.

    The rows are cut into ranges of the key, and each range gets the first row of the next
    one as a guest, so no task sees more than its range.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile(key, [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    position = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(key))) if cuts else F.lit(0)
    docs = docs.withColumn("_range", F.when(F.col(key).isNull(), -1).otherwise(position)).withColumn("_tie", F.xxhash64("text"))
    firsts = docs.groupBy("_range").agg(F.max(F.struct(key, "_tie")).alias("_first"))
    down = Window.orderBy(F.desc("_range"))  # one row a range
    hosts = firsts.select(
        F.coalesce(F.lag("_range").over(down), F.min("_range").over(Window.partitionBy())).alias("_host"), "_range", "_first"
    )
    is_first = F.struct(key, "_tie").eqNullSafe(F.col("_first"))
    guests = (
        docs.join(F.broadcast(hosts), "_range").where(is_first).dropDuplicates(["_range"]).withColumn("_range", F.col("_host"))
    )
    rows = docs.withColumn("_guest", F.lit(False)).unionByName(guests.drop("_host", "_first").withColumn("_guest", F.lit(True)))
    order = Window.partitionBy("_range").orderBy("_guest", F.desc_nulls_last(key), F.desc("_tie"))
    return (
        rows.withColumn("_spots", spots(F.col("text")))
        .withColumn("_next_text", F.lead("text").over(order))
        .withColumn("_next_spots", F.lead("_spots").over(order))
        .where(~F.col("_guest"))
        .drop("_range", "_tie", "_guest")
    )


def fingerprints(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Fingerprint every text and an edited one, whose last half is the start of the next text.

    Adds ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness of
    the text's fingerprint to the edited text's (``near_edited``) and to the next text's
    (``near_next``).  A null text counts as empty; a lone row follows itself.  Columns of
    these names that ``docs`` brings along give way.
    """
    docs = docs.drop("n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    text = F.coalesce("text", F.lit(""))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substr("text", F.lit(1), F.length("text") - half), F.substr("_next_text", F.lit(1), half)
    )
    return (
        with_following(docs.withColumn("text", text), key)
        .withColumn("_edited", edited)
        .withColumn("_edited_spots", spots(F.col("_edited")))
        .select(
            *[F.col(f"`{c}`") for c in docs.columns if c != "text"],
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("_edited", 256).alias("edited_sha256"),
            fingerprint(F.col("_spots")).alias("fingerprint"),
            fingerprint(F.col("_edited_spots")).alias("edited_fingerprint"),
            likeness(F.col("_spots"), F.col("_edited_spots")).alias("near_edited"),
            likeness(F.col("_spots"), F.col("_next_spots")).alias("near_next"),
        )
    )
