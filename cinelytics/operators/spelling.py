"""Link texts that are a typing error or two apart, without comparing all pairs.

Two texts are linked if one edit (a letter inserted, dropped or replaced) turns
one into the other, where the shorter has 4 to 7 characters, or at most two edits
where it has 8 or more. Shorter texts have no links.

Every text is filed under all the forms it takes when one or two of its letters
are left out or blanked, chosen so that sharing a form proves a link:

- texts with the same letters blanked differ in these places only;
- a text with a letter dropped that equals another text (each with up to one
  more letter blanked) is one insertion and at most one replacement away;
- texts that are equal once each has lost one letter are a drop and an insertion apart.

So the texts filed under a form need no comparison, only one link each to a
common centre, and the number of links never exceeds the number of entries. A
text of n letters has about 2 n^2 forms. Those of long texts are only made if
another text of about the same length shares the beginning, end or middle, as two edits cannot damage all three.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHORTEST = 4
TWO_EDITS_FROM = 8
# Texts from this length on are filed only if another shares a part of them.
LONG_FROM = 27
PART = 8
BLANK = "\x00"


def without(text: Column, i: Column, filler: str = "") -> Column:
    """The text with its i-th letter (from 1) dropped or replaced by ``filler``."""
    return F.concat(F.substring(text, F.lit(1), i - 1), F.lit(filler), F.substring(text, i + 1, F.length(text)))


def each(first: Column | int, last: Column, form) -> Column:
    """``form(i)`` for every place from ``first`` to ``last``."""
    return F.transform(F.filter(F.sequence(F.lit(first) if isinstance(first, int) else first, F.greatest(last, F.lit(1))),
                                lambda i: i <= last), form)


def pairs_of_places(last: Column, form) -> Column:
    return F.flatten(each(1, last - 1, lambda i: each(i + 1, last, lambda j: form(i, j))))


def forms(text: Column) -> Column:
    """(form, centre) of a text: a code of each form, and whether the text may be the centre of its links."""
    n = F.length(text)
    entry = lambda kind, form, centre: F.struct(F.xxhash64(F.lit(kind), form).alias("form"), F.lit(centre).alias("centre"))
    blanked = each(1, n, lambda i: entry("blanked", without(text, i, BLANK), True))
    dropped = each(1, n, lambda i: entry("plain", without(text, i), False))
    one_edit = F.concat(F.array(entry("plain", text, True)), blanked, dropped)
    two_edits = F.concat(
        each(1, n, lambda i: entry("rest", without(text, i), True)),
        pairs_of_places(n, lambda i, j: entry("blanked", without(without(text, j, BLANK), i, BLANK), True)))
    # These lead to shorter texts, which must be long enough for two edits themselves.
    one_shorter = F.flatten(each(1, n, lambda i: each(1, n - 1, lambda j: entry(
        "blanked", without(without(text, i), j, BLANK), False))))
    two_shorter = pairs_of_places(n, lambda i, j: entry("plain", without(without(text, j), i), False))
    return F.flatten(F.array_compact(F.array(
        F.when(n >= SHORTEST, one_edit), F.when(n >= TWO_EDITS_FROM, two_edits),
        F.when(n > TWO_EDITS_FROM, one_shorter), F.when(n > TWO_EDITS_FROM + 1, two_shorter))))


def with_possible_partner(texts: DataFrame) -> DataFrame:
    """Texts without those long ones that share no part with another text of about their length."""
    n = F.length("text")
    parts = F.array(F.concat(F.lit("<"), F.substring("text", 1, PART)), F.concat(F.lit(">"), F.substring("text", -PART, PART)),
                    *(F.substring("text", PART + 1 + shift, PART) for shift in (-1, 0, 1)))
    # Lengths up to two apart have one of these in common. A partner may be shorter than the long texts.
    lengths = F.explode(F.sequence(n, n + 2)).alias("length")
    shared = (texts.where(n >= LONG_FROM - 2).select("text", F.array_distinct(parts).alias("parts"), lengths)
              .select("text", "length", F.explode("parts").alias("part"))
              .withColumn("others", F.count("*").over(Window.partitionBy("part", "length"))).where("others > 1"))
    return texts.where(n < LONG_FROM).unionByName(texts.where(n >= LONG_FROM).join(shared.select("text"), "text", "left_semi"))


def spelling_links(texts: DataFrame) -> DataFrame:
    """(a, b) links, which join all texts within a typing error or two directly or through others.

    ``texts`` has distinct, non-null values in its only column ``text``. Texts
    under one form are linked to the smallest of its possible centres.
    """
    filed = with_possible_partner(texts).select(F.xxhash64("text").alias("id"), F.inline(forms(F.col("text"))))
    form = Window.partitionBy("form")
    links = (filed.withColumn("to", F.min(F.when(F.col("centre"), F.col("id"))).over(form)).where("to != id")
             .select("id", "to").distinct())
    known = texts.withColumn("id", F.xxhash64("text"))
    found = links.join(known.withColumnRenamed("text", "a"), "id").join(known.select(F.col("id").alias("to"), F.col("text").alias("b")), "to")
    # Forms are compared by 64-bit codes; this drops links between different forms with one code.
    return found.where(F.levenshtein("a", "b") <= 2).select("a", "b")
