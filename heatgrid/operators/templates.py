"""Formats of console lines: which words are fixed, and which vary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A place with more different words than this holds values, not words of the format.
MOST_WORDS = 10
SHOWN = "<*>"
#: Stands for a varying word; no console word holds it.
VARYING = "\0"
FORM = ["du_type", "length", "first"]


def capture_templates(captures: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """The formats of all lines: du_type, template, lines, captures, first_slot, last_slot.

    Words with a digit vary.  So does every word at a place (but the first) where
    lines of one kind, length and first word have more than ``most_words``
    different ones.  Neighbouring varying words are shown as one.

    Lines are counted by their fixed words first; only the different forms are examined.
    """
    line = F.explode(F.split("text", "[\r\n]")).alias("line")
    words = F.filter(F.split("line", "[ \t]+"), lambda w: w != "")
    marked = F.transform(words, lambda w: F.when(w.rlike("[0-9]"), VARYING).otherwise(w))
    lines = captures.select("du_type", "capture_id", "slot", line).select("du_type", "capture_id", "slot", marked.alias("words"))
    lines = lines.where(F.size("words") > 0).groupBy("du_type", "words", "capture_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot")
    )
    keys = [F.size("words").alias("length"), F.col("words")[0].alias("first")]
    places = lines.select("du_type", "words").distinct().select("du_type", *keys, F.posexplode("words").alias("place", "word"))
    varied = places.where("place > 0").groupBy(*FORM, "place").agg(F.count_distinct("word").alias("different"))
    varied = varied.where(F.col("different") > most_words).groupBy(*FORM).agg(F.collect_list("place").alias("places"))
    rows = lines.select("*", *keys).join(varied, FORM, "left")
    opened = F.transform("words", lambda w, i: F.when(F.array_contains("places", i), VARYING).otherwise(w))
    rows = rows.withColumn("opened", opened)
    kept = F.filter("opened", lambda w, i: (w != VARYING) | (i == 0) | (F.get("opened", i - 1) != VARYING))
    template = F.array_join(F.transform(kept, lambda w: F.when(w == VARYING, SHOWN).otherwise(w)), " ")
    return rows.withColumn("template", template).groupBy("du_type", "template").agg(
        F.sum("lines").alias("lines"), F.count_distinct("capture_id").alias("captures"),
        F.min("first_slot").alias("first_slot"), F.max("last_slot").alias("last_slot"),
    )
