"""How filters of documents interact: what each removes after others, and what it alone removes.

Every filter has a table of the ids that fail it. The documents of a table (a left-semi join)
that no earlier filter's table holds (left-anti joins) are what the filter removes. That depends
only on which filters came earlier, not on their order, so each set of earlier filters is looked
at once, and one anti-join for each filter serves all sets at the same time.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.llm.common import stored, whole_text
from salesdeck.llm.hot_groups import join_groups

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["removed", "good_lost", "toxic_lost"]


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions on one text: too short, repetitive, shouting, with symbols."""
    # One blank instead of each white-space character: splitting at a plain character needs no pattern.
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, UPPER, ""))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": capitals * 100 > F.char_length(text) * 5,
        "D": text.rlike(r"[#$%&*|]"),
    }


def failing_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The documents (row, part, good, toxic) and, for filters A to E, the rows that fail.

    A to D are ``text_failures``; E fails a text that a smaller id has too. A null text counts
    as empty. Rows may share an id; a null id is greater than all others and no label has it.
    """
    text = F.col("text")
    whole = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), whole_text(text_col).alias("text"))
    fails = text_failures(text)
    read = whole.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "part", F.unhex(F.sha2(text, 256)).alias("digest"),
        *[fails[name].alias(name) for name in fails],
    )
    rows = stored(read, "documents-to-audit")
    tables = {name: stored(rows.where(name).select("row"), f"failing-{name}") for name in fails}

    copies = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    repeated = join_groups(rows.select("row", "doc_id", "digest"), stored(copies, "repeated-texts"), "digest", "n")
    later = F.col("first_id").isNotNull() & F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(True))
    tables["E"] = stored(repeated.where(later).select("row"), "failing-E")

    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    return rows.select("row", "doc_id", "part").join(marks, "doc_id", "left").select("row", "part", "good", "toxic").na.fill(False), tables


def removals(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Per part, filter and set of earlier filters: documents removed, with their good and toxic ones.

    ``earlier`` holds the earlier filters' letters in alphabetical order.
    """
    left = None
    for name, ids in failing.items():
        table = rows.join(ids, "row", "left_semi").withColumn("filter", F.lit(name))
        left = table if left is None else left.unionByName(table)
    left = left.withColumn("earlier", F.lit(""))
    for name in sorted(failing):
        both = F.when(F.col("filter") == name, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
        tried = left.withColumn("after", F.explode(both))
        ids = failing[name].withColumnRenamed("row", "id")
        left = tried.join(ids, (F.col("row") == F.col("id")) & F.col("after"), "left_anti").select(
            "row", "part", "good", "toxic", "filter", F.concat("earlier", F.when(F.col("after"), name).otherwise("")).alias("earlier")
        )
    return left.groupBy("part", "filter", "earlier").agg(
        F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost")
    )


def audit_filters(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Every step of every order of the filters, applied left to right, in each part of the documents.

    ``rows`` are documents (row: unique long, part, good, toxic), ``failing`` the rows that fail
    each filter by its letter. Returns ``part, filter_order, step`` and, for the filter at this
    step: kept (after it), removed, redundant (fail it, but were gone), unique_fails (fail no other),
    good_lost, toxic_lost and shapley (removed, summed over all orders). The result has a row for
    each step of n! orders, so this is for a handful of filters. Without documents it is empty.
    """
    counts = stored(removals(rows, failing), "filter-removals")
    orders = F.array(*[F.lit("".join(p)) for p in permutations(sorted(failing))])
    steps = (
        rows.groupBy("part").agg(F.count("*").alias("all"))
        .select("part", "all", F.explode(orders).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(failing)))).alias("step"))
    )
    before = F.array_join(F.array_sort(F.split(F.expr("left(filter_order, step - 1)"), "")), "")
    keyed = steps.withColumns({"filter": F.expr("substr(filter_order, step, 1)"), "earlier": before})
    found = keyed.join(counts, ["part", "filter", "earlier"], "left").na.fill(0, COUNTS)
    same, so_far = Window.partitionBy("part", "filter"), Window.partitionBy("part", "filter_order").orderBy("step")
    fails = F.max(F.when(F.col("step") == 1, F.col("removed"))).over(same)
    unique = F.max(F.when(F.col("step") == len(failing), F.col("removed"))).over(same)
    return found.select(
        "part", "filter_order", "step", (F.col("all") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (fails - F.col("removed")).alias("redundant"), unique.alias("unique_fails"), "good_lost", "toxic_lost",
        F.sum("removed").over(same).alias("shapley"),
    )
