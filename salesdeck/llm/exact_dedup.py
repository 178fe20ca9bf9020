"""Exact duplicates of whole texts by sorting their content.

Texts are range-partitioned by sampled splitters over the start of the normalised text, a
64-bit hash and a piece number, then sorted on disk, so equal texts become neighbours and
each row is compared in full with the one before it. The splitters never hold whole texts,
so what the driver samples stays small.

A text whose copies would overfill a partition is cut into pieces by document id. There
are at most a few such texts per partition, however skewed the corpus, so their list and
the later merge of the pieces are small by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.llm.common import SPACES, stored, whole_text

# A text is cut when its copies exceed this fraction of an average partition's rows.
PIECE_OF_PARTITION = 0.25


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after every run of ASCII white space becomes one space;
    a null text counts as empty. The row with the smallest id stays; of repeated rows with
    one id, one stays. Null ids sort last. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.regexp_replace(whole_text(text_col), SPACES, " ").alias("norm")
    ).withColumn("h", F.xxhash64("norm"))

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_piece = max(1.0, docs.count() * PIECE_OF_PARTITION / partitions)
    frequent = (
        texts.groupBy("h").count().where(F.col("count") > per_piece)
        .select("h", F.ceil(F.col("count") / per_piece).alias("pieces"))
    )
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(-1))
    dealt = (
        texts.join(F.broadcast(frequent), "h", "left")
        .select("doc_id", "norm", "h", piece.alias("piece"), F.substring("norm", 1, 24).alias("start"))
        .repartitionByRange("start", "h", "piece")
    )
    equal = Window.partitionBy("start", "h", "piece", "norm").orderBy(F.col("doc_id").asc_nulls_last())
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = dealt.select(
        "doc_id", "h", "piece",
        F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256"),
        F.row_number().over(equal).alias("place"),
        F.min("doc_id").over(whole).alias("first_id"),
        F.count(F.lit(1)).over(whole).alias("size"),
        "norm",
    )
    # Only the first row of each piece of a frequent text carries the text on.
    found = stored(
        found.withColumn("norm", F.when((F.col("piece") >= 0) & (F.col("place") == 1), F.col("norm"))),
        "content-sort",
    )
    copies = Window.partitionBy("norm")
    merged = found.where("norm is not null").select(
        "h", "piece", "first_id",
        F.min("first_id").over(copies).alias("all_first"), F.sum("size").over(copies).alias("all_size"),
    )
    rows, pieces = found.alias("r"), F.broadcast(merged).alias("p")
    same = (
        (F.col("r.h") == F.col("p.h")) & (F.col("r.piece") == F.col("p.piece"))
        & F.col("r.first_id").eqNullSafe(F.col("p.first_id"))
    )
    keep = F.when(F.col("p.h").isNull(), F.col("r.first_id")).otherwise(F.col("p.all_first"))
    return rows.join(pieces, same, "left").select(
        "r.doc_id", keep.alias("keep_id"),
        F.coalesce("p.all_size", "r.size").cast("long").alias("group_size"),
        ((F.col("r.place") == 1) & F.col("r.doc_id").eqNullSafe(keep)).alias("kept"),
        "r.text_sha256",
    )
