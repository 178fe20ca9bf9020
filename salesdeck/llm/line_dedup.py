"""Fuzzy removal of lines that repeat within or across documents.

Lines are normalised to lower-case words without punctuation. Lines that share a key meet in
joins, and the edit similarity of their texts then decides. Keys come from the smallest hashes
of a line's runs of words, which near-copies mostly have in common; in a short line one changed
word can touch every run, so there the line without any one of its words is a key too. Large
groups of near-copies are joined through representatives; only lines that this leaves apart are
compared in all pairs. Of each connected group of lines one occurrence stays, the first by document id and place.

Only hashes travel through the shuffles until candidates are known: copies of a line are one
node, and the texts of candidates are fetched from the documents through a bit set of fixed
size that drops nearly all other lines before the join.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.bits import WORD, bit_set, has_bit
from salesdeck.llm.common import stored, whole_text
from salesdeck.llm.components import components

# Words in a run, and how many of a line's smallest hashes of runs are used.
RUN, SMALLEST = 3, 16
# Lines of up to this many words are also looked up without one of their words.
SHORT = 16
BIT_SET_WORDS = 1 << 17
# Rounds of comparisons with representatives; lines that are still apart are then compared with each other.
ROUNDS = 2
# Lines of one key that a task compares with the others of that key.
BLOCK = 500
# Tried in turn: the work grows with the edits looked for, and most pairs need few.
EDIT_STEPS = (-1, 8, 64, 512, 4096, 2**31 - 1)


def with_keys(lines: DataFrame, min_words: int) -> DataFrame:
    """``lines`` with the array ``keys`` in place of their text ``norm``; similar lines mostly share a key.

    Two smallest hashes that follow each other make one key, so that lines which merely quote
    the same phrase seldom meet. A line of fewer than ``min_words`` words gets no key.
    """
    own = [c for c in lines.columns if c != "norm"]
    hashed = lines.select(*own, F.transform(F.split("norm", " "), lambda w: F.xxhash64(w)).alias("w"))
    runs = F.transform("w", lambda x, i: F.xxhash64(x, *[F.get("w", i + j) for j in range(1, RUN)]))
    whole_runs = F.slice(runs, 1, F.greatest(F.size("w") - (RUN - 1), F.lit(1)))
    least = hashed.select(*own, "w", F.slice(F.array_sort(F.array_distinct(whole_runs)), 1, SMALLEST).alias("least"))
    pairs = F.transform("least", lambda x, i: F.xxhash64(x, F.get("least", i + 1)))
    pairs = F.slice(pairs, 1, F.greatest(F.size("least") - 1, F.lit(1)))
    # The last place leaves out no word, for lines that have one word more.
    less = F.transform(F.sequence(F.lit(0), F.size("w")), lambda i: F.xxhash64(F.concat(F.slice("w", F.lit(1), i), F.slice("w", i + 2, F.size("w")))))
    keys = F.when(F.size("w") <= SHORT, F.concat(pairs, less)).otherwise(pairs)
    return least.select(*own, F.when(F.size("w") >= min_words, F.array_distinct(keys)).alias("keys"))


def _normal_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text_hash, line_no, norm, h) of every line that has a word."""
    text = whole_text(text_col)
    # Normalised before the explode, so that later filters reuse the result.
    norms = F.transform(F.split(text, "\n"), lambda x: F.trim(F.regexp_replace(F.lower(x), r"[^\p{L}\p{N}]+", " ")))
    lines = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.posexplode(norms).alias("line_no", "norm"))
    return lines.where("norm != ''").withColumn("h", F.xxhash64("norm"))


def _edits_allowed(one: Column, two: Column, similarity: float) -> Column:
    """How many edits texts of these lengths may be apart."""
    return F.floor(F.greatest(one, two) * (1 - similarity) + 1e-9).cast("int")


def _near(x: Column, y: Column, most: Column) -> Column:
    """Whether the texts are at most ``most`` edits apart."""
    steps = [(most > a) & (F.call_function("levenshtein", x, y, F.least(most, F.lit(b))) >= 0) for a, b in pairwise(EDIT_STEPS)]
    return reduce(or_, steps)


def _may_match(a: str, b: str, similarity: float) -> Column:
    """Whether the lengths allow that two nodes are similar."""
    one, two = F.col(f"{a}.chars"), F.col(f"{b}.chars")
    return F.abs(one - two) <= _edits_allowed(one, two, similarity)


def _place(key: Column) -> Column:
    return F.pmod(key, F.lit(BIT_SET_WORDS * WORD))


def _sharing(spots: DataFrame, similarity: float) -> DataFrame:
    """(key, h, chars, rep): lines that may match another one, once for each ``key`` that both have.

    ``rep`` is the line of least hash with this key. A bit set of the keys that different lines
    have keeps nearly all other lines out of the joins.
    """
    keyed = spots.select("h", "chars", F.explode("keys").alias("key"))
    place = _place(F.col("key"))
    shared = keyed.groupBy("key").agg(F.min("h").alias("least"), F.max("h").alias("most")).where("least < most").select(place.alias("place"))
    bits = stored(bit_set(shared, BIT_SET_WORDS), "shared-keys").select("bits").scalar()
    near = stored(keyed.where(has_bit(bits, place)).distinct(), "lines-sharing-keys")
    met = (F.col("a.key") == F.col("b.key")) & (F.col("a.h") != F.col("b.h")) & _may_match("a", "b", similarity)
    matched = near.alias("a").join(near.alias("b"), met, "left_semi")
    reps = near.groupBy("key").agg(F.min(F.struct("h", "chars")).alias("rep"))
    return matched.join(reps, "key")


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose texts have at least this edit similarity: 1 - edits / length of the longer."""
    one, two = texts.select(F.col("h").alias("a"), F.col("norm").alias("x")), texts.select(F.col("h").alias("b"), F.col("norm").alias("y"))
    # Few bytes mean much work here, so the pairs are dealt to all tasks.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = pairs.distinct().join(one, "a").join(two, "b").repartition(tasks)
    allowed = joined.withColumn("most", _edits_allowed(F.length("x"), F.length("y"), similarity))
    # A plain filter would be pushed below the repartition; none passes an explode.
    judged = allowed.select("a", "b", F.explode(F.array(_near(F.col("x"), F.col("y"), F.col("most")))).alias("same"))
    return judged.where("same").select("a", "b")


def _linked(sharing: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """(node, component) over all links between similar lines that share a key.

    Every line is compared with the representatives of its keys, which joins a large group of
    near-copies at a cost that grows with its size. Lines that are not in their representative's
    component by then get another one from among themselves. After that all lines of a key that
    are in different components are compared with each other, so no link is lost.
    """
    waiting, links = sharing, None
    for turn in range(ROUNDS):
        stars = waiting.alias("s").where((F.col("h") != F.col("rep.h")) & _may_match("s", "rep", similarity))
        new = stored(_similar(stars.select(F.col("rep.h").alias("a"), F.col("h").alias("b")), texts, similarity), "line-links")
        links = new if links is None else links.unionByName(new)
        found = stored(components(links), "line-components")
        if turn == ROUNDS - 1:
            break
        own, rep = found.select(F.col("node").alias("h"), F.col("component").alias("root")), found.select(F.col("node").alias("rep_h"), F.col("component").alias("rep_root"))
        rooted = waiting.withColumn("rep_h", F.col("rep.h")).join(own, "h", "left").join(rep, "rep_h", "left")
        apart = rooted.where(F.coalesce("root", "h") != F.coalesce("rep_root", "rep_h")).select("key", "h", "chars")
        reps = apart.groupBy("key").agg(F.min(F.struct("h", "chars")).alias("rep"), F.count("*").alias("n")).where("n > 1").drop("n")
        waiting = stored(apart.join(reps, "key"), "lines-apart")
    rest = stored(_links_apart(sharing, found, texts, similarity), "line-links")
    return found if rest.isEmpty() else stored(components(links.unionByName(rest)), "line-components")


def _links_apart(sharing: DataFrame, found: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """(a, b): all similar lines that share a key and are in different components of ``found``.

    Representatives are left out, since all lines of their key were compared with them. The lines
    bring their texts along and are compared where they meet, so only links leave the join.
    """
    rooted = sharing.where("h != rep.h").join(found, F.col("h") == F.col("node"), "left").select("key", "h", "chars", F.coalesce("component", "h").alias("root"))
    members = rooted.groupBy("key", "root").agg(F.count("*").alias("n"))
    split = members.groupBy("key").agg(
        F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("roots"), F.ceil(F.sum("n") / BLOCK).alias("blocks")
    ).where("roots > 1")
    met = F.sort_array(F.collect_list(F.struct("key", "largest", "blocks"))).alias("met")
    lines = stored(rooted.join(split, "key").groupBy("h", "chars", "root").agg(met).join(texts, "h"), "lines-apart")

    # Large groups are met block by block, so that no task has to make all their comparisons.
    tasks = int(sharing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = lines.select("h", "chars", "root", "norm", F.col("met.key").alias("keys"), F.inline("met"))
    ones = own.where("root != largest").withColumn("block", F.pmod("h", "blocks")).repartition(tasks, "key", "block")
    others = own.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).repartition(tasks, "key", "block")
    # The members of a key's largest component need not look for each other.
    once = (F.col("b.root") == F.col("b.largest")) | (F.col("a.h") < F.col("b.h"))
    # Lines that share several keys are compared under one of them.
    shared = F.array_intersect("a.keys", "b.keys")
    here = F.get(shared, F.pmod(F.col("a.h").bitwiseXOR(F.col("b.h")), F.size(shared)).cast("int")) == F.col("a.key")
    near = _near(F.col("a.norm"), F.col("b.norm"), _edits_allowed(F.col("a.chars"), F.col("b.chars"), similarity))
    meet = (F.col("a.key") == F.col("b.key")) & (F.col("a.block") == F.col("b.block"))
    similar = meet & (F.col("a.root") != F.col("b.root")) & once & _may_match("a", "b", similarity) & here & near
    return ones.alias("a").hint("merge").join(others.alias("b"), similar).select(F.col("a.h").alias("a"), F.col("b.h").alias("b"))


def drop_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, min_words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and the number ``lines_dropped``.

    Lines of fewer than ``min_words`` words go only if their words are all the same: in short
    lines one other word mostly means another thing. Lines without a word stay. A document whose lines all go
    keeps its row with an empty text; a null text stays null. Rows with the same id and text
    count as one document and come out alike. An input column ``lines_dropped`` is replaced.
    """
    lines = _normal_lines(docs, id_col, text_col)
    spots = stored(with_keys(lines.withColumn("chars", F.length("norm")), min_words), "line-hashes")
    spot = F.struct("doc_id", "text_hash", "line_no")
    nodes = stored(spots.groupBy("h").agg(F.min(spot).alias("first"), F.count("*").alias("n")), "lines")

    sharing = stored(_sharing(spots, similarity), "lines-to-compare")
    wanted = sharing.select(F.explode(F.array("h", "rep.h")).alias("h")).distinct()
    # One bit set holds the wanted lines and the documents where each is first.
    keys = nodes.join(wanted, "h").select(F.explode(F.array("h", "first.text_hash")).alias("key"))
    bits = stored(bit_set(keys.select(_place(F.col("key")).alias("place")), BIT_SET_WORDS), "line-bits").select("bits").scalar()
    near = docs.where(has_bit(bits, _place(F.xxhash64(whole_text(text_col)))))
    maybe = _normal_lines(near, id_col, text_col).where(has_bit(bits, _place(F.col("h")))).select("h", "norm")
    texts = stored(maybe.join(wanted, "h", "left_semi").groupBy("h").agg(F.min("norm").alias("norm")), "line-texts")
    linked = _linked(sharing, texts, similarity)

    rooted = nodes.join(linked, F.col("h") == F.col("node"), "left").select("h", "first", "n", F.coalesce("component", "h").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("keep"), F.sum("n").alias("all")).where(F.col("all") > 1)
    repeated = rooted.join(groups, "root").select("h", "keep")
    dropped = (
        spots.join(repeated, "h").where(~spot.eqNullSafe(F.col("keep")))
        .groupBy(F.col("doc_id").alias("d"), F.col("text_hash").alias("t")).agg(F.collect_set("line_no").alias("gone"))
    )
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("lines_dropped", text_col)]
    rows = docs.select(F.struct(*own).alias("row"), F.col(text_col).alias("text"), F.col(id_col).alias("d0"), F.xxhash64(whole_text(text_col)).alias("t0"))
    marked = rows.join(dropped, F.col("d0").eqNullSafe(F.col("d")) & (F.col("t0") == F.col("t")), "left")
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("gone", i)), "\n")
    result = marked.select(
        "row.*", F.when(F.col("gone").isNull(), F.col("text")).otherwise(rest).alias(text_col),
        F.coalesce(F.size("gone"), F.lit(0)).alias("lines_dropped"),
    )
    return result.select(*[f"`{c}`" for c in docs.columns if c != "lines_dropped"], F.greatest("lines_dropped", F.lit(0)).alias("lines_dropped"))
