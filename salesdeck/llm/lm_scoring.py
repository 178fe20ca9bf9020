"""Scores texts with a causal self-attention model learned from part of the corpus.

Everything the model takes from the corpus is gathered by Spark over all training documents:
counts of subword ids, counts of neighbouring classes, and attention weights, which every
task trains on its own windows and which are averaged after each round. A word-unigram score
over the same split is returned beside it as a base line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.llm import attention
from salesdeck.llm.common import stored, whole_text, words_of
from salesdeck.llm.subwords import small_batches, word_encoder

# Each round learns from its share of the windows, and all rounds together from every one.
ROUNDS = 3
# Words that make up at least this share of all training tokens are looked up in every task;
# there can be at most 1 / share of them.
FREQUENT = 1e-6
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _subword_ids(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """(doc_id, held_out, ids): each text's ids and the end id as unsigned 16-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in small_batches(batches):
            ids = encoder.encode(batch.column("text").to_pylist())
            short = [np.append(np.frombuffer(x, "<u4"), end_id).astype("<u2").tobytes() for x in ids]
            yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), pa.array(short, pa.binary())], ["doc_id", "held_out", "ids"])

    texts = docs.select("doc_id", "held_out", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, held_out boolean, ids binary")


def _id_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u2") for x in batch.column("ids").to_pylist()]


def _counted(rows: DataFrame, size: int, values: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """How often each of ``size`` values occurs in all rows; the driver gets one row for each value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in small_batches(batches):
            counts += np.bincount(values(_id_arrays(batch)), minlength=size)
        found = np.flatnonzero(counts)
        yield pa.record_batch([found, counts[found]], ["value", "n"])

    total = np.zeros(size, np.float64)
    for row in rows.select("ids").mapInArrow(run, "value long, n long").groupBy("value").agg(F.sum("n").alias("n")).toLocalIterator():
        total[row.value] = row.n
    return total


def _trained(rows: DataFrame, weights: np.ndarray, counts: attention.Counts, turn: int) -> np.ndarray:
    """The average of the weights that the tasks reach from ``weights``, by the tokens each has seen."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, passed = attention.Trainer(weights, counts), 0
        for batch in small_batches(batches):
            all_windows = attention.windows(_id_arrays(batch))
            number = passed + np.arange(len(all_windows.inputs))
            passed += len(number)
            chosen = np.flatnonzero(number % ROUNDS == turn)
            trainer.learn(all_windows[np.random.default_rng(passed).permutation(chosen)])
        yield pa.record_batch([pa.array([trainer.weights.tolist()], pa.list_(pa.float32())), pa.array([trainer.seen], pa.int64())], ["w", "seen"])

    tasks = rows.select("ids").mapInArrow(run, "w array<float>, seen long").where("seen > 0")
    each = tasks.select("seen", F.posexplode("w").alias("at", "w"))
    mean = each.groupBy("at").agg((F.sum(F.col("w") * F.col("seen")) / F.sum("seen")).alias("w"))
    result = weights.copy()
    for row in mean.toLocalIterator():
        result[row["at"]] = row.w
    return result


def attention_scores(docs: DataFrame, tokenizer_file: str, vocabulary: int = 49_408, end_id: int = 1) -> DataFrame:
    """(doc_id, score): log10 probability of each text under the model; texts of one id add up.

    Takes ``doc_id, held_out, text``; the model learns only from rows that are not held out.
    """
    rows = stored(_subword_ids(docs, tokenizer_file, end_id), "subword-ids")
    known = rows.where("not held_out")
    of_id, share = attention.classes_of(_counted(known, vocabulary, np.concatenate))

    def neighbours(texts: list[np.ndarray]) -> np.ndarray:
        each = [np.concatenate([[attention.CLASSES], of_id[t]]) for t in texts]
        return np.concatenate([e[:-1] * attention.CLASSES + e[1:] for e in each])

    n = (attention.CLASSES + 1) * attention.CLASSES
    counts = attention.counts_of(of_id, _counted(known, n, neighbours).reshape(-1, attention.CLASSES))
    weights = attention.first_weights()
    for turn in range(ROUNDS):
        weights = _trained(known, weights, counts, turn)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 64):
            texts = _id_arrays(batch)
            tokens = attention.log10_of_classes(weights, counts, attention.windows(texts))
            tokens += share[np.concatenate(texts)]
            starts = np.cumsum([0] + [len(x) for x in texts[:-1]])
            yield pa.record_batch([batch.column("doc_id"), np.add.reduceat(tokens, starts)], ["doc_id", "score"])

    return rows.select("doc_id", "ids").mapInArrow(run, "doc_id long, score double").groupBy("doc_id").agg(F.sum("score").alias("score"))


def unigram_scores(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score) by smoothed word counts of the training rows.

    Tokens are the words, lower-cased in A-Z, and one end for each text.
    """
    words = F.concat(words_of(F.translate("text", UPPER, UPPER.lower())), F.array(F.lit("")))
    tokens = docs.select("doc_id", "held_out", F.explode(words).alias("word"))
    counts = stored(tokens.where("not held_out").groupBy("word").agg(F.count("*").alias("c")), "word-counts")
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    log_of = lambda c: F.log10((c + 0.5) / F.lit(total["n"] + 0.5 * (total["v"] + 1)))
    counts = counts.select("word", "c", log_of(F.col("c")).alias("log"))

    # Most tokens are frequent words, counted where they are; only the others are shuffled.
    is_frequent = F.col("c") >= FREQUENT * total["n"]
    frequent = F.broadcast(counts.where(is_frequent).select("word", "log"))
    near = tokens.join(frequent, "word", "left").groupBy("doc_id").agg(
        F.first("held_out").alias("held_out"), F.count("*").alias("n_tokens"), F.count("log").alias("n"), F.sum("log").alias("log"),
    )
    rare = tokens.join(frequent, "word", "left_anti").join(counts.where(~is_frequent).select("word", "log"), "word")
    far = rare.groupBy("doc_id").agg(F.count("*").alias("n"), F.sum("log").alias("log"))
    a, b = near.alias("a"), far.alias("b")
    n_known = F.col("a.n") + F.coalesce("b.n", F.lit(0))
    known = F.coalesce("a.log", F.lit(0.0)) + F.coalesce("b.log", F.lit(0.0))
    unknown = log_of(F.lit(0)) * (F.col("n_tokens") - n_known)
    return a.join(b, F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")), "left").select(
        "a.doc_id", "held_out", "n_tokens", n_known.alias("n_known"),
        F.lit(total["n"]).cast("long").alias("train_tokens"), (known + unknown).alias("base_score"),
    )


def held_out(doc_id: Column, parts: int = 5, part: int = 1) -> Column:
    """Whether a document is kept from learning, by a checksum of its id; a null id is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def score_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document id with the base line of ``unigram_scores`` and ``score``, the model's log10 probability.

    A null text counts as empty. Rows that share an id are scored as one document, their
    texts one after the other. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), held_out(F.col(id_col)).alias("held_out"), whole_text(text_col).alias("text"))
    base, scores = unigram_scores(rows).alias("b"), attention_scores(rows, tokenizer_file).alias("s")
    return base.join(scores, F.col("b.doc_id").eqNullSafe(F.col("s.doc_id"))).select("b.*", "s.score")
