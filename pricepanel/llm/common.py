"""Helpers shared by the training-data operators: tables, label samples, calibration."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.session import run_folder

# Documents that one model is fitted on at most; the choice depends on the ids alone.
TRAINING_DOCUMENTS = 8_000


# Bytes of text that a Python worker gets at once, however many rows those are.
TEXT_BATCH_BYTES = 4_000_000


def limit_batches(spark: SparkSession) -> None:
    """Limit the session's batches for Python workers by bytes.

    Spark's own limit is by rows, and thousands of long texts at once would take more memory
    than an executor has.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TEXT_BATCH_BYTES))


def share_with_workers(spark: SparkSession, value: object) -> Broadcast:
    """Send a model or vocabulary to the Python workers that apply it to whole texts, in limited batches."""
    limit_batches(spark)
    return spark.sparkContext.broadcast(value)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the tables in ``folder``, stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written once to the cluster's shared folder and read back.

    Later steps read files instead of recomputing, also after an executor is lost.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    """A text column in which a null counts as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a fold that never changes."""
    return F.crc32(F.col(column).cast("string")) % divisor


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``text`` and 0/1 ``label`` of at most ``limit`` labelled documents.

    The rows are those whose hashed ids come first, so that a rerun gets the same ones.
    Rows without a label, and labels without a document, are left out.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1))
        .select(F.col("doc_id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(limit)
    )
    # The number of ids is bounded by ``limit``, so this side always fits.
    return docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id")


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, limit: int = TRAINING_DOCUMENTS
) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of :func:`labelled_documents`, brought to the driver."""
    rows = labelled_documents(docs, labels, label, limit).toPandas()
    rows = rows.sort_values(["doc_id", "label", "text"], kind="stable")
    return list(rows["text"]), rows["label"].to_numpy(dtype=float)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Logistic regression weights by Newton's method; the last weight is the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - labels) + penalty * weights
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


# Words are stretches without a space or one of the control characters from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def written_spans(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    )
