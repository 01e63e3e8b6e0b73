"""From raw documents to token ids, in five stages that a training corpus goes through.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table, which is written and
read again before the next one: ``docs`` is what the stage before it kept, and
``sf_dir`` the folder with the tables.  All but the last return the columns of the
documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from brisa.llm import mixing, pieces, quality_classifier, secrets, similar
from brisa.llm.store import saved
from brisa.sources.tables import table_path


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    labels = quality_classifier.learned_labels(spark.read.parquet(table_path(sf_dir, "labels")))
    network = quality_classifier.fit_classifier(docs, labels)
    scored = quality_classifier.classify(docs, network, into="__score")
    return scored.filter("__score >= 0.5").select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones, that with the smallest id."""
    return similar.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret."""
    ratios = secrets.train_ratios(secrets.labelled_strings(docs, "doc_id", "text"))
    found = secrets.find_secrets(docs, ratios, into="__secrets")
    return secrets.mask_secrets(found, spans="__secrets").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sampled segmentation of every document: ``doc_id, source, pieces``."""
    words = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_pieces(docs.select("doc_id", "source", "text"), words).drop("text")


STAGES = [
    ("quality classifier", drop_poor),
    ("n-gram Jaccard join", drop_similar),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
