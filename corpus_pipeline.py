"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, folder) and returns what the next one reads; ``run`` writes
every stage's result as Parquet below the checkpoint folder and reads it back, so a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailydiff.llm.common import stored
from dailydiff.llm.mixing import LEVELS, mix_sources, with_domain
from dailydiff.llm.near_duplicates import keep_one
from dailydiff.llm.packing import pack, read_vocabulary
from dailydiff.llm.pseudonyms import pseudonymise
from dailydiff.llm.quality import fit_quality, keep_good
from dailydiff.session import load_table

#: The session setting that holds the key of the pseudonyms.  Without it they are made with a known
#: key, so whoever guesses a value can check the guess: enough for trials, not for real data.
KEY_SETTING, TRIAL_KEY = "spark.dailydiff.pseudonymKey", "corpus"


def reject_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules and the model trained on ``labels``."""
    return keep_good(docs, fit_quality(docs, load_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one(docs)


def replace_personal_values(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal values."""
    done = pseudonymise(docs, spark.conf.get(KEY_SETTING, TRIAL_KEY))
    return done.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else done


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Select documents so that domains, languages and sources have their target weights."""
    # All columns travel in one, so none clashes with those that the mix adds.
    rows = with_domain(docs.select(F.struct("*").alias("row"), "doc_id", "text", "lang", "source"))
    return mix_sources(rows, levels=LEVELS, max_epochs=1).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens."""
    return pack(docs, read_vocabulary())


STAGES = [
    ("quality rules", reject_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("pseudonyms", replace_personal_values),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; returns the packed pieces."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
