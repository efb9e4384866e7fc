"""From crawled documents to packed training sequences.

Each stage takes the documents that the stage before it kept, as a table of their own, and decides
about all of them. All but the last return documents with the columns they came with; columns that
an operator adds never replace a document's own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.llm.decontamination import find_benchmark_passages
from docgraph.llm.language import identify_languages, learn_languages, piece_vocabulary
from docgraph.llm.near_duplicates import near_duplicates
from docgraph.llm.packing import pack_documents
from docgraph.llm.surrogates import replace_personal_data
from docgraph.llm.tables import read_table
from docgraph.session import scratch_path

#: Environment variable with the secret that surrogates are drawn with.
SURROGATE_SECRET = "SURROGATE_SECRET"


#: Documents whose language is less probable than this go.
LEAST_LANGUAGE_SCORE = 0.9


def _whole(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns beside the whole row, so that an operator's columns can't clash."""
    return docs.select(F.struct("*").alias("document"), *columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str, wanted: tuple[str, ...] | None = None,
                         least_score: float = LEAST_LANGUAGE_SCORE) -> DataFrame:
    """Documents that are surely in one of the wanted languages, or of all that documents are labelled
    with if none are named.

    Texts that are null or have no letter go, and those whose language is less probable than
    ``least_score``: mixtures, codes and lists of names. If no document is labelled, no language is
    known and all stay.
    """
    model = learn_languages(docs, piece_vocabulary())
    if not model.languages:
        return docs
    judged = identify_languages(_whole(docs, "text"), model)
    kept = F.col("lang_pred").isin(*(wanted or model.languages)) & (F.col("score") >= least_score)
    return judged.where(kept).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the least id.

    Ids may repeat or be missing, so rows are told apart by a number of their own, which is written
    with them. A row without an id stays only if no other in its group has one.
    """
    path = scratch_path(spark, "numbered-documents")
    _whole(docs, F.monotonically_increasing_id().alias("row")).write.parquet(path)
    numbered = spark.read.parquet(path)
    place = F.struct(F.isnull("document.doc_id").alias("unnamed"), F.col("document.doc_id").alias("doc_id"), "row")
    groups = near_duplicates(numbered.select(place.alias("place"), F.col("document.text").alias("text")), "place")
    gone = groups.where("component <> place").select("place.row")
    return numbered.join(gone, "row", "left_anti").select("document.*")


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = find_benchmark_passages(_whole(docs, "text"), read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("spans") == 0).select("document.*")


def replace_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with made-up personal data instead of real; their lengths are counted anew.

    The surrogates' secret comes from the environment. Without one, a random secret is drawn: the
    surrogates are then consistent within this run only.
    """
    secret = os.environ.get(SURROGATE_SECRET) or os.urandom(16).hex()
    new = replace_personal_data(_whole(docs, "text"), secret)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(docs.dtypes).get("n_chars", "int"))}
    return new.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of fixed length, one row per document piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("personal_data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; each result is written to the shared checkpoint folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
