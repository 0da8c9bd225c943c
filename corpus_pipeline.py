"""From raw documents to a training mix, in five stages.

Each stage reads what the one before it kept, as Parquet in the shared
checkpoint folder, so a lost executor or a failed stage repeats only its own
work.  All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iocpulse.llm.decontaminate import find_test_passages
from iocpulse.llm.mixture import mix_sources
from iocpulse.llm.personal import mask_personal_data
from iocpulse.llm.similar import similar_documents
from iocpulse.llm.toxicity import score_toxicity
from iocpulse.session import scratch_folder
from iocpulse.sources.tables import read_table

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are toxic with a probability of 0.7 or more."""
    scored = score_toxicity(docs, read_table(spark, sf_dir, "labels"), carry=True)
    return scored.where(F.col("score") < TOXIC).select("document.*")


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of `docs` as structs `document`, in a written table that gives each a number `row` of its own.

    Ids may be missing or shared, and columns of `docs` may have any name.
    """
    path = scratch_folder(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")).write.parquet(path)
    return spark.read.parquet(path)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of similar documents, that with the smallest id; a missing id comes last."""
    rows = _numbered(spark, docs)
    doc_id = F.col("document.doc_id")
    first = F.min(F.struct(doc_id.isNull().alias("missing"), doc_id.alias("doc_id"), "row")).alias("first")
    kept = (similar_documents(rows.select("row", "document.text"), "row").join(rows, "row")
            .groupBy("class_id").agg(first).select("first.row"))
    return rows.join(kept, "row", "left_semi").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a passage of a benchmark item."""
    found = find_test_passages(docs, read_table(spark, sf_dir, "benchmark"), carry=True)
    return found.where("n_hit = 0").select("document.*")


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emits each document as often as the mix of sources takes it, numbered in `copy`.

    A column `copy` that the documents already have gives way to that number.
    """
    rows = _numbered(spark, docs)
    sized = rows.select("row", "document.text", "document.source", "document.doc_id")
    copies = mix_sources(sized, "row", order="doc_id").where("copies > 0").select("row", F.col("copies").cast("int"))
    others = [F.col("document")[c].alias(c) for c in docs.columns if c.lower() != "copy"]
    return rows.join(copies, "row").select(*others, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix that all stages make of the documents table in `sf_dir`."""
    folder = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
