"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py WAREHOUSE OUTPUT

Every stage takes `(spark, docs, sf_dir)`. All but the last preserve the input columns, regardless
of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from linemill.llm.decontamination import decontaminate
from linemill.llm.jaccard import JaccardJoin
from linemill.llm.pii import default_detector
from linemill.llm.quality import QualityRules
from linemill.llm.queries import encode_documents
from linemill.llm.tables import table
from linemill.operators.rows import limit_output_files
from linemill.session import start_session
from linemill.storage import files, scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, null, repetitive or outliers for their language."""
    return limit_output_files(QualityRules().keep(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest id.

    Identical rows are deduplicated too. Null texts and texts with no words never match and are kept.
    """
    return limit_output_files(JaccardJoin().deduplicate(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark. Null texts are kept."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, preserving all rows and null texts."""
    return default_detector(spark).redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row, with digests of the ids and decoded text. Null text has no ids."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, keep: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet.

    Outputs are written to the `keep` directory, or to the shared scratch directory by default.
    Rerunning with the same `keep` resumes an interrupted run after its last completed stage.
    """
    output_dir = keep or scratch.new_scratch_path(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for stage_number, (stage_name, stage_fn) in enumerate(STAGES, 1):
        path = f"{output_dir}/{stage_number}-{stage_name}"
        if not files.is_complete(spark, path):
            files.move_to_backup(spark, path)
            with scratch.scope(spark):
                stage_fn(spark, docs, sf_dir).write.options(
                    **files.MARK_COMPLETION
                ).parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "warehouse", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    args = parser.parse_args()
    run(start_session("corpus_pipeline"), args.warehouse, args.output)


if __name__ == "__main__":
    main()
