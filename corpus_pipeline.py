"""From raw documents to packed training sequences: filter twice, deduplicate, redact and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. Both
quality models are trained on that directory's labelled documents, because filtered input has too few
negative examples. Every stage except the last returns only the columns of the ``documents`` table.
Empty input produces empty output, and text is never truncated.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from liftscope.llm.packing import pack_tokens
from liftscope.llm.pieces import encode_pieces, load_vocabulary
from liftscope.llm.pii import fit_span_classifier, redact_personal_data
from liftscope.llm.quality_classifier import filter_by_quality, fit_quality_classifier
from liftscope.llm.quality_rules import filter_by_rules, learn_rules
from liftscope.llm.queries import site_columns, table
from liftscope.llm.simhash import drop_near_duplicates
from liftscope.runtime import new_scratch_path
from liftscope.session import build_session
from liftscope.sources.outputs import Folder, get_latest_version, publishing

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null text is scored as empty; duplicates get the same result."""
    classifier = fit_quality_classifier(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return filter_by_quality(
        docs.select(*DOCUMENT_COLUMNS), classifier, **site_columns()
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty text. Duplicates get the same result."""
    rules = learn_rules(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return filter_by_rules(docs.select(*DOCUMENT_COLUMNS), rules)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Null and empty texts form one cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and update ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_personal_data(
        docs.select(*DOCUMENT_COLUMNS), fit_span_classifier(docs)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ``ids``, ``pieces`` and their ``doc_ids``.

    Each text is tokenized once, losslessly. Null or empty text produces no tokens and is omitted.
    Duplicate rows are all packed, but never into the same sequence.
    """
    token_ids = encode_pieces("text", load_vocabulary())
    text_hash = xxhash64("text")
    sequences = pack_tokens(
        docs.select(
            "doc_id", "source", token_ids.alias("ids"), text_hash.alias("cluster")
        )
    )
    return sequences.selectExpr("bin_id", "pieces.doc_id AS doc_ids", "ids", "pieces")


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", deduplicate),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes a ``rows`` Parquet table to its own subdirectory of ``output``, which defaults to a new
    path in shared cluster storage. The next stage reads it back, so executor loss never recomputes an earlier
    stage. An accompanying ``report`` records the stage's input path and its input and output row counts.

    With ``resume``, a stage is skipped if its latest completed version has the same input path, so an
    interrupted run continues where it stopped. The input tables must not change between runs.
    """
    output_dir = Folder(spark, output or new_scratch_path(spark, "corpus"))
    docs = table(spark, sf_dir, "documents")
    origin = sf_dir
    for name, stage in STAGES:
        version = _find_results_by_origin(output_dir / name, origin) if resume else None
        if version is None:
            with publishing(spark, output_dir.path_of(name)) as version:
                stage_df = version.write_table("rows", stage(spark, docs, sf_dir))
                version.write_json(
                    "report",
                    {
                        "input": origin,
                        "rows_in": docs.count(),
                        "rows_out": stage_df.count(),
                    },
                )
        docs = version.read_table("rows")
        origin = version.path
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="output folder; each run adds a version per stage",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that an interrupted run completed",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.tables, args.output, args.resume)
    for name, _ in STAGES:
        version = get_latest_version(spark, Folder(spark, args.output).path_of(name))
        report = version.read_json("report")
        print(
            f"{name}: {report['rows_in']:,} rows in, {report['rows_out']:,} out, at {version.path_of('rows')}"
        )


def _find_results_by_origin(stage_dir: Folder, origin: str) -> Folder | None:
    with suppress(FileNotFoundError):
        version = get_latest_version(stage_dir.spark, stage_dir.path)
        if version.read_json("report")["input"] == origin:
            return version
    return None


if __name__ == "__main__":
    main()
