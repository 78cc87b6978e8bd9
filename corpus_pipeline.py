"""Pipeline that turns raw documents into packed training sequences in five stages, each persisted as a Parquet table.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve their input
columns. Empty input produces empty output, and every stage tolerates null or duplicate ids.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.language import LanguageModel
from riskloom.llm.packing import tokenize_and_split, pack_pieces
from riskloom.llm.queries import load_packing_vocabulary, read_corpus_table
from riskloom.llm.secret_scan import find_secrets, mask_secrets
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.session import build_session
from riskloom.sources.files import is_write_complete
from riskloom.sources.tables import write_table
from riskloom.workspace import scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents, and drop documents that match no known language.

    Drops texts that are null, empty, have no letters, or are spelt mostly unlike any known language. Very short texts
    and texts in a closely related language may pass. A null ``lang`` alone does not cause a row to be dropped.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash of 3-word shingles, keeping the lowest id per cluster linked by Hamming distance <= 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials and well-known example keys, and update ``n_chars`` for changed texts. No rows are dropped."""
    refreshed_columns = (
        {"n_chars": F.length("text")} if "n_chars" in docs.columns else {}
    )
    return mask_secrets(docs, find_secrets(docs), refreshed=refreshed_columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and split the documents, and pack the pieces, with their ``ids``, into sequences of 2,048 tokens."""
    return pack_pieces(tokenize_and_split(docs, load_packing_vocabulary(spark)))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    start_at: str | None = None,
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, and return the packed pieces.

    Each stage's output is written under its name in ``work_dir``, by default a temporary application-scoped directory.
    To resume after an interruption or a benchmark change, set ``start_at`` to the first stage to rerun. It reads the
    previous stage's output from ``work_dir``, and raises ``FileNotFoundError`` if that write is incomplete.
    """
    stage_names = [name for name, _ in STAGES]
    if start_at not in (None, *stage_names):
        raise ValueError(f"The stages are {', '.join(stage_names)}.")
    work_dir = work_dir or scratch_folder(spark, "corpus")
    start_index = stage_names.index(start_at) if start_at else 0
    if start_index == 0:
        docs = read_corpus_table(spark, data_dir, "documents")
    elif is_write_complete(
        spark, input_path := f"{work_dir}/{stage_names[start_index - 1]}"
    ):
        docs = spark.read.parquet(input_path)
    else:
        raise FileNotFoundError(
            f"{input_path} is not complete, so the run must start earlier."
        )
    for name, stage in STAGES[start_index:]:
        docs = write_table(stage(spark, docs, data_dir), f"{work_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline under ``spark-submit``, and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with the Parquet tables documents and benchmark"
    )
    parser.add_argument(
        "work_dir", help="the shared folder that gets the table of each stage"
    )
    parser.add_argument(
        "--start-at",
        choices=[name for name, _ in STAGES],
        help="the first stage to run again",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.data_dir, args.work_dir, args.start_at)
    for name, _ in STAGES:
        if is_write_complete(spark, output_path := f"{args.work_dir}/{name}"):
            print(name, spark.read.parquet(output_path).count())


if __name__ == "__main__":
    main()
