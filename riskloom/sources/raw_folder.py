"""Reader for the raw landing zone, which holds CSV files under ``purchases/``, ``cards/`` and ``ranges/``."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.coercion import ValidationResult, validate_records
from riskloom.operators.ordered import with_row_number
from riskloom.operators.skew import join_lookup
from riskloom.schemas import LABEL, ROW_ID
from riskloom.sources import files
from riskloom.sources.landing import LAYOUTS, Layout, check_files, parse_lines
from riskloom.workspace import materialize

# A record spanning more lines than this is assumed to be caused by an unbalanced quote.
MAX_RECORD_LINES = 100_000


@dataclass(frozen=True)
class RawFolder:
    """Loads the three raw datasets by name as typed DataFrames.

    Files may vary in layout, use LF or CRLF line endings and start with a byte order mark. Large files are split across
    tasks. ``row_id`` is the global line number across the sorted files. With ``multiline``, files are treated as table
    exports: quoted fields may contain line breaks, an existing ``row_id`` is kept, and the label column is required.
    """

    spark: SparkSession
    root: str
    multiline: bool = False

    def path(self, dataset: str) -> str:
        """Return the default path of a dataset."""
        return f"{self.root}/{dataset}"

    def lines(self, dataset: str, path: str | None = None) -> DataFrame:
        """Read every line of a dataset's files. An explicit ``path`` overrides the default."""
        separator = "\n" if self.multiline else None
        text_df = self.spark.read.text(
            self._existing_path(dataset, path),
            lineSep=separator,
            recursiveFileLookup=True,
        )
        lines_df = _number_lines(text_df)
        return (
            _merge_multiline_records(lines_df) if self.multiline else lines_df
        ).withColumn("dataset", F.lit(dataset))

    def records(self, dataset: str, path: str | None = None) -> DataFrame:
        """Return the parsed records of a dataset, with field values left as strings."""
        lines_df = self.lines(dataset, path)
        layout = LAYOUTS[dataset]
        if not self.multiline:
            return parse_lines(lines_df, layout)
        layout_with_id = Layout(
            {**layout.types, "_own_id": "bigint"}, (*layout.header_names, ROW_ID)
        )
        records_df = parse_lines(lines_df, layout_with_id, required=[LABEL])
        return records_df.withColumn(
            ROW_ID, F.coalesce(F.col("_own_id").try_cast("bigint"), ROW_ID)
        ).drop("_own_id")

    def load(
        self, dataset: str, path: str | None = None, strict: bool = False
    ) -> ValidationResult:
        """Validate a dataset and return its typed rows along with the quarantined records."""
        return validate_records(
            self.records(dataset, path), LAYOUTS[dataset].types, strict
        )

    def table(self, dataset: str, path: str | None = None) -> DataFrame:
        """Return only the accepted rows of a dataset, with ``row_id`` and the declared columns."""
        return self.load(dataset, path).accepted.drop("file_name")

    def tables(self) -> dict[str, DataFrame]:
        """Return all three datasets, keyed by name."""
        return {dataset: self.table(dataset) for dataset in LAYOUTS}

    def check(self) -> DataFrame:
        """Check every non-empty file against the expected layout of its dataset."""
        return check_files(reduce(DataFrame.unionByName, map(self.lines, LAYOUTS)))

    def _existing_path(self, dataset: str, path: str | None) -> str:
        if dataset not in LAYOUTS:
            raise ValueError(
                f"Unknown data set {dataset!r}; expected one of {', '.join(LAYOUTS)}."
            )
        path = path or self.path(dataset)
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"The raw data set {dataset!r} is not at {path}.")
        return path


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` with its ``file_name`` and a 1-based ``line_id``, without shuffling the lines.

    Each file block is read in order, so a line's number is its position in the block plus the line count of all earlier
    blocks. File splits can differ between scans, so both values are derived from a single materialized scan.
    """
    scan_df = materialize(
        text_df.select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    block_key = ["file_name", "block"]
    sizes_df = scan_df.groupBy(*block_key).agg(
        F.count("*").alias("size"), F.max("place").alias("last_place")
    )
    offsets_df = sizes_df.select(
        *block_key,
        (F.sum("size").over(Window.orderBy(*block_key)) - F.col("last_place")).alias(
            "shift"
        ),
    )
    numbered_df = join_lookup(scan_df, offsets_df, block_key, spread_by="place")
    return numbered_df.selectExpr("place + shift AS line_id", "file_name", "line")


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each record with line breaks in quoted fields. Only those lines are shuffled.

    Within a file, lines with an odd number of quotes alternately start and end a multiline record.
    """
    has_odd_quotes = F.expr(
        """(octet_length(line) - octet_length(replace(line, '"'))) % 2 = 1"""
    )
    boundaries_df = with_row_number(
        lines_df.filter(has_odd_quotes).drop("line"), "turn", ["file_name"], ["line_id"]
    )
    quote_error_sql = "raise_error(concat(file_name, ' has a stray quote.'))"
    multiline_ids_df = (
        boundaries_df.groupBy("file_name", F.expr("(turn + 1) DIV 2"))
        .agg(F.min("line_id").alias("first"), F.max("line_id").alias("last"))
        .withColumn(
            "last",
            F.expr(f"IF(last - first < {MAX_RECORD_LINES}, last, {quote_error_sql})"),
        )
        .selectExpr("first", "explode(sequence(first, last)) AS line_id")
    )
    tagged_df = join_lookup(
        lines_df, multiline_ids_df, ["line_id"], "left", spread_by="line_id"
    )
    merged_df = (
        tagged_df.filter("first IS NOT NULL")
        .groupBy("first", "file_name")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("line_id", "line"))).line, "\n"
            )
        )
    )
    line_without_cr = F.expr(
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    return (
        tagged_df.filter("first IS NULL")
        .drop("first")
        .union(merged_df)
        .withColumn("line", line_without_cr)
    )
