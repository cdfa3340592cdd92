"""The reconciliation job: six report sections from two keyless tables.

Sections, in report order:

1. ``mismatched`` - each pair of edited rows, cell by cell, changes annotated;
2. ``only_in_source`` - unmatched source rows without a similar target row;
3. ``only_in_target`` - unmatched target rows without a similar source row;
4. ``matched_sample`` - at most 1000 source rows with an equal target row;
5. ``duplicates_in_source`` - every copy of rows repeated within the source;
6. ``duplicates_in_target`` - every copy of rows repeated within the target.

The job aligns the target to the source's types, runs the exact comparison
once (one grouped count over both sides, of which unmatched and repeated rows are kept), runs the similarity join
only on unmatched rows, ranks and pairs the edited rows, and writes every
section to its own folder, replacing any earlier run. Only schemas and counts
reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinrows.operators import exact, pairing, schema
from twinrows.operators.classify import SimilarityClassification
from twinrows.session import stored

SECTIONS = (
    ("mismatched", 1),
    ("only_in_source", 2),
    ("only_in_target", 3),
    ("matched_sample", 4),
    ("duplicates_in_source", 5),
    ("duplicates_in_target", 6),
)
NO_RECORDS = "No records"
MANIFEST = "manifest"
RUNS = "runs"
GROUPS = "groups"
FOLDER_OF = "of_"
ROW_NO = "__twr_row"
SHARE = "__twr_share"
ROWS_PER_FILE = 1_000_000
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)


#: Spark's CSV writer and reader otherwise strip blanks at the edges of values.
KEEP_BLANKS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class Reconciliation:
    """A source/target comparison whose sections are built lazily and written on demand.

    ``equality`` is ``"text"`` (rows equal when their row texts are) or ``"typed"``
    (every column equal, NULL equal to NULL). ``residual`` is ``"distinct"`` (edited
    rows paired once each) or ``"bag"`` (every copy paired). ``within`` names group
    columns: rows of different groups are never matched, scored or paired. With
    ``check_names=False``, tables whose column names differ are compared by position.
    ``similar``, called with the exact comparison, may return per side the identifiers
    known to have a similar row opposite, which saves the search for them.
    """

    def __init__(
        self,
        source: DataFrame,
        target: DataFrame,
        *,
        equality: str = "text",
        threshold=Fraction(1, 2),
        residual: str = "distinct",
        sample: int = 1000,
        check_names: bool = True,
        within: Sequence[str] = (),
        rows_per_file: int = ROWS_PER_FILE,
        similar: Callable[[exact.ExactComparison], dict[str, DataFrame]] | None = None,
    ):
        if residual not in ("distinct", "bag"):
            raise ValueError("residual must be 'distinct' or 'bag'")
        self.source = source
        self.target = schema.align_types(source, target, check_names)
        self.within = list(within)
        self.exact = exact.ExactComparison(source, self.target, equality, self.within)
        self.exact.settle()
        self.similarity = SimilarityClassification(self.exact, threshold, similar=similar and similar(self.exact))
        rows = self.similarity.residual_distinct() if residual == "distinct" else self.similarity.residual_bag()
        self.columns = list(source.columns)
        self.ranked = pairing.rank_residual(rows, self.columns, self.within)
        self.sample = sample
        self.rows_per_file = rows_per_file

    def check_balanced(self) -> None:
        """Fail, stating both counts, when the edited rows of the sides differ in number."""
        pairing.require_balanced(self.ranked, within=self.within)

    def pairs(self) -> DataFrame:
        """The edited rows of both sides, paired by rank."""
        return pairing.positional_pairs(self.ranked, self.columns, self.within)

    def mismatched(self) -> DataFrame:
        diff = pairing.cell_diff(self.pairs())
        return diff.select(pairing.ORDINAL, *[F.col(pairing._q(c)) for c in self.columns])

    def sections(self) -> dict[str, DataFrame]:
        return {
            "mismatched": self.mismatched(),
            "only_in_source": self.similarity.only_in(exact.SOURCE),
            "only_in_target": self.similarity.only_in(exact.TARGET),
            "matched_sample": self.exact.matched_sample(self.sample),
            "duplicates_in_source": self.exact.duplicates_in_source(),
            "duplicates_in_target": self.exact.duplicates_in_target(),
        }

    def write(self, path: str, fmt: str = "parquet") -> DataFrame:
        """Write the six sections as a new run under ``path`` and return its manifest.

        The count check runs first, so an unbalanced pairing writes nothing. Each
        run gets its own folder ``path/runs/<time>-<id>`` with one folder per
        section and the manifest, written last; nothing already under ``path`` is
        changed or removed. The newest run with a manifest is the current report
        (:func:`current_run`), so a rerun after a stop replaces every section at
        once and never appends to an earlier run. With group columns, every group
        has its own folder below ``groups``, which holds its sections, and the
        manifest counts each group's sections.
        """
        try:
            self.check_balanced()
            self.written_run = new_run_folder(path)
            manifest = self._write_groups(fmt) if self.within else self._write_sections(fmt)
            manifest.write.mode("errorifexists").parquet(f"{self.written_run}/{MANIFEST}")
        finally:
            self.release()
        return self.source.sparkSession.read.parquet(f"{self.written_run}/{MANIFEST}")

    def _write_sections(self, fmt: str) -> DataFrame:
        sections = self.sections()
        schemas = {}
        for name, _ in SECTIONS:
            section = _flat_for_csv(sections[name]) if fmt == "csv" else sections[name]
            schemas[name] = section.schema
            writer = section.write.mode("errorifexists").format(fmt)
            if fmt == "csv":
                writer = writer.options(header=True, escape='"', **KEEP_BLANKS)
            writer.save(f"{self.written_run}/{name}")
        return written_manifest(self.source.sparkSession, self.written_run, fmt, schemas)

    def _write_groups(self, fmt: str) -> DataFrame:
        if fmt == "csv":
            raise ValueError("a report with group columns needs a format with typed columns, such as parquet")
        folder = f"{self.written_run}/{GROUPS}"
        marks = {f"{FOLDER_OF}{name}": _folder_name(F.col(pairing._q(name))) for name in self.within}
        marked = {
            name: section.withColumns(marks).withColumn("section", F.lit(name))
            for name, section in self.sections().items()
        }
        # The pairs have columns of text; the other sections keep the types of the source and are written together.
        pairs = marked.pop("mismatched")
        for rows in (pairs, reduce(DataFrame.unionByName, marked.values())):
            gathered = gathered_by(rows, [*marks, "section"], self.rows_per_file)
            gathered.write.mode("append").format(fmt).partitionBy(*marks, "section").save(folder)
        types = {f.name: f.dataType for f in self.source.schema.fields if f.name in self.within}
        return group_manifest(self.source.sparkSession, folder, types, fmt)

    def release(self) -> None:
        """Drop cached intermediates; the written sections stay."""
        self.similarity.release()


def gathered_by(rows: DataFrame, keys: Sequence[str], most: int) -> DataFrame:
    """Bring the rows of each key together, so that a key's folder gets one file for every ``most`` rows.

    The rows are written and counted first. Those of a key that has more are dealt over as many tasks.
    """
    numbered = stored(rows.withColumn(ROW_NO, F.monotonically_increasing_id()), "report-rows")
    counts = stored(numbered.groupBy(*keys).agg(F.ceil(F.count("*") / most).alias(SHARE)), "report-counts")
    return numbered.join(counts, list(keys)).repartition(*keys, F.pmod(ROW_NO, SHARE)).drop(ROW_NO, SHARE)


def _folder_name(value: Column) -> Column:
    """A group value as text for a folder's name, where missing and empty values stay apart."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("missing"))


def new_run_folder(path: str) -> str:
    """A new run folder under ``path``; names sort by start time."""
    stamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%f")
    return f"{path.rstrip('/')}/{RUNS}/{stamp}-{uuid.uuid4().hex[:12]}"


def current_run(spark, path: str) -> str | None:
    """The newest run under ``path`` whose manifest was written, or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    runs = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{RUNS}")
    fs = runs.getFileSystem(conf)
    if not fs.exists(runs):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(runs) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{runs.toString()}/{name}/{MANIFEST}/_SUCCESS")):
            return f"{path.rstrip('/')}/{RUNS}/{name}"
    return None


def _flat_for_csv(df: DataFrame) -> DataFrame:
    """Lists, structs and maps as their report text, since CSV holds only scalars."""
    from twinrows.functions.text import cell_text

    cols = []
    for f in df.schema.fields:
        c = F.col("`" + f.name.replace("`", "``") + "`")
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            c = cell_text(c, f.dataType).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def written_manifest(spark, path: str, fmt: str = "parquet", schemas: dict | None = None) -> DataFrame:
    """(section, position, n_rows, note) counted from the written section folders."""
    parts = []
    for name, position in SECTIONS:
        reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').options(**KEEP_BLANKS)
        if schemas:
            reader = reader.schema(schemas[name])
        df = reader.format(fmt).load(f"{path}/{name}")
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("section"), F.lit(position).alias("position"), "n_rows"
        ))
    counts = parts[0]
    for more in parts[1:]:
        counts = counts.unionByName(more)
    return counts.select(
        "section",
        "position",
        "n_rows",
        F.when(F.col("n_rows") == 0, F.lit(NO_RECORDS)).alias("note"),
    )


def group_manifest(spark, folder: str, within: dict[str, T.DataType], fmt: str = "parquet") -> DataFrame:
    """(group..., section, position, n_rows, note), counted from the folders of all groups.

    Every group found in any section gets all six sections. Only folder names and
    row counts are read. An empty ``folder`` gives an empty manifest.
    """
    names = T.StructType([T.StructField(f"{FOLDER_OF}{name}", T.StringType()) for name in within])
    rows = spark.read.schema(names.add("section", T.StringType())).format(fmt).load(folder)
    values = [
        F.when(F.col(f"{FOLDER_OF}{name}") != "missing", F.expr(f"substr(`{FOLDER_OF}{name}`, 2)")).cast(kind).alias(name)
        for name, kind in within.items()
    ]
    per_section = [F.count_if(F.col("section") == name).alias(name) for name, _ in SECTIONS]
    counts = rows.groupBy(*[f"{FOLDER_OF}{name}" for name in within]).agg(*per_section).select(*values, *[name for name, _ in SECTIONS])
    entries = [F.struct(F.lit(name).alias("section"), F.lit(at).alias("position"), F.col(name).alias("n_rows")) for name, at in SECTIONS]
    listed = counts.select(*within, F.inline(F.array(*entries)))
    return listed.withColumn("note", F.when(F.col("n_rows") == 0, F.lit(NO_RECORDS)))
