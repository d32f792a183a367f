"""XML dump records to raw all-string tables.

Gathered dump files arrive as lines ``(file, line_no, line)``: one ``<row .../>``
record per line, plus a declaration, the root element and its closing tag. Each
line is parsed on its own with Spark's built-in XML parser (``from_xml``), so a
file of any size spreads over all tasks with no shuffle. Parsing keeps values as
written (no trimming), decodes entity and character references, matches attribute
names without case, keeps empty values empty and leaves missing attributes null.
A line that starts a ``<row`` but is not a complete element lands in quarantine.

File names carry the entity and the site: ``<site>.<domain>/<Entity>.xml`` or
``<Entity>_<site>.xml``, where a trailing copy marker such as `` (1)`` is dropped
from the site. Entity names match without case.

For files whose records span several lines or share a line,
:func:`read_dump_files` parses by XML structure with the XML file reader instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.schemas import ENTITIES, Entity, entity

CORRUPT = "_corrupt_record"
_ROW_START = r"^\s*<row"


def _all_attributes() -> list[str]:
    seen: dict[str, str] = {}
    for e in ENTITIES.values():
        for a in e.attributes:
            seen.setdefault(a.lower(), a)
    return list(seen.values())


def _parse_schema(attributes: list[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(f"_{a}", T.StringType()) for a in attributes] + [T.StructField(CORRUPT, T.StringType())]
    )


XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}


def entity_of(file: Column) -> Column:
    """Canonical entity name from a dump file name (null when it names no entity)."""
    base = F.regexp_extract(file, r"([^/]*)$", 1)
    stem = F.lower(F.regexp_extract(base, r"^([^._]*)", 1))
    out = F.lit(None).cast("string")
    for e in ENTITIES.values():
        out = F.when(stem == F.lit(e.name.lower()), F.lit(e.name)).otherwise(out)
    return out


def site_of(file: Column) -> Column:
    """Site from a dump file name: the folder of ``E.xml`` up to its first dot, or the
    text between the first ``_`` and the first ``.`` of ``E_<site>.xml`` without a
    trailing `` (n)`` copy marker."""
    base = F.regexp_extract(file, r"([^/]*)$", 1)
    folder = F.regexp_extract(file, r"([^/]*)/[^/]*$", 1)
    suffix = F.regexp_extract(base, r"^[^_.]*_([^.]*)", 1)
    return F.when(
        F.regexp_extract(base, r"^[^.]*", 0).contains("_"), F.regexp_replace(suffix, r" \(\d+\)$", "")
    ).otherwise(F.substring_index(folder, ".", 1))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``entity``, ``sites``, ``is_row`` (a line starting ``<row``) and the parsed record."""
    clean = F.regexp_replace(F.col("line"), r"\r$", "")
    is_row = clean.rlike(_ROW_START)
    parsed = F.when(is_row, F.from_xml(clean, _parse_schema(_all_attributes()), XML_OPTIONS))
    return lines.select(
        "file", "line_no", "line",
        entity_of(F.col("file")).alias("entity"), site_of(F.col("file")).alias("sites"),
        is_row.alias("is_row"), parsed.alias("rec"),
    ).withColumn("complete", F.col("is_row") & F.col(f"rec.{CORRUPT}").isNull())


def _raw_columns(e: Entity) -> list[Column]:
    return [F.col(f"rec._{a}").alias(a) for a in e.attributes] + [F.col("sites")]


def parse_dump_lines(lines: DataFrame, entity_name: str) -> tuple[DataFrame, DataFrame]:
    """``(raw, quarantine)`` for one entity from dump lines.

    ``raw`` has the entity's attributes then ``sites``, all strings, one row per
    complete record line (a line in two files gives two rows). ``quarantine`` holds
    ``(file, line_no, line, entity, sites)`` of row lines that are not complete
    elements. An unknown entity name raises ``ValueError``.
    """
    return records_of(classify_lines(lines), entity_name)


def records_of(classified: DataFrame, entity_name: str) -> tuple[DataFrame, DataFrame]:
    """As :func:`parse_dump_lines`, from lines that :func:`classify_lines` has parsed."""
    e = entity(entity_name)
    c = classified.where(F.col("entity") == F.lit(e.name))
    raw = c.where(F.col("complete")).select(*_raw_columns(e))
    quarantine = c.where(F.col("is_row") & ~F.col("complete")).select("file", "line_no", "line", "entity", "sites")
    return raw, quarantine


def load_audit(lines: DataFrame) -> DataFrame:
    """``(entity, sites, n_rows, n_rejected)`` per entity and site with any row line."""
    c = classify_lines(lines).where(F.col("is_row") & F.col("entity").isNotNull())
    return c.groupBy("entity", "sites").agg(
        F.count_if(F.col("complete")).alias("n_rows"),
        F.count_if(~F.col("complete")).alias("n_rejected"),
    )


def file_log(lines: DataFrame) -> DataFrame:
    """``(file, entity, sites, n_rows, n_rejected)``: one row per file seen in ``lines``."""
    return log_of(classify_lines(lines))


def log_of(classified: DataFrame) -> DataFrame:
    """As :func:`file_log`, from lines that :func:`classify_lines` has parsed."""
    return classified.groupBy("file", "entity", "sites").agg(
        F.count_if(F.col("complete")).alias("n_rows"),
        F.count_if(F.col("is_row") & ~F.col("complete")).alias("n_rejected"),
    )


def write_raw(raw: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a raw table as gzip Parquet split by site."""
    raw.write.mode(mode).option("compression", "gzip").partitionBy("sites").parquet(path)
    return path


def read_raw(spark: SparkSession, path: str, entity_name: str) -> DataFrame:
    """Read a raw table written by :func:`write_raw`, columns in registry order."""
    e = entity(entity_name)
    return spark.read.schema(e.raw_schema()).parquet(path).select(*e.attributes, "sites")


def read_dump_files(spark: SparkSession, paths: list[str], entity_name: str,
                    file_name: Column | None = None) -> DataFrame:
    """Parse dump files by XML structure, whatever their line layout.

    Records may span several lines or share a line. ``file_name`` is the column
    giving each record's logical file name (default: the file's path); the entity
    filter and the site come from it. Returns the raw columns plus ``file``.
    Each file is parsed whole by one task, as XML cannot be split at arbitrary bytes.
    """
    e = entity(entity_name)
    schema = T.StructType([T.StructField(f"_{a}", T.StringType()) for a in e.attributes])
    df = (
        spark.read.format("xml").option("rowTag", "row").option("ignoreSurroundingSpaces", "false")
        .option("mode", "FAILFAST").schema(schema).load(paths)
    )
    name = file_name if file_name is not None else F.col("_metadata.file_path")
    named = df.select(*[F.col(f"_{a}").alias(a) for a in e.attributes], name.alias("_file"))
    return named.where(entity_of(F.col("_file")) == F.lit(e.name)).select(
        *e.attributes, site_of(F.col("_file")).alias("sites"), F.col("_file").alias("file")
    )


def read_all_sites(spark: SparkSession, root: str, entity_name: str) -> DataFrame:
    """Gather one entity's XML files from every site under ``root`` (duplicates kept).

    Both layouts are read: ``root/<site>.<domain>/<Entity>.xml`` and
    ``root/<Entity>_<site>.xml``; entity names match without case.
    """
    e = entity(entity_name)
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = []
    for pattern in (f"{root.rstrip('/')}/*/*.xml", f"{root.rstrip('/')}/*.xml"):
        for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern)) or []:
            name = status.getPath().getName()
            stem = name.split("_", 1)[0].split(".", 1)[0]
            if stem.lower() == e.name.lower():
                paths.append(status.getPath().toString())
    if not paths:
        return spark.createDataFrame([], e.raw_schema()).withColumn("file", F.lit(None).cast("string"))
    return read_dump_files(spark, sorted(paths), e.name)
