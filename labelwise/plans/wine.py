"""Wine lab results: raw ``;`` files and typed red/white tables.

The raw files train a Gaussian model of the tasting grade after every header
copy and malformed line is set aside; the typed tables are tagged with their
colour, merged and used to tell red from white.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.functions.hashing import split_side
from labelwise.operators.gaussian import class_feature_stats, fit_gaussian, unpivot_features
from labelwise.operators.metrics import accuracy_summary, confusion_counts
from labelwise.operators.neighbors import align_predictions, knn_join, majority_vote
from labelwise.operators.selection import select_features
from labelwise.operators.split import add_split
from labelwise.operators.validation import usable_rows
from labelwise.plans import duckdb_sql as S
from labelwise.session import materialise, run_folder
from labelwise.sources import lines as L
from labelwise.sources.csv import write_csv
from labelwise.sources.tables import WINE_FEATURES, read_table
from labelwise.sources.text_files import read_written_line_files, write_line_files

FEATURES = list(WINE_FEATURES)
SPLIT_SEED = 42


def wine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lab result files as a lines table."""
    return read_table(spark, data_dir, "wine_lines")


# ------------------------------------------------------------ raw lab files
def delimited_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lab file line split at every ';', empty fields and quotes kept."""
    return L.delimited_fields(L.clean_lines(wine_lines(spark, data_dir)))


def strip_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab file lines with every copy of the header removed."""
    return L.strip_header_rows(wine_lines(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the lab file lines that cannot become labelled examples, with the reason, to a quarantine table; return it."""
    return spark.read.parquet(write_quarantine(spark, wine_lines(spark, data_dir), path or run_folder(spark, "wine-quarantine")))


def file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lab file: all lines, header copies, valid and rejected lines."""
    return L.lab_file_summary(wine_lines(spark, data_dir))


def labeled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, features, label) for every valid lab line."""
    return L.lab_examples(wine_lines(spark, data_dir))


def write_quarantine(
    spark: SparkSession, lines: DataFrame, path: str, header: str | None = None, sep: str = ";"
) -> str:
    """Write the rejected lines to a parquet quarantine table at ``path``."""
    L.lab_quarantine(lines, sep, header=header).write.mode("overwrite").parquet(path)
    return path


def _as_files(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write every lab file as one text file and return the lines read from them, with their line ids."""
    cleaned = L.clean_lines(lines)
    read = read_written_line_files(spark, write_line_files(cleaned, path, one_file_each=True))
    return read.join(cleaned.select("file", "line_no", "line_id"), ["file", "line_no"])


def _grade_predictions(spark: SparkSession, lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    return grade_predictions_from_lines(spark, lines, quarantine_path)


def grade_predictions_from_lines(
    spark: SparkSession, lines: DataFrame, quarantine_path: str | None = None, sep: str = ";"
) -> DataFrame:
    """Gaussian hold-out predictions on a lines table (line_id, file, line_no, line) of ``sep`` lab files."""
    header = L.first_file_header(lines) or ""
    if quarantine_path:
        write_quarantine(spark, lines, quarantine_path, header, sep)
    examples = L.lab_examples(lines, sep, header=header)
    names = [f"x{j + 1}" for j in range(len(header.split(sep)) - 1)]
    wide = examples.select(
        "line_id", "label", *[F.get("features", j).alias(n) for j, n in enumerate(names)]
    ).withColumn("split", split_side("line_id", SPLIT_SEED))
    model = fit_gaussian(wide.where(F.col("split") == "train"), names, "label")
    return model.predict(wide.where(F.col("split") == "test"))


def gnb_holdout(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Hold-out accuracy of the Gaussian grade model on the valid lab lines.

    The lab files are written as files to ``work``/files and read from there;
    rejected lines go to a quarantine table at ``work``/quarantine.
    """
    work = work or run_folder(spark, "wine-holdout")
    lines = materialise(_as_files(spark, wine_lines(spark, data_dir), f"{work}/files"))
    return accuracy_summary(_grade_predictions(spark, lines, f"{work}/quarantine"))


def gnb_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the Gaussian grade model on the valid lab test lines."""
    return confusion_counts(_grade_predictions(spark, wine_lines(spark, data_dir)))


# ------------------------------------------------------- typed red and white
def tag_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red rows with color 1 and white rows with color 0, concatenated by column position."""
    red = read_table(spark, data_dir, "wine_red").withColumn("color", F.lit(1))
    white = read_table(spark, data_dir, "wine_white").withColumn("color", F.lit(0))
    return red.union(white)


def tagged_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tagged union as one CSV file with a header and return what was written."""
    merged = tag_colour(spark, data_dir)
    path = out_dir or run_folder(spark, "wine-merged")
    write_csv(merged, path, single_file=True)
    return spark.read.schema(merged.schema).option("header", True).csv(path)


def colour_gnb_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of a Gaussian model telling red (1) from white (0) wine."""
    merged = tag_colour(spark, data_dir)
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    df = add_split(merged.where(cond), "sample_id", SPLIT_SEED)
    model = fit_gaussian(df.where(F.col("split") == "train"), FEATURES, "color")
    predicted = model.predict(df.where(F.col("split") == "test"))
    return confusion_counts(predicted, "color", "prediction")


def grade_knn_holdout(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k-NN hold-out of the quality grade on the typed red and white results.

    Loaded-twice rows are one sample (one row per sample_id); samples with a
    missing measurement or grade are left out.  The split hashes sample_id.
    Reports both sizes and the accuracy.
    """
    merged = tag_colour(spark, data_dir).dropDuplicates(["sample_id"])
    cond = F.col("quality").isNotNull()
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    df = add_split(merged.where(cond), "sample_id", SPLIT_SEED).select(
        F.col("sample_id").alias("id"), F.col("quality").alias("label"), "split", *FEATURES
    )
    train = df.where(F.col("split") == "train")
    test = df.where(F.col("split") == "test")
    sizes = {r["split"]: r["n"] for r in df.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_train, n_test = sizes.get("train", 0), sizes.get("test", 0)
    votes = majority_vote(knn_join(train, test, k, FEATURES, train_rows=n_train, query_rows=n_test))
    summary = accuracy_summary(align_predictions(test.select("id", "label"), votes))
    return summary.select(F.lit(n_train).cast("bigint").alias("train_rows"), "test_rows", "correct", "accuracy")


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test samples whose eleven measurements also occur in the training side of the same colour, with the number of such twins.

    Null equals null and NaN equals NaN.  Training samples are counted per record
    first, so a record that occurs very often is one row of the join.
    """
    samples = add_split(tag_colour(spark, data_dir).dropDuplicates(["color", "sample_id"]), "sample_id", SPLIT_SEED)
    record = ["color", *FEATURES]
    graded = samples.where(F.col("split") == "train").groupBy(*record, "quality").agg(F.count("*").alias("n"))
    by_grade = F.map_from_entries(F.collect_list(F.when(F.col("quality").isNotNull(), F.struct("quality", "n"))))
    known = graded.groupBy(*record).agg(F.sum("n").alias("twins"), by_grade.alias("_grades"))
    known = known.select("twins", "_grades", *[F.col(c).alias(f"_{c}") for c in record])
    same = F.lit(True)
    for c in record:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return samples.where(F.col("split") == "test").join(known, same).select(
        "color", "sample_id", "twins", F.coalesce(F.try_element_at("_grades", F.col("quality")), F.lit(0)).cast("bigint").alias("same_quality")
    )


def measurement_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lab measurements in the order in which each adds most to the prediction of quality."""
    rows = usable_rows(tag_colour(spark, data_dir).where(F.col("quality").isNotNull()), FEATURES)
    df = add_split(rows, "sample_id", SPLIT_SEED).select(*FEATURES, "quality", "split")
    return select_features(df.where(F.col("split") == "train"), df.where(F.col("split") != "train"), FEATURES, "quality")


def white_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each white wine measurement per quality grade."""
    return class_feature_stats(read_table(spark, data_dir, "wine_white"), FEATURES, "quality")


def red_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per red wine row and measurement, with the row's grade."""
    return unpivot_features(read_table(spark, data_dir, "wine_red"), "sample_id", FEATURES, "quality")


# ------------------------------------------------- DuckDB statements of the results
_LAB_LINES = r"""
l AS (SELECT line_id, file, line_no, regexp_replace(line, '\r$', '') AS line FROM wine_lines),
h AS (SELECT line AS header FROM l WHERE line_no = 1 ORDER BY file LIMIT 1),
c AS (SELECT l.*, string_split(l.line, ';') AS fields, len(string_split(h.header, ';')) AS width,
             l.line = h.header AS is_header FROM l, h),
v AS (SELECT *, CASE WHEN is_header THEN 'header'
                     WHEN len(fields) <> width THEN 'field_count'
                     WHEN NOT list_bool_and(list_transform(fields,
                          lambda f: regexp_full_match(trim(f), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')))
                     THEN 'not_numeric' ELSE 'valid' END AS status FROM c),
ex AS (SELECT line_id, list_transform(fields, lambda f: CAST(trim(f) AS DOUBLE)) AS vals FROM v WHERE status = 'valid')"""

DELIMITED_TEXT_SCAN_SQL = r"""
SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), ';') AS fields FROM wine_lines"""

STRIP_HEADER_ROWS_SQL = f"WITH {_LAB_LINES}\nSELECT file, line_no, fields FROM v WHERE NOT is_header"

QUARANTINE_SQL = f"""WITH {_LAB_LINES}
SELECT line_id, file, line_no, status AS reason FROM v WHERE status IN ('field_count', 'not_numeric')"""

FILE_SUMMARY_SQL = f"""WITH {_LAB_LINES}
SELECT file, count(*) AS lines, count(*) FILTER (WHERE status = 'header') AS header_lines,
       count(*) FILTER (WHERE status = 'valid') AS valid_lines,
       count(*) FILTER (WHERE status IN ('field_count', 'not_numeric')) AS rejected_lines
FROM v GROUP BY file"""

LABELED_VECTORS_SQL = f"""WITH {_LAB_LINES}
SELECT line_id, vals[1:len(vals) - 1] AS features, vals[len(vals)] AS label FROM ex"""

_GRADE_FEATURES = [f"x{j}" for j in range(1, 12)]
_GRADE_INPUTS = f"""{_LAB_LINES},
w AS (SELECT line_id, vals[len(vals)] AS label, {", ".join(f"vals[{j}] AS x{j}" for j in range(1, 12))},
             {S.hash_unit("line_id")} AS u FROM ex),
train AS (SELECT 0 AS mkey, label, {", ".join(_GRADE_FEATURES)} FROM w WHERE u < 0.7),
test AS (SELECT 0 AS mkey, line_id AS rid, label, {", ".join(_GRADE_FEATURES)} FROM w WHERE u >= 0.7),
{S.gaussian_ctes(_GRADE_FEATURES)}"""

GNB_HOLDOUT_SQL = f"WITH {_GRADE_INPUTS}\n{S.accuracy()}"
GNB_CONFUSION_SQL = f"WITH {_GRADE_INPUTS}\n{S.confusion()}"

_TAGGED = "SELECT *, 1 AS color FROM wine_red UNION ALL SELECT *, 0 AS color FROM wine_white"
TAGGED_MERGE_SQL = _TAGGED

COLOUR_HOLDOUT_SQL = f"""
WITH m AS ({_TAGGED}),
e AS (SELECT *, {S.hash_unit("sample_id")} AS u FROM m WHERE {S.not_null(FEATURES)}),
train AS (SELECT 0 AS mkey, color AS label, {", ".join(FEATURES)} FROM e WHERE u < 0.7),
test AS (SELECT 0 AS mkey, row_number() OVER () AS rid, color AS label, {", ".join(FEATURES)} FROM e WHERE u >= 0.7),
{S.gaussian_ctes(FEATURES)}
{S.confusion()}"""

WHITE_FEATURE_STATS_SQL = " UNION ALL ".join(
    f"""
SELECT quality AS label, '{f}' AS feature, count({f}) AS n, avg({f}) AS mean,
       CASE WHEN count({f}) = 1 THEN 0 ELSE stddev_samp({f}) END AS stddev
FROM wine_white WHERE quality IS NOT NULL GROUP BY quality"""
    for f in FEATURES
)

RED_UNPIVOT_SQL = " UNION ALL ".join(
    f"SELECT sample_id, '{f}' AS feature, CAST({f} AS DOUBLE) AS value, quality AS label FROM wine_red"
    for f in FEATURES
)

GRADE_KNN_HOLDOUT_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM ({_TAGGED})),
e AS (SELECT *, {S.hash_unit("sample_id")} AS u FROM m WHERE quality IS NOT NULL AND {S.not_null(FEATURES)}),
train AS (SELECT sample_id AS id, quality AS label, {", ".join(FEATURES)} FROM e WHERE u < 0.7),
test AS (SELECT sample_id AS id, quality AS label, {", ".join(FEATURES)} FROM e WHERE u >= 0.7),
{S.knn_ctes(FEATURES, 5)},
pred AS (SELECT t.id, t.label, v.prediction FROM test t JOIN votes v USING (id)),
acc AS ({S.accuracy()})
SELECT (SELECT count(*) FROM train) AS train_rows, test_rows, correct, accuracy FROM acc"""


_SAMPLES = f"""
s AS (SELECT DISTINCT 1 AS color, * FROM wine_red UNION ALL SELECT DISTINCT 0, * FROM wine_white)"""
_TWIN = " AND ".join(f"t.{f} IS NOT DISTINCT FROM q.{f}" for f in ["color", *FEATURES])
SPLIT_LEAKAGE_SQL = f"""WITH {_SAMPLES}
SELECT q.color, q.sample_id, count(*) AS twins, count(*) FILTER (WHERE t.quality = q.quality) AS same_quality
FROM s q JOIN s t ON {_TWIN}
WHERE {S.hash_unit("q.sample_id")} >= 0.7 AND {S.hash_unit("t.sample_id")} < 0.7 GROUP BY q.color, q.sample_id"""
