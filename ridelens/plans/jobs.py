"""End-to-end jobs that write their tables for later jobs and reports.

Every run writes to a new folder under ``output_dir`` (by default a folder under
the session's warehouse keyed by the input folder) and then names it as the latest,
so a rerun replaces its output in one step and jobs may run side by side.  A job
reads back the tables it wrote itself, which also cuts the lineage between its steps.
Jobs that start from the feature table read the last one written for their input, or
have a new one written if the input's files have changed since.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators.histogram import centred_histogram
from ridelens.operators.inference import anova_table, tukey_hsd
from ridelens.operators.order import average_rank, with_position
from ridelens.operators.quantiles import exact_quantiles
from ridelens.plans import factors, tenure, value
from ridelens.plans.context import RideData
from ridelens.plans.features import complete_features
from ridelens.session import latest_run, run_folder, size_shuffle_partitions
from ridelens.sources.ingest import ingest_summary, read_clean
from ridelens.sources.tables import RAW_SCHEMAS, read_table


@contextmanager
def job_run(spark: SparkSession, data_dir: str, output_dir: str | None, job: str) -> Iterator[str]:
    """A new output folder, with shuffle partitions sized to the input for as long as the job runs."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    size_shuffle_partitions(spark, [f"{data_dir.rstrip('/')}/{name}.parquet" for name in RAW_SCHEMAS])
    try:
        with run_folder(spark, data_dir, output_dir, job) as out:
            yield out
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def value_tables(data: RideData, out: str) -> DataFrame:
    spark = data.spark
    lv_written = write_table(data.revenue, f"{out}/value/lifetime_value_input")
    total = lv_written.agg(F.sum("driver_revenue")).first()[0]
    ordered = with_position(lv_written, [F.col("num_rides").desc(), F.col("driver_id").asc()], "position",
                            running_sums={"_cum": F.col("driver_revenue")})
    ranked = average_rank(ordered, "position", "num_rides").select(
        "driver_id", "num_rides", "driver_revenue", "rank", (F.col("_cum") / F.lit(total)).alias("cdf"))
    table = write_table(ranked, f"{out}/value/driver_value")
    n, mean = lv_written.agg(F.count(F.lit(1)), F.avg("driver_revenue")).first()
    q = exact_quantiles(lv_written, "driver_revenue", value.QUARTILES)
    r = q[0] if q else {"min": None, "max": None, "q0": None, "q1": None, "q2": None}
    summary = spark.createDataFrame([(n, r["min"], r["q0"], r["q1"], mean, r["q2"], r["max"])],
                                    "n bigint, min double, q1 double, median double, mean double, q3 double, max double")
    write_table(summary, f"{out}/value/revenue_summary")
    hist = centred_histogram(lv_written, "driver_revenue", 20).withColumn("median", F.lit(r["q1"]).cast("double"))
    write_table(hist, f"{out}/value/revenue_histogram")
    return table


def driver_lifetime_value_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Price rides, total revenue per known driver, rank by ride count with the cumulative share; write all."""
    with job_run(spark, data_dir, output_dir, "lifetime_value") as out:
        return value_tables(RideData(spark, data_dir), out)


def feature_table(data: RideData, out: str) -> DataFrame:
    """Write the feature table, unless it is a written one already, and serve the written one to what follows."""
    if not data.features_written:
        data.use_features(write_table(data.features, f"{out}/features/driver_features"))
        data.features_written = True
    return data.features


def input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row that changes when a file of the ride tables is added, removed, rewritten or moved; no file is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([f"{data_dir.rstrip('/')}/{name}.parquet" for name in RAW_SCHEMAS]))
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return files.agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), F.sum(mark).alias("marks"))


def driver_feature_table_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and write the wide per-driver feature table (replaced on rerun)."""
    with job_run(spark, data_dir, output_dir, "features") as out:
        # Noted before the input is read: a change during the run makes the table an outdated one.
        write_table(input_files(spark, data_dir), f"{out}/features/input_files")
        return feature_table(RideData(spark, data_dir), out)


def with_written_features(spark: SparkSession, data_dir: str, output_dir: str | None) -> RideData:
    """The input with its feature table as last written, or written anew if there is none for the present files."""
    folder = latest_run(spark, data_dir, output_dir, "features")
    if folder and spark.read.parquet(f"{folder}/features/input_files").first() == input_files(spark, data_dir).first():
        features = spark.read.parquet(f"{folder}/features/driver_features")
    else:
        features = driver_feature_table_job(spark, data_dir, output_dir)
    data = RideData(spark, data_dir).use_features(features)
    data.features_written = True
    return data


def factor_tables(data: RideData, out: str) -> DataFrame:
    spark = data.spark
    feature_table(data, out)
    complete = complete_features(data).persist()
    screen = spark.createDataFrame(factors.screen_rows(complete), factors.SCREEN_SCHEMA)
    groups = factors._revenue_groups(data, "day_part")
    write_table(spark.createDataFrame(anova_table(groups, "day_part"), factors.ANOVA_SCHEMA), f"{out}/factors/anova_day_part")
    write_table(spark.createDataFrame(tukey_hsd(groups), factors.TUKEY_SCHEMA), f"{out}/factors/tukey_day_part")
    matrix = spark.createDataFrame(factors.matrix_rows(complete), factors.MATRIX_SCHEMA).withColumn("r", F.bround("r", 2))
    write_table(matrix, f"{out}/factors/correlation_matrix")
    fit, terms, _ = factors.fit_revenue_model(data)
    write_table(spark.createDataFrame(fit.coefficient_rows(), factors.COEF_SCHEMA), f"{out}/factors/revenue_model")
    resid = complete.select((F.col("driver_revenue") - fit.prediction(terms)).alias("residual"))
    q = exact_quantiles(resid, "residual", (0.25, 0.5, 0.75))
    fit_schema = ("n bigint, p int, residual_min double, residual_q1 double, residual_median double, "
                  "residual_q3 double, residual_max double, sigma double, r_squared double, adj_r_squared double, "
                  "f_value double, f_p_value double")
    write_table(spark.createDataFrame([factors.model_fit_row(fit, q[0] if q else None)], fit_schema),
           f"{out}/factors/revenue_model_fit")
    complete.unpersist()
    return write_table(screen.select("feature", "r_squared", "p_value", "n"), f"{out}/factors/feature_screen")


def driver_factor_analysis_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """From the written feature table: correlation screen, ANOVA, Tukey, correlation matrix and revenue model."""
    with job_run(spark, data_dir, output_dir, "factors") as out:
        return factor_tables(with_written_features(spark, data_dir, output_dir), out)


def projection_tables(data: RideData, out: str, degree: int = 7, multiplier: float = 180.0, seed: int = 42) -> DataFrame:
    spark = data.spark
    feature_table(data, out)
    m, models = tenure.ladder_moments(data, [tenure.REPORT_LADDER, tenure.FINAL_LADDER])
    coef_rows, fit_rows = [], []
    for name, terms in models.items():
        fit, _ = tenure.solve(m, [t.name for t in terms])
        coef_rows += [(name, *r) for r in fit.coefficient_rows()]
        fit_rows.append((name, fit.n, fit.p, fit.sigma, fit.r_squared, fit.adj_r_squared, fit.f_value, fit.f_p_value))
    write_table(spark.createDataFrame(coef_rows, tenure.COEF_SCHEMA), f"{out}/tenure/model_ladder")
    write_table(spark.createDataFrame(fit_rows, tenure.FIT_SCHEMA), f"{out}/tenure/model_fit")
    folds = write_table(tenure.assign_folds(data.frozen_features, seed), f"{out}/tenure/folds")
    cv = tenure.cross_validation(data.frozen_features, folds)
    write_table(spark.createDataFrame(cv, "degree int, average_rmse double, average_se double, best boolean"),
           f"{out}/tenure/cross_validation")
    row = tenure.projection(data, degree, multiplier)
    schema = "degree int, multiplier double, n bigint, mean_predicted_tenure double, projected_lifetime double"
    return write_table(spark.createDataFrame([row], schema), f"{out}/tenure/projection")


def tenure_projection_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Tenure model ladders, cross-validated degree and the projected mean lifetime; write all."""
    with job_run(spark, data_dir, output_dir, "tenure") as out:
        return projection_tables(with_written_features(spark, data_dir, output_dir), out)


def driver_value_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run ingest, value, feature, factor and projection jobs in order and write one headline row."""
    with job_run(spark, data_dir, output_dir, "report") as out:
        return report_tables(spark, data_dir, out)


def report_tables(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    raw = {n: read_table(spark, data_dir, n) for n in ("drivers", "rides", "ride_events")}
    ingest_summary(spark, raw, out)
    clean = read_clean(spark, out)
    data = RideData.from_frames(spark, clean["drivers"], clean["rides"], clean["ride_events"], by_ride=True)
    value_tables(data, out)
    feature_table(data, out)
    screen = factor_tables(data, out).collect()
    proj = projection_tables(data, out).first()
    summary = spark.read.parquet(f"{out}/value/revenue_summary").first()
    total = spark.read.parquet(f"{out}/value/driver_value").agg(F.sum("driver_revenue")).first()[0]
    ranked = sorted([r for r in screen if r["r_squared"] is not None], key=lambda r: (-r["r_squared"], r["feature"]))
    top = ranked[0] if ranked else None
    anova = spark.read.parquet(f"{out}/factors/anova_day_part").where(F.col("term") == "day_part").first()
    best = spark.read.parquet(f"{out}/tenure/cross_validation").where(F.col("best")).first()
    row = (summary["n"], total, summary["median"], top["feature"] if top else None, top["r_squared"] if top else None,
           anova["p_value"] if anova else None, best["degree"] if best else None, proj["projected_lifetime"])
    schema = ("n_drivers bigint, total_revenue double, median_revenue double, top_feature string, "
              "top_r_squared double, day_part_p_value double, best_degree int, projected_lifetime double")
    return write_table(spark.createDataFrame([row], schema), f"{out}/report/headline")
