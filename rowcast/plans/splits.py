"""Plans that split the survey into offline, online, holdout and cross-validation sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.distributed.workspace import new_work_dir
from rowcast.jobs.split import split_dataset
from rowcast.operators import cleaning, splits
from rowcast.plans import inputs
from rowcast.plans import sql_terms as sql
from rowcast.plans.inputs import SPEC
from rowcast.sources.csv_files import read_csv
from rowcast.sources.tables import read_rows


def split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the split job on the raw survey and return each written row's label and split."""
    work_dir = new_work_dir(spark, "split")
    source_path = inputs.table_path(data_dir, "survey_rows")
    split_dataset(spark, source_path, f"{work_dir}/offline", f"{work_dir}/online")

    def read_split(split_name: str) -> DataFrame:
        split_rows = read_rows(spark, read_csv(spark, f"{work_dir}/{split_name}"), SPEC)
        return splits.with_stratum(split_rows, SPEC).select(
            F.col("row_id").cast("bigint"),
            F.col("stratum").alias("label"),
            F.lit(split_name).alias("split"),
        )

    return read_split("offline").union(read_split("online"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label, overall and in each set of the stratified split."""
    quotas = splits.stratum_quotas(inputs.table(spark, data_dir, "survey_rows"), SPEC)
    return splits.class_distribution(quotas)


CLASS_DISTRIBUTION_SQL = f"""
    WITH {sql.SURVEY_CTES},
    strata AS (
        SELECT CASE WHEN NOT isnan(diabetes_012) THEN diabetes_012 END AS label, count(*) AS n_all,
            sum(count(*)) OVER () AS total, (total + 4) // 5 AS places
        FROM typed GROUP BY 1),
    quotas AS (
        SELECT label, n_all, (places * n_all // total + (
            row_number() OVER (ORDER BY places * n_all % total DESC, label NULLS LAST)
            <= places - sum(places * n_all // total) OVER ())::INT)::BIGINT AS n_online
        FROM strata)
    SELECT (row_number() OVER (ORDER BY label NULLS LAST))::INT AS class_order, label, n_all,
        n_all - n_online AS n_offline, n_online, n_all / sum(n_all) OVER () AS share_all,
        n_offline / nullif(sum(n_offline) OVER (), 0) AS share_offline,
        n_online / sum(n_online) OVER () AS share_online
    FROM quotas"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows, with a reproducible random 20% assigned to the holdout set."""
    rows = cleaning.get_complete_rows(
        inputs.read_raw_survey(spark, data_dir, "row_id"), SPEC
    )
    return rows.select("row_id", "label", splits.holdout_side("row_id").alias("split"))


def nested_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw row one role across the stratified split, cleaning, holdout and folds."""
    return splits.assign_split_roles(inputs.table(spark, data_dir, "survey_rows"), SPEC)


def stratified_split_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an exact stratified 80/20 split independently within each site."""
    rows = inputs.table(spark, data_dir, "survey_rows")
    assignments = splits.stratified_split(rows, SPEC, within=["site_id"])
    return assignments.select(
        "row_id", "site_id", F.col("stratum").alias("label"), "split"
    )
