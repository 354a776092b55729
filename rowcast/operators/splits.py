"""Deterministic splits: exact stratified, random holdout and cross-validation folds.

Every assignment is a function of the row's key and the seed, so it is unaffected by row order,
partitioning and task retries.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from rowcast.distributed.joins import join_group_summary
from rowcast.functions import cells
from rowcast.functions.draws import integer_draw, uniform_draw
from rowcast.operators import cleaning
from rowcast.spec import FeatureSpec

DEFAULT_SEED = 42
DEFAULT_FRACTION = 0.2
DEFAULT_FOLDS = 3

# For a stratum with n rows, the cutoff draw deviates from its expected value by more than
# _CUTOFF_MARGIN / sqrt(n) with probability below 1e-13 (Dvoretzky-Kiefer-Wolfowitz inequality).
_CUTOFF_MARGIN = 4.0


def in_holdout(
    key: str, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Flag holdout rows, sampling each row independently with probability `fraction`."""
    _require_fraction(fraction)
    return uniform_draw(key, "holdout", seed) < fraction


def holdout_side(
    key: str, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Assign each row to 'holdout' or 'train'."""
    return F.when(in_holdout(key, fraction, seed), "holdout").otherwise("train")


def random_fold(
    key: str, n_folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> Column:
    """Return the zero-based cross-validation fold in which a row is used for validation."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {n_folds}")
    return integer_draw(key, "fold", seed, n_folds)


def modulo_fold(key: str, n_folds: int = DEFAULT_FOLDS) -> Column:
    """Assign folds by the non-negative remainder of an integer key, reproducible in other tools.

    Keys that cannot be cast to an integer fall back to `random_fold`.
    """
    remainder = F.pmod(F.col(key).try_cast("bigint"), F.lit(n_folds)).cast("int")
    return F.coalesce(remainder, random_fold(key, n_folds))


def with_stratum(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the numeric label as `stratum`. Empty, invalid and NaN labels form one null stratum."""
    [(_, data_type)] = df.select(spec.label_column).dtypes
    numeric_label = cells.as_number(spec.label_column, data_type)
    return df.withColumn("stratum", F.nanvl(numeric_label, F.lit(None)))


def stratum_quotas(
    df: DataFrame,
    spec: FeatureSpec,
    fraction: float = DEFAULT_FRACTION,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the row count `n_all` and online `quota` for each `within` group and `stratum`.

    In a group of N rows, exactly ceil(fraction * N) go to the online split. They are allocated to
    strata by the largest remainder method, with ties going to the lower label. The windows process
    one row per label, and the arithmetic uses decimals because count products can overflow bigint.
    """
    _require_fraction(fraction)
    ratio = Fraction(fraction).limit_denominator(10**9)
    group_window = Window.partitionBy(*within)
    remainder_window = group_window.orderBy(
        F.desc("remainder"), F.asc_nulls_last("stratum")
    )
    n_unallocated = F.col("places") - F.sum("certain").over(group_window)
    extra = (F.row_number().over(remainder_window) <= n_unallocated).cast("bigint")
    quota_sql = f"(n_group * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    return (
        with_stratum(df, spec)
        .groupBy(*within, "stratum")
        .agg(F.count("*").alias("n_all"))
        .withColumn("n_group", F.sum("n_all").over(group_window).cast("decimal(18, 0)"))
        .withColumn("places", F.expr(quota_sql).cast("decimal(18, 0)"))
        .selectExpr(
            "*",
            "places * n_all div n_group AS certain",
            "places * n_all % n_group AS remainder",
        )
        .select(*within, "stratum", "n_all", (F.col("certain") + extra).alias("quota"))
    )


def class_distribution(quotas: DataFrame) -> DataFrame:
    """Compute label counts and shares, overall and per split, from ungrouped `stratum_quotas`."""
    global_window = Window.partitionBy()
    counts = quotas.select(
        F.row_number()
        .over(global_window.orderBy(F.asc_nulls_last("stratum")))
        .alias("class_order"),
        F.col("stratum").alias("label"),
        "n_all",
        (F.col("n_all") - F.col("quota")).alias("n_offline"),
        F.col("quota").alias("n_online"),
    )
    shares = {
        f"share_{split}": F.try_divide(
            f"n_{split}", F.sum(f"n_{split}").over(global_window)
        )
        for split in ("all", "offline", "online")
    }
    return counts.withColumns(shares).orderBy("class_order")


def stratified_split(
    df: DataFrame,
    spec: FeatureSpec,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `stratum` and `split` ('offline' or 'online'), with split sizes from `stratum_quotas`."""
    return split_by_quotas(
        df, spec, stratum_quotas(df, spec, fraction, within), seed, within
    )


def split_by_quotas(
    df: DataFrame,
    spec: FeatureSpec,
    quotas: DataFrame,
    seed: int = DEFAULT_SEED,
    within: Sequence[str] = (),
    margin: float = _CUTOFF_MARGIN,
) -> DataFrame:
    """Add `stratum` and `split`, filling each stratum's quota with the lowest random draws.

    Avoids a full sort of each stratum. Draws are uniform, so the cutoff (the highest online draw)
    is close to quota / n for a stratum of n rows. Only the O(sqrt(n)) rows within the margin are
    ranked; the rest are just counted. If the cutoff is outside the margin, the search retries with
    a wider one, so split sizes are always exact. Each row is then compared to the cutoff in place.

    Rows with duplicate or null keys get identical draws. Raises `ValueError` if meeting a quota
    would require separating such rows.
    """
    keys = [*within, "stratum"]
    sort_key = F.struct(
        uniform_draw(spec.key, "stratified", seed).alias("draw"), spec.key
    )
    keyed = with_stratum(df, spec).withColumn("_ticket", sort_key)
    projected = keyed.select(*keys, "_ticket")
    draws = join_group_summary(
        projected, quotas, keys, size="n_all", spread_by="_ticket"
    )

    observation = Observation()
    cutoffs = (
        _find_stratum_cutoffs(draws, keys, margin)
        .observe(
            observation,
            F.count_if("missed").alias("n_missed"),
            F.count_if("tied").alias("n_tied"),
        )
        .select(
            *keys,
            F.col("n_all").alias("_n_stratum"),
            F.col("ticket").alias("_last_ticket"),
        )
    )
    joined = join_group_summary(
        keyed, cutoffs, keys, size="_n_stratum", spread_by=spec.key
    )
    if observation.get["n_missed"]:
        return split_by_quotas(df, spec, quotas, seed, within, margin * 4)
    if observation.get["n_tied"]:
        raise ValueError(
            f"no split has the exact sizes, because {spec.key} is null or repeats"
        )
    split = F.when(F.col("_ticket") <= F.col("_last_ticket"), "online").otherwise(
        "offline"
    )
    return joined.withColumn("split", split).drop(
        "_ticket", "_last_ticket", "_n_stratum"
    )


def assign_split_roles(
    df: DataFrame,
    spec: FeatureSpec,
    online_fraction: float = DEFAULT_FRACTION,
    holdout_fraction: float = DEFAULT_FRACTION,
    n_folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each raw row the role it gets from running the split job and then the training job.

    Returns the key, `complete`, `row_role` ('online', 'dropped', 'holdout' or 'train') and, for
    training rows, `fold`.
    """
    projected = df.select(spec.key, *spec.known_columns)
    split_df = stratified_split(projected, spec, online_fraction, seed)
    role = (
        F.when(F.col("split") == "online", "online")
        .when(~F.col("complete"), "dropped")
        .otherwise(holdout_side(spec.key, holdout_fraction, seed))
    )
    fold = F.when(F.col("row_role") == "train", random_fold(spec.key, n_folds, seed))
    return (
        cleaning.cast_to_double_once(split_df, spec)
        .withColumn("complete", cleaning.is_complete(spec))
        .withColumn("row_role", role)
        .select(spec.key, "complete", "row_role", fold.alias("fold"))
    )


def _require_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must lie between 0 and 1, got {fraction}")


def _find_stratum_cutoffs(
    draws: DataFrame, keys: Sequence[str], margin: float
) -> DataFrame:
    """Return each stratum's cutoff, the highest sort key in its online split, as `ticket`.

    The cutoff is null if the quota is 0 or it falls outside the margin (flagged as `missed`).
    """
    quota = F.col("quota")
    deviation = (F.col("_ticket.draw") - quota / F.col("n_all")) * F.sqrt("n_all")
    zone = F.when(F.abs(deviation) > margin, F.signum(deviation)).otherwise(0)
    running_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("zone", "close_ticket")
    )
    return (
        draws.withColumns(
            {"zone": zone, "close_ticket": F.when(zone == 0, F.col("_ticket"))}
        )
        .groupBy(*keys, "n_all", "quota", "zone", "close_ticket")
        .count()
        .withColumn("beyond", running_count - F.greatest(quota, F.lit(1)))
        .filter((F.col("beyond") >= 0) & (F.col("beyond") < F.col("count")))
        .withColumn("ticket", F.when(quota > 0, F.col("close_ticket")))
        .withColumn("missed", (quota > 0) & F.col("ticket").isNull())
        .withColumn("tied", F.col("ticket").isNotNull() & (F.col("beyond") > 0))
    )
