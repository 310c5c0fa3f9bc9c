"""Reconciliation of expected, target and actual chemical treatment, and its reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltide.functions import clean_text
from welltide.operators.windows import ordered, rolling_sum, running_streak

KEYS = ["well_id", "date", "chemical_key"]

# Data-gap statuses in the order they are checked; the first that holds wins.
GAP_STATUSES = ["MISSING_TARGET", "MISSING_ACTUAL", "NO_PRODUCTION", "NO_CHEMICAL", "STALE_TARGET"]

# Rank of each feed status in the work list (lower is more urgent).
STATUS_RANK = {"MISSING_TARGET": 1, "MISSING_ACTUAL": 2, "NO_PRODUCTION": 3, "NO_CHEMICAL": 4,
               "STALE_TARGET": 5, "UNDERFEED": 6, "OVERFEED": 7, "UNKNOWN": 8, "ON_TARGET": 9}

# Points added to the priority score for each data gap that holds.
GAP_POINTS = {"missing_target": 100, "missing_actual": 90, "no_chemical": 80,
              "no_production": 70, "stale_target": 60}
# Points for the feed status itself, and the cap on the variance points.
STATUS_POINTS = {"UNDERFEED": 50, "OVERFEED": 40, "UNKNOWN": 20}
VARIANCE_POINTS_CAP = 25


def tolerance_for(df: DataFrame, chem_tolerance: DataFrame, type_col: str = "chem_type",
                  value_col: str = "tolerance_pct", out: str = "tol_fraction",
                  case_insensitive: bool = True) -> DataFrame:
    """Attach the tolerance of the row's chemical type, else of the 'default' row.

    The tolerance table is a small rule table: the type lookup is a broadcast
    join and the default is one uncorrelated scalar subquery.
    """
    def norm(c: Column) -> Column:
        c = clean_text(c)
        return F.lower(c) if case_insensitive else c
    t = chem_tolerance.select(norm(F.col("chem_type")).alias("_tk"), F.col(value_col).alias("_tv"))
    default = t.filter(F.col("_tk") == "default").agg(F.min("_tv")).scalar()
    j = df.join(F.broadcast(t), norm(F.col(type_col)) == F.col("_tk"), "left")
    return j.withColumn(out, F.coalesce(F.col("_tv"), default)).drop("_tk", "_tv")


def _gap_conditions() -> dict[str, Column]:
    has_exp, has_act = F.col("_has_exp"), F.col("_has_act")
    def flag(c):
        return F.coalesce(F.col(c), F.lit(False))
    return {
        "missing_target": ~has_exp | flag("missing_target_flag"),
        "missing_actual": ~has_act | flag("missing_actual_flag"),
        "no_production": flag("missing_production_flag") | flag("no_production_flag"),
        "no_chemical": flag("no_chemical_flag"),
        "stale_target": flag("stale_target_flag"),
    }


def recon_detail(expected: DataFrame, actual: DataFrame, chem_types: DataFrame,
                 chem_tolerance: DataFrame) -> DataFrame:
    """Expected full-outer actual per well, day and chemical, with every status input."""
    e = expected.select(*KEYS, "expected_gpd", "expected_ppm", "missing_production_flag",
                        "no_production_flag", "missing_target_flag", "stale_target_flag",
                        F.lit(True).alias("_has_exp"))
    a = actual.select(*KEYS, "actual_gpd", "actual_cost", "actual_ppm", "missing_actual_flag",
                      "no_chemical_flag", F.lit(True).alias("_has_act"))
    j = e.join(a, KEYS, "full")
    j = j.withColumn("_has_exp", F.coalesce("_has_exp", F.lit(False))) \
         .withColumn("_has_act", F.coalesce("_has_act", F.lit(False)))
    j = j.join(chem_types, "chemical_key", "left")
    j = tolerance_for(j, chem_tolerance)
    base = F.when(F.col("expected_gpd") != 0, F.col("expected_gpd"))
    j = j.withColumn("variance_gpd", F.col("actual_gpd") - base)
    j = j.withColumn("variance_pct", F.try_divide(F.col("variance_gpd"), base))
    gaps = _gap_conditions()
    tol = F.col("tol_fraction")
    status = (F.when(gaps["missing_target"], "MISSING_TARGET")
              .when(gaps["missing_actual"], "MISSING_ACTUAL")
              .when(gaps["no_production"], "NO_PRODUCTION")
              .when(gaps["no_chemical"], "NO_CHEMICAL")
              .when(gaps["stale_target"], "STALE_TARGET")
              .when(F.col("variance_pct").isNull(), "UNKNOWN")
              .when(F.col("variance_pct") < -tol, "UNDERFEED")
              .when(F.col("variance_pct") > tol, "OVERFEED")
              .otherwise("ON_TARGET"))
    j = j.withColumn("feed_status", status)
    for name, cond in gaps.items():
        j = j.withColumn(f"gap_{name}", cond)
    return j


def chem_recon_daily(detail: DataFrame) -> DataFrame:
    return detail.select(*KEYS, "chem_type", "expected_gpd", "actual_gpd", "actual_cost",
                         "variance_gpd", "variance_pct", "tol_fraction", "feed_status")


def with_recon_codes(detail: DataFrame) -> DataFrame:
    """Financial status, exception code and gap count for each reconciled row."""
    target = F.col("_has_exp") & F.col("expected_gpd").isNotNull()
    activity = (F.coalesce((F.col("actual_cost").isNotNull() & (F.col("actual_cost") != 0)), F.lit(False))
                | F.coalesce(F.col("actual_gpd") > 0, F.lit(False)))
    fin = (F.when(target & activity, "ALIGNED").when(target, "TARGET_NO_SPEND")
           .when(activity, "SPEND_NO_TARGET").otherwise("NO_TARGET_NO_SPEND"))
    fs = F.col("feed_status")
    code = (F.when(fs.isin(*GAP_STATUSES), F.concat(F.lit("CHEM_"), fs))
            .when(fs == "UNDERFEED", "UNDERFEED").when(fs == "OVERFEED", "OVERFEED")
            .when(F.col("financial_status") == "TARGET_NO_SPEND", "TARGET_NO_SPEND")
            .when(F.col("financial_status") == "SPEND_NO_TARGET", "SPEND_NO_TARGET")
            .when(fs == "ON_TARGET", "OK").otherwise("REVIEW"))
    flag_count = sum(F.col(f"gap_{g}").cast("int") for g in GAP_POINTS)
    return (detail.withColumn("financial_status", fin)
            .withColumn("exception_code", code)
            .withColumn("flag_count", flag_count.cast("int")))


def chem_recon_codes(coded: DataFrame) -> DataFrame:
    return coded.select(*KEYS, "feed_status", "financial_status", "exception_code", "flag_count")


def with_priority(coded: DataFrame, well_attrs: DataFrame) -> DataFrame:
    """Reconciled rows with their well's attributes, the rank of their status and a priority score."""
    rank = F.create_map(*[x for k, v in STATUS_RANK.items() for x in (F.lit(k), F.lit(v))])
    score = sum(F.when(F.col(f"gap_{g}"), F.lit(p)).otherwise(F.lit(0)) for g, p in GAP_POINTS.items())
    score = score + F.coalesce(F.create_map(*[x for k, v in STATUS_POINTS.items()
                                              for x in (F.lit(k), F.lit(v))])[F.col("feed_status")], F.lit(0))
    var_pts = F.when(F.col("variance_pct").isNotNull(),
                     F.least(F.floor(F.abs(F.col("variance_pct")) * 100), F.lit(VARIANCE_POINTS_CAP)))
    score = score + F.coalesce(var_pts, F.lit(0))
    j = coded.join(well_attrs, "well_id", "left")
    return j.select(
        *coded.columns, *[F.coalesce(c, F.lit("UNKNOWN")).alias(c) for c in ("well_name", "asset", "route")],
        F.coalesce(rank[F.col("feed_status")], F.lit(99)).cast("int").alias("status_rank"),
        score.cast("int").alias("priority_score"))


def most_urgent_first(report: DataFrame) -> DataFrame:
    return report.orderBy("date", F.col("priority_score").desc(), "well_id", "chemical_key")


def chem_priority_report(coded: DataFrame, well_attrs: DataFrame) -> DataFrame:
    """Ranked work list of reconciled rows, most urgent first within each day."""
    return most_urgent_first(with_priority(coded, well_attrs).select(
        "date", "well_id", "chemical_key", "well_name", "asset", "route", "feed_status", "exception_code", "variance_pct",
        "flag_count", "status_rank", "priority_score"))


def with_rolling_gaps(recon: DataFrame) -> DataFrame:
    """Trailing 7- and 30-row actual and expected volume per well and chemical, and their relative gap."""
    w = ordered(["well_id", "chemical_key"])
    cols = []
    for n in (7, 30):
        a = rolling_sum(F.col("actual_gpd"), w, n)
        e = rolling_sum(F.col("expected_gpd"), w, n)
        cols += [a.alias(f"actual_{n}"), e.alias(f"expected_{n}")]
    out = recon.select("*", *cols)
    for n in (7, 30):
        a, e = F.col(f"actual_{n}"), F.col(f"expected_{n}")
        out = out.withColumn(f"gap_{n}", F.when(e != 0, (a - e) / e))
    return out


def chem_rolling_feed_gap(recon: DataFrame) -> DataFrame:
    """Trailing 7- and 30-row actual versus expected volume per well and chemical."""
    return with_rolling_gaps(recon).select("well_id", "chemical_key", "date", "actual_7", "expected_7", "gap_7",
                                           "actual_30", "expected_30", "gap_30")


def missing_actual_streak(recon: DataFrame) -> DataFrame:
    """Consecutive rows without actual chemical use, per well and chemical."""
    return recon.select("well_id", "chemical_key", "date", _missing_streak().alias("missing_streak"))


def _missing_streak() -> Column:
    return running_streak(F.col("feed_status") == "MISSING_ACTUAL", ordered(["well_id", "chemical_key"]))


def chemistry_report_v2(coded: DataFrame, target_asof: DataFrame, well_attrs: DataFrame, dim_chem: DataFrame) -> DataFrame:
    """Every reconciled row with doses, codes, priority, trailing gaps and the current run of missing data.

    Gaps and streak are windows over the reconciled rows themselves; only the dose in force, the well
    and the chemical's name are joined, each with one row per key, so no row is lost or repeated.
    """
    doses = target_asof.select(*KEYS, "target_ppm", "target_age_days")
    names = dim_chem.groupBy("chemical_key").agg(F.min("chem_name").alias("chemical_name"))
    rows = with_rolling_gaps(coded.withColumn("missing_streak", _missing_streak()))
    rows = with_priority(rows, well_attrs).join(doses, KEYS, "left").join(names, "chemical_key", "left")
    dose = F.col("target_ppm")
    return rows.select(
        "date", "well_id", "chemical_key", "well_name", "asset", "route", "chemical_name", "chem_type", "feed_status",
        "financial_status", "exception_code", "status_rank", "priority_score", "flag_count", "expected_gpd", "actual_gpd",
        "variance_gpd", "variance_pct", "target_ppm", "actual_ppm",
        F.when(dose != 0, (F.col("actual_ppm") - dose) / dose).alias("variance_ppm_pct"), "target_age_days", "actual_cost",
        "gap_7", "gap_30", "missing_streak")


# ---------------------------------------------------------------- first generation

def dose_ppm_by_basis(rate: Column, basis: Column, oil: Column, water: Column, gas: Column) -> Column:
    """Dose of a daily rate by the chemical's basis; null for unknown basis or no volume."""
    total = F.coalesce(oil, F.lit(0.0)) + F.coalesce(water, F.lit(0.0))
    def per_bbl(vol):
        return F.when(vol > 0, rate / (vol * 42.0) * 1_000_000.0)
    b = F.upper(clean_text(basis))
    return (F.when(b == "WATER", per_bbl(water))
            .when(b == "OIL", per_bbl(oil))
            .when(b == "TOTAL_FLUID", per_bbl(F.when(oil.isNotNull() | water.isNotNull(), total)))
            .when(b == "GAS", F.when(gas > 0, rate / (gas / 1000.0))))


def chem_recon_daily_v1(expected_v1: DataFrame, targets_v1: DataFrame, actual_v1: DataFrame,
                        fact_production: DataFrame, dim_chem: DataFrame,
                        chem_tolerance: DataFrame) -> DataFrame:
    """First-generation reconciliation: what was planned, set, injected and paid per well, day and chemical.

    Every row that any of the three sources has is kept; equipment and credit lines are no treatment
    and stay out. ``planned`` says that a program or target
    asks for the chemical that day, whether or not its rate is known; ``injected_gpd`` is the day's
    invoiced volume and ``spend`` its cost. Three codes sum a row up:

    - ``operational_status`` compares volume with target, within the chemical type's low tolerance:
      NO_TARGET, NOT_INJECTED, UNDER, OVER or WITHIN.
    - ``financial_status`` compares plan with spend: PLANNED_AND_PAID, NOT_PAID, UNPLANNED_SPEND or NO_SPEND.
    - ``exception_code`` names what someone has to act on: a product without a key, a plan without a
      rate, treatment outside any plan, a missed treatment, a dose that cannot be worked out, or the
      operational status when that is off target; else OK.
    """
    evidence = (
        expected_v1.select(*KEYS, F.lit(True).alias("planned"), "expected_rate", F.col("expected_basis").alias("basis_2"))
        .unionByName(targets_v1.select(*KEYS, F.lit(True).alias("planned"), "target_rate",
                                       F.col("target_basis").alias("basis_1")), allowMissingColumns=True)
        .unionByName(actual_v1.where("cost_category = 'CHEMICAL'").select(*KEYS, F.col("actual_qty").alias("volume"), F.col("actual_cost").alias("cost")),
                     allowMissingColumns=True))
    day = evidence.groupBy(*KEYS).agg(
        F.coalesce(F.bool_or("planned"), F.lit(False)).alias("planned"),
        F.coalesce(F.max("target_rate"), F.max("expected_rate")).alias("target_gpd"),
        F.coalesce(F.max("basis_1"), F.max("basis_2")).alias("basis"),
        F.sum("volume").alias("injected_gpd"), F.sum("cost").alias("spend"))
    chemicals = dim_chem.groupBy("chemical_key").agg(F.min("chem_type").alias("chem_type"),
                                                     F.min("dose_basis").alias("usual_basis"))
    liquids = fact_production.select("well_id", "date", "oil_bbl", "water_bbl", "gas_mcf")
    day = day.join(chemicals, "chemical_key", "left").join(liquids, ["well_id", "date"], "left")
    day = tolerance_for(day, chem_tolerance, value_col="low_variance_pct", out="allowed_pct", case_insensitive=False)

    target, injected = F.col("target_gpd"), F.col("injected_gpd")
    volumes = (F.coalesce("basis", "usual_basis"), F.col("oil_bbl"), F.col("water_bbl"), F.col("gas_mcf"))
    off_pct = F.when(target != 0, (injected / target - 1) * 100)
    operational = (F.when(target.isNull(), "NO_TARGET").when(injected.isNull(), "NOT_INJECTED")
                   .when((target == 0) & (injected > 0), "OVER").when(off_pct < -F.col("allowed_pct"), "UNDER")
                   .when(off_pct > F.col("allowed_pct"), "OVER").otherwise("WITHIN"))
    paid = F.coalesce(F.col("spend") != 0, F.lit(False))
    financial = (F.when(F.col("planned") & paid, "PLANNED_AND_PAID").when(F.col("planned"), "NOT_PAID")
                 .when(paid, "UNPLANNED_SPEND").otherwise("NO_SPEND"))
    action = (F.when(F.col("chemical_key").isNull(), "UNKNOWN_PRODUCT")
              .when(~F.col("planned"), "OUTSIDE_PLAN")
              .when(target.isNull(), "RATE_NOT_SET")
              .when(F.col("operational_status") == "NOT_INJECTED", "TREATMENT_MISSED")
              .when(F.col("operational_status").isin("UNDER", "OVER"), F.concat(F.col("operational_status"), F.lit("_TREATED")))
              .when(F.col("target_ppm").isNull(), "DOSE_UNKNOWN").otherwise("OK"))
    return day.select(
        *KEYS, "chem_type", "planned", "target_gpd", "injected_gpd", "spend", off_pct.alias("off_target_pct"),
        dose_ppm_by_basis(target, *volumes).alias("target_ppm"), dose_ppm_by_basis(injected, *volumes).alias("injected_ppm"),
        operational.alias("operational_status"), financial.alias("financial_status"),
    ).withColumn("exception_code", action)


def chemistry_report_v1(recon_v1: DataFrame, well_attrs: DataFrame, dim_chem: DataFrame) -> DataFrame:
    """The first-generation reconciliation with well and chemical names attached."""
    names = dim_chem.groupBy("chemical_key").agg(F.min("chem_name").alias("chem_name"))
    return (recon_v1.join(well_attrs.select("well_id", "well_name", "asset", "route"), "well_id", "left")
            .join(names, "chemical_key", "left"))
