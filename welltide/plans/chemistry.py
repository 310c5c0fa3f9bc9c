"""Chemical treatment: name resolution, targets, programs, expectations and actuals.

Product names arrive as free text. A name is keyed by the name map when its
trimmed text matches a map entry exactly (smallest key if the map lists it
twice), otherwise by the chemical dimension through its normalized form. The
name map is a small rule table and is broadcast; everything else is joined
on well, day and chemical key and left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from welltide.functions import (clean_text, fallback_key, is_truthy, liquid_bbl, nan_to_null,
                                normalize_chem_name, ppm_of_liquid, snap)
from welltide.operators.dedupe import keep_last
from welltide.operators.exceptions import exception_rows
from welltide.operators.fallback import unless_any
from welltide.operators.windows import asof_backward
from welltide.plans.staging import line_category_std

STALE_AFTER_DAYS = 30
NAME_SHARES = 16


def _no_tbd(c: Column) -> Column:
    """The map writes an unknown dose basis as 'tbd'; read it as null."""
    return F.when(F.lower(clean_text(c)) != "tbd", clean_text(c))


# ---------------------------------------------------------------- names

def map_by_exact_name(chem_name_map: DataFrame) -> DataFrame:
    """One map entry per exact product name: the smallest chemical key wins."""
    best = chem_name_map.groupBy("chem_name").agg(
        F.min_by(F.struct("chemical_key", "chem_type", "dose_basis", "default_basis"),
                 F.col("chemical_key")).alias("m"))
    return best.select(F.col("chem_name").alias("_map_name"),
                       F.col("m.chemical_key").alias("map_key"),
                       F.col("m.chem_type").alias("map_chem_type"),
                       _no_tbd(F.col("m.dose_basis")).alias("map_dose_basis"))


def default_basis_by_key(chem_name_map: DataFrame) -> DataFrame:
    return (chem_name_map.groupBy("chemical_key")
            .agg(F.min(_no_tbd(F.col("default_basis"))).alias("key_default_basis")))


def chem_name_normalization(chem_rate_changes: DataFrame, chem_invoice_lines: DataFrame) -> DataFrame:
    """Every raw product name seen in rates or invoices with its normalized form."""
    names = (chem_rate_changes.select("chem_name")
             .unionByName(chem_invoice_lines.select("chem_name"))
             .filter(F.col("chem_name").isNotNull()).distinct())
    norm = normalize_chem_name("chem_name")
    return names.select("chem_name", norm.alias("normalized_name"),
                        fallback_key(norm).alias("fallback_key"))


def dim_chemical(chem_rate_changes: DataFrame, chem_invoice_lines: DataFrame,
                 chem_name_map: DataFrame) -> DataFrame:
    """One row per normalized product name, keyed by the map or a fallback key."""
    cand = (chem_rate_changes.select("chem_name", "chem_type")
            .unionByName(chem_invoice_lines.select("chem_name", "chem_type")))
    cand = cand.select(normalize_chem_name("chem_name").alias("normalized_name"),
                       F.col("chem_name"), clean_text("chem_type").alias("chem_type"))
    cand = cand.filter(F.col("normalized_name").isNotNull())
    # Smallest type, then smallest raw name, nulls last: the flags sort false first.
    kept = cand.groupBy("normalized_name").agg(F.min(F.struct(
        F.col("chem_type").isNull().alias("_tn"), F.col("chem_type"),
        F.col("chem_name").isNull().alias("_nn"), F.col("chem_name"))).alias("k"))
    kept = kept.select("normalized_name", F.col("k.chem_name").alias("chem_name"),
                       F.col("k.chem_type").alias("kept_type"))
    m = map_by_exact_name(chem_name_map)
    j = kept.join(F.broadcast(m), clean_text(kept["chem_name"]) == m["_map_name"], "left")
    return j.select(
        "normalized_name",
        F.coalesce("map_key", fallback_key(F.col("normalized_name"))).alias("chemical_key"),
        "chem_name",
        F.coalesce("map_chem_type", "kept_type").alias("chem_type"),
        F.col("map_dose_basis").alias("dose_basis"),
        F.col("map_key").isNotNull().alias("mapped_flag"),
    )


def chemical_type_by_key(dim_chem: DataFrame) -> DataFrame:
    """Type of each chemical key (smallest if names of one key disagree)."""
    return dim_chem.groupBy("chemical_key").agg(F.min("chem_type").alias("chem_type"))


def resolve_names(df: DataFrame, chem_name_map: DataFrame, dim_chem: DataFrame) -> DataFrame:
    """Add map columns (exact match) and ``resolved_key`` (map key, else dimension key)."""
    m = map_by_exact_name(chem_name_map)
    out = df.join(F.broadcast(m), clean_text(df["chem_name"]) == m["_map_name"], "left").drop("_map_name")
    # A few names cover most lines, so the dimension is repeated and each name's lines are dealt over the copies.
    dim = dim_chem.select(F.col("normalized_name").alias("_norm"), F.col("chemical_key").alias("dim_key"),
                          F.explode(F.sequence(F.lit(0), F.lit(NAME_SHARES - 1))).alias("_share"))
    out = out.withColumn("_share", F.pmod(F.xxhash64("load_seq"), F.lit(NAME_SHARES)).cast("int"))
    same = (normalize_chem_name(out["chem_name"]) == dim["_norm"]) & (out["_share"] == dim["_share"])
    out = out.join(dim, same, "left").drop("_norm", "_share")
    return out.withColumn("resolved_key", F.coalesce("map_key", "dim_key"))


def chemical_alias_resolution(chem_rate_changes: DataFrame, chem_invoice_lines: DataFrame,
                              chem_name_map: DataFrame) -> DataFrame:
    """Resolve loosely written names to map keys through their normalized form."""
    names = chem_name_normalization(chem_rate_changes, chem_invoice_lines)
    cand = chem_name_map.select(normalize_chem_name("chem_name").alias("_norm"),
                                "chemical_key", "chem_type")
    per_norm = cand.groupBy("_norm").agg(
        F.min_by(F.struct("chemical_key", "chem_type"), F.col("chemical_key")).alias("best"),
        F.count_distinct("chemical_key").alias("candidate_count"))
    exact = chem_name_map.select(F.col("chem_name").alias("_exact")).distinct()
    j = (names.join(F.broadcast(per_norm), names["normalized_name"] == per_norm["_norm"], "left")
         .join(F.broadcast(exact), clean_text(names["chem_name"]) == F.col("_exact"), "left"))
    return j.select(
        "chem_name", "normalized_name",
        F.col("best.chemical_key").alias("resolved_key"),
        F.col("best.chem_type").alias("chem_type"),
        F.coalesce("candidate_count", F.lit(0)).cast("int").alias("candidate_count"),
        F.col("_exact").isNotNull().alias("exact_match"),
    )


def map_chemical_names(staged_rates: DataFrame, chem_name_map: DataFrame) -> DataFrame:
    """Rate rows with map keys attached by exact trimmed name."""
    m = map_by_exact_name(chem_name_map)
    j = staged_rates.join(F.broadcast(m), staged_rates["chem_name"] == m["_map_name"], "left")
    return j.select(
        "load_seq", "well_id", "date", "chem_name",
        F.col("map_key").alias("chemical_key"),
        F.coalesce("chem_type", "map_chem_type").alias("chem_type"),
        F.col("map_dose_basis").alias("dose_basis"),
        "target_gpd",
        F.col("map_key").isNotNull().alias("mapped_flag"),
    )


def unmapped_name_exceptions(mapped_rates: DataFrame) -> DataFrame:
    bad = mapped_rates.filter(~F.col("mapped_flag"))
    return exception_rows(bad, "chem_rate_changes", F.col("well_id"), "MAPPING",
                          "UNMAPPED_CHEMICAL", "WARNING",
                          F.concat(F.lit("chemical name not in map: "),
                                   F.coalesce("chem_name", F.lit("<null>"))))


def resolved_rates(staged_rates: DataFrame, chem_name_map: DataFrame, dim_chem: DataFrame) -> DataFrame:
    return resolve_names(staged_rates, chem_name_map, dim_chem)


def unmapped_chemical_rejects(resolved: DataFrame) -> DataFrame:
    """Rate rows the map does not key: the fallback key used, or none at all."""
    bad = resolved.filter(F.col("map_key").isNull())
    return bad.select(
        "load_seq", "well_id", "date", "chem_name", "chem_type", "target_gpd",
        F.col("dim_key").alias("fallback_key"),
        F.when(F.col("dim_key").isNotNull(), "FALLBACK_KEY").otherwise("NO_CHEMICAL_KEY").alias("reason"),
    )


def rejected_rates(resolved: DataFrame) -> DataFrame:
    """Rate rows that give no target: without a date, or with a product that has no key."""
    no_date = F.col("date").isNull()
    return resolved.filter(no_date | F.col("resolved_key").isNull()).select(
        "load_seq", "well_id", "date", "chem_name", "target_gpd",
        F.when(no_date, "NO_DATE").otherwise("NO_CHEMICAL_KEY").alias("reason"))


def keep_last_chem_targets(staged_rates: DataFrame) -> DataFrame:
    """Last received target per well, day and product name, with its version count."""
    rows = staged_rates.filter(F.col("date").isNotNull() & F.col("chem_name").isNotNull())
    last = keep_last(rows.select("well_id", "date", "chem_name", "chem_type", "target_gpd", "load_seq"),
                     ["well_id", "date", "chem_name"], "load_seq", count_as="versions")
    return last


def keyed_rate_changes(resolved: DataFrame) -> DataFrame:
    """Rate changes with a date and a key; last received per well, day and key."""
    rows = resolved.filter(F.col("date").isNotNull() & F.col("resolved_key").isNotNull())
    rows = rows.select("well_id", "date", F.col("resolved_key").alias("chemical_key"),
                       "target_gpd", "map_dose_basis", "load_seq")
    return keep_last(rows, ["well_id", "date", "chemical_key"], "load_seq")


def chem_target_daily_v1(changes: DataFrame, chem_name_map: DataFrame) -> DataFrame:
    """Target rows on change days only, with the dose basis of the product or key."""
    basis = default_basis_by_key(chem_name_map)
    j = changes.join(F.broadcast(basis), "chemical_key", "left")
    return j.select(
        "well_id", "date", "chemical_key",
        F.col("target_gpd").alias("target_rate"),
        F.coalesce("map_dose_basis", "key_default_basis").alias("target_basis"),
        F.lit("GPD").alias("target_uom"),
        F.lit(3).alias("target_priority"),
        F.lit("HIGH").alias("target_confidence"),
        F.lit("ACTIVE").alias("target_status"),
    )


def same_day_target_ppm(targets_v1: DataFrame, fact_production: DataFrame) -> DataFrame:
    """Target dose in ppm of the same day's liquid; 0 without liquid or rate."""
    p = fact_production.select("well_id", "date", liquid_bbl(F.col("oil_bbl"), F.col("water_bbl")).alias("liquid_bbl"))
    j = targets_v1.join(p, ["well_id", "date"], "left")
    return j.select("well_id", "date", "chemical_key", "target_rate", "liquid_bbl",
                    F.coalesce(ppm_of_liquid(F.col("target_rate"), F.col("liquid_bbl")),
                               F.lit(0.0)).alias("target_ppm"))


def chem_target_asof_daily(changes: DataFrame, fact_production: DataFrame) -> DataFrame:
    """For every producing well-day and each chemical of the well, the target in force.

    Spine: production well-days times the well's chemical keys. The latest change
    on or before the day is carried forward (a null rate replaces an earlier one);
    days before a chemical's first change are dropped.
    """
    chems = changes.select("well_id", "chemical_key").distinct()
    spine = (fact_production.select("well_id", "date", "oil_bbl", "water_bbl")
             .join(chems, "well_id", "inner"))
    asof = asof_backward(spine, changes, ["well_id", "chemical_key"], "date", ["target_gpd"])
    asof = asof.filter(F.col("asof").isNotNull())
    liquid = liquid_bbl(F.col("oil_bbl"), F.col("water_bbl"))
    age = F.datediff(F.col("date"), F.col("asof._date"))
    return asof.select(
        "well_id", "date", "chemical_key",
        F.col("asof.target_gpd").alias("target_gpd"),
        F.col("asof._date").alias("target_change_date"),
        age.alias("target_age_days"),
        (age > STALE_AFTER_DAYS).alias("stale_flag"),
        F.coalesce(ppm_of_liquid(F.col("asof.target_gpd"), liquid), F.lit(0.0)).alias("target_ppm"),
        F.col("oil_bbl"), F.col("water_bbl"),
    )


# ---------------------------------------------------------------- programs

def chem_program_daily(chem_programs: DataFrame, horizon_start: str = "2023-01-01",
                       horizon_end: str = "2024-12-31") -> DataFrame:
    """One row per well, chemical and program day, clipped to the horizon.

    Open-ended programs (ending far in the future) are clipped before the
    expansion, so each program yields at most the horizon's days.
    """
    p = chem_programs.select(clean_text("well_id").alias("well_id"), "chemical_key",
                             "program_start_date", "program_end_date",
                             is_truthy("required_flag").alias("required"))
    p = p.filter(F.col("program_start_date").isNotNull() & F.col("program_end_date").isNotNull()
                 & (F.col("program_end_date") >= F.col("program_start_date")))
    start = F.greatest("program_start_date", F.lit(horizon_start).cast("date"))
    end = F.least("program_end_date", F.lit(horizon_end).cast("date"))
    p = p.select("well_id", "chemical_key", "required", start.alias("s"), end.alias("e"))
    p = p.filter(F.col("s") <= F.col("e"))
    days = p.select("well_id", "chemical_key", "required",
                    F.explode(F.sequence("s", "e")).alias("date"))
    return (days.groupBy("well_id", "chemical_key", "date")
            .agg(F.bool_or("required").alias("required_flag")))


def program_exceptions(chem_programs: DataFrame) -> DataFrame:
    bad = chem_programs.filter(F.col("program_end_date") < F.col("program_start_date"))
    return exception_rows(bad, "chem_programs", clean_text("well_id"), "FIELD",
                          "INVALID_PROGRAM_DATE_RANGE", "WARNING",
                          F.concat_ws(" ", F.lit("program"), F.col("chemical_key"), F.lit("ends before it starts")))


# ---------------------------------------------------------------- expected

def expected_chem_daily_v1(targets_v1: DataFrame, program_days: DataFrame) -> DataFrame:
    """Targets as expectations; program days only when there is no target at all."""
    from_targets = targets_v1.select(
        "well_id", "date", "chemical_key",
        F.col("target_rate").alias("expected_rate"),
        F.col("target_basis").alias("expected_basis"),
        F.lit("TARGET").alias("expected_source"),
        F.lit("HIGH").alias("confidence"))
    from_programs = program_days.select(
        "well_id", "date", "chemical_key",
        F.lit(None).cast("double").alias("expected_rate"),
        F.lit(None).cast("string").alias("expected_basis"),
        F.lit("PROGRAM").alias("expected_source"),
        F.lit("MEDIUM").alias("confidence"))
    return unless_any(from_targets, from_programs)


def _expected_columns(df: DataFrame, gpd: Column, stale: Column) -> DataFrame:
    oil, water = F.col("oil_bbl"), F.col("water_bbl")
    liquid = liquid_bbl(oil, water)
    missing_prod = oil.isNull() & water.isNull()
    no_prod = ~missing_prod & (liquid <= 0)
    missing_target = gpd.isNull()
    return df.select(
        "well_id", "date", "chemical_key",
        gpd.alias("expected_gpd"),
        ppm_of_liquid(gpd, liquid).alias("expected_ppm"),
        liquid.alias("liquid_bbl"),
        missing_prod.alias("missing_production_flag"),
        no_prod.alias("no_production_flag"),
        missing_target.alias("missing_target_flag"),
        stale.alias("stale_target_flag"),
        (~(missing_prod | no_prod | missing_target | stale)).alias("valid_flag"),
    )


def expected_chem_daily(target_asof: DataFrame, program_days: DataFrame,
                        fact_production: DataFrame) -> DataFrame:
    """Expected rate and dose per well, day and chemical with data-quality flags.

    Program days (with no rate) stand in only when there is no as-of target at all.
    """
    primary = _expected_columns(target_asof, F.col("target_gpd"), F.col("stale_flag"))
    prod = fact_production.select("well_id", "date", "oil_bbl", "water_bbl")
    prog = program_days.join(prod, ["well_id", "date"], "left")
    fallback = _expected_columns(prog, F.lit(None).cast("double"), F.lit(False))
    # A program day without production has no liquid at all.
    fallback = fallback.withColumn("liquid_bbl", F.col("liquid_bbl"))
    return unless_any(primary, fallback)


# ---------------------------------------------------------------- actuals

def keyed_invoice_lines(staged_cost: DataFrame, chem_name_map: DataFrame, dim_chem: DataFrame) -> DataFrame:
    lines = staged_cost.filter(F.col("date").isNotNull())
    return resolve_names(lines, chem_name_map, dim_chem)


def chem_actual_daily(keyed_lines: DataFrame, fact_production: DataFrame) -> DataFrame:
    """Chemical use per well, day and chemical: summed volume and cost, ppm and flags."""
    chem = keyed_lines.filter((F.col("line_category_std") == "CHEMICAL") & F.col("resolved_key").isNotNull())
    chem = chem.dropDuplicates(["load_seq"])
    agg = chem.groupBy("well_id", "date", F.col("resolved_key").alias("chemical_key")).agg(
        snap(F.sum("qty")).alias("actual_gpd"),
        snap(F.sum("actual_cost")).alias("actual_cost"),
        F.count(F.lit(1)).alias("line_count"))
    prod = fact_production.select("well_id", "date", liquid_bbl(F.col("oil_bbl"), F.col("water_bbl")).alias("_liq"))
    j = agg.join(prod, ["well_id", "date"], "left")
    gpd = F.col("actual_gpd")
    return j.select(
        "well_id", "date", "chemical_key", "actual_gpd", "actual_cost",
        ppm_of_liquid(gpd, F.col("_liq")).alias("actual_ppm"),
        "line_count",
        gpd.isNotNull().alias("has_data_flag"),
        gpd.isNull().alias("missing_actual_flag"),
        F.coalesce(gpd <= 0, F.lit(False)).alias("no_chemical_flag"),
        F.coalesce(gpd > 0, F.lit(False)).alias("valid_flag"),
    )


def chem_spend_by_month(chem_invoice_lines: DataFrame, chem_name_map: DataFrame, dim_chem: DataFrame) -> DataFrame:
    """Chemical spend less credits per month and asset, by chemical and in total.

    Credits often name no product; they then net only in the asset's own row.
    """
    lines = chem_invoice_lines.select(
        "load_seq", F.date_format("date", "yyyy-MM").alias("month_key"),
        F.coalesce(clean_text("asset"), F.lit("UNKNOWN")).alias("asset"), "chem_name",
        line_category_std("line_category").alias("category"), nan_to_null("actual_cost").alias("cost"))
    lines = lines.filter(F.col("month_key").isNotNull() & F.col("category").isin("CHEMICAL", "DISCOUNT")).distinct()
    per_key = resolve_names(lines, chem_name_map, dim_chem).groupBy("month_key", "asset", "resolved_key").agg(
        F.sum(F.when(F.col("category") == "CHEMICAL", F.col("cost"))).alias("gross"),
        F.sum(F.when(F.col("category") == "DISCOUNT", F.col("cost"))).alias("credit"),
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("cost").isNull()).alias("uncosted"))
    levels = per_key.withColumn("row_level", F.explode(F.array(F.lit("CHEMICAL"), F.lit("ASSET"))))
    chemical = F.when(F.col("row_level") == "CHEMICAL", F.col("resolved_key")).alias("chemical_key")
    gross, credit = (F.coalesce(snap(F.sum(c)), F.lit(0.0)) for c in ("gross", "credit"))
    return levels.groupBy("month_key", "asset", "row_level", chemical).agg(
        gross.alias("gross_spend"), credit.alias("credits"), snap(gross + credit).alias("net_spend"),
        F.sum("lines").alias("line_count"), F.sum("uncosted").alias("uncosted_lines"))


def chem_actual_daily_v1(keyed_lines: DataFrame) -> DataFrame:
    """Chemical, equipment and discount lines; the last line per key and category."""
    lines = keyed_lines.filter(F.col("line_category_std").isin("CHEMICAL", "EQUIPMENT", "DISCOUNT"))
    is_chem = F.col("line_category_std") == "CHEMICAL"
    rows = lines.select(
        "well_id", "date",
        F.when(is_chem, F.col("resolved_key")).alias("chemical_key"),
        F.col("line_category_std").alias("cost_category"),
        F.when(is_chem, F.col("qty")).alias("actual_qty"),
        "actual_cost", "load_seq")
    return keep_last(rows, ["well_id", "date", "chemical_key", "cost_category"], "load_seq")
