"""Inject known defects into a table to test a cleaning job at full scale.

Each step samples rows deterministically and flags them in a column named ``<defect>_drawn``.
"""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, find_in_set, lit, replace, when

from doorstep.functions.text import join_matching_names
from doorstep.functions.times import add_minutes
from doorstep.operators.cleaning import REQUIRED_COLUMNS, clean, drop_outliers
from doorstep.operators.ordered import with_row_number
from doorstep.operators.quality import compute_metrics, count_duplicate_ids
from doorstep.operators.sampling import find_sample_candidates, build_sample_predicate
from doorstep.schema import DELIVERIES_SCHEMA
from doorstep.scratch import checkpoint


@dataclass(frozen=True)
class SampleSpec:
    """Sample size and random seed used to select the rows for one defect."""

    size: int
    seed: int


@dataclass(frozen=True)
class DefectPlan:
    """Defect settings in the order they are applied; the defaults are the standard scenario."""

    weight: SampleSpec = SampleSpec(15, seed=1)
    outcome: SampleSpec = SampleSpec(10, seed=2)
    window: SampleSpec = SampleSpec(6, seed=3)
    copy: SampleSpec = SampleSpec(8, seed=4)
    short: SampleSpec = SampleSpec(5, seed=5)
    long: SampleSpec = SampleSpec(4, seed=6)
    label: SampleSpec = SampleSpec(20, seed=7)
    short_min: int = 1
    long_min: int = 420
    word: str = "North"
    abbreviation: str = "N."


DEFAULT_DEFECT_PLAN = DefectPlan()
DEFECTS = ("weight", "outcome", "window", "copy", "short", "long", "label")
_NULLED_COLUMNS = {
    "weight": "package_weight_kg",
    "outcome": "delivery_outcome",
    "window": "promised_window_end",
}


@dataclass(frozen=True)
class Pool:
    """Candidate ``keys`` for a plan's samples, and the table's maximum ``row_seq``."""

    keys: DataFrame
    last_seq: int | None

    @classmethod
    def of(cls, records: DataFrame, plan: DefectPlan) -> "Pool":
        """Build one pool for all of the plan's samples in two passes over ``row_seq``."""
        n_rows, last_seq = records.agg(count("*"), F.max("row_seq")).first()
        sample_specs = [astuple(getattr(plan, defect)) for defect in DEFECTS]
        return cls(find_sample_candidates(records, n_rows, sample_specs), last_seq)

    def with_copies(self, size: int) -> "Pool":
        """Return the pool extended with the keys that ``append_copies`` adds."""
        first_seq = (self.last_seq or 0) + 1
        new_keys = self.keys.sparkSession.range(
            first_seq, first_seq + min(size, self.keys.count()), 1, 1
        )
        return Pool(self.keys.union(new_keys), None)


def inject_nulls(
    records: DataFrame, plan: DefectPlan = DEFAULT_DEFECT_PLAN, pool: Pool | None = None
) -> DataFrame:
    """Set sampled weights, outcomes and promised window ends to null."""
    for defect, column in _NULLED_COLUMNS.items():
        records = _overwrite_sampled_rows(
            records, plan, pool, defect, column, lit(None)
        )
    return records


def append_copies(
    records: DataFrame, plan: DefectPlan = DEFAULT_DEFECT_PLAN, pool: Pool | None = None
) -> DataFrame:
    """Append exact duplicates of sampled rows, numbered after the last ``row_seq``.

    ``copy_of`` holds the source row's ``row_seq`` and is null for original rows.
    """
    pool = pool or Pool.of(records, plan)
    source_rows = checkpoint(
        records.filter(
            build_sample_predicate(pool.keys, plan.copy.size, plan.copy.seed)
        )
    )
    numbered = with_row_number(
        source_rows.withColumnRenamed("row_seq", "copy_of"), [], ["copy_of"], "row_seq"
    )
    copies = numbered.withColumn("row_seq", col("row_seq") + pool.last_seq)
    return records.unionByName(copies, allowMissingColumns=True)


def distort_durations(
    records: DataFrame, plan: DefectPlan = DEFAULT_DEFECT_PLAN, pool: Pool | None = None
) -> DataFrame:
    """Inject implausibly short delivery durations, then implausibly long ones."""
    for defect, minutes in (("short", plan.short_min), ("long", plan.long_min)):
        delivered_time = add_minutes(col("dispatch_time"), minutes)
        records = _overwrite_sampled_rows(
            records, plan, pool, defect, "delivered_time", delivered_time
        )
    return records


def abbreviate_labels(
    records: DataFrame, plan: DefectPlan = DEFAULT_DEFECT_PLAN, pool: Pool | None = None
) -> DataFrame:
    """Abbreviate a word in sampled zone labels. Those without it are flagged but unchanged."""
    abbreviated = replace("zone_id", lit(plan.word), lit(plan.abbreviation))
    return _overwrite_sampled_rows(records, plan, pool, "label", "zone_id", abbreviated)


def inject_defects(
    records: DataFrame, plan: DefectPlan = DEFAULT_DEFECT_PLAN
) -> DataFrame:
    """Apply all defects in order, so later ones can also affect the duplicated rows.

    ``defects`` lists the steps that sampled the row, including any that sampled its source row
    before it was duplicated.
    """
    pool = Pool.of(records, plan)
    records = append_copies(inject_nulls(records, plan, pool), plan, pool)
    pool = pool.with_copies(plan.copy.size)
    records = abbreviate_labels(distort_durations(records, plan, pool), plan, pool)
    flags = {defect: col(f"{defect}_drawn") for defect in DEFECTS}
    flagged = records.withColumn("copy_drawn", col("copy_of").isNotNull())
    return flagged.withColumn("defects", join_matching_names(flags)).drop(
        *flags.values()
    )


def filter_valid_records(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Return cleaned records that have no nulls, are not outliers and match a known zone."""
    complete = drop_outliers(cleaned).dropna()
    return complete.join(zones, "zone_id", "left_semi").select(*DELIVERIES_SCHEMA.names)


def evaluate_recovery(
    valid_records: DataFrame,
    aliases: DataFrame,
    zones: DataFrame,
    plan: DefectPlan = DEFAULT_DEFECT_PLAN,
) -> DataFrame:
    """Corrupt and then clean valid records, counting the injected and missed rows per defect."""
    corrupted = inject_defects(valid_records, plan)
    is_original = col("copy_of").isNull()
    injected_counts = {
        defect: count_if(
            _has_defect(defect) & (is_original if defect in _NULLED_COLUMNS else True)
        )
        for defect in DEFECTS
    }
    imputation_columns = ("van_id", "delivery_outcome", "package_weight_kg")
    cleaned = clean(
        corrupted.select(*REQUIRED_COLUMNS, *imputation_columns, "defects"), aliases
    )
    missed_counts = _count_remaining_defects(cleaned, zones).toDF("defect", "n_missed")
    return (
        compute_metrics(corrupted, injected_counts)
        .toDF("defect", "n_injected")
        .join(missed_counts, "defect")
    )


def _overwrite_sampled_rows(
    records: DataFrame,
    plan: DefectPlan,
    pool: Pool | None,
    defect: str,
    column: str,
    value: Column,
) -> DataFrame:
    spec = getattr(plan, defect)
    is_sampled = build_sample_predicate(
        pool.keys if pool else records, spec.size, spec.seed
    )
    new_value = when(is_sampled, value).otherwise(col(column))
    return records.withColumns({column: new_value, f"{defect}_drawn": is_sampled})


def _has_defect(defect: str) -> Column:
    return find_in_set(lit(defect), "defects") > 0


def _count_remaining_defects(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    conditions = {
        defect: col(column).isNull() for defect, column in _NULLED_COLUMNS.items()
    }
    conditions |= {
        defect: _has_defect(defect) & ~col("is_outlier") for defect in ("short", "long")
    }
    conditions["label"] = col("is_listed").isNull()
    joined = cleaned.join(
        zones.selectExpr("zone_id", "true AS is_listed"), "zone_id", "left"
    )
    counts = compute_metrics(
        joined,
        {defect: count_if(condition) for defect, condition in conditions.items()},
    )
    return counts.unionByName(count_duplicate_ids(cleaned, "copy"))
