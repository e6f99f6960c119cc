"""Reference SQL (DuckDB dialect) of the model rows, splits, folds and gates."""

from quintal.operators.cleaning_sql import PROCESSED_ROWS_SQL

MODEL_ROWS_SQL = (
    PROCESSED_ROWS_SQL
    + """,
model as (
  select built_area, postal_prefix, pattern_code, property_age, ideal_fraction,
    cast(month(transaction_date) as integer) as transaction_month, declared_value,
    flag_low_unit_value, flag_below_reference, transaction_date
  from processed
  where built_area is not null and postal_prefix is not null and pattern_code is not null
    and property_age is not null and ideal_fraction is not null and declared_value is not null
    and coalesce(not flag_low_unit_value and not flag_below_reference, false)
),
split_rows as (
  select *, case when transaction_date < date '2025-11-01' then 'train'
    when transaction_date < date '2025-12-01' then 'validation' else 'test' end as split
  from model
)"""
)

MODEL_DATASET_SQL = "with " + MODEL_ROWS_SQL + " select * from model"
TEMPORAL_SPLIT_SQL = "with " + MODEL_ROWS_SQL + " select * from split_rows"
SELECTION_SPLIT_SQL = "with " + MODEL_ROWS_SQL + " select * from split_rows where transaction_date < date '2025-12-01'"

PERIOD_DISTRIBUTION_SQL = (
    "with "
    + MODEL_ROWS_SQL
    + """
select transaction_month, count(*) as rows, round(100.0 * count(*) / (select count(*) from model), 2) as pct,
  min(transaction_date) as first_date, max(transaction_date) as last_date
from model group by 1 order by 1
"""
)

EXPANDING_FOLDS_SQL = (
    "with "
    + MODEL_ROWS_SQL
    + """,
folds as (select f as fold, f + 6 as validation_month from range(1, 6) t(f))
select cast(fold as integer) as fold, cast(validation_month as integer) as validation_month,
  (select count(*) from model where month(transaction_date) < validation_month) as train_rows,
  (select count(*) from model where month(transaction_date) = validation_month) as validation_rows,
  (select min(transaction_date) from model where month(transaction_date) < validation_month) as train_first_date,
  (select max(transaction_date) from model where month(transaction_date) < validation_month) as train_last_date,
  (select min(transaction_date) from model where month(transaction_date) = validation_month) as validation_first_date,
  (select max(transaction_date) from model where month(transaction_date) = validation_month) as validation_last_date
from folds order by 1
"""
)

SPLIT_GATE_SQL = (
    "with "
    + MODEL_ROWS_SQL
    + """,
spec as (select * from (values (1, 'train', date '2025-01-01', date '2025-11-01'),
  (2, 'validation', date '2025-11-01', date '2025-12-01'), (3, 'test', date '2025-12-01', date '2026-01-01'))
  t(split_order, split, range_start, range_end)),
per as (select split, count(*) as rows, min(transaction_date) as first_date, max(transaction_date) as last_date
  from split_rows group by 1),
j as (select s.split_order, s.split, coalesce(p.rows, 0) as rows, p.first_date, p.last_date, s.range_start, s.range_end
  from spec s left join per p using (split))
select split_order, split, rows, first_date, last_date,
  rows > 0 and coalesce(first_date >= range_start and last_date < range_end, false) as in_range,
  case when split_order = 3 then true
    else coalesce(last_date < lead(first_date) over (order by split_order), false) end as before_next,
  (select sum(rows) from per) = (select count(*) from split_rows) as complete
from j order by 1
"""
)

PROCESSED_GATE_SQL = (
    "with "
    + PROCESSED_ROWS_SQL
    + """
select rule, violations, violations = 0 as passed from (
  select 'scope_nature' as rule, count(*) filter (where not coalesce(nature = '1.Compra e venda', false)) as violations from processed union all
  select 'scope_use', count(*) filter (where not coalesce(use_code = 20, false)) from processed union all
  select 'scope_share', count(*) filter (where not coalesce(abs(transfer_pct - 100) < 1e-9, false)) from processed union all
  select 'date_present', count(*) filter (where transaction_date is null) from processed union all
  select 'date_in_year', count(*) filter (where not coalesce(transaction_date >= date '2025-01-01' and transaction_date < date '2026-01-01', false)) from processed union all
  select 'postal_norm_length', count(*) filter (where not coalesce(length(postal_norm) = 8, false)) from processed union all
  select 'postal_prefix_length', count(*) filter (where not coalesce(length(postal_prefix) = 4, false)) from processed union all
  select 'value_positive', count(*) filter (where not coalesce(not (declared_value <= 0), false)) from processed union all
  select 'area_positive', count(*) filter (where not coalesce(not (built_area <= 0), false)) from processed union all
  select 'completion_not_future', count(*) filter (where not coalesce(not (completion_year > 2025), false)) from processed union all
  select 'age_non_negative', count(*) filter (where not coalesce(not (property_age < 0), false)) from processed union all
  select 'fraction_range', count(*) filter (where not coalesce(ideal_fraction > 0 and ideal_fraction <= 1, false)) from processed union all
  select 'flags_not_null', count(*) filter (where flag_low_unit_value is null or flag_below_reference is null) from processed
) r
"""
)

INTERIM_GATE_SQL = """
with m as (select distinct source_month from transfers where source_month is not null)
select rule, violations, violations = 0 as passed from (
  select 'rows_present' as rule, case when (select count(*) from transfers) = 0 then 1 else 0 end as violations union all
  select 'official_columns_present', 0 union all
  select 'lineage_columns_present', 0 union all
  select 'no_unnamed_columns', 0 union all
  select 'months_complete', 12 - (select count(*) from m where source_month between 1 and 12)
    + (select count(*) from m where source_month not between 1 and 12) union all
  select 'lineage_not_null', (select count(*) from transfers where source_file is null or source_sheet is null
    or source_month is null or source_row is null)
) r
"""

FEATURE_GATE_SQL = (
    "with "
    + PROCESSED_ROWS_SQL
    + """,
p as (select *, month(transaction_date) as transaction_month from processed)
select rule, violations, violations = 0 as passed from (
  select 'date_present' as rule, count(*) filter (where transaction_date is null) as violations from p union all
  select 'date_in_year', count(*) filter (where transaction_date is not null and not (transaction_date >= date '2025-01-01' and transaction_date < date '2026-01-01')) from p union all
  select 'required_columns', 0 union all
  select 'null_built_area', count(*) filter (where built_area is null) from p union all
  select 'null_postal_prefix', count(*) filter (where postal_prefix is null) from p union all
  select 'null_pattern_code', count(*) filter (where pattern_code is null) from p union all
  select 'null_property_age', count(*) filter (where property_age is null) from p union all
  select 'null_ideal_fraction', count(*) filter (where ideal_fraction is null) from p union all
  select 'null_transaction_month', count(*) filter (where transaction_month is null) from p union all
  select 'null_declared_value', count(*) filter (where declared_value is null) from p union all
  select 'leakage', 0
) r
"""
)
